"""Helpers for creating and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.session import SHUFFLE_PARTITIONS


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_with_position(
    df: DataFrame, items: Column, position_col: str, item_col: str
) -> DataFrame:
    """Explode an array with 1-based positions. A null or empty array yields one row with position 0 and a null item."""
    exploded_df = df.select(
        "*", F.posexplode_outer(items).alias(position_col, item_col)
    )
    return exploded_df.withColumn(
        position_col, F.coalesce(F.col(position_col) + 1, F.lit(0))
    )


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Adaptive query execution coalesces partitions by their size before the fan-out, which would leave too few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *keys)
