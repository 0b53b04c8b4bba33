"""Hierarchical summarization for text that does not fit in a single prompt."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.models.base import Model
from leadflow.operators.frames import union_all
from leadflow.operators.inference import predict, task_count
from leadflow.operators.ordered import lead_value, partition_for_scans, running_total
from leadflow.operators.ranking import collect_by_rank
from leadflow.storage import pinned


def summarize(
    df: DataFrame,
    key: str,
    order_by: str,
    text: Column,
    model: Model,
    group_size: int = 16,
) -> DataFrame:
    """Return one ``summary`` per non-null key, with counts of ``texts``, ``levels`` and model ``calls``.

    Each level reduces every ``group_size`` consecutive texts to one summary. Work is partitioned by
    group within each key, so a hot key still uses the whole cluster. If any call for a key fails, its
    summary is null and ``error`` gives the reason. Partial summaries are never returned.
    """
    if group_size < 2:
        raise ValueError(
            "groups need at least two texts, or the levels would never end"
        )
    leaves_df = pinned(
        df.dropna(subset=[key]).select(key, order_by, text.alias("text"))
    )
    numbered_leaves = partition_for_scans(leaves_df, [key], [order_by]).scan(
        number=running_total(F.lit(1)), next=lead_value(F.col(order_by))
    )
    level_df = numbered_leaves.rows.selectExpr(
        key,
        "number - 1 AS position",
        "next IS NULL AS is_last",
        "text",
        "1L AS texts",
        "0L AS calls",
        "string(NULL) AS error",
    )
    is_root = F.expr("position = 0 AND is_last")
    root_dfs, num_pending = [], leaves_df.count()
    while True:
        num_partitions = task_count(
            df.sparkSession, model, math.ceil(num_pending / group_size)
        )
        level_df = pinned(
            _summarize_level(level_df, key, model, group_size, num_partitions)
        )
        root_dfs.append(
            level_df.where(is_root).withColumn("levels", F.lit(len(root_dfs) + 1))
        )
        level_df = level_df.where(~is_root)
        num_pending = level_df.count()
        if not num_pending:
            return union_all(root_dfs).select(
                key, "texts", "levels", "calls", F.col("text").alias("summary"), "error"
            )


def _summarize_level(
    level_df: DataFrame, key: str, model: Model, group_size: int, num_partitions: int
) -> DataFrame:
    groups_df = (
        level_df.withColumn("group", F.expr(f"position div {group_size:d}"))
        .repartition(num_partitions, key, "group")
        .groupBy(key, "group")
        .agg(
            F.array_join(collect_by_rank("text", "position"), "\n").alias("prompt"),
            F.bool_or("is_last").alias("is_last"),
            F.sum("texts").alias("texts"),
            F.sum("calls").alias("calls"),
            F.min("error").alias("error_below"),
        )
    )
    return predict(
        groups_df, model, F.when(F.isnull("error_below"), F.col("prompt"))
    ).selectExpr(
        key,
        "group AS position",
        "is_last",
        "reply AS text",
        "texts",
        "calls + int(error_below IS NULL) AS calls",
        "coalesce(error_below, error) AS error",
    )
