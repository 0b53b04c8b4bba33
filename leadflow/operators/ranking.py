"""Top-N rows per group, without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Above this per-group limit, the combined map output for a hot key is too large for one task.
_SALTING_THRESHOLD = 32
_NUM_SALTS = 256


def newest_first(time_col: str, id_col: str) -> list[Column]:
    """Return a sort order of descending time, nulls last, with ties broken by descending ID."""
    return [F.desc(time_col), F.desc(id_col)]


def oldest_first(time_col: str, id_col: str) -> list[Column]:
    return [F.asc(time_col), F.asc(id_col)]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, adding a one-based ``rank`` column.

    Spark also applies the rank limit on the map side (a partial ``WindowGroupLimit``), so a hot key
    shuffles only ``limit`` rows per map task. Large limits use an intermediate salted stage.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("rank", rank).where(f"rank <= {limit:d}")

    if limit > _SALTING_THRESHOLD:
        salted_df = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALTS))
        )
        df = rank_and_limit(salted_df, *keys, "_salt").drop("_salt", "rank")
    return rank_and_limit(df, *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, deduplicating on the map side and again after the shuffle."""
    return top_per_key(df, keys, order_by, 1).drop("rank")


def collect_by_rank(value: Column | str, rank_col: str = "rank") -> Column:
    """Collect a group's values into an array ordered by rank. The group size must already be bounded."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(rank_col, value.alias("value"))))[
        "value"
    ]
