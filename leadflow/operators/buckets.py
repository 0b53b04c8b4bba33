"""Tables bucketed by key hash, so a small batch reads only the partitions that can contain its keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.storage import Location

# Session config key for the target bucket size on disk, and its default.
BUCKET_BYTES_SETTING = "spark.leadflow.bucketBytes"
_BUCKET_BYTES = 64 << 20
# Bounds every list of bucket IDs. Past this limit buckets grow, and sorted keys allow data skipping within them.
MAX_BUCKETS = 4096
_MAX_PUSHED_KEYS = 200


def bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of buckets for a table of the given size."""
    num_buckets = math.ceil(
        size_bytes / int(spark.conf.get(BUCKET_BYTES_SETTING, str(_BUCKET_BYTES)))
    )
    return min(max(num_buckets, 1), MAX_BUCKETS)


def bucket_id(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def get_affected_buckets(df: DataFrame, key: str, num_buckets: int) -> list[int]:
    """Return the sorted IDs of the buckets that can contain the keys in ``df``."""
    if num_buckets == 1:
        return [0]
    return sorted(
        row[0] for row in df.select(bucket_id(key, num_buckets)).distinct().collect()
    )


def build_key_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a pushdown IN predicate on the non-null keys in ``keys_df``, or a literal true if there are too many."""
    keys = [
        row[0]
        for row in keys_df.select(key).dropna().distinct().take(_MAX_PUSHED_KEYS + 1)
    ]
    return F.col(key).isin(keys) if len(keys) <= _MAX_PUSHED_KEYS else F.lit(True)


def write_buckets(
    df: DataFrame, folder: Location, key: str, num_buckets: int, *partition_by: str
) -> None:
    """Write a new table with a ``bucket=N`` partition per non-empty bucket, sorted by key if ``num_buckets > 1``."""
    partition_cols = [*partition_by, "bucket"]
    df = df.withColumn("bucket", bucket_id(key, num_buckets))
    if num_buckets > 1:
        # Rebalancing keeps the file count per bucket low while still splitting buckets too large for one task.
        df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols, key
        )
    df.write.partitionBy(*partition_cols).parquet(folder.path)
