"""Enrichment joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.storage import pinned

# Minimum table size at which prefiltering by a batch's keys before the join is worthwhile.
LARGE_TABLE_BYTES = 256 << 20
# Key hashes are eight bytes each, so the broadcast stays within a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    Spark broadcasts the lookup table only if it is under the broadcast threshold. Otherwise adaptive
    query execution splits skewed partitions across tasks, but only if both sides of the join come
    directly from a shuffle. A table that was just aggregated by the join key does not, so the key is
    wrapped in a struct to force a shuffle on each side. Null keys never match.
    """
    join_key = F.struct(*keys)
    right_df = (
        lookup_df.dropna(subset=list(keys))
        .withColumn("_lookup_key", join_key)
        .drop(*keys)
    )
    return (
        df.withColumn("_lookup_key", join_key)
        .join(right_df, "_lookup_key", how)
        .drop("_lookup_key")
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if auto-broadcast is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, *keys: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Prefilter a large table before its shuffle, using a semi join on a small batch's key hashes.

    The distinct hashes are counted first and broadcast only if there are at most ``max_keys``.
    Otherwise the table is returned unfiltered for the regular shuffle join that follows.
    """
    key_hash = F.xxhash64(*keys)
    hashes_df = pinned(batch_df.select(key_hash.alias("_key_hash")).distinct())
    if hashes_df.count() > max_keys:
        return df
    return df.join(F.broadcast(hashes_df), key_hash == F.col("_key_hash"), "left_semi")
