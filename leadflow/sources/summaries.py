"""Per-person and per-hotel aggregates shared by the agent tools and lookup reports.

Each summary uses map-side aggregation, so skewed keys such as a shared mailbox or a popular hotel
cost no more to shuffle than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.hotels import valid_rating
from leadflow.operators.ranking import collect_by_rank, newest_first, top_per_key
from leadflow.sources.tables import Tables

MONEY_TYPE = "decimal(22,2)"


def won_amount() -> Column:
    """Return ``amount`` for ``deal_won`` activities and null otherwise."""
    return F.when(F.col("activity_type") == "deal_won", F.col("amount"))


def crm_history(activities_df: DataFrame) -> DataFrame:
    """Aggregate the activity count, latest activity, total won amount and unsubscribe flag per ``email``."""
    latest_activity = F.max(F.struct("occurred_at", "activity_id", "activity_type"))
    return (
        activities_df.dropna(subset=["email"])
        .groupBy("email")
        .agg(
            F.count("*").alias("activity_count"),
            latest_activity["activity_id"].alias("last_activity_id"),
            latest_activity["activity_type"].alias("last_activity_type"),
            latest_activity["occurred_at"].alias("last_occurred_at"),
            F.coalesce(F.sum(won_amount()), F.lit(0))
            .cast(MONEY_TYPE)
            .alias("won_amount"),
            F.bool_or(F.col("activity_type").eqNullSafe("unsubscribe")).alias(
                "unsubscribed"
            ),
        )
    )


def recent_posts(posts_df: DataFrame, limit: int = 3) -> DataFrame:
    """Collect the latest ``limit`` posts per ``email`` into a ``posts`` array, newest first."""
    latest_df = top_per_key(
        posts_df, ["email"], newest_first("posted_at", "post_id"), limit
    )
    return latest_df.groupBy("email").agg(
        collect_by_rank(F.struct("post_id", "posted_at", "post_text")).alias("posts")
    )


def review_summary(tables: Tables, limit: int = 5) -> DataFrame:
    """Aggregate ``review_count``, ``mean_rating`` and ``recent_reviews`` (latest distinct texts) per ``hotel_id``."""
    totals_df = (
        tables.reviews("hotel_id", "rating")
        .groupBy("hotel_id")
        .agg(
            F.count("*").alias("review_count"),
            F.avg(valid_rating()).alias("mean_rating"),
        )
    )
    # Duplicates do not affect max, so Spark skips deduplication here and shuffles the texts only once.
    texts_df = (
        tables.reviews("hotel_id", "reviewed_at", "review_text")
        .groupBy("hotel_id", "review_text")
        .agg(F.max(F.struct("reviewed_at", "review_id")).alias("newest"))
    )
    recent_df = (
        top_per_key(texts_df, ["hotel_id"], [F.desc("newest")], limit)
        .groupBy("hotel_id")
        .agg(collect_by_rank("review_text").alias("recent_reviews"))
    )
    return totals_df.join(recent_df, "hotel_id")
