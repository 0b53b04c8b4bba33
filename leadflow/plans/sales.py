"""Reports on lead sources and sales outcomes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.leads import (
    DISQUALIFY,
    ENGAGE,
    NEXT_STEPS,
    NURTURE,
    UNKNOWN,
    lead_email,
    lead_host,
    get_lead_score,
    lead_source,
    next_step,
)
from leadflow.functions.text import digest
from leadflow.functions.times import HOUR, to_micros, micros_between, truncate_to_month
from leadflow.operators.frames import union_all
from leadflow.operators.joins import lookup_join
from leadflow.operators.ordered import lead_value, partition_for_scans
from leadflow.operators.ranking import first_per_key, oldest_first
from leadflow.sources.summaries import MONEY_TYPE, won_amount
from leadflow.sources.tables import LEAD_TOPICS, Tables, extract_leads
from leadflow.storage import pinned

# 2**14 registers keep the standard error of a distinct count below 1%.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch of this size has an error below 0.1% of the total lead count.
_MAX_TRACKED_HOSTS = 3000
_SKETCH_GROUPS = 256


def account_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leads, CRM contacts, CRM activities and won deal amounts per company.

    Returns one row per host found in either the leads or the CRM activities. ``new_people`` counts
    people who submitted a form but have no activity with that company yet.
    """
    tables = Tables(spark, data_dir)
    leads_df = tables.leads().select(
        lead_host().alias("host"), lead_email().alias("email"), "message_id"
    )
    activities_df = tables.activities().select(
        "host", "email", "activity_id", "occurred_at", won_amount().alias("won")
    )
    # Pre-aggregate per person to reduce skew from large accounts and avoid distinct counts.
    people_df = (
        union_all([leads_df, activities_df])
        .groupBy("host", "email")
        .agg(
            F.count("message_id").alias("leads"),
            F.count("activity_id").alias("activities"),
            F.sum("won").alias("won"),
            F.max("occurred_at").alias("last_activity_at"),
        )
    )
    has_email = F.isnotnull("email")
    has_leads = F.col("leads") > 0
    in_crm = F.col("activities") > 0
    accounts_df = people_df.groupBy("host").agg(
        F.sum("leads").alias("leads"),
        F.count_if(has_email & has_leads).alias("lead_people"),
        F.sum("activities").alias("activities"),
        F.count_if(has_email & in_crm).alias("crm_people"),
        F.count_if(has_email & ~in_crm).alias("new_people"),
        F.coalesce(F.sum("won"), F.lit(0)).cast(MONEY_TYPE).alias("won_amount"),
        F.max("last_activity_at").alias("last_activity_at"),
    )
    return accounts_df.dropna(subset=["host"]).join(
        tables.companies().select("host", "industry"), "host", "left"
    )


def lead_source_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lead scores and routing per source and month, excluding redeliveries.

    Messages are deduplicated by text, keeping the first. ``undecided`` counts leads without a recognized
    next step, so the four outcomes sum to ``leads``. The mean and median use valid scores only.
    """
    leads_df = (
        Tables(spark, data_dir)
        .leads("scored_leads")
        .select(
            "message_id",
            F.unhex(digest("raw_data")).alias("text_digest"),
            lead_source().alias("lead_source"),
            truncate_to_month("produced_at").alias("month_start"),
            lead_email().alias("email"),
            F.coalesce(next_step(), F.lit("")).alias("step"),
            get_lead_score().alias("score"),
        )
    )
    step = F.col("step")
    return (
        first_per_key(leads_df, ["text_digest"], [F.asc("message_id")])
        .groupBy("lead_source", "month_start")
        .agg(
            F.count("*").alias("leads"),
            F.count_distinct("email").alias("people"),
            F.count_if(step == ENGAGE).alias("engaged"),
            F.count_if(step == NURTURE).alias("nurtured"),
            F.count_if(step == DISQUALIFY).alias("disqualified"),
            F.count_if(~step.isin(*NEXT_STEPS)).alias("undecided"),
            F.avg("score").alias("mean_score"),
            # The exact median is cheap: it keeps one counter per distinct value, and there are only 101 possible scores.
            F.median("score").alias("median_score"),
        )
    )


def first_deal_outcomes(people_df: DataFrame, activities_df: DataFrame) -> DataFrame:
    """Return, per ``email``, whether the first deal closed after the person's ``produced_at`` was ``won``."""
    deals_df = activities_df.where(F.col("activity_type").isin("deal_won", "deal_lost"))
    deals_df = lookup_join(
        deals_df, people_df.select("email", "produced_at"), "email", how="inner"
    )
    first_deal_won = F.min_by(
        F.col("activity_type") == "deal_won", F.struct("occurred_at", "activity_id")
    )
    return (
        deals_df.where("occurred_at > produced_at")
        .groupBy("email")
        .agg(first_deal_won.alias("won"))
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate per score band to check whether higher scores convert more often.

    Each person is counted once, in the ten-point band of their first score, using the first deal closed
    after that score. People without such a deal are ``still_open`` and excluded from the rate.
    """
    tables = Tables(spark, data_dir)
    scored_df = tables.leads("scored_leads").select(
        "message_id",
        "produced_at",
        lead_email().alias("email"),
        get_lead_score().alias("score"),
    )
    first_scores_df = pinned(
        first_per_key(
            scored_df.dropna(), ["email"], oldest_first("produced_at", "message_id")
        )
    )
    score, won = F.col("score"), F.col("won")
    return (
        first_scores_df.join(
            first_deal_outcomes(first_scores_df, tables.activities()), "email", "left"
        )
        .groupBy(F.least(score - score % 10, F.lit(90)).alias("score_band"))
        .agg(
            F.count("*").alias("people"),
            F.count_if(won).alias("won"),
            F.count_if(~won).alias("lost"),
            F.count_if(won.isNull()).alias("still_open"),
            F.avg(won.cast("int")).alias("win_rate"),
        )
    )


def campaign_reply_attribution(
    spark: SparkSession,
    data_dir: str,
    attribution_window: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Compute email reply rate and latency, attributing each reply to the last email sent before it.

    Returns one row per campaign type and send month. Replies outside ``attribution_window`` are
    ignored, and ``mean_hours`` is the mean time to the first reply.

    With each person's events sorted by time, an email has a reply if and only if the next event is a
    reply. On timestamp ties, emails sort before replies.
    """
    events_df = (
        Tables(spark, data_dir)
        .activities()
        .where(F.col("activity_type").isin("email_sent", "email_replied"))
        .dropna(subset=["email", "occurred_at"])
        .select(
            "email",
            "occurred_at",
            (F.col("activity_type") == "email_replied").alias("is_response"),
            "activity_id",
            "campaign_type",
        )
    )
    ordered_events = partition_for_scans(
        pinned(events_df), ["email"], ["occurred_at", "is_response", "activity_id"]
    )
    sent_emails_df = ordered_events.scan(
        next=lead_value(F.struct("is_response", "occurred_at"))
    ).rows.where("NOT is_response")
    gap_micros = micros_between("occurred_at", "next.occurred_at")
    hours_to_reply = F.when(
        F.col("next.is_response") & (gap_micros <= to_micros(attribution_window)),
        gap_micros / to_micros(HOUR),
    )
    return (
        sent_emails_df.fillna({"campaign_type": UNKNOWN})
        .groupBy("campaign_type", truncate_to_month("occurred_at").alias("month_start"))
        .agg(
            F.count("*").alias("sent"),
            F.count(hours_to_reply).alias("replied"),
            (F.count(hours_to_reply) / F.count("*")).alias("reply_rate"),
            F.avg(hours_to_reply).alias("mean_hours"),
        )
    )


def approx_distinct_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct people and companies per source and month, with totals under ``ALL``.

    Leads are scanned once into HyperLogLog sketches, which are then merged to compute the totals.
    """
    distinct_columns = {"people": lead_email(), "companies": lead_host()}
    month = F.substring(truncate_to_month("produced_at").cast("string"), 1, 7)
    sketches_df = (
        Tables(spark, data_dir)
        .leads()
        .withColumns(distinct_columns)
        .groupBy(lead_source().alias("lead_source"), month.alias("lead_month"))
        .agg(
            F.count("*").alias("leads"),
            *[
                F.hll_sketch_agg(name, _HLL_LG_CONFIG_K).alias(name)
                for name in distinct_columns
            ],
        )
    )
    for dimension in ("lead_source", "lead_month"):
        sketches_df = sketches_df.withColumn(
            dimension, F.explode(F.array(dimension, F.lit("ALL")))
        )
    grand_total_df = spark.sql(
        "SELECT 'ALL' AS lead_source, 'ALL' AS lead_month, 0L AS leads"
    )
    # Union each sketch with itself so that its estimate depends only on its registers, not on row order.
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union(name, name))
        for name in distinct_columns
    }
    return (
        union_all([sketches_df, grand_total_df])
        .groupBy("lead_source", "lead_month")
        .agg(
            F.sum("leads").alias("leads"),
            *[F.hll_union_agg(name, True).alias(name) for name in distinct_columns],
        )
        .withColumns(estimates)
    )


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that send roughly 0.3% or more of all leads and therefore drive model costs.

    Each task builds one frequent-items sketch. The sketches are merged in two stages so that no
    single task has to read all of them.
    """
    hosts_df = extract_leads(Tables(spark, data_dir).messages(*LEAD_TOPICS)).select(
        lead_host().alias("host"),
        (F.spark_partition_id() % _SKETCH_GROUPS).alias("sketch_group"),
    )
    return (
        hosts_df.groupBy("sketch_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(host, {_MAX_TRACKED_HOSTS})").alias(
                "sketch"
            ),
            F.count("host").alias("leads"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_HOSTS})").alias(
                "sketch"
            ),
            F.sum("leads").alias("total_leads"),
        )
        .selectExpr(
            "inline(approx_top_k_estimate(sketch, 1000)) AS (lead_host, estimated_leads)",
            "total_leads",
        )
        .where("lead_host IS NOT NULL AND estimated_leads >= 0.003 * total_leads")
    )
