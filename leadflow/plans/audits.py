"""Audits that validate model actions and claims against the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.chat import extract_reply_text, extract_tool_calls
from leadflow.functions.documents import (
    get_string,
    get_string_array,
    parse_score,
    with_parsed_json,
)
from leadflow.functions.hotels import REPORT_KEY, extract_hotel_id
from leadflow.functions.leads import NEXT_STEPS, is_campaign_eligible, lead_email
from leadflow.functions.text import (
    first_matching_name,
    fold,
    normalize_string_set,
    is_email,
)
from leadflow.operators.joins import lookup_join
from leadflow.plans.validation import drafted_emails
from leadflow.sources.call_log import (
    AGENT_TOPICS,
    answers,
    lookup_by_agent,
    calls,
    is_answer,
    is_successful_call,
)
from leadflow.sources.tables import Tables, extract_leads


def wrong_person_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that looked up or wrote to an email address other than their lead's.

    These calls leak one person's data into another's email. Returns one row per call, address and usage
    (``tool`` or ``recipient``), with the count in ``times``. Matching ignores case and surrounding whitespace.
    """
    tables = Tables(spark, data_dir)
    agent, choices = F.col("agent"), F.col("choices")
    is_lead_call = is_successful_call() & agent.isin("research", "outreach", "nurture")
    calls_df = calls(
        tables,
        "agent",
        "message_id",
        "call_round",
        "http_status",
        "choices",
        where=is_lead_call,
    )
    calls_df = with_parsed_json(
        calls_df,
        "answer",
        F.when(is_answer() & (agent != "research"), extract_reply_text(choices)),
    )
    email_usage_df = calls_df.select(
        "call_id",
        "message_id",
        lookup_by_agent(AGENT_TOPICS).alias("topic"),
        F.transform(
            extract_tool_calls(choices),
            lambda request: F.try_parse_json(request["arguments"]),
        ).alias("arguments"),
        drafted_emails().alias("emails"),
    ).withColumns(
        {
            "looked_up": F.transform(
                "arguments", lambda arguments: get_string(arguments, "email")
            ),
            "written_to": F.transform("emails", lambda email: get_string(email, "to")),
        }
    )
    leads_df = extract_leads(tables.messages("incoming_leads", "scored_leads")).select(
        "topic", "message_id", lead_email().alias("lead_email")
    )
    return (
        lookup_join(email_usage_df, leads_df, "topic", "message_id", how="inner")
        .selectExpr(
            "call_id",
            "lead_email",
            "stack(2, 'tool', looked_up, 'recipient', written_to) AS (used_as, addresses)",
        )
        .withColumn("address", F.explode("addresses"))
        .withColumn("used_email", fold("address"))
        .where("used_email IS NOT NULL AND NOT used_email <=> lead_email")
        .groupBy("call_id", "used_as", "used_email", "lead_email")
        .agg(F.count("*").alias("times"))
    )


def hotel_report_fact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each report's amenity availability claims against the hotel catalogue.

    Uses the hotel in the request, regardless of which one the report names, and excludes hotels missing
    from the catalogue. Returns one row per answer, ``claim`` and amenity.
    """
    tables = Tables(spark, data_dir)
    section_path = f"{REPORT_KEY}.amenities_and_services_match"
    claims_df = answers(tables, "hotel").select(
        "call_id",
        "message_id",
        normalize_string_set(
            get_string_array("answer", f"{section_path}.matching_amenities")
        ).alias("promised"),
        normalize_string_set(
            get_string_array("answer", f"{section_path}.unavailable_amenities")
        ).alias("denied"),
    )
    claims_df = lookup_join(
        claims_df,
        tables.hotel_requests().select(
            "message_id", extract_hotel_id().alias("hotel_id")
        ),
        "message_id",
        how="inner",
    )
    claims_df = lookup_join(claims_df, tables.hotels(), "hotel_id", how="inner")
    is_correct = F.array_contains("amenities", F.col("amenity")) == (
        F.col("claim") == "available"
    )
    return (
        claims_df.selectExpr(
            "*",
            "stack(2, 'available', promised, 'unavailable', denied) AS (claim, claimed)",
        )
        .withColumn("amenity", F.explode("claimed"))
        .select("call_id", "claim", "amenity", "hotel_id", is_correct.alias("correct"))
    )


def campaign_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each campaign-eligible lead may be contacted, based on CRM data.

    Suppression is rule-based because the model sees opt-outs but cannot be relied on to honour them.
    ``hold`` is the first matching reason among ``bad_address``, ``unsubscribed`` and ``customer``
    (the contact has a won deal). The lead is ``cleared`` if none applies.
    """
    tables = Tables(spark, data_dir)
    activity_type = F.col("activity_type")
    suppression_df = (
        tables.activities()
        .where(activity_type.isin("unsubscribe", "deal_won"))
        .groupBy("email")
        .agg(
            F.bool_or(activity_type == "unsubscribe").alias("unsubscribed"),
            F.bool_or(activity_type == "deal_won").alias("customer"),
        )
    )
    eligible_df = (
        tables.leads("scored_leads")
        .where(is_campaign_eligible())
        .select("message_id", lead_email().alias("email"))
    )
    hold_reason = first_matching_name(
        {
            "bad_address": ~is_email(F.col("email")).eqNullSafe(True),
            "unsubscribed": F.col("unsubscribed"),
            "customer": F.col("customer"),
        }
    )
    return lookup_join(eligible_df, suppression_df, "email").select(
        "message_id",
        "email",
        hold_reason.isNull().alias("cleared"),
        hold_reason.alias("hold"),
    )


def scoring_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the scoring model's consistency on messages that it answered more than once.

    Replayed messages are scored again, so this shows what a restart can change. Returns one row per
    such message with the number of ``answers``, the range of valid scores, and whether the next steps
    differ (``route_changed``), which would trigger two different campaign types.
    """
    score = parse_score("answer", "score")
    next_step = get_string("answer", "next_step")
    return (
        answers(Tables(spark, data_dir), "scoring")
        .select(
            "message_id",
            score.alias("score"),
            F.when(next_step.isin(*NEXT_STEPS), next_step).alias("step"),
        )
        .groupBy("message_id")
        .agg(
            F.count("*").alias("answers"),
            F.min("score").alias("lowest_score"),
            F.max("score").alias("highest_score"),
            (~F.min("step").eqNullSafe(F.max("step"))).alias("route_changed"),
        )
        .where("answers > 1")
    )
