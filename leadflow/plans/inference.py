"""Batch inference jobs over whole tables. Each defaults to a deterministic stub model."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.agents.prompts import FORM_LABEL
from leadflow.agents.tools import REFRESH_INTERVAL, build_paginated_crm_tool
from leadflow.functions.documents import (
    get_variant,
    to_json_string,
    get_string,
    with_parsed_json,
)
from leadflow.functions.leads import is_lead, lead_host
from leadflow.functions.text import clean, fill_template, is_not_blank
from leadflow.models import stand_ins
from leadflow.models.base import Model
from leadflow.models.stand_ins import stand_in
from leadflow.operators.cache import ReplyCache
from leadflow.operators.conversation import run_tool_loop
from leadflow.operators.frames import union_all
from leadflow.operators.inference import predict, repartition_for_inference, task_count
from leadflow.operators.retries import predict_with_retries
from leadflow.operators.summary_tree import summarize
from leadflow.operators.tools import Toolbox
from leadflow.sources.tables import Tables, extract_leads, parse_messages
from leadflow.storage import output_folder


def model_predict_reviews(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.three_choices, system="Summarize"),
) -> DataFrame:
    """Call the model once per hotel review, without tools. Blank reviews are ``skipped`` without a call.

    The cleaned review text is the prompt, and ``response`` concatenates all choices. Reviews are
    deduplicated first, so a review that was exported twice costs only one call.
    """
    raw_reviews = Tables(spark, data_dir).read("hotel_reviews")
    reviews = raw_reviews.select("review_id", "review_text").distinct()
    # Repartition explicitly after deduplication so that Spark does not coalesce the inference tasks.
    reviews = reviews.repartition(
        task_count(spark, model, raw_reviews.count()), F.xxhash64("review_id")
    )
    prompt = F.when(is_not_blank("review_text"), clean("review_text"))
    return predict(reviews, model, prompt).selectExpr(
        "review_id", "status", "reply AS response"
    )


def bounded_async_inference(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.unreliable, timeout=1),
) -> DataFrame:
    """Call a slow, unreliable model for every lead, isolating failures and timeouts to the affected row.

    Returns one row per message with the ``status`` of its call: ``ok``, ``error``, ``timeout``,
    or ``skipped`` if the message is not a valid lead.
    """
    messages = parse_messages(
        repartition_for_inference(Tables(spark, data_dir).read("incoming_leads"), model)
    )
    prompt = F.when(
        is_lead(), fill_template("Message %s\n%s", "message_id", clean("raw_data"))
    )
    return predict(messages, model, prompt).selectExpr(
        "message_id", "status", "reply AS response"
    )


def cached_model_inference(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.describe),
    second_run_from: datetime = datetime(2026, 3, 1, tzinfo=UTC),
    output_dir: str | None = None,
) -> DataFrame:
    """Describe each lead's company in two runs, where the second reuses responses cached by the first.

    Leads from the same company share a prompt, so a run makes one call per uncached company. Returns one row per
    lead. ``from_cache`` indicates that an earlier run cached the response. A lead without a company has no prompt.
    """
    leads = (
        Tables(spark, data_dir)
        .leads()
        .select("message_id", "produced_at", lead_host().alias("host"))
    )
    cache = ReplyCache(output_folder(spark, output_dir, "reply-cache"), model)
    is_second_run = F.col("produced_at") >= second_run_from
    runs = [
        cache.predict(
            leads.where(run_filter), F.concat(F.lit("Describe "), "host")
        ).withColumn("run_no", F.lit(run_no))
        for run_no, run_filter in enumerate([~is_second_run, is_second_run], 1)
    ]
    return union_all(runs).selectExpr(
        "message_id", "run_no", "prompt_hash", "reply AS response", "from_cache"
    )


def dead_letter_retry(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.recovering),
    max_attempts: int = 4,
    output_dir: str | None = None,
) -> DataFrame:
    """Call the model for each lead, retrying failures in passes until they succeed or run out of attempts.

    Returns one row per message: ``ok`` with its ``response``, ``exhausted`` after ``max_attempts`` calls, or
    ``rejected`` without a call if the message is not a valid lead.
    """
    prompt = F.when(
        is_lead(), fill_template("Attempt %s\n%s", "attempt", clean("raw_data"))
    )
    messages = Tables(spark, data_dir).read("incoming_leads")
    results = predict_with_retries(
        messages,
        model,
        prompt,
        output_folder(spark, output_dir, "retries"),
        max_attempts,
    )
    return results.selectExpr("message_id", "status", "attempts", "reply AS response")


def multi_round_tool_loop(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.meeting_search),
    max_tool_rounds: int = 4,
) -> DataFrame:
    """Run a tool-calling loop that pages through each lead's CRM history to find a past meeting or demo.

    Returns one row per lead. ``outcome`` is ``found`` (with the activity ID), ``never_met``, or
    ``round_limit`` if the model requested more than ``max_tool_rounds`` pages of three activities.
    ``tool_rounds`` and ``activities_seen`` measure the cost of the search.
    """
    tables = Tables(spark, data_dir)
    leads = extract_leads(
        repartition_for_inference(tables.read("incoming_leads"), model)
    ).select(
        "message_id", to_json_string(get_variant("doc", "lead_data")).alias("form")
    )
    prompt = fill_template(
        "Has this lead ever had a meeting or a demo with us? Page through the CRM until you know. Answer with\n"
        f'one JSON object of "outcome" ("found" or "never_met") and "activity_id".\n{FORM_LABEL}%s',
        "form",
    )
    tools = Toolbox([build_paginated_crm_tool(tables, page_size=3)], REFRESH_INTERVAL)
    results = with_parsed_json(
        run_tool_loop(leads, model, prompt, tools, max_tool_rounds),
        "answer",
        F.col("reply"),
    )
    pages = F.transform(
        "tool_results", lambda result: F.get_json_object(result, "$.page.activities")
    )
    activities_seen = F.aggregate(
        pages, F.lit(0), lambda acc, page: acc + F.json_array_length(page)
    )
    return results.select(
        "message_id",
        F.coalesce(get_string("answer", "outcome"), "status").alias("outcome"),
        "tool_rounds",
        activities_seen.alias("activities_seen"),
        F.try_variant_get("answer", "$.activity_id", "bigint").alias(
            "found_activity_id"
        ),
    )


def review_summary_tree(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.fingerprint, system="Summarize these reviews."),
) -> DataFrame:
    """Hierarchically summarize any number of reviews into one summary per hotel.

    Reviews are summarized in batches of 16, ordered by ID, and the summaries are reduced the same way
    until one remains. ``levels`` and ``calls`` report the tree depth and the number of model calls.
    """
    reviews = Tables(spark, data_dir).reviews("hotel_id", "review_text")
    summaries = summarize(reviews, "hotel_id", "review_id", clean("review_text"), model)
    return summaries.selectExpr(
        "hotel_id", "texts AS review_count", "levels", "calls", "summary"
    )
