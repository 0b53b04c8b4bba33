"""Model cost, reliability and load metrics computed from the call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import first_matching_name
from leadflow.functions.times import (
    DAY,
    MILLISECOND,
    to_utc_date,
    to_micros,
    micros_to_units,
)
from leadflow.models.base import (
    MAX_OUTPUT_TOKENS,
    SCORING_TIMEOUT_SECONDS,
    TIMEOUT_SECONDS,
)
from leadflow.operators.ordered import partition_for_scans, running_total
from leadflow.sources.call_log import calls, is_answer, is_successful_call
from leadflow.sources.tables import Tables
from leadflow.storage import pinned

# A percentile's rank error is at most the number of calls divided by this value.
_PERCENTILE_ACCURACY = 2000

_METRIC_COLUMNS = (
    "agent",
    "message_id",
    "started_at",
    "latency_ms",
    "http_status",
    "prompt_tokens",
    "completion_tokens",
)


def _or_zero(column: str) -> Column:
    return F.coalesce(F.col(column).cast("bigint"), F.lit(0))


def _end_micros() -> Column:
    return F.unix_micros("started_at") + _or_zero("latency_ms") * to_micros(MILLISECOND)


def model_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call counts and token usage by day, agent and model to monitor cost and health.

    Also counts calls that failed, exceeded the timeout or hit the token limit. A call with no response
    counts as failed. ``messages`` is the number of distinct messages the calls were made for.
    """
    timeout_ms = F.when(
        F.col("agent") == "scoring", SCORING_TIMEOUT_SECONDS * 1000
    ).otherwise(TIMEOUT_SECONDS * 1000)
    return (
        calls(Tables(spark, data_dir), *_METRIC_COLUMNS, "model_name")
        .fillna({"model_name": "UNKNOWN"})
        .groupBy(to_utc_date("started_at").alias("started_on"), "agent", "model_name")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~is_successful_call()).alias("failed_calls"),
            F.count_if(F.col("latency_ms") > timeout_ms).alias("slow_calls"),
            F.count_if(F.col("completion_tokens") >= MAX_OUTPUT_TOKENS).alias(
                "capped_calls"
            ),
            F.sum(_or_zero("prompt_tokens")).alias("prompt_tokens"),
            F.sum(_or_zero("completion_tokens")).alias("completion_tokens"),
            F.count_distinct("message_id").alias("messages"),
        )
    )


def agent_run_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize model calls per agent and message and classify the outcome of each run.

    ``outcome`` is ``complete`` (one final answer), ``repeated`` (several, each billed), ``abandoned``
    (a successful call but no final answer) or ``failed``. ``elapsed_ms`` is measured from the start of
    the first call to the end of the earliest answer, and ``tokens`` is the total across all calls.
    """
    is_final_answer = is_answer()
    runs = (
        calls(Tables(spark, data_dir), *_METRIC_COLUMNS, "call_round")
        .groupBy("agent", "message_id")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~is_successful_call()).alias("failed_calls"),
            F.count_if(is_final_answer).alias("answers"),
            F.min("started_at").alias("first_started_at"),
            F.min(F.when(is_final_answer, _end_micros())).alias("first_answer_micros"),
            F.sum(_or_zero("prompt_tokens") + _or_zero("completion_tokens")).alias(
                "tokens"
            ),
        )
    )
    outcome = first_matching_name(
        {
            "repeated": F.col("answers") > 1,
            "complete": F.col("answers") == 1,
            "abandoned": F.col("failed_calls") < F.col("calls"),
        },
        otherwise="failed",
    )
    elapsed_ms = micros_to_units(
        F.col("first_answer_micros") - F.unix_micros("first_started_at"), MILLISECOND
    )
    return runs.select(
        "agent",
        "message_id",
        "calls",
        "failed_calls",
        "answers",
        outcome.alias("outcome"),
        "first_started_at",
        elapsed_ms.alias("elapsed_ms"),
        "tokens",
    )


def model_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's daily peak of concurrent calls and when it occurred, for sizing quotas.

    Uses a sweep line: each start adds +1, each end adds -1, and the running total is the concurrency.
    A call also emits a 0 at every midnight it spans, so in-flight calls carry over to the next day.
    """
    timed_calls = calls(
        Tables(spark, data_dir),
        "agent",
        "started_at",
        "latency_ms",
        where=F.col("latency_ms") > 0,
    )
    intervals = timed_calls.select(
        "agent", F.unix_micros("started_at").alias("start"), _end_micros().alias("end")
    )
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    first_day = micros_to_units(start, DAY)
    last_day = micros_to_units(end - 1, DAY)
    # Emit one row for each day the call is in flight, plus one for its end event.
    deltas = (
        intervals.withColumn("day", F.explode(F.sequence(first_day, last_day + 1)))
        .groupBy(
            "agent",
            F.least(F.greatest(day * to_micros(DAY), start), end).alias("instant"),
        )
        .agg(
            F.sum(
                F.when(day == first_day, 1).when(day > last_day, -1).otherwise(0)
            ).alias("step")
        )
    )
    concurrency = (
        partition_for_scans(pinned(deltas), ["agent"], ["instant"])
        .scan(load=running_total(F.col("step")))
        .rows
    )
    event_time = F.timestamp_micros("instant")
    return (
        concurrency.where("load > 0")
        .groupBy("agent", to_utc_date(event_time).alias("call_day"))
        .agg(
            F.max("load").alias("peak_calls"),
            F.min_by(event_time, F.struct(-F.col("load"), "instant")).alias("peak_at"),
        )
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per agent and round with a mergeable sketch, for tuning timeouts.

    Only successful calls are included. ``calls`` and ``max_ms`` are exact, and each percentile is an
    observed latency with a rank error of at most 0.05%.
    """
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = F.percentile_approx(
        "latency_ms", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    is_successful_with_latency = is_successful_call() & F.isnotnull("latency_ms")
    return (
        calls(
            Tables(spark, data_dir),
            "agent",
            "call_round",
            "latency_ms",
            where=is_successful_with_latency,
        )
        .groupBy("agent", "call_round")
        .agg(
            F.count("*").alias("calls"),
            F.max("latency_ms").alias("max_ms"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
