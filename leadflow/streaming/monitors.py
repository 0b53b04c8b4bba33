"""Streaming metrics over the topics and the call log.

State is one small row per window or key, and each micro-batch writes only the rows it changes.
By default there is no watermark, so all late messages are counted and state is kept on disk indefinitely.
If ``lateness`` is set, a job evicts state and drops rows that are behind the watermark.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.agents.leads import ROUTES
from leadflow.functions.leads import DISQUALIFY, get_lead_score, next_step
from leadflow.functions.text import lookup_constant
from leadflow.functions.times import MILLISECOND, micros_between, micros_to_units
from leadflow.operators.frames import union_all
from leadflow.sources.call_log import is_answer, is_successful_call
from leadflow.sources.outputs import AppendTable, UpsertTable
from leadflow.sources.tables import Tables, parse_messages
from leadflow.storage import Location
from leadflow.streaming.deduplication import first_copies
from leadflow.streaming.replay import DELIVERIES, replayed
from leadflow.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    with_optional_watermark,
    start_stream,
)


def route_name() -> Column:
    """Return a scored lead's route: ``outreach``, ``nurture``, ``disqualified`` or ``unrouted``."""
    route_by_step = {step: agent for agent, step in ROUTES.items()} | {
        DISQUALIFY: "disqualified"
    }
    return F.coalesce(lookup_constant(next_step(), route_by_step), F.lit("unrouted"))


class RouteCounts:
    """Tracks scored lead count and mean score per route, in hourly tumbling windows."""

    def __init__(self, folder: Location, lateness: timedelta | None = None):
        self._checkpoint = folder / "checkpoint"
        self._hours = UpsertTable(
            folder / "output",
            "hour_start timestamp, route string, messages bigint, scored bigint, mean_score double",
            ["hour_start", "route"],
        )
        self._lateness = lateness

    def start(
        self, messages: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        counts = (
            parse_messages(
                with_optional_watermark(messages, "produced_at", self._lateness)
            )
            .withColumns({"route": route_name(), "score": get_lead_score()})
            .groupBy(F.window("produced_at", "1 hour"), "route")
            .agg(
                F.count("*").alias("messages"),
                F.count("score").alias("scored"),
                F.avg("score").alias("mean_score"),
            )
            .selectExpr(
                "window.start AS hour_start",
                "route",
                "messages",
                "scored",
                "mean_score",
            )
        )
        return start_stream(
            counts, self._hours.upsert, self._checkpoint, trigger, mode="update"
        )

    def read(self) -> DataFrame:
        return self._hours.read()


class FailureAlerts:
    """Alerts on high call failure rates per agent, in 15-minute windows sliding every 5 minutes."""

    def __init__(
        self,
        folder: Location,
        min_calls: int = 5,
        min_failed_share: float = 0.25,
        lateness: timedelta | None = None,
    ):
        self._checkpoint = folder / "checkpoint"
        self._windows = UpsertTable(
            folder / "output",
            "agent string, window_start timestamp, calls bigint, failed_calls bigint, "
            "rate_limited bigint, alert boolean",
            ["agent", "window_start"],
        )
        self._min_calls = min_calls
        self._min_failed_share = min_failed_share
        self._lateness = lateness

    def start(
        self, calls: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        calls = calls.select("call_id", "agent", "started_at", "http_status")
        windows = (
            first_copies(calls, "call_id", "started_at", self._lateness)
            .groupBy("agent", F.window("started_at", "15 minutes", "5 minutes"))
            .agg(
                F.count("*").alias("calls"),
                F.count_if(~is_successful_call()).alias("failed_calls"),
                F.count_if(F.col("http_status") == 429).alias("rate_limited"),
            )
            # Late successful calls can clear an alert, so upsert every window with enough calls, alerting or not.
            .where(F.col("calls") >= self._min_calls)
            .selectExpr(
                "agent",
                "window.start AS window_start",
                "calls",
                "failed_calls",
                "rate_limited",
            )
            .withColumn(
                "alert",
                F.col("failed_calls") >= F.col("calls") * self._min_failed_share,
            )
        )
        return start_stream(
            windows, self._windows.upsert, self._checkpoint, trigger, mode="update"
        )

    def read(self) -> DataFrame:
        return self._windows.read().where("alert").drop("alert")


class ReplyTracker:
    """Joins hotel requests to replies that started at most ``max_reply_delay`` after the request.

    Requests are logged on arrival and matches once both sides have arrived, in either order. A request is
    unanswered until the log contains a match for it, so no timeout is needed to allow for late data.
    """

    def __init__(
        self,
        folder: Location,
        max_reply_delay: timedelta = timedelta(minutes=10),
        lateness: timedelta | None = None,
    ):
        self._checkpoint = folder / "checkpoint"
        self._log = AppendTable(
            folder / "output", "message_id bigint, call_id bigint, wait_ms bigint"
        )
        self._patience = max_reply_delay
        self._lateness = lateness

    def start(
        self,
        requests: DataFrame,
        calls: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        replies = calls.where((F.col("agent") == "hotel") & is_answer())
        replies = replies.select("call_id", "message_id", "started_at", "latency_ms")
        replies = first_copies(replies, "call_id", "started_at", self._lateness)
        request_times = with_optional_watermark(
            requests.select("message_id", "produced_at"), "produced_at", self._lateness
        )
        # A matching reply falls in its request's time bucket or the next one. Adding the bucket to the
        # join key reduces skew when the same message was reprocessed many times.
        request_bucket, reply_bucket = (
            micros_to_units(F.unix_micros(time_col), self._patience)
            for time_col in ("produced_at", "started_at")
        )
        delay_ms = micros_to_units(
            micros_between("produced_at", "started_at"), MILLISECOND
        )
        matches = (
            request_times.withColumn(
                "period", F.explode(F.array(request_bucket, request_bucket + 1))
            )
            .join(replies.withColumn("period", reply_bucket), ["message_id", "period"])
            .where("started_at >= produced_at")
            .where(
                f"started_at <= produced_at + INTERVAL {self._patience.total_seconds():f} SECONDS"
            )
            .select(
                "message_id",
                "call_id",
                (delay_ms + F.coalesce("latency_ms", F.lit(0))).alias("wait_ms"),
            )
        )
        entries = union_all([matches, requests.select("message_id")])
        return start_stream(entries, self._log.append, self._checkpoint, trigger)

    def read(self) -> DataFrame:
        log = self._log.read().select(
            "message_id", "call_id", F.isnotnull("call_id").alias("answered"), "wait_ms"
        )
        matches = log.where("answered")
        unanswered = log.where("NOT answered").join(
            matches.select("message_id").distinct(), "message_id", "left_anti"
        )
        return matches.unionByName(unanswered)


def stream_route_counts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream the scored leads into hourly counts per route; a late message updates its existing window.

    Every message is counted under ``outreach``, ``nurture``, ``disqualified`` or ``unrouted``. ``scored``
    and ``mean_score`` include only messages with a valid score.
    """
    return replayed(
        RouteCounts, Tables(spark, data_dir).read("scored_leads"), deliveries=deliveries
    )


def stream_model_failure_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream the call log and return the windows still alerting after all rows are processed.

    A window alerts if it has at least five calls and a failure rate of at least 25%. ``rate_limited``
    distinguishes an exhausted quota from an outage.
    """
    return replayed(
        FailureAlerts,
        Tables(spark, data_dir).read("model_calls").drop("choices"),
        deliveries=deliveries,
    )


def stream_request_reply_join(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Join the hotel request and call log streams and return one row per match or unanswered request.

    ``wait_ms`` is the end-to-end latency of the guest's report, from the request to the end of the call; see
    :class:`ReplyTracker`.
    """
    tables = Tables(spark, data_dir)
    requests = tables.read("hotel_requests").drop("raw_data")
    calls = tables.read("model_calls").drop("choices")
    return replayed(ReplyTracker, requests, calls, deliveries=deliveries)
