"""Streaming monitors with window finalization, state expiry and a side output for late records.

Spark's built-in watermark advances only between micro-batches and silently drops late rows, so which rows are
dropped depends on batch boundaries. These monitors advance the watermark per record, in ID order.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions.leads import get_lead_score
from leadflow.functions.times import HOUR, to_micros
from leadflow.operators.frames import union_all
from leadflow.operators.ordered import max_preceding, partition_for_scans
from leadflow.session import run_concurrently
from leadflow.sources.call_log import is_successful_call
from leadflow.sources.outputs import AppendTable, UpsertTable
from leadflow.sources.tables import SCHEMAS, Tables, parse_messages
from leadflow.storage import Location, pinned
from leadflow.streaming.monitors import route_name
from leadflow.streaming.replay import DELIVERIES, replayed
from leadflow.streaming.runtime import AVAILABLE_NOW_TRIGGER, Trigger, start_stream

ALLOWED_LATENESS = timedelta(hours=12)

# Times are in microseconds. ``total`` and ``measured`` sum and count the non-null values; ``latest`` is the max event time.
_WINDOW_SCHEMA = "start bigint, label string, first_id bigint, records bigint, total bigint, measured bigint, latest bigint"


class MetricSpec(NamedTuple):
    """Defines a metric: the mean of an integer ``value`` per ``label`` and window, over rows with ``table``'s schema."""

    table: str
    identifier: str
    time: str
    label: Column
    value: Column
    window: timedelta
    slide: timedelta


class BoundedLatenessMonitor:
    """Windowed aggregation that accepts records up to ``lateness`` behind the max event time seen so far.

    Older records are written unchanged to the ``late`` table. Duplicates are counted once. State consists of the
    open windows and the IDs seen within the allowed lateness; a window moves to ``closed`` once the watermark reaches its end.
    """

    def __init__(
        self,
        folder: Location,
        metric: MetricSpec,
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        self._checkpoint = folder / "checkpoint"
        self._watch = metric
        self._lateness = to_micros(lateness)
        self.late = AppendTable(folder / "late", SCHEMAS[metric.table])
        self.closed = AppendTable(folder / "closed", _WINDOW_SCHEMA)
        self.open = UpsertTable(
            folder / "open", _WINDOW_SCHEMA, ["start", "label"], compact_every=1
        )
        self.seen = UpsertTable(
            folder / "seen",
            "id bigint, batch string, met_at bigint",
            ["id"],
            compact_every=4,
        )

    def start(
        self, records: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        return start_stream(records, self._take_in, self._checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return one row per open or closed window and one per late record."""
        windows = union_all([self.closed.read(), self.open.read()]).withColumn(
            "kind", F.lit("window")
        )
        late_records = self._measured(self.late.read()).selectExpr(
            "'late' AS kind",
            "time AS start",
            "label",
            "id AS first_id",
            "1L AS records",
            "value AS total",
            "1L AS measured",
        )
        return union_all([windows, late_records]).selectExpr(
            "kind",
            "label",
            "timestamp_micros(start) AS event_time",
            "first_id",
            "records",
            "try_divide(total, measured) AS measure",
        )

    def _take_in(self, batch: DataFrame, batch_name: str) -> None:
        if self.open.has(batch_name):
            return
        id_col = self._watch.identifier
        # The window containing the max event time is always still open.
        prev_max_time = self.open.read().agg(F.max("latest")).first()[0]
        seen_ids = self.seen.rows_for(batch.selectExpr(f"{id_col} AS id"), "id").where(
            F.col("batch") != batch_name
        )
        seen_ids = seen_ids.where(
            ~self._is_past(F.col("met_at") + 1, prev_max_time)
        ).selectExpr(f"id AS {id_col}")
        new_records = pinned(
            batch.dropDuplicates([id_col]).join(seen_ids, id_col, "left_anti")
        )
        flagged = pinned(
            self._with_verdicts(self._measured(new_records), prev_max_time)
        )
        max_time = flagged.agg(F.greatest(F.max("time"), F.lit(prev_max_time))).first()[
            0
        ]

        windows = self._merged(self.open.read(), flagged.where("NOT is_late"))
        is_closed = self._is_past(
            F.col("start") + to_micros(self._watch.window), max_time
        )
        late_records = new_records.join(
            flagged.where("is_late").selectExpr(f"id AS {id_col}"), id_col, "left_semi"
        )
        new_ids = flagged.select(
            "id",
            F.lit(batch_name).alias("batch"),
            F.lit(max_time).cast("bigint").alias("met_at"),
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.late.append(late_records, batch_name),
            lambda: self.closed.append(windows.where(is_closed), batch_name),
            lambda: self.seen.upsert(
                new_ids,
                batch_name,
                expired=self._is_past(F.col("met_at") + 1, prev_max_time),
            ),
        )
        # Write the open windows last, so that a retried batch starts from the same watermark and window state.
        self.open.upsert(windows, batch_name, expired=is_closed)

    def _is_past(self, end: Column, max_time: int | None) -> Column:
        """Return whether the watermark (``max_time`` minus the allowed lateness) has reached the exclusive ``end``."""
        return F.lit(False) if max_time is None else end <= max_time - self._lateness

    def _measured(self, records: DataFrame) -> DataFrame:
        metric = self._watch
        columns = (
            metric.identifier,
            F.unix_micros(metric.time),
            metric.label,
            metric.value.cast("bigint"),
        )
        return (
            (parse_messages(records) if "raw_data" in records.columns else records)
            .select(*columns)
            .toDF("id", "time", "label", "value")
        )

    def _with_verdicts(
        self, records: DataFrame, prev_max_time: int | None
    ) -> DataFrame:
        ordered_by_id = partition_for_scans(
            records.withColumn("stream", F.lit(0)), ["stream"], ["id"]
        )
        running_max_time = F.greatest("newest", F.lit(prev_max_time), "time")
        scanned = ordered_by_id.scan(newest=max_preceding(F.col("time"))).rows
        return scanned.select(
            *records.columns,
            (running_max_time - F.col("time") > self._lateness).alias("is_late"),
        )

    def _merged(self, windows: DataFrame, records: DataFrame) -> DataFrame:
        window_duration, slide_duration = (
            f"{to_micros(duration)} microseconds"
            for duration in (self._watch.window, self._watch.slide)
        )
        windowed_records = records.withColumn(
            "window",
            F.window(F.timestamp_micros("time"), window_duration, slide_duration),
        ).selectExpr(
            "unix_micros(window.start)",
            "label",
            "id",
            "1L",
            "value",
            "bigint(value IS NOT NULL)",
            "time",
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("records", "total", "measured")
        ]
        grouped = windows.union(windowed_records).groupBy("start", "label")
        return grouped.agg(
            F.min("first_id").alias("first_id"),
            *sum_exprs,
            F.max("latest").alias("latest"),
        )


def bounded_route_counts(
    folder: Location, lateness: timedelta = ALLOWED_LATENESS
) -> BoundedLatenessMonitor:
    """Build a monitor for scored lead count and mean score per route, in hourly tumbling windows."""
    metric = MetricSpec(
        "scored_leads",
        "message_id",
        "produced_at",
        route_name(),
        get_lead_score(),
        HOUR,
        HOUR,
    )
    return BoundedLatenessMonitor(folder, metric, lateness)


def bounded_failure_shares(
    folder: Location, lateness: timedelta = ALLOWED_LATENESS
) -> BoundedLatenessMonitor:
    """Build a monitor for call count and failure rate per agent, in 15-minute windows sliding every 5 minutes."""
    window_and_slide = timedelta(minutes=15), timedelta(minutes=5)
    return BoundedLatenessMonitor(
        folder,
        MetricSpec(
            "model_calls",
            "call_id",
            "started_at",
            F.col("agent"),
            ~is_successful_call(),
            *window_and_slide,
        ),
        lateness,
    )


def stream_bounded_lateness(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DELIVERIES,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Stream the scored leads and call log through bounded-lateness monitors and return windows and late records.

    ``monitor`` is ``routes``, where ``measure`` is the mean score, or ``failures``, where it is the failure rate
    and only alerting windows are included. A row whose ``kind`` is ``late`` is a single record with its own ``event_time``.
    """
    tables = Tables(spark, data_dir)
    monitors = {
        "routes": (bounded_route_counts, "scored_leads"),
        "failures": (bounded_failure_shares, "model_calls"),
    }
    replay_tasks = [
        partial(
            replayed,
            partial(monitor_factory, lateness=lateness),
            tables.read(table),
            deliveries=deliveries,
        )
        for monitor_factory, table in monitors.values()
    ]
    results = zip(monitors, run_concurrently(spark, *replay_tasks))
    combined = union_all(
        df.select(F.lit(name).alias("monitor"), "*") for name, df in results
    )
    return combined.where(
        "monitor = 'routes' OR kind = 'late' OR records >= 5 AND measure >= 0.25"
    )
