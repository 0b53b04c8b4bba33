"""Preview the campaign routes on the first messages of a live topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.agents.leads import ROUTES
from leadflow.functions.leads import next_step
from leadflow.operators.frames import union_all
from leadflow.sources.outputs import AppendTable
from leadflow.sources.tables import Tables, parse_messages
from leadflow.storage import Location
from leadflow.streaming.replay import DELIVERIES, replayed
from leadflow.streaming.runtime import AVAILABLE_NOW_TRIGGER, Trigger, start_stream

_WHOLE_TOPIC = "*"


class RoutePreview:
    """Selects the first ``limit`` messages of the topic and the first ``limit`` of each route.

    If the limit precedes the route filter (``limit_first``), a route may get no messages; if it follows
    the filter (``filter_first``), the route waits for a matching message. Counts are read from the
    output table, so each limit applies to the whole stream and across restarts. Once all limits are
    reached, micro-batches are no longer read.
    """

    def __init__(self, folder: Location, limit: int = 1):
        self._checkpoint = folder / "checkpoint"
        self._taken = AppendTable(
            folder / "output",
            "taken_for string, step string, message_id bigint, raw_data string",
        )
        self._limit = limit

    def start(
        self, messages: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        steps = parse_messages(messages).select(
            next_step().alias("step"), "message_id", "raw_data"
        )
        return start_stream(steps, self._take, self._checkpoint, trigger)

    def read(self) -> DataFrame:
        placement = F.when(F.col("taken_for") == _WHOLE_TOPIC, "limit_first").otherwise(
            "filter_first"
        )
        routed_df = self._taken.read().where(F.col("step").isin(*ROUTES.values()))
        return routed_df.select(
            F.col("step").alias("route"),
            placement.alias("placement"),
            "message_id",
            "raw_data",
        )

    def _take(self, batch_df: DataFrame, batch_name: str) -> None:
        stored_counts = dict(self._taken.read().groupBy("taken_for").count().collect())
        candidates = {_WHOLE_TOPIC: batch_df} | {
            route: batch_df.where(F.col("step") == route) for route in ROUTES.values()
        }
        preview_dfs = [
            messages.orderBy("message_id")
            .limit(remaining)
            .withColumn("taken_for", F.lit(scope))
            for scope, messages in candidates.items()
            if (remaining := self._limit - stored_counts.get(scope, 0)) > 0
        ]
        if preview_dfs:
            self._taken.append(union_all(preview_dfs), batch_name)


def first_message_preview(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream the scored leads with a limit of one message, applied before and after each route's filter.

    Useful for testing a route at the cost of a single campaign. Returns at most one row per route and
    ``placement``; see :class:`RoutePreview`.
    """
    return replayed(
        RoutePreview,
        Tables(spark, data_dir).read("scored_leads"),
        deliveries=deliveries,
    )
