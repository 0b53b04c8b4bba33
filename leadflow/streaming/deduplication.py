"""Streaming deduplication for sources with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions.text import digest
from leadflow.sources.outputs import AppendTable
from leadflow.sources.tables import MESSAGE_SCHEMA, Tables
from leadflow.storage import Location
from leadflow.streaming.replay import DELIVERIES, replayed
from leadflow.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    with_optional_watermark,
    start_stream,
)


def first_copies(
    stream: DataFrame, key_col: str, time_col: str, lateness: timedelta | None = None
) -> DataFrame:
    """Deduplicate a stream to one row per non-null key. State is retained for ``lateness``, or indefinitely by default.

    Spark's stateful deduplication shuffles every duplicate to the task that owns its key. Deduplicating
    each Arrow batch first prevents a hot key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch[key_col]), value_set=batch[key_col])
            )

    pre_deduplicated = with_optional_watermark(
        stream.dropna(subset=[key_col]).mapInArrow(deduplicate_batches, stream.schema),
        time_col,
        lateness,
    )
    return (
        pre_deduplicated.dropDuplicates([key_col])
        if lateness is None
        else pre_deduplicated.dropDuplicatesWithinWatermark([key_col])
    )


class RedeliveryDeduplicator:
    """Deduplicates messages by payload. Only the payload digest, ``record_id``, is kept in state."""

    def __init__(self, folder: Location, lateness: timedelta | None = None):
        self._checkpoint = folder / "checkpoint"
        self._output = AppendTable(
            folder / "output", f"{MESSAGE_SCHEMA}, record_id string"
        )
        self._lateness = lateness

    def start(
        self, messages: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        records = messages.withColumn("record_id", digest("raw_data"))
        deduplicated = first_copies(records, "record_id", "produced_at", self._lateness)
        return start_stream(
            deduplicated, self._output.append, self._checkpoint, trigger
        )

    def read(self) -> DataFrame:
        return self._output.read().select("record_id", "raw_data", "message_id")


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream the scored leads and drop redeliveries, so that no lead gets a campaign twice.

    Returns one row per distinct payload (exact match), with the ID of the retained message.
    """
    return replayed(
        RedeliveryDeduplicator,
        Tables(spark, data_dir).read("scored_leads"),
        deliveries=deliveries,
    )
