"""Shared helpers to start, name and await streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leadflow.session import overridden
from leadflow.storage import Location, unique_name

Trigger = Mapping[str, object]

# Either process the available data and stop, or keep running at a fixed interval.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
PROCESSING_TIME_TRIGGER: Trigger = {"processingTime": "5 seconds"}

# State that is never evicted by a watermark must be stored on disk, not on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, the default checkpoint file manager spawns several processes per committed file.
_MOUNTED_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def with_optional_watermark(
    stream_df: DataFrame, event_time_col: str, lateness: timedelta | None
) -> DataFrame:
    """Add a watermark so Spark can drop state and rows more than ``lateness`` behind; None retains everything."""
    return (
        stream_df
        if lateness is None
        else stream_df.withWatermark(
            event_time_col, f"{lateness.total_seconds():f} seconds"
        )
    )


def start_stream(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, str], bool | None],
    checkpoint: Location,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_fn`` with each micro-batch and its batch name.

    The name is stable when a batch is retried after a crash, and unique across all batches and
    queries. A sink can use it as an idempotency key to write each batch exactly once.
    ``write_fn`` returns ``False`` if it skipped a batch without reading it.
    """
    spark = stream_df.sparkSession
    consumer_id = (checkpoint / "consumer").remember(unique_name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if write_fn(batch_df, f"{consumer_id}-{batch_id:010d}") is False:
            # The sink already has this batch, but Spark only updates its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .queryName(checkpoint.path)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
    )
    defaults = _STATE_SETTINGS | (_MOUNTED_SETTINGS if checkpoint.is_mounted() else {})
    with overridden(
        spark, {key: spark.conf.get(key, default) for key, default in defaults.items()}
    ):
        return writer.start()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
