"""Replay stored tables through a streaming job to backfill its output or test it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.session import SHUFFLE_PARTITIONS, overridden
from leadflow.sources.loads import build_load_filters
from leadflow.sources.outputs import AppendTable
from leadflow.storage import Location, RunFolder, unique_name
from leadflow.streaming.runtime import await_queries

DELIVERIES = 3

# Every micro-batch opens and commits one state store per partition, so small replays use few partitions.
_BYTES_PER_STATE_PARTITION = 1 << 20


class StreamJob(Protocol):
    """A streaming job that stores its checkpoint and output in one folder."""

    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start or resume the query. By default it stops after processing all available data."""

    def read(self) -> DataFrame:
        """Return the result for all data processed so far."""


def replay_in_batches(
    df: DataFrame, order_col: str, deliveries: int, input_table: AppendTable
) -> Iterator[int]:
    """Append ``df`` to ``input_table`` in consecutive batches, yielding after each. Rows are written only once."""
    conditions = build_load_filters(df, order_col, deliveries)
    partition_col = F.coalesce(
        *[
            F.when(condition, batch_index)
            for batch_index, condition in enumerate(conditions)
        ]
    )
    staging_dir = input_table.location / f"_replay-{unique_name()}"
    df.withColumn("part", partition_col).write.partitionBy("part").parquet(
        staging_dir.path
    )
    for batch_index in range(deliveries):
        partition_dir = staging_dir / f"part={batch_index}"
        if partition_dir.exists():
            partition_dir.move_to(input_table.folder_of(f"replay-{batch_index:04d}"))
        yield batch_index


def replayed(
    make_job: Callable[[Location], StreamJob],
    *inputs: DataFrame,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay ``inputs``, each ordered by its first column, through a new job and return its result.

    The job stops after every batch and restarts for the next, so it resumes from its checkpoint
    each time, as a scheduled production run would.
    """
    folder = RunFolder(inputs[0].sparkSession, "replay")
    job = make_job(folder)
    input_tables = [
        AppendTable(folder / f"input-{index}", df.schema.toNullable().toDDL())
        for index, df in enumerate(inputs)
    ]
    streams = [table.stream().drop("delivery") for table in input_tables]
    for _ in zip(
        *[
            replay_in_batches(df, df.columns[0], deliveries, table)
            for df, table in zip(inputs, input_tables)
        ]
    ):
        with overridden(
            folder.spark, {SHUFFLE_PARTITIONS: str(_state_partitions(input_tables))}
        ):
            query = job.start(*streams)
        await_queries([query])
    return job.read()


def _state_partitions(input_tables: Sequence[AppendTable]) -> int:
    max_partitions = int(input_tables[0].location.spark.conf.get(SHUFFLE_PARTITIONS))
    return min(
        max_partitions,
        2
        + sum(table.location.size() for table in input_tables)
        // _BYTES_PER_STATE_PARTITION,
    )
