"""Idempotent Parquet sinks: writes can be retried after a crash without duplicating or losing rows."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.buckets import (
    build_key_filter,
    bucket_count,
    get_affected_buckets,
    write_buckets,
)
from leadflow.operators.frames import empty_dataframe
from leadflow.operators.joins import LARGE_TABLE_BYTES, prefilter_by_keys
from leadflow.operators.ranking import first_per_key
from leadflow.storage import Location, OwnedFolder, create_staging_folder, pinned

# Batch names from the same stream differ only in an increasing ten-digit suffix.
BATCH_SUFFIX_PATTERN = r"-[0-9]{10}$"
_STATE_FILE = "_state.json"


def validate_batch_name(name: str) -> str:
    """Validate that a delivery or load name is safe to use in a path."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
        raise ValueError(f"{name!r} may hold only letters, digits, '_' and '-'")
    return name


def latest_batch_per_stream(names: Iterable[str]) -> dict[str, str]:
    """Map each stream prefix to its latest batch, its high-water mark. Names without a suffix map to themselves."""
    return {re.sub(BATCH_SUFFIX_PATTERN, "-", name): name for name in sorted(names)}


class AppendTable:
    """An append-only table of named batches (deliveries), each committed exactly once by an atomic rename.

    Supports concurrent writers and streaming readers.
    Reads include the batch name in the ``delivery`` partition column.
    """

    def __init__(self, location: Location, schema: str):
        self.location = location.make_folder()
        self._schema = f"{schema}, delivery string"

    def deliveries(self) -> list[str]:
        return _list_partition_values(self.location, "delivery")

    def folder_of(self, delivery: str) -> Location:
        return self.location / f"delivery={validate_batch_name(delivery)}"

    def append(self, df: DataFrame, delivery: str) -> bool:
        """Append a delivery unless it already exists. Return whether it was written."""
        if self.folder_of(delivery).exists():
            return False
        self.add_new(df, delivery)
        return True

    def add_new(self, df: DataFrame, delivery: str) -> OwnedFolder:
        """Write a new delivery and return its partition directory. Fail if it already exists."""
        staging_dir = create_staging_folder(self.location)
        df.write.parquet(staging_dir.path)
        return staging_dir.publish_as(self.folder_of(delivery))

    def read(self, *deliveries: str) -> DataFrame:
        """Read the given deliveries, or all committed deliveries by default."""
        return _read_partitions(
            self.location,
            map(self.folder_of, deliveries or self.deliveries()),
            self._schema,
        )

    def stream(self, **options: str) -> DataFrame:
        return (
            self.location.spark.readStream.schema(self._schema)
            .options(**options)
            .parquet(self.location.path)
        )


class _BucketSegment(NamedTuple):
    """The data that one table version wrote to one bucket."""

    version: int
    bucket: int
    size: int


class _TableState(NamedTuple):
    """Table metadata as of one version: the committed loads and the live segments, oldest first."""

    version: int = 0
    buckets: int = 1
    loads: Sequence[str] = ()
    pieces: Sequence[_BucketSegment] = ()


class UpsertTable:
    """A single-writer, merge-on-read table with one row per key, updated by named loads.

    Each load writes only its changed rows to a new version directory, and readers take the latest version of each
    key. The directory is committed by an atomic rename and records the loads applied so far, so partial loads are
    never visible and replayed loads are skipped.

    Rows are bucketed by the first key column, which must be non-null, and a load reads and writes only the affected
    buckets. Once a bucket has ``compact_every`` segments, similarly sized ones are compacted as part of the load.
    The table is fully rewritten only when it has doubled and needs more buckets. Versions written by this instance
    are retained for ``compact_every`` loads after they were last referenced, giving in-flight reads time to finish.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self.location = location
        self._schema = f"{schema}, version bigint, bucket int"
        self._keys = list(keys)
        self._compact_every = compact_every
        self._written: dict[int, OwnedFolder] = {}
        self._last_needed: dict[int, int] = {}

    def loads(self) -> list[str]:
        """Return the sorted names of committed loads, listing only the latest batch of each stream."""
        return list(self._state().loads)

    def has(self, load_name: str) -> bool:
        return _is_load_committed(load_name, self._state().loads)

    def read(self) -> DataFrame:
        segments = self._state().pieces
        return self._latest(self._rows_of(segments), segments)

    def rows_for(self, keys_df: DataFrame, *keys: str) -> DataFrame:
        """Return the stored rows that match ``keys_df`` on ``keys``, which must include the first key column."""
        state = self._state()
        affected_buckets = set(
            get_affected_buckets(keys_df, self._keys[0], state.buckets)
        )
        segments = [
            segment for segment in state.pieces if segment.bucket in affected_buckets
        ]
        df = self._rows_of(segments)
        if sum(segment.size for segment in segments) > LARGE_TABLE_BYTES:
            df = prefilter_by_keys(
                df.where(build_key_filter(keys_df, self._keys[0])), keys_df, *keys
            )
        matched_df = df.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")
        return self._latest(matched_df.select(*df.columns), segments)

    def upsert(
        self, df: DataFrame, load_name: str, expired: Column | None = None
    ) -> bool:
        """Upsert rows, which must have unique keys. Return False if the load was already committed.

        Rows matching ``expired`` are dropped from all data written. If a row matches, its earlier versions must too.
        """
        state = self._state()
        if _is_load_committed(validate_batch_name(load_name), state.loads):
            return False
        version = state.version + 1
        table_bytes = sum(segment.size for segment in state.pieces)
        if bucket_count(df.sparkSession, table_bytes) > state.buckets:
            # New buckets start half full, so the table can double before it needs rebucketing.
            num_buckets, to_compact = (
                bucket_count(df.sparkSession, 2 * table_bytes),
                state.pieces,
            )
        else:
            num_buckets, to_compact = state.buckets, self._due_for_merging(state.pieces)
            if to_compact and num_buckets > 1:
                df = pinned(df)
                affected_buckets = set(
                    get_affected_buckets(df, self._keys[0], num_buckets)
                )
                to_compact = [
                    segment
                    for segment in to_compact
                    if segment.bucket in affected_buckets
                ]
        if to_compact:
            combined_df = df.withColumn("version", F.lit(version)).unionByName(
                self._rows_of(to_compact)
            )
            df = first_per_key(combined_df, self._keys, [F.desc("version")]).drop(
                "version"
            )

        staging_dir = create_staging_folder(self.location)
        write_buckets(
            df if expired is None else df.where(~expired),
            staging_dir,
            self._keys[0],
            num_buckets,
        )
        new_segments = (
            _BucketSegment(
                version, int(bucket), (staging_dir / f"bucket={bucket}").size()
            )
            for bucket in _list_partition_values(staging_dir, "bucket")
        )
        loads = list(latest_batch_per_stream([*state.loads, load_name]).values())
        state = _TableState(
            version,
            num_buckets,
            loads,
            sorted({*state.pieces, *new_segments}.difference(to_compact)),
        )
        (staging_dir / _STATE_FILE).write_bytes(json.dumps(state._asdict()).encode())
        self._written[version] = staging_dir.publish_as(
            self.location / f"version={version}"
        )
        self._release(state)
        return True

    def merge(
        self, df: DataFrame, load_name: str, combine: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Merge ``df`` into the table. ``combine`` must reduce rows with the table's schema to one per key.

        ``df`` is evaluated more than once, so checkpoint it if it is expensive to compute.
        """
        return self.upsert(
            combine(df.unionByName(self.rows_for(df, *self._keys))), load_name
        )

    def _state(self) -> _TableState:
        latest_version = max(
            map(int, _list_partition_values(self.location, "version")), default=0
        )
        if not latest_version:
            return _TableState()
        state = _TableState(
            **json.loads(
                (self.location / f"version={latest_version}" / _STATE_FILE).read_bytes()
            )
        )
        return state._replace(
            pieces=[_BucketSegment(*segment) for segment in state.pieces]
        )

    def _due_for_merging(
        self, segments: Sequence[_BucketSegment]
    ) -> list[_BucketSegment]:
        """Select segments for size-tiered compaction from each bucket with at least ``compact_every`` segments.

        Take the two newest, then older ones, stopping at a segment over twice the total size selected so far.
        """
        by_bucket: dict[int, list[_BucketSegment]] = {}
        for segment in reversed(segments):
            by_bucket.setdefault(segment.bucket, []).append(segment)
        to_compact = []
        for bucket_segments in (
            group for group in by_bucket.values() if len(group) >= self._compact_every
        ):
            selected_bytes = 0
            for i, segment in enumerate(bucket_segments):
                if i > 1 and segment.size > 2 * selected_bytes:
                    break
                to_compact.append(segment)
                selected_bytes += segment.size
        return to_compact

    def _release(self, state: _TableState) -> None:
        live_versions = {state.version, *(segment.version for segment in state.pieces)}
        self._last_needed.update(
            dict.fromkeys(live_versions & self._written.keys(), state.version)
        )
        for version, last_referenced in list(self._last_needed.items()):
            if state.version - last_referenced > self._compact_every:
                self._written.pop(version).discard()
                del self._last_needed[version]

    def _rows_of(self, segments: Iterable[_BucketSegment]) -> DataFrame:
        partition_dirs = (
            self.location / f"version={segment.version}/bucket={segment.bucket}"
            for segment in segments
        )
        return _read_partitions(self.location, partition_dirs, self._schema).drop(
            "bucket"
        )

    def _latest(self, df: DataFrame, segments: Sequence[_BucketSegment]) -> DataFrame:
        if len({segment.bucket for segment in segments}) < len(segments):
            df = first_per_key(df, self._keys, [F.desc("version")])
        return df.drop("version")


def _is_load_committed(load_name: str, latest_loads: Sequence[str]) -> bool:
    return latest_batch_per_stream(
        [*latest_loads, load_name]
    ) == latest_batch_per_stream(latest_loads)


class DailyTable:
    """A table partitioned by ``produced_on``, where each run replaces only its own date partitions.

    Each run commits a new directory of partitions by an atomic rename, and readers take each date
    from the latest run that contains it. Files are never overwritten, so a failed run has no
    effect and in-flight reads remain valid.
    """

    def __init__(self, location: Location, schema: str):
        self.location = location
        self._schema = f"{schema}, run int, produced_on date"

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Replace the partitions for ``days`` with ``df``. Days with no rows become empty partitions."""
        staging_dir = create_staging_folder(self.location)
        # Rebalancing avoids small files while still splitting partitions that are too large for one task.
        df.hint("rebalance", "produced_on").write.partitionBy("produced_on").parquet(
            staging_dir.path
        )
        for empty_partition in {f"produced_on={day}" for day in days}.difference(
            staging_dir.children()
        ):
            (staging_dir / empty_partition).make_folder()
        staging_dir.move_to(self.location / f"run={max(self._runs(), default=0) + 1}")

    def read(self) -> DataFrame:
        latest_partitions = {
            day: self.location / f"run={run}/produced_on={day}"
            for run in self._runs()
            for day in _list_partition_values(
                self.location / f"run={run}", "produced_on"
            )
        }
        return _read_partitions(
            self.location, latest_partitions.values(), self._schema
        ).drop("run")

    def _runs(self) -> list[int]:
        return sorted(map(int, _list_partition_values(self.location, "run")))


def _list_partition_values(directory: Location, column: str) -> list[str]:
    """List the partition values of the ``column=value`` subdirectories."""
    return [
        name.removeprefix(f"{column}=")
        for name in directory.children()
        if name.startswith(f"{column}=")
    ]


def _read_partitions(
    table_dir: Location, partition_dirs: Iterable[Location], schema: str
) -> DataFrame:
    """Read the given partitions. Explicit paths stop Spark from reusing a stale scan of the same table."""
    paths = [directory.path for directory in partition_dirs]
    if not paths:
        return empty_dataframe(table_dir.spark, schema)
    return (
        table_dir.spark.read.schema(schema)
        .option("basePath", table_dir.path)
        .parquet(*paths)
    )
