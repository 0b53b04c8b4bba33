"""Model tool calls, executed in bulk by joining requests against lookup tables."""

from __future__ import annotations

import hashlib
import json
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.documents import get_string, with_parsed_json
from leadflow.functions.text import lookup_constant
from leadflow.operators.buckets import (
    build_key_filter,
    bucket_count,
    bucket_id,
    write_buckets,
)
from leadflow.operators.frames import union_all
from leadflow.operators.joins import (
    LARGE_TABLE_BYTES,
    get_broadcast_threshold,
    lookup_join,
    prefilter_by_keys,
)
from leadflow.statuses import OK
from leadflow.storage import (
    Location,
    OwnedFolder,
    RunFolder,
    create_staging_folder,
    pinned,
)

UNKNOWN_TOOL = "unknown_tool"
BAD_ARGUMENTS = "bad_arguments"

# Retention period for a superseded lookup snapshot, since an in-flight batch may have to
# reread it after executor loss.
_GRACE = timedelta(hours=12)
_UNKNOWN_SIZE = (1 << 63) - 1


@dataclass(frozen=True)
class Lookup:
    """A keyed lookup that provides one field of a tool's result.

    ``key`` derives a string join key from a request's parsed arguments. ``table`` builds one row per
    ``key``, with single-line JSON in ``value``. Unmatched keys return ``default``.
    """

    name: str
    key: Callable[[Column], Column]
    table: Callable[[], DataFrame]
    default: object = None


@dataclass(frozen=True)
class Tool:
    """A tool with string ``parameters``. Its result is a JSON object with one entry per lookup.

    A request is valid if it supplies the parameters in ``needs``, even if others are missing.
    """

    name: str
    description: str
    parameters: Sequence[str]
    needs: Sequence[str]
    lookups: Sequence[Lookup]

    def declaration(self) -> dict:
        """Return the tool schema that is sent to the model."""
        return {
            "name": self.name,
            "description": self.description,
            "parameters": {
                "type": "object",
                "properties": {
                    parameter: {"type": "string"} for parameter in self.parameters
                },
                "required": list(self.parameters),
                "additionalProperties": False,
            },
        }

    def sources(self) -> dict[str, Lookup]:
        """Return the lookups keyed by qualified name (``tool.lookup``), which is unique across tools."""
        return {f"{self.name}.{part.name}": part for part in self.lookups}


class _Snapshot(NamedTuple):
    """A point-in-time snapshot of the lookup tables. Both fields are encoded in its directory name."""

    written_at_ns: int
    buckets: int

    @property
    def name(self) -> str:
        return f"{self.written_at_ns}-{self.buckets}"

    def age(self) -> timedelta:
        return timedelta(seconds=(time.time_ns() - self.written_at_ns) / 1e9)


class _LookupTables:
    """The union of the tools' lookup tables, with columns ``source``, ``key`` and ``value``.

    Snapshots are partitioned by source and bucket, so reads scale with a batch's requests rather than table size.
    """

    def __init__(self, tools: Sequence[Tool], cache_ttl: timedelta | None):
        self._sources = {
            source: part for tool in tools for source, part in tool.sources().items()
        }
        self._keep_for = cache_ttl
        self._lock = threading.Lock()
        self._home: Location | None = None
        self._in_use: tuple[_Snapshot, DataFrame, int] | None = None
        self._written: list[tuple[_Snapshot, OwnedFolder]] = []

    def keep_in(self, cache_dir: Location) -> None:
        if self._home is None:
            self._home = (
                cache_dir
                / hashlib.sha256(
                    json.dumps(sorted(self._sources)).encode()
                ).hexdigest()[:16]
            )

    def refresh(self) -> None:
        """Load or write a fresh snapshot if caching is enabled and the active one is missing or expired."""
        with self._lock:
            if self._keep_for is None or (
                self._in_use and self._in_use[0].age() < self._keep_for
            ):
                return
            snapshot_names = (
                [name for name in self._home.children() if name[0].isdigit()]
                if self._home
                else []
            )
            snapshot = max(
                (_Snapshot(*map(int, name.split("-"))) for name in snapshot_names),
                default=None,
            )
            if snapshot is None or snapshot.age() >= self._keep_for:
                snapshot = self._write()
            snapshot_dir = self._home / snapshot.name
            lookup_df = snapshot_dir.spark.read.schema(
                "key string, value string, source string, bucket int"
            ).parquet(snapshot_dir.path)
            self._in_use = snapshot, lookup_df, snapshot_dir.size()

    def rows_for(self, keys_df: DataFrame, sources: list[str]) -> DataFrame:
        """Return rows from ``sources``, including at least all rows that match a key in ``keys_df``."""
        predicate = F.col("source").isin(sources)
        if self._in_use is None:
            return self._build().where(predicate)
        snapshot, lookup_df, size_bytes = self._in_use
        if snapshot.buckets > 1:
            keys_df = pinned(keys_df.select("source", "key").dropna().distinct())
            source_buckets = (
                keys_df.groupBy("source")
                .agg(F.collect_set(bucket_id("key", snapshot.buckets)))
                .collect()
            )
            partition_filters = (
                (F.col("source") == source)
                & F.expr(f"bucket IN ({', '.join(map(str, buckets))})")
                for source, buckets in source_buckets
            )
            predicate = reduce(or_, partition_filters, F.lit(False)) & build_key_filter(
                keys_df, "key"
            )
        lookup_df = lookup_df.where(predicate).drop("bucket")
        if size_bytes <= min(
            get_broadcast_threshold(lookup_df.sparkSession), LARGE_TABLE_BYTES
        ):
            return lookup_df
        # Prefilter to avoid shuffling the full snapshot for every batch. Sources share keys, so each key is sent once.
        return prefilter_by_keys(lookup_df, keys_df, "key")

    def _write(self) -> _Snapshot:
        lookup_df = self._build()
        self.keep_in(RunFolder(lookup_df.sparkSession, "tools"))
        staging_dir = create_staging_folder(self._home)
        num_buckets = bucket_count(
            lookup_df.sparkSession,
            _estimate_input_bytes(lookup_df) // len(self._sources),
        )
        write_buckets(lookup_df, staging_dir, "key", num_buckets, "source")
        snapshot = _Snapshot(time.time_ns(), num_buckets)
        self._written.append(
            (snapshot, staging_dir.publish_as(self._home / snapshot.name))
        )
        while len(self._written) > 1 and self._written[1][0].age() >= _GRACE:
            self._written.pop(0)[1].discard()
        return snapshot

    def _build(self) -> DataFrame:
        return union_all(
            part.table().withColumn("source", F.lit(source))
            for source, part in self._sources.items()
        )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables from plan statistics, ignoring unknown sizes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


class Toolbox:
    """The tools that an agent may call.

    If ``cache_ttl`` is set, the lookup tables are materialized and reused until it expires, so that a
    stream does not re-aggregate its source tables for every micro-batch.
    """

    def __init__(self, tools: Sequence[Tool], cache_ttl: timedelta | None = None):
        self.tools = {tool.name: tool for tool in tools}
        if not tools or len(self.tools) != len(tools):
            raise ValueError("a toolbox needs at least one tool, and no name twice")
        self._tables = _LookupTables(tools, cache_ttl)

    def only(self, *names: str) -> Toolbox:
        """Return a toolbox with only the named tools, sharing the same lookup tables."""
        subset = Toolbox([self.tools[name] for name in names])
        subset._tables = self._tables
        return subset

    def declarations(self) -> list[dict]:
        return [tool.declaration() for tool in self.tools.values()]

    def keep_in(self, cache_dir: Location) -> None:
        """Store lookup snapshots in ``cache_dir`` for reuse after a restart. No-op if a location is already set."""
        self._tables.keep_in(cache_dir)

    def with_value(self, df: DataFrame, source: str, key: Column) -> DataFrame:
        """Add the JSON ``value`` for each row's key from ``source`` (``tool.lookup``), or null if unmatched."""
        self.prepare()
        keyed_df = df.withColumns({"source": F.lit(source), "key": key})
        return lookup_join(
            keyed_df, self._tables.rows_for(keyed_df, [source]), "source", "key"
        ).drop("source", "key")

    def prepare(self) -> None:
        """Refresh the cached lookup tables before a batch of conversations."""
        self._tables.refresh()

    def look_up(self, df: DataFrame, id_col: str, requests: Column) -> DataFrame:
        """Return one row per request and lookup, using a single join regardless of the number of tools.

        Columns include ``id_col``, a zero-based ``request_no``, ``request``, ``status`` and ``value``. A request
        with an unknown tool or missing required arguments yields one row with an error status and a null value.
        """
        requests_df = df.select(id_col, F.posexplode(requests)).toDF(
            id_col, "request_no", "request"
        )
        keyed_df = (
            with_parsed_json(requests_df, "arguments", F.col("request.arguments"))
            .select(
                id_col,
                "request_no",
                "request.id",
                "request.name",
                F.posexplode_outer(self._parts),
            )
            .selectExpr(
                id_col,
                "request_no",
                "struct(id, name) AS request",
                "pos AS part_no",
                "col.*",
            )
        )
        error_status = F.when(
            F.col("request.name").isin(*self.tools), BAD_ARGUMENTS
        ).otherwise(UNKNOWN_TOOL)
        default = self._by_source(lambda tool, part: json.dumps(part.default))
        lookup_df = self._tables.rows_for(
            keyed_df,
            [source for tool in self.tools.values() for source in tool.sources()],
        )
        return lookup_join(keyed_df, lookup_df, "source", "key").withColumns(
            {
                "status": F.nvl2("source", F.lit(OK), error_status),
                "value": F.coalesce("value", default),
            }
        )

    def serve(
        self, df: DataFrame, id_col: str, requests: Column, num_partitions: int
    ) -> DataFrame:
        """Execute each row's tool requests, partitioning the output by ``id_col`` into ``num_partitions``.

        For each row with requests, returns ``id_col``, the ``results`` as JSON strings in request
        order, and ``refusal``, the error for the first rejected request, if any.
        """
        # Concatenating a row's fragments in order produces its results as newline-delimited JSON.
        prefix = self._by_source(_json_entry_prefix)
        suffix = self._by_source(
            lambda tool, part: "}\n" if part is tool.lookups[-1] else ""
        )
        json_lines = F.expr("array_join(sort_array(collect_list(piece)).text, '')")
        return (
            self.look_up(df, id_col, requests)
            .withColumn("text", F.concat(prefix, "value", suffix))
            .selectExpr(
                id_col,
                "struct(request_no, part_no, text) AS piece",
                f"if(status = '{OK}', NULL, (request_no, concat_ws(': ', status, request.name) AS text)) AS refused",
            )
            # Repartition first to avoid a map-side partial aggregation that would not reduce the data.
            .repartition(num_partitions, id_col)
            .groupBy(id_col)
            .agg(
                F.array_remove(F.split(json_lines, "\n"), "").alias("results"),
                F.expr("min(refused).text AS refusal"),
            )
        )

    @cached_property
    def _parts(self) -> Column:
        """The ``source`` and ``key`` of each lookup for a request, or null if the request is invalid."""
        arguments = F.col("arguments")
        tool_name = F.col("request.name")
        cases = []
        for tool in self.tools.values():
            has_required_args = F.isnotnull(
                F.concat(
                    *[get_string(arguments, parameter) for parameter in tool.needs]
                )
            )
            lookup_keys = [
                F.struct(F.lit(source), part.key(arguments))
                for source, part in tool.sources().items()
            ]
            cases.append(
                F.when(
                    (tool_name == tool.name) & has_required_args, F.array(*lookup_keys)
                )
            )
        return F.coalesce(*cases).cast("array<struct<source:string,key:string>>")

    def _by_source(self, value_fn: Callable[[Tool, Lookup], str]) -> Column:
        """Map the ``source`` column to the string literal that ``value_fn`` returns for that lookup."""
        mapping = {
            source: value_fn(tool, part)
            for tool in self.tools.values()
            for source, part in tool.sources().items()
        }
        return lookup_constant(F.col("source"), mapping)


def _json_entry_prefix(tool: Tool, part: Lookup) -> str:
    delimiter = "{" if part is tool.lookups[0] else ","
    return f"{delimiter}{json.dumps(part.name)}:"
