"""Remove all occurrences of long duplicate substrings, using suffix arrays over shards of the corpus.

Sharding arbitrarily would miss duplicates across shards, so the text is partitioned by winnowed anchors instead:
identical windows select the same anchor, and the passages around all occurrences of an anchor go to the same shard.
Text whose anchors are unique cannot be a duplicate and is skipped. ``induced_sorting`` builds each shard's suffix array,
and a window is a duplicate if the longest common prefix (LCP) with an adjacent suffix is at least the window length.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.anchors import find_shared_seeds, winnow
from leadflow.llm.arrays import (
    TextBuffer,
    mark_run_starts,
    integers,
    merged,
    build_list_array,
    lengths_to_offsets,
    find_runs,
    build_struct_array,
    iter_text_chunks,
    flatten_list_array,
)
from leadflow.llm.documents import (
    DOCUMENT_KEY,
    intermediate_tables,
    select_keyed_texts,
    text_bytes,
    join_findings,
)
from leadflow.llm.external_memory import Workspace
from leadflow.llm.induced_sorting import sort_suffixes
from leadflow.operators.frames import repartition_for_fan_out
from leadflow.operators.joins import lookup_join
from leadflow.session import ship_library
from leadflow.storage import Location, pinned, shared_folder

# Anchors selected at most this many times are grouped by the document segment where they first occur. This shuffles
# near-duplicate passages whole, instead of as overlapping fragments, while keeping the group size bounded.
_FEW_PICKS = 64
_STRETCH_BYTES = 1 << 14
_END, _SEPARATOR, _FIRST_BYTE = range(3)
_DEDUP_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, remaining binary"


def remove_duplicate_spans(
    documents: DataFrame,
    window: int = 200,
    shard_bytes: int = 4 << 20,
    memory_items: int = 1 << 23,
    max_picks: int = 50_000,
    spill_dir: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    Adds ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (``start`` and ``end`` byte offsets) and the
    ``remaining`` bytes, which may contain partial characters. Substrings may overlap, but never cross documents.

    A task ends a shard at a passage group boundary once it reaches ``shard_bytes``. Arrays and queues larger than
    ``memory_items`` spill to ``spill_dir``, which defaults to the shared folder if it is mounted and otherwise to
    Spark's local directory. An anchor selected more than ``max_picks`` times is a hot key that would overload a shard,
    so its windows are counted with a distributed aggregation instead. None of these settings affects the result.

    Null texts are treated as empty. Duplicate rows count as one document, so they do not match each other; texts with
    a null or shared id are ordinary documents. Texts are never truncated. Existing columns with the same name as an
    output column are overwritten.
    """
    if window < 1:
        raise ValueError("a window needs at least one byte")
    spark = documents.sparkSession
    ship_library(spark)
    finder = _DuplicateSpanFinder(
        window, shard_bytes, memory_items, spill_dir or _get_mounted_shared_dir(spark)
    )
    texts = select_keyed_texts(documents)
    with intermediate_tables(spark, "seeds") as materialize:
        segment_key = F.xxhash64(
            "leader.id",
            "leader.version",
            F.expr(f"leader.position div {_STRETCH_BYTES}"),
        )
        is_hot = F.col("picks") > max_picks
        group_key = F.when(
            is_hot | (F.col("picks") > _FEW_PICKS), F.col("anchor")
        ).otherwise(segment_key)
        fragment = F.struct(
            "position",
            "windows",
            group_key.alias("group"),
            is_hot.cast("int").alias("is_hot"),
        )
        seeds = find_shared_seeds(
            texts.mapInArrow(finder.seed, finder.SEEDS), materialize
        )
        candidates = pinned(
            seeds.groupBy(*DOCUMENT_KEY).agg(
                F.sort_array(F.collect_set(fragment)).alias("pieces")
            )
        )

    with intermediate_tables(spark, "passages") as materialize:
        passages = materialize(
            texts.join(candidates, list(DOCUMENT_KEY)).mapInArrow(
                finder.passages, finder.PASSAGES
            )
        )
        grouped_passages = repartition_for_fan_out(
            passages.where("is_hot = 0"), "group"
        ).groupBy("group", "text")
        distinct_passages = grouped_passages.agg(
            F.collect_set(F.struct(*DOCUMENT_KEY, "start")).alias("places")
        ).sortWithinPartitions("group")
        spans = distinct_passages.mapInArrow(finder.repeats, finder.SPANS)
        spans = spans.union(
            _find_spans_by_aggregation(passages.where("is_hot = 1"), window)
        )
        findings = pinned(
            spans.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set(F.struct("start", "end")).alias("spans")
            )
        )

    def build_dedup_result(finding: Column) -> Column:
        return F.arrow_udf(_remove_spans, _DEDUP_RESULT_SCHEMA)(
            text_bytes(), finding["spans"]
        )

    return join_findings(documents, findings, build_dedup_result)


def _get_mounted_shared_dir(spark: SparkSession) -> str | None:
    folder = shared_folder(spark)
    return urlparse(folder).path if Location(spark, folder).is_mounted() else None


def _find_spans_by_aggregation(passages: DataFrame, window: int) -> DataFrame:
    """Find duplicate spans in passages, pre-aggregating duplicates before each shuffle."""
    passage_counts = passages.groupBy("text").agg(
        F.count_distinct(*DOCUMENT_KEY, "start").alias("copies")
    )
    offsets = passage_counts.select(
        "*", F.explode(F.sequence(F.lit(0), F.length("text") - window)).alias("offset")
    )
    windows = offsets.select(
        F.md5("text").alias("passage"),
        "copies",
        "offset",
        F.expr(f"substring(text, offset + 1, {window}) AS bytes"),
    )
    duplicate_windows = (
        windows.groupBy("bytes").agg(F.sum("copies").alias("count")).where("count > 1")
    )
    duplicate_offsets = (
        lookup_join(windows, duplicate_windows, "bytes", how="inner")
        .groupBy("passage")
        .agg(F.collect_list("offset").alias("at"))
    )
    # Only the endpoints of each run of consecutive windows are needed; the n-th start pairs with the n-th end.
    run_starts_sql, run_ends_sql = (
        f"sort_array(array_except(at, transform(at, x -> x + {step})))"
        for step in (1, -1)
    )
    spans = duplicate_offsets.selectExpr(
        "passage",
        f"zip_with({run_starts_sql}, {run_ends_sql}, (first, last) -> (first, last)) AS spans",
    )
    document_spans = lookup_join(
        passages.select(*DOCUMENT_KEY, "start", F.md5("text").alias("passage")),
        spans,
        "passage",
        how="inner",
    )
    return document_spans.select("*", F.inline("spans")).selectExpr(
        *DOCUMENT_KEY, "start + first", f"start + last + {window}"
    )


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    """The byte-level ``mapInArrow`` stages of duplicate span detection."""

    window: int
    shard_bytes: int
    memory_items: int
    spill_dir: str | None

    SEEDS = "id long, version long, anchor long, position int, windows int, hits int"
    PASSAGES = "id long, version long, is_hot long, group long, start long, text binary"
    SPANS = "id long, version long, start long, end long"

    def seed(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield all seeds, each with the ``position`` of its first window."""
        for batch in batches:
            yield from (
                self._seeds(batch[row_slice])
                for row_slice in iter_text_chunks(batch["text"])
            )

    def _seeds(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        # Shorter anchors match by chance more often; longer ones are selected at more positions.
        anchor_length = max(1, 2 * self.window // 5)
        texts = TextBuffer.of(batch["text"])
        priorities = (texts.octets(anchor_length) + np.uint64(1)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        seeds = winnow(
            priorities,
            texts.offsets,
            self.window,
            anchor_length,
            lambda starts: texts.hashes(starts, starts + anchor_length),
        )
        int_columns = {
            "position": seeds.first_window - texts.offsets[seeds.row],
            "windows": seeds.windows,
            "hits": seeds.hits,
        }
        return pa.record_batch(
            {name: batch[name].take(seeds.row) for name in DOCUMENT_KEY}
            | {"anchor": seeds.anchor}
            | {name: values.astype(np.int32) for name, values in int_columns.items()}
        )

    def passages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract each document's candidate passages, merging consecutive overlapping fragments of the same group.

        A window must not appear in two passages, or a shard receiving both would report a false duplicate.
        """
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_chunks(batch["text"])
        ):
            texts = TextBuffer.of(chunk["text"])
            row_idx, fragments = flatten_list_array(chunk["pieces"])
            starts, window_counts, group_keys, is_hot = integers(
                fragments, "position", "windows", "group", "is_hot"
            )
            first_idx, ends = merged(
                starts,
                starts + window_counts + self.window - 1,
                np.cumsum(mark_run_starts(row_idx, group_keys)),
                overlap=1,
            )
            row_idx, starts = row_idx[first_idx], starts[first_idx]
            passages = texts.cut(
                texts.offsets[row_idx] + starts, texts.offsets[row_idx] + ends
            ).to_arrow()
            yield pa.record_batch(
                {name: chunk[name].take(row_idx) for name in DOCUMENT_KEY}
                | {
                    "is_hot": is_hot[first_idx],
                    "group": group_keys[first_idx],
                    "start": starts,
                    "text": passages,
                }
            )

    def repeats(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans for every occurrence of each distinct passage. Input must be sorted by group."""
        workspace = Workspace(
            self.spill_dir or os.environ["SPARK_LOCAL_DIRS"].split(",")[0],
            self.memory_items,
        )
        for _, shard_chunks in groupby(self._numbered_by_shard(batches), itemgetter(0)):
            yield self._repeats_in_shard(map(itemgetter(1), shard_chunks), workspace)

    def _numbered_by_shard(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Yield ``(shard_id, chunk)`` pairs. A full shard extends to the end of its last group, so groups are never split."""
        shard_id, shard_size, last_group_key = 0, 0, None
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_chunks(batch["text"])
        ):
            group_keys = chunk["group"].to_numpy()
            if shard_size >= self.shard_bytes and group_keys[-1] != last_group_key:
                split_idx = int(group_keys.searchsorted(last_group_key, "right"))
                yield shard_id, chunk[:split_idx]
                shard_id = shard_id + 1
                shard_size = 0
                chunk = chunk[split_idx:]
            yield shard_id, chunk
            shard_size = shard_size + len(TextBuffer.of(chunk["text"]).data)
            last_group_key = group_keys[-1]

    def _repeats_in_shard(
        self, chunks: Iterable[pa.RecordBatch], workspace: Workspace
    ) -> pa.RecordBatch:
        all_occurrences, all_lengths = [], []

        def encode_chunk(chunk: pa.RecordBatch) -> np.ndarray:
            passages = TextBuffer.of(chunk["text"])
            all_occurrences.append(pa.concat_arrays([chunk["places"]]))
            all_lengths.append(passages.lengths)
            return np.insert(
                passages.data + np.int16(_FIRST_BYTE), passages.offsets[1:], _SEPARATOR
            )

        text = workspace.collect(
            chain(map(encode_chunk, chunks), [np.array([_END])]), np.int16
        )
        lengths = np.concatenate(all_lengths)
        offsets = lengths_to_offsets(lengths + 1)
        passage_idx, starts, ends = self._repeated_spans(text, offsets, workspace)

        # A passage with multiple occurrences is a duplicate in full; the rest use the spans from the suffix array.
        parent_idx, occurrences = flatten_list_array(pa.concat_arrays(all_occurrences))
        duplicate_idx = np.flatnonzero(np.bincount(parent_idx)[parent_idx] > 1)
        occurrences = occurrences.take(
            np.concatenate((parent_idx.searchsorted(passage_idx), duplicate_idx))
        )
        [base_offsets] = integers(occurrences, "start")
        starts = np.concatenate((starts, np.zeros_like(duplicate_idx)))
        ends = np.concatenate((ends, lengths[parent_idx[duplicate_idx]]))
        return pa.record_batch(
            {name: occurrences.field(name) for name in DOCUMENT_KEY}
            | {"start": base_offsets + starts, "end": base_offsets + ends}
        )

    def _repeated_spans(
        self, text: np.ndarray, offsets: np.ndarray, workspace: Workspace
    ) -> np.ndarray:
        """Return the passage index, start and end of each run of duplicate windows contained within a passage."""
        suffix_array, lcp = sort_suffixes(
            text, _FIRST_BYTE + 256, self.window, workspace
        )
        is_duplicate = workspace.zeros(len(text), bool)
        for block in workspace.blocks(len(text)):
            is_duplicate[
                suffix_array[block][
                    np.maximum(lcp[block], lcp[1:][block]) >= self.window
                ]
            ] = True

        spans = []
        for block in workspace.blocks(len(text)):
            starts = np.flatnonzero(is_duplicate[block]) + block.start
            passage_idx = offsets.searchsorted(starts, "right") - 1
            in_passage = starts + self.window < offsets[passage_idx + 1]
            passage_idx, starts = (
                passage_idx[in_passage],
                (starts - offsets[passage_idx])[in_passage],
            )
            first_idx, run_lengths = find_runs(
                passage_idx, starts - np.arange(len(starts))
            )
            spans.append(
                (
                    passage_idx[first_idx],
                    starts[first_idx],
                    starts[first_idx] + run_lengths + self.window - 1,
                )
            )
        return np.concatenate(spans, axis=1)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_in_chunk(TextBuffer.of(texts[row_slice]), spans[row_slice])
            for row_slice in iter_text_chunks(texts)
        ]
    )


def _remove_spans_in_chunk(texts: TextBuffer, spans_by_row: pa.Array) -> pa.StructArray:
    row_idx, spans = flatten_list_array(spans_by_row)
    starts, ends = integers(spans, "start", "end")
    first_idx, ends = merged(starts, ends, row_idx)
    row_idx = row_idx[first_idx]
    starts = starts[first_idx]
    remaining = texts.without(
        texts.offsets[row_idx] + starts, texts.offsets[row_idx] + ends
    )
    return build_struct_array(
        n_bytes=texts.lengths,
        n_removed=texts.lengths - remaining.lengths,
        spans=build_list_array(
            row_idx, len(spans_by_row), build_struct_array(start=starts, end=ends)
        ),
        remaining=remaining.to_arrow(),
    )
