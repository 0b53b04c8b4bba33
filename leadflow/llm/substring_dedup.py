"""Deduplicate substrings across a corpus using seed-and-extend matching.

1. Join documents on winnowed anchors. Each seed is paired only with the first occurrence of its anchor, so a
   passage shared by a million documents produces only a million pairs.
2. Fetch one excerpt of the earlier document for seeds on the same diagonal (same document pair and word offset).
   Extend the seeds word by word in both directions, and keep matches that are at least one window long.
3. A window that differs from the first occurrence of its anchor may still equal another unmatched window. Match
   these few remaining windows by 128-bit fingerprint so that no duplicate is missed.
4. Merge contiguous matches into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.anchors import Seeds, find_shared_seeds, winnow
from leadflow.llm.arrays import (
    TextBuffer,
    WordSpans,
    mark_run_starts,
    integers,
    merged,
    build_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    build_struct_array,
    iter_text_chunks,
    flatten_list_array,
    hash_windows,
)
from leadflow.llm.documents import (
    DOCUMENT_KEY,
    NO_ID,
    intermediate_tables,
    select_keyed_texts,
    join_findings,
)
from leadflow.operators.joins import lookup_join
from leadflow.session import ship_library
from leadflow.storage import pinned

_MATCH_FIELDS = ("start", "length", "source_id", "source_version", "source_start")
_MATCHES_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"
)
_DEDUP_RESULT_SCHEMA = """text binary, n_words long, n_removed long,
    repeats array<struct<start: long, length: long, source_id: long, source_start: long>>"""
# Seeds share an excerpt only within a block of this many words, which limits the data shuffled per pair.
_EXCERPT_WORDS = 512


def remove_duplicate_substrings(
    documents: DataFrame, window_size: int = 20, anchor_size: int = 8
) -> DataFrame:
    """Remove from ``text`` every window of ``window_size`` words that also starts earlier in the corpus.

    Earlier means a smaller id or an earlier position in the same document; windows are matched against the original
    input. Adds ``n_words``, ``n_removed`` and ``repeats``, which lists each duplicate's ``start`` and ``length`` in
    words and the ``source_id`` and ``source_start`` of an earlier occurrence. Words are removed with their trailing
    whitespace; all other bytes are preserved. ``anchor_size`` affects performance but not the result. Words are
    compared by 64-bit hash.

    Null texts stay null and have a word count of 0. Duplicate rows count as one document and are not deduplicated
    against each other. Null ids sort last, and texts with the same id are ordered by hash. Texts are searched in full
    regardless of length. Existing columns with an output name are overwritten.
    """
    if not 1 <= anchor_size <= window_size:
        raise ValueError(
            "an anchor needs at least one word and must fit into the window"
        )
    ship_library(documents.sparkSession)
    matcher = _SubstringMatcher(window_size, anchor_size)
    texts = select_keyed_texts(documents)
    with intermediate_tables(documents.sparkSession, "seeds") as materialize:
        diagonals = pinned(
            _group_seeds_by_diagonal(
                find_shared_seeds(
                    texts.mapInArrow(matcher.seed, matcher.SEEDS), materialize
                ),
                matcher.flank,
            )
        )
    with intermediate_tables(documents.sparkSession, "matches") as materialize:
        extended_df = materialize(
            _with_excerpts(texts, diagonals).mapInArrow(
                matcher.extend, matcher.EXTENDED
            )
        )
        matches = extended_df.select(
            *DOCUMENT_KEY, F.explode("matches").alias("match")
        ).union(_match_duplicate_windows(extended_df))
        findings = pinned(
            matches.groupBy(*DOCUMENT_KEY).agg(F.collect_set("match").alias("matches"))
        )

    def deduplicate_text(finding: Column) -> Column:
        result = F.arrow_udf(_remove_matches, _DEDUP_RESULT_SCHEMA)(
            F.col("text").cast("binary"), finding["matches"]
        )
        return result.withField("text", result["text"].cast("string"))

    return join_findings(documents, findings, deduplicate_text)


def _group_seeds_by_diagonal(seeds: DataFrame, flank: int) -> DataFrame:
    """Group each document's seeds by source document and word offset, and compute each group's excerpt range.

    The source is the anchor's first occurrence (``leader``). A periodic anchor has many possible alignments with it,
    so it gets no excerpt and its windows fall back to fingerprint matching (step 3).
    """
    is_first_occurrence = F.expr(
        "leader.id = id AND leader.version = version AND leader.position = position"
    )
    aligned_df = seeds.where(F.col("periodic") | ~is_first_occurrence).withColumn(
        "leader", F.expr("if(periodic, NULL, leader)")
    )
    return aligned_df.groupBy(
        F.struct(*DOCUMENT_KEY).alias("document"),
        *(F.coalesce(f"leader.{name}", name).alias(name) for name in DOCUMENT_KEY),
        F.expr("position - leader.position").alias("shift"),
        F.expr(f"position div {_EXCERPT_WORDS}").alias("stretch"),
    ).agg(
        F.collect_set("position").alias("positions"),
        F.greatest(F.min("leader.position") - flank, F.lit(0)).alias("source_start"),
        F.min("leader.from_byte").alias("from_byte"),
        F.max(F.expr("leader.from_byte + leader.bytes")).alias("to_byte"),
    )


def _with_excerpts(texts: DataFrame, diagonals: DataFrame) -> DataFrame:
    """Inner join documents to their list of diagonals and source excerpts. Both joins reuse one shuffle of ``texts``."""
    diagonal = F.struct(
        F.col("id").alias("source_id"),
        F.col("version").alias("source_version"),
        "source_start",
        F.coalesce("shift", F.lit(0)).alias("shift"),
        "positions",
        F.expr("substring(text, from_byte + 1, to_byte - from_byte)").alias("excerpt"),
    )
    distinct_texts = texts.distinct()
    document_diagonals = (
        diagonals.join(distinct_texts, list(DOCUMENT_KEY))
        .groupBy("document")
        .agg(F.collect_list(diagonal).alias("diagonals"))
    )
    return document_diagonals.select("document.*", "diagonals").join(
        distinct_texts, list(DOCUMENT_KEY)
    )


def _match_duplicate_windows(extended_df: DataFrame) -> DataFrame:
    """Group unmatched windows by fingerprint and match each later occurrence to the first."""
    windows = extended_df.select(*DOCUMENT_KEY, F.inline("unsettled")).withColumn(
        "place", F.struct(*DOCUMENT_KEY, "start")
    )
    first_occurrences = windows.groupBy("high", "low").agg(
        F.min("place").alias("source"), F.count("*").alias("count")
    )
    duplicates = lookup_join(
        windows, first_occurrences.where("count > 1"), "high", "low", how="inner"
    ).where("place > source")
    source_cols = [
        F.col("source")[name].alias(f"source_{name}")
        for name in (*DOCUMENT_KEY, "start")
    ]
    return duplicates.select(
        *DOCUMENT_KEY, F.struct("start", "length", *source_cols).alias("match")
    )


@dataclass(frozen=True)
class _SubstringMatcher:
    """Word-level seed and extend steps that run on Arrow batches of complete documents."""

    window: int
    anchor: int

    SEEDS = "id long, version long, anchor long, position int, hits int, from_byte int, bytes int"
    EXTENDED = f"""id long, version long, matches {_MATCHES_SCHEMA},
        unsettled array<struct<start: long, length: long, high: long, low: long>>"""

    @property
    def flank(self) -> int:
        """Maximum number of words a window can extend past its anchor on either side."""
        return self.window - self.anchor

    def _winnowed(self, texts: TextBuffer) -> tuple[WordSpans, np.ndarray, Seeds]:
        words = texts.words()
        hashes = texts.hashes(words.starts, words.ends)
        anchors = hash_windows(
            hashes, np.arange(len(hashes) - self.anchor + 1), self.anchor
        )
        return (
            words,
            hashes,
            winnow(anchors, words.offsets, self.window, self.anchor, anchors.take),
        )

    def seed(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield all seeds, each with the byte range covering its anchor and both flanks."""
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_text_chunks(batch["text"])
        ):
            texts = TextBuffer.of(chunk["text"])
            words, _, seeds = self._winnowed(texts)
            first_word = words.offsets[seeds.row]
            end_word = words.offsets[seeds.row + 1]
            from_byte = words.starts[
                np.maximum(seeds.position - self.flank, first_word)
            ]
            to_byte = words.ends[np.minimum(seeds.position + self.window, end_word) - 1]
            int_cols = {
                "position": seeds.position - first_word,
                "hits": seeds.hits,
                "from_byte": from_byte - texts.offsets[seeds.row],
                "bytes": to_byte - from_byte,
            }
            yield pa.record_batch(
                {name: chunk[name].take(seeds.row) for name in DOCUMENT_KEY}
                | {"anchor": seeds.anchor}
                | {name: values.astype(np.int32) for name, values in int_cols.items()}
            )

    def extend(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's matches, along with the windows of its shared seeds that no match covers."""
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_text_chunks(batch["text"])
        ):
            words, hashes, seeds = self._winnowed(TextBuffer.of(chunk["text"]))
            row_idx, diagonals = flatten_list_array(chunk["diagonals"])
            matches = self._along_diagonals(words, hashes, row_idx, diagonals)

            diagonal_idx, positions = flatten_list_array(diagonals.field("positions"))
            shared_seed_idx = np.searchsorted(
                seeds.position,
                positions.to_numpy() + words.offsets[row_idx[diagonal_idx]],
            )
            is_unmatched = np.zeros(len(hashes), bool)
            is_unmatched[
                concat_ranges(
                    seeds.first_window[shared_seed_idx], seeds.windows[shared_seed_idx]
                )
            ] = True
            is_unmatched[concat_ranges(matches[0], matches[1] - self.window + 1)] = (
                False
            )
            intra_doc_matches, unmatched_windows = self._within_documents(
                chunk, words, hashes, np.flatnonzero(is_unmatched)
            )

            matches = map(np.concatenate, zip(matches, intra_doc_matches))
            yield pa.record_batch(
                {name: chunk[name] for name in DOCUMENT_KEY}
                | {
                    "matches": _group_by_document(
                        words, **dict(zip(_MATCH_FIELDS, matches))
                    ),
                    "unsettled": unmatched_windows,
                }
            )

    def _along_diagonals(
        self,
        words: WordSpans,
        hashes: np.ndarray,
        row_idx: np.ndarray,
        diagonals: pa.StructArray,
    ) -> list[np.ndarray]:
        """Find maximal matches of at least ``window`` words between documents and excerpts, returned as column arrays."""
        excerpts = TextBuffer.of(diagonals.field("excerpt"))
        excerpt_words = excerpts.words()
        *source_key, source_start, shift = integers(
            diagonals, *_MATCH_FIELDS[2:], "shift"
        )
        word_counts = np.diff(excerpt_words.offsets)
        diagonal_idx = lengths_to_parent_indices(word_counts)
        source_pos = concat_ranges(source_start, word_counts)
        first_word = words.offsets[row_idx][diagonal_idx]
        end_word = words.offsets[row_idx + 1][diagonal_idx]
        target_pos = first_word + source_pos + shift[diagonal_idx]
        is_equal = hashes.take(target_pos, mode="clip") == excerpts.hashes(
            excerpt_words.starts, excerpt_words.ends
        )
        is_equal &= (first_word <= target_pos) & (target_pos < end_word)

        starts, lengths = find_runs(diagonal_idx, is_equal)
        is_repeat = is_equal[starts] & (lengths >= self.window)
        starts = starts[is_repeat]
        return [
            target_pos[starts],
            lengths[is_repeat],
            *(column[diagonal_idx[starts]] for column in source_key),
            source_pos[starts],
        ]

    def _within_documents(
        self,
        chunk: pa.RecordBatch,
        words: WordSpans,
        hashes: np.ndarray,
        starts: np.ndarray,
    ) -> tuple[list[np.ndarray], pa.ListArray]:
        """Match each given window to its previous occurrence in the document. Return matches and unmatched windows."""
        high, low = (
            hash_windows(hashes, starts, self.window, family).view(np.int64)
            for family in (0, 1)
        )
        order = np.lexsort((low, high))
        starts, high, low = starts[order], high[order], low[order]
        row_idx = np.searchsorted(words.offsets, starts, "right") - 1
        is_first = mark_run_starts(high, low, row_idx)
        unmatched_windows = _group_by_document(
            words,
            starts[is_first],
            length=np.full(is_first.sum(), self.window),
            high=high[is_first],
            low=low[is_first],
        )

        row_idx, distances, starts = (
            row_idx[~is_first],
            (starts - np.roll(starts, 1))[~is_first],
            starts[~is_first],
        )
        first_idx, ends = merged(starts, starts + self.window, row_idx, distances)
        row_idx, distances, starts = (
            row_idx[first_idx],
            distances[first_idx],
            starts[first_idx],
        )
        document_key = [chunk[name].to_numpy()[row_idx] for name in DOCUMENT_KEY]
        return [
            starts,
            ends - starts,
            *document_key,
            starts - distances - words.offsets[row_idx],
        ], unmatched_windows


def _group_by_document(
    words: WordSpans, start: np.ndarray, **fields: np.ndarray
) -> pa.ListArray:
    """Group records into one list per document, converting ``start`` from a chunk-level to a document-level word offset."""
    row_idx = np.searchsorted(words.offsets, start, "right") - 1
    order = np.argsort(start, kind="stable")
    return build_list_array(
        row_idx[order],
        len(words.offsets) - 1,
        build_struct_array(start=start - words.offsets[row_idx], **fields).take(order),
    )


def _remove_matches(texts: pa.Array, matches: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_matches_in_chunk(texts[chunk_slice], matches[chunk_slice])
            for chunk_slice in iter_text_chunks(texts)
        ]
    )


def _remove_matches_in_chunk(text_array: pa.Array, matches: pa.Array) -> pa.StructArray:
    """Merge a chunk's matches into maximal repeats and remove the matched words from its texts."""
    texts = TextBuffer.of(text_array)
    words = texts.words()
    row_idx, matches = flatten_list_array(matches)
    start, length, source_id, source_version, source_start = integers(
        matches, *_MATCH_FIELDS
    )
    first_word = words.offsets[row_idx] + start

    first_idx, ends = merged(
        first_word,
        first_word + length,
        row_idx,
        source_id,
        source_version,
        start - source_start,
    )
    source_ids = pa.array(source_id[first_idx], mask=source_id[first_idx] == NO_ID)
    repeats = _group_by_document(
        words,
        first_word[first_idx],
        length=ends - first_word[first_idx],
        source_id=source_ids,
        source_start=source_start[first_idx],
    )

    first_idx, ends = merged(first_word, first_word + length, row_idx)
    row_idx = row_idx[first_idx]
    first_word = first_word[first_idx]
    next_byte = np.minimum(
        np.append(words.starts, len(texts.data))[ends], texts.offsets[row_idx + 1]
    )
    deduplicated_texts = texts.without(words.starts[first_word], next_byte).to_arrow()
    return build_struct_array(
        text=deduplicated_texts.take(
            pa.array(np.arange(len(text_array)), mask=np.asarray(text_array.is_null()))
        ),
        n_words=np.diff(words.offsets),
        n_removed=np.bincount(row_idx, ends - first_word, len(text_array)).astype(
            np.int64
        ),
        repeats=repeats,
    )
