"""Pack examples into training sequences, subject to limits on tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing"
(2011). A few thousand pieces are enough to fill sequences almost completely, so each task packs its own partition
in bounded pools, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrays import (
    TextBuffer,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from leadflow.llm.tokens import ID_TYPE, Encoder, sanitize_utf8, encode_texts
from leadflow.session import ship_library

PIECE_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary, sequence_id long, offset long"
_SEQUENCES_PER_TASK = 1 << 33


class SequenceLimits(NamedTuple):
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


def pack_sequences(
    documents: DataFrame,
    encoder: Encoder,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: Column | None = None,
    pool_size: int = 4096,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per piece with its ``ids``, ``sequence_id`` and ``offset``.

    An example consists of its optional ``prompt`` tokens, its text tokens and ``eos_id``. Only the prompt is masked
    from the loss, so a piece's ``loss_tokens`` are its trailing tokens. An example is split only if it exceeds a limit
    on its own; ``start`` is the piece's token offset in the example and ``doc_tokens`` is the example's total length.
    Sequence ids are unique but not consecutive. Each task packs about ``pool_size`` pieces at a time, in an order
    that is deterministic across retries.

    Null texts and prompts are treated as empty, so the EOS token is still emitted. Every row is an example,
    including duplicates and rows with a null id. Packing ties go to the lower id. Other columns are dropped.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    ship_library(documents.sparkSession)
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        piece_batches = (
            pieces
            for batch in batches
            for pieces in _split_examples(
                batch, broadcast_encoder.value, eos_id, limits
            )
        )
        for pool in _iter_pools(piece_batches, pool_size):
            lengths = pool["length"].to_numpy()
            demands = np.column_stack(
                (lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy())
            )
            order, bin_ids = pack_bins(demands, np.array(limits))
            offsets = lengths_to_offsets(lengths[order])[:-1]
            bin_starts, bin_sizes = find_runs(bin_ids)
            packed = pool.take(order).append_column(
                "sequence_id", pa.array(next_sequence_id + bin_ids)
            )
            yield from packed.append_column(
                "offset", pa.array(offsets - np.repeat(offsets[bin_starts], bin_sizes))
            ).to_batches()
            next_sequence_id += len(bin_starts)

    examples = documents.select(
        F.col("doc_id").cast("long"),
        sanitize_utf8(F.lit("") if prompt is None else prompt).alias("prompt"),
        sanitize_utf8(F.col("text")).alias("text"),
    )
    return examples.sortWithinPartitions("doc_id", "prompt", "text").mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return item indices in placement order and their bin ids. Each row of ``demands`` must fit an empty bin.

    Bins are filled one at a time. Each step picks the item that fits and has the largest dot product of its demands
    with the remaining capacity, both normalized by bin capacity. This favours items that need underused resources.
    """
    pending_demands = demands.T.copy()
    weighted_demands = pending_demands / np.square(capacity, dtype=float)[:, None]
    order, bin_ids = [], []
    bin_id, remaining = 0, capacity
    while len(order) < len(demands):
        fits = (pending_demands <= remaining[:, None]).all(axis=0)
        if not fits.any():
            bin_id, remaining = bin_id + 1, capacity
            continue
        best_item = int(
            ((weighted_demands * remaining[:, None]).sum(axis=0) * fits).argmax()
        )
        order.append(best_item)
        bin_ids.append(bin_id)
        remaining = remaining - pending_demands[:, best_item]
        pending_demands[:, best_item] = capacity + 1
    return np.array(order, np.int64), np.array(bin_ids, np.int64)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and per-segment ``lengths`` and ``loss_tokens``."""
    segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "ids"))
    )
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(
            segments["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        segments["length"].alias("lengths"),
        segments["loss_tokens"].alias("loss_tokens"),
    )


def _split_examples(
    batch: pa.RecordBatch, encoder: Encoder, eos_id: int, limits: SequenceLimits
) -> Iterator[pa.RecordBatch]:
    """Tokenize examples and split them into the longest pieces that fit an empty sequence."""
    all_prompts = pa.concat_arrays(list(encode_texts(batch["prompt"], encoder)))
    row_offset = 0
    for texts in encode_texts(batch["text"], encoder):
        prompts = all_prompts.slice(row_offset, len(texts))
        ids = TextBuffer.of(
            pc.binary_join_element_wise(
                prompts, texts, np.array(eos_id, ID_TYPE).tobytes(), b""
            )
        )
        doc_lengths = ids.lengths // ID_TYPE.itemsize
        prompt_lengths = TextBuffer.of(prompts).lengths // ID_TYPE.itemsize

        # The head is any full prompt-only pieces plus the piece where the loss starts. The tail has only loss tokens.
        head_counts = prompt_lengths // limits.tokens + 1
        tail_starts = np.minimum(
            head_counts * limits.tokens, prompt_lengths + limits.loss_tokens
        )
        step = min(limits.tokens, limits.loss_tokens)
        piece_counts = (
            head_counts + (np.maximum(doc_lengths - tail_starts, 0) + step - 1) // step
        )
        row_indices = lengths_to_parent_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        tail_indices = piece_indices - head_counts[row_indices]
        starts = np.where(
            tail_indices < 0,
            piece_indices * limits.tokens,
            tail_starts[row_indices] + tail_indices * step,
        )
        pieces = TextBuffer(
            ids.data,
            np.append(
                ids.offsets[row_indices] + starts * ID_TYPE.itemsize, len(ids.data)
            ),
        )
        lengths = pieces.lengths // ID_TYPE.itemsize
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_offset + row_indices),
                "start": starts,
                "length": lengths,
                "loss_tokens": np.clip(
                    starts + lengths - prompt_lengths[row_indices], 0, lengths
                ),
                "doc_tokens": doc_lengths[row_indices],
                "ids": pieces.to_arrow(),
            }
        )
        row_offset += len(texts)


def _iter_pools(
    piece_batches: Iterable[pa.RecordBatch], pool_size: int
) -> Iterator[pa.Table]:
    """Yield tables of ``pool_size`` pieces. The last one includes the remainder, since small pools pack poorly."""
    buffer: list[pa.RecordBatch] = []
    for batch in piece_batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= 2 * pool_size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, pool_size)
            buffer = table.slice(pool_size).to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)
