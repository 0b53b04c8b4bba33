"""Vectorized operations on batches of texts as flat NumPy arrays, avoiding Python loops over bytes or words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text; at this size they roughly fit in the CPU cache.
CHUNK_BYTES = 1 << 19
ODD_MULTIPLIERS = (
    np.uint64(0x9E3779B97F4A7C15),
    np.uint64(0xBF58476D1CE4E5B9),
    np.uint64(0x94D049BB133111EB),
)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given lengths, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(mark_run_starts(*columns))
    return (
        starts,
        np.concatenate((starts[1:], [len(columns[0])]))[: len(starts)] - starts,
    )


def merged(
    starts: np.ndarray, ends: np.ndarray, *keys: np.ndarray, overlap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Merge intervals with equal keys that overlap by at least ``overlap`` items; 0 also merges adjacent intervals.

    Returns each merged group's first interval index and end, sorted by keys and start. Ends must be below 2**32.
    """
    order = np.lexsort((starts, *keys[::-1]))
    group_offsets = (
        np.cumsum(mark_run_starts(np.zeros(len(order)), *(key[order] for key in keys)))
        << 33
    )
    max_ends = np.maximum.accumulate(ends[order] + group_offsets)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (starts[order] + group_offsets + overlap)[1:] > max_ends[:-1]
    return order[is_first], (max_ends - group_offsets)[np.roll(is_first, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * ODD_MULTIPLIERS[1]
    values = (values ^ values >> np.uint64(27)) * ODD_MULTIPLIERS[2]
    return values ^ values >> np.uint64(31)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int, family: int = 0
) -> np.ndarray:
    """Combine the ``width`` hashes from each start into one hash. Use families 0 and 1 together for 128 bits."""
    combined = np.full(len(starts), width, np.uint64)
    for offset in range(width):
        combined *= ODD_MULTIPLIERS[family]
        combined ^= combined >> np.uint64(29)
        combined += hashes[offset:][starts]
    return mix64(combined)


def iter_chunks(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size is at most ``limit`` plus the size of their last item."""
    starts = np.flatnonzero(mark_run_starts(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a text column small enough to process in one batch. Individual texts are never split."""
    return iter_chunks(pc.binary_length(texts).fill_null(0).to_numpy())


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into (row indices, elements). Null lists are treated as empty."""
    return (
        lengths_to_parent_indices(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten(),
    )


def integers(records: pa.StructArray, *names: str) -> list[np.ndarray]:
    return [records.field(name).to_numpy().astype(np.int64) for name in names]


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_list_array(
    row_indices: np.ndarray, row_count: int, elements: pa.Array
) -> pa.ListArray:
    """Group elements into one list per row. The elements must be sorted by row index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=row_count)).astype(
            np.int32
        ),
        elements,
    )


class WordSpans(NamedTuple):
    """The byte range of each word, and each text's offset into the word arrays."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBuffer(NamedTuple):
    """Byte strings stored contiguously in ``data``; text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a buffer from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.array(self.offsets, pa.int32()).buffers()[1],
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Extract the given byte ranges into a new buffer with one text per range."""
        return TextBuffer(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Return a copy without the given byte ranges, which must be sorted, disjoint and each within one text."""
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        return TextBuffer(
            self.data[keep_mask],
            self.offsets
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, self.offsets)],
        )

    def words(self, word_mask: np.ndarray | None = None) -> WordSpans:
        """Find words as runs of bytes selected by ``word_mask``. By default, split on ASCII whitespace (9-13, 32)."""
        if word_mask is None:
            word_mask = (self.data != 32) & (self.data - np.uint8(9) > 4)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        return WordSpans(
            starts,
            np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def octets(
        self,
        num_bytes: np.ndarray | int = 8,
        positions: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Read ``num_bytes`` bytes (at most eight) from each position as a little-endian uint64."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return (
            np.ndarray(len(self.data), "<u8", padded, strides=(1,))[positions]
            & _BYTE_PREFIX_MASKS[np.minimum(num_bytes, 8)]
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over the full contents of each byte range."""
        lengths = ends - starts
        block_counts = (lengths + 7) >> 3
        range_indices = lengths_to_parent_indices(block_counts)
        offsets = lengths_to_offsets(block_counts)
        byte_offsets = (np.arange(len(range_indices)) - offsets[range_indices]) << 3
        remaining = lengths[range_indices] - byte_offsets
        block_hashes = mix64(
            self.octets(remaining, starts[range_indices] + byte_offsets)
            + remaining.view(np.uint64) * ODD_MULTIPLIERS[0]
        )
        return np.diff(lengths_to_offsets(block_hashes.view(np.int64))[offsets]).view(
            np.uint64
        )
