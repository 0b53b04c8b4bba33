"""Byte-level BPE from a ranks file, using a segment tree to find each merge in logarithmic time.

Encoding and decoding are row-wise Arrow UDFs: nothing is shuffled, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrays import TextBuffer, iter_chunks, concat_ranges, iter_text_chunks
from leadflow.llm.tokens import ID_TYPE, sanitize_utf8, encode_texts
from leadflow.session import ship_library

# Pre-tokenizes text into separately encoded pieces: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = (1 << 31) - 1
_POSITION_BITS = 32
_TOMBSTONE = -1
_LEAVES_PER_BATCH = 1 << 16


class RankedVocabulary:
    """A BPE vocabulary parsed from ``<base64 token> <rank>`` lines. A token's rank is also its ID."""

    def __init__(self, ranks_text: str):
        entries = (line.split() for line in ranks_text.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )

    @cached_property
    def token_lengths(self) -> np.ndarray:
        return TextBuffer.of(self._tokens).lengths

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self._ranks[bytes([byte])] for byte in range(256)])

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        ranks = self._ranks
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return pd.Index(list(pairs), dtype=np.int64), np.array(
            [*pairs.values(), _NO_RANK]
        )

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each ID pair, or ``_NO_RANK`` (above all valid ranks) if it cannot be merged."""
        pairs, ranks = self._pairs
        return ranks[pairs.get_indexer(left << 32 | right)]

    def encode(self, lines: list[str]) -> np.ndarray:
        """Encode lines into a flat ID array. Pieces in the vocabulary map directly; others are merged from bytes."""
        column = pa.array(
            [piece for line in lines for piece in SPLIT_PATTERN.findall(line)],
            pa.binary(),
        )
        pieces = TextBuffer.of(column)
        piece_ids = pc.index_in(column, self._tokens).fill_null(_TOMBSTONE).to_numpy()
        ids = np.full(len(pieces.data), _TOMBSTONE)
        ids[pieces.offsets[:-1]] = piece_ids

        starts = pieces.offsets[:-1][piece_ids < 0]
        lengths = pieces.lengths[piece_ids < 0]
        heights = np.frexp(lengths - 1)[1]
        for height in np.unique(heights).tolist():
            piece_indices = np.flatnonzero(heights == height)
            for batch in iter_chunks(
                np.full(len(piece_indices), 1 << height), _LEAVES_PER_BATCH
            ):
                positions = concat_ranges(
                    starts[piece_indices[batch]], lengths[piece_indices[batch]]
                )
                ids[positions] = _merge(
                    self, pieces.data[positions], lengths[piece_indices[batch]], height
                )
        return ids[ids != _TOMBSTONE]

    def decode(self, encoded: pa.BinaryArray) -> pa.BinaryArray:
        """Decode each row of token IDs to bytes, skipping unknown IDs."""
        rows = TextBuffer.of(encoded)
        ids = rows.data.view(ID_TYPE)
        tokens = TextBuffer.of(
            self._tokens.take(pa.array(ids, mask=ids >= len(self._tokens)))
        )
        return TextBuffer(
            tokens.data, tokens.offsets[rows.offsets // ID_TYPE.itemsize]
        ).to_arrow()


class SegmentTrees:
    """A batch of equal-height segment trees over per-position ranks. Each node holds its subtree's leftmost minimum."""

    def __init__(self, ranks: np.ndarray):
        num_trees, self._width = ranks.shape
        # Pack the position into the low bits so that taking the minimum breaks ties by leftmost position.
        nodes = np.empty((num_trees, 2 * self._width), np.int64)
        nodes[:, self._width :] = ranks << _POSITION_BITS | np.arange(self._width)
        level = self._width
        while level > 1:
            nodes[:, level // 2 : level] = np.minimum(
                nodes[:, level : 2 * level : 2], nodes[:, level + 1 : 2 * level : 2]
            )
            level //= 2
        self._nodes = nodes.ravel()

    def least(self, tree_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position in each of the given trees."""
        roots = self._nodes[tree_indices * 2 * self._width + 1]
        return roots >> _POSITION_BITS, roots & (1 << _POSITION_BITS) - 1

    def update(
        self, tree_indices: np.ndarray, positions: np.ndarray, ranks: np.ndarray
    ) -> None:
        """Set the ranks of the given leaves and recompute their ancestors."""
        nodes = self._nodes
        base = tree_indices * 2 * self._width
        node = positions + self._width
        values = ranks << _POSITION_BITS | positions
        for _ in range(self._width.bit_length() - 1):
            flat_indices = base + node
            nodes[flat_indices] = values
            values = np.minimum(values, nodes[flat_indices ^ 1])
            node >>= 1
        nodes[base + 1] = values


def _merge(
    vocabulary: RankedVocabulary, data: np.ndarray, lengths: np.ndarray, height: int
) -> np.ndarray:
    """Apply BPE merges to pieces of up to ``2**height`` bytes.

    Returns the ID of the token starting at each byte, or ``_TOMBSTONE`` where no token starts.

    Each piece has a segment tree over its byte positions and a linked list of its current tokens. Each iteration
    applies one merge per piece, which updates three leaves: the merged token, its right half, and the previous token.
    """
    width = 1 << height
    active_pieces = np.arange(len(lengths))
    byte_slots = concat_ranges(active_pieces * width, lengths)
    ids = np.full(len(active_pieces) * width, _TOMBSTONE)
    ids[byte_slots] = vocabulary.byte_ids[data]
    prev_slot = np.arange(len(ids)) - 1
    next_slot = np.arange(len(ids)) + 1

    pair_starts = concat_ranges(active_pieces * width, lengths - 1)
    ranks = np.full(len(ids), _NO_RANK)
    ranks[pair_starts] = vocabulary.pair_ranks(ids[pair_starts], ids[pair_starts + 1])
    trees = SegmentTrees(ranks.reshape(-1, width))

    while True:
        rank, position = trees.least(active_pieces)
        can_merge = rank != _NO_RANK
        if not can_merge.any():
            return ids[byte_slots]
        active_pieces = active_pieces[can_merge]
        rank = rank[can_merge]
        position = position[can_merge]
        left = active_pieces * width + position
        right = next_slot[left]
        successor = next_slot[left] = next_slot[right]
        ids[left], ids[right] = rank, _TOMBSTONE
        has_successor = successor < active_pieces * width + lengths[active_pieces]
        prev_slot[successor[has_successor]] = left[has_successor]

        new_pair_starts = np.concatenate(
            (left[has_successor], prev_slot[left[position > 0]])
        )
        changed = np.concatenate((new_pair_starts, left[~has_successor], right))
        ranks = np.full(len(changed), _NO_RANK)
        ranks[: len(new_pair_starts)] = vocabulary.pair_ranks(
            ids[new_pair_starts], ids[next_slot[new_pair_starts]]
        )
        trees.update(changed >> height, changed & width - 1, ranks)


def encode(documents: DataFrame, vocabulary: RankedVocabulary) -> DataFrame:
    """Tokenize each full text into an ``ids`` column of little-endian uint32 values, without special tokens.

    Null and empty texts produce no IDs. Among pairs of equal rank, the leftmost merges first. Rows are encoded
    independently, so duplicate rows and null document IDs need no special handling. Replaces any existing ``ids``.
    """
    ship_library(documents.sparkSession)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(encode_texts(texts, broadcast_vocab.value)))

    return documents.withColumn("ids", encode_udf(sanitize_utf8(F.col("text"))))


def decode(df: DataFrame, vocabulary: RankedVocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any existing one. Skips null and unknown IDs."""
    ship_library(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_vocab.value.decode(ids[chunk])
                for chunk in iter_text_chunks(ids)
            ]
        )

    return df.withColumn("decoded", decode_udf("ids"))
