"""Batch tokenization that encodes each distinct word only once per batch.

Token ids are stored in the format training jobs read: a binary value of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm.arrays import (
    TextBuffer,
    iter_chunks,
    lengths_to_offsets,
    iter_text_chunks,
)
from leadflow.storage import Location

ID_TYPE = np.dtype("<u4")

# Lead bytes that never start a whitespace character. In UTF-8, all non-ASCII whitespace starts with C2 or E1 to E3.
_STARTS_NON_WHITESPACE = np.array(
    [32 < byte and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_WORDS_PER_LINE = 128


class Encoder(Protocol):
    """A byte-level tokenizer that always starts a new pre-token at a space followed by non-whitespace."""

    token_lengths: np.ndarray

    def encode(self, lines: list[str]) -> np.ndarray:
        """Return the concatenated token ids of all lines."""


class LibraryEncoder:
    """A byte-level BPE encoder backed by the ``tokenizers`` library. Special tokens are encoded as plain text."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_standard_byte_level = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            config.get("normalizer")
            or not is_standard_byte_level
            or pre_tokenizer.get("add_prefix_space")
        ):
            raise ValueError(
                "a byte-level tokenizer without a normalizer or a prefix space is needed"
            )
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task; the library would otherwise start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def token_lengths(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def encode(self, lines: list[str]) -> np.ndarray:
        encode_fast = self._tokenizer.encode_batch_fast
        token_ids = (
            encode_fast([line], add_special_tokens=False)[0].ids for line in lines
        )
        return np.fromiter(chain.from_iterable(token_ids), ID_TYPE)


def read_vocabulary(
    spark: SparkSession, filename: str, folder: str | None = None
) -> str:
    """Read a tokenizer file from any folder Spark can access, defaulting to the local ``TOKENIZER_DIR``."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return (Location(spark, folder) / filename).read_bytes().decode()


def sanitize_utf8(text: Column) -> Column:
    """Prepare text for encoding by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def count_tokens(token_ids: Column) -> Column:
    return (F.octet_length(token_ids) / ID_TYPE.itemsize).cast("long")


def encode_texts(texts: pa.Array, encoder: Encoder) -> Iterator[pa.BinaryArray]:
    """Yield the token ids of each text, one chunk of rows at a time."""
    word_chunks, word_offsets = [], []
    for row_slice in iter_text_chunks(texts):
        chunk = TextBuffer.of(texts[row_slice])
        is_boundary = _mark_word_starts(chunk)
        is_boundary[chunk.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_chunks.append(TextBuffer(chunk.data, boundaries).to_arrow())
        word_offsets.append(np.searchsorted(boundaries, chunk.offsets))

    dictionary_array = (
        pa.chunked_array(word_chunks, pa.binary()).dictionary_encode().combine_chunks()
    )
    ids_by_word = _encode_words(dictionary_array.dictionary, encoder)
    for start, chunk_words, chunk_word_offsets in zip(
        lengths_to_offsets(list(map(len, word_chunks))), word_chunks, word_offsets
    ):
        token_ids = TextBuffer.of(
            ids_by_word.take(dictionary_array.indices.slice(start, len(chunk_words)))
        )
        yield TextBuffer(
            token_ids.data, token_ids.offsets[chunk_word_offsets]
        ).to_arrow()


def _mark_word_starts(texts: TextBuffer) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, of where a pre-token starts regardless of preceding text."""
    is_word_start = np.zeros(len(texts.data) + 1, bool)
    is_word_start[:-2] = (texts.data[:-1] == 32) & _STARTS_NON_WHITESPACE[
        texts.data[1:]
    ]
    is_word_start[texts.offsets[1:] - 1] = False
    return is_word_start


def _encode_words(words: pa.BinaryArray, encoder: Encoder) -> pa.BinaryArray:
    """Return each word's token ids. Words that always start a pre-token are batched into lines, then split by byte offset."""
    encoded = [pa.array([], pa.binary())]
    for row_slice in iter_chunks(TextBuffer.of(words).lengths):
        chunk = TextBuffer.of(words[row_slice])
        is_line_boundary = ~_mark_word_starts(chunk)[chunk.offsets]
        is_line_boundary[::_WORDS_PER_LINE] = True
        token_ids = encoder.encode(
            TextBuffer(chunk.data, chunk.offsets[is_line_boundary])
            .to_arrow()
            .cast(pa.string())
            .to_pylist()
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(encoder.token_lengths[token_ids]), chunk.offsets
        )
        encoded.append(
            TextBuffer(
                token_ids.astype(ID_TYPE).view(np.uint8),
                token_offsets * ID_TYPE.itemsize,
            ).to_arrow()
        )
    return pa.concat_arrays(encoded)
