"""Test byte-level BPE and sequence packing against reference tokenizers. All texts and instructions are synthetic."""

import base64
import hashlib
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm import bpe
from leadflow.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins,
    pack_sequences,
)
from leadflow.llm.queries import bpe_round_trip, packed_sequences
from leadflow.llm.tokens import LibraryEncoder, encode_texts, read_vocabulary
from tests.brute_force.terms import group_by_key
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    read_documents,
)

EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text(st.sampled_from("   \n\t\r\x1c\x85  　'stlaé漢7².!😀—£\x00")), min_size=1
)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def build_tiktoken_encoding(ranks_text):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, ranks_text.splitlines())
    }
    return tiktoken.Encoding(
        "own",
        pat_str=bpe.SPLIT_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def ranked(spark):
    ranks_text = read_vocabulary(spark, "byte_bpe_multi_50k.tiktoken")
    return (
        bpe.RankedVocabulary(ranks_text),
        build_tiktoken_encoding(ranks_text).encode_ordinary,
    )


@pytest.fixture(scope="module")
def library(spark):
    tokenizer_json = read_vocabulary(spark, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return (
        LibraryEncoder(tokenizer_json),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


@settings(deadline=None, database=None, max_examples=300)
@given(texts=EDGE_CASE_TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(ranked, library, texts):
    for encoder, reference_encode in (ranked, library):
        encoded = pa.concat_arrays(list(encode_texts(pa.array(texts), encoder)))
        assert encoded.to_pylist() == [
            pack_token_ids(reference_encode(text)) for text in texts
        ]


@pytest.mark.parametrize("seed", range(5))
def test_bpe_merges_follow_arbitrary_ranks_leftmost_first(seed):
    rng = random.Random(seed)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        multibyte_tokens, len(multibyte_tokens)
    )
    ranks_text = "\n".join(
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(tokens)
    )
    text = "\n".join(
        "".join(rng.choices("aab", k=length)) for length in [*range(70)] * 3
    )
    assert bpe.RankedVocabulary(ranks_text).encode(
        [text]
    ).tolist() == build_tiktoken_encoding(ranks_text).encode_ordinary(text)


def test_round_trip_is_lossless_for_short_and_long_texts(spark, ranked):
    vocabulary, reference_encode = ranked
    texts = [
        *EDGE_CASE_TEXTS,
        TextGenerator(1).text(200_000),
        "".join(TextGenerator(2).words(3000)),
        " " * 5000,
    ]
    result = bpe.decode(
        bpe.encode(documents(spark, enumerate(texts)), vocabulary), vocabulary
    )
    assert collect_by_doc_id(result, "ids", "decoded") == {
        doc_id: (pack_token_ids(reference_encode(text or "")), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }


def test_null_and_unknown_ids_decode_to_empty_bytes(spark, ranked):
    df = spark.createDataFrame(
        [(1, None), (2, pack_token_ids([99_999, *ranked[1]("ok")]))],
        "doc_id int, ids binary",
    )
    assert collect_by_doc_id(bpe.decode(df, ranked[0]), "decoded") == {1: b"", 2: b"ok"}


def test_round_trip_query_matches_tiktoken(spark, sample, ranked):
    def build_expected_row(text):
        ids = ranked[1](text)
        return (
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result = collect_by_doc_id(
        bpe_round_trip(spark, sample.folder), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert result == {
        doc_id: build_expected_row(text)
        for doc_id, text in read_documents(sample.folder)
    }


def test_dot_product_heuristic_packs_complementary_items_together():
    order, bins = pack_bins(
        np.array([[7, 2], [7, 2], [3, 3], [2, 7], [2, 7]]), np.array([10, 10])
    )
    assert (order.tolist(), bins.tolist()) == ([0, 3, 1, 4, 2], [0, 0, 1, 1, 2])


def assemble_contiguous_sequences(segments):
    sequences = group_by_key(
        sorted(segments, key=lambda segment: segment.offset),
        lambda segment: segment.sequence_id,
    )
    for sequence in sequences.values():
        assert [segment.offset for segment in sequence] == [
            0,
            *accumulate(segment.length for segment in sequence),
        ][:-1]
    return sequences


@pytest.mark.parametrize(
    "limits",
    [SequenceLimits(64, 3, 24), SequenceLimits(16, 16, 40), SequenceLimits(1, 1, 1)],
)
def test_packing_respects_all_limits_and_splits_only_oversized_instructions(
    spark, library, limits
):
    generator, (encoder, reference_encode) = TextGenerator(3), library
    examples = [
        (
            doc_id,
            *(generator.text(generator.choice([0, 1, 3, 8, 40])) or None for _ in "pt"),
        )
        for doc_id in range(60)
    ]
    df = spark.createDataFrame(
        examples, "doc_id int, question string, text string"
    ).coalesce(2)
    result = pack_sequences(df, encoder, 1, limits, F.col("question"), pool_size=16)
    segments = result.orderBy("start").collect()

    for doc_id, question, answer in examples:
        doc_segments, answer_ids = [
            segment for segment in segments if segment.doc_id == doc_id
        ], [*reference_encode(answer or ""), 1]
        assert b"".join(segment.ids for segment in doc_segments) == pack_token_ids(
            reference_encode(question or "") + answer_ids
        )
        assert sum(segment.loss_tokens for segment in doc_segments) == len(answer_ids)
        assert (
            len(doc_segments) == 1
            or doc_segments[0].doc_tokens > limits.tokens
            or len(answer_ids) > limits.loss_tokens
        )
    sequences = assemble_contiguous_sequences(segments)
    for row in assemble_sequences(result).collect():
        assert row.ids == b"".join(
            segment.ids for segment in sequences[row.sequence_id]
        )
        assert all(
            np.array([sum(row.lengths), len(row.lengths), sum(row.loss_tokens)])
            <= limits
        )


def test_long_document_is_split_into_full_sequences(spark, library):
    segments = (
        pack_sequences(documents(spark, [(1, " a" * 300_000)]), library[0], 1)
        .orderBy("start")
        .collect()
    )
    assert [segment.length for segment in segments] == [2048] * 146 + [300_001 % 2048]


def test_packing_query_packs_every_token_once_with_little_padding(
    spark, sample, library
):
    segments = packed_sequences(spark, sample.folder).orderBy("start").collect()
    segments_by_doc_id = group_by_key(segments, lambda segment: segment.doc_id)
    for doc_id, text in read_documents(sample.folder):
        ids, doc_segments = [*library[1](text), 1], segments_by_doc_id[doc_id]
        assert [*(segment.start for segment in doc_segments), len(ids)] == [
            0,
            *accumulate(segment.length for segment in doc_segments),
        ]
        assert all(
            zlib.crc32(pack_token_ids(ids[segment.start :][: segment.length]))
            == segment.ids_crc32
            for segment in doc_segments
        )
    lengths = [
        sum(segment.length for segment in sequence)
        for sequence in assemble_contiguous_sequences(segments).values()
    ]
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
