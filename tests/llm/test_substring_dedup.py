"""Test substring deduplication against a brute-force reference that tracks every word window."""

import hashlib
import random

import pytest

from leadflow.llm.queries import substring_dedup
from leadflow.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.brute_force import words, remove_duplicate_word_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    sort_rows,
    read_documents,
)


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


@pytest.mark.parametrize(("window", "anchor"), [(20, 8), (8, 2), (5, 5)])
def test_removes_exactly_the_words_in_previously_seen_windows(spark, window, anchor):
    generator = TextGenerator(window)
    rng = random.Random(window)
    small_vocab_texts = [" ".join(rng.choices("abc", k=300)) for _ in range(20)]
    long_text = generator.text(100_000) if window == 20 else ""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *generator.patchwork(150),
                *small_vocab_texts,
                long_text,
                long_text[:50_000] + " a" * 50_000,
            ]
        )
    )
    result = collect_by_doc_id(
        remove_duplicate_substrings(documents(spark, rows), window, anchor),
        "text",
        "n_words",
        "n_removed",
        "repeats",
    )

    original_words = [words(text) for _, text in rows]
    for doc_id, remaining_words in enumerate(remove_duplicate_word_spans(rows, window)):
        text, n_words, n_removed, repeats = result[doc_id]
        assert (words(text), n_words, n_removed) == (
            remaining_words,
            len(original_words[doc_id]),
            len(original_words[doc_id]) - len(remaining_words),
        )
        assert n_removed or text == rows[doc_id][1]
        for start, length, source_id, source_start in repeats:
            assert (source_id, source_start) < (doc_id, start) and length >= window
            assert (
                original_words[doc_id][start : start + length]
                == original_words[source_id][source_start : source_start + length]
            )


def test_long_duplicate_is_one_maximal_match_and_surrounding_whitespace_is_preserved(
    spark,
):
    rows = [
        (1, f"a b {make_number_text(0, 3000)} c"),
        (2, f"Title\n\n {make_number_text(0, 3000)}\nlast\tline\n"),
    ]
    result = collect_by_doc_id(
        remove_duplicate_substrings(documents(spark, rows)), "text", "repeats"
    )
    assert result == {
        1: (rows[0][1], []),
        2: ("Title\n\n last\tline\n", [(1, 3000, 1, 2)]),
    }


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (5, make_number_text(0, 30)),
        (5, make_number_text(0, 30)),
        (None, make_number_text(0, 31)),
        *[(7, make_number_text(5, 25) + " end")] * 2,
    ]
    deduped_rows = (
        remove_duplicate_substrings(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sort_rows(deduped_rows) == sort_rows(
        [*rows[:2], (None, "30"), (7, "end"), (7, "end")]
    )


def test_query_matches_brute_force(spark, sample):
    rows = read_documents(sample.folder)
    assert collect_by_doc_id(
        substring_dedup(spark, sample.folder), "n_words", "n_removed", "kept_sha256"
    ) == {
        doc_id: (
            len(words(text)),
            len(words(text)) - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for (doc_id, text), remaining_words in zip(
            rows, remove_duplicate_word_spans(rows, 20)
        )
    }
