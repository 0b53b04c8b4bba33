"""Test the quality rules and the n-gram likelihood ratio. All clean and low-quality texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from leadflow.llm.expressions import split_words
from leadflow.llm.quality import NgramRatio, score_quality
from leadflow.llm.queries import quality_rules
from tests.llm.brute_force import compute_base_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    read_documents,
)
from tests.support import get_final_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_match_brute_force_including_boundary_cases_and_long_text(spark):
    generator = TextGenerator(1)
    repeated_ngram = "a b c d e a b c d e "
    boundary_texts = [
        repeated_ngram + " ".join(map(str, range(count))) for count in (39, 40)
    ] + [generator.text(9), generator.text(10)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a " * 6,
        *generator.patchwork(60),
        generator.text(100_000) + " a" * 100_000,
    ]
    scored_df = score_quality(documents(spark, enumerate(texts)), NgramRatio((0.0,)))
    expected = {
        doc_id: (*compute_base_counts(text), not compute_base_counts(text)[-1])
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(scored_df, *COUNT_COLUMNS, "kept") == expected


def test_likelihood_ratio_rejects_low_quality_text_that_passes_rules(spark):
    generator = TextGenerator(2)
    clean_texts = [generator.text(200) for _ in range(200)]
    low_quality_texts = [
        generator.text(200).replace(" ", separator)
        for separator in (" | ", "### ")
        for _ in range(15)
    ]
    corpus = documents(spark, enumerate(clean_texts + low_quality_texts))
    kept_by_doc_id = collect_by_doc_id(
        score_quality(corpus, NgramRatio.fit(corpus.where("doc_id < 100"), corpus)),
        "kept",
    )
    assert [kept_by_doc_id[doc_id] for doc_id in range(230)] == [True] * 200 + [
        False
    ] * 30


def test_score_is_length_normalised(spark):
    scored_df = documents(spark, enumerate(["a", "a b " * 500, None]))
    scored_df = scored_df.withColumn(
        "score", NgramRatio((0.5, 0.5)).score(split_words(F.col("text")))
    )
    assert collect_by_doc_id(scored_df, "score") == {0: 1.5, 1: 1.5, 2: 0}


def test_log_ratios_are_zero_when_trusted_set_matches_corpus_or_is_empty(spark):
    corpus = documents(spark, enumerate(TextGenerator(3).patchwork(10)))
    for trusted_df in (corpus.union(corpus), corpus.limit(0)):
        assert NgramRatio.fit(
            trusted_df, corpus, buckets=64
        ).log_ratios == pytest.approx([0] * 64)


def test_query_matches_brute_force_counts_and_agrees_with_labels(spark, sample):
    result = quality_rules(spark, sample.folder)
    assert collect_by_doc_id(result, *COUNT_COLUMNS) == {
        doc_id: compute_base_counts(text)
        for doc_id, text in read_documents(sample.folder)
    }
    kept_by_doc_id = collect_by_doc_id(result, "kept")
    labels = sample.table("labels")
    assert sum(
        kept_by_doc_id[label.doc_id] == label.quality for label in labels
    ) >= 0.97 * len(labels)
    assert "hashpartitioning" not in get_final_plan(result)
