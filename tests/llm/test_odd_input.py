"""Test every document operator with empty tables, nulls, duplicate rows and arbitrary column names."""

import re

import pytest
from pyspark.sql import functions as F

from leadflow.llm import bpe
from leadflow.llm.corpus import Corpus
from leadflow.llm.minhash import drop_near_duplicates, near_duplicate_groups
from leadflow.llm.packing import pack_sequences
from leadflow.llm.quality import NgramRatio, score_quality
from leadflow.llm.secret_scan import scan_secrets
from leadflow.llm.sharding import assign_shards
from leadflow.llm.substring_dedup import remove_duplicate_substrings
from leadflow.llm.suffix_dedup import remove_duplicate_spans
from leadflow.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_rows,
    add_placeholder_columns,
)
from tests.support import get_final_plan
from tests.test_lost_executors import simulate_executor_loss

OPERATORS = {
    "quality": lambda docs, corpus: score_quality(docs, NgramRatio.fit(docs, docs)),
    "suffix_dedup": lambda docs, corpus: remove_duplicate_spans(docs),
    "sharding": lambda docs, corpus: assign_shards(docs, 3),
    "packing": lambda docs, corpus: pack_sequences(
        docs.coalesce(1), corpus.packing_encoder(), 1
    ),
    "bpe": lambda docs, corpus: bpe.encode(docs, corpus.multilingual_vocabulary()),
    "toxicity": lambda docs, corpus: score_toxicity(
        docs, ToxicityModel.fit(docs.withColumn("label", F.col("doc_id") % 2))
    ),
    "substring_dedup": lambda docs, corpus: remove_duplicate_substrings(docs),
    "near_duplicate_groups": lambda docs, corpus: near_duplicate_groups(docs),
    "drop_near_duplicates": lambda docs, corpus: drop_near_duplicates(docs),
    "secret_scan": lambda docs, corpus: scan_secrets(docs, corpus.secret_forest()),
}
ROW_CHANGING_OPERATORS = ("packing", "near_duplicate_groups")
NATIVE_OPERATORS = ("quality", "sharding", "secret_scan")
INTERNAL_COLUMN_NAMES = (
    "id",
    "version",
    "row",
    "node",
    "part",
    "words",
    "at",
    "col",
    "anchor",
    "count",
    "a.b",
    "c`d",
)
DUPLICATE_TEXT = TextGenerator(1).text(80)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-1, DUPLICATE_TEXT),
    (-1, DUPLICATE_TEXT),
    (None, DUPLICATE_TEXT),
    (None, None),
    (2**63 - 1, DUPLICATE_TEXT),
    (3, "other"),
]


@pytest.fixture(scope="module")
def corpus(spark, sample):
    return Corpus(spark, sample.folder)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, corpus, name):
    assert OPERATORS[name](documents(spark, []), corpus).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_results_are_unaffected_by_column_collisions_and_executor_loss(
    spark, corpus, name
):
    baseline_df = OPERATORS[name](documents(spark, ROWS), corpus)
    expected = sort_rows(baseline_df.collect())
    assert len(expected) == len(ROWS) - 3 * (name == "drop_near_duplicates")
    assert name not in NATIVE_OPERATORS or not re.search(
        "Python|InArrow|InPandas", get_final_plan(baseline_df)
    )

    output_columns = set(baseline_df.columns) - {"doc_id", "text"}
    collision_df = OPERATORS[name](
        add_placeholder_columns(
            documents(spark, ROWS), *INTERNAL_COLUMN_NAMES, *output_columns
        ),
        corpus,
    )
    simulate_executor_loss(spark)
    rows = collision_df.collect()
    assert (
        sort_rows([row[column] for column in baseline_df.columns] for row in rows)
        == expected
    )
    assert len(set(collision_df.columns)) == len(collision_df.columns)
    assert name in ROW_CHANGING_OPERATORS or {
        row[column] for row in rows for column in INTERNAL_COLUMN_NAMES
    } == {"own"}
