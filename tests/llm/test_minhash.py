"""Test near-duplicate grouping against exact Jaccard similarity and a reference union-find."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from leadflow.llm import minhash
from leadflow.llm.components import merge_components, find_connected_components
from leadflow.llm.documents import intermediate_tables
from leadflow.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from leadflow.llm.queries import minhash_near_dedup
from tests.llm.brute_force import components, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_rows,
    read_documents,
)
from tests.support import collect_rows


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_connected_components_use_min_node_as_root_for_chain_star_and_random_graphs(
    spark,
):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *[(1300, leaf) for leaf in range(1000, 1300)],
        (5000, 5000),
    ]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    expected = components({node for edge in edges for node in edge}, edges)
    with intermediate_tables(spark, "test") as materialize:
        actual = sorted(
            collect_rows(
                find_connected_components(
                    spark.createDataFrame(edges, "a int, b int"), materialize
                )
            )
        )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_edges_between_roots_merge_components(spark):
    roots_df = spark.createDataFrame(
        [(2, 1), (4, 3), (5, 3), (9, 8)], "node int, root int"
    )
    edges_df = spark.createDataFrame([(3, 6), (6, 3), (1, 6)], "a int, b int")
    with intermediate_tables(spark, "test") as materialize:
        assert sorted(
            collect_rows(merge_components(roots_df, edges_df, materialize))
        ) == [*[(node, 1) for node in range(2, 7)], (9, 8)]


def test_jaccard_estimate_has_mean_and_variance_of_independent_hashes():
    texts = [
        make_number_text(1000 * pair + shift, 1000 * pair + shift + 90)
        for pair in range(500)
        for shift in (0, 10)
    ]
    signatures = (
        MinHash(shingle_words=1)
        .sketches(pa.array(texts))
        .field("signature")
        .to_pylist()
    )
    min_hashes = np.frombuffer(b"".join(signatures), "<u4").reshape(500, 2, -1)
    similarities = (min_hashes[:, 0] == min_hashes[:, 1]).mean(axis=1)
    assert similarities.mean() == pytest.approx(0.8, abs=0.01)
    assert similarities.std() == pytest.approx((0.8 * 0.2 / 160) ** 0.5, rel=0.15)


@pytest.mark.parametrize("shingle_words", [4, 5])
def test_groups_match_brute_force_including_transitive_duplicates(spark, shingle_words):
    generator = TextGenerator(shingle_words)
    original = generator.text(150)
    edit_chain = [generator.text(150)]
    long_text = generator.text(100_000)
    for _ in range(40):
        edit_chain.append(generator.edited(edit_chain[-1], 4))
    variants = [generator.edited(original, generator.randint(3, 8)) for _ in range(300)]
    # Subsets of 80 and 79 out of 100 shingles: exactly at and just below the similarity threshold.
    boundary_texts = [
        make_number_text(base, base + size + shingle_words - 1)
        for base in (0, 1000)
        for size in (100, 80 - base // 1000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\nB",
        "a b a",
        "É",
        "é",
        *boundary_texts,
        *edit_chain,
        *variants,
        long_text,
        generator.edited(long_text, 99),
    ]
    rows = list(zip(generator.sample(range(-50, 1000), len(texts)), texts))
    result = near_duplicate_groups(documents(spark, rows), MinHash(shingle_words))
    assert sorted(collect_rows(result)) == sorted(
        find_near_duplicates(rows, shingle_words)
    )


def test_large_duplicate_cluster_generates_few_candidate_pairs_per_document(
    spark, monkeypatch
):
    generator = TextGenerator(1)
    pair_counts = []
    original_passing = minhash._passing
    monkeypatch.setattr(
        minhash,
        "_passing",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_passing(pairs, *args),
    )
    original = generator.text(150)
    texts = [generator.edited(original, i % 8) for i in range(2000)]
    texts += [f"{original} {generator.text(60)}" for _ in range(1000)]
    near_duplicate_groups(documents(spark, enumerate(texts)))
    assert max(pair_counts) < 10 * len(texts)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    first = make_number_text(0, 50)
    second = make_number_text(100, 150)
    docs = documents(
        spark,
        [
            (2, first),
            (2, first),
            (None, first),
            (None, second),
            (None, second),
            (3, None),
            (4, None),
        ],
    )
    assert sort_rows(drop_near_duplicates(docs).collect()) == sort_rows(
        [(2, first), (None, second), (3, None), (4, None)]
    )
    assert sort_rows(near_duplicate_groups(docs).collect()) == sort_rows(
        [
            *[(2, 46, 2, True), (None, 46, None, True)] * 2,
            (None, 46, 2, False),
            (3, 0, 3, True),
            (4, 0, 4, True),
        ]
    )


def test_query_matches_brute_force(spark, sample):
    assert sorted(
        collect_rows(minhash_near_dedup(spark, sample.folder))
    ) == find_near_duplicates(read_documents(sample.folder), 4)
