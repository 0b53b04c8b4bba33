"""Test approximate nearest-neighbour search with the prefix forest against exhaustive search."""

import numpy as np
import pyarrow as pa
import pytest

from leadflow.llm.neighbours import (
    ForestSettings,
    PrefixForest,
    find_nearest_neighbours,
)
from leadflow.llm.queries import forest_neighbours
from tests.brute_force.terms import group_by_key
from tests.llm.support import add_placeholder_columns
from tests.support import format_schema, collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result, vectors, k):
    """Return recall@k, asserting that every 20th vector has k neighbours in rank order with exact scores."""
    rows_by_query = group_by_key(sorted(collect_rows(result)), lambda row: row[0])
    hits = []
    assert list(rows_by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in rows_by_query.items():
        _, ranks, ids, scores = zip(*rows)
        exact_scores = vectors @ vectors[query_id]
        assert (
            ranks == tuple(range(1, k + 1))
            and query_id not in ids
            and len(set(ids)) == k
        )
        assert scores == pytest.approx(exact_scores[list(ids)]) and rows == sorted(
            rows, key=lambda row: (-row[3], row[2])
        )
        hits += list(
            exact_scores[list(ids)]
            >= np.sort(np.delete(exact_scores, query_id))[-k] - 1e-12
        )
    return np.mean(hits)


@pytest.mark.parametrize("shape", ["even", "unequal norms", "crowded"])
def test_recall_is_at_least_90_percent(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((9000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "unequal norms":
        vectors *= rng.lognormal(0, 0.3, (len(vectors), 1))
    if shape == "crowded":
        vectors[::3] = vectors[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )
    result = find_nearest_neighbours(
        df, df.where("vec_id % 20 = 0"), 20, ForestSettings(block_queries=200)
    )
    assert compute_recall(result, vectors, 20) >= 0.9
    if shape == "crowded":
        assert sorted(
            row.vec_id for row in result.where("query_id = 0").collect()
        ) == list(range(3, 61, 3))


@pytest.mark.parametrize("length", [64, 128, 384])
def test_recall_holds_on_full_shard_across_dimensions(spark, length):
    vectors = np.random.default_rng(3).standard_normal(
        (ForestSettings().shard_rows, length)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )
    assert (
        compute_recall(
            find_nearest_neighbours(df, df.where("vec_id % 20 = 0"), 20), vectors, 20
        )
        >= 0.9
    )


def test_candidate_set_is_small_and_contains_query_cluster():
    rng = np.random.default_rng(2)
    vectors = np.repeat(
        rng.standard_normal((100, 32)), 40, axis=0
    ) + 0.1 * rng.standard_normal((4000, 32))
    [candidates] = PrefixForest(vectors, trees=16, seed=0).candidates(
        vectors[:1], bucket_size=30
    )
    assert set(range(40)) <= set(candidates) and len(candidates) < 400


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (4, [2.0, -5.0]),
        (5, [1.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    df = spark.createDataFrame(
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_embeddings, 10)], SCHEMA
    )
    df = add_placeholder_columns(df, "vector", "score", "rank", "cell", "length")
    result = find_nearest_neighbours(df, df.where("vec_id = 1 OR vec_id > 4"), 20)
    assert sorted(collect_rows(result)) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1.0),
    ]
    assert (
        find_nearest_neighbours(df.limit(0), df, 20).isEmpty()
        and find_nearest_neighbours(df, df.limit(0), 20).isEmpty()
    )


def test_query_finds_neighbours_for_every_20th_embedding(spark, large):
    result = forest_neighbours(spark, large.folder)
    assert (
        format_schema(result)
        == "query_id bigint, rank int, vec_id bigint, score double"
    )
    vectors = np.array(
        [
            row.embedding
            for row in sorted(large.table("embeddings"), key=lambda row: row.vec_id)
        ]
    )
    assert compute_recall(result, vectors, 20) >= 0.9
