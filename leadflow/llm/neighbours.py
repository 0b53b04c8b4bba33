"""Approximate maximum inner product search (MIPS) using LSH forests.

The index is the LSH forest of Bawa, Condie and Ganesan (2005) with random hyperplane hashes. These ignore magnitude,
so vectors are first partitioned by norm (Yan et al., "Norm-Ranging LSH", 2018), then hash-partitioned by id into
shards of bounded size. Every query block searches every shard, and Spark merges the per-shard top-k results. Only
the shard count per norm range is broadcast, and duplicate vectors do not cause partition skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.arrays import iter_chunks, concat_ranges
from leadflow.operators.frames import repartition_for_fan_out
from leadflow.session import ship_library
from leadflow.storage import pinned

HASH_BITS = 32
# Norms in one shard differ by at most this factor.
_NORM_RANGE = 1.2
_ROWS_PER_CHUNK = 1024
_DIMENSIONS_PER_BUCKET = 64


class ForestSettings(NamedTuple):
    """LSH forest settings. More ``trees`` or a larger ``bucket_size`` raise recall and cost; larger shards lower both.

    Hyperplanes are less discriminative in higher dimensions, so ``bucket_size`` is scaled by
    ``ceil(dimensions / 64)``. The defaults then reach a recall of 0.9 on uniformly distributed directions, the worst
    case, where high-dimensional queries score most of each shard. Clustered embeddings need far fewer trees.
    """

    trees: int = 128
    bucket_size: int = 32
    shard_rows: int = 8192
    block_queries: int = 4096
    seed: int = 0


class PrefixForest:
    """An LSH forest that stores each tree as sorted hashes, so hashes sharing a prefix form a contiguous range."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self._planes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], trees * HASH_BITS), np.float32
        )
        hashes = self._hash_strings(vectors)
        self._rows = np.argsort(hashes, axis=1).astype(np.int32)
        # Each hash is prefixed with its tree index, so one binary search covers all trees.
        self._sorted = np.take_along_axis(hashes, self._rows, axis=1).ravel()

    def _hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Compute a hash per tree and vector: the tree index followed by one sign bit per hyperplane."""
        normalized = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        sign_bits = [
            np.packbits(normalized[chunk] @ self._planes > 0, axis=1)
            for chunk in _iter_row_chunks(len(vectors))
        ]
        hashes = np.concatenate(sign_bits).view(">u4").T.astype(np.int64, order="C")
        return hashes | np.arange(len(hashes))[:, None] << HASH_BITS

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length of each hash's longest prefix match in its tree, checking its two sorted neighbours."""
        positions = np.searchsorted(self._sorted, hashes)
        differing_bits = [
            self._sorted.take(positions - offset, mode="clip") ^ hashes
            for offset in (0, 1)
        ]
        return HASH_BITS - np.frexp(np.minimum(*differing_bits))[1].astype(np.int64)

    def _ascend(
        self, hashes: np.ndarray, bucket_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate range per query and tree, widened until half the trees have ``bucket_size`` entries.

        Trees ascend synchronously, one level at a time, each starting at its own longest prefix match. Requiring
        half the trees rather than a total count prevents one cluster of duplicates from ending the search early.
        """
        match_depths = self._descend(hashes)
        # Start at the median match depth: at deeper levels, fewer than half of the trees have any candidates.
        level = np.sort(match_depths, axis=0)[len(match_depths) // 2]
        starts = np.empty_like(hashes)
        ends = np.empty_like(hashes)
        active = np.arange(hashes.shape[1])
        while len(active):
            suffix_bits = HASH_BITS - np.minimum(match_depths[:, active], level[active])
            prefixes = hashes[:, active] >> suffix_bits
            starts[:, active] = np.searchsorted(self._sorted, prefixes << suffix_bits)
            ends[:, active] = np.searchsorted(self._sorted, prefixes + 1 << suffix_bits)
            is_full = (ends[:, active] - starts[:, active] >= bucket_size) & (
                match_depths[:, active] >= level[active]
            )
            active = active[(is_full.mean(axis=0) < 0.5) & (level[active] > 0)]
            level[active] -= 1
        return starts.T, ends.T

    def candidates(self, queries: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield, for each query, the sorted indices of rows that share a long hash prefix with it in any tree."""
        for chunk in _iter_row_chunks(len(queries)):
            for starts, ends in zip(
                *self._ascend(self._hash_strings(queries[chunk]), bucket_size)
            ):
                is_candidate = np.zeros(self._rows.shape[1], bool)
                is_candidate[
                    self._rows.ravel()[concat_ranges(starts, ends - starts)]
                ] = True
                yield np.flatnonzero(is_candidate)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The score is the exact inner
    product in double precision, ties go to the smaller id, and a query never matches its own id.

    Rows with a null id are skipped, as are vectors that are null, empty or zero or have a null or non-finite
    component. Duplicate ids keep the lexicographically largest vector. Only vectors of equal dimension are compared.
    """
    ship_library(vectors.sparkSession)
    index_vectors = pinned(_prepare_vectors(vectors))
    query_vectors = pinned(_prepare_vectors(queries))
    num_blocks = max(1, math.ceil(query_vectors.count() / settings.block_queries))
    # Small enough to broadcast: one row per dimension and norm range, and doubles span fewer than 8,000 ranges.
    shard_counts = index_vectors.groupBy("length", "norms").agg(
        F.ceil(F.count("*") / settings.shard_rows).alias("shards")
    )

    cogroup_key = F.struct("length", "norms", "shard", "block")
    shards = index_vectors.join(
        F.broadcast(shard_counts), ["length", "norms"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(vec_id), shards) AS shard",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
    )
    query_blocks = (
        query_vectors.drop("norms")
        .join(F.broadcast(shard_counts), "length")
        .selectExpr(
            "*",
            "explode(sequence(0L, shards - 1)) AS shard",
            f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
        )
    )
    shards, query_blocks = (
        repartition_for_fan_out(
            df.select(cogroup_key.alias("cell"), "vec_id", "vector"), "cell"
        ).groupBy(F.col("cell"))
        for df in (shards, query_blocks)
    )

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard.sort_by("vec_id"), query_block, k, settings)

    matches = shards.cogroup(query_blocks).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Return one valid ``vector`` of doubles per ``vec_id``, with its ``length`` and norm range index (``norms``)."""
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    ).where(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    norm = "least(aggregate(vector, 0D, (norm, x) -> hypot(norm, x)), 1e308D)"
    return (
        vectors.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .selectExpr(
            "*",
            "size(vector) AS length",
            f"int(round(log({_NORM_RANGE}D, {norm}))) AS norms",
        )
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    """Return each query's top ``k`` candidates in one shard. The shard must be sorted by id."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(query_block):
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard)
        queries = _to_matrix(query_block)
        forest = PrefixForest(vectors, settings.trees, settings.seed)
        bucket_scale = math.ceil(vectors.shape[1] / _DIMENSIONS_PER_BUCKET)
        candidates = forest.candidates(
            queries, bucket_scale * max(settings.bucket_size, k + 1)
        )
        for query_id, query, rows in zip(
            query_block["vec_id"].to_numpy(), queries, candidates
        ):
            rows = rows[ids[rows] != query_id]
            # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
            scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
            cutoff = np.partition(scores, -k)[-k] if len(rows) > k else -np.inf
            shortlist = np.flatnonzero(scores >= cutoff)
            top_k = shortlist[np.argsort(-scores[shortlist], kind="stable")[:k]]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _iter_row_chunks(num_rows: int) -> Iterator[slice]:
    return iter_chunks(np.ones(num_rows, np.int64), _ROWS_PER_CHUNK)
