"""Near-duplicate document clustering with MinHash LSH, avoiding all-pairs comparisons within buckets.

1. Compute a MinHash signature for each document. Documents with identical shingle sets collapse into one node.
2. Assign nodes that match on a signature band to the same bucket, and pair each member only with the bucket's
   centre. Candidate pairs are filtered by signature similarity, then verified on the full shingle sets.
3. Find the connected components of the resulting edges with the large-star/small-star algorithm.
4. A bucket that still spans several components may have undetected edges between non-centre members. Run an exact
   prefix filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) on those members,
   comparing only across components, so bucket sizes are not capped and no edge within a bucket is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.arrays import (
    TextBuffer,
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    build_struct_array,
    iter_text_chunks,
    hash_windows,
)
from leadflow.llm.components import merge_components, find_connected_components
from leadflow.llm.documents import (
    NO_ID,
    Materializer,
    intermediate_tables,
    key_columns,
    text_bytes,
)
from leadflow.operators.joins import lookup_join
from leadflow.session import ship_library
from leadflow.storage import pinned, unique_name

# Signature filter tolerance, in standard deviations. About 1 in 10**8 pairs at the threshold is wrongly rejected.
_SIGNATURE_SLACK = 6
# Bucket and edge tables are far smaller than the texts. One file per shuffle partition would be mostly overhead.
_NODES_PER_FILE = 100_000


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings. Documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    With the defaults, a pair exactly at the threshold shares no band with a probability of about 3e-6.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "the sizes must be positive, and the percentage at most 100"
            )

    def shingle_sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
        texts = TextBuffer.of(column)
        texts = texts._replace(
            data=texts.data | (texts.data - np.uint8(65) < 26) * np.uint8(32)
        )
        words = texts.words()
        counts = np.diff(words.offsets)
        # Zero-pad short texts so that each forms a single shingle.
        padded_offsets = lengths_to_offsets(np.maximum(counts, self.shingle_words))
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        hashes[concat_ranges(padded_offsets[:-1], counts)] = texts.hashes(
            words.starts, words.ends
        )
        counts = (np.diff(padded_offsets) - self.shingle_words + 1) * (counts > 0)
        shingles = hash_windows(
            hashes, concat_ranges(padded_offsets[:-1], counts), self.shingle_words
        ).view(np.int64)
        for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
            text_shingles.sort()
        text_indices = lengths_to_parent_indices(counts)
        is_first = mark_run_starts(text_indices, shingles)
        return shingles[is_first], np.bincount(
            text_indices[is_first], minlength=len(column)
        )

    def shingles(self, column: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list."""
        sets = (self.shingle_sets(column[chunk]) for chunk in iter_text_chunks(column))
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(lengths_to_offsets(sizes), shingles)
                for shingles, sizes in sets
            ]
        )

    def sketches(self, column: pa.Array) -> pa.Array:
        """Return the ``size``, 128-bit digest and ``signature`` (32-bit min-hashes) of each text's shingle set."""
        return pa.concat_arrays(
            [
                self._sketch(*self.shingle_sets(column[chunk]))
                for chunk in iter_text_chunks(column)
            ]
        )

    def _sketch(self, shingles: np.ndarray, sizes: np.ndarray) -> pa.StructArray:
        offsets = lengths_to_offsets(sizes)
        num_hashes = self.bands * self.band_rows
        multipliers, increments = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, num_hashes), dtype=np.uint32
        )
        keys = shingles.astype(np.uint32)
        hashed = np.empty(len(shingles), np.uint32)
        min_hashes = np.zeros((len(sizes), num_hashes), "<u4")
        non_empty = np.flatnonzero(sizes)
        # Multiply-add with an odd multiplier: the high bits, which determine the minimum, form a universal hash.
        for hash_index, (multiplier, increment) in enumerate(
            zip(multipliers | 1, increments)
        ):
            np.add(np.multiply(keys, multiplier, out=hashed), increment, out=hashed)
            min_hashes[non_empty, hash_index] = np.minimum.reduceat(
                hashed, offsets[non_empty]
            )
        high, low = (
            np.diff(lengths_to_offsets(part.view(np.int64))[offsets])
            for part in (shingles, mix64(shingles.view("u8")))
        )
        signatures = TextBuffer(
            min_hashes.view(np.uint8).ravel(),
            np.arange(len(sizes) + 1) * 4 * num_hashes,
        )
        return build_struct_array(
            size=sizes, high=high, low=low, signature=signatures.to_arrow()
        )

    def buckets(self, signature: Column) -> Column:
        width = 4 * self.band_rows
        return F.array(
            *(
                F.xxhash64(F.lit(band), F.substring(signature, band * width + 1, width))
                for band in range(self.bands)
            )
        )

    def signatures_agree(self, left: Column, right: Column) -> Column:
        """Check whether two signatures share enough min-hashes to warrant an exact comparison."""
        num_hashes = self.bands * self.band_rows
        threshold = self.percent / 100
        starts = F.sequence(F.lit(1), F.lit(4 * num_hashes), F.lit(4))
        matches = F.filter(
            starts, lambda pos: F.substring(left, pos, 4) == F.substring(right, pos, 4)
        )
        min_matches = num_hashes * threshold - _SIGNATURE_SLACK * math.sqrt(
            num_hashes * threshold * (1 - threshold)
        )
        return F.size(matches) >= min_matches

    def sets_agree(self, left: Column, right: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, using union size = total size - intersection size."""
        overlap = F.size(F.array_intersect(left, right))
        total_size = F.size(left).cast("long") + F.size(right)
        return (100 + self.percent) * overlap.cast("long") >= self.percent * total_size


def near_duplicate_groups(
    documents: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for every row.

    Matching is ASCII case-insensitive. A text shorter than a shingle forms a single shingle; a null text or one
    with no words has none and forms its own group. Duplicate rows get the same result. A document with a null id
    is grouped as usual, but is kept only if no group member has an id; ``component_id`` is then null. If several
    texts in a group share the smallest id, one is kept. Texts are never truncated. Other columns are dropped.
    """
    return _cluster_documents(documents, settings).select(
        F.nullif("node.id", F.lit(NO_ID)).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.nullif("root.id", F.lit(NO_ID)).alias("component_id"),
        F.expr("node = root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the smallest id, with all its columns."""
    key_col = f"key_{unique_name()}"
    roots = (
        _cluster_documents(documents, settings)
        .select(F.col("root").alias(key_col))
        .distinct()
    )
    deduplicated = documents.withColumn(
        key_col, F.struct(*key_columns())
    ).dropDuplicates([key_col])
    return deduplicated.join(roots, key_col, "left_semi").drop(key_col)


def _cluster_documents(documents: DataFrame, settings: MinHash) -> DataFrame:
    """Return the document key (``node``), shingle set ``size`` and component ``root`` for every row."""
    ship_library(documents.sparkSession)
    texts = documents.select(
        F.struct(*key_columns()).alias("node"), text_bytes().alias("text")
    )
    sketch_udf = F.arrow_udf(
        settings.sketches, "size long, high long, low long, signature binary"
    )
    with intermediate_tables(documents.sparkSession, "minhash") as materialize:
        sketches = materialize(
            texts.select("node", sketch_udf("text").alias("sketch")).select(
                "node", "sketch.*"
            )
        )
        num_files = max(
            documents.sparkSession.sparkContext.defaultParallelism,
            sketches.count() // _NODES_PER_FILE,
        )

        def compact(rows: DataFrame) -> DataFrame:
            return materialize(rows.coalesce(num_files))

        by_digest = sketches.where("size > 0").groupBy("high", "low")
        nodes = compact(
            by_digest.agg(
                F.min("node").alias("node"), F.first("signature").alias("signature")
            )
        )
        members = compact(_assign_lsh_buckets(nodes, settings, compact))
        signatures = nodes.select("node", "signature").join(
            members.select("node").distinct(), "node", "left_semi"
        )
        candidate_texts = texts.join(signatures, "node").dropDuplicates(["node"])
        shingles = F.arrow_udf(settings.shingles, "array<long>")("text")
        # Do not coalesce here: a task holds Python UDF buffers for every partition it reads.
        sets = materialize(
            candidate_texts.repartition(num_files).select(
                "node", "signature", shingles.alias("shingles")
            )
        )

        centre_pairs = (
            members.where("node <> centre")
            .selectExpr("centre AS a", "node AS b")
            .distinct()
        )
        roots = find_connected_components(
            compact(_passing(centre_pairs, sets, settings)), compact
        )
        unresolved_sets = compact(
            _find_mixed_bucket_nodes(members, roots, compact)
        ).join(sets, "node")
        candidate_pairs = compact(
            _find_cross_component_pairs(
                unresolved_sets, settings.percent, compact
            ).distinct()
        )
        if not candidate_pairs.isEmpty():
            component_edges = compact(
                _passing(candidate_pairs, sets, settings).select("root_a", "root_b")
            )
            roots = merge_components(roots, component_edges, compact)

        digest_roots = _with_roots(nodes, roots).select("high", "low", "root")
        return pinned(
            lookup_join(sketches, digest_roots, "high", "low").selectExpr(
                "node", "size", "coalesce(root, node) AS root"
            )
        )


def _assign_lsh_buckets(
    nodes: DataFrame, settings: MinHash, materialize: Materializer
) -> DataFrame:
    """Return each ``node`` of every non-singleton ``bucket``, with the bucket's ``members`` count and ``centre``.

    The centre is the member with the largest total bucket size. Among near-duplicates, the least modified document
    falls into the largest buckets and is similar to the most others.
    """
    entries = nodes.select(
        "node", F.explode(settings.buckets(F.col("signature"))).alias("bucket")
    )
    bucket_sizes = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .where("members > 1")
    )
    centrality = F.sum("members").over(Window.partitionBy("node"))
    members = materialize(
        entries.join(bucket_sizes, "bucket").withColumn("company", centrality)
    )
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("centre")
    )
    return lookup_join(members, centres, "bucket").drop("company")


def _passing(pairs: DataFrame, sets: DataFrame, settings: MinHash) -> DataFrame:
    """Return the node pairs (``a``, ``b``) that pass both the signature filter and the exact Jaccard check.

    A shingle set is shuffled along with a pair only if the pair passes the signature filter.
    """
    candidates = (
        pairs.join(sets.selectExpr("node AS a", "signature AS signature_a"), "a")
        .join(
            sets.selectExpr(
                "node AS b", "signature AS signature_b", "shingles AS set_b"
            ),
            "b",
        )
        .where(settings.signatures_agree(F.col("signature_a"), F.col("signature_b")))
        .join(sets.selectExpr("node AS a", "shingles AS set_a"), "a")
    )
    return candidates.where(settings.sets_agree(F.col("set_a"), F.col("set_b"))).select(
        *pairs.columns
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_mixed_bucket_nodes(
    members: DataFrame, roots: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each non-centre ``node`` that shares a bucket with one from another component, along with its ``root``."""
    non_centres = materialize(
        _with_roots(
            members.where("members > 2 AND node <> centre").select("bucket", "node"),
            roots,
        )
    )
    mixed_buckets = (
        non_centres.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("is_mixed"))
        .where("is_mixed")
    )
    return (
        lookup_join(non_centres, mixed_buckets, "bucket", how="inner")
        .select("node", "root")
        .distinct()
    )


def _find_cross_component_pairs(
    sets: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Return candidate node pairs (``a``, ``b``) with different roots, including all that meet the threshold.

    With shingles ordered by ascending frequency, the overlap of two sets is at most the suffix length (``rest``) of
    either set from their first common shingle. This bounds the size of a matching set at each shingle and prunes
    most shingles. Members of a shingle's dominant component are never paired with each other.
    """
    shingles = sets.select("node", "root", F.explode("shingles").alias("shingle"))
    shingle_counts = materialize(shingles.groupBy("shingle").count().where("count > 1"))
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    postings = sets.select(
        "node",
        "root",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    prefixes = materialize(
        postings.join(shingle_counts, "shingle")
        .withColumn("rest", suffix_length.cast("long"))
        .where(f"100 * rest >= {percent} * size")
        .selectExpr(
            "shingle",
            "node",
            "root",
            "size",
            f"rest * {100 + percent} div {percent} - size AS largest",
        )
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.expr("min(root) <> max(root) AS is_mixed")
    )
    candidates = lookup_join(
        prefixes, shingle_stats.where("is_mixed"), "shingle", how="inner"
    ).where("smallest <= largest")
    candidates = materialize(candidates.select(*prefixes.columns))
    component_counts = candidates.groupBy("shingle", "root").count()
    dominant_roots = component_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "root"))["root"].alias("dominant")
    )
    entries = materialize(lookup_join(candidates, dominant_roots, "shingle"))
    pairs = (
        entries.where("root <> dominant").alias("a").join(entries.alias("b"), "shingle")
    )
    return pairs.where(
        "(b.root = b.dominant OR a.root < b.root) AND a.size <= b.largest AND b.size <= a.largest"
    ).selectExpr("a.node AS a", "b.node AS b", "a.root AS root_a", "b.root AS root_b")
