"""Similarity searches that use equi-joins on signatures to avoid all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.documents import with_pushdown_barrier
from leadflow.operators.frames import repartition_for_fan_out
from leadflow.operators.joins import lookup_join
from leadflow.operators.ranking import first_per_key, top_per_key
from leadflow.storage import pinned

# Maximum segments per string. Names of typical length get one segment per character.
_NUM_SEGMENTS = 64
_NUM_MINHASHES = 96
# The 32 narrow bands give 98% recall at a similarity of 0.5. When their buckets are large, the wider
# bands still isolate the most similar sets.
_BAND_WIDTHS = (3, 4, 6, 12)
# These two settings affect the cost and partitioning of the exact search, but never its results.
_CANDIDATES_PER_BUCKET = 3
_SETS_PER_BLOCK = 2048
_MIN_SIMILARITY = 0.5


def match_within_one_edit(probe_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return all pairs of distinct ``probe`` and distinct ``known`` strings with edit ``distance`` 0 or 1.

    A single edit affects one segment of the known string and leaves the prefix and suffix unchanged,
    so the join key is a hash of the string with one segment masked. Known strings that share a key
    differ only in that segment, which limits each bucket to roughly the size of the alphabet.
    """

    def build_signatures(df: DataFrame, text_col: str, length_deltas: str) -> DataFrame:
        return (
            repartition_for_fan_out(df, text_col)
            .selectExpr(text_col, f"explode(array({length_deltas})) AS change")
            .selectExpr(text_col, f"bigint(length({text_col}) + change) AS length")
            .where("length > 0")
            .selectExpr(
                "*",
                f"least(length, {_NUM_SEGMENTS}) AS pieces",
                f"explode(sequence(1, least(length, {_NUM_SEGMENTS}))) AS piece",
            )
            .selectExpr(
                text_col,
                f"""xxhash64(
                    length,
                    piece,
                    left({text_col}, int(length * (piece - 1) div pieces)),
                    right({text_col}, int(length - length * piece div pieces))
                ) AS signature""",
            )
        )

    return (
        build_signatures(probe_df, "probe", "-1, 0, 1")
        .join(build_signatures(known_df, "known", "0"), "signature")
        .select("probe", "known")
        .distinct()
        .withColumn("distance", F.levenshtein("probe", "known", 1))
        .where("distance >= 0")
    )


def most_similar_set(probe_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Match each distinct ``probe`` set to the ``known`` set with the highest Jaccard ``similarity``, if at least 0.5.

    Equivalent to an all-pairs comparison, with ties broken by the set that sorts first. LSH gives each probe a lower
    bound on similarity (``floor``), then an exact search checks every known set that could reach it. Sets are sorted,
    non-empty arrays of any size, and both inputs must be cheap to read more than once.
    """
    candidates_df = find_lsh_candidates(probe_df, known_df).join(
        _with_id(probe_df, "probe"), "probe_id"
    )
    candidates_df = _scored(
        lookup_join(candidates_df, _with_id(known_df, "known"), "known_id")
    )
    best_scores_df = candidates_df.groupBy("probe_id").agg(
        F.max("similarity").alias("floor")
    )
    lower_bounds_df = _with_id(probe_df, "probe").join(
        best_scores_df, "probe_id", "left"
    )
    lower_bounds_df = pinned(
        lower_bounds_df.withColumn("floor", F.greatest("floor", F.lit(_MIN_SIMILARITY)))
    )
    pairs_df = _scored(
        _prefix_filter_pairs(lower_bounds_df, _with_id(known_df, "known"))
    ).where("similarity >= floor")
    return first_per_key(
        pairs_df.select("probe", "known", "similarity"),
        ["probe"],
        [F.desc("similarity"), F.asc("known")],
    )


def find_lsh_candidates(probe_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return the ``probe_id`` and ``known_id`` hashes of sets whose MinHash signatures share a band.

    The candidates may miss the best match. Each bucket independently samples a few of its known sets, which
    bounds the number of candidates per probe regardless of dataset size or item frequency.
    """
    sample_order = [F.xxhash64("bucket", "known_id")]
    sampled_df = top_per_key(
        _band_buckets(known_df, "known"),
        ["bucket"],
        sample_order,
        _CANDIDATES_PER_BUCKET,
    )
    pairs_df = lookup_join(
        _band_buckets(probe_df, "probe"), sampled_df, "bucket", how="inner"
    )
    return pairs_df.select("probe_id", "known_id").distinct()


def _prefix_filter_pairs(probe_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return a superset of the pairs whose similarity reaches the probe's ``floor``, possibly with duplicates.

    With items ordered globally by ascending frequency, the overlap of two sets is bounded by each one's suffix length
    (``rest``) from their first common item, so only prefix items need to be joined. The sets for each item are split
    into blocks on both sides and every pair of blocks is joined, which spreads a frequent item across many tasks.
    """
    item_counts_df = pinned(
        known_df.select(F.explode("known").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("uses"))
    )
    probe_prefix_df = pinned(
        _prefix_items(probe_df, "probe", item_counts_df, F.col("floor"))
    )
    known_prefix_df = pinned(
        _prefix_items(known_df, "known", item_counts_df, F.lit(_MIN_SIMILARITY))
    )

    def count_blocks(prefix_df: DataFrame, side: str) -> DataFrame:
        return prefix_df.groupBy("item").agg(
            F.ceil(F.count("*") / _SETS_PER_BLOCK).alias(f"{side}_blocks")
        )

    block_counts_df = count_blocks(probe_prefix_df, "probe").join(
        count_blocks(known_prefix_df, "known"), "item"
    )
    join_keys = ["item", "probe_block", "known_block"]

    def replicate_to_blocks(
        prefix_df: DataFrame, sets_df: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        replicated_df = (
            lookup_join(prefix_df, block_counts_df, "item", how="inner")
            .join(sets_df, f"{side}_id")
            .selectExpr(
                *sets_df.columns,
                "item",
                f"rest AS {side}_rest",
                f"size({side}) AS {side}_size",
                f"aggregate({side}, 0L, (bits, one) -> bits | shiftleft(1L, int(pmod(xxhash64(one), 64)))) AS {side}_bits",
                f"pmod({side}_id, {side}_blocks) AS {side}_block",
                f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
            )
        )
        return repartition_for_fan_out(replicated_df, *join_keys)

    # Each bit that differs between the two bitmaps implies at least one item that the sets do not share.
    bitmap_bound = (
        "(probe_size + known_size - bit_count(probe_bits ^ known_bits)) div 2"
    )
    max_overlap = f"least(probe_rest, known_rest, {bitmap_bound})"
    pairs_df = replicate_to_blocks(probe_prefix_df, probe_df, "probe", "known").join(
        replicate_to_blocks(known_prefix_df, known_df, "known", "probe"), join_keys
    )
    return pairs_df.where(
        f"{max_overlap} / (probe_size + known_size - {max_overlap}) >= floor"
    )


def _prefix_items(
    sets_df: DataFrame, set_col: str, item_counts_df: DataFrame, min_similarity: Column
) -> DataFrame:
    """Return each ``item`` whose suffix length (``rest``) is at least ``min_similarity`` times the set size.

    An item's suffix consists of the item itself and all more frequent items in its set.
    """
    items_df = sets_df.select(
        f"{set_col}_id",
        F.size(set_col).alias("size"),
        min_similarity.alias("floor"),
        F.explode(set_col).alias("item"),
    )
    suffix_length = F.row_number().over(
        Window.partitionBy(f"{set_col}_id").orderBy(F.desc_nulls_last("uses"), "item")
    )
    ranked_df = lookup_join(items_df, item_counts_df, "item").withColumn(
        "rest", suffix_length
    )
    return ranked_df.where("rest / size >= floor").select(
        f"{set_col}_id", "item", "rest"
    )


def _scored(pairs_df: DataFrame) -> DataFrame:
    overlap_df = with_pushdown_barrier(
        pairs_df, "shared", F.size(F.array_intersect("probe", "known"))
    )
    return overlap_df.withColumn(
        "similarity", F.expr("shared / (size(probe) + size(known) - shared)")
    )


def _with_id(sets_df: DataFrame, set_col: str) -> DataFrame:
    return sets_df.select(set_col, F.xxhash64(set_col).alias(f"{set_col}_id"))


def _band_buckets(sets_df: DataFrame, set_col: str) -> DataFrame:
    minhash_expr = f"transform(sequence(1, {_NUM_MINHASHES}), seed -> array_min(transform({set_col}, item -> xxhash64(item, seed))))"
    band_exprs = ", ".join(
        f"transform(sequence(1, {_NUM_MINHASHES}, {width}), at -> xxhash64(slice(minima, at, {width})))"
        for width in _BAND_WIDTHS
    )
    signatures_df = with_pushdown_barrier(
        repartition_for_fan_out(_with_id(sets_df, set_col), f"{set_col}_id"),
        "minima",
        F.expr(minhash_expr),
    )
    return signatures_df.selectExpr(
        f"{set_col}_id", f"explode(concat({band_exprs})) AS bucket"
    )
