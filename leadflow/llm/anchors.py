"""Candidate generation for duplicate text detection, using fingerprints of a small fraction of positions.

An *anchor* is the hash of a word or byte n-gram. Each sliding window selects one of its anchors based only on
its own content (winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows therefore select the same
anchor at the same offset, and a window whose anchor is not selected elsewhere is unique. A *seed* is a selected
anchor together with the consecutive windows that selected it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrays import concat_ranges, find_runs
from leadflow.llm.documents import DOCUMENT_KEY, Materializer
from leadflow.operators.joins import lookup_join

_POSITION_MASK = np.uint64((1 << 32) - 1)


class Seeds(NamedTuple):
    """Seeds for a batch of concatenated texts, with positions relative to the start of the batch.

    Periodic text selects the same anchor repeatedly. These selections are merged into one seed and counted in ``hits``.
    """

    row: np.ndarray
    anchor: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray
    hits: np.ndarray


def winnow(
    priorities: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    anchor_size: int,
    hash_fn: Callable[[np.ndarray], np.ndarray],
) -> Seeds:
    """Select the anchor with the minimum priority in each sliding window of each text, taking the leftmost on ties.

    A position's priority must depend only on the anchor that starts there. Only its upper 32 bits are compared.
    """
    window_mins = priorities & ~_POSITION_MASK | np.arange(
        len(priorities), dtype=np.uint64
    )
    num_candidates = window_size - anchor_size + 1
    num_compared = 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        num_compared += step

    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    run_starts, _ = find_runs(window_mins[window_starts])
    positions = (window_mins[window_starts[run_starts]] & _POSITION_MASK).astype(
        np.int64
    )
    rows = np.searchsorted(offsets, positions, "right") - 1
    anchors = hash_fn(positions).view(np.int64)
    seed_idx, hits = find_runs(rows, anchors)
    window_counts = np.diff(run_starts[seed_idx], append=len(window_starts))
    return Seeds(
        rows[seed_idx],
        anchors[seed_idx],
        positions[seed_idx],
        window_starts[run_starts[seed_idx]],
        window_counts,
        hits,
    )


def find_shared_seeds(seeds_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the seeds whose ``anchor`` is selected more than once in the corpus.

    Adds three per-anchor columns: ``picks`` (selection count), ``periodic`` (whether any seed has multiple hits) and
    ``leader`` (the earliest seed by document and ``position``). All are partially aggregated before the shuffle, and
    adaptive query execution handles skew from hot anchors.
    """
    seeds_df = materialize(seeds_df)
    anchor_counts_df = materialize(
        seeds_df.groupBy("anchor").agg(F.sum("hits").alias("picks")).where("picks > 1")
    )
    shared_df = materialize(seeds_df.join(anchor_counts_df, "anchor"))
    order_cols = [*DOCUMENT_KEY, "position"]
    payload_cols = [
        name for name in seeds_df.columns if name not in (*order_cols, "anchor", "hits")
    ]
    leaders_df = shared_df.groupBy("anchor").agg(
        F.min(F.struct(*order_cols, *payload_cols)).alias("leader"),
        (F.max("hits") > 1).alias("periodic"),
    )
    return lookup_join(shared_df, leaders_df, "anchor")
