"""Suffix array and longest common prefix (LCP) array construction by induced sorting in external memory.

Implements SA-IS (Nong, Zhang and Chan, 2009), using priority queues and inducing LCP values as in
Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).

A suffix is *S-type* if it is smaller than the next suffix, and *L-type* otherwise. An *LMS* (leftmost S-type) suffix,
called a "valley" in attribute and method names, is an S-type suffix preceded by an L-type one. An ascending scan of
the sorted LMS suffixes induces the order of all L-type suffixes, and a descending scan of those induces the order of
all S-type suffixes. LMS suffixes are sorted recursively, on a reduced text with one rank per LMS substring.

Suffixes with the same first symbol, type and initial run length share a *bucket*. A whole run is induced at once and
never into the bucket being scanned, so queue pops and pushes can be batched.

The queues use sequential file I/O. Tables indexed by position or bucket are memory-mapped and accessed randomly:
they use no task memory, but need fast storage once they exceed the machine's page cache.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from leadflow.llm.arrays import lengths_to_offsets, concat_ranges, find_runs
from leadflow.llm.external_memory import SuffixQueue, Workspace


class SortedSuffixes(NamedTuple):
    """A suffix array and its LCP array. ``prefixes[k]`` is the LCP of entries ``k - 1`` and ``k``; both ends are 0."""

    positions: np.ndarray
    prefixes: np.ndarray

    def reversed(self) -> SortedSuffixes:
        return SortedSuffixes(self.positions[::-1], self.prefixes[::-1])


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_prefix: int, workspace: Workspace
) -> SortedSuffixes:
    """Build the suffix and LCP arrays of a text with symbols below ``alphabet_size``, ending in a unique 0 sentinel.

    LCP values are exact up to ``max_prefix``; larger values are capped at it.
    """
    if len(text) == 1:
        return SortedSuffixes(np.zeros(1, np.int32), np.zeros(2, np.uint8))
    level = _RecursionLevel(text, alphabet_size, max_prefix, workspace)
    return level.induce(level.sorted_valleys(), with_prefixes=True)


class _RecursionLevel:
    """The text at one recursion level and the lookup tables shared by both induction scans."""

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        max_prefix: int,
        workspace: Workspace,
    ):
        self.text = text
        self.max_prefix = max_prefix
        self.space = workspace
        self.index_type = np.int32 if len(text) + alphabet_size < 1 << 29 else np.int64
        self.prefix_type = np.min_scalar_type(max_prefix)

        first_bucket = workspace.zeros(alphabet_size + 1, self.index_type)
        for starts, lengths, _ in self._runs():
            np.maximum.at(
                first_bucket[1:], text[starts], (2 * lengths).astype(self.index_type)
            )
        np.cumsum(first_bucket, out=first_bucket, dtype=self.index_type)

        # Per position: its bucket, and the length of the run ending just before it (negative for S-type runs).
        self.bucket, self.run_before = (
            workspace.zeros(len(text) + 1, self.index_type) for _ in range(2)
        )
        # Per bucket: suffix count, LMS suffix count, first symbol and initial run length (negative for S-type).
        self.sizes, self.valley_sizes, self.symbol, self.run = (
            workspace.zeros(int(first_bucket[-1]), self.index_type) for _ in range(4)
        )
        self.valleys = workspace.collect(
            (self._classify(first_bucket, *runs) for runs in self._runs()),
            self.index_type,
        )

    def _runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (starts, lengths, is_s_type) for runs of equal symbols. The sentinel counts as S-type."""
        start = 0
        for block in self.space.blocks(len(self.text) - 1):
            ends = (
                np.flatnonzero(self.text[block] != self.text[1:][block])
                + block.start
                + 1
            )
            if len(ends):
                starts = np.concatenate(([start], ends[:-1]))
                start = ends[-1]
                yield starts, ends - starts, self.text[starts] < self.text[ends]
        yield np.array([start]), np.array([1]), np.array([True])

    def _classify(
        self,
        first_bucket: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        is_s_type: np.ndarray,
    ) -> np.ndarray:
        """Record consecutive runs in the lookup tables and return their LMS positions.

        Among suffixes with the same first symbol, L-type suffixes sort first, by increasing run length, then S-type.
        """
        block = slice(starts[0], starts[-1] + lengths[-1])
        signs = 1 - 2 * is_s_type.astype(self.index_type)
        one = self.index_type(1)
        run = (
            np.repeat(starts + lengths, lengths) - np.arange(block.start, block.stop)
        ) * np.repeat(signs, lengths)
        self.bucket[block] = buckets = (
            first_bucket[self.text[block] + (run < 0)] + run - (run > 0)
        )
        self.symbol[buckets], self.run[buckets] = self.text[block], run
        self.run_before[starts + lengths] = lengths * signs
        lms_positions = starts[is_s_type & (self.run_before[starts] > 0)]
        np.add.at(self.sizes, buckets, one)
        np.add.at(self.valley_sizes, self.bucket[lms_positions], one)
        return lms_positions

    def induce(
        self, lms_suffixes: SortedSuffixes, with_prefixes: bool
    ) -> SortedSuffixes:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        l_scan = _InductionScan(self, 1, with_prefixes)
        l_result = l_scan.run(
            (lms_suffixes.positions[block], lms_suffixes.prefixes[block])
            for block in self._blocks(lms_suffixes)
        ).reversed()

        def drop_lms_suffixes(block: slice) -> tuple[np.ndarray, np.ndarray]:
            positions = l_result.positions[block]
            keep_mask = (self.run[self.bucket[positions]] > 0) | (
                positions == len(self.text) - 1
            )
            return positions[keep_mask], l_result.prefixes[block][keep_mask]

        return (
            _InductionScan(self, -1, with_prefixes)
            .run(map(drop_lms_suffixes, self._blocks(l_result)))
            .reversed()
        )

    def _blocks(self, suffixes: SortedSuffixes) -> Iterator[slice]:
        return self.space.blocks(len(suffixes.positions))

    def sorted_valleys(self) -> SortedSuffixes:
        """Sort the LMS suffixes and compute their LCP values.

        The LCP of two LMS suffixes covers their matching LMS substrings and may extend into the next substring.
        """
        ranks, num_ranks, reduced = self._named_stretches()
        if num_ranks < len(ranks):
            reduced = sort_suffixes(ranks, num_ranks, self.max_prefix, self.space)
        positions = self.space.collect(
            (self.valleys[reduced.positions[block]] for block in self._blocks(reduced)),
            self.index_type,
        )
        prefixes = self.space.zeros(len(ranks) + 1, self.prefix_type)
        for block in self.space.blocks(len(ranks) - 1):
            current = positions[1:][block]
            previous = positions[block]
            lcp = (
                self.valleys[reduced.positions[1:][block] + reduced.prefixes[1:][block]]
                - current
            )
            active = np.flatnonzero(lcp < self.max_prefix)
            while len(active):
                active_lcp = lcp[active]
                is_equal = (
                    self.text[current[active] + active_lcp]
                    == self.text[previous[active] + active_lcp]
                )
                active = active[is_equal & (active_lcp < self.max_prefix)]
                lcp[active] += 1
            prefixes[1:][block] = np.minimum(lcp, self.max_prefix)
        return SortedSuffixes(positions, prefixes)

    def _named_stretches(self) -> tuple[np.ndarray, int, SortedSuffixes]:
        """Return the rank of each LMS substring, the number of distinct ranks, and the LMS indices sorted by rank.

        Inducing from the LMS suffixes in any order sorts them by their LMS substrings.
        """
        workspace = self.space
        lms_positions = self.valleys
        zero_prefixes = workspace.zeros(len(lms_positions) + 1, self.prefix_type)
        partially_sorted = self.induce(
            SortedSuffixes(lms_positions, zero_prefixes), with_prefixes=False
        )
        lms_id_by_position = workspace.zeros(len(self.text), self.index_type)
        for block in workspace.blocks(len(lms_positions)):
            lms_id_by_position[lms_positions[block]] = (
                np.arange(block.start, block.stop) + 1
            )
        lms_id_blocks = (
            lms_id_by_position[partially_sorted.positions[block]]
            for block in self._blocks(partially_sorted)
        )
        order = workspace.collect(
            (lms_ids[lms_ids > 0] - 1 for lms_ids in lms_id_blocks), self.index_type
        )

        ranks = workspace.zeros(len(lms_positions), self.index_type)
        last_rank = 0
        for block in workspace.blocks(len(lms_positions) - 1):
            lms_indices = order[block.start : block.stop + 1]
            starts = lms_positions[lms_indices]
            lengths = lms_positions.take(lms_indices + 1, mode="clip") - starts + 1
            is_new = lengths[1:] != lengths[:-1]
            same_length = np.flatnonzero(~is_new)
            positions = concat_ranges(starts[same_length], lengths[same_length])
            is_mismatch = (
                self.text[positions]
                != self.text[
                    positions
                    + np.repeat(np.diff(starts)[same_length], lengths[same_length])
                ]
            )
            is_new[
                same_length[
                    lengths_to_offsets(lengths[same_length]).searchsorted(
                        np.flatnonzero(is_mismatch), "right"
                    )
                    - 1
                ]
            ] = True
            ranks[lms_indices[1:]] = last_rank + np.cumsum(is_new)
            last_rank += int(is_new.sum())
        return ranks, last_rank + 1, SortedSuffixes(order, zero_prefixes)


class _InductionScan:
    """One pass over a priority queue: ascending (direction 1) induces L-type suffixes, descending (-1) S-type.

    A suffix's priority is the next free slot in its bucket. Within a bucket, suffixes arrive in their final order.
    """

    def __init__(self, level: _RecursionLevel, direction: int, with_prefixes: bool):
        self._level = level
        self._direction = direction
        self._with_prefixes = with_prefixes
        workspace = level.space
        num_buckets = len(level.sizes)
        # Per bucket: the next free slot, and the slot of the last suffix that induced into it. Until the first
        # induction, the latter holds the bitwise complement of the bucket's LCP with the previous bucket.
        self._free, self._inducer = (
            workspace.zeros(num_buckets, level.index_type) for _ in range(2)
        )
        self._size, last_run = 0, (-1, 0)
        for block in workspace.blocks(num_buckets):
            buckets = (
                np.arange(block.start, block.stop)
                if direction > 0
                else num_buckets - 1 - np.arange(block.start, block.stop)
            )
            lms_only = (level.run[buckets] < 0) & (direction > 0)
            sizes = np.where(
                lms_only, level.valley_sizes[buckets], level.sizes[buckets]
            )
            buckets = buckets[sizes > 0]
            offsets = self._size + lengths_to_offsets(sizes[sizes > 0])
            symbols = np.append(last_run[0], level.symbol[buckets])
            lengths = np.append(last_run[1], abs(level.run[buckets]))
            self._inducer[buckets] = ~(
                np.minimum(lengths[1:], lengths[:-1]) * (symbols[1:] == symbols[:-1])
            )
            self._free[buckets], self._size, last_run = (
                offsets[:-1],
                int(offsets[-1]),
                (symbols[-1], lengths[-1]),
            )
        self._queue = SuffixQueue(
            workspace, self._size, level.index_type, level.prefix_type
        )
        # The last slot at which each LCP value occurred, which is all the state later range-minimum queries need.
        self._last_seen = np.full(level.max_prefix + 1, -1)

    def run(self, seeds: Iterable[tuple[np.ndarray, np.ndarray]]) -> SortedSuffixes:
        """Return the seeds and all suffixes induced from them, in scan order. Seeds are (positions, LCPs) batches."""
        level = self._level
        for positions, prefixes in seeds:
            order, buckets, bucket_starts, _, slots = self._places(positions)
            prefixes = prefixes[order]
            prev_inducers = self._inducer[buckets]
            prefixes[bucket_starts[prev_inducers < 0]] = np.minimum(
                ~prev_inducers[prev_inducers < 0], level.max_prefix
            )
            self._inducer[buckets] = 0
            self._queue.push(slots, positions[order], prefixes)

        result = SortedSuffixes(
            level.space.zeros(self._size, level.index_type),
            level.space.zeros(self._size + 1, level.prefix_type),
        )
        start = 0
        for positions, prefixes in self._queue.drain():
            end = start + len(positions)
            result.positions[start:end], result.prefixes[start:end] = (
                positions,
                prefixes,
            )
            self._induce_from(positions, result.prefixes[start : end + 1], start)
            if self._with_prefixes:
                np.maximum.at(self._last_seen, prefixes, np.arange(start, end))
            start = end
        return result

    def _places(self, positions: np.ndarray) -> tuple[np.ndarray, ...]:
        """Sort suffixes by bucket and reserve their slots. Returns (order, buckets, bucket_starts, counts, slots)."""
        index_bits = len(positions).bit_length()
        keys = self._level.bucket.take(positions) * np.int64(
            self._direction << index_bits
        ) + np.arange(len(positions))
        keys.sort()
        bucket_starts, counts = find_runs(keys >> index_bits)
        buckets = abs(keys[bucket_starts] >> index_bits)
        next_free = self._free[buckets]
        self._free[buckets] = next_free + counts
        return (
            keys & (1 << index_bits) - 1,
            buckets,
            bucket_starts,
            counts,
            np.repeat(next_free - bucket_starts, counts) + np.arange(len(keys)),
        )

    def _induce_from(
        self, positions: np.ndarray, prefixes: np.ndarray, start: int
    ) -> None:
        """Enqueue the runs ending just before the given suffixes, which occupy consecutive slots from ``start``.

        The LCP of adjacent suffixes in a bucket is their run length plus the minimum LCP between their inducers.
        """
        lengths = self._level.run_before.take(positions) * self._direction
        inducers = (lengths > 0).nonzero()[0]
        if not len(inducers):
            return
        run_lengths = lengths[inducers]
        if run_lengths.max() > 1:
            inducers = np.repeat(inducers, run_lengths)
            run_lengths = concat_ranges(1, run_lengths)
        induced = positions[inducers] - run_lengths
        order, buckets, bucket_starts, counts, slots = self._places(induced)
        if not self._with_prefixes:
            return self._queue.push(
                slots, induced[order], np.zeros(len(order), prefixes.dtype)
            )

        inducers = inducers[order]
        run_lengths = run_lengths[order]
        prev_inducers = self._inducer[buckets]
        lcp = run_lengths.copy()
        lcp[1:] += np.minimum.reduceat(prefixes, inducers + 1)[:-1]
        prior_min_lcp = np.maximum.accumulate(self._last_seen).searchsorted(
            prev_inducers, "right"
        )
        min_lcp = np.minimum(
            np.minimum.accumulate(prefixes)[inducers[bucket_starts]], prior_min_lcp
        )
        lcp[bucket_starts] = np.where(
            prev_inducers < 0, ~prev_inducers, run_lengths[bucket_starts] + min_lcp
        )
        self._inducer[buckets] = inducers[bucket_starts + counts - 1] + start
        self._queue.push(slots, induced[order], np.minimum(lcp, self._level.max_prefix))
