"""Quality filtering with count-based heuristics and an n-gram likelihood ratio of trusted to raw text.

The score is the importance weight of Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023), normalized by length and compared with a fixed threshold rather than used for sampling. Everything runs in
the JVM. Fitting shuffles one count per bucket and task, and scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.documents import with_struct_fields
from leadflow.llm.expressions import indices, let, total, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_ENDING_LENGTH = 2
_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class NgramRatio:
    """A hashed n-gram model that stores each bucket's log probability ratio of trusted to raw text."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        buckets: int = 1 << 15,
        smoothing: float = 10.0,
    ) -> NgramRatio:
        """Fit the model on n-gram counts from the ``text`` column of both DataFrames.

        Raw counts are scaled to the trusted total before ``smoothing`` is added to both, so low-count buckets have
        a ratio near one regardless of corpus size. If either corpus has no words, every ratio is one.
        """
        labelled_texts = trusted.select("text", F.lit(0).alias("side")).union(
            raw.select("text", F.lit(1))
        )
        ngrams = (
            F.col("hash"),
            _combine_hashes(F.col("hash"), F.col("next"), 1),
            _hash_word_suffix(F.col("word")),
        )
        bucket_counts = (
            labelled_texts.select(
                "side", F.explode(F.array(split_words(F.col("text")))).alias("words")
            )
            .select("side", "words", F.posexplode("words").alias("at", "word"))
            .withColumn("hash", F.xxhash64("word"))
            .withColumn(
                "next",
                F.expr("if(at + 1 < size(words), xxhash64(get(words, at + 1)), NULL)"),
            )
            .select(
                "side",
                F.explode(F.array(*(F.pmod(ngram, buckets) for ngram in ngrams))).alias(
                    "bucket"
                ),
            )
            .groupBy("side", "bucket")
            .count()
        )
        trusted_counts, raw_counts = counts = [0] * buckets, [0] * buckets
        for side, bucket, count in bucket_counts.collect():
            counts[side][bucket] = count
        if not any(raw_counts):
            return cls((0.0,) * buckets)
        scale = sum(trusted_counts) / sum(raw_counts)
        return cls(
            tuple(
                math.log((a + smoothing) / (b * scale + smoothing))
                for a, b in zip(trusted_counts, raw_counts)
            )
        )

    def score(self, words: Column) -> Column:
        """Return the log-likelihood ratio per word, or 0 if there are no words."""
        return _with_hashes(words, self.score_hashed)

    def score_hashed(
        self, words: Column, word_hashes: Column, bigram_hashes: Column
    ) -> Column:
        """Compute ``score`` from precomputed word and bigram hashes."""
        # A single string that is constant-folded into an array is much faster to build than one literal per bucket.
        lookup_table = F.split(
            F.lit(",".join(f"{value:.4f}" for value in self.log_ratios)), ","
        ).cast("array<double>")

        def sum_log_ratios(log_ratios: Column) -> Column:
            def get_log_ratio(ngram: Column) -> Column:
                return log_ratios[F.pmod(ngram, len(self.log_ratios))]

            suffix_score = total(
                words, lambda word: get_log_ratio(_hash_word_suffix(word)), "double"
            )
            return (
                total(word_hashes, get_log_ratio, "double")
                + total(bigram_hashes, get_log_ratio, "double")
                + suffix_score
            )

        return let(lookup_table, sum_log_ratios) / F.greatest(F.size(words), F.lit(1))


def score_quality(
    documents: DataFrame, model: NgramRatio, threshold: float = -1.0
) -> DataFrame:
    """Add quality metrics, ``log_ratio`` and filter flags to each row, based only on its text.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words in five-word windows that occur more than once in the text.
    * ``base_failed``: fewer than 10 words, or over 20% of them repeated.
    * ``kept``: not ``base_failed``, and ``log_ratio`` is at least the threshold.

    Null and empty texts get zero for every metric and are rejected. Ids are ignored, duplicate rows get the same
    results, and texts are never truncated. Existing columns with the same name as an output are overwritten.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def compute_metrics(
        words: Column, word_hashes: Column, bigram_hashes: Column
    ) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            sum(_count_occurrences(text, symbol) for symbol in SYMBOLS)
            .cast("long")
            .alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(word_hashes, bigram_hashes).alias("n_repeat_words"),
            model.score_hashed(words, word_hashes, bigram_hashes).alias("log_ratio"),
        )

    def add_filter_flags(metrics: Column) -> Column:
        num_words = metrics["n_words"]
        num_repeated = metrics["n_repeat_words"]
        failed = (num_words < MIN_WORDS) | (
            100 * num_repeated > MAX_REPEAT_PERCENT * num_words
        )
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & (metrics["log_ratio"] >= threshold)
        )

    return with_struct_fields(
        documents,
        let(_with_hashes(split_words(text), compute_metrics), add_filter_flags),
    )


def _with_hashes(
    words: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Evaluate ``func(words, word_hashes, bigram_hashes)``, hashing each word only once for all its n-grams."""

    def bind_word_hashes(bound_words: Column) -> Column:
        def bind_bigram_hashes(hashes: Column) -> Column:
            return let(
                _extend_ngram_hashes(hashes, hashes, 1),
                lambda bigram_hashes: func(bound_words, hashes, bigram_hashes),
            )

        return let(
            F.transform(bound_words, lambda word: F.xxhash64(word)), bind_bigram_hashes
        )

    return let(words, bind_word_hashes)


def _hash_word_suffix(word: Column) -> Column:
    """Hash the last two characters of a word, as a feature alongside unigrams and bigrams.

    Noisy text consists mostly of unseen words, which hash uniformly across the buckets; their suffixes do not.
    """
    return F.hash(F.substring(word, -_ENDING_LENGTH, _ENDING_LENGTH))


def _combine_hashes(head: Column, tail: Column, head_length: int) -> Column:
    """Combine the hashes of two adjacent n-grams. ``tail`` is null at the end of a text.

    Each word's hash is shifted by its position, so two 5-grams collide with a probability of at most 2**-60.
    """
    return head.bitwiseXOR(
        F.shiftrightunsigned(F.coalesce(tail, F.lit(-1)), head_length)
    )


def _extend_ngram_hashes(heads: Column, tails: Column, head_length: int) -> Column:
    """Combine each n-gram hash in ``heads`` with the one in ``tails`` that starts ``head_length`` words later."""
    shifted_tails = F.slice(tails, head_length + 1, F.size(tails))
    return F.zip_with(
        heads,
        shifted_tails,
        lambda head, tail: _combine_hashes(head, tail, head_length),
    )


def _count_occurrences(text: Column, symbol: str) -> Column:
    return F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(symbol), F.lit(""))
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, index - 1))) | (
                key(item) == key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), select_duplicates)


def _count_repeated_words(word_hashes: Column, bigram_hashes: Column) -> Column:
    """Count the words covered by repeated five-word windows, counting overlaps only once.

    Longs sort much faster than structs, so windows are prefiltered on half of their hash, packed with their position.
    """

    def count_covered_words(starts: Column) -> Column:
        return total(
            indices(F.size(starts)),
            lambda i: F.least(F.get(starts, i + 1) - starts[i], window_size),
        )

    def count_repeats(windows: Column) -> Column:
        def unpack_window(packed_value: Column) -> Column:
            pos = packed_value.bitwiseAND(_POSITION_MASK).cast("int")
            return F.struct(windows[pos].alias("hash"), pos.alias("at"))

        packed = F.transform(
            windows, lambda value, pos: value.bitwiseAND(~_POSITION_MASK).bitwiseOR(pos)
        )
        candidates = F.transform(
            _find_duplicates_by_key(
                packed, lambda value: value.bitwiseAND(~_POSITION_MASK)
            ),
            unpack_window,
        )
        num_repeated = let(
            F.sort_array(
                _find_duplicates_by_key(candidates, lambda window: window["hash"])["at"]
            ),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), num_repeated
        ).otherwise(0)

    window_size = F.lit(REPEAT_WINDOW)
    five_gram_hashes = _extend_ngram_hashes(
        _extend_ngram_hashes(bigram_hashes, bigram_hashes, 2), word_hashes, 4
    )
    return let(
        F.slice(
            five_gram_hashes,
            1,
            F.greatest(F.size(word_hashes) - window_size + 1, F.lit(0)),
        ),
        count_repeats,
    )
