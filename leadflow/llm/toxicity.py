"""Toxicity scoring based on fuzzy lexicon matching, with each match weighted by its context.

The lexicon, an allowlist of harmless words that resemble its terms, and the weights that turn matches into a probability
are all learned from labelled texts. Scoring needs no shuffle and broadcasts only the model, whose size is bounded.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrays import (
    TextBuffer,
    mark_run_starts,
    mix64,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    build_struct_array,
    iter_text_chunks,
)
from leadflow.llm.documents import intermediate_tables, with_struct_fields
from leadflow.llm.levenshtein import NO_TERM, WILDCARD, LexiconAutomaton
from leadflow.llm.tokens import sanitize_utf8
from leadflow.session import ship_library

# English cue words for reported speech or discussion of a term, and for addressing the reader directly.
REPORTING_WORDS = (
    "called",
    "calls",
    "insult",
    "quote",
    "quoted",
    "said",
    "says",
    "slur",
    "term",
    "word",
    "wrote",
)
ADDRESSING_WORDS = ("u", "ur", "you", "you're", "your", "yours", "yourself")
# Digits and symbols used as substitutes for letters.
LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}

CONTEXT_WORDS = 4
QUOTATION_WORDS = 30
# Multipliers for a match inside quotation marks, after a reporting word, or otherwise near an addressing word.
QUOTED, REPORTED, ADDRESSED = 0.1, 0.3, 2.0

_STEM_LENGTHS = (4, 6)
# Minimum log-likelihood ratio for a term to count as overrepresented in toxic texts.
_MIN_EVIDENCE = 8.0
_IS_WORD_BYTE = np.array(
    [
        byte > 127 or chr(byte) in f"{string.ascii_letters}{string.digits}'@"
        for byte in range(256)
    ]
)
_LEETSPEAK_BYTE_TABLE = bytes.maketrans(
    "".join(LEETSPEAK_MAP).encode(), "".join(LEETSPEAK_MAP.values()).encode()
)
_TYPOGRAPHIC_QUOTES = "[“”„«»]"
_TYPOGRAPHIC_BREAKS = r"[\x{A0}¡¿\x{2000}-\x{200A}\x{2010}-\x{2015}…]"


@dataclass(frozen=True)
class ToxicityModel:
    """Lowercase ``terms`` with strengths from 0 to 1, a ``harmless`` word allowlist, and logistic regression ``weights``.

    The weights apply to the intercept, exact matches, fuzzy matches, and matches per hundred words. The defaults suit
    a hand-written lexicon. Fitting uses them as initial values and as the prior, which dominates if labels are uninformative.
    """

    terms: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    weights: tuple[float, float, float, float] = (-4.0, 2.0, 1.0, 2.0)

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        known_terms: Iterable[str] = (),
        max_terms: int = 2000,
        max_harmless: int = 100_000,
    ) -> ToxicityModel:
        """Fit on a bounded sample with ``text`` and ``label`` (0 or 1) columns, e.g. from ``sample_labelled_documents``.

        Words and stems become terms if they occur mostly in toxic texts, and more often than chance would explain. One
        row of four features per text is collected to fit the weights. Without labels, only ``known_terms`` are matched.
        """
        ship_library(labelled.sparkSession)
        with intermediate_tables(labelled.sparkSession, "lexicon") as materialize:
            is_toxic = (F.col("label") > 0).alias("toxic")
            sample = materialize(
                labelled.dropna(subset=["label"]).select(
                    sanitize_utf8(F.col("text")).alias("text"), is_toxic
                )
            )
            word_counts = materialize(_aggregate_word_usage(sample))
            learned_terms = (
                _select_lexicon_terms(word_counts).limit(max_terms).collect()
            )
            model = cls(
                dict.fromkeys(known_terms, 1.0)
                | {word: strength for word, strength in learned_terms}
            )

            clean_words = word_counts.where("clean > 1 AND clean > 2 * toxic")
            false_positives = clean_words.where(
                F.arrow_udf(model._resembles_a_term, "boolean")("word")
            )
            allowlist_rows = (
                false_positives.orderBy(F.desc("clean"), "word")
                .limit(max_harmless)
                .collect()
            )
            model = replace(
                model, harmless=frozenset(row.word for row in allowlist_rows)
            )

            examples = sample.select(
                "toxic", F.arrow_udf(model._features, "array<double>")("text")
            ).toArrow()
        features = (
            examples[1]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(model.weights))
        )
        return replace(
            model,
            weights=_fit_logistic_regression(
                features, examples[0].to_numpy(), np.array(model.weights)
            ),
        )

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(list(self.terms))

    def _lookup(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching term id and edit distance for each lowercase word."""
        normalized = (
            TextBuffer.of(words)
            .data.tobytes()
            .translate(_LEETSPEAK_BYTE_TABLE)
            .decode()
        )
        code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
        term_ids, distances = self._automaton.match(
            code_points, lengths_to_offsets(pc.utf8_length(words).to_numpy())
        )
        fuzzy_idx = np.flatnonzero(distances)
        term_ids[
            fuzzy_idx[
                [word in self.harmless for word in words.take(fuzzy_idx).to_pylist()]
            ]
        ] = NO_TERM
        return term_ids, distances

    def _resembles_a_term(self, words: pa.Array) -> pa.Array:
        return pa.array(self._lookup(words)[1] > 0)

    def _features(self, texts: pa.Array) -> pa.Array:
        return pa.array(list(self._read(texts)[0]))

    def _read(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's feature vector and the matches it was computed from."""
        tokenized = _TokenizedTexts.of(texts)
        term_ids, distances = self._lookup(tokenized.vocabulary)
        positions = np.flatnonzero((term_ids != NO_TERM)[tokenized.words])
        match_term_ids = term_ids[tokenized.words[positions]]
        match_distances = distances[tokenized.words[positions]]
        row_idx = tokenized.offsets.searchsorted(positions, "right") - 1
        context_scores = tokenized.context_scores(positions, row_idx)

        match_scores = (
            np.array(list(self.terms.values()))[match_term_ids]
            * context_scores
            / np.sqrt(1 + match_distances)
        )
        exact_scores, fuzzy_scores = (
            np.bincount(row_idx, match_scores * mask, len(texts))
            for mask in (match_distances == 0, match_distances > 0)
        )
        density = (
            100 * (exact_scores + fuzzy_scores) / (np.diff(tokenized.offsets) + 20)
        )
        matches = build_struct_array(
            word=positions - tokenized.offsets[row_idx],
            term=pa.array(list(self.terms), pa.string()).take(match_term_ids),
            edits=match_distances,
            context=context_scores,
        )
        features = np.column_stack(
            (
                np.ones(len(texts)),
                np.log1p(exact_scores),
                np.log1p(fuzzy_scores),
                np.log1p(density),
            )
        )
        return features, build_list_array(row_idx, len(texts), matches)

    def score(self, texts: pa.Array) -> pa.StructArray:
        features, matches = self._read(texts)
        return build_struct_array(
            score=_sigmoid((features * self.weights).sum(axis=1)), matches=matches
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed over the full text, and the ``matches`` that explain it.

    Each match has its ``word`` index, lexicon ``term``, edit distance (``edits``) and ``context`` score, which is below 1
    for quotations and above 1 for abuse aimed at the reader. Scores depend only on the text, so duplicate rows score
    the same. Null and empty texts score like any text without matches. Existing output columns are overwritten.
    """
    ship_library(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(
        "score double, matches array<struct<word: long, term: string, edits: long, context: double>>"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.score(texts)

    return with_struct_fields(documents, score_texts(sanitize_utf8(F.col("text"))))


class _TokenizedTexts(NamedTuple):
    """Texts encoded as indices into a lowercase ``vocabulary``, with quotations as half-open ranges of word positions."""

    vocabulary: pa.StringArray
    words: np.ndarray
    offsets: np.ndarray
    quotations: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> _TokenizedTexts:
        word_chunks, word_counts, quotations = [], [], []
        for row_slice in iter_text_chunks(column):
            normalized = pc.replace_substring_regex(
                column[row_slice], _TYPOGRAPHIC_QUOTES, '"'
            )
            texts = TextBuffer.of(
                pc.replace_substring_regex(normalized, _TYPOGRAPHIC_BREAKS, " ")
            )
            is_word_byte = _IS_WORD_BYTE.take(texts.data)
            words = texts.words(is_word_byte)
            quotations.append(
                words.starts.searchsorted(_find_quotation_spans(texts))
                + sum(map(len, word_chunks))
            )
            word_chunks.append(
                TextBuffer(
                    texts.data[is_word_byte],
                    lengths_to_offsets(words.ends - words.starts),
                ).to_arrow()
            )
            word_counts.append(np.diff(words.offsets))
        dictionary_array = (
            pa.chunked_array(word_chunks).dictionary_encode().combine_chunks()
        )
        vocabulary = pc.utf8_lower(dictionary_array.dictionary.cast(pa.string()))
        offsets = lengths_to_offsets(np.concatenate(word_counts))
        return cls(
            vocabulary,
            dictionary_array.indices.to_numpy(),
            offsets,
            np.concatenate(quotations),
        )

    def context_scores(self, positions: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Return a multiplier for each word at the given position and row, based on its context window."""
        window = positions[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
        in_text = (self.offsets[row_idx, None] <= window) & (
            window < self.offsets[row_idx + 1, None]
        )

        def match_cues(cues: tuple[str, ...]) -> np.ndarray:
            return (
                np.asarray(pc.is_in(self.vocabulary, pa.array(cues)))[
                    self.words.take(window, mode="clip")
                ]
                & in_text
            )

        # Ignore long quotations so that distant quotation marks do not discount everything between them.
        short_quotations = self.quotations[
            self.quotations[:, 1] - self.quotations[:, 0] <= QUOTATION_WORDS
        ]
        is_quoted = short_quotations.ravel().searchsorted(positions, "right") % 2 == 1
        is_reported = match_cues(REPORTING_WORDS)[:, :CONTEXT_WORDS].any(axis=1)
        is_addressed = (
            match_cues(ADDRESSING_WORDS).any(axis=1) & ~is_quoted & ~is_reported
        )
        return QUOTED**is_quoted * REPORTED**is_reported * ADDRESSED**is_addressed


def _find_quotation_spans(texts: TextBuffer) -> np.ndarray:
    """Return the opening and closing byte offset of each quotation, pairing the quotation marks of each text in order."""
    quote_positions = np.flatnonzero(texts.data == ord('"'))
    first_idx = quote_positions.searchsorted(texts.offsets)
    closing_idx = np.flatnonzero(
        (
            np.arange(len(quote_positions))
            - np.repeat(first_idx[:-1], np.diff(first_idx))
        )
        % 2
    )
    return np.column_stack(
        (quote_positions[closing_idx - 1], quote_positions[closing_idx])
    )


def _aggregate_word_usage(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts containing each ``word`` and stem.

    Toxic occurrences are deduplicated by their neighbouring words, so that duplicates of a single text do not turn
    all of its words into terms.
    """
    occurrences = sample.mapInArrow(
        _extract_word_usage, "word string, neighbours long, clean long"
    )
    stem_exprs = (
        f"if(length(word) > {length}, left(word, {length}) || '{WILDCARD}', NULL)"
        for length in _STEM_LENGTHS
    )
    word_counts = occurrences.groupBy("word").agg(
        F.count_distinct("neighbours").alias("toxic"), F.sum("clean").alias("clean")
    )
    words_and_stems = word_counts.withColumn(
        "word", F.expr(f"explode(array_compact(array(word, {', '.join(stem_exprs)})))")
    )
    return words_and_stems.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _extract_word_usage(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, per batch, each word's clean text count and a hash of its neighbours where it first occurs in each toxic text."""
    for batch in batches:
        tokenized = _TokenizedTexts.of(batch["text"])
        vocab_buffer = TextBuffer.of(tokenized.vocabulary)
        word_hashes = vocab_buffer.hashes(
            vocab_buffer.offsets[:-1], vocab_buffer.offsets[1:]
        )
        positions = (
            np.sort(
                tokenized.words.astype(np.int64) << 32 | np.arange(len(tokenized.words))
            )
            & (1 << 32) - 1
        )
        row_idx = lengths_to_parent_indices(np.diff(tokenized.offsets))[positions]
        is_first = mark_run_starts(tokenized.words[positions], row_idx)
        positions, is_toxic = (
            positions[is_first],
            np.asarray(batch["toxic"])[row_idx[is_first]],
        )

        clean_counts = np.bincount(
            tokenized.words[positions[~is_toxic]], minlength=len(word_hashes)
        )
        yield pa.record_batch(
            {
                "word": tokenized.vocabulary,
                "neighbours": pa.nulls(len(clean_counts), pa.int64()),
                "clean": clean_counts,
            }
        )
        positions = positions[is_toxic]
        prev_hashes, next_hashes = (
            word_hashes[tokenized.words.take(positions + shift, mode="clip")]
            * ~np.isin(positions + (shift > 0), tokenized.offsets)
            for shift in (-1, 1)
        )
        neighbour_hashes = (mix64(prev_hashes) + next_hashes).view(np.int64)
        yield pa.record_batch(
            {
                "word": tokenized.vocabulary.take(tokenized.words[positions]),
                "neighbours": neighbour_hashes,
                "clean": 0 * positions,
            }
        )


def _select_lexicon_terms(word_counts: DataFrame) -> DataFrame:
    """Return the ``word`` and ``strength`` of each qualifying term, ordered by descending log-likelihood ratio."""
    total_toxic, total_clean = (
        count or 1 for count in word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    base_rate = total_toxic / (total_toxic + total_clean)
    log_likelihood_ratio = F.expr(
        f"toxic * ln(toxic / (toxic + clean) / {base_rate}D) + coalesce(clean * ln(clean / (toxic + clean) / {1 - base_rate}D), 0)"
    )
    strength = F.expr("toxic / (toxic + clean + 1)")
    terms = word_counts.where(
        (strength > (1 + base_rate) / 2) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    return terms.orderBy(log_likelihood_ratio.desc(), "word").select("word", strength)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Return the MAP weights under a unit-variance normal prior, using Newton's method with the step norm clipped to 1."""
    weights = prior.copy()
    for _ in range(100):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) + prior - weights
        )
        weights += step / max(1.0, np.linalg.norm(step))
    return tuple(weights.round(6).tolist())
