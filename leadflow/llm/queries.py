"""Queries that run each corpus operator on a full table and summarize its output as counts and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import bpe
from leadflow.llm.corpus import END_ID, Corpus
from leadflow.llm.documents import text_bytes
from leadflow.llm.expressions import split_words
from leadflow.llm.minhash import MinHash, near_duplicate_groups
from leadflow.llm.neighbours import find_nearest_neighbours
from leadflow.llm.packing import pack_sequences
from leadflow.llm.quality import score_quality
from leadflow.llm.secret_scan import scan_secrets
from leadflow.llm.sharding import assign_shards, record_size
from leadflow.llm.substring_dedup import remove_duplicate_substrings
from leadflow.llm.suffix_dedup import remove_duplicate_spans
from leadflow.llm.tokens import count_tokens
from leadflow.llm.toxicity import score_toxicity


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, log-likelihood ratio against documents labelled good, and ``kept`` flag."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.read("documents")
    return score_quality(documents, corpus.quality_model(documents)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards with contiguous id ranges and roughly equal byte sizes.

    ``law`` is the balancing metric. ``grown_shard`` is null because adding a ninth shard would shift every boundary.
    """
    documents = Corpus(spark, data_dir).read("documents")
    records = documents.select(
        "doc_id", record_size().alias("size"), F.crc32(text_bytes()).alias("text_crc32")
    )
    sharded_df = assign_shards(
        records, 8, F.col("size"), [F.isnull("doc_id"), *map(F.col, records.columns)]
    )
    return sharded_df.selectExpr(
        *records.columns, "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return each document chunk with its position."""
    corpus = Corpus(spark, data_dir)
    return pack_sequences(
        corpus.read("documents"), corpus.packing_encoder(), END_ID
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = Corpus(spark, data_dir).read("embeddings")
    return find_nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), 20)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    corpus = Corpus(spark, data_dir)
    vocabulary = corpus.multilingual_vocabulary()
    return bpe.decode(
        bpe.encode(corpus.read("documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        count_tokens(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 200-byte substrings that occur more than once in the corpus."""
    return remove_duplicate_spans(Corpus(spark, data_dir).read("documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word sequences that occur earlier in the corpus."""
    normalized_text = F.concat_ws(" ", split_words(F.col("text")))
    return remove_duplicate_substrings(
        Corpus(spark, data_dir).read("documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_groups(
        Corpus(spark, data_dir).read("documents"), MinHash(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A quarter of the ids are ``held_out`` from training to evaluate accuracy."""
    corpus = Corpus(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    scored_df = score_toxicity(
        corpus.read("documents"), corpus.toxicity_model(~held_out)
    )
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.3D) AS predicted"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, secret spans, and a digest of its redacted text."""
    corpus = Corpus(spark, data_dir)
    return scan_secrets(
        corpus.read("documents"), corpus.secret_forest(), F.col("source")
    ).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        "secrets",
        F.sha2(text_bytes(), 256).alias("redacted_sha256"),
    )
