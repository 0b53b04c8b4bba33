"""Pipeline that transforms raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory holding the corpus and its
labels. A stage consumes the full output of the previous one, and all but the last preserve the input columns. Empty
input produces empty output. Only ``doc_id``, ``text``, ``source`` and ``n_chars`` are interpreted; other columns pass
through unchanged regardless of name. All columns are nullable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.corpus import END_ID, Corpus
from leadflow.llm.minhash import drop_near_duplicates
from leadflow.llm.packing import pack_sequences
from leadflow.llm.quality import score_quality
from leadflow.llm.secret_scan import scan_secrets
from leadflow.llm.substring_dedup import remove_duplicate_substrings
from leadflow.storage import output_folder, materialize_to_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, too short, repetitive, or rejected by the quality model."""
    scored_df = score_quality(
        _pack_columns(docs), Corpus(spark, sf_dir).quality_model(docs)
    )
    return _unpack_columns(scored_df.where("kept"), docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans after their first occurrence, and drop documents that this leaves empty."""
    deduped_df = remove_duplicate_substrings(_pack_columns(docs)).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _update_char_count(_unpack_columns(deduped_df, docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped."""
    path = F.col("others.source") if "source" in docs.columns else None
    return _update_char_count(
        _unpack_columns(
            scan_secrets(
                _pack_columns(docs), Corpus(spark, sf_dir).secret_forest(), path
            ),
            docs,
        )
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks, each with its token IDs and its position in a 2,048-token sequence."""
    return pack_sequences(docs, Corpus(spark, sf_dir).packing_encoder(), END_ID)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is materialized as a Parquet table named after the stage and read back by the next. Tables are
    written under ``output_dir``, which defaults to a new directory in shared storage.
    """
    output_path = output_folder(spark, output_dir, "corpus")
    docs = Corpus(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), output_path / name)
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting all columns except ``text`` in ``others`` so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select(
        *(
            "text" if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
