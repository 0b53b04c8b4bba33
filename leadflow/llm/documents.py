"""Shared helpers for corpus operators: document keys, result columns and intermediate tables.

A *document* is a row with an integer ``doc_id`` and a ``text``; null text is treated as empty. Operators that compare
documents key them by both ID and text. Duplicate rows therefore count as one document and all receive the same
result. Different texts with the same ID are distinct documents, ordered by a hash of the text. Documents with a
null ID sort last.

Operators that add columns preserve the input columns, except those with the same name as an output column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.session import overridden, prepare
from leadflow.storage import RunFolder, materialize_to_parquet, unique_name

DOCUMENT_KEY = ("id", "version")
NO_ID = (1 << 63) - 1

Materializer = Callable[[DataFrame], DataFrame]


def text_bytes() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def key_columns() -> list[Column]:
    """Return the non-null ``id`` and ``version`` columns that form the document key."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(NO_ID)).alias("id"),
        F.xxhash64(doc_id.isNull(), text_bytes()).alias("version"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``id``, ``version`` and ``text``, with the text cast to binary."""
    return documents.select(*key_columns(), text_bytes().alias("text"))


def with_struct_fields(df: DataFrame, struct_col: Column, *drop_cols: str) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns of the same name.

    The struct is expanded through a generator, so it is evaluated once even if downstream filters use its fields.
    """
    fields = F.inline(F.array(struct_col))
    excluded_cols = {name.lower() for name in (*df.select(fields).columns, *drop_cols)}
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in excluded_cols
    ]
    return df.select(*passthrough_cols, fields)


def join_findings(
    documents: DataFrame, findings: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``findings`` on the document key and add the fields of ``build_result(finding)`` as columns.

    ``finding`` is the matching row as a struct, or null if there is no match.
    """
    finding_col = f"finding_{unique_name()}"
    join_condition = [
        F.col(finding_col)[field] == column
        for field, column in zip(DOCUMENT_KEY, key_columns())
    ]
    joined = documents.join(
        findings.select(F.struct("*").alias(finding_col)), join_condition, "left"
    )
    return with_struct_fields(joined, build_result(F.col(finding_col)), finding_col)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label: str, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` IDs by hash and return the ``text`` and ``label`` of their documents.

    Null IDs and labels are dropped, and an ID with multiple labels gets the maximum. Only the sampled IDs are
    broadcast, so no text is shuffled.
    """
    labels_by_id = (
        labels.dropna(subset=["doc_id", label])
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    sampled_labels = labels_by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


@contextmanager
def intermediate_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage and reads it back. The tables are deleted on exit.

    Losing an executor then only recomputes its partitions of one step, and each step's shuffle files are freed
    immediately.
    """
    folder = RunFolder(prepare(spark), label)

    def materialize(df: DataFrame) -> DataFrame:
        with overridden(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            return materialize_to_parquet(df, folder / unique_name())

    try:
        yield materialize
    finally:
        folder.discard()
