"""Multi-pass retries of failed model calls using a dead-letter output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.models.base import Model
from leadflow.operators.inference import predict, repartition_for_inference
from leadflow.sources.tables import MESSAGE_COLUMNS, MESSAGE_SCHEMA, parse_messages
from leadflow.statuses import OK, SKIPPED
from leadflow.storage import Location

REJECTED = "rejected"
RETRY = "retry"
EXHAUSTED = "exhausted"

_OUTPUT_SCHEMA = f"{MESSAGE_SCHEMA}, reply string, error string, output string, status string, attempts int"


def predict_with_retries(
    messages_df: DataFrame,
    model: Model,
    prompt: Column,
    output_dir: Location,
    max_passes: int = 4,
) -> DataFrame:
    """Call the model for every message and retry failures, making at most ``max_passes`` passes.

    ``prompt`` can reference the message columns, ``doc`` and ``attempt``. A null prompt rejects the
    message without a call. Each pass appends to ``output_dir``, which must start empty: successes go to
    ``output=data``, and all other messages, with their payloads, to ``output=dead_letter``, from which the
    next pass reads its retries. Returns each message's final ``status``, ``attempts``, ``reply`` and ``error``.
    """
    if output_dir.children():
        raise FileExistsError(f"{output_dir.path} holds the passes of an earlier run")
    spark = messages_df.sparkSession
    status = F.col("status")
    pending_df = messages_df.select(*MESSAGE_COLUMNS)
    for attempt in range(1, max_passes + 1):
        predictions_df = predict(
            parse_messages(repartition_for_inference(pending_df, model)).withColumn(
                "attempt", F.lit(attempt)
            ),
            model,
            prompt,
        )
        failure_status = RETRY if attempt < max_passes else EXHAUSTED
        partition_cols = {
            "output": F.when(status == OK, "data").otherwise("dead_letter"),
            "status": F.when(status == OK, OK)
            .when(status == SKIPPED, REJECTED)
            .otherwise(failure_status),
            "attempts": F.when(status == SKIPPED, attempt - 1).otherwise(attempt),
        }
        results_df = predictions_df.withColumns(partition_cols).select(
            *MESSAGE_COLUMNS, "reply", "error", *partition_cols
        )
        results_df.write.partitionBy(*partition_cols).mode("append").parquet(
            output_dir.path
        )
        retry_dir = output_dir / f"output=dead_letter/status={RETRY}/attempts={attempt}"
        if not retry_dir.exists():
            break
        pending_df = spark.read.schema(MESSAGE_SCHEMA).parquet(retry_dir.path)
    return (
        spark.read.schema(_OUTPUT_SCHEMA)
        .parquet(output_dir.path)
        .where(status != RETRY)
    )
