"""Split an ordered table into contiguous shards of roughly equal size, entirely in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.documents import key_columns, text_bytes, with_struct_fields
from leadflow.session import SHUFFLE_PARTITIONS
from leadflow.storage import pinned, unique_name


def record_size() -> Column:
    """Return the UTF-8 byte length of a document's text, plus one byte for the separator."""
    return F.octet_length(text_bytes()).cast("long") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and ``slot`` (its consecutive index within the shard).

    Rows are sorted by ``order_by`` (the document key by default) and split at equal intervals of cumulative size.
    Each row goes to the shard containing its midpoint, so a shard deviates from its target size by less than the
    largest row. Running sums are computed per range partition; only one row of totals per partition is gathered
    and broadcast.

    Null texts have size 1, as do explicit sizes that are null or below 1. Null ids sort last. Tied and duplicate rows
    get consecutive slots and can span partitions, regardless of their number. A shard may be empty if there are few
    rows or one row exceeds the target size. Existing columns with an output name are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    sized_df = df.select(
        F.struct("*").alias("row"),
        F.greatest(
            record_size() if size is None else size.cast("long"), F.lit(1)
        ).alias("size"),
        *[
            column.alias(f"key_{idx}")
            for idx, column in enumerate(order_by or key_columns())
        ],
        F.monotonically_increasing_id().alias("tie"),
    )
    sort_keys = sized_df.columns[2:]
    # Range boundaries are sampled, so materialize the partitions before computing anything from them.
    partitioned_df = pinned(
        sized_df.repartitionByRange(num_partitions, *sort_keys).withColumn(
            "part", F.spark_partition_id()
        )
    )

    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_totals = partitioned_df.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    partition_offsets = partition_totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(preceding_window), F.lit(0)).alias(
            "bytes_before"
        ),
        F.coalesce(F.sum("rows").over(preceding_window), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )

    cumulative_window = (
        Window.partitionBy("part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sharded_df = (
        partitioned_df.repartitionById(num_partitions, "part")
        .withColumns(
            {
                "bytes": F.sum("size").over(cumulative_window),
                "rows": F.row_number().over(cumulative_window),
            }
        )
        .join(F.broadcast(partition_offsets), "part")
        .selectExpr(
            "row",
            "size",
            "rows_before + rows AS number",
            f"int(cast(2 * (bytes_before + bytes) - size AS decimal(20)) * {num_shards} div (2 * all_bytes)) AS shard",
        )
    )
    shard_offsets = sharded_df.groupBy("shard").agg(F.min("number").alias("first"))
    assignment_col = f"place_{unique_name()}"
    result_df = sharded_df.join(F.broadcast(shard_offsets), "shard", "left")
    result_df = result_df.selectExpr(
        "row.*", f"struct(size, shard, number - first AS slot) AS {assignment_col}"
    )
    return with_struct_fields(result_df, F.col(assignment_col), assignment_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory with one ``shard=N`` partition per shard.

    Multiple tasks can write to the same shard. Reading its files in name order yields rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
