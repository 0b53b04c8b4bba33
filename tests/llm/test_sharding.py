"""Test contiguous shard assignment against a sequential cumulative sum."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadflow.llm.queries import balanced_shards
from leadflow.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    read_documents,
)
from tests.support import format_schema, collect_rows


def places(sizes, num_shards):
    offset, row_counts = 0, Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        yield size, shard, row_counts[shard]
        offset, row_counts[shard] = offset + size, row_counts[shard] + 1


@pytest.mark.parametrize("shards", [1, 8, 500])
def test_assigns_shards_by_byte_midpoint_with_skewed_row_sizes(spark, shards):
    texts = [None, "", *TextGenerator(1).patchwork(100), "é" * 1_000_000, "last"]
    ids = [*range(len(texts) - 1), None]
    expected = places([len((text or "").encode()) + 1 for text in texts], shards)
    assert collect_by_doc_id(
        assign_shards(documents(spark, zip(ids, texts)), shards),
        "size",
        "shard",
        "slot",
    ) == dict(zip(ids, expected))


def test_duplicate_rows_are_distributed_across_shards_and_partitions(spark):
    sharded_df = assign_shards(
        spark.range(4000).selectExpr("1L AS doc_id", "'same' AS text"), 4
    )
    rows = collect_rows(sharded_df.select("shard", "slot", F.spark_partition_id()))
    assert sorted(row[:2] for row in rows) == [
        (shard, slot) for shard in range(4) for slot in range(1000)
    ]
    assert max(Counter(row[2] for row in rows).values()) < 1000


def test_write_shards_preserves_row_order(spark, folder):
    write_shards(
        assign_shards(documents(spark, enumerate(TextGenerator(2).patchwork(50))), 4),
        (folder / "shards").path,
    )
    files = sorted(Path(folder.path).glob("shards/shard=*/*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(50))


def test_query_balances_shards_by_byte_size(spark, sample):
    result = balanced_shards(spark, sample.folder)
    texts = {doc_id: text.encode() for doc_id, text in read_documents(sample.folder)}
    expected = zip(texts.items(), places([len(text) + 1 for text in texts.values()], 8))
    assert sorted(collect_rows(result)) == [
        (doc_id, size, zlib.crc32(text), "bytes", shard, slot, None)
        for (doc_id, text), (size, shard, slot) in expected
    ]
    assert format_schema(result) == (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    )
