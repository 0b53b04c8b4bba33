"""Test output tables for idempotent and atomic writes, and check where intermediate data is stored."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from leadflow.operators.buckets import BUCKET_BYTES_SETTING
from leadflow.session import overridden
from leadflow.sources.outputs import AppendTable, DailyTable, UpsertTable
from leadflow.storage import SHARED_FOLDER_SETTING, RunFolder, shared_folder
from tests.support import inject_task_failure, collect_rows

SCHEMA = "key string, amount bigint"
MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)


@pytest.fixture
def rows(spark):
    return lambda **amounts: spark.createDataFrame(
        list(amounts.items()), SCHEMA
    ).coalesce(1)


def summed(amounts):
    return amounts.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_append_is_atomic_and_idempotent(folder, rows):
    table = AppendTable(folder, SCHEMA)
    with pytest.raises(Exception, match="stopped halfway"):
        table.append(rows(a=1).union(inject_task_failure(rows(b=2))), "first")
    assert table.read().isEmpty()
    assert [table.append(rows(a=amount), "first") for amount in (3, 4)] == [True, False]
    assert collect_rows(table.read()) == [("a", 3, "first")]


def test_failed_upsert_leaves_table_unchanged(folder, rows):
    table = UpsertTable(folder, SCHEMA, ["key"])
    table.upsert(rows(a=1, b=1), "first")
    with pytest.raises(Exception, match="stopped halfway"):
        table.upsert(rows(a=2).union(inject_task_failure(rows(c=2))), "second")
    assert (table.loads(), sorted(collect_rows(table.read()))) == (
        ["first"],
        [("a", 1), ("b", 1)],
    )
    table.upsert(rows(a=2, c=2), "second")
    assert sorted(collect_rows(table.read())) == [("a", 2), ("b", 1), ("c", 2)]


def test_merge_is_idempotent_across_compaction(folder, rows):
    table = UpsertTable(folder, SCHEMA, ["key"], compact_every=2)
    applied = [
        table.merge(rows(total=1, **{load_id: 5}), load_id, summed)
        for load_id in "abcda"
    ]
    assert applied == [True, True, True, True, False]
    assert sorted(collect_rows(table.read())) == [
        ("a", 5),
        ("b", 5),
        ("c", 5),
        ("d", 5),
        ("total", 4),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def get_bucket_names(files):
    return {Path(file).parent.name for file in files}


def test_single_key_merge_reads_and_compacts_only_its_bucket(
    spark, folder, tmp_path, rows
):
    table = UpsertTable(folder, SCHEMA, ["key"], compact_every=3)
    with overridden(spark, {BUCKET_BYTES_SETTING: "50000"}):
        table.upsert(
            spark.range(40_000).selectExpr("string(id) AS key", "1L AS amount"), "all"
        )
        for load_id in "abcde":
            table.merge(rows(**{"7": 1}), load_id, summed)

    files_by_version = {
        int(path.name[8:]): list(path.rglob("*.parquet"))
        for path in tmp_path.glob("version=*")
    }
    key_buckets = get_bucket_names(table.rows_for(rows(**{"7": 0}), "key").inputFiles())
    assert len(key_buckets) == 1 and len(get_bucket_names(files_by_version[2])) > 4
    assert all(
        get_bucket_names(files_by_version[version]) == key_buckets
        for version in range(3, 7)
    )
    # Compaction merged the deltas without rewriting the bucket's much larger base segment.
    assert spark.read.parquet(*map(str, files_by_version[5])).count() == 1
    assert collect_rows(table.read().selectExpr("count(*)", "sum(amount)")) == [
        (40_000, 40_005)
    ]


def test_superseded_versions_are_deleted_unless_written_by_another_run(
    folder, tmp_path, rows
):
    UpsertTable(folder, SCHEMA, ["key"]).upsert(rows(a=0), "by-hand")
    table = UpsertTable(folder, SCHEMA, ["key"], compact_every=1)
    for batch_id in range(6):
        table.upsert(rows(a=batch_id), f"stream-{batch_id:010d}")
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=1",
        "version=6",
        "version=7",
    ]
    assert table.loads() == ["by-hand", "stream-0000000005"]
    assert table.has("stream-0000000002") and not table.has("stream-0000000006")
    assert collect_rows(table.read()) == [("a", 5)]


def test_replace_days_overwrites_only_target_partitions_even_with_empty_input(
    folder, rows
):
    def create_daily_df(day, **amounts):
        return rows(**amounts).withColumn("produced_on", F.lit(day))

    table = DailyTable(folder, SCHEMA)
    table.replace_days(
        create_daily_df(MONDAY, a=1).union(create_daily_df(TUESDAY, b=1)),
        [MONDAY, TUESDAY],
    )
    snapshot_df = table.read()
    table.replace_days(create_daily_df(MONDAY, c=2), [MONDAY])
    with pytest.raises(Exception, match="stopped halfway"):
        table.replace_days(
            inject_task_failure(create_daily_df(TUESDAY, d=3)), [TUESDAY]
        )
    assert sorted(collect_rows(table.read())) == [("b", 1, TUESDAY), ("c", 2, MONDAY)]
    table.replace_days(create_daily_df(TUESDAY), [TUESDAY])
    assert collect_rows(table.read()) == [("c", 2, MONDAY)]
    assert snapshot_df.count() == 2


def test_intermediate_data_uses_configured_shared_folder(spark, folder):
    shared_folder(spark)
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {SHARED_FOLDER_SETTING: folder.path}):
            assert RunFolder(spark, "work").path.startswith(
                f"{folder.path}/leadflow/work-"
            )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_does_not_fall_back_to_local_storage_on_cluster(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(session)
