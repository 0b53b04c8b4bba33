"""Tests for data skew: a hot key with a third of all rows is split across tasks without changing the results."""

import json
import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadflow.agents.tools import build_paginated_crm_tool
from leadflow.functions.documents import get_string
from leadflow.models.base import Choice, ToolCall
from leadflow.operators.buckets import BUCKET_BYTES_SETTING
from leadflow.operators.conversation import run_tool_loop
from leadflow.operators.joins import lookup_join, prefilter_by_keys
from leadflow.operators.ordered import (
    HOT_KEY_ROWS_SETTING,
    lead_value,
    max_preceding,
    partition_for_scans,
    last_non_null,
    lag_value,
    running_total,
)
from leadflow.operators.ranking import top_per_key
from leadflow.operators.tools import Lookup, Tool, Toolbox
from leadflow.plans.lookups import crm_history_lookup
from leadflow.queries import queries
from leadflow.session import overridden
from leadflow.sources.tables import Tables
from leadflow.storage import materialize_to_parquet
from leadflow.streaming.runtime import start_stream, await_queries
from tests.brute_force import EXPECTED
from tests.support import (
    assert_same_rows,
    get_final_plan,
    minutes_after_noon,
    collect_rows,
)

# Lower the thresholds so that a few thousand rows count as a skewed partition.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "20",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with overridden(spark, SKEW_JOIN_CONF):
        yield


@pytest.fixture
def events(spark):
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "id",
        "string(if(id % 3 = 0, 0, id % 5000)) AS key",
        "if(id % 9000 = 3, id, NULL) AS rare",
    )


def test_sliced_scans_match_native_window_functions(events):
    value_col = F.hash("id").cast("bigint")
    sparse_col = F.col("rare")
    scanned = partition_for_scans(events, ["key"], ["id"]).scan(
        total=running_total(value_col),
        known=last_non_null(sparse_col),
        top=max_preceding(value_col),
        before=lag_value(value_col),
        after=lead_value(value_col),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = events.select(
        "*",
        F.sum(value_col).over(window),
        F.last(sparse_col, ignorenulls=True).over(window),
        F.max(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lag(value_col).over(window),
        F.lead(value_col).over(window),
    )
    rows = collect_rows(scanned.rows.withColumn("task", F.spark_partition_id()))
    assert sorted(row[:-1] for row in rows) == sorted(collect_rows(expected_df))
    assert max(Counter(row[-1] for row in rows).values()) < 30_000 / 5


@pytest.mark.parametrize(
    "name",
    [
        "campaign_reply_attribution",
        "company_profile_history",
        "model_peak_concurrency",
        "multi_round_tool_loop",
        "point_in_time_enrichment",
        "review_summary_tree",
        "stream_bounded_lateness",
    ],
)
def test_ordered_queries_match_reference_when_hot_keys_are_sliced(spark, odd, name):
    assert_same_rows(queries()[name](spark, odd.folder), EXPECTED[name].rows(odd))


def test_lookup_join_on_unmaterialized_aggregate_uses_skew_join(events):
    assert "skew=true" in get_final_plan(
        lookup_join(events, events.groupBy("key").count(), "key")
    )


def test_streaming_tool_calls_use_skew_join_for_hot_key(spark, events, folder):
    lookup_df = events.groupBy("key").agg(F.count("*").cast("string").alias("value"))
    count_lookup = Lookup(
        "count", lambda arguments: get_string(arguments, "key"), lambda: lookup_df
    )
    tools = Toolbox([Tool("get_count", "", ["key"], ["key"], [count_lookup])])
    plans = []

    def process_batch(batch_df, name):
        requests = F.expr(
            "array(struct('1' AS id, 'get_count' AS name, to_json(struct(key)) AS arguments))"
        )
        plans.append(
            get_final_plan(
                tools.serve(batch_df.withColumnRenamed("id", "row"), "row", requests, 8)
            )
        )

    stream = spark.readStream.schema(
        materialize_to_parquet(events, folder / "events").schema
    ).parquet((folder / "events").path)
    await_queries([start_stream(stream, process_batch, folder / "checkpoint")])
    assert "skew=true" in plans[0]


@pytest.mark.parametrize("limit", [1, 40])
def test_top_per_key_applies_partial_limit_before_shuffle(events, limit):
    latest_df = top_per_key(events, ["key"], [F.desc("id")], limit)
    assert f"{limit}, Partial" in get_final_plan(latest_df)
    assert sorted(collect_rows(latest_df.where("key = '0'").select("rank", "id"))) == [
        (rank, 30_000 - 3 * rank) for rank in range(1, limit + 1)
    ]


@pytest.mark.parametrize(("max_keys", "remaining"), [(10, 10), (9, 30_000)])
def test_broadcast_prefilter_applies_only_within_max_keys(
    spark, events, max_keys, remaining
):
    assert (
        prefilter_by_keys(events, spark.range(10), "id", max_keys=max_keys).count()
        == remaining
    )


@pytest.mark.parametrize(
    "name", ["lead_research_job", "crm_change_merge", "stream_guest_sessions"]
)
def test_prefiltering_large_table_by_batch_keys_preserves_matches(
    spark, odd, monkeypatch, name
):
    for module in ("operators.tools", "sources.outputs"):
        monkeypatch.setattr(f"leadflow.{module}.LARGE_TABLE_BYTES", 0)
    with overridden(spark, {BUCKET_BYTES_SETTING: "1500"}):
        assert_same_rows(queries()[name](spark, odd.folder), EXPECTED[name].rows(odd))


def test_single_request_prunes_to_one_source_and_bucket(spark, events, folder):
    lookup_df = materialize_to_parquet(
        events.selectExpr("string(id) AS key", "string(id) AS value"), folder / "table"
    )
    lookups = [
        Lookup(
            "number", lambda arguments: get_string(arguments, "key"), lambda: lookup_df
        )
    ]
    tools = Toolbox(
        [Tool(name, "", ["key"], ["key"], lookups) for name in ("first", "second")],
        timedelta(hours=1),
    )
    with overridden(
        spark,
        {BUCKET_BYTES_SETTING: "20000", "spark.sql.maxMetadataStringLength": "2000"},
    ):
        tools.prepare()
        requests = F.expr(
            """array(struct('1' AS id, 'second' AS name, '{"key": "42"}' AS arguments))"""
        )
        result = tools.serve(spark.range(1).toDF("row"), "row", requests, 1)
        plan = get_final_plan(result)
    assert collect_rows(result) == [(0, ['{"number":42}'], None)]
    assert re.search(
        r"PartitionFilters: \[.*source#\d+ = second.number.*bucket#\d+ = \d+.*EqualTo\(key,42\)",
        plan,
    )


def test_lookup_table_too_large_to_broadcast_is_prefiltered_before_shuffle(
    spark, events, folder
):
    lookup_df = materialize_to_parquet(
        events.selectExpr("string(id) AS key", "string(id) AS value"), folder / "table"
    )
    lookups = [
        Lookup(
            "number", lambda arguments: get_string(arguments, "key"), lambda: lookup_df
        )
    ]
    tools = Toolbox([Tool("get", "", ["key"], ["key"], lookups)], timedelta(hours=1))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        result = tools.with_value(
            spark.range(-1, 300), "get.number", F.col("id").cast("string")
        )
        plan = get_final_plan(result)
    assert dict(result.collect()) == {-1: None} | {i: str(i) for i in range(300)}
    between_shuffle_and_scan = plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert "LeftSemi" in between_shuffle_and_scan


def test_requested_pages_of_long_history_are_served_in_one_round(
    spark, make_tables, call_log
):
    history = [
        {
            "activity_id": i,
            "revision": 1,
            "is_deleted": False,
            "email": "a@firm.example",
            "occurred_at": minutes_after_noon(-i),
        }
        for i in range(532)
    ]
    tool = build_paginated_crm_tool(
        Tables(spark, make_tables(crm_activities=history).folder), page_size=3
    )

    def request_pages(request):
        pages = [
            json.dumps({"email": "a@firm.example", "page": str(page)})
            for page in (*range(1, 9), 178, 179)
        ]
        return (
            "done"
            if request.turns[2:]
            else [
                Choice(tool_calls=[ToolCall(page, tool_name, page) for page in pages])
            ]
        )

    tool_name = tool.name
    row = run_tool_loop(
        spark.range(1), call_log.model(request_pages), F.lit("all"), Toolbox([tool]), 1
    ).first()
    *first_eight, last, out_of_range = (
        json.loads(result)["page"] for result in row.tool_results
    )
    assert [
        activity["activity_id"]
        for page in first_eight
        for activity in page["activities"]
    ] == list(range(24))
    assert [page["next_page"] for page in first_eight] == list("23456789")
    assert (
        [activity["activity_id"] for activity in last["activities"]],
        last["next_page"],
    ) == ([531], None)
    assert out_of_range == {"activities": [], "next_page": None}
    assert "windowspecdefinition(_slice" in get_final_plan(tool.lookups[0].table())


def test_lookup_prunes_columns_and_parses_each_message_once(spark, sample):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(crm_history_lookup(spark, sample.folder))
    assert plan.count("parseJson(regexp_replace(raw_data") == 1
    assert "company_domain" not in plan and "note" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["recent_posts_lookup", "review_context_budget"])
def test_counting_and_ranking_share_one_scan(spark, sample, name):
    assert get_final_plan(queries()[name](spark, sample.folder)).count("FileScan") == 2


def test_review_summary_shuffles_review_text_only_once(spark, sample):
    plan = get_final_plan(queries()["hotel_reviews_lookup"](spark, sample.folder))
    assert len(re.findall(r"Exchange hashpartitioning\(.*review_text", plan)) == 1
