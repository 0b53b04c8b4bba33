"""Test jobs that maintain tables across runs: backfill, master data and file ingestion. All leads are synthetic."""

import os
import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from leadflow.agents.leads import lead_chain
from leadflow.agents.tools import build_research_tools
from leadflow.models import stand_ins
from leadflow.models.stand_ins import LEAD_CHAIN
from leadflow.plans.backfill import Backfill, DeduplicationIndex
from leadflow.plans.erasure import person_erasure
from leadflow.plans.master_data import CrmMirror, LeadMaster
from leadflow.sources.tables import Tables
from leadflow.streaming.lead_files import LeadFileLoader
from leadflow.streaming.runtime import await_queries
from tests.brute_force import EXPECTED, Data, erasure
from tests.support import (
    NOON,
    assert_same_rows,
    create_messages_df,
    lead,
    message,
    collect_rows,
)

NEXT_NOON = NOON + timedelta(days=1)


def test_backfill_rerun_overwrites_one_day_and_deduplicates_across_days(
    spark, folder, empty, call_log
):
    def score_with_one_failure(request):
        if "Lead 5" in request.turns[1]["content"]:
            raise ConnectionError("overloaded")
        return stand_ins.scoring(request)

    first_lead = lead(1)
    history_df = create_messages_df(
        spark,
        first_lead,
        message(2, "{broken"),
        message(3, first_lead["raw_data"], NEXT_NOON),
        lead(4, NEXT_NOON),
        lead(5, NEXT_NOON),
    )
    tools = build_research_tools(Tables(spark, empty.folder))
    backfill = Backfill(folder)

    backfill.run(
        history_df,
        lead_chain(
            LEAD_CHAIN._replace(scoring=call_log.model(score_with_one_failure)), tools
        ),
    )
    assert sorted(
        collect_rows(
            backfill.set_aside.read().select("message_id", "cause", "raw_data")
        )
    ) == [
        (2, "broken_json", "{broken"),
        (3, "duplicate", first_lead["raw_data"]),
        (5, "scoring: ConnectionError: overloaded", lead(5)["raw_data"]),
    ]

    guarded_raw_data = F.when(
        F.col("produced_at") == NEXT_NOON, F.col("raw_data")
    ).otherwise(F.raise_error("message_id"))
    history_df = history_df.withColumn("raw_data", guarded_raw_data)
    backfill.run(
        history_df, lead_chain(LEAD_CHAIN, tools), NEXT_NOON.date(), NEXT_NOON.date()
    )
    summary_df = backfill.account().select(
        "produced_on", "messages", "rejected", "duplicates", "nurture", "emails"
    )
    assert sorted(collect_rows(summary_df)) == [
        (NOON.date(), 2, 1, 0, 1, 3),
        (NEXT_NOON.date(), 3, 0, 1, 2, 6),
    ]


def test_deduplication_index_includes_late_messages_for_indexed_day(spark, folder):
    dedup_index = DeduplicationIndex(folder)
    initial_messages = [message(5, "a"), message(6, "b", NEXT_NOON)]
    dedup_index.update(create_messages_df(spark, *initial_messages))
    history_df = create_messages_df(
        spark, *initial_messages, message(2, "b"), message(7, "a")
    )
    dedup_index.update(history_df)
    flagged_df = dedup_index.marked(history_df).select("message_id", "is_first")
    assert dict(flagged_df.collect()) == {2: True, 5: True, 6: False, 7: False}


def test_erasure_removes_all_matching_rows_and_preserves_others(spark, folder, sample):
    unsubscribes_df = (
        Tables(spark, sample.folder).activities().where("activity_type = 'unsubscribe'")
    )
    erased_keys = {
        (row.source_table, row.record_id)
        for row in person_erasure(
            spark, sample.folder, unsubscribes_df, folder.path
        ).collect()
    }
    assert {table for table, _ in erased_keys} == set(erasure.TABLES)
    for table in erasure.TABLES:
        retained_rows = [
            row
            for row in sample.table(table)
            if (table, erasure.record_id(row)) not in erased_keys
        ]
        assert sorted(map(repr, Data(folder.path).table(table))) == sorted(
            map(repr, retained_rows)
        )
    assert person_erasure(spark, folder.path, unsubscribes_df).isEmpty()


@pytest.mark.parametrize(
    ("make_table", "source", "query"),
    [
        (LeadMaster, "incoming_leads", "lead_master_upsert"),
        (CrmMirror, "crm_activities", "crm_change_merge"),
    ],
)
def test_merge_is_independent_of_batch_boundaries_and_order(
    spark, folder, odd, make_table, source, query
):
    source_df = Tables(spark, odd.folder).read(source)
    for batch_id in (2, 0, 2, 3, 1):
        make_table(folder).merge(
            source_df.where(f"pmod(hash(*), 4) = {batch_id}"), f"part-{batch_id}"
        )
    assert_same_rows(make_table(folder).read(), EXPECTED[query].rows(odd))


def test_each_exported_line_is_loaded_or_quarantined_exactly_once(folder, tmp_path):
    partition_dir = tmp_path / "export" / "produced_on=2026-01-15"
    partition_dir.mkdir(parents=True)
    files = {
        "first.txt": [
            '1\t{"lead_data":\t{"name": "Ada", "email": 5}}',
            "2\t{broken",
            "3\t",
            "no tab",
        ],
        "late.txt": ['4\t{"lead_data": {}}', '5\t{"lead_data": null}'],
    }
    loader = LeadFileLoader(folder / "loaded")
    for months_old, (name, lines) in enumerate(files.items()):
        (partition_dir / name).write_text("\n".join(lines))
        # A late-arriving file may keep its export time as its modification time.
        exported_at = time.time() - timedelta(days=30 * months_old).total_seconds()
        os.utime(partition_dir / name, (exported_at, exported_at))
        await_queries(loader.start(folder / "export"))

    leads_df = loader.leads().select("message_id", "name", "email", "produced_on")
    assert sorted(collect_rows(leads_df)) == [
        (1, "Ada", None, NOON.date()),
        (4, None, None, NOON.date()),
    ]
    assert sorted(collect_rows(loader.quarantine().select("line", "cause"))) == [
        ("2\t{broken", "broken_json"),
        ("3\t", "no_lead_data"),
        ('5\t{"lead_data": null}', "lead_not_object"),
        ("no tab", "no_message_id"),
    ]
