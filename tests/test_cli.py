"""End-to-end tests for each CLI command, from argument parsing to stored output. All leads are synthetic."""

import sys
from datetime import date, timedelta
from types import SimpleNamespace

import pytest

from leadflow import cli
from leadflow.plans.backfill import Backfill
from leadflow.plans.master_data import LeadMaster
from leadflow.queries import queries
from leadflow.sources.topics import FolderTopic
from leadflow.streaming.lead_files import LeadFileLoader
from leadflow.streaming.monitors import RouteCounts
from tests.support import NOON, create_messages_df, lead, message, collect_rows

DRY_RUN_ARGS = (
    "--tables {tables} --topics {here} --checkpoints {here}/at --stand-in --once"
)


@pytest.fixture
def run(spark, monkeypatch, tmp_path, empty):
    """Return a CLI runner that expands ``{here}`` to ``tmp_path`` and ``{tables}`` to a directory of empty tables."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(
        [arg.format(here=tmp_path, tables=empty.folder) for arg in command.split()]
    )


@pytest.fixture
def incoming(spark, folder):
    FolderTopic(folder / "incoming_leads").publish(
        create_messages_df(spark, lead(1), message(2, "{broken")), "first"
    )


def outcomes(topic_dir):
    return sorted(
        collect_rows(
            FolderTopic(topic_dir).read().select("message_id", "agent", "status")
        )
    )


def test_list_describes_every_query(run, capsys):
    run("list")
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(queries())


def test_agent_chain_runs_end_to_end_and_is_idempotent(run, incoming, folder):
    for _ in range(2):
        run(f"agents chain {DRY_RUN_ARGS} --dead-letters bad")
    assert outcomes(folder / "email_campaigns") == [(1, "nurture", "ok")]
    assert outcomes(folder / "bad") == [(2, "research", "error")]


def test_table_jobs_consume_upstream_output(run, incoming, folder):
    for step in ("research", "scoring", "nurture"):
        run(f"table-job {step} {DRY_RUN_ARGS}")
    assert outcomes(folder / "email_campaigns") == [
        (1, "nurture", "ok"),
        (2, "nurture", "error"),
    ]


def test_agents_command_requires_model(run):
    with pytest.raises(SystemExit, match="choose a model"):
        run(
            "agents hotel --tables {tables} --topics {here} --checkpoints {here}/at --once"
        )


def test_monitor_reads_topic_folder(run, incoming, folder):
    run(
        "monitor route-counts {here}/incoming_leads --output {here}/counts --lateness-hours 24 --once"
    )
    assert collect_rows(RouteCounts(folder / "counts").read()) == [
        (NOON, "unrouted", 2, 0, None)
    ]


def test_merge_skips_already_applied_load(run, incoming, folder, capsys):
    for _ in range(2):
        run("merge leads {here}/incoming_leads --load monday --output {here}/master")
    assert capsys.readouterr().out.splitlines() == [
        "load monday: applied",
        "load monday: was applied before",
    ]
    assert collect_rows(
        LeadMaster(folder / "master").read().select("email", "submissions")
    ) == [("lead1@firm.example", 1)]


def test_query_writes_result(run, spark, folder):
    run("query model_usage_daily --tables {tables} --result {here}/usage")
    assert "failed_calls" in spark.read.parquet((folder / "usage").path).columns


def test_query_writes_to_given_output_dir(run, spark, folder, make_tables):
    scored_leads = [
        lead(1, step="Nurture"),
        lead(2, step="Actively Engage"),
        message(3, "{broken \u00e9"),
    ]
    run(
        f"query route_scored_leads --tables {make_tables(scored_leads=scored_leads).folder} --output {{here}}/routes"
    )
    for route, input_row in zip(("nurture", "outreach", "unrouted"), scored_leads):
        output_df = spark.read.parquet((folder / f"routes/route={route}").path)
        assert collect_rows(output_df.select("raw_data")) == [(input_row["raw_data"],)]


def test_query_sends_system_prompt_to_custom_model(
    run, make_tables, call_log, monkeypatch
):
    monkeypatch.setitem(
        sys.modules,
        "own_models",
        SimpleNamespace(model=call_log.model(lambda request: "Fine.")),
    )
    tables = make_tables(hotel_reviews=[{"review_id": 1, "review_text": "Quiet."}])
    run(
        f"query model_predict_reviews --tables {tables.folder} --model own_models:model"
    )
    assert [turn["content"] for turn in call_log.requests[0]["turns"]] == [
        "Summarize",
        "Quiet.",
    ]
    with pytest.raises(SystemExit, match="takes no model"):
        run("query flag_thin_leads --tables {tables} --model own_models:model")


def test_backfill_accepts_date_range(run, folder, make_tables):
    tables = make_tables(
        incoming_leads=[lead(day, NOON + timedelta(days=day)) for day in range(3)]
    )
    run(
        f"backfill --tables {tables.folder} --output {{here}} --stand-in --first-day 2026-01-16 --last-day 2026-01-16"
    )
    assert collect_rows(
        Backfill(folder).account().select("produced_on", "messages")
    ) == [(date(2026, 1, 16), 1)]


def test_ingest_loads_exported_files(run, folder):
    (folder / "export/produced_on=2026-01-15/leads.txt").write_bytes(
        b'1\t{"lead_data": {"name": "Ada"}}'
    )
    run("ingest {here}/export --output {here}/loaded --once")
    assert collect_rows(LeadFileLoader(folder / "loaded").leads().select("name")) == [
        ("Ada",)
    ]
