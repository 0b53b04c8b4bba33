"""Test stateful jobs with varied batch boundaries, crashes, late data and bounded state. All rows are synthetic."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from leadflow.session import SHUFFLE_PARTITIONS, overridden
from leadflow.sources.outputs import AppendTable, UpsertTable
from leadflow.sources.tables import SCHEMAS
from leadflow.storage import pinned, unique_name
from leadflow.streaming.deduplication import RedeliveryDeduplicator
from leadflow.streaming.lateness import bounded_failure_shares
from leadflow.streaming.monitors import FailureAlerts, ReplyTracker, RouteCounts
from leadflow.streaming.people import CampaignCooldown, GuestSessions, LatestEvaluations
from leadflow.streaming.preview import RoutePreview
from leadflow.streaming.runtime import await_queries
from tests.brute_force import EXPECTED
from tests.brute_force.streams import expected_window_rows
from tests.support import (
    NOON,
    assert_same_rows,
    get_final_plan,
    lead,
    message,
    minutes_after_noon,
    collect_rows,
)

WEEK = timedelta(hours=168)


class TableStreamSource:
    """A streaming source for one table that tests can append rows to."""

    def __init__(self, folder, table):
        self._schema = SCHEMAS[table]
        self._rows = AppendTable(folder / table, self._schema)
        self.stream = self._rows.stream().drop("delivery")

    def add(self, *rows):
        self._rows.append(
            self._rows.location.spark.createDataFrame(
                list(rows), self._schema
            ).coalesce(1),
            unique_name(),
        )
        return self.stream


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with overridden(spark, {SHUFFLE_PARTITIONS: "2"}):
        yield


def process_and_count_state_rows(job, *streams):
    """Process all available input and return the state row count of each stateful operator."""
    query = job.start(*streams)
    await_queries([query])
    return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]


def view(number, at, hotel_id):
    return message(
        number,
        {"context": f"Customer Email: | guest@mail.example | Hotel ID: | {hotel_id} |"},
        at,
    )


def hotel_call(number, at, status=200):
    return {
        "call_id": number,
        "message_id": number,
        "agent": "hotel",
        "call_round": 2,
        "started_at": at,
        "http_status": status,
    }


@pytest.mark.parametrize(
    ("make_job", "table", "query"),
    [
        (RouteCounts, "scored_leads", "stream_route_counts"),
        (LatestEvaluations, "scored_leads", "stream_latest_evaluation"),
        (
            partial(CampaignCooldown, leads_per_pass=2),
            "scored_leads",
            "stream_campaign_cooldown",
        ),
        (RoutePreview, "scored_leads", "first_message_preview"),
        (GuestSessions, "hotel_requests", "stream_guest_sessions"),
        (FailureAlerts, "model_calls", "stream_model_failure_alerts"),
    ],
)
def test_job_recovers_from_crash_after_first_write(
    folder, odd, monkeypatch, make_job, table, query
):
    def crash_after(write):
        def wrapper(*args):
            write(*args)
            raise RuntimeError("lost before the batch was committed")

        return wrapper

    rows = sorted(
        (vars(row) for row in odd.table(table)),
        key=lambda row: next(iter(row.values())),
    )
    source = TableStreamSource(folder, table)
    source.add(*rows[:200])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(AppendTable, "append", crash_after(AppendTable.append))
        patch.setattr(UpsertTable, "upsert", crash_after(UpsertTable.upsert))
        await_queries([make_job(folder).start(source.stream)])
    await_queries([make_job(folder).start(source.add(*rows[200:]))])
    assert_same_rows(make_job(folder).read(), EXPECTED[query].rows(odd))


def test_cooldown_allows_one_campaign_per_person_per_week(folder):
    leads = [
        lead(i, NOON + i // 100 * WEEK, "Nurture", email="shared@firm.example")
        for i in range(300)
    ]
    cooldown = CampaignCooldown(folder)
    await_queries(
        [cooldown.start(TableStreamSource(folder, "scored_leads").add(*leads))]
    )
    blocked_by = dict(cooldown.read().select("message_id", "blocked_by").collect())
    assert blocked_by == {i: i // 100 * 100 if i % 100 else None for i in range(300)}


def test_cooldown_iterations_do_not_broadcast(folder, monkeypatch):
    plans = []

    def capture_plan_and_pin(df):
        plans.append(get_final_plan(df))
        return pinned(df)

    monkeypatch.setattr("leadflow.streaming.people.pinned", capture_plan_and_pin)
    weekly_leads = [
        lead(i, NOON + i * WEEK, "Nurture", email="shared@firm.example")
        for i in range(5)
    ]
    cooldown = CampaignCooldown(folder, leads_per_pass=2)
    await_queries(
        [
            cooldown.start(
                TableStreamSource(folder, "scored_leads").add(
                    *weekly_leads, lead(9, step="Nurture")
                )
            )
        ]
    )
    assert collect_rows(cooldown.read().select("decision")) == [("send",)] * 6
    assert len(plans) > 3 and not any("BroadcastExchange" in plan for plan in plans)


def test_cooldown_applies_when_later_batch_has_lower_ids(folder):
    source = TableStreamSource(folder, "scored_leads")
    cooldown = CampaignCooldown(folder)
    for batch in ({9: NOON}, {1: NOON, 2: NOON + WEEK, 10: NOON + WEEK}):
        leads = [
            lead(message_id, timestamp, "Nurture", email="one@firm.example")
            for message_id, timestamp in batch.items()
        ]
        await_queries([cooldown.start(source.add(*leads))])
    assert dict(cooldown.read().select("message_id", "blocked_by").collect()) == {
        9: None,
        1: 9,
        2: None,
        10: 2,
    }


def test_late_view_merges_two_stored_sessions(folder):
    source = TableStreamSource(folder, "hotel_requests")
    sessions = GuestSessions(folder)
    await_queries(
        [
            sessions.start(
                source.add(
                    view(1, minutes_after_noon(0), "A"),
                    view(2, minutes_after_noon(60), "B"),
                )
            )
        ]
    )
    assert sessions.read().count() == 2
    await_queries([sessions.start(source.add(view(3, minutes_after_noon(30), "A")))])
    assert collect_rows(sessions.read()) == [
        ("guest@mail.example", minutes_after_noon(0), minutes_after_noon(60), 3, 2, "B")
    ]


def test_late_successful_calls_clear_alert(folder):
    source = TableStreamSource(folder, "model_calls")
    alerts = FailureAlerts(folder)
    await_queries(
        [
            alerts.start(
                source.add(*[hotel_call(call_id, NOON, 429) for call_id in range(5)])
            )
        ]
    )
    assert alerts.read().count() == 3
    await_queries(
        [
            alerts.start(
                source.add(*[hotel_call(call_id, NOON) for call_id in range(5, 21)])
            )
        ]
    )
    assert alerts.read().isEmpty()


@pytest.mark.parametrize(
    ("make_job", "tables", "state_rows"),
    [
        (RedeliveryDeduplicator, ["scored_leads"], [1]),
        (RouteCounts, ["scored_leads"], [1]),
        (
            partial(FailureAlerts, min_calls=1, min_failed_share=0),
            ["model_calls"],
            [3, 1],
        ),
        (ReplyTracker, ["hotel_requests", "model_calls"], [3, 1]),
    ],
)
def test_watermark_evicts_old_state_without_losing_results(
    folder, make_job, tables, state_rows
):
    def create_weekly_stream(table):
        make_row = hotel_call if table == "model_calls" else lead
        return TableStreamSource(folder, table).add(
            *[make_row(i, NOON + i * WEEK) for i in range(4)]
        )

    job = make_job(folder, lateness=timedelta(days=1))
    assert (
        process_and_count_state_rows(job, *map(create_weekly_stream, tables))
        == state_rows
    )
    assert job.read().count() == (12 if isinstance(job, FailureAlerts) else 4)


def test_bounded_monitor_closes_windows_evicts_ids_and_stores_late_records(
    folder, monkeypatch
):
    source = TableStreamSource(folder, "model_calls")
    monitor = bounded_failure_shares(folder, timedelta(hours=12))
    calls = [hotel_call(i, NOON + i * WEEK) for i in range(5)]
    # The first call is exactly at the lateness limit and the second exceeds it. Both are redelivered in a later batch.
    calls += [
        hotel_call(
            5 + offset,
            calls[4]["started_at"] - timedelta(hours=12, microseconds=offset),
        )
        for offset in (0, 1)
    ]

    def crash(*_, **__):
        raise RuntimeError("lost before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(monitor.open, "upsert", crash)
        await_queries([monitor.start(source.add(calls[0]))])
    for batch in (calls[1:2], calls[2:4], calls[4:], calls[5:]):
        await_queries([monitor.start(source.add(*batch))])

    records = [(call["call_id"], call["started_at"], "hotel", 0) for call in calls]
    assert_same_rows(monitor.read(), expected_window_rows(records, 15, 5))
    assert collect_rows(monitor.late.read().select(*calls[6])) == [
        tuple(calls[6].values())
    ]
    assert monitor.open.read().count() == 6
    assert sorted(row.id for row in monitor.seen.read().collect()) == [4, 5, 6]
