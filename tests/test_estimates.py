"""Tests that approximate and nondeterministic queries stay within their documented bounds."""

import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from leadflow.plans.matching import lookalike_companies
from leadflow.plans.model_usage import approx_latency_percentiles
from leadflow.plans.sales import approx_distinct_leads, approx_frequent_companies
from leadflow.streaming.deduplication import stream_drop_redeliveries
from tests.brute_force.terms import (
    LEAD_TOPICS,
    normalize_text,
    normalize_distinct,
    group_by_key,
    host,
)
from tests.support import format_schema, message, collect_rows

on_all_tables = pytest.mark.parametrize(
    "data", ["large", "odd", "empty"], indirect=True
)


@on_all_tables
def test_distinct_leads_are_within_five_percent(spark, data):
    result = approx_distinct_leads(spark, data.folder)
    assert (
        format_schema(result)
        == "lead_source string, lead_month string, leads bigint, people bigint, companies bigint"
    )
    keyed_leads = [
        ((source, month), m)
        for m in data.leads()
        for source in (normalize_text(m.lead_source) or "UNKNOWN", "ALL")
        for month in (f"{m.produced_at:%Y-%m}", "ALL")
    ]
    groups = group_by_key(keyed_leads, lambda entry: entry[0])
    rows = collect_rows(result)
    assert sorted(row[:2] for row in rows) == sorted({*groups, ("ALL", "ALL")})
    for source, month, leads, people, companies in rows:
        members = [m for _, m in groups[source, month]]
        assert leads == len(members)
        assert people == pytest.approx(
            len({m.person for m in members} - {None}), rel=0.05, abs=2
        )
        assert companies == pytest.approx(
            len({m.host for m in members} - {None}), rel=0.05, abs=2
        )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, large, make_tables):
    leads = [vars(row) for row in large.table("incoming_leads")]
    duplicated = make_tables(
        incoming_leads=[
            {**row, "message_id": -row["message_id"]} for row in reversed(leads)
        ]
        + leads
    )
    before, after = (
        sorted(collect_rows(approx_distinct_leads(spark, data.folder).drop("leads")))
        for data in (large, duplicated)
    )
    assert before == after


@on_all_tables
def test_latency_percentiles_are_within_rank_error(spark, data):
    result = approx_latency_percentiles(spark, data.folder)
    assert (
        format_schema(result)
        == "agent string, call_round int, calls bigint, max_ms int, p50_ms int, p95_ms int, p99_ms int"
    )
    timed_calls = [
        call for call in data.calls if call.ok and call.latency_ms is not None
    ]
    groups = group_by_key(timed_calls, lambda call: (call.agent, call.call_round))
    rows = collect_rows(result)
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for agent, call_round, calls, max_latency, *estimates in rows:
        latencies = sorted(call.latency_ms for call in groups[agent, call_round])
        assert (calls, max_latency) == (len(latencies), latencies[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = range(
                bisect_left(latencies, estimate) + 1,
                bisect_right(latencies, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * calls) <= 0.005 * calls + 1 for rank in ranks
            )


@pytest.fixture(scope="module")
def long_tail(make_tables):
    """Tables with far more hosts than the sketch's capacity, including hosts just above and below the threshold."""

    def company_for(message_id):
        return (
            "above"
            if message_id % 240 == 0
            else "below" if message_id % 520 == 1 else f"rare{message_id}"
        )

    leads = [
        message(i, {"lead_data": {"company_website": company_for(i)}})
        for i in range(40_000)
    ]
    return make_tables(incoming_leads=leads)


@pytest.mark.parametrize("data", ["large", "odd", "empty", "long_tail"], indirect=True)
def test_frequent_companies_include_all_heavy_hitters_and_no_rare_hosts(spark, data):
    result = approx_frequent_companies(spark, data.folder)
    assert (
        format_schema(result)
        == "lead_host string, estimated_leads bigint, total_leads bigint"
    )
    counts = Counter(
        m.host for topic in LEAD_TOPICS for m in data.leads(topic) if m.host
    )
    total, rows = counts.total(), collect_rows(result)
    assert {company for company, count in counts.items() if count >= 0.004 * total} <= {
        row[0] for row in rows
    }
    for company, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[company] >= 0.002 * total
        assert abs(estimate - counts[company]) <= 0.002 * total


@on_all_tables
def test_lookalike_match_is_near_optimal_for_ninety_percent_of_prospects(spark, data):
    result = lookalike_companies(spark, data.folder)
    assert (
        format_schema(result)
        == "prospect_host string, customer_host string, similarity double"
    )
    tech_stacks = {
        company: set(normalize_distinct(row.technologies_used))
        for company, row in data.companies.items()
    }
    won_hosts = {
        host(row.company_domain)
        for row in data.activities
        if row.activity_type == "deal_won"
    }
    customers = {company for company in won_hosts if tech_stacks.get(company)}

    def jaccard(left, right):
        return len(tech_stacks[left] & tech_stacks[right]) / len(
            tech_stacks[left] | tech_stacks[right]
        )

    best = {
        prospect: max(
            (jaccard(prospect, customer) for customer in customers), default=0
        )
        for prospect in tech_stacks.keys() - won_hosts
    }
    rows = collect_rows(result)
    assert len({row[0] for row in rows}) == len(rows) and all(
        row[2] >= 0.5 for row in rows
    )
    assert (
        sum(best[row[0]] - row[2] <= 0.1 for row in rows)
        >= 9 * sum(value >= 0.5 for value in best.values()) // 10
    )
    assert all(
        customer in customers and jaccard(prospect, customer) == score
        for prospect, customer, score in rows
    )


@on_all_tables
def test_stream_deduplication_emits_each_payload_exactly_once(spark, data):
    result = stream_drop_redeliveries(spark, data.folder)
    assert (
        format_schema(result) == "record_id string, raw_data string, message_id bigint"
    )
    payloads = {m.message_id: m.raw_data for m in data.table("scored_leads")}
    rows = collect_rows(result)
    assert sorted(row[1] for row in rows) == sorted(set(payloads.values()) - {None})
    assert all(
        payloads[msg_id] == raw and key == hashlib.sha256(raw.encode()).hexdigest()
        for key, raw, msg_id in rows
    )
