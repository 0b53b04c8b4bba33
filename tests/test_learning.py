"""Tests for the ML models: output rows and labels, test set accuracy, and absence of test label leakage."""

import json
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from leadflow.operators.learning import classify, hash_features
from leadflow.plans.learning import (
    lead_interest_segments,
    learn_lead_conversion,
    learn_next_step_router,
    learn_review_sentiment,
)
from tests.brute_force.terms import (
    NEXT_STEPS,
    age,
    get_first_deal_outcome,
    normalize_text,
    group_by_key,
    get_latest_by_key,
)
from tests.support import format_schema, collect_rows

on_all_tables = pytest.mark.parametrize(
    "data", ["large", "odd", "empty"], indirect=True
)


def assign_split(record_id, label):
    return "open" if label is None else "test" if record_id % 5 == 0 else "train"


def compute_roc_auc(rows):
    """Compute ROC AUC from rows whose last two fields are the label and predicted probability."""
    positives, negatives = (
        sorted(row[-1] for row in rows if row[-2] == label) for label in (1, 0)
    )
    doubled_u_statistic = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    return doubled_u_statistic / (2 * len(positives) * len(negatives))


@on_all_tables
def test_lead_conversion(spark, data, large):
    result = learn_lead_conversion(spark, data.folder)
    assert (
        format_schema(result)
        == "email string, message_id bigint, split string, label int, win_probability double"
    )
    earliest_leads = [
        min(leads, key=age)
        for leads in group_by_key(data.leads(), lambda m: m.person).values()
    ]
    labelled = [(m, get_first_deal_outcome(data, m)) for m in earliest_leads]
    rows = collect_rows(result)
    assert sorted(row[:4] for row in rows) == sorted(
        (m.person, m.message_id, assign_split(m.message_id, label), label)
        for m, label in labelled
    )
    assert all(0 <= row[4] <= 1 for row in rows)
    if data is large:
        assert compute_roc_auc([row for row in rows if row[2] == "test"]) >= 0.68


@on_all_tables
def test_next_step_router(spark, data, large):
    result = learn_next_step_router(spark, data.folder)
    assert (
        format_schema(result)
        == "message_id bigint, split string, label string, predicted_step string, confidence double"
    )
    latest_leads = get_latest_by_key(
        [m for m in data.leads("scored_leads") if m.step in NEXT_STEPS],
        lambda m: m.person,
    ).values()
    rows = collect_rows(result)
    assert sorted(row[:3] for row in rows) == sorted(
        (m.message_id, assign_split(m.message_id, m.step), m.step) for m in latest_leads
    )
    assert all(row[3] in NEXT_STEPS and 0.33 <= row[4] <= 1 for row in rows)
    if data is large:
        held_out = [row for row in rows if row[1] == "test"]
        correct = sum(row[2] == row[3] for row in held_out)
        majority_count = max(Counter(row[2] for row in held_out).values())
        assert (correct - majority_count) / len(held_out) >= 0.07


@on_all_tables
def test_review_sentiment(spark, data, large):
    result = learn_review_sentiment(spark, data.folder)
    assert (
        format_schema(result)
        == "review_id bigint, split string, label int, positive_probability double"
    )
    labels = {
        review.review_id: {1: 0, 2: 0, 4: 1, 5: 1}.get(review.rating)
        for review in data.all_reviews
    }
    texts = {review.review_id: review.review_text for review in data.all_reviews}
    rows = collect_rows(result)
    assert sorted(row[:3] for row in rows) == sorted(
        (review_id, assign_split(review_id, label), label)
        for review_id, label in labels.items()
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    assert len({(texts[row[0]], row[3]) for row in rows}) == len(set(texts.values()))
    if data is large:
        assert compute_roc_auc([row for row in rows if row[1] == "test"]) >= 0.85


def test_sentiment_ignores_held_out_labels_and_saved_model_is_reusable(
    spark, sample, make_tables, folder
):
    flipped = [
        (
            {**vars(review), "rating": 6 - review.rating}
            if review.review_id % 5 == 0 and review.rating
            else vars(review)
        )
        for review in sample.table("hotel_reviews")
    ]
    before = collect_rows(
        learn_review_sentiment(spark, sample.folder, output_dir=(folder / "model").path)
    )
    after = collect_rows(
        learn_review_sentiment(spark, make_tables(hotel_reviews=flipped).folder)
    )
    assert {row[0]: row[3] for row in after} == pytest.approx(
        {row[0]: row[3] for row in before}, abs=2e-6
    )

    unseen_df = spark.createDataFrame(
        [(["superb"],), (["letdown"],)], "features array<string>"
    )
    positive_score, negative_score = (
        row.probabilities[1]
        for row in classify(hash_features(unseen_df), folder / "model").collect()
    )
    assert positive_score > negative_score


def tables_to_dicts(data, *tables):
    return {table: [vars(row) for row in data.table(table)] for table in tables}


def test_lead_conversion_ignores_held_out_labels(spark, sample, make_tables):
    before = collect_rows(learn_lead_conversion(spark, sample.folder))
    held_out = {row[0] for row in before if row[2] == "test"}
    opposite = {"deal_won": "deal_lost", "deal_lost": "deal_won"}
    flipped = [
        (
            {**row, "activity_type": opposite.get(row["activity_type"])}
            if normalize_text(row["email"]) in held_out
            else row
        )
        for row in map(vars, sample.table("crm_activities"))
    ]
    tables = make_tables(
        crm_activities=flipped,
        **tables_to_dicts(sample, "incoming_leads", "company_profiles")
    )
    after = collect_rows(learn_lead_conversion(spark, tables.folder))
    assert (
        held_out
        and {row[0] for row in {row[:4] for row in after} - {row[:4] for row in before}}
        == held_out
    )
    assert {row[0]: row[4] for row in after} == pytest.approx(
        {row[0]: row[4] for row in before}, abs=2e-6
    )


def test_next_step_router_ignores_held_out_labels(spark, sample, make_tables):
    before = collect_rows(learn_next_step_router(spark, sample.folder))
    held_out = {row[0] for row in before if row[1] == "test"}
    relabelled = {
        m.message_id: json.dumps(
            {
                **m.doc,
                "lead_evaluation": {
                    "next_step": NEXT_STEPS[NEXT_STEPS.index(m.step) - 1]
                },
            }
        )
        for m in sample.leads("scored_leads")
        if m.message_id in held_out
    }
    leads = [
        {**vars(row), "raw_data": relabelled.get(row.message_id, row.raw_data)}
        for row in sample.table("scored_leads")
    ]
    tables = make_tables(
        scored_leads=leads, **tables_to_dicts(sample, "company_profiles")
    )
    after = collect_rows(learn_next_step_router(spark, tables.folder))
    assert (
        held_out
        and {row[0] for row in {row[:4] for row in after} - {row[:4] for row in before}}
        == held_out
    )
    assert {(row[0], row[3]): row[4] for row in after} == pytest.approx(
        {(row[0], row[3]): row[4] for row in before}, abs=2e-6
    )


def spread_around_mean(term_sets):
    """Return the sum of squared distances from the L2-normalized term vectors to their centroid."""
    sums = Counter()
    for terms in term_sets:
        sums.update(dict.fromkeys(terms, len(terms) ** -0.5))
    return len(term_sets) - sum(value**2 for value in sums.values()) / len(term_sets)


@pytest.mark.parametrize("data", ["large", "sample", "odd", "empty"], indirect=True)
def test_interest_segments(spark, data, large, sample):
    result = lead_interest_segments(spark, data.folder)
    assert format_schema(result) == "message_id bigint, term_count int, segment int"
    terms = {
        m.message_id: frozenset(
            re.findall("[a-z]{4,}", (m.project_description or "").lower())
        )
        for m in data.leads()
    }
    rows = collect_rows(result)
    assert sorted(row[:2] for row in rows) == sorted(
        (msg_id, len(term_set)) for msg_id, term_set in terms.items()
    )
    assert all(
        segment in range(8) if count >= 3 else segment is None
        for _, count, segment in rows
    )
    assert len({(terms[row[0]], row[2]) for row in rows}) == len(set(terms.values()))
    if data in (large, sample):
        segments = [
            [terms[row[0]] for row in members]
            for members in group_by_key(rows, lambda row: row[2]).values()
        ]
        assert sum(map(spread_around_mean, segments)) <= 0.87 * spread_around_mean(
            sum(segments, [])
        )
