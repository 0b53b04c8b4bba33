"""Expected outputs of the agent and model inference jobs when run with stub models."""

import hashlib
from collections import Counter
from datetime import UTC, datetime
from types import SimpleNamespace

from tests.brute_force.terms import (
    MISSING,
    MALFORMED,
    ROUTES,
    NEXT_STEPS,
    AnyText,
    Json,
    at,
    clean,
    field,
    parse_lead_form,
    group_by_key,
    label,
    mean,
    of,
    output_columns,
    join_values,
    trim_to_none,
    valid_score_or_none,
)


def get_tool_facts(data, lead):
    """Return the lead's activity count, industry, home page ID and latest post ID."""
    return (
        len(data.history[lead.person]),
        of(data.companies.get(lead.host), "industry"),
        of(data.pages.get(lead.host), "page_id"),
        of(next(iter(data.posts[lead.person]), None), "post_id"),
    )


def expected_research_text(data, lead):
    return "research:" + join_values(lead.name, *get_tool_facts(data, lead)[:2])


def next_step_for_score(score):
    return (
        "Actively Engage" if score >= 60 else "Nurture" if score >= 20 else "Disqualify"
    )


def expected_evaluation(lead):
    score = (len(lead.project_description or "") + len(lead.context or "")) % 101
    talking_points = [
        join_values(lead.name),
        join_values(lead.job_title),
        join_values(lead.company_name),
    ]
    payload = {
        "lead_data": lead.form,
        "lead_evaluation": {
            "score": str(score),
            "next_step": next_step_for_score(score),
            "talking_points": talking_points,
        },
    }
    return score, talking_points, Json(payload)


def unusable(message):
    return (
        "passthrough"
        if message.doc is not MALFORMED and message.form is MISSING
        else "error"
    )


def strip_del_and_non_ascii(text):
    return (
        "".join(character for character in text if character <= "~")
        if isinstance(text, str)
        else text
    )


def expected_chain_score(data, lead):
    return (
        len(
            strip_del_and_non_ascii(
                expected_research_text(data, lead) + (lead.project_description or "")
            )
        )
        % 101
    )


@output_columns(
    "message_id bigint, status string, context string, payload_keys string, payload string"
)
def lead_research_job(data):
    for m in data.messages("incoming_leads"):
        if not m.is_lead:
            yield m.message_id, unusable(m), None, None, m.raw_data
            continue
        activity_count, industry = get_tool_facts(data, m)[:2]
        context = "research:" + join_values(
            m.name, activity_count, of(data.people.get(m.person), "job_title"), industry
        )
        payload = {**m.doc, "context": context}
        yield m.message_id, "ok", context, ",".join(sorted(payload)), Json(payload)


@output_columns(
    "message_id bigint, status string, score int, next_step string, talking_points string, payload string"
)
def lead_scoring_job(data):
    for m in data.messages("researched_leads"):
        if m.is_lead and "context" in m.doc and m.context != "":
            score, talking_points, payload = expected_evaluation(m)
            yield m.message_id, "ok", score, next_step_for_score(score), "|".join(
                talking_points
            ), payload
        else:
            yield m.message_id, unusable(m), None, None, None, m.raw_data


@output_columns(
    """message_id bigint, status string, campaign_type string, recipient string, subject string,
    body string, payload string"""
)
def active_outreach_job(data):
    for m in data.messages("scored_leads"):
        if m.step != "Actively Engage":
            continue
        if m.form is not MISSING and not m.is_lead:
            yield m.message_id, "error", None, None, None, None, m.raw_data
            continue
        email = {
            "to": join_values(m.email),
            "subject": f"Hello {join_values(m.name)}",
            "body": join_values(*get_tool_facts(data, m)),
        }
        yield m.message_id, "ok", m.step, *email.values(), Json(
            {"campaign_type": m.step, "emails": [email]}
        )


@output_columns(
    """message_id bigint, email_no int, status string, campaign_type string, recipient string,
    subject string, body string"""
)
def nurture_campaign_job(data):
    for m in data.messages("scored_leads"):
        if m.step != "Nurture":
            continue
        if m.form is not MISSING and not m.is_lead:
            yield m.message_id, 0, "error", None, None, None, None
            continue
        activity_count, industry, page_id, post_id = get_tool_facts(data, m)
        for email_no, body in enumerate(
            [
                f"account {join_values(activity_count, industry)}",
                f"site {join_values(page_id)}",
                f"post {join_values(post_id)}",
            ],
            1,
        ):
            yield m.message_id, email_no, "ok", "Nurture", join_values(
                m.email
            ), f"Hello {join_values(m.name)} {email_no}", body


@output_columns(
    """message_id bigint, status string, hotel_id string, review_count bigint, newest_review string,
    amenities string, payload string"""
)
def hotel_insights_job(data):
    for m in data.messages("hotel_requests"):
        if m.raw_data is None:
            yield m.message_id, "error", None, None, None, None, None
            continue
        hotel_id = label(clean(m.raw_data), "Hotel ID")
        reviews = data.reviews[hotel_id]
        report = {
            "hotel_id": hotel_id,
            "review_count": len(reviews),
            "newest_review": reviews[0].review_text if reviews else "No reviews found",
            "amenities": (
                ",".join(data.amenities[hotel_id])
                if hotel_id in data.amenities
                else None
            ),
        }
        yield m.message_id, "ok", *report.values(), Json(report)


@output_columns(
    "message_id bigint, status string, context string, forwarded string, payload string"
)
def lead_research_table_job(data):
    for m in data.messages("incoming_leads"):
        if m.doc is MALFORMED:
            yield m.message_id, "error", None, "failed", "failed"
        elif m.form is MISSING:
            yield m.message_id, "passthrough", None, m.raw_data, m.raw_data
        else:
            context = expected_research_text(data, m)
            yield m.message_id, "ok", context, None, Json({**m.doc, "context": context})


@output_columns(
    "message_id bigint, status string, forwarded string, score int, next_step string, payload string"
)
def lead_scoring_table_job(data):
    for m in data.messages("researched_leads"):
        if m.is_lead and "context" in m.doc:
            score, _, payload = expected_evaluation(m)
            yield m.message_id, "ok", None, score, next_step_for_score(score), payload
            continue
        cause = (
            "broken_json"
            if m.doc is MALFORMED
            else "no_context" if m.is_lead else "lead_not_object"
        )
        forwarded = m.raw_data if unusable(m) == "passthrough" else cause
        yield m.message_id, unusable(m), forwarded, None, None, forwarded


@output_columns(
    "message_id bigint, agent string, status string, email_count int, recipient string, body string, payload string"
)
def email_campaigns_table_job(data):
    for agent, route in ROUTES.items():
        for m in data.messages("scored_leads"):
            if m.raw_data == "":
                continue
            if unusable(m) == "passthrough":
                yield m.message_id, agent, "passthrough", None, None, None, m.raw_data
            elif not m.is_lead or at(m.evaluation, "next_step") is MISSING:
                yield m.message_id, agent, "error", None, None, None, AnyText()
            elif m.step == route:
                email = {
                    "to": join_values(m.email),
                    "subject": AnyText(),
                    "body": join_values(*get_tool_facts(data, m)),
                }
                emails = [email] * (1 if agent == "outreach" else 3)
                yield m.message_id, agent, "ok", len(emails), email["to"], email[
                    "body"
                ], Json({"campaign_type": route, "emails": emails})


@output_columns(
    "message_id bigint, email_no int, campaign_type string, score int, recipient string, subject string, body string"
)
def lead_to_campaign_stream(data):
    for m in data.leads():
        score = expected_chain_score(data, m)
        lead = SimpleNamespace(
            **parse_lead_form(
                {
                    strip_del_and_non_ascii(key): strip_del_and_non_ascii(value)
                    for key, value in m.form.items()
                }
            )
        )
        body = join_values(score, *get_tool_facts(data, lead)[2:])
        for email_no in range(
            1,
            {"Actively Engage": 2, "Nurture": 4, "Disqualify": 1}[
                next_step_for_score(score)
            ],
        ):
            yield m.message_id, email_no, next_step_for_score(
                score
            ), score, join_values(
                lead.email
            ), f"Hello {join_values(lead.name)} {email_no}", body


@output_columns(
    """produced_on date, messages bigint, rejected bigint, duplicates bigint, outreach bigint, nurture bigint,
    disqualified bigint, emails bigint"""
)
def lead_to_campaign_backfill(data):
    first_id_by_payload = {
        payload: group[0].message_id
        for payload, group in group_by_key(data.leads(), lambda m: m.raw_data).items()
    }

    def classify_message(m):
        if not m.is_lead:
            return "rejected"
        return (
            next_step_for_score(expected_chain_score(data, m))
            if first_id_by_payload[m.raw_data] == m.message_id
            else "duplicate"
        )

    for day, messages in group_by_key(
        data.messages("incoming_leads"), lambda m: m.produced_at.date()
    ).items():
        outcome_counts = Counter(map(classify_message, messages))
        counts = [
            outcome_counts[outcome]
            for outcome in (
                "rejected",
                "duplicate",
                "Actively Engage",
                "Nurture",
                "Disqualify",
            )
        ]
        yield day, len(messages), *counts, outcome_counts[
            "Actively Engage"
        ] + 3 * outcome_counts["Nurture"]


@output_columns(
    "topic string, agent string, message_id bigint, payload string, rounds int"
)
def agent_runner_handoffs(data):
    for m in data.messages("hotel_requests"):
        if m.raw_data is not None:
            hotel_id = label(clean(m.raw_data), "Hotel ID")
            report = join_values(
                hotel_id,
                len(data.amenities[hotel_id]) if hotel_id in data.amenities else None,
                by=":",
            )
            yield from (
                (topic, "insights", m.message_id, report, 2)
                for topic in ("reports", "audit")
            )
            yield from (
                (topic, "writer", m.message_id, f"draft {report}", 1)
                for topic in ("drafts", "audit")
            )
    for m in data.messages("incoming_leads"):
        if m.raw_data is not None:
            yield "triaged", "triage", m.message_id, str(len(clean(m.raw_data))), 1


@output_columns("review_id bigint, status string, response string")
def model_predict_reviews(data):
    for review in data.once("hotel_reviews", "review_id"):
        prompt = clean(review.review_text)
        if trim_to_none(review.review_text):
            yield review.review_id, "ok", f"Summarize:{prompt[:40]}\n\n{len(prompt)}"
        else:
            yield review.review_id, "skipped", None


@output_columns("message_id bigint, status string, response string")
def bounded_async_inference(data):
    for m in data.messages("incoming_leads"):
        remainder = m.message_id % 500
        status = (
            "skipped"
            if not m.is_lead
            else "error" if remainder < 5 else "timeout" if remainder == 5 else "ok"
        )
        yield m.message_id, status, (
            f"seen:{join_values(m.name)}" if status == "ok" else None
        )


@output_columns(
    "message_id bigint, run_no int, prompt_hash string, response string, from_cache boolean"
)
def cached_model_inference(data):
    second_run_start = datetime(2026, 3, 1, tzinfo=UTC)
    cached_hosts = {m.host for m in data.leads() if m.produced_at < second_run_start}
    for m in data.leads():
        run_no = 1 + (m.produced_at >= second_run_start)
        prompt = f"Describe {m.host}"
        if m.host:
            yield m.message_id, run_no, hashlib.sha256(
                prompt.encode()
            ).hexdigest(), f"{m.host}:{len(prompt)}", run_no == 2 and m.host in cached_hosts
        else:
            yield m.message_id, run_no, None, None, None


@output_columns("message_id bigint, status string, attempts int, response string")
def dead_letter_retry(data):
    for m in data.messages("incoming_leads"):
        if not m.is_lead:
            yield m.message_id, "rejected", 0, None
        elif (attempt := len(clean(m.raw_data)) % 6 + 1) <= 4:
            yield m.message_id, "ok", attempt, f"seen:{join_values(m.name)}:{attempt}"
        else:
            yield m.message_id, "exhausted", 4, None


@output_columns(
    "message_id bigint, outcome string, tool_rounds int, activities_seen int, found_activity_id bigint"
)
def multi_round_tool_loop(data):
    for m in data.leads():
        history = data.history[m.person]
        for page in range(1, 5):
            meeting_ids = [
                activity.activity_id
                for activity in history[3 * page - 3 : 3 * page]
                if activity.activity_type in ("meeting", "demo")
            ]
            outcome = (
                "found"
                if meeting_ids
                else "never_met" if len(history) <= 3 * page else "round_limit"
            )
            if outcome != "round_limit":
                break
        yield m.message_id, outcome, page, len(history[: 3 * page]), (
            meeting_ids[0] if meeting_ids else None
        )


@output_columns(
    "hotel_id string, review_count bigint, levels int, calls bigint, summary string"
)
def review_summary_tree(data):
    for hotel_id, reviews in group_by_key(
        data.all_reviews, lambda review: review.hotel_id
    ).items():
        texts = [
            clean(review.review_text)
            for review in sorted(reviews, key=lambda review: review.review_id)
        ]
        level_count = call_count = 0
        while not level_count or len(texts) > 1:
            texts = [
                hashlib.sha256(
                    "\n".join(texts[start : start + 16]).encode()
                ).hexdigest()
                for start in range(0, len(texts), 16)
            ]
            level_count = level_count + 1
            call_count = call_count + len(texts)
        yield hotel_id, len(reviews), level_count, call_count, texts[0]


@output_columns(
    "policy string, message_id bigint, status string, cause string, context string, forwarded string, sink string"
)
def agent_error_policies(data):
    injected_faults = {1: "rate_limited", 2: "server_error", 3: "unknown_tool"}
    for policy in ("original", "literal", "message", "dead_letter"):
        for m in data.messages("incoming_leads"):
            parse_error = "broken_json" if m.doc is MALFORMED else "lead_not_object"
            cause = (
                injected_faults.get(len(m.project_description or "") % 10)
                if m.is_lead
                else parse_error
            )
            if unusable(m) == "passthrough":
                yield policy, m.message_id, "passthrough", None, None, m.raw_data, "data"
            elif cause:
                forwarded = {"literal": "failed", "message": cause}.get(
                    policy, m.raw_data
                )
                yield policy, m.message_id, "error", cause, None, forwarded, (
                    policy if "dead" in policy else "data"
                )
            else:
                context = "research:" + join_values(m.name, len(data.history[m.person]))
                yield policy, m.message_id, "ok", None, context, None, "data"


def expected_research_calls(data):
    """Yield each call's message ID, round, status, token counts, reply, requested tools, activity count and industry."""
    for m in data.leads():
        description_length = len(m.project_description or "")
        rounds = [
            (
                f"checking {join_values(m.name)}",
                "get_crm,get_profile",
                *get_tool_facts(data, m)[:2],
            ),
            (expected_research_text(data, m), None, None, None),
        ]
        for round_no, (reply, *tool_fields) in enumerate(rounds, 1):
            if description_length % 20 == round_no:
                yield m.message_id, round_no, 429, *[None] * 6
                break
            yield m.message_id, round_no, 200, description_length * round_no, len(
                reply
            ), reply, *tool_fields


@output_columns(
    """activity_id bigint, email_no int, context string, score int, next_step string, recipient string,
    subject string, body string"""
)
def sql_winback_campaigns(data):
    for email, history in list(data.history.items()):
        deal = next(
            (row for row in history if row.activity_type in ("deal_won", "deal_lost")),
            None,
        )
        if of(deal, "activity_type") != "deal_lost":
            continue
        form = {
            "name": of(data.people.get(email), "full_name"),
            "email": email,
            "company_website": deal.company_domain,
            "project_description": deal.note,
        }
        lead = SimpleNamespace(
            **parse_lead_form({key: clean(value) for key, value in form.items()})
        )
        score = expected_chain_score(data, lead)
        evaluation = (
            strip_del_and_non_ascii(expected_research_text(data, lead)),
            score,
            next_step_for_score(score),
        )
        if score < 20:
            yield deal.activity_id, 0, *evaluation, None, None, None
            continue
        body = join_values(score, *get_tool_facts(data, lead)[2:])
        for email_no in [1] if score >= 60 else [1, 2, 3]:
            yield deal.activity_id, email_no, *evaluation, join_values(
                lead.email
            ), f"Hello {join_values(lead.name)} {email_no}", body


@output_columns(
    """old_model string, old_step string, new_step string, leads bigint, compared bigint, mean_shift double,
    mean_gap double"""
)
def scoring_model_trial(data):
    latest_call_by_message_id = {
        call.message_id: call for call in data.newest_answers("scoring")
    }
    comparisons = []
    for m in data.leads("researched_leads"):
        if "context" in m.doc and (call := latest_call_by_message_id.get(m.message_id)):
            old_step = field(call.answer, "next_step")
            old_score = valid_score_or_none(at(call.answer, "score"))
            new_score = expected_evaluation(m)[0]
            old_model = "UNKNOWN" if call.model_name is None else call.model_name
            key = (
                old_model,
                old_step if old_step in NEXT_STEPS else "unusable",
                next_step_for_score(new_score),
            )
            comparisons.append(
                (key, None if old_score is None else new_score - old_score)
            )
    for key, group in group_by_key(
        comparisons, lambda comparison: comparison[0]
    ).items():
        score_deltas = [delta for _, delta in group if delta is not None]
        yield *key, len(group), len(score_deltas), mean(score_deltas), mean(
            map(abs, score_deltas)
        )
