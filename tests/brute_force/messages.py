"""Reference implementations of the queries that clean, route, parse and validate topic messages."""

import json
import re
from decimal import Decimal

from tests.brute_force.terms import (
    MISSING,
    MALFORMED,
    FORM_FIELDS,
    LEAD_TOPICS,
    REQUIRED_FIELDS,
    ROUTES,
    NEXT_STEPS,
    TOPICS,
    at,
    clean,
    group_by_key,
    output_columns,
    join_values,
    trim_to_none,
    get_typed_value,
    verdict,
    is_valid_email,
)


@output_columns("topic string, message_id bigint, cleaned string, removed int")
def clean_message_text(data):
    for topic in TOPICS:
        for msg in data.table(topic):
            yield topic, msg.message_id, clean(msg.raw_data), (
                None
                if msg.raw_data is None
                else len(msg.raw_data) - len(clean(msg.raw_data))
            )


@output_columns("message_id bigint, route string, reason string")
def route_scored_leads(data):
    route_by_step = {step: route for route, step in ROUTES.items()}
    for msg in data.messages("scored_leads"):
        if msg.step in route_by_step:
            yield msg.message_id, route_by_step[msg.step], None
        elif msg.evaluation is None:
            yield msg.message_id, "unrouted", (
                "broken" if msg.doc is MALFORMED else "no_evaluation"
            )
        else:
            yield msg.message_id, "unrouted", {
                None: "no_step",
                "Disqualify": "disqualified",
            }.get(msg.step, "unknown_step")


@output_columns(
    "topic string, message_id bigint, status string, cause string, sink string, original string"
)
def dead_letter_split(data):
    def classify_message(msg):
        if msg.doc is MALFORMED:
            return "broken_json"
        if msg.topic == "scored_leads" and msg.evaluation is None:
            return "no_evaluation"
        if msg.form is MISSING:
            return "ok" if msg.topic == "scored_leads" else "passthrough"
        if not msg.is_lead:
            return "lead_not_object"
        return (
            "no_context"
            if msg.topic == "researched_leads" and "context" not in msg.doc
            else "ok"
        )

    for topic in LEAD_TOPICS:
        for msg in data.messages(topic):
            if classify_message(msg) in ("ok", "passthrough"):
                yield topic, msg.message_id, classify_message(msg), None, "data", None
            else:
                yield topic, msg.message_id, "error", classify_message(
                    msg
                ), "dead_letter", msg.raw_data


@output_columns(
    """message_id bigint, point_no int, email string, score int, score_text string, next_step string,
    talking_point string"""
)
def typed_lead_evaluations(data):
    for msg in data.messages("scored_leads"):
        if msg.evaluation is None:
            continue
        score, points = msg.evaluation.get("score"), msg.evaluation.get(
            "talking_points"
        )
        score_text = (
            score
            if isinstance(score, str)
            else json.dumps(score) if isinstance(score, int) else None
        )
        if isinstance(score, float):
            score_text = format(Decimal(repr(score)).normalize(), "f")
        points = [
            point
            for point in (points if isinstance(points, list) else [points])
            if isinstance(point, str)
        ]
        for point_no, point in list(enumerate(points, 1)) or [(0, None)]:
            yield msg.message_id, point_no, msg.person, msg.score, score_text, msg.step, point


@output_columns(
    "topic string, path string, json_type string, messages bigint, first_seen timestamp, last_seen timestamp"
)
def message_field_census(data):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "number",
        float: "number",
        type(None): "null",
    }

    def iter_paths(value, path, depth):
        yield path, json_types.get(type(value), "broken")
        for key, child in value.items() if isinstance(value, dict) and depth else ():
            yield from iter_paths(child, f"{path}.{key}", depth - 1)

    occurrences = [
        ((topic, *typed_path), msg.produced_at)
        for topic in TOPICS
        for msg in data.messages(topic)
        for typed_path in set(iter_paths(msg.doc, "$", 2))
    ]
    for key, group in group_by_key(
        occurrences, lambda occurrence: occurrence[0]
    ).items():
        yield *key, len(group), min(group)[1], max(group)[1]


@output_columns("message_id bigint, prompt string, prompt_length int")
def render_scoring_prompts(data):
    for lead in data.leads("researched_leads"):
        if "context" in lead.doc:
            prompt = (
                "Score this lead from 0 to 100.\n"
                f"Who: {join_values(lead.name)}, {join_values(lead.job_title)} at {join_values(lead.company_name)}\n"
                f"Request: {join_values(lead.project_description)}\nResearch: {join_values(lead.context)}"
            )
            yield lead.message_id, prompt, len(prompt)


@output_columns(
    "message_id bigint, filled_fields int, blank_required string, description_words int, needs_review boolean"
)
def flag_thin_leads(data):
    for lead in data.leads():
        blank_fields = sorted(
            name for name in REQUIRED_FIELDS if not trim_to_none(getattr(lead, name))
        )
        word_count = len(re.findall(r"[^ \t\n\r]+", lead.project_description or ""))
        filled_count = sum(
            bool(trim_to_none(getattr(lead, name))) for name in FORM_FIELDS
        )
        yield lead.message_id, filled_count, ",".join(blank_fields), word_count, bool(
            blank_fields
        ) or word_count < 10


@output_columns("topic string, message_id bigint, valid boolean, violations string")
def validate_lead_messages(data):
    def find_violations(msg):
        if not isinstance(msg.doc, dict):
            yield "broken" if msg.doc is MALFORMED else "root_type"
        if msg.is_lead:
            yield from (
                f"missing:{name}" for name in REQUIRED_FIELDS if name not in msg.form
            )
            yield from (
                f"type:{name}"
                for name in FORM_FIELDS
                if name in msg.form and not isinstance(msg.form[name], str)
            )
        elif msg.form is not MISSING and msg.form is not None:
            yield "lead_type"
        if msg.email is not None and not is_valid_email(msg.email):
            yield "format:email"
        if msg.company_website is not None and not re.fullmatch(
            r"[A-Za-z]+://[^ ]+", msg.company_website
        ):
            yield "format:company_website"
        if (
            msg.topic == "researched_leads"
            and msg.context is None
            and at(msg.doc, "context") not in (MISSING, None)
        ):
            yield "context_type"

    for topic in ("incoming_leads", "researched_leads"):
        for msg in data.messages(topic):
            yield topic, msg.message_id, *verdict(list(find_violations(msg)))


@output_columns("message_id bigint, valid boolean, violations string")
def validate_lead_evaluations(data):
    def find_violations(msg):
        if msg.evaluation is None:
            return ["broken" if msg.doc is MALFORMED else "no_evaluation"]
        evaluation = msg.evaluation
        points = get_typed_value(list, msg.evaluation, "talking_points")
        rules = {
            **{
                f"missing:{key}": key not in evaluation
                for key in ("score", "next_step", "talking_points")
            },
            "score_type": "score" in evaluation
            and not isinstance(evaluation["score"], str),
            "score_value": "score" in evaluation and msg.score is None,
            "next_step": "next_step" in evaluation and msg.step not in NEXT_STEPS,
            "points_type": "talking_points" in evaluation
            and (points is None or not all(isinstance(point, str) for point in points)),
            "points_count": points is not None and len(points) < 3,
        }
        return [code for code, violated in rules.items() if violated]

    for msg in data.messages("scored_leads"):
        yield msg.message_id, *verdict(find_violations(msg))
