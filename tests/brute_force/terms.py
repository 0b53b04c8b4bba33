"""Plain Python helpers for the reference queries: text cleaning, normalization, JSON parsing and deduplication."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import UTC, datetime
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

EXPECTED = {}
MALFORMED = object()
MISSING = object()
REQUIRED_FIELDS = ("name", "email", "company_name", "lead_source", "job_title")
FORM_FIELDS = (*REQUIRED_FIELDS, "company_website", "project_description")
LEAD_TOPICS = ("incoming_leads", "researched_leads", "scored_leads")
TOPICS = (*LEAD_TOPICS, "hotel_requests")
ROUTES = {"outreach": "Actively Engage", "nurture": "Nurture"}
NEXT_STEPS = ("Actively Engage", "Nurture", "Disqualify")
LAST_ROUND = {"research": 2, "scoring": 1, "outreach": 2, "nurture": 2, "hotel": 2}
REPORT_KEY = "hotel_and_guest_research_report"
_TIMESTAMP_COLUMNS = (
    "produced_at",
    "started_at",
    "occurred_at",
    "fetched_at",
    "posted_at",
    "reviewed_at",
)


def output_columns(schema):
    def register(function):
        EXPECTED[function.__name__] = SimpleNamespace(
            columns=" ".join(schema.split()), rows=function
        )
        return function

    return register


class Json:
    """Matches any JSON string that parses to the given value."""

    def __init__(self, value):
        self.value = value

    def __eq__(self, text):
        return isinstance(text, str) and json.loads(text) == self.value

    def __repr__(self):
        return f"Json({self.value!r})"


class AnyText:
    def __eq__(self, text):
        return isinstance(text, str) and text != ""


def clean(text):
    return None if text is None else re.sub(r"[^\x20-\x7e]", "", text)


def trim_to_none(text):
    return (text or "").strip(" ") or None


def normalize_text(text):
    return trim_to_none(text) and trim_to_none(text).lower()


def normalize_distinct(texts):
    return sorted({normalize_text(text) for text in texts or []} - {None})


def host(url):
    without_scheme = re.sub(r"^https?://", "", normalize_text(url) or "")
    return re.split(r"[/?#:]", without_scheme)[0].removeprefix("www.") or None


def _refuse(constant):
    raise ValueError(constant)


def read_json(text):
    if text is None:
        return MALFORMED
    try:
        return json.JSONDecoder(parse_constant=_refuse).raw_decode(
            text.lstrip(" \t\r\n") or "null"
        )[0]
    except ValueError:
        return MALFORMED


def at(value, *keys):
    for key in keys:
        value = value.get(key, MISSING) if isinstance(value, dict) else MISSING
    return value


def get_typed_value(expected_type, value, *keys):
    value = at(value, *keys)
    return value if isinstance(value, expected_type) else None


def field(value, *keys):
    return get_typed_value(str, value, *keys)


def valid_score_or_none(value):
    if isinstance(value, str) and re.fullmatch(r"[0-9]{1,3}", value):
        value = int(value)
    return value if type(value) is int and 0 <= value <= 100 else None


def is_valid_email(email):
    return bool(re.fullmatch(r"[^@ ]+@[^@ ]+\.[^@ ]+", email))


def join_values(*values, by="|"):
    return by.join("null" if value is None else str(value) for value in values)


def mean(values):
    values = [value for value in values if value is not None]
    return sum(values) / len(values) if values else None


def age(row):
    """Return a sort key that orders rows from oldest to newest, breaking ties on the first column."""
    columns = vars(row)
    timestamp = next(columns[name] for name in _TIMESTAMP_COLUMNS if name in columns)
    return timestamp or datetime.min.replace(tzinfo=UTC), next(iter(columns.values()))


def group_by_key(rows, key):
    """Group rows by key, skipping null keys. Indexing a missing key returns an empty list."""
    groups = defaultdict(list)
    for row in rows:
        if key(row) is not None:
            groups[key(row)].append(row)
    return groups


def sort_latest_first(rows):
    return sorted(rows, key=age, reverse=True)


def get_latest_by_key(rows, key):
    return {
        value: max(group, key=age) for value, group in group_by_key(rows, key).items()
    }


def of(row, column, *keys):
    """Return a column value or one of its nested fields, or None if the row is missing."""
    value = getattr(row, column, None)
    for key in keys:
        value = value and value[key]
    return value


def label(text, name):
    _, found, rest = (text or "").partition(f"{name}: |")
    return (
        trim_to_none(rest if name == "Reviews" else rest.partition("|")[0])
        if found
        else None
    )


def truncate_to_month(timestamp):
    return timestamp.date().replace(day=1)


def parse_lead_form(form):
    """Return the lead form's fields, plus its normalized email as ``person`` and its company domain as ``host``."""
    fields = {name: field(form, name) for name in FORM_FIELDS}
    email = fields["email"] or ""
    domain = email.rpartition("@")[2] if "@" in email else None
    return {
        **fields,
        "person": normalize_text(email),
        "host": host(fields["company_website"]) or host(domain),
    }


class Data:
    """Loads the Parquet tables in a directory as lists of rows."""

    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cache
    def messages(self, topic):
        messages = []
        for row in self.table(topic):
            doc = read_json(clean(row.raw_data))
            context = field(doc, "context")
            messages.append(
                SimpleNamespace(
                    **vars(row),
                    **parse_lead_form(at(doc, "lead_data")),
                    topic=topic,
                    doc=doc,
                    form=at(doc, "lead_data"),
                    is_lead=isinstance(at(doc, "lead_data"), dict),
                    evaluation=get_typed_value(dict, doc, "lead_evaluation"),
                    step=field(doc, "lead_evaluation", "next_step"),
                    score=valid_score_or_none(at(doc, "lead_evaluation", "score")),
                    context=context,
                    hotel_id=label(context, "Hotel ID"),
                    wishes=normalize_distinct(
                        (label(context, "Preferred Amenities") or "").split(",")
                    ),
                )
            )
        return sorted(messages, key=lambda message: message.message_id)

    def leads(self, topic="incoming_leads"):
        return [message for message in self.messages(topic) if message.is_lead]

    def once(self, table_name, key_column):
        return list(
            {getattr(row, key_column): row for row in self.table(table_name)}.values()
        )

    @cached_property
    def calls(self):
        calls = []
        for row in self.once("model_calls", "call_id"):
            choices = [choice or {} for choice in row.choices or []]
            reply = "\n".join(choice.get("content") or "" for choice in choices)
            calls.append(
                SimpleNamespace(
                    **{**vars(row), "choices": choices},
                    ok=row.http_status == 200,
                    is_answer=row.http_status == 200
                    and LAST_ROUND.get(row.agent) == row.call_round,
                    reply=reply,
                    answer=read_json(reply),
                    requests=[
                        tool_call or {}
                        for choice in choices
                        for tool_call in choice.get("tool_calls") or []
                    ],
                )
            )
        return calls

    def answers(self, *agents):
        return [call for call in self.calls if call.is_answer and call.agent in agents]

    def newest_answers(self, *agents):
        return list(
            get_latest_by_key(
                self.answers(*agents), lambda call: (call.agent, call.message_id)
            ).values()
        )

    @cached_property
    def activities(self):
        return get_current_activities(self.table("crm_activities"))

    @cached_property
    def history(self):
        return group_by_key(
            sort_latest_first(self.activities),
            lambda activity: normalize_text(activity.email),
        )

    @cached_property
    def companies(self):
        return get_latest_by_key(
            self.table("company_profiles"), lambda profile: host(profile.company_domain)
        )

    @cached_property
    def people(self):
        return get_latest_by_key(
            self.table("person_profiles"),
            lambda profile: normalize_text(profile.work_email),
        )

    @cached_property
    def pages(self):
        return get_latest_by_key(
            [page for page in self.table("company_pages") if page.http_status == 200],
            lambda page: host(page.url),
        )

    @cached_property
    def posts(self):
        return group_by_key(
            sort_latest_first(self.once("social_posts", "post_id")),
            lambda post: normalize_text(post.author_email),
        )

    @cached_property
    def amenities(self):
        return {
            hotel.hotel_id: normalize_distinct(hotel.amenities)
            for hotel in self.table("hotels")
        }

    @cached_property
    def all_reviews(self):
        return sort_latest_first(
            review
            for review in self.once("hotel_reviews", "review_id")
            if trim_to_none(review.review_text)
        )

    @cached_property
    def reviews(self):
        return group_by_key(self.all_reviews, lambda review: review.hotel_id)


def get_current_activities(revisions):
    latest = [
        max(group, key=lambda row: row.revision)
        for group in group_by_key(revisions, lambda row: row.activity_id).values()
    ]
    return [row for row in latest if not row.is_deleted]


def won_amount(activities):
    return sum(
        activity.amount or 0
        for activity in activities
        if activity.activity_type == "deal_won"
    )


def get_first_deal_outcome(data, lead):
    """Return whether the first deal closed after the lead was won, or None if there is no such deal."""
    deals = [
        activity
        for activity in data.history[lead.person]
        if activity.activity_type in ("deal_won", "deal_lost")
        and activity.occurred_at
        and activity.occurred_at > lead.produced_at
    ]
    return min(deals, key=age).activity_type == "deal_won" if deals else None


def mean_rating(reviews):
    return mean(review.rating for review in reviews if review.rating in range(1, 6))


def verdict(violations):
    """Return the ``valid`` and ``violations`` column values for the given violation codes."""
    return not violations, ",".join(sorted(set(violations)))
