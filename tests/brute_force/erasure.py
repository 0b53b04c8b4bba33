"""Expected record deletions when erasing the personal data of unsubscribed contacts."""

import re
from collections import Counter

from tests.brute_force.terms import LEAD_TOPICS, clean, normalize_text, output_columns

TOPIC_BY_AGENT = {
    "research": "incoming_leads",
    "scoring": "researched_leads",
    "outreach": "scored_leads",
    "nurture": "scored_leads",
}
ADDRESS_COLUMNS = {
    "crm_activities": "email",
    "person_profiles": "work_email",
    "social_posts": "author_email",
}
TABLES = (*LEAD_TOPICS, "model_calls", *ADDRESS_COLUMNS)


def record_id(row):
    return next(iter(vars(row).values()))


@output_columns("source_table string, record_id bigint, removed_rows bigint")
def person_erasure(data):
    unsubscribed_emails = {
        normalize_text(row.email)
        for row in data.activities
        if row.activity_type == "unsubscribe"
    } - {None}

    def contains_unsubscribed_email(text):
        return not unsubscribed_emails.isdisjoint(
            re.split(r"[^a-z0-9._%+\-@]", clean(text or "").lower())
        )

    messages = (m for topic in LEAD_TOPICS for m in data.messages(topic))
    keys_to_delete = {
        (m.topic, m.message_id)
        for m in messages
        if m.person in unsubscribed_emails or contains_unsubscribed_email(m.raw_data)
    }
    for call in data.calls:
        response_texts = [choice.get("content") for choice in call.choices] + [
            request.get("arguments") for request in call.requests
        ]
        if (TOPIC_BY_AGENT.get(call.agent), call.message_id) in keys_to_delete or any(
            map(contains_unsubscribed_email, response_texts)
        ):
            keys_to_delete.add(("model_calls", call.call_id))
    for table_name, column in ADDRESS_COLUMNS.items():
        keys_to_delete |= {
            (table_name, record_id(row))
            for row in data.table(table_name)
            if normalize_text(getattr(row, column)) in unsubscribed_emails
        }
    row_counts = Counter(
        (table_name, record_id(row))
        for table_name in TABLES
        for row in data.table(table_name)
    )
    return [(*key, row_counts[key]) for key in keys_to_delete]
