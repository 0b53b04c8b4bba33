"""Expected outputs of the campaign eligibility, scoring consistency and enrichment coverage audits."""

from tests.brute_force.terms import (
    ROUTES,
    NEXT_STEPS,
    at,
    field,
    normalize_text,
    group_by_key,
    output_columns,
    valid_score_or_none,
    is_valid_email,
)


@output_columns("message_id bigint, email string, cleared boolean, hold string")
def campaign_clearance(data):
    for m in data.leads("scored_leads"):
        if m.step in ROUTES.values():
            activity_types = {
                activity.activity_type for activity in data.history[m.person]
            }
            hold_flags = {
                "bad_address": not is_valid_email(m.person or ""),
                "unsubscribed": "unsubscribe" in activity_types,
                "customer": "deal_won" in activity_types,
            }
            yield m.message_id, m.person, not any(hold_flags.values()), next(
                filter(hold_flags.get, hold_flags), None
            )


@output_columns(
    "message_id bigint, answers bigint, lowest_score int, highest_score int, route_changed boolean"
)
def scoring_consistency(data):
    for message_id, calls in group_by_key(
        data.answers("scoring"), lambda call: call.message_id
    ).items():
        scores = {valid_score_or_none(at(call.answer, "score")) for call in calls} - {
            None
        }
        steps = {field(call.answer, "next_step") for call in calls} & set(NEXT_STEPS)
        if len(calls) > 1:
            yield message_id, len(calls), min(scores, default=None), max(
                scores, default=None
            ), len(steps) > 1


@output_columns(
    """lead_source string, leads bigint, with_history bigint, with_person bigint, with_posts bigint,
    with_company bigint, with_page bigint"""
)
def enrichment_coverage(data):
    for source, leads in group_by_key(
        data.leads(), lambda m: normalize_text(m.lead_source) or "UNKNOWN"
    ).items():
        person_match_counts = [
            sum(bool(table.get(m.person)) for m in leads)
            for table in (data.history, data.people, data.posts)
        ]
        company_match_counts = [
            sum(m.host in table for m in leads)
            for table in (data.companies, data.pages)
        ]
        yield source, len(leads), *person_match_counts, *company_match_counts
