"""Reference implementations of the account, lead source, score and campaign reports."""

from datetime import timedelta
from statistics import median

from tests.brute_force.terms import (
    NEXT_STEPS,
    age,
    get_first_deal_outcome,
    normalize_text,
    group_by_key,
    host,
    mean,
    truncate_to_month,
    of,
    output_columns,
    won_amount,
)


@output_columns(
    """host string, leads bigint, lead_people bigint, activities bigint, crm_people bigint, new_people bigint,
    won_amount decimal(22,2), last_activity_at timestamp, industry string"""
)
def account_engagement_rollup(data):
    leads_by_host = group_by_key(data.leads(), lambda lead: lead.host)
    activities_by_host = group_by_key(
        data.activities, lambda row: host(row.company_domain)
    )
    for company_host in {*leads_by_host, *activities_by_host}:
        leads, activities = (
            leads_by_host[company_host],
            activities_by_host[company_host],
        )
        lead_emails = {lead.person for lead in leads} - {None}
        crm_emails = {normalize_text(row.email) for row in activities} - {None}
        last_activity_at = max(
            (row.occurred_at for row in activities if row.occurred_at), default=None
        )
        counts = (
            len(leads),
            len(lead_emails),
            len(activities),
            len(crm_emails),
            len(lead_emails - crm_emails),
        )
        yield company_host, *counts, won_amount(activities), last_activity_at, of(
            data.companies.get(company_host), "industry"
        )


@output_columns(
    """lead_source string, month_start date, leads bigint, people bigint, engaged bigint, nurtured bigint,
    disqualified bigint, undecided bigint, mean_score double, median_score double"""
)
def lead_source_funnel(data):
    unique_leads = [
        group[0]
        for group in group_by_key(
            data.leads("scored_leads"), lambda lead: lead.raw_data
        ).values()
    ]
    for key, leads in group_by_key(
        unique_leads,
        lambda lead: (
            normalize_text(lead.lead_source) or "UNKNOWN",
            truncate_to_month(lead.produced_at),
        ),
    ).items():
        step_counts = [sum(lead.step == step for lead in leads) for step in NEXT_STEPS]
        scores = [lead.score for lead in leads if lead.score is not None]
        person_count = len({lead.person for lead in leads} - {None})
        yield *key, len(leads), person_count, *step_counts, len(leads) - sum(
            step_counts
        ), mean(scores), (float(median(scores)) if scores else None)


@output_columns(
    "score_band int, people bigint, won bigint, lost bigint, still_open bigint, win_rate double"
)
def score_calibration(data):
    leads_by_email = group_by_key(
        [lead for lead in data.leads("scored_leads") if lead.score is not None],
        lambda lead: lead.person,
    )
    for band, leads in group_by_key(
        [min(group, key=age) for group in leads_by_email.values()],
        lambda lead: min(lead.score // 10, 9) * 10,
    ).items():
        outcomes = [get_first_deal_outcome(data, lead) for lead in leads]
        yield band, len(leads), outcomes.count(True), outcomes.count(
            False
        ), outcomes.count(None), mean(outcomes)


@output_columns(
    "campaign_type string, month_start date, sent bigint, replied bigint, reply_rate double, mean_hours double"
)
def campaign_reply_attribution(data):
    valid_activities = [
        row for row in data.activities if normalize_text(row.email) and row.occurred_at
    ]
    sent_emails = [row for row in valid_activities if row.activity_type == "email_sent"]
    by_recipient = group_by_key(sent_emails, lambda row: normalize_text(row.email))
    hours_to_reply = {}
    for reply in (
        row for row in valid_activities if row.activity_type == "email_replied"
    ):
        candidates = [
            row
            for row in by_recipient[normalize_text(reply.email)]
            if timedelta(0)
            <= reply.occurred_at - row.occurred_at
            <= timedelta(hours=168)
        ]
        if candidates:
            email = max(candidates, key=age)
            hours = (reply.occurred_at - email.occurred_at) / timedelta(hours=1)
            hours_to_reply[email.activity_id] = min(
                hours, hours_to_reply.get(email.activity_id, hours)
            )
    by_campaign = group_by_key(
        sent_emails,
        lambda row: (
            "UNKNOWN" if row.campaign_type is None else row.campaign_type,
            truncate_to_month(row.occurred_at),
        ),
    )
    for key, emails in by_campaign.items():
        hours = [
            hours_to_reply[row.activity_id]
            for row in emails
            if row.activity_id in hours_to_reply
        ]
        yield *key, len(emails), len(hours), len(hours) / len(emails), mean(hours)
