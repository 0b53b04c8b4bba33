"""Reference implementations of the lookup, history and entity matching queries for leads, people and companies."""

import re
from datetime import timedelta

from tests.brute_force.terms import (
    ROUTES,
    AnyText,
    Json,
    age,
    normalize_text,
    normalize_distinct,
    group_by_key,
    host,
    get_current_activities,
    get_latest_by_key,
    sort_latest_first,
    of,
    output_columns,
    trim_to_none,
    won_amount,
)


@output_columns(
    """message_id bigint, activity_count bigint, last_activity_id bigint, last_activity_type string,
    last_occurred_at timestamp, won_amount decimal(22,2), unsubscribed boolean"""
)
def crm_history_lookup(data):
    for lead in data.leads():
        history = data.history[lead.person]
        latest_values = [
            of(next(iter(history), None), name)
            for name in ("activity_id", "activity_type", "occurred_at")
        ]
        yield lead.message_id, len(history), *latest_values, won_amount(history), any(
            row.activity_type == "unsubscribe" for row in history
        )


@output_columns(
    """message_id bigint, lead_host string, person_profile_id bigint, job_title string, city string,
    company_profile_id bigint, industry string, employee_count int, country string, last_round string,
    open_positions int, technologies string, document string"""
)
def firmographic_lookup(data):
    for lead in data.leads():
        person, company = data.people.get(lead.person), data.companies.get(lead.host)
        document = {
            name: row and {**vars(row), "fetched_at": AnyText()}
            for name, row in (("person", person), ("company", company))
        }
        yield (
            lead.message_id,
            lead.host,
            of(person, "profile_id"),
            of(person, "job_title"),
            of(person, "work_location", "city"),
            of(company, "profile_id"),
            of(company, "industry"),
            of(company, "employee_count"),
            of(company, "headquarters", "country"),
            of(company, "funding_info", "last_round"),
            of(company, "hiring_trends", "open_positions"),
            company and ",".join(normalize_distinct(company.technologies_used)),
            Json(document),
        )


@output_columns(
    "message_id bigint, lead_host string, page_id bigint, fetched_at timestamp, page_text string"
)
def website_lookup(data):
    for lead in data.leads():
        yield lead.message_id, lead.host, *[
            of(data.pages.get(lead.host), name)
            for name in ("page_id", "fetched_at", "page_text")
        ]


@output_columns("message_id bigint, post_count bigint, post_ids string, digest string")
def recent_posts_lookup(data):
    for lead in data.leads("scored_leads"):
        if lead.step in ROUTES.values():
            posts = [
                post for post in data.posts[lead.person] if trim_to_none(post.post_text)
            ]
            post_ids = ",".join(str(post.post_id) for post in posts[:3])
            digest = "\n".join(post.post_text for post in posts[:3])
            yield lead.message_id, len(posts), post_ids or None, digest or None


@output_columns(
    "lead_host string, leads bigint, last_lead_at timestamp, profile_state string, page_state string"
)
def enrichment_refresh_worklist(data):
    for lead_host, leads in group_by_key(data.leads(), lambda lead: lead.host).items():
        last_lead_at = max(lead.produced_at for lead in leads)
        states = [
            (
                "missing"
                if row is None
                else (
                    "stale"
                    if last_lead_at - row.fetched_at > timedelta(days=180)
                    else "fresh"
                )
            )
            for row in (data.companies.get(lead_host), data.pages.get(lead_host))
        ]
        if states != ["fresh", "fresh"]:
            yield lead_host, len(leads), last_lead_at, *states


@output_columns(
    "message_id bigint, profile_id bigint, employee_count int, known_activities bigint"
)
def point_in_time_enrichment(data):
    profiles = group_by_key(
        data.table("company_profiles"), lambda row: host(row.company_domain)
    )
    revisions_by_id = group_by_key(
        data.table("crm_activities"), lambda row: row.activity_id
    )
    revisions_by_email = group_by_key(
        data.table("crm_activities"), lambda row: normalize_text(row.email)
    )
    for lead in data.leads():
        profile = max(
            (row for row in profiles[lead.host] if row.fetched_at <= lead.produced_at),
            key=age,
            default=None,
        )
        activity_ids = {row.activity_id for row in revisions_by_email[lead.person]}
        known_activities = get_current_activities(
            row
            for activity_id in activity_ids
            for row in revisions_by_id[activity_id]
            if row.synced_at <= lead.produced_at
        )
        yield lead.message_id, of(profile, "profile_id"), of(
            profile, "employee_count"
        ), sum(normalize_text(row.email) == lead.person for row in known_activities)


@output_columns(
    """host string, version_no int, profile_id bigint, valid_from timestamp, valid_to timestamp, industry string,
    employee_count int, technologies string"""
)
def company_profile_history(data):
    def get_tracked_values(row):
        return (
            row.industry,
            row.employee_count,
            normalize_distinct(row.technologies_used),
        )

    for company_host, rows in group_by_key(
        data.table("company_profiles"), lambda row: host(row.company_domain)
    ).items():
        rows = sorted(
            get_latest_by_key(rows, lambda row: row.fetched_at).values(), key=age
        )
        versions = [
            row
            for prev, row in zip([None, *rows], rows)
            if prev is None or get_tracked_values(prev) != get_tracked_values(row)
        ]
        for version_no, (row, next_row) in enumerate(
            zip(versions, [*versions[1:], None]), 1
        ):
            yield company_host, version_no, row.profile_id, row.fetched_at, of(
                next_row, "fetched_at"
            ), *get_tracked_values(row)[:2], ",".join(get_tracked_values(row)[2])


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


@output_columns(
    "message_id bigint, name_key string, matched_host string, distance int, candidates bigint"
)
def fuzzy_company_match(data):
    def to_name_key(name):
        return (
            re.sub(r"(inc|ltd)$", "", re.sub(r"[^a-z0-9]", "", (name or "").lower()))
            or None
        )

    company_keys = [
        (to_name_key(row.company_name), company_host)
        for company_host, row in data.companies.items()
        if to_name_key(row.company_name)
    ]
    for lead in data.leads():
        if lead.host not in data.companies:
            lead_key = to_name_key(lead.company_name)
            candidates = sorted(
                (int(lead_key != company_key), company_host)
                for company_key, company_host in company_keys
                if lead_key
                and (
                    lead_key == company_key or is_one_edit_apart(lead_key, company_key)
                )
            )
            distance, company_host = candidates[0] if candidates else (None, None)
            yield lead.message_id, lead_key, company_host, distance, len(candidates)


@output_columns(
    """email string, name string, company_name string, job_title string, company_website string, first_source string,
    first_seen timestamp, last_seen timestamp, submissions bigint"""
)
def lead_master_upsert(data):
    for email, leads in group_by_key(
        sort_latest_first(data.leads()), lambda lead: lead.person
    ).items():
        latest_values = [
            next(
                (
                    getattr(lead, name)
                    for lead in leads
                    if trim_to_none(getattr(lead, name))
                ),
                None,
            )
            for name in ("name", "company_name", "job_title", "company_website")
        ]
        yield email, *latest_values, leads[-1].lead_source, leads[
            -1
        ].produced_at, leads[0].produced_at, len(leads)


@output_columns(
    """activity_id bigint, revision int, contact_id bigint, email string, company_domain string, activity_type string,
    campaign_type string, occurred_at timestamp, amount decimal(12,2), note string"""
)
def crm_change_merge(data):
    for row in data.activities:
        yield tuple(
            value
            for name, value in vars(row).items()
            if name not in ("is_deleted", "synced_at")
        )


def resolve_identities(data):
    """Map each activity email to all emails and contact IDs in its identity cluster."""
    by_contact = group_by_key(
        [row for row in data.activities if normalize_text(row.email)],
        lambda row: row.contact_id,
    )
    clusters = {}
    for email in {normalize_text(row.email) for row in data.activities} - {None}:
        emails, contacts, frontier = {email}, set(), {email}
        while frontier and email not in clusters:
            new_contacts = (
                {
                    row.contact_id
                    for address in frontier
                    for row in data.history[address]
                }
                - contacts
                - {None}
            )
            frontier = {
                normalize_text(row.email)
                for contact in new_contacts
                for row in by_contact[contact]
            } - emails
            emails = emails | frontier
            contacts = contacts | new_contacts
        if email not in clusters:
            clusters.update(dict.fromkeys(emails, (emails, contacts)))
    return clusters


@output_columns(
    "email string, person_email string, emails bigint, contacts bigint, activities bigint"
)
def contact_identity_clusters(data):
    for email, (emails, contacts) in resolve_identities(data).items():
        yield email, min(emails), len(emails), len(contacts), sum(
            len(data.history[address]) for address in emails
        )


@output_columns(
    "host string, outcome string, final_host string, page_id bigint, hops int"
)
def website_redirect_resolution(data):
    pages = data.table("company_pages")
    latest_pages = get_latest_by_key(
        [page for page in pages if page.http_status in (200, 301, 302)],
        lambda page: host(page.url),
    )
    for start_host in {host(page.url) for page in pages} - {None}:
        visited, current_host = set(), start_host
        while (
            current_host in latest_pages
            and latest_pages[current_host].http_status != 200
            and current_host not in visited
        ):
            visited.add(current_host)
            current_host = host(latest_pages[current_host].redirect_url)
        if current_host in visited or current_host not in latest_pages:
            yield start_host, (
                "loop" if current_host in visited else "dead_end"
            ), None, None, None
        else:
            yield start_host, "resolved", current_host, latest_pages[
                current_host
            ].page_id, len(visited)
