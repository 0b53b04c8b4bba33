"""Expected results of the stateful streaming jobs after all messages have been processed."""

from datetime import timedelta

from tests.brute_force.terms import (
    ROUTES,
    age,
    normalize_text,
    group_by_key,
    label,
    mean,
    sort_latest_first,
    of,
    output_columns,
)


@output_columns("route string, placement string, message_id bigint, raw_data string")
def first_message_preview(data):
    messages = data.messages("scored_leads")
    for route in ROUTES.values():
        for placement, candidates in (
            ("limit_first", messages[:1]),
            ("filter_first", messages),
        ):
            yield from [
                (route, placement, msg.message_id, msg.raw_data)
                for msg in candidates
                if msg.step == route
            ][:1]


@output_columns(
    "hour_start timestamp, route string, messages bigint, scored bigint, mean_score double"
)
def stream_route_counts(data):
    routes = {
        "Actively Engage": "outreach",
        "Nurture": "nurture",
        "Disqualify": "disqualified",
    }

    def get_group_key(msg):
        return msg.produced_at.replace(minute=0, second=0, microsecond=0), routes.get(
            msg.step, "unrouted"
        )

    for group_key, messages in group_by_key(
        data.messages("scored_leads"), get_group_key
    ).items():
        yield *group_key, len(messages), sum(
            msg.score is not None for msg in messages
        ), mean(msg.score for msg in messages)


@output_columns(
    """email string, message_id bigint, produced_at timestamp, score int, next_step string, previous_score int,
    previous_step string, evaluations bigint"""
)
def stream_latest_evaluation(data):
    scored_leads = sort_latest_first(
        lead for lead in data.leads("scored_leads") if lead.score is not None
    )
    for email, (lead, *older_leads) in group_by_key(
        scored_leads, lambda lead: lead.person
    ).items():
        prev = next(iter(older_leads), None)
        yield email, lead.message_id, lead.produced_at, lead.score, lead.step, of(
            prev, "score"
        ), of(prev, "step"), 1 + len(older_leads)


@output_columns("message_id bigint, email string, decision string, blocked_by bigint")
def stream_campaign_cooldown(data):
    last_sent_by_email = {}
    for lead in data.leads("scored_leads"):
        if lead.person and lead.step in ROUTES.values():
            last_sent = last_sent_by_email.get(lead.person)
            if last_sent and lead.produced_at - last_sent.produced_at < timedelta(
                hours=168
            ):
                yield lead.message_id, lead.person, "suppress", last_sent.message_id
            else:
                last_sent_by_email[lead.person] = lead
                yield lead.message_id, lead.person, "send", None


@output_columns("message_id bigint, call_id bigint, answered boolean, wait_ms bigint")
def stream_request_reply_join(data):
    answers = group_by_key(data.answers("hotel"), lambda call: call.message_id)
    for request in data.table("hotel_requests"):
        yield from [
            (
                request.message_id,
                call.call_id,
                True,
                (call.started_at - request.produced_at) // timedelta(milliseconds=1)
                + (call.latency_ms or 0),
            )
            for call in answers[request.message_id]
            if timedelta(0)
            <= call.started_at - request.produced_at
            <= timedelta(minutes=10)
        ] or [(request.message_id, None, False, None)]


@output_columns(
    """guest_email string, session_start timestamp, session_end timestamp, requests bigint,
    hotels_viewed bigint, last_hotel_id string"""
)
def stream_guest_sessions(data):
    sorted_requests = sorted(data.messages("hotel_requests"), key=age)
    for email, requests in group_by_key(
        sorted_requests,
        lambda msg: normalize_text(label(msg.context, "Customer Email")),
    ).items():
        sessions = []
        for msg in requests:
            if not sessions or msg.produced_at - sessions[-1][
                -1
            ].produced_at > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(msg)
        for session in sessions:
            hotel_ids = {msg.hotel_id for msg in session} - {None}
            yield email, session[0].produced_at, session[-1].produced_at, len(
                session
            ), len(hotel_ids), session[-1].hotel_id


@output_columns(
    "agent string, window_start timestamp, calls bigint, failed_calls bigint, rate_limited bigint"
)
def stream_model_failure_alerts(data):
    window_entries = []
    for call in data.calls:
        latest_start = call.started_at.replace(
            minute=call.started_at.minute // 5 * 5, second=0, microsecond=0
        )
        window_entries += [
            ((call.agent, latest_start - timedelta(minutes=offset)), call.http_status)
            for offset in (0, 5, 10)
        ]
    for key, group in group_by_key(window_entries, lambda entry: entry[0]).items():
        statuses = [status for _, status in group]
        failure_count = len(statuses) - statuses.count(200)
        if len(statuses) >= 5 and 4 * failure_count >= len(statuses):
            yield *key, len(statuses), failure_count, statuses.count(429)


def expected_window_rows(records, window_minutes, slide_minutes):
    """Aggregate (id, time, label, value) records by window, emitting those behind the 12-hour watermark as late rows."""
    window_entries, max_event_time = [], None
    for record_id, event_time, record_label, value in sorted(records):
        max_event_time = max(max_event_time or event_time, event_time)
        if max_event_time - event_time > timedelta(hours=12):
            yield "late", record_label, event_time, record_id, 1, mean([value])
            continue
        latest_start = event_time.replace(
            minute=event_time.minute // slide_minutes * slide_minutes,
            second=0,
            microsecond=0,
        )
        window_entries += [
            ((record_label, latest_start - timedelta(minutes=offset)), record_id, value)
            for offset in range(0, window_minutes, slide_minutes)
        ]
    for key, group in group_by_key(window_entries, lambda entry: entry[0]).items():
        yield "window", *key, group[0][1], len(group), mean(entry[2] for entry in group)


@output_columns(
    """monitor string, kind string, label string, event_time timestamp, first_id bigint, records bigint,
    measure double"""
)
def stream_bounded_lateness(data):
    routes = {
        "Actively Engage": "outreach",
        "Nurture": "nurture",
        "Disqualify": "disqualified",
    }
    messages = data.messages("scored_leads")
    leads = [
        (msg.message_id, msg.produced_at, routes.get(msg.step, "unrouted"), msg.score)
        for msg in messages
    ]
    calls = [
        (call.call_id, call.started_at, call.agent, not call.ok) for call in data.calls
    ]
    yield from (("routes", *row) for row in expected_window_rows(leads, 60, 60))
    for row in expected_window_rows(calls, 15, 5):
        if row[0] == "late" or (row[4] >= 5 and row[5] >= 0.25):
            yield "failures", *row
