"""Expected outputs of the jobs that read the model call log."""

from collections import Counter
from datetime import UTC, datetime, time, timedelta

from tests.brute_force.terms import (
    MALFORMED,
    REPORT_KEY,
    ROUTES,
    Json,
    at,
    clean,
    field,
    normalize_text,
    normalize_distinct,
    group_by_key,
    host,
    of,
    read_json,
    output_columns,
    join_values,
    get_typed_value,
    valid_score_or_none,
    verdict,
    is_valid_email,
)

TOPIC_BY_AGENT = {
    "research": "incoming_leads",
    "outreach": "scored_leads",
    "nurture": "scored_leads",
    "hotel": "hotel_requests",
}
MILLISECOND = timedelta(milliseconds=1)


def messages_by_call(data):
    messages_by_key = {
        (agent, m.message_id): m
        for agent, topic in TOPIC_BY_AGENT.items()
        for m in data.messages(topic)
    }
    return lambda call: messages_by_key.get((call.agent, call.message_id))


def get_call_emails(call):
    if call.answer is MALFORMED or call.agent not in ROUTES:
        return None
    return (
        [call.answer]
        if call.agent == "outreach"
        else get_typed_value(list, call.answer, "emails")
    )


def get_call_end_time(call):
    return call.started_at + (call.latency_ms or 0) * MILLISECOND


@output_columns(
    "call_id bigint, reply string, choice_count int, truncated boolean, ignored_tool_calls int"
)
def join_reply_choices(data):
    for call in data.calls:
        if call.ok:
            truncated = any(
                choice.get("finish_reason") == "length" for choice in call.choices
            )
            yield call.call_id, call.reply, len(call.choices), truncated, (
                len(call.requests) if call.call_round == 2 else 0
            )


@output_columns(
    "call_id bigint, agent string, outcome string, top_keys string, document string"
)
def repair_model_replies(data):
    for call in data.answers("scoring", "outreach", "nurture", "hotel"):
        parsed_reply, outcome = call.answer, "clean"
        if parsed_reply is MALFORMED:
            parsed_reply = read_json("".join(call.reply.partition("{")[1:]))
            outcome = "repaired"
        if isinstance(parsed_reply, dict):
            yield call.call_id, call.agent, outcome, ",".join(
                sorted(parsed_reply)
            ), Json(parsed_reply)
        else:
            outcome = (
                "lost"
                if call.answer is MALFORMED
                else "not_object" if call.reply.strip(" \t\r\n") else "empty"
            )
            yield call.call_id, call.agent, outcome, None, None


@output_columns(
    "message_id bigint, call_id bigint, email string, status string, score int, next_step string, payload string"
)
def evaluations_from_replies(data):
    latest_call_by_message_id = {
        call.message_id: call for call in data.newest_answers("scoring")
    }
    for m in data.leads("researched_leads"):
        call = latest_call_by_message_id.get(m.message_id)
        if call and call.answer is MALFORMED:
            yield m.message_id, call.call_id, m.person, "error", None, None, m.raw_data
        elif call:
            payload = Json({"lead_data": m.form, "lead_evaluation": call.answer})
            yield m.message_id, call.call_id, m.person, "ok", valid_score_or_none(
                at(call.answer, "score")
            ), field(call.answer, "next_step"), payload


@output_columns(
    """call_id bigint, email_no int, message_id bigint, campaign_type string, status string,
    recipient string, subject string, body string"""
)
def campaigns_from_replies(data):
    for call in data.newest_answers(*ROUTES):
        status = (
            "error"
            if call.answer is MALFORMED
            else "ok" if get_call_emails(call) else "no_emails"
        )
        for email_no, email in list(enumerate(get_call_emails(call) or [], 1)) or [
            (0, None)
        ]:
            yield call.call_id, email_no, call.message_id, ROUTES[
                call.agent
            ], status, *[field(email, key) for key in ("to", "subject", "body")]


@output_columns(
    "call_id bigint, turn_no int, speaker string, tool_call_id string, content string"
)
def tool_conversation_assembly(data):
    get_message = messages_by_call(data)
    for call in data.calls:
        if call.ok and call.call_round == 1 and call.agent in TOPIC_BY_AGENT:
            prompt = ("user", None, clean(of(get_message(call), "raw_data")))
            turns = [("developer", None, call.agent), prompt]
            for choice in call.choices:
                turns.append(("assistant", None, choice.get("content")))
                turns += [
                    (
                        "tool",
                        field(request, "id"),
                        f"result:{join_values(field(request, 'name'))}",
                    )
                    for request in choice.get("tool_calls") or []
                ]
            turns += [prompt] * (call.agent != "hotel")
            yield from (
                (call.call_id, turn_no, *turn) for turn_no, turn in enumerate(turns, 1)
            )


@output_columns(
    """message_id bigint, enhancement_no int, guest_id string, hotel_id string, room_match_score int,
    amenities_match_score int, recommended_room_type string, gap_count int, enhancement string, details string"""
)
def flatten_hotel_reports(data):
    for call in data.newest_answers("hotel"):
        if not isinstance(call.answer, dict):
            continue
        report = at(call.answer, REPORT_KEY)
        gaps = get_typed_value(
            list, report, "guest_experience_insights", "potential_gaps"
        )
        report_fields = (
            field(call.answer, "guest_id"),
            field(call.answer, "hotel_id"),
            valid_score_or_none(
                at(report, "guest_preference_alignment", "room_match_score")
            ),
            valid_score_or_none(
                at(report, "guest_preference_alignment", "amenities_match_score")
            ),
            field(report, "room_and_view_recommendation", "recommended_room_type"),
            None if gaps is None else len(gaps),
        )
        for enhancement_no, enhancement in list(
            enumerate(
                get_typed_value(list, report, "personalized_stay_enhancements") or [], 1
            )
        ) or [(0, None)]:
            yield call.message_id, enhancement_no, *report_fields, field(
                enhancement, "enhancement"
            ), field(enhancement, "details")


@output_columns(
    "call_id bigint, request_no int, tool_call_id string, status string, result bigint, call_failed boolean"
)
def resolve_tool_calls(data):
    tools = {
        "get_crm": ("email", lambda email: len(data.history[normalize_text(email)])),
        "get_posts": (
            "email",
            lambda email: of(
                next(iter(data.posts[normalize_text(email)]), None), "post_id"
            ),
        ),
        "get_profile": (
            "company_website",
            lambda url: of(data.companies.get(host(url)), "profile_id"),
        ),
        "get_website": ("url", lambda url: of(data.pages.get(host(url)), "page_id")),
        "get_reviews": ("hotel_id", lambda hotel_id: len(data.reviews[hotel_id])),
        "get_amenities": (
            "hotel_id",
            lambda hotel_id: (
                len(data.amenities[hotel_id]) if hotel_id in data.amenities else None
            ),
        ),
    }

    def execute_tool_call(request):
        if request.get("name") not in tools:
            return "unknown_tool", None
        required_param, handler = tools[request["name"]]
        argument = field(read_json(request["arguments"]), required_param)
        return (
            ("bad_arguments", None) if argument is None else ("ok", handler(argument))
        )

    for call in data.calls:
        if call.ok and call.call_round == 1:
            call_failed = any(
                execute_tool_call(request)[0] != "ok" for request in call.requests
            )
            yield from (
                (
                    call.call_id,
                    request_no,
                    request.get("id"),
                    *execute_tool_call(request),
                    call_failed,
                )
                for request_no, request in enumerate(call.requests, 1)
            )


@output_columns("call_id bigint, agent string, valid boolean, violations string")
def validate_campaign_replies(data):
    def find_violations(call):
        emails = get_call_emails(call)
        if emails is None:
            yield "broken" if call.answer is MALFORMED else "no_emails"
        elif call.agent == "nurture" and len(emails) != 3:
            yield "email_count"
        for email in emails or []:
            if not isinstance(email, dict):
                yield "email_type"
                continue
            yield from (
                f"missing:{key}"
                for key in ("to", "subject", "body")
                if field(email, key) is None
            )
            if field(email, "to") is not None and not is_valid_email(email["to"]):
                yield "format:to"

    for call in data.answers(*ROUTES):
        yield call.call_id, call.agent, *verdict(list(find_violations(call)))


@output_columns("call_id bigint, valid boolean, violations string")
def validate_hotel_reports(data):
    def is_string(value):
        return isinstance(value, str)

    def is_score(value):
        return is_string(value) and valid_score_or_none(value) is not None

    def list_of(predicate):
        return lambda value: isinstance(value, list) and all(map(predicate, value))

    schema = {
        **dict.fromkeys(("guest_id", "hotel_id", "hotel_name", "location"), is_string),
        REPORT_KEY: {
            "guest_preference_alignment": dict.fromkeys(
                ("room_match_score", "amenities_match_score"), is_score
            ),
            "room_and_view_recommendation": {},
            "amenities_and_services_match": dict.fromkeys(
                ("matching_amenities", "unavailable_amenities"), list_of(is_string)
            ),
            "guest_experience_insights": {},
            "personalized_stay_enhancements": list_of(
                lambda enhancement: all(
                    is_string(at(enhancement, key))
                    for key in ("enhancement", "details", "justification")
                )
            ),
        },
    }

    def find_violations(value, schema):
        for key, rule in schema.items():
            if isinstance(rule, dict) and isinstance(value.get(key), dict):
                yield from find_violations(value[key], rule)
            elif isinstance(rule, dict) or not rule(value.get(key)):
                yield key

    for call in data.answers("hotel"):
        yield call.call_id, *verdict(
            list(find_violations(call.answer, schema))
            if isinstance(call.answer, dict)
            else ["not_object"]
        )


@output_columns(
    "agent string, tool string, verdict string, requests bigint, calls bigint"
)
def validate_tool_calls(data):
    lead_params = {"email", "company_website", "company_name", "job_title", "name"}
    tools = {
        "get_crm": (lead_params, ("research", *ROUTES)),
        "get_profile": (lead_params, ("research", *ROUTES)),
        "get_website": ({"url"}, ROUTES),
        "get_posts": ({"email", "job_title", "name"}, ROUTES),
        "get_reviews": ({"hotel_id"}, ("hotel",)),
        "get_amenities": ({"hotel_id"}, ("hotel",)),
    }

    def validate_request(agent, request):
        if request.get("name") not in tools:
            return "unknown_tool"
        (required_params, allowed_agents), arguments = tools[
            request["name"]
        ], read_json(request["arguments"])
        if agent not in allowed_agents:
            return "not_declared"
        if not isinstance(arguments, dict):
            return "not_object"
        if set(arguments) != required_params:
            return (
                "missing_argument"
                if required_params - set(arguments)
                else "extra_argument"
            )
        return (
            "ok"
            if all(isinstance(value, str) for value in arguments.values())
            else "wrong_type"
        )

    validation_results = [
        (
            (
                call.agent,
                request.get("name") or "",
                validate_request(call.agent, request),
            ),
            call.call_id,
        )
        for call in data.calls
        if call.ok
        for request in call.requests
    ]
    for key, group in group_by_key(validation_results, lambda entry: entry[0]).items():
        yield *key, len(group), len(set(group))


@output_columns(
    "call_id bigint, used_as string, used_email string, lead_email string, times bigint"
)
def wrong_person_audit(data):
    get_message = messages_by_call(data)
    for call in data.calls:
        lead = get_message(call)
        if call.ok and call.agent != "hotel" and lead and lead.is_lead:
            email_usages = [
                (
                    "tool",
                    normalize_text(field(read_json(request.get("arguments")), "email")),
                )
                for request in call.requests
            ]
            email_usages += [
                ("recipient", normalize_text(field(email, "to")))
                for email in get_call_emails(call) or []
                if call.is_answer
            ]
            for (used_as, address), count in Counter(email_usages).items():
                if address not in (None, lead.person):
                    yield call.call_id, used_as, address, lead.person, count


@output_columns(
    "call_id bigint, claim string, amenity string, hotel_id string, correct boolean"
)
def hotel_report_fact_check(data):
    get_message = messages_by_call(data)
    for call in data.answers("hotel"):
        hotel_id = of(get_message(call), "hotel_id")
        for claim, key in (
            ("available", "matching_amenities"),
            ("unavailable", "unavailable_amenities"),
        ):
            reported_amenities = (
                get_typed_value(
                    list, call.answer, REPORT_KEY, "amenities_and_services_match", key
                )
                or []
            )
            for amenity in (
                normalize_distinct(map(field, reported_amenities))
                if hotel_id in data.amenities
                else ()
            ):
                yield call.call_id, claim, amenity, hotel_id, (
                    amenity in data.amenities[hotel_id]
                ) == (claim == "available")


@output_columns(
    """started_on date, agent string, model_name string, calls bigint, failed_calls bigint, slow_calls bigint,
    capped_calls bigint, prompt_tokens bigint, completion_tokens bigint, messages bigint"""
)
def model_usage_daily(data):
    def get_group_key(call):
        return (
            call.started_at.date(),
            call.agent,
            "UNKNOWN" if call.model_name is None else call.model_name,
        )

    for key, calls in group_by_key(data.calls, get_group_key).items():
        yield (
            *key,
            len(calls),
            sum(not call.ok for call in calls),
            sum(
                (call.latency_ms or 0) > (30_000 if call.agent == "scoring" else 90_000)
                for call in calls
            ),
            sum((call.completion_tokens or 0) >= 2048 for call in calls),
            sum(call.prompt_tokens or 0 for call in calls),
            sum(call.completion_tokens or 0 for call in calls),
            len({call.message_id for call in calls}),
        )


@output_columns(
    """agent string, message_id bigint, calls bigint, failed_calls bigint, answers bigint, outcome string,
    first_started_at timestamp, elapsed_ms bigint, tokens bigint"""
)
def agent_run_traces(data):
    for key, calls in group_by_key(
        data.calls, lambda call: (call.agent, call.message_id)
    ).items():
        answer_end_times = [get_call_end_time(call) for call in calls if call.is_answer]
        failed_count = sum(not call.ok for call in calls)
        outcome = (
            "repeated"
            if len(answer_end_times) > 1
            else (
                "complete"
                if answer_end_times
                else "abandoned" if failed_count < len(calls) else "failed"
            )
        )
        first_started_at = min(call.started_at for call in calls)
        total_tokens = sum(
            (call.prompt_tokens or 0) + (call.completion_tokens or 0) for call in calls
        )
        yield *key, len(calls), failed_count, len(
            answer_end_times
        ), outcome, first_started_at, (
            (min(answer_end_times) - first_started_at) // MILLISECOND
            if answer_end_times
            else None
        ), total_tokens


@output_columns("agent string, call_day date, peak_calls bigint, peak_at timestamp")
def model_peak_concurrency(data):
    for agent, calls in group_by_key(
        [call for call in data.calls if (call.latency_ms or 0) > 0],
        lambda call: call.agent,
    ).items():
        intervals = [(call.started_at, get_call_end_time(call)) for call in calls]
        sample_times = {start for start, _ in intervals} | {
            datetime.combine(start.date() + timedelta(days=day_offset + 1), time(), UTC)
            for start, end in intervals
            for day_offset in range((end.date() - start.date()).days)
        }
        samples = [
            (-sum(start <= sample_time < end for start, end in intervals), sample_time)
            for sample_time in sample_times
        ]
        for day, daily_samples in group_by_key(
            samples, lambda sample: sample[1].date()
        ).items():
            if min(daily_samples)[0]:
                yield agent, day, -min(daily_samples)[0], min(daily_samples)[1]
