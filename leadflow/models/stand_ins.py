"""Deterministic stub models for dry runs and tests: no network, no cost, and verifiable replies.

Like a hosted model, a stub receives only the conversation. It parses the lead from the prompt,
calls tools, and builds its reply from their results, so a dry run exercises the pipeline end to end.
"""

from __future__ import annotations

import hashlib
import json
import re
import time

from leadflow.agents.prompts import EVALUATION_LABEL, FORM_LABEL, RESEARCH_LABEL
from leadflow.functions.hotels import NO_REVIEWS
from leadflow.functions.leads import DISQUALIFY, ENGAGE, NURTURE
from leadflow.models.base import (
    Choice,
    Client,
    Completion,
    LeadModels,
    Model,
    ModelError,
    Request,
    ToolCall,
)

_HOTEL_ID = re.compile(r"Hotel ID: \|([^|]*)")
_HOST_PATTERN = re.compile(r"(?:https?://)?+(?:www\.)?+[^/?#:]")
_DECODER = json.JSONDecoder()


def stand_in(client: Client, **settings) -> Model:
    """Wrap a stub client function as a model, passing ``settings`` to :class:`Model`."""
    return Model(
        client.__name__, f"stand-in-{client.__name__}", lambda: client, **settings
    )


def _prompt(request: Request) -> str:
    return request.turns[1]["content"]


def _string_fields(value: object) -> dict[str, str]:
    return (
        {key: text for key, text in value.items() if isinstance(text, str)}
        if isinstance(value, dict)
        else {}
    )


def _parse_lead_form(request: Request) -> dict[str, str]:
    return _string_fields(
        _DECODER.raw_decode(_prompt(request).partition(f"\n{FORM_LABEL}")[2])[0]
    )


def _join_values(*values: object, by: str = "|") -> str:
    return by.join("null" if value is None else str(value) for value in values)


def _results(request: Request) -> dict:
    """Merge all tool results so far into one dict; later results overwrite duplicate keys."""
    results = {}
    for turn in request.turns:
        if turn["role"] == "tool":
            results.update(json.loads(turn["content"]))
    return results


def _request_tools(request: Request, arguments: dict[str, str]) -> list[Choice]:
    """Request every available tool, defaulting missing arguments to an empty string."""
    _, at_sign, email_domain = arguments.get("email", "").rpartition("@")
    website = arguments.get("company_website", "")
    arguments = {
        **arguments,
        "url": (
            website
            if _HOST_PATTERN.match(website.strip(" ").lower()) or not at_sign
            else email_domain
        ),
    }
    tool_calls = [
        ToolCall(
            f"call_{len(request.turns)}_{index}",
            tool["name"],
            json.dumps(
                {
                    name: arguments.get(name, "")
                    for name in tool["parameters"]["required"]
                }
            ),
        )
        for index, tool in enumerate(request.tools)
    ]
    return [Choice(None, "tool_calls", tool_calls)]


def _get_result_field(results: dict, key: str, field: str) -> object:
    return (results[key] or {}).get(field)


def _extract_campaign_facts(results: dict) -> tuple:
    """Return the activity count, industry, home page ID and latest post ID."""
    return (
        _get_result_field(results, "history", "activity_count"),
        _get_result_field(results, "company", "industry"),
        _get_result_field(results, "page", "page_id"),
        results["posts"][0]["post_id"] if results["posts"] else None,
    )


def _build_email(
    form: dict[str, str], body: str, number: int | None = None
) -> dict[str, str]:
    subject = f"Hello {_join_values(form.get('name'))}"
    return {
        "to": _join_values(form.get("email")),
        "subject": f"{subject} {number}" if number else subject,
        "body": body,
    }


def research(request: Request) -> list[Choice] | str:
    """Report the lead's name, activity count, job title (if there is a person result) and industry."""
    form = _parse_lead_form(request)
    results = _results(request)
    if not results:
        return _request_tools(request, form)
    job_title = (
        [_get_result_field(results, "person", "job_title")]
        if "person" in results
        else []
    )
    activity_count = _get_result_field(results, "history", "activity_count")
    industry = _get_result_field(results, "company", "industry")
    return "research:" + _join_values(
        form.get("name"), activity_count, *job_title, industry
    )


def _get_round_and_description_length(request: Request) -> tuple[int, int]:
    """Return the call round (1 or 2) and the length of the lead's project description."""
    return 1 + (len(request.turns) > 2), len(
        _parse_lead_form(request).get("project_description", "")
    )


def metered_research(request: Request) -> Completion:
    """Like :func:`research`, but report token usage and rate-limit 1 in 20 calls based on description length."""
    call_round, length = _get_round_and_description_length(request)
    if length % 20 == call_round:
        raise ModelError("rate_limited", 429)
    response = research(request)
    preamble = f"checking {_join_values(_parse_lead_form(request).get('name'))}"
    choice = (
        Choice(response)
        if isinstance(response, str)
        else response[0]._replace(content=preamble)
    )
    return Completion([choice], length * call_round, len(choice.content))


def faulty_research(request: Request) -> list[Choice] | str:
    """Report the activity count or, based on description length, fail in either round or call an unknown tool."""
    call_round, length = _get_round_and_description_length(request)
    if length % 10 == call_round:
        raise (
            ModelError("rate_limited", 429)
            if call_round == 1
            else ModelError("server_error", 500)
        )
    if length % 10 == 3:
        return [Choice(None, "tool_calls", [ToolCall("call_0", "get_news", "{}")])]
    form = _parse_lead_form(request)
    results = _results(request)
    if not results:
        return _request_tools(request, form)
    return "research:" + _join_values(
        form.get("name"), _get_result_field(results, "history", "activity_count")
    )


def scoring(request: Request) -> str:
    """Score a lead by the combined length of its description and research text."""
    form = _parse_lead_form(request)
    score = (
        len(form.get("project_description", ""))
        + len(_extract_research_text(request) or "")
    ) % 101
    return json.dumps(
        {
            "score": str(score),
            "next_step": (
                ENGAGE if score >= 60 else NURTURE if score >= 20 else DISQUALIFY
            ),
            "talking_points": [
                _join_values(form.get(field))
                for field in ("name", "job_title", "company_name")
            ],
        }
    )


def careful_scoring(request: Request) -> str:
    """Like :func:`scoring`, but return plain text instead of JSON when the research is empty, as real models do."""
    return (
        "There is too little here to score this lead."
        if _extract_research_text(request) == ""
        else scoring(request)
    )


def _extract_research_text(request: Request) -> str | None:
    return json.loads(_prompt(request).partition(f"\n{RESEARCH_LABEL}")[2])


def outreach(request: Request) -> list[Choice] | str:
    """Generate one email listing the results of the four tools."""
    form = _parse_lead_form(request)
    results = _results(request)
    return (
        json.dumps(_build_email(form, _join_values(*_extract_campaign_facts(results))))
        if results
        else _request_tools(request, form)
    )


def nurture(request: Request) -> list[Choice] | str:
    """Generate three emails, covering the account, the website and the latest post."""
    form = _parse_lead_form(request)
    results = _results(request)
    if not results:
        return _request_tools(request, form)
    activity_count, industry, page_id, post_id = _extract_campaign_facts(results)
    bodies = (
        f"account {_join_values(activity_count, industry)}",
        f"site {_join_values(page_id)}",
        f"post {_join_values(post_id)}",
    )
    return json.dumps(
        {
            "emails": [
                _build_email(form, body, number)
                for number, body in enumerate(bodies, 1)
            ]
        }
    )


def repeated_outreach(request: Request) -> list[Choice] | str:
    """Generate three copies of the :func:`outreach` email."""
    reply = outreach(request)
    return (
        json.dumps({"emails": [json.loads(reply)] * 3})
        if isinstance(reply, str)
        else reply
    )


def _build_scored_emails(request: Request, count: int) -> list[dict[str, str]] | None:
    """Build numbered emails containing the score, plus the page and post IDs if those tools are available."""
    results = _results(request)
    if not results:
        return None
    score = json.loads(_prompt(request).rpartition(f"\n{EVALUATION_LABEL}")[2]).get(
        "score"
    )
    body = _join_values(
        score, *(_extract_campaign_facts(results)[2:] if "page" in results else ())
    )
    form = _parse_lead_form(request)
    return [_build_email(form, body, number) for number in range(1, count + 1)]


def scored_outreach(request: Request) -> list[Choice] | str:
    emails = _build_scored_emails(request, 1)
    return (
        json.dumps(emails[0])
        if emails
        else _request_tools(request, _parse_lead_form(request))
    )


def scored_nurture(request: Request) -> list[Choice] | str:
    emails = _build_scored_emails(request, 3)
    return (
        json.dumps({"emails": emails})
        if emails
        else _request_tools(request, _parse_lead_form(request))
    )


LEAD_CHAIN = LeadModels(
    stand_in(research),
    stand_in(scoring),
    stand_in(scored_outreach),
    stand_in(scored_nurture),
)


def _extract_hotel_id(request: Request) -> str:
    match = _HOTEL_ID.search(_prompt(request))
    return match[1].strip(" ") if match else ""


def hotel_report(request: Request) -> list[Choice] | str:
    """Report the viewed hotel's review count, latest review and amenities."""
    hotel_id = _extract_hotel_id(request)
    results = _results(request)
    if not results:
        return _request_tools(request, {"hotel_id": hotel_id})
    reviews = results["reviews"]
    amenities = results["amenities"]
    return json.dumps(
        {
            "hotel_id": hotel_id or None,
            "review_count": reviews["review_count"],
            "newest_review": next(iter(reviews["recent_reviews"]), NO_REVIEWS),
            "amenities": None if amenities is None else ",".join(amenities),
        }
    )


def amenity_count(request: Request) -> list[Choice] | str:
    """Report the viewed hotel's ID and amenity count."""
    hotel_id = _extract_hotel_id(request)
    results = _results(request)
    if not results:
        return _request_tools(request, {"hotel_id": hotel_id})
    return _join_values(
        hotel_id or None,
        None if results["amenities"] is None else len(results["amenities"]),
        by=":",
    )


def draft(request: Request) -> str:
    return f"draft {_prompt(request)}"


def prompt_length(request: Request) -> str:
    return str(len(_prompt(request)))


def three_choices(request: Request) -> list[Choice]:
    """Return three choices: the system prompt with a prefix of the user prompt, null content, and the prompt length."""
    prompt = _prompt(request)
    return [
        Choice(f"{request.turns[0]['content']}:{prompt[:40]}"),
        Choice(None),
        Choice(str(len(prompt))),
    ]


def describe(request: Request) -> str:
    """Return the text after the prompt's first word, followed by the prompt length."""
    prompt = _prompt(request)
    return f"{prompt.partition(' ')[2]}:{len(prompt)}"


def fingerprint(request: Request) -> str:
    """Return the SHA-256 hex digest of the prompt."""
    return hashlib.sha256(_prompt(request).encode()).hexdigest()


def _parse_numbered_message(request: Request) -> tuple[int, str, str]:
    """Return the number at the end of the prompt's first line, the message that follows, and the lead's name."""
    header, _, message = _prompt(request).partition("\n")
    form = _string_fields(_DECODER.raw_decode(message.lstrip())[0]["lead_data"])
    return int(header.rpartition(" ")[2]), message, _join_values(form.get("name"))


def unreliable(request: Request) -> str:
    """Fail for 1 in 100 messages and stall for 1 in 500, based on the message number."""
    message_number, _, name = _parse_numbered_message(request)
    if message_number % 500 < 5:
        raise ConnectionError("the model is overloaded")
    time.sleep(2 if message_number % 500 == 5 else 0.001)
    return f"seen:{name}"


def recovering(request: Request) -> str:
    """Fail up to five attempts, based on the message length, and then succeed."""
    attempt, message, name = _parse_numbered_message(request)
    if attempt <= len(message) % 6:
        raise ConnectionError("the model is overloaded")
    return f"seen:{name}:{attempt}"


def meeting_search(request: Request) -> list[Choice] | str:
    """Paginate through a lead's activities until a meeting or demo is found or no pages remain."""
    page = _results(request).get("page", {"activities": [], "next_page": "1"})
    meeting_ids = [
        activity["activity_id"]
        for activity in page["activities"]
        if activity["activity_type"] in ("meeting", "demo")
    ]
    if meeting_ids or not page["next_page"]:
        return json.dumps(
            {
                "outcome": "found" if meeting_ids else "never_met",
                "activity_id": meeting_ids[0] if meeting_ids else None,
            }
        )
    return _request_tools(
        request, {**_parse_lead_form(request), "page": page["next_page"]}
    )
