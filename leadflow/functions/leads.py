"""Column expressions that extract and validate lead message fields from the parsed ``doc`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.documents import has_key, is_object, get_string, parse_score
from leadflow.functions.text import first_matching_name, fold, host
from leadflow.statuses import PASSTHROUGH

# Lead form fields.
REQUIRED_FIELDS = ("name", "email", "company_name", "lead_source", "job_title")
OPTIONAL_FIELDS = ("company_website", "project_description")
LEAD_FIELDS = REQUIRED_FIELDS + OPTIONAL_FIELDS

# The next steps that scoring may recommend.
ENGAGE = "Actively Engage"
NURTURE = "Nurture"
DISQUALIFY = "Disqualify"
NEXT_STEPS = (ENGAGE, NURTURE, DISQUALIFY)

# JSON keys of a campaign email.
EMAIL_KEYS = ("to", "subject", "body")

# Placeholder for missing values in grouping columns.
UNKNOWN = "UNKNOWN"


def is_lead() -> Column:
    return is_object("doc", "lead_data")


def get_lead_field(name: str) -> Column:
    """Return a lead form field, or null if it is not a string."""
    return get_string("doc", f"lead_data.{name}")


def lead_email() -> Column:
    """Return the normalised email address, which identifies a person across all tables."""
    return fold(get_lead_field("email"))


def extract_company_host(website: Column, email: Column) -> Column:
    """Return the host that identifies a company: the website host, falling back to the email domain."""
    return F.coalesce(host(website), host(F.regexp_extract(email, r"@([^@]*+)\z", 1)))


def lead_host() -> Column:
    return extract_company_host(
        get_lead_field("company_website"), get_lead_field("email")
    )


def lead_source() -> Column:
    """Return the normalised lead source for grouping, or ``UNKNOWN`` if blank."""
    return F.coalesce(fold(get_lead_field("lead_source")), F.lit(UNKNOWN))


def has_evaluation() -> Column:
    return is_object("doc", "lead_evaluation")


def next_step() -> Column:
    return get_string("doc", "lead_evaluation.next_step")


def get_lead_score() -> Column:
    return parse_score("doc", "lead_evaluation.score")


def is_campaign_eligible() -> Column:
    return next_step().isin(ENGAGE, NURTURE)


def invalid_lead_reason(without_lead_data: str = "no_lead_data") -> Column:
    """Return the reason a message is not a valid lead, or null if it is valid."""
    return first_matching_name(
        {
            "broken_json": F.isnull("doc"),
            without_lead_data: ~has_key("doc", "lead_data"),
            "lead_not_object": ~is_lead(),
        }
    )


def research_skip_reason() -> Column:
    """Return the reason to skip research (an error code or ``passthrough``), or null if there is none."""
    return invalid_lead_reason(without_lead_data=PASSTHROUGH)


def scoring_skip_reason() -> Column:
    """Return the reason to skip scoring, if any: a research skip reason or missing research ``context``."""
    return F.coalesce(
        research_skip_reason(), F.when(~has_key("doc", "context"), "no_context")
    )


def campaign_skip_reason() -> Column:
    """Return the reason to skip the campaign agents, if any. They do not require ``lead_data``."""
    return first_matching_name(
        {
            "broken_json": F.isnull("doc"),
            "no_evaluation": ~has_evaluation(),
            "lead_not_object": has_key("doc", "lead_data") & ~is_lead(),
        }
    )


def extract_email_fields(email: Column | str) -> list[Column]:
    """Extract the ``recipient``, ``subject`` and ``body`` columns from a campaign email."""
    return [
        get_string(email, key).alias(name)
        for key, name in zip(EMAIL_KEYS, ("recipient", "subject", "body"))
    ]
