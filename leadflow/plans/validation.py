"""Validate messages and model replies against their declared schemas.

Each check adds ``violations``, a sorted, comma-separated list of violation codes, and a ``valid`` flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.agents.leads import ROUTES
from leadflow.agents.tools import DECLARED_TOOLS, TOOL_PARAMETERS
from leadflow.functions.chat import extract_tool_calls
from leadflow.functions.documents import (
    get_variant,
    get_array,
    entries,
    is_object,
    is_string,
    is_string_array,
    get_string,
    parse_score,
    with_parsed_json,
)
from leadflow.functions.hotels import REPORT_KEY
from leadflow.functions.leads import (
    EMAIL_KEYS,
    LEAD_FIELDS,
    NEXT_STEPS,
    REQUIRED_FIELDS,
    has_evaluation,
    is_lead,
    get_lead_field,
)
from leadflow.functions.text import (
    first_matching_name,
    is_email,
    is_uri,
    lookup_constant,
    join_matching_names,
)
from leadflow.sources.call_log import (
    answers,
    lookup_by_agent,
    calls,
    is_successful_call,
)
from leadflow.sources.tables import Tables, parse_messages
from leadflow.storage import output_folder, materialize_to_parquet

MIN_TALKING_POINTS = 3
NURTURE_EMAILS = 3

# Required hotel report fields: top-level strings, section objects, and an array of offers.
_REPORT_TEXT_FIELDS = ("guest_id", "hotel_id", "hotel_name", "location")
_REPORT_SECTIONS = (
    "guest_preference_alignment",
    "room_and_view_recommendation",
    "amenities_and_services_match",
    "guest_experience_insights",
)
_MATCH_SCORES = ("room_match_score", "amenities_match_score")
_AMENITY_LISTS = ("matching_amenities", "unavailable_amenities")
_OFFERS_FIELD = "personalized_stay_enhancements"
_OFFER_TEXT_FIELDS = ("enhancement", "details", "justification")


def apply_validation_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``valid`` and ``violations`` columns. ``rules`` maps each violation code to its failure condition."""
    df = df.withColumn("violations", join_matching_names(rules))
    return df.withColumn("valid", F.col("violations") == "")


def _write_with_quarantine(
    df: DataFrame, output_dir: str | None, payload_column: str, *keys: str
) -> DataFrame:
    """Write valid and quarantined rows to separate outputs in one pass; only quarantined rows keep their payload."""
    output_df = df.select(
        *keys,
        "valid",
        "violations",
        F.when(~F.col("valid"), F.col(payload_column)).alias(payload_column),
    )
    output_df = output_df.withColumn(
        "output", F.when(F.col("valid"), "passed").otherwise("quarantine")
    )
    folder = output_folder(df.sparkSession, output_dir, "validation")
    return materialize_to_parquet(output_df, folder, "output").select(
        *keys, "valid", "violations"
    )


def lead_message_rules(allows_context: Column) -> dict[str, Column]:
    """Return schema rules for lead messages. ``context`` is type-checked where ``allows_context`` is true."""
    lead = get_variant("doc", "lead_data")
    context = get_variant("doc", "context")
    fields = {name: get_variant(lead, name) for name in LEAD_FIELDS}
    has_lead = is_lead()
    return {
        "broken": F.isnull("doc"),
        "root_type": F.isnotnull("doc") & ~is_object("doc"),
        "lead_type": lead.isNotNull() & ~has_lead & ~F.is_variant_null(lead),
        **{
            f"missing:{name}": has_lead & fields[name].isNull()
            for name in REQUIRED_FIELDS
        },
        **{
            f"type:{name}": value.isNotNull() & ~is_string(value)
            for name, value in fields.items()
        },
        "format:email": ~is_email(get_lead_field("email")),
        "format:company_website": ~is_uri(get_lead_field("company_website")),
        "context_type": allows_context
        & context.isNotNull()
        & ~is_string(context)
        & ~F.is_variant_null(context),
    }


def validate_lead_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming and researched messages against their topic schemas and quarantine invalid ones.

    Agents do not enforce the schema, so this detects producers that violate it. Violation codes cover
    missing required fields, non-string fields, and malformed addresses; see :func:`lead_message_rules`.
    """
    messages_df = parse_messages(
        Tables(spark, data_dir).messages("incoming_leads", "researched_leads")
    )
    rules = lead_message_rules(allows_context=F.col("topic") == "researched_leads")
    return _write_with_quarantine(
        apply_validation_rules(messages_df, rules),
        output_dir,
        "raw_data",
        "topic",
        "message_id",
    )


def evaluation_rules() -> dict[str, Column]:
    """Return rules for the evaluation schema and the constraints given to the scoring model."""
    fields = {
        key: get_variant("doc", f"lead_evaluation.{key}")
        for key in ("score", "next_step", "talking_points")
    }
    score, step, talking_points = fields.values()
    is_evaluated = has_evaluation()
    return {
        "broken": F.isnull("doc"),
        "no_evaluation": F.isnotnull("doc") & ~is_evaluated,
        **{
            f"missing:{key}": is_evaluated & value.isNull()
            for key, value in fields.items()
        },
        "score_type": score.isNotNull() & ~is_string(score),
        "score_value": score.isNotNull() & parse_score(score).isNull(),
        "next_step": step.isNotNull()
        & ~(is_string(step) & get_string(step).isin(*NEXT_STEPS)),
        "points_type": talking_points.isNotNull() & ~is_string_array(talking_points),
        "points_count": F.array_size(get_array(talking_points)) < MIN_TALKING_POINTS,
    }


def validate_lead_evaluations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the evaluation of each scored lead and quarantine invalid ones.

    A valid evaluation has a score from 0 to 100 encoded as a string, one of the three next steps, and
    at least three talking points.
    """
    messages_df = parse_messages(Tables(spark, data_dir).read("scored_leads"))
    return _write_with_quarantine(
        apply_validation_rules(messages_df, evaluation_rules()),
        output_dir,
        "raw_data",
        "message_id",
    )


def campaign_rules(emails: Column) -> dict[str, Column]:
    """Return schema rules for a campaign, given the array of emails in its ``answer``."""

    def any_email_missing_field(key: str) -> Column:
        return F.exists(emails, lambda email: is_object(email) & ~is_string(email, key))

    return {
        "broken": F.isnull("answer"),
        "no_emails": F.isnotnull("answer") & emails.isNull(),
        "email_count": (F.col("agent") == "nurture")
        & (F.array_size(emails) != NURTURE_EMAILS),
        "email_type": F.exists(emails, lambda email: ~is_object(email)),
        **{f"missing:{key}": any_email_missing_field(key) for key in EMAIL_KEYS},
        "format:to": F.exists(emails, lambda email: ~is_email(get_string(email, "to"))),
    }


def drafted_emails() -> Column:
    """Return the emails in the ``answer`` of a campaign ``agent``, or null if it is malformed or has no email array."""
    is_single_email = (F.col("agent") == "outreach") & F.isnotnull("answer")
    return F.when(is_single_email, F.array("answer")).when(
        F.col("agent") == "nurture", get_array("answer", "emails")
    )


def validate_campaign_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each drafted campaign before it is published and quarantine invalid ones.

    Returns one row per logged answer. Every email needs a well-formed recipient, a subject and a body,
    and a nurture sequence needs exactly three emails.
    """
    drafts_df = answers(Tables(spark, data_dir), *ROUTES).withColumn(
        "emails", drafted_emails()
    )
    return _write_with_quarantine(
        apply_validation_rules(drafts_df, campaign_rules(F.col("emails"))),
        output_dir,
        "reply",
        "call_id",
        "agent",
    )


def hotel_report_rules() -> dict[str, Column]:
    """Return schema rules for hotel reports. Fields nested under an invalid parent are not reported."""
    answer = F.col("answer")
    report = get_variant(answer, REPORT_KEY)
    alignment = get_variant(report, "guest_preference_alignment")
    amenities = get_variant(report, "amenities_and_services_match")
    answer_is_object = is_object(answer)
    report_is_object = is_object(report)
    offers_complete = F.forall(
        get_array(report, _OFFERS_FIELD),
        lambda offer: F.isnotnull(
            F.concat(*[get_string(offer, key) for key in _OFFER_TEXT_FIELDS])
        ),
    )
    return {
        "not_object": ~answer_is_object,
        **{
            key: answer_is_object & ~is_string(answer, key)
            for key in _REPORT_TEXT_FIELDS
        },
        REPORT_KEY: answer_is_object & ~report_is_object,
        **{key: report_is_object & ~is_object(report, key) for key in _REPORT_SECTIONS},
        _OFFERS_FIELD: report_is_object & ~offers_complete.eqNullSafe(True),
        **{
            key: is_object(alignment)
            & ~(is_string(alignment, key) & parse_score(alignment, key).isNotNull())
            for key in _MATCH_SCORES
        },
        **{
            key: is_object(amenities) & ~is_string_array(amenities, key)
            for key in _AMENITY_LISTS
        },
    }


def validate_hotel_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each hotel agent answer against the requested report schema.

    The agent publishes replies without validating them, so this check protects downstream consumers.
    Each violation code is the name of a field that is missing or has the wrong type.
    """
    return apply_validation_rules(
        answers(Tables(spark, data_dir), "hotel"), hotel_report_rules()
    ).select("call_id", "valid", "violations")


def validate_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate tool calls against the tool declarations and count the results per agent and tool.

    Each tool call gets one ``verdict``: the first violation found (from unknown tool through wrong
    argument type) or ``ok``. An increase in violations suggests that a prompt or model changed.
    """
    tool_calls_df = calls(
        Tables(spark, data_dir), "agent", "choices", where=is_successful_call()
    ).select(
        "call_id",
        "agent",
        F.explode(extract_tool_calls(F.col("choices"))).alias("request"),
    )
    tool = F.col("tool")
    expected_params = F.col("expected")
    actual_args = F.col("given")
    tool_calls_df = (
        with_parsed_json(tool_calls_df, "arguments", F.col("request.arguments"))
        .withColumn("tool", F.coalesce("request.name", F.lit("")))
        .withColumns(
            {
                "expected": lookup_constant(tool, TOOL_PARAMETERS),
                "given": entries("arguments"),
            }
        )
    )
    verdict = first_matching_name(
        {
            "unknown_tool": expected_params.isNull(),
            "not_declared": ~F.array_contains(
                lookup_by_agent(DECLARED_TOOLS), tool
            ).eqNullSafe(True),
            "not_object": actual_args.isNull(),
            "missing_argument": F.size(
                F.array_except(expected_params, F.map_keys(actual_args))
            )
            > 0,
            "extra_argument": F.size(actual_args) > F.size(expected_params),
            "wrong_type": F.exists(
                F.map_values(actual_args), lambda value: ~is_string(value)
            ),
        },
        otherwise="ok",
    )
    return tool_calls_df.groupBy("agent", "tool", verdict.alias("verdict")).agg(
        F.count("*").alias("requests"), F.count_distinct("call_id").alias("calls")
    )
