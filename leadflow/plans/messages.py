"""Jobs that clean, parse and route raw topic messages and monitor them for schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.agents.leads import ROUTES
from leadflow.functions.chat import coalesce_to_empty_array
from leadflow.functions.documents import (
    get_variant,
    entries,
    has_key,
    is_string,
    json_type,
    scalar_to_string,
    get_string,
    get_string_array,
)
from leadflow.functions.leads import (
    DISQUALIFY,
    LEAD_FIELDS,
    REQUIRED_FIELDS,
    campaign_skip_reason,
    has_evaluation,
    lead_email,
    get_lead_field,
    get_lead_score,
    next_step,
    research_skip_reason,
    scoring_skip_reason,
)
from leadflow.functions.text import (
    clean,
    fill_template,
    first_matching_name,
    is_not_blank,
    join_matching_names,
)
from leadflow.operators.frames import explode_with_position
from leadflow.sources.tables import LEAD_TOPICS, TOPICS, Tables, parse_messages
from leadflow.statuses import ERROR, OK, PASSTHROUGH
from leadflow.storage import output_folder, materialize_to_parquet

# Placeholders: name, job title, company, project description, research.
SCORING_PROMPT = (
    "Score this lead from 0 to 100.\nWho: %s, %s at %s\nRequest: %s\nResearch: %s"
)


def clean_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text that agents receive for each message and the number of characters removed.

    Cleaning silently strips accented characters, non-Latin scripts and line breaks, so ``removed``
    shows where data is lost. Returns one row per topic and message.
    """
    messages = (
        Tables(spark, data_dir)
        .messages(*TOPICS)
        .withColumn("cleaned", clean("raw_data"))
    )
    return messages.select(
        "topic",
        "message_id",
        "cleaned",
        (F.length("raw_data") - F.octet_length("cleaned")).alias("removed"),
    )


def with_route(messages: DataFrame) -> DataFrame:
    """Add a ``route`` to scored leads, plus a ``reason`` for those routed to neither campaign agent."""
    step = F.col("step")
    route = first_matching_name(
        {agent: step == expected_step for agent, expected_step in ROUTES.items()},
        "unrouted",
    )
    reason = first_matching_name(
        {
            "broken": F.isnull("doc"),
            "no_evaluation": ~has_evaluation(),
            "no_step": step.isNull(),
            "disqualified": step == DISQUALIFY,
            "unknown_step": ~step.isin(*ROUTES.values()),
        }
    )
    return (
        parse_messages(messages)
        .withColumn("step", next_step())
        .select(*messages.columns, reason.alias("reason"), route.alias("route"))
    )


def route_scored_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition scored leads into outreach, nurture and unrouted outputs in a single pass.

    Routing requires an exact match on the next step. To avoid silently dropping misspelled steps, every
    message gets a row, and unrouted rows include a reason: ``broken``, ``no_evaluation``, ``no_step``,
    ``disqualified`` or ``unknown_step``.
    """
    messages = with_route(Tables(spark, data_dir).read("scored_leads"))
    outputs = materialize_to_parquet(
        messages, output_folder(spark, output_dir, "routes"), "route"
    )
    return outputs.select("message_id", "route", "reason")


def triaged(messages: DataFrame) -> DataFrame:
    """Validate lead messages against the rules for their ``topic``, adding ``status``, ``cause`` and ``sink``."""
    topic = F.col("topic")
    skip_reason = F.col("obstacle")
    skip_reason_by_topic = (
        F.when(topic == "scored_leads", campaign_skip_reason())
        .when(topic == "researched_leads", scoring_skip_reason())
        .otherwise(research_skip_reason())
    )
    is_error = skip_reason != PASSTHROUGH
    return (
        parse_messages(messages)
        .withColumn("obstacle", skip_reason_by_topic)
        .select(
            *messages.columns,
            F.when(is_error, ERROR)
            .otherwise(F.coalesce(skip_reason, F.lit(OK)))
            .alias("status"),
            F.when(is_error, skip_reason).alias("cause"),
            F.when(is_error, "dead_letter").otherwise("data").alias("sink"),
        )
    )


def dead_letter_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid lead messages to a dead-letter output, along with the cause of the failure.

    Each message in the three lead topics is validated against the requirements of its consuming agent.
    Messages with status ``error`` go to the ``dead_letter`` sink and include their ``original`` payload
    for repair; the rest go to ``data``.
    """
    messages = triaged(Tables(spark, data_dir).messages(*LEAD_TOPICS))
    outputs = materialize_to_parquet(
        messages, output_folder(spark, output_dir, "triage"), "sink"
    )
    original = F.when(F.col("status") == ERROR, F.col("raw_data"))
    return outputs.select(
        "topic", "message_id", "status", "cause", "sink", original.alias("original")
    )


def typed_lead_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse loosely structured model evaluations into typed columns, with one row per talking point.

    ``score`` is null unless valid, while ``score_text`` preserves any scalar value. A single string is
    treated as one talking point, and an evaluation with none produces one row with ``point_no`` 0.
    """
    talking_points = get_variant("doc", "lead_evaluation.talking_points")
    evaluations = (
        parse_messages(Tables(spark, data_dir).read("scored_leads"))
        .where(has_evaluation())
        .select(
            "message_id",
            lead_email().alias("email"),
            get_lead_score().alias("score"),
            scalar_to_string(get_variant("doc", "lead_evaluation.score")).alias(
                "score_text"
            ),
            next_step().alias("next_step"),
            F.when(is_string(talking_points), F.array(get_string(talking_points)))
            .otherwise(get_string_array(talking_points))
            .alias("points"),
        )
    )
    return explode_with_position(
        evaluations, F.col("points"), "point_no", "talking_point"
    ).select(
        "message_id",
        "point_no",
        "email",
        "score",
        "score_text",
        "next_step",
        "talking_point",
    )


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's JSON paths and types, two levels deep, with counts and first and last seen times.

    Producers change their schemas without notice; a new ``path`` or ``json_type`` shows when. The path
    ``$`` is the document root, so its counts sum to the topic total. Arrays are not traversed.
    """

    def format_typed_path(path: Column, value: Column) -> Column:
        return F.concat_ws(" ", json_type(value), path)

    def extract_typed_paths(entry: Column) -> Column:
        path = F.concat(F.lit("$."), entry["key"])
        nested_paths = F.transform(
            F.map_entries(entries(entry["value"])),
            lambda child: format_typed_path(
                F.concat_ws(".", path, child["key"]), child["value"]
            ),
        )
        return F.array_append(
            coalesce_to_empty_array(nested_paths),
            format_typed_path(path, entry["value"]),
        )

    field_paths = F.flatten(
        F.transform(F.map_entries(entries("doc")), extract_typed_paths)
    )
    # A key containing a dot can collide with a nested path, so deduplicate to count each message once.
    typed_paths = F.array_distinct(
        F.array_append(
            coalesce_to_empty_array(field_paths),
            format_typed_path(F.lit("$"), F.col("doc")),
        )
    )
    type_and_path = F.split("sighting", " ", 2)
    return (
        parse_messages(Tables(spark, data_dir).messages(*TOPICS))
        .select("topic", "produced_at", F.explode(typed_paths).alias("sighting"))
        .groupBy("topic", "sighting")
        .agg(
            F.count("*").alias("messages"),
            F.min("produced_at").alias("first_seen"),
            F.max("produced_at").alias("last_seen"),
        )
        .select(
            "topic",
            type_and_path[1].alias("path"),
            type_and_path[0].alias("json_type"),
            "messages",
            "first_seen",
            "last_seen",
        )
    )


def render_scoring_prompts(
    spark: SparkSession, data_dir: str, template: str = SCORING_PROMPT
) -> DataFrame:
    """Render a scoring prompt for each researched lead, for inspection or batch inference.

    ``template`` has five ``%s`` placeholders: name, job title, company, project description and research.
    Values are not truncated, and missing values are rendered as ``null``.
    """
    fields = [
        get_lead_field(name)
        for name in ("name", "job_title", "company_name", "project_description")
    ]
    return (
        Tables(spark, data_dir)
        .leads("researched_leads")
        .where(has_key("doc", "context"))
        .select(
            "message_id",
            fill_template(template, *fields, get_string("doc", "context")).alias(
                "prompt"
            ),
        )
        .withColumn("prompt_length", F.length("prompt"))
    )


def flag_thin_leads(
    spark: SparkSession, data_dir: str, min_words: int = 10
) -> DataFrame:
    """Flag leads with a blank required field or a description shorter than ``min_words`` words.

    The model scores incomplete forms as readily as complete ones, so these leads need manual review.
    No leads are dropped.
    """
    populated_flags = {name: is_not_blank(get_lead_field(name)) for name in LEAD_FIELDS}
    word_count = F.regexp_count(
        get_lead_field("project_description"), F.lit(r"[^ \t\n\r]+")
    )
    return (
        Tables(spark, data_dir)
        .leads()
        .select(
            "message_id",
            sum(flag.cast("int") for flag in populated_flags.values()).alias(
                "filled_fields"
            ),
            join_matching_names(
                {name: ~populated_flags[name] for name in REQUIRED_FIELDS}
            ).alias("blank_required"),
            F.coalesce(word_count, F.lit(0)).alias("description_words"),
        )
        .withColumn(
            "needs_review",
            (F.col("blank_required") != "") | (F.col("description_words") < min_words),
        )
    )
