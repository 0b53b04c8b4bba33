"""Jobs that process logged model responses without calling the model again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.agents.leads import ROUTES, build_campaign_record, build_scored_record
from leadflow.functions.chat import (
    build_chat_turns,
    coalesce_to_empty_array,
    extract_reply_text,
    extract_tool_calls,
    turn,
)
from leadflow.functions.documents import (
    WHITESPACE_ONLY_PATTERN,
    with_pushdown_barrier,
    get_array,
    is_object,
    to_json_string,
    format_object_keys,
    get_string,
    parse_score,
    with_parsed_json,
    extract_embedded_object,
)
from leadflow.functions.hotels import REPORT_KEY
from leadflow.functions.leads import extract_email_fields, lead_email
from leadflow.functions.text import clean, fill_template, first_matching_name
from leadflow.operators.frames import explode_with_position
from leadflow.operators.joins import lookup_join
from leadflow.sources.call_log import (
    AGENT_TOPICS,
    LAST_ROUNDS,
    answers,
    lookup_by_agent,
    calls,
    newest_answers,
    is_successful_call,
)
from leadflow.sources.tables import Tables, extract_leads
from leadflow.statuses import ERROR, OK
from leadflow.storage import output_folder, materialize_to_parquet


def join_reply_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply text of each successful call, flagging truncation and ignored tool calls.

    ``truncated`` means that a choice hit the token limit. ``ignored_tool_calls`` counts tool calls
    requested in the second round, when tools are no longer executed; such a reply is usually empty.
    """
    choices = F.col("choices")
    return calls(
        Tables(spark, data_dir), "call_round", "choices", where=is_successful_call()
    ).select(
        "call_id",
        extract_reply_text(choices).alias("reply"),
        F.size(coalesce_to_empty_array(choices)).alias("choice_count"),
        F.array_contains("choices.finish_reason", "length")
        .eqNullSafe(True)
        .alias("truncated"),
        F.when(F.col("call_round") == 2, F.size(extract_tool_calls(choices)))
        .otherwise(0)
        .alias("ignored_tool_calls"),
    )


def repaired(replies_df: DataFrame) -> DataFrame:
    """Add the repair ``outcome`` and JSON object ``document`` to rows with a ``reply`` and its parsed ``answer``."""
    replies_df = with_pushdown_barrier(
        replies_df, "document", F.coalesce("answer", extract_embedded_object("reply"))
    )
    outcome = first_matching_name(
        {
            "clean": is_object("answer"),
            "empty": F.col("reply").rlike(WHITESPACE_ONLY_PATTERN),
            "not_object": F.isnotnull("answer"),
            "repaired": F.isnotnull("document"),
        },
        otherwise="lost",
    )
    return replies_df.withColumns(
        {
            "outcome": outcome,
            "document": F.when(is_object("document"), F.col("document")),
        }
    )


def repair_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the JSON object from each answer expected to contain one, and report the outcome.

    ``outcome`` is ``clean``, or ``repaired`` if the object was inside a code fence or followed prose;
    both have a ``document``. The remaining outcomes are ``empty``, ``not_object`` and ``lost``.
    """
    replies_df = repaired(
        answers(Tables(spark, data_dir), "scoring", "outreach", "nurture", "hotel")
    )
    return replies_df.select(
        "call_id",
        "agent",
        "outcome",
        format_object_keys("document").alias("top_keys"),
        to_json_string("document").alias("document"),
    )


def evaluations_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each researched lead's scored record from the latest logged scoring answer.

    Returns one row per lead that has an answer, with the ``payload`` the scoring agent would have
    published: the lead form with its evaluation or, if the reply is not valid JSON, the original
    message text with status ``error``.
    """
    tables = Tables(spark, data_dir)
    # Join first so that only messages with an answer are parsed.
    answered_leads_df = extract_leads(
        tables.read("researched_leads").join(
            newest_answers(tables, "scoring"), "message_id"
        )
    )
    is_valid_json = F.isnotnull("answer")
    return answered_leads_df.select(
        "message_id",
        "call_id",
        lead_email().alias("email"),
        F.when(is_valid_json, OK).otherwise(ERROR).alias("status"),
        parse_score("answer", "score").alias("score"),
        get_string("answer", "next_step").alias("next_step"),
        F.when(is_valid_json, build_scored_record())
        .otherwise(F.col("raw_data"))
        .alias("payload"),
    )


def campaigns_from_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild outreach and nurture campaigns into a single output and return one row per email.

    Only the latest answer per agent and message is used. A campaign without emails keeps a row
    numbered 0, with status ``error`` if its reply is malformed and ``no_emails`` otherwise.
    """
    record = F.when(
        F.col("agent") == "outreach", build_campaign_record("outreach")
    ).otherwise(build_campaign_record("nurture"))
    campaigns_df = newest_answers(Tables(spark, data_dir), *ROUTES).select(
        "call_id",
        "message_id",
        lookup_by_agent(ROUTES).alias("campaign_type"),
        F.when(F.isnotnull("answer"), record).alias("raw_data"),
    )
    parsed_df = with_parsed_json(
        materialize_to_parquet(
            campaigns_df, output_folder(spark, output_dir, "campaigns")
        ),
        "doc",
        F.col("raw_data"),
    )
    status = first_matching_name(
        {
            ERROR: F.isnull("doc"),
            "no_emails": F.size(coalesce_to_empty_array(get_array("doc", "emails")))
            == 0,
        },
        OK,
    )
    return explode_with_position(
        parsed_df.withColumn("status", status),
        get_array("doc", "emails"),
        "email_no",
        "email",
    ).select(
        "call_id",
        "email_no",
        "message_id",
        "campaign_type",
        "status",
        *extract_email_fields("email"),
    )


def tool_conversation_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the second-round input turns for each logged first-round response, for debugging agents.

    Turns are assembled as in a live run, with the agent's name in place of its instructions and
    a placeholder for each tool result.
    """
    tables = Tables(spark, data_dir)
    topic_by_agent = {
        agent: topic for agent, topic in AGENT_TOPICS.items() if LAST_ROUNDS[agent] == 2
    }
    agent, choices = F.col("agent"), F.col("choices")
    first_round_filter = (
        is_successful_call() & (F.col("call_round") == 1) & agent.isin(*topic_by_agent)
    )
    first_round_df = calls(
        tables, "agent", "message_id", "choices", where=first_round_filter
    )
    messages_df = tables.messages(*sorted(set(topic_by_agent.values())))
    conversations_df = lookup_join(
        first_round_df.withColumn("topic", lookup_by_agent(topic_by_agent)),
        messages_df,
        "topic",
        "message_id",
    )
    conversations_df = conversations_df.withColumn(
        "asked", turn("user", clean("raw_data"))
    )
    turns = F.concat(
        F.array(turn("developer", agent), "asked"),
        build_chat_turns(
            choices, lambda tool_call: fill_template("result:%s", tool_call["name"])
        ),
        coalesce_to_empty_array(F.when(agent != "hotel", F.array("asked"))),
    )
    return explode_with_position(conversations_df, turns, "turn_no", "turn").select(
        "call_id",
        "turn_no",
        F.col("turn.role").alias("speaker"),
        "turn.tool_call_id",
        "turn.content",
    )


def flatten_hotel_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest report for each hotel request into one row per offered enhancement.

    The report's IDs, match scores, recommended room and gap count repeat on each row, and are null
    if the model omitted them or used the wrong type. A report without offers keeps a row
    numbered 0.
    """
    alignment_path = f"{REPORT_KEY}.guest_preference_alignment"
    report_columns = {
        "guest_id": get_string("answer", "guest_id"),
        "hotel_id": get_string("answer", "hotel_id"),
        "room_match_score": parse_score("answer", f"{alignment_path}.room_match_score"),
        "amenities_match_score": parse_score(
            "answer", f"{alignment_path}.amenities_match_score"
        ),
        "recommended_room_type": get_string(
            "answer", f"{REPORT_KEY}.room_and_view_recommendation.recommended_room_type"
        ),
        "gap_count": F.array_size(
            get_array(
                "answer", f"{REPORT_KEY}.guest_experience_insights.potential_gaps"
            )
        ),
    }
    reports_df = (
        newest_answers(Tables(spark, data_dir), "hotel")
        .where(is_object("answer"))
        .withColumns(report_columns)
    )
    offers_df = explode_with_position(
        reports_df,
        get_array("answer", f"{REPORT_KEY}.personalized_stay_enhancements"),
        "enhancement_no",
        "offer",
    )
    return offers_df.select(
        "message_id",
        "enhancement_no",
        *report_columns,
        *[get_string("offer", key).alias(key) for key in ("enhancement", "details")],
    )
