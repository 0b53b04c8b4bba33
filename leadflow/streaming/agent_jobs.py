"""Agent jobs that run over archived topics until all available input is processed.

Each job returns its published messages, with the payload unpacked into columns. The default model is
a deterministic stub. Rerunning a job with the same ``output_dir`` resumes from its checkpoints and
processes only new files. ``python -m leadflow`` runs the same agents on live topics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.agents.hotels import REQUESTS_TOPIC, build_hotel_agent
from leadflow.agents.leads import (
    CAMPAIGNS_TOPIC,
    INCOMING_TOPIC,
    SCORED_TOPIC,
    lead_chain,
    build_nurture_agent,
    build_outreach_agent,
    build_research_agent,
    build_scoring_agent,
)
from leadflow.agents.spec import Agent, OnError, extract_error_code
from leadflow.agents.tools import (
    REFRESH_INTERVAL,
    build_amenities_tool,
    build_campaign_tools,
    build_crm_tool,
    build_hotel_tools,
    build_research_tools,
)
from leadflow.functions.chat import extract_reply_text, extract_tool_calls
from leadflow.functions.documents import (
    get_array,
    format_object_keys,
    get_string,
    get_string_array,
    with_parsed_json,
)
from leadflow.functions.leads import extract_email_fields, get_lead_score, next_step
from leadflow.functions.text import clean, null_if_empty
from leadflow.models import stand_ins
from leadflow.models.base import LeadModels, Model
from leadflow.models.stand_ins import stand_in
from leadflow.operators.frames import explode_with_position, union_all
from leadflow.operators.tools import Toolbox
from leadflow.sources.call_log import CallLog, is_successful_call
from leadflow.sources.tables import Tables
from leadflow.sources.topics import ArchiveTopic, FolderTopic, Topic
from leadflow.statuses import OK
from leadflow.storage import RunFolder, output_folder
from leadflow.streaming.replay import replay_in_batches
from leadflow.streaming.runner import AgentRunner, get_topic_names


def run_over_archives(
    tables: Tables,
    agents: Sequence[Agent],
    table_by_topic: Mapping[str, str],
    output_dir: str | None = None,
    call_log: CallLog | None = None,
) -> dict[str, Topic]:
    """Run agents on the archived input tables in ``table_by_topic`` and return their output topics."""
    folder = output_folder(tables.spark, output_dir, "agents")
    inputs = {
        topic: ArchiveTopic(tables.location(table))
        for topic, table in table_by_topic.items()
    }
    outputs = {
        topic: FolderTopic(folder / "topics" / topic)
        for topic in sorted(get_topic_names(agents) - inputs.keys())
    }
    AgentRunner(
        agents, inputs | outputs, folder / "checkpoints", call_log=call_log
    ).catch_up()
    return outputs


def parse_published_messages(published: DataFrame) -> DataFrame:
    """Parse the JSON of ``ok`` messages into ``doc`` and rename ``raw_data`` to ``payload``."""
    ok_payload = F.when(F.col("status") == OK, F.col("raw_data"))
    return with_parsed_json(published, "doc", ok_payload).withColumnRenamed(
        "raw_data", "payload"
    )


def _run_and_read_output(
    tables: Tables, agent: Agent, table: str, output_dir: str | None
) -> DataFrame:
    outputs = run_over_archives(tables, [agent], {agent.source: table}, output_dir)
    return parse_published_messages(outputs[agent.handoffs[0]].read())


def _campaign_type() -> Column:
    return get_string("doc", "campaign_type").alias("campaign_type")


def lead_research_job(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.research),
    output_dir: str | None = None,
) -> DataFrame:
    """Research every incoming lead with the CRM and profile tools and return one row per message.

    A valid lead has status ``ok``: its ``payload`` is the input document with the research added as ``context``,
    and ``payload_keys`` shows that the other fields are preserved. A document without ``lead_data`` is a
    ``passthrough`` and anything else is an ``error``; both are forwarded unchanged, without a model call.
    """
    tables = Tables(spark, data_dir)
    return _run_and_read_output(
        tables,
        build_research_agent(model, build_research_tools(tables)),
        "incoming_leads",
        output_dir,
    ).select(
        "message_id",
        "status",
        get_string("doc", "context").alias("context"),
        format_object_keys("doc").alias("payload_keys"),
        "payload",
    )


def lead_scoring_job(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.careful_scoring),
    output_dir: str | None = None,
) -> DataFrame:
    """Score every researched lead with one model call and return one row per message.

    The ``payload`` of an ``ok`` row contains the lead form and the evaluation, which is also unpacked into
    columns. If the research is missing or the model's reply is not JSON, the lead gets status
    ``error`` and is forwarded unchanged, so that no message is lost.
    """
    return _run_and_read_output(
        Tables(spark, data_dir),
        build_scoring_agent(model),
        "researched_leads",
        output_dir,
    ).select(
        "message_id",
        "status",
        get_lead_score().alias("score"),
        next_step().alias("next_step"),
        F.array_join(
            get_string_array("doc", "lead_evaluation.talking_points"), "|"
        ).alias("talking_points"),
        "payload",
    )


def active_outreach_job(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.outreach),
    output_dir: str | None = None,
) -> DataFrame:
    """Generate one email per lead marked for active engagement; other messages trigger no model call.

    The model may first look up the CRM history, the company, its home page and the person's posts. Returns one
    row per routed message, with the email fields as columns and the published campaign as ``payload``. A lead
    form that is not a JSON object is an ``error``; a lead with no form still gets an email.
    """
    tables = Tables(spark, data_dir)
    agent = build_outreach_agent(model, build_campaign_tools(tables, with_person=False))
    return _run_and_read_output(tables, agent, "scored_leads", output_dir).select(
        "message_id",
        "status",
        _campaign_type(),
        *extract_email_fields(F.get(get_array("doc", "emails"), 0)),
        "payload",
    )


def nurture_campaign_job(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.nurture),
    output_dir: str | None = None,
) -> DataFrame:
    """Generate three emails per nurture lead and return one row per email (``email_no`` is 0 on error).

    Works like :func:`active_outreach_job` and publishes to the same topic, one campaign per lead.
    """
    tables = Tables(spark, data_dir)
    agent = build_nurture_agent(model, build_campaign_tools(tables, with_person=False))
    campaigns = _run_and_read_output(tables, agent, "scored_leads", output_dir)
    return explode_with_position(
        campaigns, get_array("doc", "emails"), "email_no", "email"
    ).select(
        "message_id",
        "email_no",
        "status",
        _campaign_type(),
        *extract_email_fields("email"),
    )


def hotel_insights_job(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.hotel_report),
    output_dir: str | None = None,
) -> DataFrame:
    """Generate a hotel report for every guest request, using the review and amenity tools.

    The request is sent to the model as cleaned text and need not be JSON; only a message with no text
    is an ``error``. ``payload`` is the reply, and the report columns follow the stub model's reply schema.
    """
    tables = Tables(spark, data_dir)
    return _run_and_read_output(
        tables,
        build_hotel_agent(model, build_hotel_tools(tables)),
        "hotel_requests",
        output_dir,
    ).select(
        "message_id",
        "status",
        get_string("doc", "hotel_id").alias("hotel_id"),
        F.try_variant_get("doc", "$.review_count", "bigint").alias("review_count"),
        get_string("doc", "newest_review").alias("newest_review"),
        get_string("doc", "amenities").alias("amenities"),
        "payload",
    )


def lead_to_campaign_stream(
    spark: SparkSession, data_dir: str, models: LeadModels = stand_ins.LEAD_CHAIN
) -> DataFrame:
    """Stream the incoming leads through all four agents and return one row per generated email.

    Disqualified leads and non-lead messages produce no email. ``score`` is the value assigned by the
    scoring agent.

    The leads are replayed in two batches. The pipeline stops after the first, then resumes from its
    checkpoints to process the second.
    """
    tables = Tables(spark, data_dir)
    folder = RunFolder(spark, "lead-chain")
    agents = lead_chain(models, build_campaign_tools(tables, with_person=False))
    topics = {
        name: FolderTopic(folder / "topics" / name) for name in get_topic_names(agents)
    }
    for _ in replay_in_batches(
        tables.read("incoming_leads"), "message_id", 2, topics[INCOMING_TOPIC].table
    ):
        AgentRunner(agents, topics, folder / "checkpoints").catch_up()

    is_ok = F.col("status") == OK
    scores = parse_published_messages(topics[SCORED_TOPIC].read().where(is_ok)).select(
        "message_id", get_lead_score().alias("score")
    )
    campaigns = parse_published_messages(
        topics[CAMPAIGNS_TOPIC].read().where(is_ok).join(scores, "message_id")
    )
    return (
        explode_with_position(
            campaigns, get_array("doc", "emails"), "email_no", "email"
        )
        .where("email_no > 0")
        .select(
            "message_id",
            "email_no",
            _campaign_type(),
            "score",
            *extract_email_fields("email"),
        )
    )


def handoff_agents(tables: Tables) -> list[Agent]:
    """Build three example agents that demonstrate optional tools, fan-out, chaining and fan-in."""
    common_kwargs = {"prompt": clean("raw_data"), "takes": F.isnotnull("raw_data")}
    return [
        Agent(
            name="insights",
            system="Count the amenities of the hotel in this request.",
            model=stand_in(stand_ins.amenity_count),
            tools=Toolbox([build_amenities_tool(tables)], REFRESH_INTERVAL),
            source="hotel_requests",
            handoffs=["reports", "audit"],
            **common_kwargs,
        ),
        Agent(
            name="writer",
            system="Turn this report into a draft.",
            model=stand_in(stand_ins.draft),
            source="reports",
            handoffs=["drafts", "audit"],
            **common_kwargs,
        ),
        Agent(
            name="triage",
            system="Say how long this message is.",
            model=stand_in(stand_ins.prompt_length),
            source="incoming_leads",
            handoffs=["triaged"],
            **common_kwargs,
        ),
    ]


def _read_all_published(outputs: Mapping[str, Topic]) -> DataFrame:
    published = union_all(
        topic.read().withColumn("topic", F.lit(name)) for name, topic in outputs.items()
    )
    return published.withColumnRenamed("raw_data", "payload")


def agent_runner_handoffs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`handoff_agents` and return the contents of all their handoff topics.

    Returns one row per topic, agent and message. ``rounds`` is the number of model calls needed for the
    reply, regardless of how many topics it was published to.
    """
    tables = Tables(spark, data_dir)
    table_by_topic = {name: name for name in ("hotel_requests", "incoming_leads")}
    outputs = run_over_archives(
        tables, handoff_agents(tables), table_by_topic, output_dir
    )
    return _read_all_published(outputs).select(
        "topic", "agent", "message_id", "payload", "rounds"
    )


def agent_call_log(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.metered_research),
    output_dir: str | None = None,
) -> DataFrame:
    """Research every incoming lead with call logging enabled and return one row per call, including failures.

    Each row has the timing, token counts, model ``reply`` and ``requested`` tools, plus ``activity_count`` and
    ``industry`` from the tool results. The ``model_calls`` reports can be run against ``output_dir``.
    """
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir, "agents")
    agent = build_research_agent(model, build_research_tools(tables, with_person=False))
    call_log = CallLog(folder)
    run_over_archives(
        tables, [agent], {INCOMING_TOPIC: "incoming_leads"}, folder.path, call_log
    )

    def extract_tool_result_field(tool_name: str, json_path: str) -> Column:
        content = F.get(
            F.filter("tool_results", lambda result: result["name"] == tool_name), 0
        )["content"]
        return F.try_variant_get(F.try_parse_json(content), json_path, "string")

    return call_log.read().select(
        *("message_id", "call_round", "call_id", "started_at", "latency_ms"),
        *("http_status", "prompt_tokens", "completion_tokens"),
        F.when(is_successful_call(), extract_reply_text(F.col("choices"))).alias(
            "reply"
        ),
        null_if_empty(
            F.array_join(extract_tool_calls(F.col("choices"))["name"], ",")
        ).alias("requested"),
        extract_tool_result_field("get_crm", "$.history.activity_count")
        .cast("bigint")
        .alias("activity_count"),
        extract_tool_result_field("get_profile", "$.company.industry").alias(
            "industry"
        ),
    )


def agent_error_policies(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.faulty_research),
    output_dir: str | None = None,
) -> DataFrame:
    """Research the incoming leads under each error policy to compare what consumers would receive.

    Returns one row per ``policy`` and message. A failed message is ``forwarded`` unchanged (``original``), as the
    string ``failed`` (``literal``) or as its error code (``message``), or routed to another ``sink`` (``dead_letter``).
    """
    tables = Tables(spark, data_dir)
    research_agent = build_research_agent(
        model, Toolbox([build_crm_tool(tables)], REFRESH_INTERVAL)
    )
    policies = {
        "original": {"on_error": OnError.ORIGINAL},
        "literal": {"on_error": OnError.FAILED},
        "message": {"on_error": OnError.CODE},
        "dead_letter": {"dead_letters": "dead_letters"},
    }
    agents = [
        replace(research_agent, name=name, handoffs=[f"{name}_data"], **policy)
        for name, policy in policies.items()
    ]
    outputs = run_over_archives(
        tables, agents, {INCOMING_TOPIC: "incoming_leads"}, output_dir
    )
    return parse_published_messages(
        _read_all_published(outputs).withColumnRenamed("payload", "raw_data")
    ).select(
        F.col("agent").alias("policy"),
        "message_id",
        "status",
        extract_error_code().alias("cause"),
        get_string("doc", "context").alias("context"),
        F.when(F.col("status") != OK, F.col("payload")).alias("forwarded"),
        F.expr("if(topic = 'dead_letters', 'dead_letter', 'data') AS sink"),
    )


def lead_and_hotel_agents(
    spark: SparkSession,
    data_dir: str,
    lead_models: LeadModels,
    hotel_model: Model,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all five agents with all their tools, e.g. to evaluate hosted models on historical traffic.

    Returns every published message, with its status and the cause of any failure.
    """
    tables = Tables(spark, data_dir)
    agents = [
        *lead_chain(lead_models, build_campaign_tools(tables)),
        build_hotel_agent(hotel_model, build_hotel_tools(tables)),
    ]
    outputs = run_over_archives(
        tables,
        agents,
        {INCOMING_TOPIC: "incoming_leads", REQUESTS_TOPIC: "hotel_requests"},
        output_dir,
    )
    return _read_all_published(outputs).select(
        "topic", "agent", "message_id", "status", "cause", "payload"
    )
