"""Lead jobs for SQL users: each replays a catalog table through a SELECT into another table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.agents.leads import (
    CAMPAIGNS_TOPIC,
    INCOMING_TOPIC,
    RESEARCHED_TOPIC,
    SCORED_TOPIC,
    build_nurture_agent,
    build_outreach_agent,
    build_research_agent,
)
from leadflow.agents.prompts import DEFAULT_PRODUCT
from leadflow.agents.spec import Agent
from leadflow.agents.sql import (
    build_campaign_step,
    register_scoring,
    register_step,
    build_research_step,
)
from leadflow.agents.tools import build_campaign_tools, build_research_tools
from leadflow.functions.documents import get_array, get_string
from leadflow.functions.leads import get_lead_score, next_step
from leadflow.models import stand_ins
from leadflow.models.base import Model
from leadflow.models.stand_ins import stand_in
from leadflow.operators.inference import repartition_for_inference
from leadflow.sources.catalog import TableTopic, sql_literal
from leadflow.sources.tables import Tables
from leadflow.sources.topics import MESSAGES_PER_BATCH, FolderTopic, Topic
from leadflow.statuses import OK
from leadflow.storage import Location, RunFolder, output_folder, unique_name
from leadflow.streaming.agent_jobs import parse_published_messages
from leadflow.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
    await_queries,
)


@dataclass(frozen=True)
class TableJob:
    """Inserts the result of ``select`` into the ``target`` table as messages arrive in ``source``.

    Each micro-batch is registered as the temp view ``arrived``, and each entry in ``steps`` as a named
    view on top of it. If the query calls a ``model`` through a SQL function, the batch is repartitioned
    for inference.
    """

    name: str
    source: str
    target: str
    select: str
    steps: Mapping[str, Agent] = field(default_factory=dict)
    model: Model | None = None

    def start(
        self,
        tables: Mapping[str, Topic],
        checkpoints: Location,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        def insert_batch(batch_df: DataFrame, batch_name: str) -> None:
            # Each query has its own session, so these view names cannot collide with another job's.
            session = batch_df.sparkSession
            (
                repartition_for_inference(batch_df, self.model)
                if self.model
                else batch_df
            ).createOrReplaceTempView("arrived")
            for name, agent in self.steps.items():
                register_step(session, name, agent, "arrived")
            tables[self.target].publish(
                session.sql(self.select), f"{self.name}-{batch_name}"
            )

        checkpoint = checkpoints / self.name
        batch_sizes = [self.model.calls_per_batch if self.model else MESSAGES_PER_BATCH]
        for name, agent in self.steps.items():
            batch_sizes.append(agent.batch_size)
            if agent.tools:
                agent.tools.keep_in(checkpoint / f"tools-{name}")
        return start_stream(
            tables[self.source].stream(checkpoint, min(batch_sizes)),
            insert_batch,
            checkpoint,
            trigger,
        )


def research_table_job(agent: Agent) -> TableJob:
    return TableJob(
        "research-table",
        INCOMING_TOPIC,
        RESEARCHED_TOPIC,
        "SELECT * FROM research_lead",
        {"research_lead": build_research_step(agent)},
    )


def scoring_table_job(
    spark: SparkSession, model: Model, product: str = DEFAULT_PRODUCT
) -> TableJob:
    register_scoring(spark, model, "score_lead", product)
    select_sql = """
        SELECT message_id, produced_at, scored.payload AS raw_data, 'scoring' AS agent, scored.status
        FROM (SELECT message_id, produced_at, score_lead_result(raw_data) AS scored FROM arrived)
    """
    return TableJob(
        "scoring-table", RESEARCHED_TOPIC, SCORED_TOPIC, select_sql, model=model
    )


def campaign_table_job(agent: Agent) -> TableJob:
    """Build the job for the outreach or nurture agent, filtering out its empty results for the other route."""
    step_name = f"write_{agent.name}"
    select_sql = f"SELECT * FROM {step_name} WHERE raw_data <> ''"
    return TableJob(
        f"{agent.name}-table",
        SCORED_TOPIC,
        CAMPAIGNS_TOPIC,
        select_sql,
        {step_name: build_campaign_step(agent)},
    )


def _run_table_jobs(
    jobs: Sequence[TableJob], tables: Tables, archive_table: str, output_dir: str | None
) -> DataFrame:
    """Run jobs that share source and target tables over an archived topic, using a temporary database."""
    source, target = jobs[0].source, jobs[0].target
    folder = output_folder(tables.spark, output_dir, "tables")
    database = f"leadflow_{unique_name()}"
    # Both tables are external and stored outside the database directory, so dropping the database keeps their files.
    database_dir = RunFolder(tables.spark, "database")
    tables.spark.sql(
        f"CREATE DATABASE {database} LOCATION {sql_literal(database_dir.path)}"
    )
    try:
        catalog_tables = {
            source: TableTopic.declare_input(
                f"{database}.{source}", tables.location(archive_table)
            ),
            target: TableTopic.declare_output(f"{database}.{target}", folder / target),
        }
        await_queries(
            [job.start(catalog_tables, folder / "checkpoints") for job in jobs]
        )
    finally:
        tables.spark.sql(f"DROP DATABASE {database} CASCADE")
    inserted_df = parse_published_messages(FolderTopic(folder / target).read())
    return inserted_df.withColumn(
        "forwarded", F.when(F.col("status") != OK, F.col("payload"))
    )


def lead_research_table_job(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.research),
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the incoming leads through the ``research_lead`` step and return one row per inserted message.

    Unlike the agent job, this researches any value under ``lead_data`` and inserts the literal
    ``failed`` for a malformed message. ``forwarded`` holds the inserted payload when the status is not ``ok``.
    """
    tables = Tables(spark, data_dir)
    job = research_table_job(
        build_research_agent(model, build_research_tools(tables, with_person=False))
    )
    return _run_table_jobs([job], tables, "incoming_leads", output_dir).select(
        "message_id",
        "status",
        get_string("doc", "context").alias("context"),
        "forwarded",
        "payload",
    )


def lead_scoring_table_job(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.scoring),
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the researched leads through the ``score_lead`` function and return one row per inserted message.

    A message that cannot be scored is replaced by its error code (``broken_json``, ``lead_not_object`` or
    ``no_context``), and one without a form passes through unchanged. In both cases ``forwarded`` holds the payload.
    """
    job = scoring_table_job(spark, model)
    return _run_table_jobs(
        [job], Tables(spark, data_dir), "researched_leads", output_dir
    ).select(
        "message_id",
        "status",
        "forwarded",
        get_lead_score().alias("score"),
        next_step().alias("next_step"),
        "payload",
    )


def email_campaigns_table_job(
    spark: SparkSession,
    data_dir: str,
    outreach_model: Model = stand_in(stand_ins.outreach),
    nurture_model: Model = stand_in(stand_ins.repeated_outreach),
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the scored leads through both campaign steps into one table, with one row per message and agent.

    Each step reads every message and filters out those on another route. Unroutable messages, with status
    ``error`` or ``passthrough``, are therefore inserted by both. An ``ok`` row includes the email count
    and the first email.
    """
    tables = Tables(spark, data_dir)
    tools = build_campaign_tools(tables, with_person=False)
    jobs = [
        campaign_table_job(build_outreach_agent(outreach_model, tools)),
        campaign_table_job(build_nurture_agent(nurture_model, tools)),
    ]
    return _run_table_jobs(jobs, tables, "scored_leads", output_dir).select(
        "message_id",
        "agent",
        "status",
        F.array_size(get_array("doc", "emails")).alias("email_count"),
        get_string("doc", "emails[0].to").alias("recipient"),
        get_string("doc", "emails[0].body").alias("body"),
        "payload",
    )


def outreach_between_topics(
    tables: Tables,
    scored_topic: Topic,
    campaign_topic: Topic,
    model: Model = stand_in(stand_ins.outreach),
) -> DataFrame:
    """Generate outreach from ``scored_topic`` into ``campaign_topic``, registering both under those names in SQL.

    Returns each distinct payload in the campaign topic with its first email and ``messages`` count. Only the payload
    is required, so broker topics work too. Failures are not inserted, and both SQL names are session-scoped.
    """
    agent = build_outreach_agent(model, build_campaign_tools(tables, with_person=False))
    scored_topic.name_in_sql("scored_topic")
    register_step(
        tables.spark, "write_outreach", build_campaign_step(agent), "scored_topic"
    )
    outreach_df = tables.spark.sql(
        f"SELECT * FROM write_outreach WHERE status = '{OK}' AND raw_data <> ''"
    )
    campaign_topic.publish(outreach_df, f"sql-{unique_name()}")
    campaign_topic.name_in_sql("campaign_topic")
    return tables.spark.sql("""
        SELECT get_json_object(raw_data, '$.emails[0].to') AS recipient,
            get_json_object(raw_data, '$.emails[0].body') AS body,
            count(*) AS messages,
            raw_data
        FROM campaign_topic
        GROUP BY raw_data
    """)
