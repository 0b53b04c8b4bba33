"""CLI commands that run agents as streaming jobs, SQL queries or backfills."""

from __future__ import annotations

import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from leadflow.agents.hotels import build_hotel_agent
from leadflow.agents.leads import (
    INCOMING_TOPIC,
    ROUTES,
    LeadChain,
    honouring_opt_outs,
    build_nurture_agent,
    build_outreach_agent,
    build_research_agent,
    build_scoring_agent,
)
from leadflow.agents.prompts import DEFAULT_PRODUCT
from leadflow.agents.spec import Agent
from leadflow.agents.sql import build_lead_step_runner
from leadflow.agents.tools import (
    DECLARED_TOOLS,
    build_campaign_tools,
    build_hotel_tools,
    build_research_tools,
)
from leadflow.cli.options import (
    add_model_options,
    add_table_options,
    add_trigger_options,
    build_broker_topic,
    resolve_model,
    resolve_trigger,
)
from leadflow.models import stand_ins
from leadflow.models.base import Model
from leadflow.models.stand_ins import stand_in
from leadflow.plans.backfill import Backfill
from leadflow.plans.campaigns import run_campaigns
from leadflow.sources.call_log import CallLog
from leadflow.sources.catalog import TableTopic
from leadflow.sources.tables import Tables
from leadflow.sources.topics import EARLIEST, LATEST, FolderTopic, Topic
from leadflow.storage import Location, unique_name
from leadflow.streaming.runner import AgentRunner, get_topic_names
from leadflow.streaming.runtime import await_queries
from leadflow.streaming.table_jobs import (
    campaign_table_job,
    research_table_job,
    scoring_table_job,
)

_LEAD_AGENTS = LeadChain._fields
_STUB_MODELS = {
    "research": stand_ins.research,
    "scoring": stand_ins.scoring,
    "outreach": stand_ins.outreach,
    "nurture": stand_ins.nurture,
    "hotel": stand_ins.hotel_report,
}


def _add_agent_options(command: ArgumentParser) -> None:
    add_table_options(command)
    add_model_options(command)
    command.add_argument(
        "--product", default=DEFAULT_PRODUCT, help="what is being sold, for the prompts"
    )


def _add_opt_out_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--honour-opt-outs",
        action="store_true",
        help="write no campaign for people who unsubscribed",
    )


def _add_topic_options(command: ArgumentParser) -> None:
    _add_agent_options(command)
    _add_opt_out_options(command)
    backend_group = command.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--topics", help="folder with one subfolder per topic")
    backend_group.add_argument(
        "--broker",
        metavar="PROPERTIES",
        help="client properties file of a Kafka broker",
    )
    command.add_argument(
        "--producer-properties", help="other client properties for writing"
    )


def _add_stream_options(command: ArgumentParser) -> None:
    _add_topic_options(command)
    command.add_argument(
        "--checkpoints", required=True, help="folder for the positions of the streams"
    )
    add_trigger_options(command)


def _resolve_topic(
    spark: SparkSession, options: Namespace, name: str, start: str | None = None
) -> Topic:
    if options.broker:
        return build_broker_topic(spark, options, name, start or LATEST)
    return FolderTopic(Location(spark, options.topics) / name, start or EARLIEST)


def _model(options: Namespace, agent_name: str) -> Model:
    model = (
        stand_in(_STUB_MODELS[agent_name])
        if options.stand_in
        else resolve_model(options, agent_name)
    )
    if model is None:
        raise SystemExit("choose a model with --hosted, --model or --stand-in")
    return model


def _agents(options: Namespace, tables: Tables, names: Sequence[str]) -> list[Agent]:
    """Build agents from built-in names, ``chain`` (all four lead agents) or custom ``module:function`` factories."""
    names = [
        agent_name
        for name in names
        for agent_name in (_LEAD_AGENTS if name == "chain" else [name])
    ]
    # All lead agents in a command share a single copy of the lookup tables.
    tools = (
        build_campaign_tools(tables)
        if ROUTES.keys() & names
        else build_research_tools(tables)
    )
    apply_opt_outs = (
        honouring_opt_outs
        if getattr(options, "honour_opt_outs", False)
        else lambda agent: agent
    )
    builtin_factories = {
        "research": lambda model: build_research_agent(
            model, tools.only(*DECLARED_TOOLS["research"]), options.product
        ),
        "scoring": lambda model: build_scoring_agent(model, options.product),
        "outreach": lambda model: apply_opt_outs(
            build_outreach_agent(model, tools, options.product)
        ),
        "nurture": lambda model: apply_opt_outs(
            build_nurture_agent(model, tools, options.product)
        ),
        "hotel": lambda model: build_hotel_agent(model, build_hotel_tools(tables)),
    }
    agents = []
    for name in names:
        if name in builtin_factories:
            agents.append(builtin_factories[name](_model(options, name)))
        elif ":" in name:
            agents += pkgutil.resolve_name(name)(tables)
        else:
            raise SystemExit(
                f"unknown agent {name!r}; choose chain, {', '.join(builtin_factories)} or module:function"
            )
    return agents


def _add_agents_args(command: ArgumentParser) -> None:
    choices = (
        f"{', '.join(_STUB_MODELS)}, chain, or MODULE:FUNCTION from Tables to agents"
    )
    command.add_argument("agents", nargs="+", help=choices)
    _add_stream_options(command)
    command.add_argument(
        "--start",
        choices=(EARLIEST, LATEST),
        help="default: latest on a broker, else earliest",
    )
    command.add_argument(
        "--dead-letters",
        metavar="TOPIC",
        help="send failed messages here instead of onward",
    )
    command.add_argument(
        "--repair-replies",
        action="store_true",
        help="accept JSON inside a code fence or prose",
    )
    command.add_argument(
        "--echo", action="store_true", help="print every message that is received"
    )
    command.add_argument(
        "--call-log",
        metavar="FOLDER",
        help="append every call to this folder's model_calls",
    )


def _run_agents(spark: SparkSession, options: Namespace) -> None:
    """Run agents as streaming queries."""
    agents = _agents(options, Tables(spark, options.tables), options.agents)
    if options.dead_letters:
        agents = [replace(agent, dead_letters=options.dead_letters) for agent in agents]
    if options.repair_replies:
        agents = [replace(agent, repairs_replies=True) for agent in agents]
    topics = {
        name: _resolve_topic(spark, options, name, options.start)
        for name in get_topic_names(agents)
    }
    call_log = CallLog(Location(spark, options.call_log)) if options.call_log else None
    runner = AgentRunner(
        agents, topics, Location(spark, options.checkpoints), options.echo, call_log
    )
    if options.once:
        runner.catch_up()
    else:
        await_queries(runner.start(resolve_trigger(options)))


def _add_table_job_args(command: ArgumentParser) -> None:
    command.add_argument("step", choices=_LEAD_AGENTS)
    _add_stream_options(command)


def _run_table_job(spark: SparkSession, options: Namespace) -> None:
    """Run one lead pipeline step from its source table to its target table."""
    if options.step == "scoring":
        job = scoring_table_job(spark, _model(options, "scoring"), options.product)
    else:
        [agent] = _agents(options, Tables(spark, options.tables), [options.step])
        job = (
            research_table_job(agent)
            if options.step == "research"
            else campaign_table_job(agent)
        )

    def register_table(name: str) -> Topic:
        if options.broker:
            topic = build_broker_topic(spark, options, name, EARLIEST)
            topic.name_in_sql(name)
            return topic
        declare = (
            TableTopic.declare_input
            if name == INCOMING_TOPIC
            else TableTopic.declare_output
        )
        return declare(name, Location(spark, options.topics) / name)

    tables = {name: register_table(name) for name in (job.source, job.target)}
    await_queries(
        [
            job.start(
                tables, Location(spark, options.checkpoints), resolve_trigger(options)
            )
        ]
    )


def _add_sql_args(command: ArgumentParser) -> None:
    command.add_argument(
        "query",
        help="a SELECT, in which a step is called as research_lead(TABLE(input))",
    )
    command.add_argument(
        "--read",
        nargs="+",
        default=[],
        metavar="TOPIC",
        help="topics that the query names",
    )
    command.add_argument(
        "--insert-into",
        metavar="TOPIC",
        help="publish the result's messages instead of showing them",
    )
    _add_topic_options(command)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query over tables and topics, exposing the lead steps as table-valued functions."""
    tables = Tables(spark, options.tables)
    tables.name_in_sql()
    for name in options.read:
        _resolve_topic(spark, options, name).name_in_sql(name)
    result_df = build_lead_step_runner(
        spark, LeadChain(*_agents(options, tables, _LEAD_AGENTS))
    ).sql(options.query)
    if options.insert_into:
        _resolve_topic(spark, options, options.insert_into).publish(
            result_df, f"sql-{unique_name()}"
        )
    else:
        result_df.show()


def _add_campaigns_args(command: ArgumentParser) -> None:
    command.add_argument(
        "query", help="a SELECT over the tables that gives each lead's JSON as raw_data"
    )
    command.add_argument("--output", required=True, help="new folder for the results")
    _add_agent_options(command)
    _add_opt_out_options(command)


def _run_campaigns(spark: SparkSession, options: Namespace) -> None:
    """Research, score and generate campaigns for the leads selected by a query."""
    tables = Tables(spark, options.tables)
    tables.name_in_sql()
    chain = LeadChain(*_agents(options, tables, _LEAD_AGENTS))
    run_campaigns(
        spark, options.query, chain, "campaigns", Location(spark, options.output)
    ).show()


def _add_backfill_args(command: ArgumentParser) -> None:
    _add_agent_options(command)
    command.add_argument("--output", required=True, help="folder of the daily tables")
    command.add_argument(
        "--first-day", type=date.fromisoformat, help="default: from the beginning"
    )
    command.add_argument(
        "--last-day", type=date.fromisoformat, help="included; default: to the end"
    )


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the daily tables from historical leads."""
    tables = Tables(spark, options.tables)
    backfill = Backfill(Location(spark, options.output))
    chain = LeadChain(*_agents(options, tables, _LEAD_AGENTS))
    backfill.run(
        tables.read("incoming_leads"), chain, options.first_day, options.last_day
    )
    backfill.account().orderBy("produced_on", ascending=False).show()


COMMANDS = {
    "agents": (_add_agents_args, _run_agents),
    "table-job": (_add_table_job_args, _run_table_job),
    "sql": (_add_sql_args, _run_sql),
    "campaigns": (_add_campaigns_args, _run_campaigns),
    "backfill": (_add_backfill_args, _run_backfill),
}
