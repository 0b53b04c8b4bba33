"""CLI commands for data movement, monitoring and table maintenance. None of them call a model."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from leadflow.cli.options import (
    add_table_options,
    add_trigger_options,
    build_broker_topic,
    resolve_trigger,
)
from leadflow.plans.erasure import erase
from leadflow.plans.master_data import CrmMirror, LeadMaster
from leadflow.sources.tables import SCHEMAS, Tables
from leadflow.sources.topics import EARLIEST, LATEST, FolderTopic, file_stream_options
from leadflow.storage import Location
from leadflow.streaming.deduplication import RedeliveryDeduplicator
from leadflow.streaming.lateness import bounded_failure_shares, bounded_route_counts
from leadflow.streaming.lead_files import LeadFileLoader
from leadflow.streaming.monitors import FailureAlerts, ReplyTracker, RouteCounts
from leadflow.streaming.people import CampaignCooldown, GuestSessions, LatestEvaluations
from leadflow.streaming.preview import RoutePreview
from leadflow.streaming.relay import relay
from leadflow.streaming.runtime import await_queries

# Maps each stateful job name to its factory and the tables that define its input schemas.
_MONITORS = {
    "redeliveries": (RedeliveryDeduplicator, ["scored_leads"]),
    "route-counts": (RouteCounts, ["scored_leads"]),
    "latest-evaluations": (LatestEvaluations, ["scored_leads"]),
    "cooldown": (CampaignCooldown, ["scored_leads"]),
    "preview": (RoutePreview, ["scored_leads"]),
    "guest-sessions": (GuestSessions, ["hotel_requests"]),
    "failure-alerts": (FailureAlerts, ["model_calls"]),
    "replies": (ReplyTracker, ["hotel_requests", "model_calls"]),
    "bounded-routes": (bounded_route_counts, ["scored_leads"]),
    "bounded-failures": (bounded_failure_shares, ["model_calls"]),
}
_MONITORS_WITH_STATE_TTL = (
    "redeliveries",
    "route-counts",
    "failure-alerts",
    "replies",
    "bounded-routes",
    "bounded-failures",
)
_MASTER_TABLES = {
    "leads": (LeadMaster, "incoming_leads"),
    "crm": (CrmMirror, "crm_activities"),
}


def _add_monitor_args(command: ArgumentParser) -> None:
    command.add_argument("job", choices=_MONITORS)
    command.add_argument("inputs", nargs="+", help="a folder for each input of the job")
    command.add_argument(
        "--output", required=True, help="folder of the job's state and result"
    )
    command.add_argument(
        "--lateness-hours",
        type=float,
        help="bound the state by ignoring later rows; default: none",
    )
    add_trigger_options(command)


def _run_monitor(spark: SparkSession, options: Namespace) -> None:
    """Run a stateful streaming job over Parquet file sources."""
    job_factory, table_names = _MONITORS[options.job]
    if len(options.inputs) != len(table_names):
        raise SystemExit(
            f"{options.job} needs one input folder for each of: {', '.join(table_names)}"
        )
    if options.lateness_hours is not None:
        if options.job not in _MONITORS_WITH_STATE_TTL:
            raise SystemExit(
                f"--lateness-hours applies only to: {', '.join(_MONITORS_WITH_STATE_TTL)}"
            )
        job_factory = partial(
            job_factory, lateness=timedelta(hours=options.lateness_hours)
        )
    read_options = {**file_stream_options(), "recursiveFileLookup": "true"}
    streams = [
        spark.readStream.schema(SCHEMAS[table]).options(**read_options).parquet(path)
        for table, path in zip(table_names, options.inputs)
    ]
    job = job_factory(Location(spark, options.output))
    await_queries([job.start(*streams, resolve_trigger(options))])
    job.read().show()


def _add_relay_args(command: ArgumentParser) -> None:
    command.add_argument("direction", choices=("from-broker", "to-broker"))
    command.add_argument("topic")
    command.add_argument("folder")
    command.add_argument(
        "--broker", required=True, metavar="PROPERTIES", help="client properties file"
    )
    command.add_argument(
        "--producer-properties", help="other client properties for writing"
    )
    command.add_argument(
        "--checkpoint", required=True, help="folder for the position of the stream"
    )
    command.add_argument("--start", choices=(EARLIEST, LATEST), default=EARLIEST)
    add_trigger_options(command)


def _run_relay(spark: SparkSession, options: Namespace) -> None:
    """Copy a topic between a broker and a folder."""
    broker = build_broker_topic(spark, options, options.topic, options.start)
    folder = FolderTopic(Location(spark, options.folder), options.start)
    source, target = (
        (broker, folder) if options.direction == "from-broker" else (folder, broker)
    )
    await_queries(
        [
            relay(
                source,
                target,
                Location(spark, options.checkpoint),
                resolve_trigger(options),
            )
        ]
    )


def _add_ingest_args(command: ArgumentParser) -> None:
    command.add_argument(
        "export",
        help="folder with one subfolder, produced_on=YYYY-MM-DD, of text files per day",
    )
    command.add_argument(
        "--output", required=True, help="folder of the lead table and the quarantine"
    )
    add_trigger_options(command)


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Load exported lead files into a typed table."""
    loader = LeadFileLoader(Location(spark, options.output))
    await_queries(
        loader.start(Location(spark, options.export), resolve_trigger(options))
    )


def _add_merge_args(command: ArgumentParser) -> None:
    command.add_argument("table", choices=_MASTER_TABLES)
    command.add_argument("input", help="Parquet rows of the load")
    command.add_argument(
        "--load", required=True, help="name of the load; a known name is skipped"
    )
    command.add_argument("--output", required=True, help="folder of the stored table")


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge an incremental load into the lead master or the CRM mirror."""
    table_cls, source_table = _MASTER_TABLES[options.table]
    updates_df = spark.read.schema(SCHEMAS[source_table]).parquet(
        options.input, recursiveFileLookup=True
    )
    applied = table_cls(Location(spark, options.output)).merge(updates_df, options.load)
    print(f"load {options.load}: {'applied' if applied else 'was applied before'}")


def _add_erase_args(command: ArgumentParser) -> None:
    command.add_argument("addresses", help="Parquet table with a column email")
    add_table_options(command)
    command.add_argument(
        "--output",
        required=True,
        help="new folder for the remaining rows and the account",
    )


def _run_erase(spark: SparkSession, options: Namespace) -> None:
    """Write a copy of the tables, excluding records for the listed email addresses."""
    emails_df = spark.read.parquet(options.addresses)
    audit_df = erase(
        Tables(spark, options.tables), emails_df, Location(spark, options.output)
    )
    audit_df.groupBy("source_table").sum("removed_rows").show()


COMMANDS = {
    "monitor": (_add_monitor_args, _run_monitor),
    "relay": (_add_relay_args, _run_relay),
    "ingest": (_add_ingest_args, _run_ingest),
    "merge": (_add_merge_args, _run_merge),
    "erase": (_add_erase_args, _run_erase),
}
