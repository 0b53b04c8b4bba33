"""Batch backfill of the lead history, using the same agents as the streaming chain."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.agents.leads import LeadChain, lead_chain
from leadflow.agents.spec import Agent
from leadflow.agents.tools import build_research_tools
from leadflow.functions.documents import get_array, with_parsed_json
from leadflow.functions.leads import invalid_lead_reason
from leadflow.functions.text import digest
from leadflow.functions.times import to_utc_date
from leadflow.models.base import LeadModels
from leadflow.models.stand_ins import LEAD_CHAIN
from leadflow.operators.frames import union_all
from leadflow.operators.joins import lookup_join
from leadflow.session import run_concurrently
from leadflow.sources.outputs import DailyTable, UpsertTable
from leadflow.sources.tables import (
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    Tables,
    parse_messages,
)
from leadflow.statuses import OK
from leadflow.storage import Location, output_folder, pinned, unique_name

DUPLICATE = "duplicate"

_COUNT_COLUMNS = (
    "rejected",
    "duplicates",
    "outreach",
    "nurture",
    "evaluated",
    "emails",
)


class DeduplicationIndex:
    """Persistent index of the lowest ``message_id`` per payload digest in an append-only history.

    Duplicates are detected across all days, so a day's result does not depend on the backfill range.
    """

    def __init__(self, folder: Location):
        self._firsts = UpsertTable(
            folder / "texts", "digest string, first_id bigint", ["digest"]
        )
        self._days = UpsertTable(
            folder / "days", "produced_on date, count bigint", ["produced_on"]
        )

    def update(self, history: DataFrame) -> None:
        """Index the days that are new or have new messages. Only timestamps are read for unchanged days."""
        daily_counts = history.groupBy(
            to_utc_date("produced_at").alias("produced_on")
        ).count()
        changed_counts = pinned(daily_counts.subtract(self._days.read()))
        days = [row.produced_on for row in changed_counts.collect()]
        if not days:
            return
        messages = history.where(
            _date_range_filter(min(days), max(days))
            & to_utc_date("produced_at").isin(days)
        )
        entries = messages.select(
            digest("raw_data").alias("digest"), F.col("message_id").alias("first_id")
        ).dropna()
        # The merge is idempotent and safe to retry, so mark the days as indexed last.
        load_id = unique_name()
        self._firsts.merge(pinned(self._lowest(entries)), load_id, self._lowest)
        self._days.upsert(changed_counts, load_id)

    def marked(self, messages: DataFrame) -> DataFrame:
        """Add an ``is_first`` flag for the first occurrence of each payload; null if there is no payload."""
        messages = pinned(messages.withColumn("digest", digest("raw_data")))
        with_first_id = lookup_join(
            messages, self._firsts.rows_for(messages, "digest"), "digest"
        )
        return with_first_id.select(
            *MESSAGE_COLUMNS, F.expr("message_id = first_id AS is_first")
        )

    @staticmethod
    def _lowest(entries: DataFrame) -> DataFrame:
        return entries.groupBy("digest").agg(F.min("first_id").alias("first_id"))


class Backfill:
    """Backfill job that writes three daily tables, which together cover every incoming message.

    ``set_aside`` holds invalid leads, duplicates and leads on which an agent failed, each with
    its original payload and the ``cause``. Every other lead is written to
    ``evaluations`` and, unless it was disqualified, to ``campaigns``.
    """

    def __init__(self, folder: Location):
        self._spark = folder.spark
        self.set_aside = DailyTable(
            folder / "set-aside", f"{MESSAGE_SCHEMA}, cause string"
        )
        self.evaluations = DailyTable(folder / "evaluations", MESSAGE_SCHEMA)
        self.campaigns = DailyTable(
            folder / "campaigns", f"{MESSAGE_SCHEMA}, agent string"
        )
        self.first_copies = DeduplicationIndex(folder / "first-copies")

    def run(
        self,
        history: DataFrame,
        chain: LeadChain,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> None:
        """Process ``first_day`` through ``last_day`` (all days by default), overwriting only those days."""
        self.first_copies.update(history)
        messages = parse_messages(
            self.first_copies.marked(
                history.where(_date_range_filter(first_day, last_day))
            )
        )
        cause = F.coalesce(invalid_lead_reason(), F.when(~F.col("is_first"), DUPLICATE))
        messages = pinned(messages.select(*MESSAGE_COLUMNS, cause.alias("cause")))
        days = [
            row[0]
            for row in messages.select(to_utc_date("produced_at")).distinct().collect()
        ]
        succeeded = F.col("status") == OK

        researched = _run_agent(chain.research, messages.where("cause IS NULL"))
        scored = _run_agent(chain.scoring, researched.where(succeeded))
        agent_tasks = [
            partial(_run_agent, agent, scored.where(succeeded))
            for agent in (chain.outreach, chain.nurture)
        ]
        campaigns = union_all(run_concurrently(self._spark, *agent_tasks))
        failures = union_all([researched, scored, campaigns]).where(~succeeded)
        failures = failures.select(
            "message_id", F.concat_ws(": ", "agent", "cause").alias("cause")
        )

        outputs = {
            self.set_aside: union_all(
                [
                    messages.where("cause IS NOT NULL"),
                    messages.drop("cause").join(failures, "message_id"),
                ]
            ),
            self.evaluations: scored.join(failures, "message_id", "left_anti").select(
                *MESSAGE_COLUMNS
            ),
            self.campaigns: campaigns.where(succeeded).select(
                *MESSAGE_COLUMNS, "agent"
            ),
        }
        write_tasks = [
            partial(
                table.replace_days,
                df.withColumn("produced_on", to_utc_date("produced_at")),
                days,
            )
            for table, df in outputs.items()
        ]
        run_concurrently(self._spark, *write_tasks)

    def account(self) -> DataFrame:
        """Return daily message counts by outcome, computed from the output tables."""
        campaigns = with_parsed_json(self.campaigns.read(), "doc", F.col("raw_data"))
        outcome_counts = [
            self.set_aside.read().selectExpr(
                "produced_on",
                f"int(cause <> '{DUPLICATE}') AS rejected",
                f"int(cause = '{DUPLICATE}') AS duplicates",
            ),
            self.evaluations.read().selectExpr("produced_on", "1 AS evaluated"),
            campaigns.withColumn(
                "emails", F.array_size(get_array("doc", "emails"))
            ).selectExpr(
                "produced_on",
                "int(agent = 'outreach') AS outreach",
                "int(agent = 'nurture') AS nurture",
                "emails",
            ),
        ]
        return (
            union_all(outcome_counts)
            .fillna(0)
            .groupBy("produced_on")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
            .selectExpr(
                "produced_on",
                "rejected + duplicates + evaluated AS messages",
                "rejected",
                "duplicates",
                "outreach",
                "nurture",
                "evaluated - outreach - nurture AS disqualified",
                "emails",
            )
        )


def _run_agent(agent: Agent, messages: DataFrame) -> DataFrame:
    return pinned(agent.process(messages))


def _date_range_filter(first_day: date | None, last_day: date | None) -> Column:
    """Build an inclusive date range filter directly on ``produced_at`` to allow predicate pushdown."""
    condition = F.lit(True)
    if first_day:
        condition &= F.col("produced_at") >= datetime.combine(first_day, time(), UTC)
    if last_day:
        condition &= F.col("produced_at") < datetime.combine(
            last_day + timedelta(days=1), time(), UTC
        )
    return condition


def lead_to_campaign_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    models: LeadModels = LEAD_CHAIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill incoming leads into daily tables and return a reconciliation report.

    Returns one row per day. ``messages`` is the sum of ``rejected``, ``duplicates``, ``outreach``,
    ``nurture`` and ``disqualified``, and ``emails`` is the number of emails stored.

    The campaign agents get only the CRM and company tools, because the current home page and posts
    say little about a historical lead.
    """
    tables = Tables(spark, data_dir)
    backfill = Backfill(output_folder(spark, output_dir, "backfill"))
    chain = lead_chain(models, build_research_tools(tables, with_person=False))
    backfill.run(tables.read("incoming_leads"), chain, first_day, last_day)
    return backfill.account()
