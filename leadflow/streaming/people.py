"""Stateful per-person streaming jobs: evaluations, campaign cooldowns and browsing sessions.

The email key can be heavily skewed, and a per-key state function would process a hot key in a single
task. Each job therefore pre-aggregates a micro-batch with map-side operators and merges the result
into a persisted state table, which survives restarts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions.chat import coalesce_to_empty_array
from leadflow.functions.hotels import guest_email, extract_hotel_id
from leadflow.functions.leads import (
    is_campaign_eligible,
    lead_email,
    get_lead_score,
    next_step,
)
from leadflow.functions.times import floor_timestamp, to_micros, micros_between
from leadflow.operators.frames import union_all
from leadflow.operators.joins import lookup_join
from leadflow.operators.ranking import collect_by_rank, top_per_key
from leadflow.sources.outputs import AppendTable, UpsertTable
from leadflow.sources.tables import Tables, extract_leads, extract_hotel_requests
from leadflow.storage import Location, pinned
from leadflow.streaming.replay import DELIVERIES, replayed
from leadflow.streaming.runtime import AVAILABLE_NOW_TRIGGER, Trigger, start_stream


class LatestEvaluations:
    """Tracks each person's two latest evaluations to show who moved between nurture and outreach."""

    _EVALUATION = (
        "struct<produced_at:timestamp,message_id:bigint,score:int,next_step:string>"
    )

    def __init__(self, folder: Location):
        self._checkpoint = folder / "checkpoint"
        self._people = UpsertTable(
            folder / "output",
            f"email string, newest array<{self._EVALUATION}>, evaluations bigint",
            ["email"],
        )

    def start(
        self, messages: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        evaluation = F.struct(
            "produced_at",
            "message_id",
            get_lead_score().alias("score"),
            next_step().alias("next_step"),
        )
        evaluations = extract_leads(messages).select(
            lead_email().alias("email"), evaluation.alias("evaluation")
        )
        valid_df = evaluations.where(
            "email IS NOT NULL AND evaluation.score IS NOT NULL"
        )
        return start_stream(valid_df, self._merge, self._checkpoint, trigger)

    def read(self) -> DataFrame:
        return self._people.read().selectExpr(
            "email",
            *[
                f"newest[0].{name} AS {name}"
                for name in ("message_id", "produced_at", "score", "next_step")
            ],
            "get(newest, 1).score AS previous_score",
            "get(newest, 1).next_step AS previous_step",
            "evaluations",
        )

    def _merge(self, batch_df: DataFrame, batch_name: str) -> None:
        batch_df = pinned(batch_df)
        latest_df = top_per_key(batch_df, ["email"], [F.desc("evaluation")], 2)
        latest_df = latest_df.selectExpr("email", "array(evaluation) AS newest")
        counts = batch_df.groupBy("email").agg(F.count("*").alias("evaluations"))
        merged_df = (
            union_all([latest_df, counts, self._people.rows_for(counts, "email")])
            .groupBy("email")
            .agg(
                F.expr(
                    "slice(sort_array(flatten(collect_list(newest)), false), 1, 2) AS newest"
                ),
                F.sum("evaluations").alias("evaluations"),
            )
        )
        self._people.upsert(merged_df, batch_name)


class CampaignCooldown:
    """Allows a campaign only if the person's previous one started at least ``wait`` earlier.

    Leads are processed in micro-batch arrival order, then by ``message_id``. Decisions are final.
    """

    _SEND = "struct<message_id:bigint,produced_at:timestamp>"

    def __init__(
        self,
        folder: Location,
        wait: timedelta = timedelta(hours=168),
        leads_per_pass: int = 32,
    ):
        self._checkpoint = folder / "checkpoint"
        self._decisions = AppendTable(
            folder / "output",
            "message_id bigint, email string, decision string, blocked_by bigint",
        )
        self._last_sends = UpsertTable(
            folder / "last-sends", f"email string, sends array<{self._SEND}>", ["email"]
        )
        self._wait = wait
        self._leads_per_pass = leads_per_pass

    def start(
        self, messages: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        eligible_df = extract_leads(messages).where(is_campaign_eligible())
        leads = eligible_df.select(
            lead_email().alias("email"),
            F.struct("message_id", "produced_at").alias("lead"),
        )
        return start_stream(
            leads.dropna(subset=["email"]), self._decide, self._checkpoint, trigger
        )

    def read(self) -> DataFrame:
        return self._decisions.read().drop("delivery")

    def _decide(self, batch_df: DataFrame, batch_name: str) -> None:
        if self._last_sends.has(batch_name):
            return
        leads = pinned(batch_df)
        state_df = self._sends(leads)
        # A campaign from an earlier batch is first in the array and applies regardless of its id.
        latest_send_id = F.expr(
            "try_element_at(filter(sends.message_id, id -> id <= lead.message_id), -1)"
        )
        active_send_id = F.coalesce(latest_send_id, F.expr("sends[0].message_id"))
        decisions = lookup_join(leads, state_df, "email").withColumn(
            "blocked_by", F.nullif(active_send_id, "lead.message_id")
        )
        decision = (
            F.when(F.isnull("blocked_by"), "send")
            .otherwise("suppress")
            .alias("decision")
        )
        # Write the state last so that a retried batch starts from the same state.
        self._decisions.append(
            decisions.select("lead.message_id", "email", decision, "blocked_by"),
            batch_name,
        )
        self._last_sends.upsert(
            state_df.selectExpr("email", "slice(sends, -1, 1) AS sends"), batch_name
        )

    def _may_follow(self, sends: Column, lead: Column) -> Column:
        elapsed_micros = micros_between(
            F.try_element_at(sends, F.lit(-1))["produced_at"], lead["produced_at"]
        )
        return F.coalesce(elapsed_micros >= to_micros(self._wait), F.lit(True))

    def _sends(self, leads: DataFrame) -> DataFrame:
        """Return the ``sends`` array per ``email``: the last stored campaign, then those started in this batch.

        Each decision depends on the previous one, so a pass folds over a person's first few pending
        leads in order. One pass covers almost every key. For hot keys, the leads blocked by the latest
        campaign are filtered out in bulk and another pass runs, which starts at least one more campaign
        if any leads remain.
        """

        def append_if_allowed(sends: Column, lead: Column) -> Column:
            return F.when(
                self._may_follow(sends, lead), F.array_append(sends, lead)
            ).otherwise(sends)

        state_df = self._last_sends.rows_for(leads, "email")
        prior_sends = coalesce_to_empty_array("sends").cast(f"array<{self._SEND}>")
        queue = coalesce_to_empty_array("queue")
        state_updates = {
            "sends": F.aggregate(queue, prior_sends, append_if_allowed),
            "has_more": F.size(queue) == self._leads_per_pass,
        }
        pending_leads, completed_dfs = leads, []
        while True:
            next_leads = top_per_key(
                pending_leads, ["email"], [F.asc("lead")], self._leads_per_pass
            )
            queues = next_leads.groupBy("email").agg(
                collect_by_rank("lead").alias("queue")
            )
            # Use a full outer join: a person may have no state yet, or no pending leads left.
            state_df = pinned(
                queues.join(state_df, "email", "full")
                .withColumns(state_updates)
                .drop("queue")
            )
            completed_dfs.append(state_df.where("NOT has_more"))
            state_df = state_df.where("has_more").drop("has_more")
            if state_df.isEmpty():
                return union_all(completed_dfs).drop("has_more")
            # Force a sort-merge join. Spark underestimates the size of a checkpointed batch and would
            # broadcast its leads through the driver on every pass.
            hot_keys = state_df.hint("merge")
            if len(completed_dfs) == 1:
                leads = pinned(lookup_join(leads, hot_keys, "email", how="left_semi"))
            leads_with_sends = lookup_join(leads, hot_keys, "email", how="inner")
            pending_leads = leads_with_sends.where(
                self._may_follow(F.col("sends"), F.col("lead"))
            ).drop("sends")


class GuestSessions:
    """Sessionizes each guest's hotel views. A session ends after more than ``gap`` of inactivity.

    The table holds one row per session and hotel. A late view may extend a session backwards or
    merge two sessions; the superseded session's rows are then tombstoned with zero ``requests``.
    """

    _KEYS = ("guest_email", "session_start", "hotel_id")

    def __init__(self, folder: Location, gap: timedelta = timedelta(minutes=30)):
        self._checkpoint = folder / "checkpoint"
        self._views = UpsertTable(
            folder / "output",
            "guest_email string, session_start timestamp, hotel_id string, requests bigint, "
            "last struct<produced_at:timestamp,message_id:bigint>",
            self._KEYS,
        )
        self._gap = gap

    def start(
        self, messages: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        views = extract_hotel_requests(messages).select(
            guest_email().alias("guest_email"),
            extract_hotel_id().alias("hotel_id"),
            "produced_at",
            "message_id",
        )
        return start_stream(
            views.dropna(subset=["guest_email"]), self._merge, self._checkpoint, trigger
        )

    def read(self) -> DataFrame:
        return (
            self._views.read()
            .where("requests > 0")
            .groupBy("guest_email", "session_start")
            .agg(
                F.max("last.produced_at").alias("session_end"),
                F.sum("requests").alias("requests"),
                F.count("hotel_id").alias("hotels_viewed"),
                F.max_by("hotel_id", "last").alias("last_hotel_id"),
            )
        )

    def _merge(self, batch_df: DataFrame, batch_name: str) -> None:
        # The "stretch" column identifies a segment known to lie within one session: either a stored
        # session, or the new views in one gap-sized time bucket. Even a hot key therefore has at most
        # two segments per bucket.
        batch_df = pinned(batch_df)
        bucket_start = floor_timestamp("produced_at", self._gap)
        new_views = batch_df.select(
            "guest_email",
            "hotel_id",
            F.struct(
                F.lit(False).alias("is_stored"), bucket_start.alias("start")
            ).alias("stretch"),
            F.col("produced_at").alias("first_at"),
            F.struct("produced_at", "message_id").alias("last"),
            F.lit(1).alias("requests"),
        )
        stored_views = self._views.rows_for(batch_df, "guest_email").where(
            "requests > 0"
        )
        stored_views = stored_views.selectExpr(
            "guest_email",
            "hotel_id",
            "struct(true AS is_stored, session_start AS start) AS stretch",
            "session_start AS first_at",
            "last",
            "requests",
        )
        views = union_all([new_views, stored_views])
        changed_views = lookup_join(
            views, self._changed_sessions(views), "guest_email", "stretch", how="inner"
        ).selectExpr(
            "guest_email",
            "hotel_id",
            """stack(2,
                session_start, requests, last,
                if(stretch.is_stored, stretch.start, NULL), 0L, NULL
            ) AS (session_start, requests, last)""",
        )
        updates = (
            changed_views.dropna(subset=["session_start"])
            .groupBy(*self._KEYS)
            .agg(F.sum("requests").alias("requests"), F.max("last").alias("last"))
        )
        self._views.upsert(updates, batch_name)

    def _changed_sessions(self, views: DataFrame) -> DataFrame:
        """Return the ``session_start`` of each segment, for sessions that contain a new view."""
        guest_window = Window.partitionBy("guest_email").orderBy("first_at", "stretch")
        session_window = Window.partitionBy("guest_email", "session_start")
        max_prior_end = F.max("last_at").over(
            guest_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.coalesce(
            micros_between(max_prior_end, "first_at") > to_micros(self._gap),
            F.lit(True),
        )
        return (
            views.groupBy("guest_email", "stretch")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last.produced_at").alias("last_at"),
            )
            .withColumn("opened_at", F.when(is_new_session, F.col("first_at")))
            .withColumn("session_start", F.max("opened_at").over(guest_window))
            .withColumn(
                "unchanged", F.bool_and("stretch.is_stored").over(session_window)
            )
            .where("NOT unchanged")
            .select("guest_email", "stretch", "session_start")
        )


def stream_latest_evaluation(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream the scored leads and return each person's current and previous evaluation.

    Returns one row per normalized email. Only evaluations with a valid score count, and they are
    ordered by event time rather than arrival time.
    """
    return replayed(
        LatestEvaluations,
        Tables(spark, data_dir).read("scored_leads"),
        deliveries=deliveries,
    )


def stream_campaign_cooldown(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream the scored leads and decide whether each eligible lead may start a campaign.

    The ``decision`` is ``send`` at most once a week per person, across both routes. A ``suppress``
    decision records the blocking campaign in ``blocked_by`` and does not extend the cooldown.
    """
    return replayed(
        CampaignCooldown,
        Tables(spark, data_dir).read("scored_leads"),
        deliveries=deliveries,
    )


def stream_guest_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream the hotel requests into browsing sessions, so that one report can cover a whole visit.

    Returns one row per guest and session, including open sessions, with the start and end times,
    view count, distinct hotel count and last hotel viewed.
    """
    return replayed(
        GuestSessions,
        Tables(spark, data_dir).read("hotel_requests"),
        deliveries=deliveries,
    )
