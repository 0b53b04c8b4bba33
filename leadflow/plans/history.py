"""SCD Type 2 history and point-in-time enrichment without leakage of future data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.documents import with_pushdown_barrier
from leadflow.functions.leads import lead_email, lead_host
from leadflow.functions.text import fold, normalize_string_set, host
from leadflow.operators.frames import union_all
from leadflow.operators.ordered import (
    lead_value,
    max_preceding,
    partition_for_scans,
    last_non_null,
    lag_value,
    running_total,
)
from leadflow.operators.ranking import first_per_key
from leadflow.sources.tables import Tables
from leadflow.storage import pinned


def company_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from company snapshots, tracking changes in industry, size and technology.

    These changes are buying signals. Returns one row per host and ``version_no``, valid from the snapshot
    that showed the change until the next change. ``valid_to`` is null for the current version.
    """
    technologies = normalize_string_set("technologies_used").alias("technologies")
    profiles = with_pushdown_barrier(
        Tables(spark, data_dir).read("company_profiles"), "host", host("company_domain")
    )
    snapshots = profiles.dropna(subset=["host"]).select(
        "host",
        "profile_id",
        F.col("fetched_at").alias("valid_from"),
        F.struct("industry", "employee_count", technologies).alias("facts"),
    )
    snapshots = pinned(
        first_per_key(snapshots, ["host", "valid_from"], [F.desc("profile_id")])
    )
    versions = (
        partition_for_scans(snapshots, ["host"], ["valid_from"])
        .scan(facts_before=lag_value(F.col("facts")))
        .where(~F.equal_null("facts", "facts_before"))
        .scan(
            version_no=running_total(F.lit(1)), valid_to=lead_value(F.col("valid_from"))
        )
    )
    return versions.rows.select(
        "host",
        F.col("version_no").cast("int"),
        "profile_id",
        "valid_from",
        "valid_to",
        "facts.industry",
        "facts.employee_count",
        F.array_join("facts.technologies", ",").alias("technologies"),
    )


def activity_count_changes(revisions: DataFrame) -> DataFrame:
    """Return the deltas (``change``) to the non-deleted activity count of each ``email`` at each ``synced_at``.

    A revision takes effect on export, unless a higher revision was exported at or before that time. It emits
    -1 for the activity's previous email and, unless it is a deletion, +1 for its own email.
    """
    revisions = revisions.select(
        "activity_id",
        "revision",
        "synced_at",
        F.when(~F.col("is_deleted"), fold("email")).alias("holder"),
    )
    state = F.struct("revision", "holder")
    ordered = partition_for_scans(
        revisions, ["activity_id"], ["synced_at", "revision"]
    ).scan(before=max_preceding(state))
    effective_revisions = ordered.rows.where(
        "before IS NULL OR revision > before.revision"
    )
    changes = effective_revisions.selectExpr(
        "synced_at", "stack(2, holder, 1, before.holder, -1) AS (email, change)"
    )
    return changes.dropna(subset=["email"])


def point_in_time_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming lead with the company profile and CRM activity count as of its arrival.

    Replays and training sets must not leak future data. Profiles take effect when fetched and CRM
    revisions when exported, so later corrections and deletions are not visible.

    Instead of joining every lead to its full history, updates and leads are unioned into one
    timeline per company and per person, and each lead takes the running state at its timestamp.
    """
    tables = Tables(spark, data_dir)
    profiles = tables.read("company_profiles").select(
        F.lit("company").alias("timeline"),
        host("company_domain").alias("key"),
        F.col("fetched_at").alias("at"),
        F.struct("profile_id", "employee_count").alias("profile"),
    )
    changes = activity_count_changes(tables.read("crm_activities")).selectExpr(
        "'person' AS timeline", "email AS key", "synced_at AS at", "change"
    )
    # A missing host or email becomes an empty key, which matches no profiles or activities.
    leads = (
        tables.leads()
        .select(
            "message_id",
            "produced_at",
            lead_host().alias("host"),
            lead_email().alias("email"),
        )
        .fillna("", ["host", "email"])
        .selectExpr(
            "message_id",
            "produced_at AS at",
            "stack(2, 'company', host, 'person', email) AS (timeline, key)",
        )
    )
    # Updates have a null message_id, so on timestamp ties they sort first and are visible to the lead.
    events = pinned(union_all([profiles.dropna(subset=["key"]), changes, leads]))
    timelines = partition_for_scans(
        events, ["timeline", "key"], ["at", "message_id", "profile"]
    )
    running_state = timelines.scan(
        known_profile=last_non_null(F.col("profile")),
        activities=running_total(F.coalesce("change", F.lit(0))),
    )
    return (
        running_state.rows.dropna(subset=["message_id"])
        .groupBy("message_id")
        .agg(
            F.max("known_profile.profile_id").alias("profile_id"),
            F.max("known_profile.employee_count").alias("employee_count"),
            F.sum("activities").alias("known_activities"),
        )
    )
