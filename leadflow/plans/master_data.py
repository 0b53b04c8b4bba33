"""Master data tables maintained by incremental upserts: lead profiles and CRM activities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.leads import lead_email, get_lead_field
from leadflow.functions.text import is_not_blank
from leadflow.operators.ranking import first_per_key
from leadflow.sources.loads import split_into_loads
from leadflow.sources.outputs import UpsertTable
from leadflow.sources.tables import SCHEMAS, Tables, extract_leads
from leadflow.storage import Location, RunFolder, pinned

_PROFILE_FIELDS = ("name", "company_name", "job_title", "company_website")
_TIMESTAMPED_TEXT_TYPE = "struct<produced_at:timestamp,message_id:bigint,text:string>"


class LeadMaster:
    """Master table that consolidates form submissions into one record per person.

    Each value is stored with the timestamp and id of its source form, so the result is independent of
    load boundaries and order, and a late-arriving older form never overwrites a newer value.
    """

    def __init__(self, location: Location):
        timestamped_ddl = ", ".join(
            f"{name} {_TIMESTAMPED_TEXT_TYPE}" for name in (*_PROFILE_FIELDS, "first")
        )
        self.table = UpsertTable(
            location,
            f"email string, {timestamped_ddl}, last_seen timestamp, submissions bigint",
            ["email"],
        )

    def merge(self, messages: DataFrame, load_id: str) -> bool:
        """Upsert the leads in ``messages``, unless ``load_id`` has already been merged."""
        if self.table.has(load_id):
            return False

        def get_timestamped_field(field: str) -> Column:
            return F.struct(
                "produced_at", "message_id", get_lead_field(field).alias("text")
            )

        forms = extract_leads(messages).select(
            lead_email().alias("email"),
            *[
                F.when(
                    is_not_blank(get_lead_field(name)), get_timestamped_field(name)
                ).alias(name)
                for name in _PROFILE_FIELDS
            ],
            get_timestamped_field("lead_source").alias("first"),
            F.col("produced_at").alias("last_seen"),
            F.lit(1).alias("submissions"),
        )
        updates = pinned(self._combine(forms.dropna(subset=["email"])))
        return self.table.merge(updates, load_id, self._combine)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "email",
            *[f"{name}.text AS {name}" for name in _PROFILE_FIELDS],
            "first.text AS first_source",
            "first.produced_at AS first_seen",
            "last_seen",
            "submissions",
        )

    @staticmethod
    def _combine(records: DataFrame) -> DataFrame:
        return records.groupBy("email").agg(
            *[F.max(name).alias(name) for name in _PROFILE_FIELDS],
            F.min("first").alias("first"),
            F.max("last_seen").alias("last_seen"),
            F.sum("submissions").alias("submissions"),
        )


class CrmMirror:
    """Replica of the CRM's activities, maintained from its change data capture (CDC) export.

    The highest revision is kept regardless of arrival order. Deletes are stored as tombstones, so a
    late-arriving older revision cannot restore a deleted activity.
    """

    def __init__(self, location: Location):
        self.table = UpsertTable(location, SCHEMAS["crm_activities"], ["activity_id"])

    def merge(self, changes: DataFrame, load_id: str) -> bool:
        """Apply inserts, updates and deletes, unless ``load_id`` has already been merged."""
        return self.table.merge(
            changes,
            load_id,
            lambda df: first_per_key(df, ["activity_id"], [F.desc("revision")]),
        )

    def read(self) -> DataFrame:
        return self.table.read().where("NOT is_deleted").drop("is_deleted", "synced_at")


def lead_master_upsert(
    spark: SparkSession, data_dir: str, num_loads: int = 3
) -> DataFrame:
    """Build the lead master table in incremental loads, replaying the first to exercise idempotency.

    Returns one row per normalized email with the latest non-blank value of each profile field, the
    source of the first form, the first and last seen timestamps, and the submission count.
    """
    master = LeadMaster(RunFolder(spark, "lead-master"))
    indexed_loads = list(
        enumerate(
            split_into_loads(
                Tables(spark, data_dir).read("incoming_leads"), "message_id", num_loads
            )
        )
    )
    for load_index, messages in [*indexed_loads, indexed_loads[0]]:
        master.merge(messages, f"load-{load_index}")
    return master.read()


def crm_change_merge(
    spark: SparkSession, data_dir: str, num_loads: int = 3
) -> DataFrame:
    """Merge the CDC export in loads split by export time and return the non-deleted activities.

    Returns one row per activity, at its highest revision; see :class:`CrmMirror`.
    """
    mirror = CrmMirror(RunFolder(spark, "crm-mirror"))
    for load_index, changes in enumerate(
        split_into_loads(
            Tables(spark, data_dir).read("crm_activities"), "synced_at", num_loads
        )
    ):
        mirror.merge(changes, f"load-{load_index}")
    return mirror.read()
