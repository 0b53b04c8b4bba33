"""Right-to-be-forgotten erasure across every table that can hold a person's data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.chat import coalesce_to_empty_array, extract_tool_calls
from leadflow.functions.leads import lead_email
from leadflow.functions.text import clean, fold
from leadflow.operators.frames import union_all
from leadflow.operators.joins import lookup_join
from leadflow.session import run_concurrently
from leadflow.sources.call_log import AGENT_TOPICS, lookup_by_agent
from leadflow.sources.tables import LEAD_TOPICS, Tables, parse_messages
from leadflow.storage import Location, output_folder, pinned, materialize_to_parquet

# The record ID column of each table, and the email address column of the tables that have one.
RECORD_IDS = {
    **dict.fromkeys(LEAD_TOPICS, "message_id"),
    "model_calls": "call_id",
    "crm_activities": "activity_id",
    "person_profiles": "profile_id",
    "social_posts": "post_id",
}
_ADDRESS_COLUMNS = {
    "crm_activities": "email",
    "person_profiles": "work_email",
    "social_posts": "author_email",
}
_EMAIL_TOKEN_PATTERN = "[a-z0-9._%+@-]+"


def erase(tables: Tables, addresses: DataFrame, folder: Location) -> DataFrame:
    """Rewrite the tables under ``folder`` without records that belong to or mention an ``email`` in ``addresses``.

    The source files are not modified. Returns an audit report with the ``removed_rows`` count per ``source_table``
    and ``record_id``. The report is also written to ``folder`` and contains no email addresses.
    """
    target_emails = pinned(
        addresses.select(fold("email").alias("email")).dropna().distinct()
    )
    records_to_erase = pinned(_find_records_to_erase(tables, target_emails))
    all_keys = union_all(
        tables.read(name).select(
            F.lit(name).alias("source_table"), F.col(id_column).alias("record_id")
        )
        for name, id_column in RECORD_IDS.items()
    )
    removed = all_keys.join(records_to_erase, all_keys.columns, "left_semi").groupBy(
        *all_keys.columns
    )
    report = materialize_to_parquet(
        removed.agg(F.count("*").alias("removed_rows")),
        folder / "erasure_account.parquet",
    )
    run_concurrently(
        tables.spark,
        *(partial(_rewrite_table, tables, name, report, folder) for name in RECORD_IDS),
    )
    return report


def _find_records_to_erase(tables: Tables, target_emails: DataFrame) -> DataFrame:
    """Return the ``source_table`` and ``record_id`` of every record to erase. May contain duplicates."""
    # Tokens without an "@" only need to be looked up if a target address also lacks one.
    all_have_at_sign = target_emails.where("NOT contains(email, '@')").isEmpty()

    def extract_email_tokens(text: Column) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(clean(text)), F.lit(_EMAIL_TOKEN_PATTERN), 0
        )
        return coalesce_to_empty_array(
            F.filter(tokens, lambda x: x.contains("@")) if all_have_at_sign else tokens
        )

    def find_matches(
        df: DataFrame, source_table: Column, id_column: str, emails: Column
    ) -> DataFrame:
        exploded = df.select(
            source_table, id_column, F.explode(F.array_distinct(emails))
        )
        return lookup_join(
            exploded.toDF("source_table", "record_id", "email"),
            target_emails,
            "email",
            how="left_semi",
        ).drop("email")

    message_emails = F.array_append(
        extract_email_tokens(F.col("raw_data")), lead_email()
    )
    messages = pinned(
        find_matches(
            parse_messages(tables.messages(*LEAD_TOPICS)),
            F.col("topic"),
            "message_id",
            message_emails,
        )
    )

    calls = tables.read("model_calls").withColumn(
        "topic", lookup_by_agent(AGENT_TOPICS)
    )
    choices = F.col("choices")
    response_text = F.concat_ws(
        " ", choices["content"], extract_tool_calls(choices)["arguments"]
    )
    related_calls = lookup_join(
        calls,
        messages.toDF("topic", "message_id"),
        "topic",
        "message_id",
        how="left_semi",
    )
    return union_all(
        [
            messages,
            related_calls.selectExpr(
                "'model_calls' AS source_table", "call_id AS record_id"
            ),
            find_matches(
                calls,
                F.lit("model_calls"),
                "call_id",
                extract_email_tokens(response_text),
            ),
            *(
                find_matches(
                    tables.read(name),
                    F.lit(name),
                    RECORD_IDS[name],
                    F.array(fold(column)),
                )
                for name, column in _ADDRESS_COLUMNS.items()
            ),
        ]
    )


def _rewrite_table(
    tables: Tables, name: str, account: DataFrame, folder: Location
) -> None:
    """Rewrite one table without the erased records, keeping its merged schema, and reconcile the row counts."""
    source = tables.spark.read.parquet(tables.location(name).path, mergeSchema=True)
    removed = account.where(F.col("source_table") == name)
    remaining = source.join(
        removed, source[RECORD_IDS[name]] == removed["record_id"], "left_anti"
    )
    written_count = materialize_to_parquet(
        remaining, folder / f"{name}.parquet"
    ).count()
    missing = (
        source.count()
        - written_count
        - (removed.agg(F.sum("removed_rows")).first()[0] or 0)
    )
    if missing:
        raise RuntimeError(
            f"{missing} rows of {name} were neither written nor removed; did the table change meanwhile?"
        )


def person_erasure(
    spark: SparkSession,
    data_dir: str,
    addresses: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Erase people from the lead topics, the call log and the tool tables, and report every removed record.

    ``addresses`` must have an ``email`` column and defaults to everyone who unsubscribed. Erasing a record also
    removes its duplicates and revisions, and erasing a message cascades to its model calls. See :func:`erase`.
    """
    tables = Tables(spark, data_dir)
    if addresses is None:
        addresses = tables.activities().where("activity_type = 'unsubscribe'")
    return erase(tables, addresses, output_folder(spark, output_dir, "erased"))
