"""Generate campaigns for the leads returned by any SQL query, invoking each step by name in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.agents.leads import LeadChain, lead_chain
from leadflow.agents.sql import build_lead_step_runner
from leadflow.agents.tools import build_campaign_tools
from leadflow.functions.documents import get_array, get_string, with_parsed_json
from leadflow.functions.leads import extract_email_fields, get_lead_score, next_step
from leadflow.functions.text import clean
from leadflow.models.base import LeadModels
from leadflow.models.stand_ins import LEAD_CHAIN
from leadflow.operators.frames import explode_with_position
from leadflow.sources.catalog import validate_sql_name
from leadflow.sources.tables import Tables
from leadflow.storage import Location, output_folder, materialize_to_parquet

# People whose latest closed deal was lost, as lead messages keyed by that deal's activity ID.
LOST_DEALS_QUERY = """
    WITH last_deals AS (
        SELECT email, max(struct(occurred_at, activity_id, activity_type, company_domain, note)) AS deal
        FROM current_activities
        WHERE email IS NOT NULL AND activity_type IN ('deal_won', 'deal_lost')
        GROUP BY email
    )
    SELECT
        deal.activity_id AS message_id,
        to_json(struct(struct(
            clean_text(full_name) AS name,
            clean_text(email) AS email,
            clean_text(deal.company_domain) AS company_website,
            clean_text(deal.note) AS project_description
        ) AS lead_data)) AS raw_data
    FROM last_deals LEFT JOIN current_people USING (email)
    WHERE deal.activity_type = 'deal_lost'
"""


def run_campaigns(
    spark: SparkSession, query: str, chain: LeadChain, view_name: str, folder: Location
) -> DataFrame:
    """Run all four steps on the query's ``raw_data``, persist the results and register them as a temp view.

    Returns one row per ``message_id``, which must be unique if the query provides it. ``researched`` and
    ``scored`` hold each step's output or failure cause, and ``campaign`` holds the generated campaign, if any.
    """
    runner = build_lead_step_runner(spark, chain)
    researched_view = f"{validate_sql_name(view_name)}_researched"
    scored_view = f"{view_name}_scored"
    outreach_view = f"{view_name}_outreach"
    nurture_view = f"{view_name}_nurture"
    runner.apply("research_lead", query, researched_view)
    runner.apply("score_lead", f"SELECT * FROM {researched_view}", scored_view)
    runner.apply("write_outreach", f"SELECT * FROM {scored_view}", outreach_view)
    runner.apply("write_nurture", f"SELECT * FROM {scored_view}", nurture_view)
    results = spark.sql(f"""
        SELECT message_id, first.raw_data AS researched, second.raw_data AS scored, third.raw_data AS campaign
        FROM {researched_view} AS first
        JOIN {scored_view} AS second USING (message_id)
        LEFT JOIN (
            SELECT * FROM {outreach_view} WHERE status = 'ok'
            UNION ALL
            SELECT * FROM {nurture_view} WHERE status = 'ok'
        ) AS third USING (message_id)
        """)
    materialize_to_parquet(results, folder).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def sql_winback_campaigns(
    spark: SparkSession,
    data_dir: str,
    models: LeadModels = LEAD_CHAIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Research, score and generate win-back emails for everyone whose latest closed deal was lost.

    Returns one row per email, or a single row with ``email_no`` 0 for a lead without emails. Leads come from
    ``LOST_DEALS_QUERY``. The results can be queried as ``winback_campaigns`` without further model calls.
    """
    tables = Tables(spark, data_dir)
    tables.activities().createOrReplaceTempView("current_activities")
    tables.people().createOrReplaceTempView("current_people")
    chain = lead_chain(models, build_campaign_tools(tables, with_person=False))
    results = run_campaigns(
        spark,
        LOST_DEALS_QUERY,
        chain,
        "winback_campaigns",
        output_folder(spark, output_dir, "winback"),
    )
    for name, text in {
        "research": clean("researched"),
        "doc": F.col("scored"),
        "written": F.col("campaign"),
    }.items():
        results = with_parsed_json(results, name, text)
    return explode_with_position(
        results, get_array("written", "emails"), "email_no", "email"
    ).select(
        F.col("message_id").alias("activity_id"),
        "email_no",
        get_string("research", "context").alias("context"),
        get_lead_score().alias("score"),
        next_step().alias("next_step"),
        *extract_email_fields("email"),
    )
