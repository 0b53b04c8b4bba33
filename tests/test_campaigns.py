"""Tests for running campaigns on leads from a user-supplied SQL query."""

from leadflow.agents.leads import lead_chain
from leadflow.agents.tools import build_campaign_tools
from leadflow.models.stand_ins import LEAD_CHAIN
from leadflow.plans.campaigns import run_campaigns
from leadflow.sources.tables import Tables


def test_run_campaigns_accepts_any_valid_spark_sql_query(spark, empty, folder):
    # The lead is synthetic.
    leads_sql = """SELECT 7L AS message_id, /* a /* nested */ comment :) */ '{"lead_data": {"name": "Ada"}}' AS raw_data;"""
    chain = lead_chain(
        LEAD_CHAIN, build_campaign_tools(Tables(spark, empty.folder), with_person=False)
    )
    [row] = run_campaigns(
        spark, leads_sql, chain, "own_campaigns", folder / "results"
    ).collect()
    assert row.message_id == 7 and "research:Ada" in row.researched
