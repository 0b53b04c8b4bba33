"""Tools for the lead and hotel agents, backed by internal tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.documents import to_json_string, get_string
from leadflow.functions.leads import extract_company_host
from leadflow.functions.text import fold, host, null_if_empty
from leadflow.operators.ordered import lead_value, partition_for_scans, running_total
from leadflow.operators.ranking import collect_by_rank
from leadflow.operators.tools import Lookup, Tool, Toolbox
from leadflow.sources.summaries import crm_history, recent_posts, review_summary
from leadflow.sources.tables import Tables
from leadflow.storage import pinned

# The parameters of each tool, and the tools that each agent declares.
_LEAD_PARAMETERS = ("email", "company_website", "company_name", "job_title", "name")
TOOL_PARAMETERS = {
    "get_crm": _LEAD_PARAMETERS,
    "get_profile": _LEAD_PARAMETERS,
    "get_website": ("url",),
    "get_posts": ("email", "job_title", "name"),
    "get_reviews": ("hotel_id",),
    "get_amenities": ("hotel_id",),
}
DECLARED_TOOLS = {
    "research": ("get_crm", "get_profile"),
    "scoring": (),
    "outreach": ("get_crm", "get_profile", "get_website", "get_posts"),
    "nurture": ("get_crm", "get_profile", "get_website", "get_posts"),
    "hotel": ("get_reviews", "get_amenities"),
}

# How long a running agent may reuse the same snapshot of the lookup tables.
REFRESH_INTERVAL = timedelta(hours=1)

_EMPTY_CRM_HISTORY = {"activity_count": 0, "won_amount": 0, "unsubscribed": False}
_EMPTY_REVIEW_SUMMARY = {"review_count": 0, "mean_rating": None, "recent_reviews": []}


def by_email(arguments: Column) -> Column:
    return fold(get_string(arguments, "email"))


def by_url(arguments: Column) -> Column:
    return host(get_string(arguments, "url"))


def by_company(arguments: Column) -> Column:
    return extract_company_host(
        get_string(arguments, "company_website"), get_string(arguments, "email")
    )


def by_hotel(arguments: Column) -> Column:
    return null_if_empty(get_string(arguments, "hotel_id"))


def documents(df: DataFrame, key_col: str, value_col: str | None = None) -> DataFrame:
    """Build a key/value lookup table with JSON values from ``value_col`` or, by default, all non-key columns."""
    document = value_col or F.struct(*[name for name in df.columns if name != key_col])
    return df.select(key_col, to_json_string(document)).toDF("key", "value")


def build_crm_tool(tables: Tables) -> Tool:
    history = Lookup(
        "history",
        by_email,
        lambda: documents(crm_history(tables.activities()), "email"),
        _EMPTY_CRM_HISTORY,
    )
    return Tool(
        "get_crm",
        "What the CRM knows of earlier contact with this person.",
        TOOL_PARAMETERS["get_crm"],
        ["email"],
        [history],
    )


def build_paginated_crm_tool(tables: Tables, page_size: int) -> Tool:
    """Build a tool that paginates a person's activities, newest first. ``next_page`` is null on the last page.

    To handle skew, long histories are ranked in slices and grouped by page, so no task holds one in full.
    """

    def build_lookup_table() -> DataFrame:
        activities_df = (
            tables.activities()
            .dropna(subset=["email"])
            .selectExpr(
                "email",
                "struct(occurred_at IS NULL, -unix_micros(occurred_at), ~activity_id) AS age",
                "struct(activity_id, activity_type, occurred_at, note) AS activity",
            )
        )
        ranked = partition_for_scans(pinned(activities_df), ["email"], ["age"]).scan(
            rank=running_total(F.lit(1)), next=lead_value(F.lit(True))
        )
        page = F.expr(f"(rank - 1) div {page_size:d} + 1").alias("page")
        pages_df = ranked.rows.groupBy("email", page).agg(
            collect_by_rank("activity").alias("activities"),
            F.expr("every(next IS NOT NULL) AS goes_on"),
        )
        return documents(
            pages_df.selectExpr(
                "concat_ws(' ', page, email) AS key",
                "activities",
                "if(goes_on, string(page + 1), NULL) AS next_page",
            ),
            "key",
        )

    def build_page_key(arguments: Column) -> Column:
        return F.concat(get_string(arguments, "page"), F.lit(" "), by_email(arguments))

    return Tool(
        "get_crm_page",
        'One page of the CRM activities with this person, newest first. Start with page "1".',
        ("email", "page"),
        ("email", "page"),
        [
            Lookup(
                "page",
                build_page_key,
                build_lookup_table,
                {"activities": [], "next_page": None},
            )
        ],
    )


def build_profile_tool(tables: Tables, with_person: bool = True) -> Tool:
    """Build a tool for the data provider's profiles. ``with_person=False`` hides personal profiles from the model."""
    person = Lookup("person", by_email, lambda: documents(tables.people(), "email"))
    company = Lookup(
        "company", by_company, lambda: documents(tables.companies(), "host")
    )
    return Tool(
        "get_profile",
        "Profile data on this person's role and on their company: industry, size, funding and technology.",
        TOOL_PARAMETERS["get_profile"],
        ["email", "company_website"],
        [person, company] if with_person else [company],
    )


def build_website_tool(tables: Tables) -> Tool:
    page = Lookup(
        "page",
        by_url,
        lambda: documents(
            tables.home_pages().drop("http_status", "redirect_url"), "host"
        ),
    )
    return Tool(
        "get_website",
        "The text of a company's home page.",
        TOOL_PARAMETERS["get_website"],
        ["url"],
        [page],
    )


def build_posts_tool(tables: Tables) -> Tool:
    posts = Lookup(
        "posts",
        by_email,
        lambda: documents(recent_posts(tables.posts()), "email", "posts"),
        [],
    )
    return Tool(
        "get_posts",
        "This person's newest public posts.",
        TOOL_PARAMETERS["get_posts"],
        ["email"],
        [posts],
    )


def build_reviews_tool(tables: Tables) -> Tool:
    reviews = Lookup(
        "reviews",
        by_hotel,
        lambda: documents(review_summary(tables), "hotel_id"),
        _EMPTY_REVIEW_SUMMARY,
    )
    return Tool(
        "get_reviews",
        "A hotel's rating and its newest reviews.",
        TOOL_PARAMETERS["get_reviews"],
        ["hotel_id"],
        [reviews],
    )


def build_amenities_tool(tables: Tables) -> Tool:
    amenities = Lookup(
        "amenities",
        by_hotel,
        lambda: documents(tables.hotels(), "hotel_id", "amenities"),
    )
    return Tool(
        "get_amenities",
        "What a hotel offers its guests.",
        TOOL_PARAMETERS["get_amenities"],
        ["hotel_id"],
        [amenities],
    )


def build_research_tools(tables: Tables, with_person: bool = True) -> Toolbox:
    return Toolbox(
        [build_crm_tool(tables), build_profile_tool(tables, with_person)],
        REFRESH_INTERVAL,
    )


def build_campaign_tools(tables: Tables, with_person: bool = True) -> Toolbox:
    tools = [
        build_crm_tool(tables),
        build_profile_tool(tables, with_person),
        build_website_tool(tables),
        build_posts_tool(tables),
    ]
    return Toolbox(tools, REFRESH_INTERVAL)


def build_hotel_tools(tables: Tables) -> Toolbox:
    return Toolbox(
        [build_reviews_tool(tables), build_amenities_tool(tables)], REFRESH_INTERVAL
    )
