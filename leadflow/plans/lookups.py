"""Batch versions of the agents' tool lookups, used to enrich leads, hotels and logged requests."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.agents.tools import TOOL_PARAMETERS
from leadflow.functions.chat import extract_tool_calls
from leadflow.functions.documents import build_json_object, get_string
from leadflow.functions.hotels import NO_REVIEWS, REVIEW_SEPARATOR
from leadflow.functions.leads import (
    is_campaign_eligible,
    lead_email,
    lead_host,
    lead_source,
)
from leadflow.functions.text import (
    first_matching_name,
    fold,
    normalize_string_set,
    host,
    is_not_blank,
)
from leadflow.functions.times import to_micros, micros_between
from leadflow.operators.frames import union_all
from leadflow.operators.joins import lookup_join
from leadflow.operators.tools import Lookup, Tool, Toolbox
from leadflow.sources.call_log import calls, is_successful_call
from leadflow.sources.summaries import crm_history, recent_posts, review_summary
from leadflow.sources.tables import Tables
from leadflow.statuses import OK


def crm_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming lead with its CRM history, defaulting to zeros for unmatched leads.

    History is joined on normalized email after applying updates and deletes. It includes the activity
    count, the latest activity, the total of won deals, and whether the person ever unsubscribed.
    """
    tables = Tables(spark, data_dir)
    leads = tables.leads().select("message_id", lead_email().alias("email"))
    return (
        lookup_join(leads, crm_history(tables.activities()), "email")
        .drop("email")
        .fillna({"activity_count": 0, "won_amount": 0, "unsubscribed": False})
    )


def firmographic_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming lead with the latest person and company profiles, as columns and as JSON.

    People are joined on email and companies on host, independently of each other. Nulls in the latest
    snapshot are not filled from older snapshots, whose values may be stale.
    """

    def nest_profile(profiles: DataFrame, join_key: str, struct_name: str) -> DataFrame:
        return profiles.select(
            join_key, F.struct(*profiles.drop(join_key).columns).alias(struct_name)
        )

    tables = Tables(spark, data_dir)
    leads = tables.leads().select(
        "message_id", lead_email().alias("email"), lead_host().alias("host")
    )
    leads = lookup_join(
        leads, nest_profile(tables.people(), "email", "person"), "email"
    )
    leads = lookup_join(
        leads, nest_profile(tables.companies(), "host", "company"), "host"
    )
    technologies = F.when(
        F.isnotnull("company"),
        F.array_join(normalize_string_set("company.technologies_used"), ","),
    )
    return leads.select(
        "message_id",
        F.col("host").alias("lead_host"),
        F.col("person.profile_id").alias("person_profile_id"),
        "person.job_title",
        "person.work_location.city",
        F.col("company.profile_id").alias("company_profile_id"),
        "company.industry",
        "company.employee_count",
        "company.headquarters.country",
        "company.funding_info.last_round",
        "company.hiring_trends.open_positions",
        technologies.alias("technologies"),
        build_json_object(person=F.col("person"), company=F.col("company")).alias(
            "document"
        ),
    )


def website_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming lead with its company's home page, joining on the normalized host.

    Returns the full text of the host's latest successful fetch. Redirects are not followed; see
    ``website_redirect_resolution`` for their targets.
    """
    tables = Tables(spark, data_dir)
    leads = tables.leads().select("message_id", lead_host().alias("host"))
    return lookup_join(leads, tables.home_pages(), "host").select(
        "message_id",
        F.col("host").alias("lead_host"),
        "page_id",
        "fetched_at",
        "page_text",
    )


def recent_posts_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each campaign-eligible lead with its three latest posts, for use in campaign emails.

    Blank posts are excluded, and ``post_count`` counts all remaining posts. ``post_ids`` and ``digest``
    list the selected posts, latest first, and are null if there are none.
    """
    tables = Tables(spark, data_dir)
    posts = tables.posts().where(is_not_blank("post_text"))
    posts_by_author = (
        posts.groupBy("email")
        .agg(F.count("*").alias("post_count"))
        .join(recent_posts(posts), "email")
    )
    leads = (
        tables.leads("scored_leads")
        .where(is_campaign_eligible())
        .select("message_id", lead_email().alias("email"))
    )
    return lookup_join(leads, posts_by_author, "email").select(
        "message_id",
        F.coalesce("post_count", F.lit(0)).alias("post_count"),
        F.array_join(F.col("posts.post_id").cast("array<string>"), ",").alias(
            "post_ids"
        ),
        F.array_join("posts.post_text", "\n").alias("digest"),
    )


def hotel_reviews_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hotel with its amenities, mean rating and five latest distinct reviews.

    This is the data returned by the two hotel tools. Out-of-range ratings are excluded from the mean,
    and the listed reviews are deduplicated by text.
    """
    tables = Tables(spark, data_dir)
    return (
        tables.hotels()
        .join(review_summary(tables), "hotel_id", "left")
        .select(
            "hotel_id",
            F.array_join("amenities", ",").alias("amenities"),
            "review_count",
            "mean_rating",
            F.array_join("recent_reviews", REVIEW_SEPARATOR).alias("recent_reviews"),
        )
        .fillna({"review_count": 0, "recent_reviews": NO_REVIEWS})
    )


def _build_metric_tools(tables: Tables) -> Toolbox:
    """Build versions of the six tools that return a single count or id for the data a request matched."""

    def build_tool(
        name: str,
        required_arg: str,
        key_fn: Callable[[Column], Column],
        metrics: DataFrame,
        default: int | None = None,
    ) -> Tool:
        lookup_table = metrics.toDF("key", "value").withColumn(
            "value", F.col("value").cast("string")
        )
        lookup = Lookup(
            "figure",
            lambda arguments: key_fn(get_string(arguments, required_arg)),
            lambda: lookup_table,
            default,
        )
        return Tool(
            name,
            f"A number looked up by {required_arg}.",
            TOOL_PARAMETERS[name],
            [required_arg],
            [lookup],
        )

    def identity(value: Column) -> Column:
        return value

    latest_post_ids = (
        tables.posts()
        .groupBy("email")
        .agg(F.max(F.struct("posted_at", "post_id"))["post_id"])
    )
    review_counts = tables.reviews("hotel_id").groupBy("hotel_id").count()
    return Toolbox(
        [
            build_tool(
                "get_crm",
                "email",
                fold,
                tables.activities().groupBy("email").count(),
                default=0,
            ),
            build_tool("get_posts", "email", fold, latest_post_ids),
            build_tool(
                "get_profile",
                "company_website",
                host,
                tables.companies().select("host", "profile_id"),
            ),
            build_tool(
                "get_website",
                "url",
                host,
                tables.home_pages().select("host", "page_id"),
            ),
            build_tool("get_reviews", "hotel_id", identity, review_counts, default=0),
            build_tool(
                "get_amenities",
                "hotel_id",
                identity,
                tables.hotels().select("hotel_id", F.size("amenities")),
            ),
        ]
    )


def resolve_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every logged first-round tool request. An invalid request fails only its own model call.

    Returns one row per request, numbered in the order the model issued them. ``status`` is ``ok``,
    ``unknown_tool`` or ``bad_arguments``. ``result`` is a count of activities, reviews or amenities, or
    the id of the matched post, profile or page.
    """
    tables = Tables(spark, data_dir)
    first_round_calls = calls(
        tables, "choices", where=is_successful_call() & (F.col("call_round") == 1)
    )
    tool_results = _build_metric_tools(tables).look_up(
        first_round_calls, "call_id", extract_tool_calls(F.col("choices"))
    )
    return tool_results.selectExpr(
        "call_id",
        "request_no + 1 AS request_no",
        "request.id AS tool_call_id",
        "status",
        "try_cast(value AS bigint) AS result",
        f"any(status <> '{OK}') OVER (PARTITION BY call_id) AS call_failed",
    )


def enrichment_refresh_worklist(
    spark: SparkSession, data_dir: str, stale_after: timedelta = timedelta(days=180)
) -> DataFrame:
    """Return companies whose profile or home page is missing, or was stale as of their latest lead.

    Returns one row per host regardless of its number of ``leads``, so each host is fetched only once.
    ``profile_state`` and ``page_state`` are ``missing``, ``stale`` or ``fresh``.
    """

    def classify_freshness(fetched_at_col: str) -> Column:
        age_micros = micros_between(fetched_at_col, "last_lead_at")
        return first_matching_name(
            {
                "missing": age_micros.isNull(),
                "stale": age_micros > to_micros(stale_after),
            },
            "fresh",
        )

    tables = Tables(spark, data_dir)
    return (
        tables.leads()
        .groupBy(lead_host().alias("host"))
        .agg(F.count("*").alias("leads"), F.max("produced_at").alias("last_lead_at"))
        .dropna(subset=["host"])
        .join(
            tables.companies().select("host", F.col("fetched_at").alias("profile_at")),
            "host",
            "left",
        )
        .join(
            tables.home_pages().select("host", F.col("fetched_at").alias("page_at")),
            "host",
            "left",
        )
        .select(
            F.col("host").alias("lead_host"),
            "leads",
            "last_lead_at",
            classify_freshness("profile_at").alias("profile_state"),
            classify_freshness("page_at").alias("page_state"),
        )
        .where("profile_state <> 'fresh' OR page_state <> 'fresh'")
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads that each enrichment tool has data for, grouped by lead source.

    The model tends to hallucinate when lookups are empty, so this shows which data is worth buying or
    fetching. Redelivered messages are counted, since each one is researched.
    """
    tables = Tables(spark, data_dir)
    keys_by_flag = {
        "with_history": tables.activities().select("email").distinct(),
        "with_person": tables.people().select("email"),
        "with_posts": tables.posts().select("email").distinct(),
        "with_company": tables.companies().select("host"),
        "with_page": tables.home_pages().select("host"),
    }
    leads = tables.leads().select(
        lead_source().alias("lead_source"),
        lead_email().alias("email"),
        lead_host().alias("host"),
    )
    leads = leads.groupBy("lead_source", "email", "host").count()
    for join_key in ("email", "host"):
        flags = union_all(
            keys.withColumn(name, F.lit(1))
            for name, keys in keys_by_flag.items()
            if keys.columns == [join_key]
        )
        leads = lookup_join(
            leads, flags.groupBy(join_key).max().toDF(*flags.columns), join_key
        )
    return (
        leads.fillna(0)
        .groupBy("lead_source")
        .agg(
            F.sum("count").alias("leads"),
            *[F.sum(F.col("count") * F.col(name)).alias(name) for name in keys_by_flag],
        )
    )
