"""Input tables and the cleaned views that jobs read from.

The raw exports contain duplicate rows, multiple revisions or snapshots per entity, and inconsistently
formatted emails and domains. These views deduplicate and normalize them in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.chat import CHOICES_TYPE
from leadflow.functions.documents import (
    with_pushdown_barrier,
    get_string,
    with_parsed_json,
)
from leadflow.functions.leads import is_lead
from leadflow.functions.text import (
    clean,
    fold,
    normalize_string_set,
    host,
    is_not_blank,
)
from leadflow.operators.frames import union_all
from leadflow.operators.ranking import first_per_key, newest_first
from leadflow.session import prepare
from leadflow.storage import Location

MESSAGE_COLUMNS = ("message_id", "produced_at", "raw_data")
MESSAGE_SCHEMA = "message_id bigint, produced_at timestamp, raw_data string"
LEAD_TOPICS = ("incoming_leads", "researched_leads", "scored_leads")
TOPICS = (*LEAD_TOPICS, "hotel_requests")

_LOCATION_TYPE = "struct<city:string,state:string,country:string>"
SCHEMAS = {
    **dict.fromkeys(TOPICS, MESSAGE_SCHEMA),
    "model_calls": f"""
        call_id bigint, agent string, message_id bigint, call_round int, model_name string,
        started_at timestamp, latency_ms int, http_status int, prompt_tokens int,
        completion_tokens int, choices {CHOICES_TYPE}""",
    "crm_activities": """
        activity_id bigint, revision int, is_deleted boolean, synced_at timestamp, contact_id bigint,
        email string, company_domain string, activity_type string, campaign_type string,
        occurred_at timestamp, amount decimal(12,2), note string""",
    "company_profiles": f"""
        profile_id bigint, company_domain string, fetched_at timestamp, company_name string,
        industry string, sector string, employee_count int, annual_revenue string,
        company_type string, headquarters {_LOCATION_TYPE}, linkedin_url string, twitter_handle string,
        facebook_url string, technologies_used array<string>,
        funding_info struct<total_funding:string,last_round:string,last_round_date:string,investors:array<string>>,
        key_decision_makers array<struct<name:string,title:string,linkedin_url:string>>,
        hiring_trends struct<open_positions:int,growth_rate:string,top_hiring_departments:array<string>>""",
    "person_profiles": f"""
        profile_id bigint, work_email string, fetched_at timestamp, full_name string,
        job_title string, company_name string, company_domain string, linkedin_url string,
        twitter_handle string, work_location {_LOCATION_TYPE}, work_phone string,
        employment_history array<struct<company:string,job_title:string,years:string>>""",
    "company_pages": """
        page_id bigint, url string, fetched_at timestamp, http_status int, redirect_url string,
        page_text string""",
    "social_posts": "post_id bigint, author_email string, posted_at timestamp, post_text string, reactions int",
    "hotels": """
        hotel_id string, hotel_name string, city string, country string, stars int,
        amenities array<string>, room_types array<string>""",
    "hotel_reviews": """
        review_id bigint, hotel_id string, guest_email string, reviewed_at timestamp, rating int,
        review_text string""",
}


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse the cleaned ``raw_data`` as JSON into a ``doc`` column, which is null for malformed messages."""
    return with_parsed_json(messages_df, "doc", clean("raw_data"))


def extract_leads(messages_df: DataFrame) -> DataFrame:
    """Parse messages and keep those that contain a lead form."""
    return parse_messages(messages_df).where(is_lead())


def extract_hotel_requests(messages_df: DataFrame) -> DataFrame:
    """Parse hotel requests and extract their labelled text into ``context``, which is null if missing."""
    return with_pushdown_barrier(
        parse_messages(messages_df), "context", get_string("doc", "context")
    )


class Tables:
    """Reader for a data directory with one Parquet file or directory, ``<name>.parquet``, per table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self._folder = Location(spark, data_dir)

    def location(self, name: str) -> Location:
        return self._folder / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name).path)

    def name_in_sql(self) -> None:
        """Register each table present in the data directory as a temporary view."""
        for name in SCHEMAS:
            if self.location(name).exists():
                self.read(name).createOrReplaceTempView(name)

    def messages(self, *topics: str) -> DataFrame:
        """Union the messages from the given topics, adding a ``topic`` column."""
        return union_all(
            self.read(topic).withColumn("topic", F.lit(topic)) for topic in topics
        )

    def leads(self, topic: str = "incoming_leads") -> DataFrame:
        return extract_leads(self.read(topic))

    def hotel_requests(self) -> DataFrame:
        return extract_hotel_requests(self.read("hotel_requests"))

    def activities(self) -> DataFrame:
        """Return each CRM activity's latest revision, unless deleted, with normalized ``email`` and ``host``."""
        latest_df = first_per_key(
            self.read("crm_activities"), ["activity_id"], [F.desc("revision")]
        )
        return latest_df.where("NOT is_deleted").withColumns(
            {"email": fold("email"), "host": host("company_domain")}
        )

    def companies(self) -> DataFrame:
        """Return the latest company profile per ``host``."""
        return _latest_fetch_per_key(
            self.read("company_profiles"), "host", host("company_domain"), "profile_id"
        )

    def people(self) -> DataFrame:
        """Return the latest person profile per normalized ``email``."""
        return _latest_fetch_per_key(
            self.read("person_profiles"), "email", fold("work_email"), "profile_id"
        )

    def home_pages(self) -> DataFrame:
        """Return the latest successfully fetched page per ``host``."""
        return _latest_fetch_per_key(
            self.read("company_pages").where("http_status = 200"),
            "host",
            host("url"),
            "page_id",
        )

    def posts(self) -> DataFrame:
        """Return deduplicated posts that have an author, with the author's normalized ``email``."""
        posts_df = self.read("social_posts").where(is_not_blank("author_email"))
        return posts_df.select(
            "post_id", fold("author_email").alias("email"), "posted_at", "post_text"
        ).distinct()

    def hotels(self) -> DataFrame:
        """Return the hotel catalog with ``amenities`` normalized and deduplicated."""
        return self.read("hotels").withColumn(
            "amenities", normalize_string_set("amenities")
        )

    def reviews(self, *columns: str) -> DataFrame:
        """Return ``review_id`` and the given columns for deduplicated hotel reviews with non-blank text.

        Duplicates are exact copies, so ``distinct`` is sufficient. Unlike ``dropDuplicates``, it lets
        a plan that references the result twice reuse a single scan and shuffle.
        """
        return (
            self.read("hotel_reviews")
            .where(is_not_blank("review_text"))
            .select("review_id", *columns)
            .distinct()
        )


def _latest_fetch_per_key(
    df: DataFrame, key_col: str, key_expr: Column, id_col: str
) -> DataFrame:
    """Add ``key_expr`` as the column ``key_col`` and return the latest row per non-null key."""
    keyed_df = with_pushdown_barrier(df, key_col, key_expr).dropna(subset=[key_col])
    return first_per_key(keyed_df, [key_col], newest_first("fetched_at", id_col))
