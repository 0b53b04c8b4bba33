"""Entity resolution and similarity matching for companies and people without a shared join key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.leads import get_lead_field, lead_host
from leadflow.functions.text import (
    first_matching_name,
    normalize_string_set,
    host,
    null_if_empty,
)
from leadflow.operators.graphs import connected_components, resolve_terminal_nodes
from leadflow.operators.joins import lookup_join
from leadflow.operators.similarity import most_similar_set, match_within_one_edit
from leadflow.sources.tables import Tables
from leadflow.storage import pinned


def name_key(name: Column | str) -> Column:
    """Normalize a company name to lowercase alphanumerics without an ``inc`` or ``ltd`` suffix; null if empty."""
    return null_if_empty(
        F.regexp_replace(
            F.regexp_replace(F.lower(name), "[^a-z0-9]+", ""), r"(?:inc|ltd)\z", ""
        )
    )


def fuzzy_company_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match leads whose host has no company profile to company names within an edit distance of one.

    Names are normalized with :func:`name_key`. Returns one row per such lead, with the number of
    ``candidates`` and the closest match. Ties are broken alphabetically by host.
    """
    tables = Tables(spark, data_dir)
    companies = pinned(
        tables.companies().select("host", name_key("company_name").alias("known"))
    )
    leads = tables.leads().select(
        "message_id",
        lead_host().alias("host"),
        get_lead_field("company_name").alias("name"),
    )
    unmatched_leads = pinned(
        lookup_join(leads, companies, "host", how="left_anti").select(
            "message_id", name_key("name").alias("probe")
        )
    )
    # Deduplicate names so each is matched once, however many leads or companies share it.
    company_names = (
        companies.dropna()
        .groupBy("known")
        .agg(F.min("host").alias("host"), F.count("*").alias("companies"))
    )
    matches = (
        match_within_one_edit(
            unmatched_leads.select("probe").distinct(), company_names.select("known")
        )
        .join(company_names, "known")
        .groupBy("probe")
        .agg(
            F.min(F.struct("distance", "host")).alias("best"),
            F.sum("companies").alias("candidates"),
        )
    )
    return lookup_join(unmatched_leads, matches, "probe").selectExpr(
        "message_id",
        "probe AS name_key",
        "best.host AS matched_host",
        "best.distance",
        "coalesce(candidates, 0) AS candidates",
    )


def lookalike_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each prospect to the won customer with the most similar tech stack, to cite in outreach.

    Prospects whose Jaccard similarity to every customer is below 0.5 are excluded.
    """
    tables = Tables(spark, data_dir)
    customer_hosts = (
        tables.activities()
        .where("activity_type = 'deal_won'")
        .select("host", F.lit(True).alias("is_customer"))
        .distinct()
    )
    companies = tables.companies().select(
        "host", normalize_string_set("technologies_used").alias("technologies")
    )
    companies = pinned(
        companies.where("size(technologies) > 0").join(customer_hosts, "host", "left")
    )
    prospects = companies.where("is_customer IS NULL").selectExpr(
        "host AS prospect_host", "technologies AS probe"
    )
    customers = (
        companies.where("is_customer")
        .groupBy(F.col("technologies").alias("known"))
        .agg(F.min("host").alias("customer_host"))
    )
    best_matches = lookup_join(
        most_similar_set(
            prospects.select("probe").distinct(), customers.select("known")
        ),
        customers,
        "known",
    )
    return lookup_join(prospects, best_matches, "probe", how="inner").select(
        "prospect_host", "customer_host", "similarity"
    )


def resolve_email_identities(activities: DataFrame) -> DataFrame:
    """Map each ``email`` in the activities to a ``person`` id shared by all linked emails.

    Also returns each email's ``activities`` count and the number of ``contacts`` for which it is the
    lexicographically smallest email, so both can be summed per person without double counting.
    """
    links = pinned(
        activities.dropna(subset=["email"]).groupBy("email", "contact_id").count()
    )
    # Link each of a contact's emails to its minimum email to connect them without generating all pairs.
    min_emails = links.groupBy("contact_id").agg(F.min("email").alias("smallest"))
    links = pinned(lookup_join(links, min_emails, "contact_id"))
    components = connected_components(
        links.selectExpr("email AS a", "smallest AS b")
    ).toDF("email", "person")
    return (
        links.groupBy("email")
        .agg(
            F.sum("count").alias("activities"),
            F.expr("count_if(email = smallest) AS contacts"),
        )
        .join(components, "email", "left")
        .withColumn("person", F.coalesce("person", "email"))
    )


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster emails by person, following transitive links through shared CRM contacts.

    Returns one row per normalized email. Each person is identified by their alphabetically first email,
    and ``emails``, ``contacts`` and ``activities`` are totals for the whole cluster.
    """
    identities = pinned(resolve_email_identities(Tables(spark, data_dir).activities()))
    clusters = identities.groupBy("person").agg(
        F.min("email").alias("person_email"),
        F.count("*").alias("emails"),
        F.sum("contacts").alias("contacts"),
        F.sum("activities").alias("activities"),
    )
    return lookup_join(identities.select("email", "person"), clusters, "person").drop(
        "person"
    )


def website_redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each host's redirect chain as ``resolved`` (reaches a page), ``dead_end`` or ``loop``.

    Leads often submit a company's former domain. A host's state is its latest fetch that returned a
    page or redirect. ``final_host``, ``page_id`` and ``hops`` are set only for resolved hosts.
    """
    # Failed fetches are uninformative, so ignore them. A host with only failed fetches gets a null state.
    is_page_or_redirect = F.col("http_status").isin(200, 301, 302)
    latest_state = F.max(
        F.when(
            is_page_or_redirect,
            F.struct("fetched_at", "page_id", "http_status", "redirect_url"),
        )
    )
    pages = Tables(spark, data_dir).read("company_pages")
    hosts = pinned(
        pages.groupBy(host("url").alias("host"))
        .agg(latest_state.alias("state"))
        .dropna(subset=["host"])
        .select("host", "state.*")
    )
    redirects = hosts.where("http_status <> 200").select(
        F.col("host").alias("node"), host("redirect_url").alias("target")
    )
    terminal_hosts = hosts.where("http_status IS NULL OR http_status = 200").selectExpr(
        "host AS node", "host AS target", "0 AS hops", "true AS ended"
    )
    target_pages = hosts.where("http_status = 200").selectExpr(
        "host AS target", "page_id"
    )
    is_resolved = F.isnotnull("page_id")
    return lookup_join(
        resolve_terminal_nodes(redirects).unionByName(terminal_hosts),
        target_pages,
        "target",
    ).select(
        F.col("node").alias("host"),
        first_matching_name(
            {"resolved": is_resolved, "dead_end": F.col("ended")}, "loop"
        ).alias("outcome"),
        F.when(is_resolved, F.col("target")).alias("final_host"),
        "page_id",
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )
