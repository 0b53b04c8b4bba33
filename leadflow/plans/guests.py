"""Parse hotel requests and match guest preferences against the hotel catalogue and reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions.documents import with_pushdown_barrier
from leadflow.functions.hotels import (
    NO_REVIEWS,
    REVIEW_SEPARATOR,
    parse_activity_time,
    extract_reviews,
    guest_email,
    extract_label_value,
    valid_rating,
    extract_hotel_id,
    wishes,
)
from leadflow.functions.text import clean, join_sorted, first_matching_name, words
from leadflow.operators.frames import repartition_for_fan_out
from leadflow.operators.joins import lookup_join
from leadflow.operators.ranking import collect_by_rank, newest_first, top_per_key
from leadflow.sources.tables import Tables
from leadflow.storage import pinned

_FIRST_WORD_BUCKETS = 1024


def _views(tables: Tables) -> DataFrame:
    """Return the viewed ``hotel_id`` and the requested amenities (``wishes``) for each request."""
    return tables.hotel_requests().select(
        "message_id", extract_hotel_id().alias("hotel_id"), wishes().alias("wishes")
    )


def _review_counts(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("hotel_id").agg(F.count("*").alias("review_count"))


def parse_hotel_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's labelled text into typed columns and validate the hotel against the catalogue.

    Labels are optional and may appear in any order. ``status`` is ``ok`` or the validation failure:
    ``broken``, ``no_context``, ``no_hotel`` or ``unknown_hotel``.
    """
    tables = Tables(spark, data_dir)
    requests = tables.hotel_requests().select(
        "message_id",
        first_matching_name(
            {"broken": F.isnull("doc"), "no_context": F.isnull("context")}
        ).alias("status"),
        guest_email().alias("guest_email"),
        extract_hotel_id().alias("hotel_id"),
        parse_activity_time().alias("activity_at"),
        extract_label_value("Hotel Name").alias("hotel_name"),
        extract_label_value("City").alias("city"),
        extract_label_value("Similar Hotels").alias("similar_hotels"),
    )
    hotels = tables.hotels().select("hotel_id", F.lit(True).alias("listed"))
    hotel_status = first_matching_name(
        {"no_hotel": F.isnull("hotel_id"), "unknown_hotel": F.isnull("listed")}, "ok"
    )
    return (
        lookup_join(requests, hotels, "hotel_id")
        .withColumn("status", F.coalesce("status", hotel_status))
        .drop("listed")
    )


def split_request_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and deduplicate the reviews in each request, so that each is sent to the model only once.

    Returns one row per request and review text. ``review_no`` is the position of the first occurrence
    and ``copies`` is the number of occurrences.
    """
    # Sorting makes duplicates adjacent, so a single pass finds them without a shuffle.
    numbered_texts = F.transform(
        extract_reviews(),
        lambda text, index: F.struct(text.alias("text"), (index + 1).alias("number")),
    )
    requests = with_pushdown_barrier(
        Tables(spark, data_dir).hotel_requests(), "pieces", F.sort_array(numbered_texts)
    )
    sorted_texts = F.col("pieces")
    group_starts = F.col("starts")
    first_indices = F.transform(
        sorted_texts,
        lambda x, index: F.when(
            ~x["text"].eqNullSafe(F.get(sorted_texts, index - 1)["text"]), index
        ),
    )
    reviews = F.transform(
        group_starts,
        lambda start, index: F.struct(
            F.get(sorted_texts, start)["number"].alias("review_no"),
            F.get(sorted_texts, start)["text"].alias("review_text"),
            (
                F.coalesce(F.get(group_starts, index + 1), F.size(sorted_texts)) - start
            ).alias("copies"),
        ),
    )
    return requests.withColumn("starts", F.array_compact(first_indices)).select(
        "message_id", F.inline(reviews)
    )


def guest_amenity_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each guest's requested amenities against the viewed hotel and score the coverage from 0 to 100.

    Provides computed facts for a report's amenity section, so they need not be guessed. Returns one row per
    request for a catalogued hotel. The score is null if the guest requested no amenities.
    """
    tables = Tables(spark, data_dir)
    matching_amenities = F.array_intersect("wishes", "amenities")
    return lookup_join(_views(tables), tables.hotels(), "hotel_id", how="inner").select(
        "message_id",
        "hotel_id",
        join_sorted(matching_amenities).alias("matching_amenities"),
        join_sorted(F.array_except("wishes", "amenities")).alias(
            "unavailable_amenities"
        ),
        F.try_divide(F.size(matching_amenities) * 100, F.size("wishes"))
        .cast("int")
        .alias("match_score"),
    )


def _find_phrase_mentions(reviews: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per review and matching ``phrase`` for its hotel. ``length`` is a phrase's word count.

    To avoid comparing every review with every phrase, reviews are split into n-grams of the required
    lengths and equi-joined to the phrases. A small set of first-word hash buckets per hotel and
    length prunes most n-grams before they are built.
    """

    def hash_to_bucket(word: Column) -> Column:
        return F.pmod(F.hash(word), F.lit(_FIRST_WORD_BUCKETS))

    prefilters = (
        phrases.groupBy("hotel_id", "length")
        .agg(
            F.collect_set(hash_to_bucket(F.substring_index("phrase", " ", 1))).alias(
                "first_words"
            )
        )
        .groupBy("hotel_id")
        .agg(F.collect_list(F.struct("length", "first_words")).alias("shapes"))
    )
    ngrams = (
        with_pushdown_barrier(
            lookup_join(reviews, prefilters, "hotel_id", how="inner"),
            "words",
            words("review_text"),
        )
        .selectExpr("*", "inline(shapes)")
        .selectExpr("*", "posexplode(words) AS (start, word)")
        .where(F.array_contains("first_words", hash_to_bucket(F.col("word"))))
        .selectExpr(
            *reviews.drop("review_text").columns,
            "array_join(slice(words, start + 1, length), ' ') AS phrase",
        )
    )
    return lookup_join(
        ngrams, phrases, "hotel_id", "phrase", how="left_semi"
    ).distinct()


def reviews_for_guest_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the viewed hotel's reviews that mention each requested amenity, and average their ratings.

    A mention is a whole-word phrase match. Amenities without mentions are kept with a count of 0.
    Reviews are searched once per hotel and distinct amenity, regardless of how many guests request it.
    """
    tables = Tables(spark, data_dir)
    requested = (
        _views(tables)
        .withColumn("amenity", F.explode("wishes"))
        .drop("wishes")
        .dropna(subset=["hotel_id"])
    )
    tokens = words("amenity")
    requested = pinned(
        requested.withColumns(
            {"phrase": F.array_join(tokens, " "), "length": F.size(tokens)}
        )
    )
    phrases = (
        requested.where("length > 0").select("hotel_id", "phrase", "length").distinct()
    )
    mentions = (
        _find_phrase_mentions(
            tables.reviews("hotel_id", "reviewed_at", "rating", "review_text"), phrases
        )
        .groupBy("hotel_id", "phrase")
        .agg(
            F.count("*").alias("mentions"),
            F.avg(valid_rating()).alias("mean_rating"),
            F.max(F.struct("reviewed_at", "review_id"))["review_id"].alias(
                "newest_review_id"
            ),
        )
    )
    return (
        lookup_join(requested, mentions, "hotel_id", "phrase")
        .fillna({"mentions": 0})
        .select("message_id", "amenity", "mentions", "mean_rating", "newest_review_id")
    )


def alternative_hotels(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Recommend hotels in the same city that match a guest's preferences and resemble the viewed hotel.

    Intended for guests who did not book. Returns up to ``top_n`` rows per request, ranked by requested
    amenities matched, then by amenities shared with the viewed hotel, then by review count.

    Hotels are ranked once per distinct pair of viewed hotel and ``wishes``, not once per request. Among
    hotels with the same city and amenities, only the most reviewed can be recommended, so the rest are
    pruned before ranking.
    """
    tables = Tables(spark, data_dir)
    hotels = (
        tables.hotels()
        .dropna(subset=["city", "country"])
        .select("hotel_id", "city", "country", "amenities")
    )
    popularity_order = [F.desc("review_count"), F.asc("candidate")]
    candidates = (
        hotels.join(_review_counts(tables.reviews("hotel_id")), "hotel_id", "left")
        .fillna({"review_count": 0})
        .withColumnsRenamed({"hotel_id": "candidate", "amenities": "offered"})
    )
    # Keep one extra candidate per group, since the viewed hotel itself may be among them.
    top_candidates = top_per_key(
        candidates, ["city", "country", "offered"], popularity_order, top_n + 1
    ).drop("rank")

    views = pinned(_views(tables))
    distinct_views = lookup_join(
        views.select("hotel_id", "wishes").distinct(), hotels, "hotel_id", how="inner"
    )
    scored_candidates = (
        lookup_join(
            repartition_for_fan_out(distinct_views, "hotel_id", "wishes"),
            top_candidates,
            "city",
            "country",
            how="inner",
        )
        .where("candidate <> hotel_id")
        .withColumns(
            {
                "wishes_met": F.size(F.array_intersect("wishes", "offered")),
                "shared_amenities": F.size(F.array_intersect("amenities", "offered")),
            }
        )
    )
    ranking_order = [
        F.desc("wishes_met"),
        F.desc("shared_amenities"),
        *popularity_order,
    ]
    recommendations = top_per_key(
        scored_candidates, ["hotel_id", "wishes"], ranking_order, top_n
    )
    return lookup_join(
        views, recommendations, "hotel_id", "wishes", how="inner"
    ).selectExpr(
        "message_id",
        "rank AS rank_no",
        "candidate AS hotel_id",
        "wishes_met",
        "shared_amenities",
        "review_count",
    )


def review_context_budget(
    spark: SparkSession, data_dir: str, budget: int = 2000
) -> DataFrame:
    """Pack each hotel's latest reviews into ``budget`` characters of prompt context, without truncating any.

    A review that exceeds the budget on its own is skipped. Otherwise packing stops at the first review that
    does not fit, even if an older one would. ``omitted`` is the number of reviews left out.
    """
    tables = Tables(spark, data_dir)
    reviews = tables.reviews("hotel_id", "reviewed_at", "review_text").where(
        "hotel_id IS NOT NULL"
    )
    sep_len = len(REVIEW_SEPARATOR)
    eligible_reviews = (
        with_pushdown_barrier(reviews, "text", F.trim(clean("review_text")))
        .where(F.length("text").between(1, budget))
        .select("hotel_id", "review_id", "reviewed_at", "text")
    )
    # Upper bound on how many reviews fit, assuming one character each. Older reviews can be pruned.
    max_reviews = (budget + sep_len) // (1 + sep_len)
    latest_reviews = top_per_key(
        eligible_reviews,
        ["hotel_id"],
        newest_first("reviewed_at", "review_id"),
        max_reviews,
    )
    cumulative_len = (
        F.sum(F.length("text") + sep_len).over(
            Window.partitionBy("hotel_id").orderBy("rank")
        )
        - sep_len
    )
    packed = (
        latest_reviews.withColumn("used", cumulative_len)
        .where(F.col("used") <= budget)
        .groupBy("hotel_id")
        .agg(
            F.count("*").cast("int").alias("included"),
            F.array_join(collect_by_rank("text"), REVIEW_SEPARATOR).alias(
                "reviews_text"
            ),
        )
    )
    return (
        tables.hotels()
        .join(_review_counts(reviews), "hotel_id", "left")
        .join(packed, "hotel_id", "left")
        .fillna({"review_count": 0, "included": 0, "reviews_text": NO_REVIEWS})
        .selectExpr(
            "hotel_id", "included", "review_count - included AS omitted", "reviews_text"
        )
    )
