"""Lightweight ML models for lead conversion, routing, review sentiment and interest segmentation.

Labelled rows whose id is divisible by five are held out as ``test``. Classifiers are fitted on the
``train`` split only, saved (to ``output_dir`` if provided), reloaded and used to score all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.chat import coalesce_to_empty_array
from leadflow.functions.leads import (
    NEXT_STEPS,
    lead_email,
    get_lead_field,
    lead_host,
    lead_source,
    next_step,
)
from leadflow.functions.text import fold, words
from leadflow.operators.joins import lookup_join
from leadflow.operators.learning import (
    classify,
    fit_segments,
    hash_features,
    train_classifier,
)
from leadflow.operators.ranking import first_per_key, newest_first, oldest_first
from leadflow.plans.sales import first_deal_outcomes
from leadflow.sources.tables import Tables
from leadflow.storage import output_folder, pinned

MIN_TERMS = 3


def _assign_split(id_col: str) -> Column:
    return (
        F.when(F.isnull("target"), "open")
        .when(F.col(id_col) % 5 == 0, "test")
        .otherwise("train")
    )


def _train_and_score(
    examples: DataFrame, id_col: str, num_classes: int, output_dir: str | None
) -> DataFrame:
    model_dir = output_folder(examples.sparkSession, output_dir, "classifier")
    examples = pinned(
        hash_features(examples).withColumn("split", _assign_split(id_col))
    )
    train_classifier(examples.where("split = 'train'"), num_classes, model_dir)
    return classify(examples, model_dir)


def _prefix_features(prefix: str, tokens: Column) -> Column:
    return F.transform(
        coalesce_to_empty_array(tokens),
        lambda token: F.concat(F.lit(f"{prefix}:"), token),
    )


def _magnitude_features(prefix: str, value: Column) -> Column:
    """Encode a number as cumulative log2 buckets, so that similar values share most features."""
    max_bucket = F.floor(F.log2(F.greatest(value, F.lit(1))))
    return _prefix_features(
        prefix,
        F.when(
            value.isNotNull(), F.sequence(F.lit(0), max_bucket).cast("array<string>")
        ),
    )


def _select_lead_forms(leads: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the form fields used for training, dropping leads without an ``email``."""
    return leads.select(
        "message_id",
        "produced_at",
        lead_email().alias("email"),
        lead_host().alias("host"),
        lead_source().alias("lead_source"),
        get_lead_field("job_title").alias("job_title"),
        get_lead_field("project_description").alias("description"),
        *extra_cols,
    ).dropna(subset=["email"])


def _with_lead_features(forms: DataFrame, tables: Tables) -> DataFrame:
    """Add a ``features`` column built from the form and company profile, skipping missing values."""
    description_tokens = coalesce_to_empty_array(words("description"))
    features = F.concat(
        _prefix_features("source", F.array("lead_source")),
        _prefix_features("title", words("job_title")),
        _prefix_features("says", F.array_distinct(description_tokens)),
        _magnitude_features("words", F.size(description_tokens)),
        _prefix_features(
            "company",
            F.array_compact(
                F.array(
                    fold("industry"),
                    fold("company_type"),
                    fold("funding_info.last_round"),
                )
            ),
        ),
        _magnitude_features("employees", F.col("employee_count")),
        _magnitude_features("openings", F.col("hiring_trends.open_positions")),
    )
    return lookup_join(forms, tables.companies(), "host").withColumn(
        "features", features
    )


def learn_lead_conversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on closed deals and predict each person's conversion probability from their first form.

    Returns one row per normalized email. ``label`` is the outcome of the first deal closed after the
    form. People without one are assigned to the ``open`` split and still get a ``win_probability``.
    """
    tables = Tables(spark, data_dir)
    first_forms = pinned(
        first_per_key(
            _select_lead_forms(tables.leads()),
            ["email"],
            oldest_first("produced_at", "message_id"),
        )
    )
    labelled = first_forms.join(
        first_deal_outcomes(first_forms, tables.activities()), "email", "left"
    )
    examples = _with_lead_features(labelled, tables).selectExpr(
        "email", "message_id", "features", "int(won) AS target"
    )
    return _train_and_score(examples, "message_id", 2, output_dir).selectExpr(
        "email",
        "message_id",
        "split",
        "target AS label",
        "probabilities[1] AS win_probability",
    )


def learn_next_step_router(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the scoring agent's next step per person, so high-confidence cases can skip the LLM call.

    ``label`` is the step from the person's latest evaluation. Features come only from the form and
    the company profile, and ``confidence`` is the probability of the predicted step.
    """
    tables = Tables(spark, data_dir)
    steps = F.lit(list(NEXT_STEPS))
    labelled = _select_lead_forms(
        tables.leads("scored_leads"), next_step().alias("label")
    ).where(F.col("label").isin(*NEXT_STEPS))
    latest_forms = first_per_key(
        labelled, ["email"], newest_first("produced_at", "message_id")
    )
    target = (F.array_position(steps, F.col("label")) - 1).alias("target")
    examples = _with_lead_features(latest_forms, tables).select(
        "message_id", "label", "features", target
    )
    confidence = F.array_max("probabilities")
    predicted_step = F.element_at(
        steps, F.array_position("probabilities", confidence).cast("int")
    )
    return _train_and_score(examples, "message_id", len(NEXT_STEPS), output_dir).select(
        "message_id",
        "split",
        "label",
        predicted_step.alias("predicted_step"),
        confidence.alias("confidence"),
    )


def learn_review_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on clearly positive or negative ratings and score every review.

    Ratings of 4 and 5 are labelled 1, ratings of 1 and 2 are labelled 0, and other reviews are ``open``.
    Features come only from the text, so the scores can also select highlights from unrated reviews.
    """
    rating, tokens = F.col("rating"), F.col("words")
    # Bigrams distinguish "not bad" from "bad".
    bigrams = F.transform(
        tokens,
        lambda token, index: F.concat_ws(
            " ", token, F.coalesce(F.get(tokens, index + 1), F.lit("."))
        ),
    )
    examples = (
        Tables(spark, data_dir)
        .reviews("rating", "review_text")
        .withColumn("words", words("review_text"))
        .select(
            "review_id",
            F.concat(tokens, bigrams).alias("features"),
            F.when(rating.isin(4, 5), 1).when(rating.isin(1, 2), 0).alias("target"),
        )
    )
    return _train_and_score(examples, "review_id", 2, output_dir).selectExpr(
        "review_id",
        "split",
        "target AS label",
        "probabilities[1] AS positive_probability",
    )


def lead_interest_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 8
) -> DataFrame:
    """Cluster leads by project description, so nurture content can be written once per ``segment``.

    Terms are distinct words of four or more letters. Leads with fewer than ``MIN_TERMS`` terms get a
    null segment. Segment ids are arbitrary.
    """
    terms = F.array_distinct(
        coalesce_to_empty_array(
            words(get_lead_field("project_description"), min_length=4)
        )
    )
    leads = pinned(
        Tables(spark, data_dir).leads().select("message_id", terms.alias("terms"))
    )
    has_min_terms = F.size("terms") >= MIN_TERMS
    if leads.where(has_min_terms).isEmpty():
        segmented = leads.withColumn("segment", F.lit(0))
    else:
        segmented = fit_segments(leads.where(has_min_terms), num_segments).transform(
            leads
        )
    return segmented.select(
        "message_id",
        F.size("terms").alias("term_count"),
        F.when(has_min_terms, F.col("segment")).alias("segment"),
    )
