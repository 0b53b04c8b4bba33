"""Backtest a candidate scoring model or prompt on historical leads without affecting live topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.agents.leads import build_scoring_agent
from leadflow.agents.prompts import SCORING_PROMPT, PromptTemplate
from leadflow.functions.documents import (
    get_variant,
    to_json_string,
    get_string,
    parse_score,
    with_parsed_json,
)
from leadflow.functions.leads import NEXT_STEPS, UNKNOWN, scoring_skip_reason
from leadflow.models import stand_ins
from leadflow.models.base import Model
from leadflow.models.stand_ins import stand_in
from leadflow.sources.call_log import newest_answers
from leadflow.sources.tables import Tables, parse_messages
from leadflow.statuses import OK
from leadflow.storage import output_folder, pinned, materialize_to_parquet

UNUSABLE = "unusable"


def _evaluation(prefix: str, answer: Column) -> list[Column]:
    step = get_string(answer, "next_step")
    return [
        F.when(step.isin(*NEXT_STEPS), step)
        .otherwise(UNUSABLE)
        .alias(f"{prefix}_step"),
        parse_score(answer, "score").alias(f"{prefix}_score"),
        to_json_string(answer).alias(f"{prefix}_evaluation"),
    ]


def scoring_model_trial(
    spark: SparkSession,
    data_dir: str,
    model: Model = stand_in(stand_ins.scoring),
    prompt_template: PromptTemplate = SCORING_PROMPT,
    output_dir: str | None = None,
) -> DataFrame:
    """Rescore leads that have a logged answer with a candidate model or prompt, and compare scores and routing.

    Returns one row per old model, old step and new step. ``compared`` counts leads with both scores; over those,
    ``mean_shift`` is the mean difference (new minus old) and ``mean_gap`` is the mean absolute difference.
    Failed calls and replies without a known step are ``unusable``. Both evaluations of every lead are written
    to ``comparison``; the old model is never called.
    """
    tables = Tables(spark, data_dir)
    baseline_df = newest_answers(tables, "scoring").select(
        "message_id",
        F.coalesce("model_name", F.lit(UNKNOWN)).alias("old_model"),
        *_evaluation("old", F.col("answer")),
    )
    answered_leads_df = parse_messages(
        tables.read("researched_leads").join(baseline_df, "message_id")
    )
    leads_df = pinned(
        answered_leads_df.where(scoring_skip_reason().isNull()).drop("doc")
    )
    scored_df = build_scoring_agent(model, wording=prompt_template).process(leads_df)
    candidate_df = with_parsed_json(
        scored_df, "doc", F.when(F.col("status") == OK, F.col("raw_data"))
    ).select(
        "message_id",
        "cause",
        *_evaluation("new", get_variant("doc", "lead_evaluation")),
    )
    comparison_df = leads_df.select(*baseline_df.columns).join(
        pinned(candidate_df), "message_id"
    )
    score_delta = F.col("new_score") - F.col("old_score")
    return (
        materialize_to_parquet(
            comparison_df, output_folder(spark, output_dir, "trial") / "comparison"
        )
        .groupBy("old_model", "old_step", "new_step")
        .agg(
            F.count("*").alias("leads"),
            F.count(score_delta).alias("compared"),
            F.avg(score_delta).alias("mean_shift"),
            F.avg(F.abs(score_delta)).alias("mean_gap"),
        )
    )
