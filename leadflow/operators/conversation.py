"""Tool-calling conversations: model calls alternate with joins that execute the requested tools.

Responses are checkpointed before their tool calls are executed. Model output is non-deterministic,
so a recomputed call might no longer match its tool results, and it would also be billed
twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.chat import coalesce_to_empty_array
from leadflow.functions.documents import with_pushdown_barrier
from leadflow.models.base import Model
from leadflow.operators.frames import union_all
from leadflow.operators.inference import (
    REPLY_COLUMNS,
    failed_response,
    logged_calls,
    make_model_udf,
)
from leadflow.operators.tools import Toolbox
from leadflow.session import run_concurrently
from leadflow.statuses import ERROR, OK, ROUND_LIMIT
from leadflow.storage import pinned

_REPLY_FIELDS = [f"_response.{name}" for name in REPLY_COLUMNS]
_HAS_TOOL_REQUESTS = "size(_response.requests) > 0"


def predict_with_tools(
    df: DataFrame,
    model: Model,
    prompt: Column,
    tools: Toolbox,
    repeat_prompt: bool = False,
    logged: bool = False,
) -> DataFrame:
    """Call the model, execute its tool calls, and call it again, ignoring any further tool calls.

    Adds ``status``, ``reply`` and ``error`` and, if ``logged``, the row's ``calls``. A failed first
    call or a rejected tool call ends that row's conversation. With ``repeat_prompt``, the
    prompt is repeated after the tool results.
    """
    model_udf = make_model_udf(
        df.sparkSession,
        model,
        tools.declarations(),
        repeat_prompt=repeat_prompt,
        logged=logged,
    )
    first_round_df = _start_conversations(df, model, prompt, tools, logged)
    if not logged:
        return _continue_conversations(first_round_df, tools, model_udf).select(
            *df.columns, *_REPLY_FIELDS
        )
    calls = logged_calls(
        ("_first", "if(_response.call IS NULL, NULL, _results)"),
        ("_response.call", "NULL"),
    )
    second_round_df = _continue_conversations(
        first_round_df.withColumn("_first", F.col("_response.call")), tools, model_udf
    )
    return second_round_df.select(*df.columns, *_REPLY_FIELDS, calls.alias("calls"))


def run_tool_loop(
    df: DataFrame, model: Model, prompt: Column, tools: Toolbox, max_tool_rounds: int
) -> DataFrame:
    """Execute tool calls until the model stops requesting them, for at most ``max_tool_rounds`` rounds.

    Adds ``status``, ``reply`` and ``error``, the number of ``tool_rounds`` executed and the list of
    all ``tool_results``. Rows with pending tool calls at the limit get the status ``round_limit``.
    Each round processes only the unfinished rows.
    """
    model_udf = make_model_udf(
        df.sparkSession, model, tools.declarations(), goes_on=True
    )
    initial_state = {
        "tool_rounds": F.lit(0),
        "tool_results": F.expr("CAST(array() AS array<string>)"),
    }
    state_update = {
        "tool_rounds": F.expr("tool_rounds + 1"),
        "tool_results": F.concat("tool_results", "_results"),
    }
    responses_df = _start_conversations(df, model, prompt, tools).withColumns(
        initial_state
    )
    finished_dfs = []
    for _ in range(max_tool_rounds):
        pending_df = responses_df.where(_HAS_TOOL_REQUESTS)
        if pending_df.isEmpty():
            break
        finished_dfs.append(responses_df.where(f"NOT {_HAS_TOOL_REQUESTS}"))
        responses_df = pinned(
            _continue_conversations(pending_df, tools, model_udf)
            .withColumns(state_update)
            .drop("_results")
        )
    limit_response = failed_response(
        F.lit(ROUND_LIMIT), F.lit(f"still asking after {max_tool_rounds} uses of tools")
    )
    finished_dfs.append(
        responses_df.withColumn(
            "_response",
            F.coalesce(F.when(F.expr(_HAS_TOOL_REQUESTS), limit_response), "_response"),
        )
    )
    return union_all(finished_dfs).select(*df.columns, *initial_state, *_REPLY_FIELDS)


def _start_conversations(
    df: DataFrame, model: Model, prompt: Column, tools: Toolbox, logged: bool = False
) -> DataFrame:
    """Make the first model call and assign row IDs, checkpointing to keep the IDs stable."""
    model_udf = make_model_udf(
        df.sparkSession, model, tools.declarations(), goes_on=True, logged=logged
    )
    responses_df = with_pushdown_barrier(df, "_prompt", prompt).withColumns(
        {
            "_response": model_udf(F.struct("_prompt")),
            "_row": F.monotonically_increasing_id(),
        }
    )
    return run_concurrently(
        df.sparkSession, lambda: pinned(responses_df), tools.prepare
    )[0]


def _continue_conversations(
    responses_df: DataFrame, tools: Toolbox, model_udf: Callable[[Column], Column]
) -> DataFrame:
    """Add ``_results`` for the tool calls in ``_response``, then replace ``_response`` with the next model response."""
    num_partitions = max(1, responses_df.rdd.getNumPartitions())
    results_df = tools.serve(
        responses_df, "_row", F.col("_response.requests"), num_partitions
    ).toDF("_row", "_results", "_refusal")
    # A sort-merge join preserves the number of inference tasks and spills to disk if a task's results are large.
    joined_df = responses_df.repartition(num_partitions, "_row").join(
        results_df.hint("merge"), "_row", "left"
    )
    failure = F.coalesce(
        F.when(
            F.expr(f"_response.status <> '{OK}'"),
            failed_response("_response.status", "_response.error"),
        ),
        F.when(F.isnotnull("_refusal"), failed_response(F.lit(ERROR), "_refusal")),
    )
    return (
        joined_df.withColumns(
            {"_failure": failure, "_results": coalesce_to_empty_array("_results")}
        )
        .withColumn(
            "_next",
            model_udf(
                F.expr(
                    "struct(if(_failure IS NULL, _prompt, NULL), _response.transcript, _results)"
                )
            ),
        )
        .withColumn("_response", F.coalesce("_failure", "_next"))
        .drop("_failure", "_next", "_refusal")
    )
