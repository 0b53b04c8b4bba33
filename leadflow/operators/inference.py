"""Per-row model inference with Arrow batching, concurrent calls and fault isolation.

Only model inputs are transferred to Python. Prompts are built and replies are parsed in the JVM.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, repeat
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from leadflow.functions.chat import CHOICES_TYPE, TOOL_CALLS_TYPE
from leadflow.functions.documents import with_pushdown_barrier
from leadflow.models.base import Choice, Client, Completion, Model, Request, ToolCall
from leadflow.models.turns import build_conversation, from_transcript, to_transcript
from leadflow.operators.concurrency import CallPool, CallResult
from leadflow.session import ship_library
from leadflow.statuses import OK, SKIPPED

# Columns that a completed call adds to its row.
REPLY_COLUMNS = ("status", "reply", "error")

# Schema of the log record for one call, used when logging is enabled.
CALL_TYPE = (
    "struct<started_at:timestamp,latency_ms:int,http_status:int,"
    f"prompt_tokens:int,completion_tokens:int,choices:{CHOICES_TYPE}>"
)
# Schema of a row's calls in order, each with the results of the tools it requested.
CALLS_TYPE = f"array<struct<call:{CALL_TYPE},results:array<string>>>"
RESPONSE_TYPE = f"struct<status:string,reply:string,error:string,requests:{TOOL_CALLS_TYPE},transcript:string,call:{CALL_TYPE}>"

# Conversations use far more memory as Python objects than in Arrow, so convert only this many at a time.
_ROWS_PER_SLICE = 250
# A worker keeps the current Arrow batch in memory while reading the next, and Spark allows up to 64 MB each.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20


class _Response(NamedTuple):
    status: str
    reply: str | None = None
    error: str | None = None
    requests: Sequence[ToolCall] = ()
    transcript: str | None = None
    call: tuple | None = None


def make_model_udf(
    spark: SparkSession,
    model: Model,
    tools: Sequence[dict] = (),
    *,
    repeat_prompt: bool = False,
    goes_on: bool = False,
    logged: bool = False,
) -> Callable[[Column], Column]:
    """Create a UDF that calls the model once per struct of ``prompt`` and, after tool calls, ``transcript`` and ``results``.

    The result contains ``status`` (``ok``, ``error`` or ``timeout``), ``reply`` (the contents of
    all choices, joined by newlines) and ``error``. A null prompt makes no call and is marked
    ``skipped``. If ``goes_on`` is set, the result also contains the tool ``requests`` and the
    ``transcript`` for the next call. If ``logged`` is set, it includes a ``call`` log record. The UDF
    is marked non-deterministic so that Catalyst never duplicates it.

    Sets a small Arrow batch size limit unless the session already has one. The setting is not
    restored, because Spark reads it only when the UDF runs.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
    response_type = DataType.fromDDL(RESPONSE_TYPE)
    arrow_type = to_arrow_type(response_type)

    def predict_row(client: Client, row: tuple) -> tuple[_Response, Completion]:
        prompt, *tool_state = row
        history = from_transcript(*tool_state) if tool_state else []
        turns = build_conversation(model.system, prompt, history, repeat_prompt)
        completion = _validate_response(
            client(
                Request(
                    model.model_id, turns, tools, model.max_output_tokens, model.timeout
                )
            )
        )
        reply = "\n".join([choice.content or "" for choice in completion.choices])
        if not goes_on:
            return _Response(OK, reply), completion
        tool_calls = [
            tool_call
            for choice in completion.choices
            for tool_call in choice.tool_calls
        ]
        return (
            _Response(
                OK, reply, None, tool_calls, to_transcript(history, completion.choices)
            ),
            completion,
        )

    def call_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = model.connect()
        pool = CallPool(
            partial(predict_row, client),
            model.max_in_flight,
            model.timeout,
            cancel=getattr(client, "cancel", None),
        )
        try:
            # Stream rows across batch boundaries so workers do not idle waiting for a batch's slowest call.
            rows = chain.from_iterable(map(_rows_of, batches))
            for responses in batched(_responses(pool, rows, logged), _ROWS_PER_SLICE):
                yield pa.array(responses, arrow_type)
        finally:
            if hasattr(client, "close"):
                client.close()

    return F.arrow_udf(call_model, response_type).asNondeterministic()


def _rows_of(batch: pa.StructArray) -> Iterator[tuple]:
    for start in range(0, len(batch), _ROWS_PER_SLICE):
        yield from zip(
            *[
                field.to_pylist()
                for field in batch.slice(start, _ROWS_PER_SLICE).flatten()
            ]
        )


def _responses(
    pool: CallPool, rows: Iterable[tuple], logged: bool
) -> Iterator[_Response]:
    """Yield a response for each row, in input order. Rows with a null prompt bypass the pool."""
    has_prompt_flags: deque[bool] = deque()

    def has_prompt(row: tuple) -> bool:
        has_prompt_flags.append(row[0] is not None)
        return has_prompt_flags[-1]

    for result in pool.outcomes(filter(has_prompt, rows)):
        while not has_prompt_flags.popleft():
            yield _Response(SKIPPED)
        yield _response(result, logged)
    yield from repeat(_Response(SKIPPED), len(has_prompt_flags))


def _response(result: CallResult, logged: bool) -> _Response:
    if result.status == OK:
        (response, (choices, *token_counts)), http_status = result.value, 200
    else:
        response = _Response(result.status, error=result.error)
        http_status = result.http_status
        choices, token_counts = None, (None, None)
    if not logged:
        return response
    return response._replace(
        call=(
            int(result.started * 1e6),
            round(result.seconds * 1e3),
            http_status,
            *token_counts,
            choices,
        )
    )


def _validate_response(response: Completion | Sequence[Choice] | str) -> Completion:
    """Validate and normalize a response, so a malformed one fails only its own call, not the batch's Arrow conversion."""
    if isinstance(response, str):
        return Completion([Choice(_sanitize_text(response), tool_calls=())])
    choices, *token_counts = (
        response if isinstance(response, Completion) else Completion(response)
    )
    sanitized_choices = [
        Choice(
            _sanitize_text(content),
            _sanitize_text(reason),
            [ToolCall(*map(_sanitize_text, call)) for call in calls or ()],
        )
        for content, reason, calls in map(attrgetter(*Choice._fields), choices)
    ]
    return Completion(
        sanitized_choices,
        *(
            count if type(count) is int and 0 <= count < 1 << 31 else None
            for count in token_counts
        ),
    )


def _sanitize_text(value: str | None) -> str | None:
    """Replace lone surrogates, which Arrow cannot encode. Raises ``TypeError`` for anything but a string or None."""
    return (
        value
        if value is None or str.isascii(value)
        else value.encode(errors="replace").decode()
    )


def failed_response(status: Column | str, error: Column | str) -> Column:
    """Build a struct with the :func:`make_model_udf` response schema for a conversation that ends without a reply."""
    return F.struct(
        status, F.lit(None), error, F.array(), F.lit(None), F.lit(None)
    ).cast(RESPONSE_TYPE)


def logged_calls(*rounds: tuple[str, str]) -> Column:
    """Build an array of the calls made, from SQL expressions for each round's call record and tool results."""
    entries = ", ".join(
        f"struct({call} AS call, {results} AS results)" for call, results in rounds
    )
    return F.expr(
        f"filter(cast(array({entries}) AS {CALLS_TYPE}), entry -> entry.call IS NOT NULL)"
    )


def predict(
    df: DataFrame, model: Model, prompt: Column, logged: bool = False
) -> DataFrame:
    """Call a model without tools once for each row with a non-null prompt.

    Adds ``status``, ``reply`` and ``error`` and, if ``logged``, the row's ``calls``.
    """
    model_udf = make_model_udf(df.sparkSession, model, logged=logged)
    # Spark fails to plan a UDF whose argument contains nested lambdas, so pass it a plain column.
    responses_df = with_pushdown_barrier(df, "_prompt", prompt).withColumn(
        "_response", model_udf(F.struct("_prompt"))
    )
    if logged:
        responses_df = responses_df.withColumn(
            "calls", logged_calls(("_response.call", "NULL"))
        )
    return responses_df.withColumns(
        {name: F.expr(f"_response.{name}") for name in REPLY_COLUMNS}
    ).drop("_prompt", "_response")


def task_count(spark: SparkSession, model: Model, num_calls: int) -> int:
    """Return the number of inference tasks: full waves across all cores, or fewer tasks if there are few calls.

    Spark sizes tasks by bytes, but inference on even a small row can take seconds.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(num_calls / (num_cores * model.calls_per_task))
    num_tasks = max(
        1, min(num_cores * num_waves, math.ceil(num_calls / model.max_in_flight))
    )
    return min(num_tasks, model.max_tasks or num_tasks)


def repartition_for_inference(
    df: DataFrame, model: Model, key: str = "message_id"
) -> DataFrame:
    """Repartition a materialized DataFrame by a unique key to distribute model calls evenly across tasks."""
    return df.repartition(task_count(df.sparkSession, model, df.count()), key)
