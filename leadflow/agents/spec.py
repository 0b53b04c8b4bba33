"""Declarative agent specification and the shared transform that executes it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.documents import with_parsed_json
from leadflow.models.base import Model
from leadflow.operators.conversation import predict_with_tools
from leadflow.operators.frames import union_all
from leadflow.operators.inference import predict, repartition_for_inference
from leadflow.operators.tools import Toolbox
from leadflow.sources.outputs import validate_batch_name
from leadflow.sources.tables import MESSAGE_COLUMNS, parse_messages
from leadflow.statuses import DECLINED, ERROR, OK, PASSTHROUGH
from leadflow.storage import pinned

NO_TEXT = "no_text"
REPLY_NOT_JSON = "reply_not_json"


class OnError(Enum):
    """Error policy that determines what an agent publishes for a failed message."""

    ORIGINAL = "original"
    FAILED = "failed"
    CAUSE = "cause"
    CODE = "code"

    def text(self) -> Column:
        """Return the error payload: the original message, the literal ``failed``, the full cause, or the error code."""
        if self is OnError.FAILED:
            return F.lit("failed")
        if self is OnError.ORIGINAL:
            return F.col("raw_data")
        # A null message body stays null.
        return F.nullif(
            extract_error_code() if self is OnError.CODE else "cause", F.lit(NO_TEXT)
        )


def extract_error_code() -> Column:
    """Extract the error code from ``cause``, dropping any details after the first colon."""
    return F.substring_index("cause", ":", 1)


@dataclass(frozen=True, eq=False, kw_only=True)
class Agent:
    """A model with prompts and tools that consumes an input topic and publishes to handoff topics.

    Column expressions can reference the message's ``raw_data`` and, if ``reads_json`` is set, the parsed ``doc``.

    Attributes:
        takes: Predicate selecting the messages to process; the rest are silently dropped. Defaults to all.
        declines_others: Whether to emit unmatched messages with empty text and status ``declined`` instead.
        gate: DataFrame filter applied after ``takes``, for rules that need other tables.
        obstacle: Reason to skip the model call, or null to proceed. ``passthrough`` forwards the message
            unchanged; any other value becomes the error cause.
        prompt: Prompt sent to the model.
        repeat_prompt: Whether to repeat the prompt after the tool results.
        payload: Output expression, built from the ``reply`` text and, if ``replies_json`` is set, the parsed
            JSON in ``answer``. Defaults to the raw reply.
        repairs_replies: Whether to also accept a JSON reply inside a code fence or after prose.
        on_error: What to publish when processing fails.
        dead_letters: Dead-letter topic. Failed messages go here unchanged instead of to the handoff topics.
    """

    name: str
    system: str
    model: Model
    source: str
    handoffs: Sequence[str]
    prompt: Column
    tools: Toolbox | None = None
    repeat_prompt: bool = False
    reads_json: bool = False
    takes: Column | None = None
    declines_others: bool = False
    gate: Callable[[DataFrame], DataFrame] | None = None
    obstacle: Column | None = None
    replies_json: bool = False
    repairs_replies: bool = False
    payload: Column | None = None
    on_error: OnError = OnError.CAUSE
    dead_letters: str | None = None

    def __post_init__(self):
        validate_batch_name(self.name)
        if isinstance(self.handoffs, str) or not self.handoffs:
            raise ValueError(f"agent {self.name!r} needs a list of handoff topics")
        if len({self.source, *self.outputs}) <= len(self.outputs):
            raise ValueError(f"agent {self.name!r} names a topic twice")
        if self.declines_others and self.takes is None:
            raise ValueError(
                f"agent {self.name!r} takes all messages, so it has none to decline"
            )

    @property
    def outputs(self) -> list[str]:
        return (
            [*self.handoffs, self.dead_letters]
            if self.dead_letters
            else list(self.handoffs)
        )

    @property
    def rounds(self) -> int:
        """Number of model calls per message."""
        return 1 if self.tools is None else 2

    @property
    def batch_size(self) -> int:
        """Target number of messages per micro-batch."""
        return max(1, self.model.calls_per_batch // self.rounds)

    def process(
        self, messages_df: DataFrame, logged: bool = False, settled: bool = False
    ) -> DataFrame:
        """Process a batch and return the output messages with ``agent``, ``status``, ``cause`` and ``rounds``.

        Set ``logged`` to include a ``calls`` column. Every evaluation of the result calls the model again,
        so write it only once, or set ``settled`` to materialize it eagerly in shared storage.
        """
        df = messages_df.select(*MESSAGE_COLUMNS)
        if self.takes is None and self.gate is None:
            accepted_df = self._read(repartition_for_inference(df, self.model))
        else:
            # Filter before repartitioning so that only this agent's messages are counted and shuffled.
            accepted_df = (
                self._read(df)
                if self.takes is None
                else self._read(df).where(self.takes)
            )
            accepted_df = repartition_for_inference(
                self.gate(accepted_df) if self.gate else accepted_df, self.model
            )
        default_skip_reason = F.when(F.isnull("raw_data"), NO_TEXT)
        accepted_df = accepted_df.withColumn(
            "obstacle", default_skip_reason if self.obstacle is None else self.obstacle
        )
        result_df = self._published(
            self._answered(accepted_df, logged), ["calls"] if logged else []
        )
        result_df = pinned(result_df) if settled else result_df
        return (
            union_all([result_df, self._declined(df)])
            if self.declines_others
            else result_df
        )

    def _read(self, df: DataFrame) -> DataFrame:
        return parse_messages(df) if self.reads_json else df

    def _declined(self, df: DataFrame) -> DataFrame:
        declined_df = (
            self._read(df)
            .where(~self.takes.eqNullSafe(True))
            .select("message_id", "produced_at")
        )
        return declined_df.withColumns(
            {
                "raw_data": F.lit(""),
                "agent": F.lit(self.name),
                "status": F.lit(DECLINED),
            }
        )

    def _answered(self, df: DataFrame, logged: bool) -> DataFrame:
        model = replace(self.model, system=self.system)
        prompt = F.when(F.isnull("obstacle"), self.prompt)
        if self.tools is None:
            return predict(df, model, prompt, logged)
        return predict_with_tools(
            df, model, prompt, self.tools, self.repeat_prompt, logged
        )

    def _published(self, df: DataFrame, extra_columns: list[str]) -> DataFrame:
        skip_reason = F.col("obstacle")
        status = F.col("status")
        reply_error = F.when(F.isnull("reply"), "no_prompt")
        if self.replies_json:
            df = with_parsed_json(df, "answer", F.col("reply"), self.repairs_replies)
            reply_error = reply_error.when(F.isnull("answer"), REPLY_NOT_JSON)
        is_passthrough = skip_reason == PASSTHROUGH
        cause = F.coalesce(skip_reason, "error", reply_error)
        df = df.withColumns(
            {
                "status": F.when(is_passthrough, skip_reason)
                .when(cause.isNull(), OK)
                .otherwise(ERROR),
                "cause": F.when(is_passthrough, None).otherwise(cause),
            }
        )
        payload = (
            F.when(
                status == OK, F.col("reply") if self.payload is None else self.payload
            )
            .when(status == PASSTHROUGH, F.col("raw_data"))
            .otherwise(
                (OnError.ORIGINAL if self.dead_letters else self.on_error).text()
            )
        )
        rounds = F.when(status == OK, self.rounds)
        return df.withColumns(
            {"raw_data": payload, "agent": F.lit(self.name), "rounds": rounds}
        ).select(*MESSAGE_COLUMNS, "agent", "status", "cause", "rounds", *extra_columns)
