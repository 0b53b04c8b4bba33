"""The interface between the library and a user-supplied language model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

# Default limits for model calls.
MAX_OUTPUT_TOKENS = 2048
MAX_IN_FLIGHT = 10
TIMEOUT_SECONDS = 90
SCORING_TIMEOUT_SECONDS = 30
CALLS_PER_TASK = 20_000
CALLS_PER_BATCH = 2_000_000


class ToolCall(NamedTuple):
    """A tool call requested by the model; ``arguments`` is a JSON string."""

    id: str
    name: str
    arguments: str


class Choice(NamedTuple):
    """One candidate completion in a model response."""

    content: str | None = None
    finish_reason: str | None = "stop"
    tool_calls: Sequence[ToolCall] | None = None


class Request(NamedTuple):
    """A model request. Each turn has a ``role``, ``content`` and, where applicable, ``tool_calls`` or ``tool_call_id``.

    Each tool has a ``name``, a ``description`` and the JSON Schema of its ``parameters``.
    """

    model_id: str
    turns: list[dict]
    tools: Sequence[dict]
    max_output_tokens: int
    timeout: float


class Completion(NamedTuple):
    """A model response with its reported token usage."""

    choices: Sequence[Choice]
    prompt_tokens: int | None = None
    completion_tokens: int | None = None


class ModelError(RuntimeError):
    """Raised when a model call fails with a known cause, which is reported verbatim."""

    def __init__(self, cause: str, http_status: int | None = None):
        super().__init__(cause)
        self.http_status = http_status


Client = Callable[[Request], Completion | Sequence[Choice] | str]


@dataclass(frozen=True)
class Model:
    """A model's configuration and call limits.

    ``connect`` runs on the executors, once per task, and returns the client. Use it to read secrets
    and open connections. The client is called concurrently from up to ``max_in_flight`` threads and
    returns a completion, a sequence of choices, or a string for a single choice. If defined, its
    ``close`` method is called when the task ends, and ``cancel`` when all its calls hang.

    Each task handles at most roughly ``calls_per_task`` calls, which bounds the cost of repeated calls
    when an executor is lost; ``calls_per_batch`` does the same for a streaming query that crashes. To
    stay within a provider's quota, ``max_tasks`` caps a step's cluster-wide concurrent calls
    at ``max_tasks`` times ``max_in_flight``.
    """

    name: str
    model_id: str
    connect: Callable[[], Client] = field(repr=False)
    system: str = ""
    max_output_tokens: int = MAX_OUTPUT_TOKENS
    max_in_flight: int = MAX_IN_FLIGHT
    timeout: float = TIMEOUT_SECONDS
    calls_per_task: int = CALLS_PER_TASK
    calls_per_batch: int = CALLS_PER_BATCH
    max_tasks: int | None = None

    def __post_init__(self):
        if (
            min(
                self.max_in_flight,
                self.timeout,
                self.calls_per_task,
                self.calls_per_batch,
            )
            <= 0
        ):
            raise ValueError(
                "max_in_flight, timeout, calls_per_task and calls_per_batch must be positive"
            )


class LeadModels(NamedTuple):
    """The model used by each agent in the lead pipeline."""

    research: Model
    scoring: Model
    outreach: Model
    nurture: Model
