"""Run slow calls concurrently within one task, with a concurrency limit and a per-call timeout."""

from __future__ import annotations

import threading
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any, NamedTuple

from leadflow.models.base import ModelError
from leadflow.statuses import ERROR, OK, TIMEOUT

_POLL_INTERVAL_SECONDS = 0.005
# A call is considered hung this long after its timeout. Also the grace period after cancellation.
_HUNG_AFTER_SECONDS = 30.0
# Results are yielded in order, so this limits how far each worker can run ahead of a slow call.
_MAX_PENDING_CALLS_PER_WORKER = 100


class CallResult(NamedTuple):
    """The result of a call. ``started`` is in Unix epoch seconds, and ``seconds`` is the time spent waiting for it."""

    status: str
    value: Any
    error: str | None
    http_status: int | None
    started: float
    seconds: float


class _Call:
    """A call and its recorded results. Only the first is used, so a reply after the timeout is discarded."""

    __slots__ = ("argument", "started", "clock", "outcomes")

    def __init__(self, argument: Any):
        self.argument = argument
        self.started = self.clock = 0.0
        self.outcomes: list[CallResult] = []

    def seconds(self) -> float:
        return time.monotonic() - self.clock

    def end(
        self,
        status: str,
        value: Any = None,
        error: str | None = None,
        http_status: int | None = None,
    ) -> None:
        self.outcomes.append(
            CallResult(status, value, error, http_status, self.started, self.seconds())
        )


class _Worker(threading.Thread):
    """A thread that runs queued calls sequentially until the queue is empty."""

    def __init__(self, pool: CallPool):
        super().__init__(daemon=True)
        self._pool = pool
        self.call: _Call | None = None
        self.given_away = False

    def run(self) -> None:
        pool = self._pool
        while not self.given_away:
            try:
                call = pool.waiting.popleft()
            except IndexError:
                return
            call.started, call.clock = time.time(), time.monotonic()
            self.call = call
            try:
                result = OK, pool.function(call.argument)
            except TimeoutError:
                result = pool.timed_out
            except ModelError as exc:
                result = ERROR, None, _sanitize_message(str(exc)), exc.http_status
            except BaseException as exc:
                result = ERROR, None, _sanitize_message(f"{type(exc).__name__}: {exc}")
            call.end(*(result if call.seconds() <= pool.timeout else pool.timed_out))
            self.call = None


def _sanitize_message(message: str) -> str:
    return message.encode(errors="replace").decode()


class CallPool:
    """A thread pool that applies a function to many arguments, with at most ``limit`` concurrent calls.

    A call's timeout starts when a worker picks it up. Exceptions never propagate: each becomes a :class:`CallResult`.

    Threads cannot be killed, so a timed-out call blocks its worker until it returns. ``cancel`` is invoked only when
    every worker is hung. If that frees none of them, the workers are abandoned so the task can finish.
    """

    def __init__(
        self,
        function: Callable[[Any], Any],
        limit: int,
        timeout: float,
        hung_after: float = _HUNG_AFTER_SECONDS,
        cancel: Callable[[], None] | None = None,
    ):
        self.function = function
        self.timeout = timeout
        self.timed_out = TIMEOUT, None, f"no reply within {timeout:g} s"
        self.waiting: deque[_Call] = deque()
        self._limit = limit
        self._hung_after = hung_after
        self._cancel = cancel
        self._slots: list[_Worker] = []

    def map(self, arguments: Iterable[Any]) -> list[CallResult]:
        """Return the result for each argument, in input order."""
        return list(self.outcomes(arguments))

    def outcomes(self, arguments: Iterable[Any]) -> Iterator[CallResult]:
        """Like :meth:`map`, but yield lazily, buffering only a bounded number of arguments and results."""
        call_iter = map(_Call, arguments)
        pending_calls = deque()
        while True:
            for call in islice(
                call_iter,
                self._limit * _MAX_PENDING_CALLS_PER_WORKER - len(pending_calls),
            ):
                pending_calls.append(call)
                self.waiting.append(call)
            if not pending_calls:
                return
            call = pending_calls.popleft()
            while not call.outcomes:
                self._expire_calls()
                if self._all_hang():
                    self._free_slots()
                self._fill_slots()
                time.sleep(_POLL_INTERVAL_SECONDS)
            yield call.outcomes[0]

    def _calls_older_than(self, seconds: float) -> list[_Call]:
        return [
            call
            for worker in self._slots
            if (call := worker.call) and call.seconds() > seconds
        ]

    def _expire_calls(self) -> None:
        for call in self._calls_older_than(self.timeout):
            if not call.outcomes:
                call.end(*self.timed_out)

    def _all_hang(self) -> bool:
        return (
            len(self._calls_older_than(self.timeout + self._hung_after)) == self._limit
        )

    def _free_slots(self) -> None:
        if self._cancel:
            self._cancel()
            deadline = time.monotonic() + self._hung_after
            while self._all_hang() and time.monotonic() < deadline:
                time.sleep(_POLL_INTERVAL_SECONDS)
        if self._all_hang():
            for worker in self._slots:
                worker.given_away = True

    def _fill_slots(self) -> None:
        self._slots = [
            worker
            for worker in self._slots
            if worker.is_alive() and not worker.given_away
        ]
        while self.waiting and len(self._slots) < self._limit:
            self._slots.append(_Worker(self))
            self._slots[-1].start()
