"""The pool that overlaps the calls of one task."""

import threading
import time

from leadflow.models.base import ModelError
from leadflow.operators.concurrency import CallPool


class ConcurrencyTracker:
    """Sleeps as long as it is told, and remembers how many calls it had under way at most."""

    def __init__(self):
        self._lock = threading.Lock()
        self._under_way = 0
        self.peak = 0

    def __call__(self, seconds):
        with self._lock:
            self._under_way += 1
            self.peak = max(self.peak, self._under_way)
        time.sleep(seconds)
        with self._lock:
            self._under_way -= 1
        return seconds


def test_calls_overlap_up_to_the_limit_and_keep_their_order():
    sleeper = ConcurrencyTracker()
    durations = [0.2 - number / 200 for number in range(30)]
    assert [
        outcome.value
        for outcome in CallPool(sleeper, limit=10, timeout=30).map(durations)
    ] == durations
    assert sleeper.peak == 10


def test_waiting_for_a_slot_does_not_count_towards_the_timeout():
    assert {
        outcome.status
        for outcome in CallPool(ConcurrencyTracker(), limit=1, timeout=0.5).map(
            [0.1] * 8
        )
    } == {"ok"}


def test_a_late_reply_is_discarded_and_keeps_its_slot_until_it_comes():
    sleeper = ConcurrencyTracker()
    outcomes = CallPool(sleeper, limit=1, timeout=0.3).map([0.7, 0.01])
    assert [(outcome.status, outcome.value) for outcome in outcomes] == [
        ("timeout", None),
        ("ok", 0.01),
    ]
    assert sleeper.peak == 1


def test_calls_that_hang_in_every_slot_do_not_block_the_rest():
    released = threading.Event()
    pool = CallPool(
        lambda hangs: hangs and released.wait(), limit=2, timeout=0.3, hung_after=0.1
    )
    try:
        assert [outcome.status for outcome in pool.map([True, True, False])] == [
            "timeout",
            "timeout",
            "ok",
        ]
    finally:
        released.set()


def test_calls_overlap_even_if_they_keep_the_processor_busy():
    sleeper = ConcurrencyTracker()

    def computes_then_waits(seconds):
        until = time.thread_time() + 0.03
        while time.thread_time() < until:
            pass
        return sleeper(seconds)

    CallPool(computes_then_waits, limit=10, timeout=30).map([0.02] * 30)
    assert sleeper.peak > 1


def test_the_limit_holds_while_some_calls_hang():
    sleeper = ConcurrencyTracker()
    outcomes = CallPool(sleeper, limit=10, timeout=0.3, hung_after=0.01).map(
        [3] * 9 + [0.02] * 50
    )
    assert [outcome.status for outcome in outcomes] == ["timeout"] * 9 + ["ok"] * 50
    assert sleeper.peak == 10


def test_calls_that_all_hang_are_cancelled_before_any_is_replaced():
    cancelled = threading.Event()
    under_way = threading.Semaphore(2)

    def call(hangs):
        assert under_way.acquire(blocking=False), "a third call was under way"
        cancelled.wait(10 * hangs)
        under_way.release()

    pool = CallPool(call, limit=2, timeout=0.2, hung_after=0.5, cancel=cancelled.set)
    assert [outcome.status for outcome in pool.map([True, True, False, False])] == [
        "timeout"
    ] * 2 + ["ok"] * 2


def test_an_outcome_tells_the_time_and_the_known_cause_of_a_failure():
    def refuse(seconds):
        time.sleep(seconds)
        raise ModelError("rate_limited", 429)

    before = time.time()
    [outcome] = CallPool(refuse, limit=1, timeout=30).map([0.1])
    assert (outcome.error, outcome.http_status) == ("rate_limited", 429)
    assert (
        before <= outcome.started <= time.time() - outcome.seconds
        and outcome.seconds >= 0.1
    )


def test_no_failure_escapes_or_touches_another_call():
    def call(failure):
        if failure:
            raise failure

    outcomes = CallPool(call, limit=2, timeout=30).map(
        [KeyError("x"), None, SystemExit(3), TimeoutError()]
    )
    assert [(outcome.status, outcome.error) for outcome in outcomes] == [
        ("error", "KeyError: 'x'"),
        ("ok", None),
        ("error", "SystemExit: 3"),
        ("timeout", "no reply within 30 s"),
    ]


def test_outcomes_come_in_order_while_most_arguments_are_still_unread():
    arguments = iter(range(5000))
    outcomes = CallPool(str, 2, 60).outcomes(arguments)
    assert [next(outcomes).value for _ in range(700)] == list(map(str, range(700)))
    assert next(arguments) <= 900
