"""Test helpers for building small inputs, recording model calls and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.models.base import Model
from leadflow.sources.tables import MESSAGE_SCHEMA
from tests.brute_force.terms import AnyText, Json

NOON = datetime(2026, 1, 15, 12, tzinfo=UTC)


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def message(number: int, payload: object, at: datetime = NOON) -> dict:
    """Build a message row, serializing the payload as JSON unless it is a string or None."""
    raw_data = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return {"message_id": number, "produced_at": at, "raw_data": raw_data}


def lead(
    number: int, at: datetime = NOON, step: str | None = None, **form: object
) -> dict:
    """Build a message row for a synthetic lead, including an evaluation if ``step`` is given."""
    payload = {
        "lead_data": {
            "name": f"Lead {number}",
            "email": f"lead{number}@firm.example",
            **form,
        }
    }
    if step:
        payload["lead_evaluation"] = {
            "score": "50",
            "next_step": step,
            "talking_points": [],
        }
    return message(number, payload, at)


def create_messages_df(spark: SparkSession, *messages: dict) -> DataFrame:
    return spark.createDataFrame(list(messages), MESSAGE_SCHEMA).coalesce(1)


def format_schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_same_rows(
    result: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring row order, float rounding error and JSON formatting."""
    actual, expected = (
        result if isinstance(result, list) else collect_rows(result)
    ), list(expected)
    inexact_columns = {
        index
        for row in expected
        for index, value in enumerate(row)
        if isinstance(value, (Json, AnyText, float))
    }

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value)
            for index, value in enumerate(row)
            if index not in inexact_columns
        ]

    def values_match(expected_value: object, actual_value: object) -> bool:
        if isinstance(expected_value, float) and actual_value is not None:
            return math.isclose(
                expected_value, actual_value, rel_tol=1e-9, abs_tol=1e-12
            )
        return expected_value == actual_value

    for expected_row, actual_row in zip(
        sorted(expected, key=sort_key), sorted(actual, key=sort_key)
    ):
        assert len(expected_row) == len(actual_row) and all(
            map(values_match, expected_row, actual_row)
        ), f"expected {expected_row}\nfound    {actual_row}"
    assert len(actual) == len(expected)


class CallLog:
    """Record model client events from the Python workers in a file that the test can read."""

    def __init__(self, folder: Path):
        self._file = folder / "calls.jsonl"
        self._file.touch()

    def model(self, respond: Callable, **settings) -> Model:
        """Build a model that records its calls and delegates to ``respond``.

        ``respond`` must be a local function because workers do not import test modules.
        """
        path = str(self._file)

        def record_event(event: object) -> None:
            with open(path, "ab", buffering=0) as log_file:
                log_file.write(f"{json.dumps(event)}\n".encode())

        class RecordingClient:
            def __init__(self):
                record_event("opened")

            def __call__(self, request):
                record_event(request._asdict())
                return respond(request)

            def close(self):
                record_event("closed")

        return Model("noted", "noted-1", RecordingClient, **settings)

    @property
    def events(self) -> list:
        return [json.loads(line) for line in self._file.read_text().splitlines()]

    @property
    def requests(self) -> list[dict]:
        return [event for event in self.events if isinstance(event, dict)]

    @property
    def prompts(self) -> list[str]:
        return sorted(request["turns"][1]["content"] for request in self.requests)


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails any task that evaluates a row of ``df``."""
    return df.where(
        F.raise_error(F.concat(F.lit("stopped halfway at "), F.hash("*"))).isNull()
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
