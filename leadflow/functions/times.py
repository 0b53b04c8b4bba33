"""Date, timestamp and duration helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MILLISECOND = timedelta(milliseconds=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_to_units(microseconds: Column, unit: timedelta) -> Column:
    """Convert microseconds to whole units using exact integer floor division."""
    unit_micros = F.lit(to_micros(unit))
    return F.call_function(
        "div", microseconds - F.pmod(microseconds, unit_micros), unit_micros
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_timestamp(timestamp: Column | str, unit: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``unit`` since the Unix epoch."""
    return F.timestamp_micros(
        micros_to_units(F.unix_micros(timestamp), unit) * to_micros(unit)
    )


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(micros_to_units(F.unix_micros(timestamp), DAY))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(to_utc_date(timestamp), "month")
