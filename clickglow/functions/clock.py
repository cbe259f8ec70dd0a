"""Epoch-millisecond arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, pmod

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_to(instant_ms: Column, step_ms: int) -> Column:
    """Round the timestamp down to the start of its epoch-aligned ``step_ms`` interval."""
    return instant_ms - pmod(instant_ms, lit(step_ms))


def ceil_to(instant_ms: Column, step_ms: int) -> Column:
    """Return the first multiple of ``step_ms`` at or after the timestamp."""
    return floor_to(instant_ms + (step_ms - 1), step_ms)


def utc_date(instant_ms: Column) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(floor(instant_ms / DAY_MS).cast("int"))


def utc_hour(instant_ms: Column) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return floor(pmod(instant_ms, lit(DAY_MS)) / HOUR_MS).cast("int")
