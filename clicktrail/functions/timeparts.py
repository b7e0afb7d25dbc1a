"""Epoch-second helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _epoch() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def utc_wall_time(epoch_seconds: Column) -> Column:
    """UTC wall-clock time of epoch seconds, as timestamp_ntz."""
    return F.timestamp_add("SECOND", epoch_seconds, _epoch())


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_hour(epoch_seconds: Column) -> Column:
    """Epoch seconds truncated to the hour, as a UTC timestamp_ntz."""
    return utc_wall_time(F.floor(epoch_seconds / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from one timestamp_ntz to another."""
    return F.timestamp_diff("SECOND", earlier, later)
