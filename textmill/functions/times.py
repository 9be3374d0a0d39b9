"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmill.functions.columns import ColumnOrName


def utc_now() -> datetime:
    """Return the current UTC time. Jobs read this default clock once so all tasks and retries agree."""
    return datetime.now(timezone.utc)


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_of_day(instant: ColumnOrName) -> Column:
    """Return the microseconds elapsed since midnight UTC."""
    return F.pmod(F.unix_micros(instant), F.lit(micros(timedelta(days=1))))


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    midnight = F.unix_micros(instant) - micros_of_day(instant)
    return F.date_from_unix_date((midnight / micros(timedelta(days=1))).cast("int"))


def add_duration(instant: ColumnOrName, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + micros(duration))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
