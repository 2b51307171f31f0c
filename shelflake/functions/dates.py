"""Date and time expressions, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_sub,
    greatest,
    hour,
    least,
    lit,
    make_dt_interval,
    minute,
    sequence,
    weekday,
    when,
)

LOOKBACK_DAYS = 7

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = r"\d\d:\d\d:\d\d(\.\d+)?"


def parse_date(text: Column) -> Column:
    """Parse an ISO date such as ``2026-01-31``, returning null for any other input."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a timestamp like ``2026-04-01T08:00:00`` (fraction optional); null if invalid."""
    return when(
        text.rlike(rf"\A{_ISO_DATE}T{_ISO_TIME}\z"), text.try_cast("timestamp_ntz")
    )


def parse_event_time(text: Column) -> Column:
    """Parse a timestamp like :func:`parse_time`, but with seconds optional, per ISO 8601."""
    without_seconds = text.rlike(rf"\A{_ISO_DATE}T\d\d:\d\d\z")
    return coalesce(
        parse_time(text), when(without_seconds, text.try_cast("timestamp_ntz"))
    )


def event_date(event_ts: Column) -> Column:
    """Return the calendar date of a local timestamp."""
    return event_ts.cast("date")


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def minutes_interval(minutes: int) -> Column:
    """Return an interval of ``minutes`` for timestamp arithmetic and duration comparisons."""
    return make_dt_interval(mins=lit(minutes))


def minute_of_day(timestamp: Column) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(timestamp) * 60 + minute(timestamp)


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"The date range ends ({end}) before it starts ({start}).")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def report_dates(
    day: Column, start_date: date, end_date: date, lookback_days: int
) -> Column:
    """Return the report dates in the inclusive range whose lookback window contains ``day``."""
    start = greatest(day, lit(start_date))
    stop = least(date_add(day, lookback_days), lit(end_date))
    return when(day.isNotNull() & (start <= stop), sequence(start, stop))
