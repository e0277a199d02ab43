"""Date and timestamp helpers that are independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwise.functions.columns import ColumnOrName

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def local_date(timestamp: ColumnOrName, timezone: str = "UTC") -> Column:
    """Return the date of a timestamp in the reporting time zone."""
    local_timestamp = (
        timestamp if timezone == "UTC" else F.from_utc_timestamp(timestamp, timezone)
    )
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_timestamp) / 86_400).cast("int")
    )


def utc_date_sql(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp, for APIs that take a string rather than a Column."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(day, "month")


def end_of_utc_day(day: date) -> datetime:
    """Return the exclusive end of a UTC day, which is midnight of the next day."""
    return datetime.combine(day + timedelta(days=1), time(), UTC)


def to_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the Unix epoch."""
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)
