"""Time arithmetic in UTC microseconds, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime | None = None) -> Column:
    """Return a timestamp literal for `dt`, defaulting to the current time."""
    return timestamp_micros(lit(to_micros(as_utc(dt or datetime.now(UTC)) - EPOCH)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def add_interval(timestamp: Column | str, interval: timedelta) -> Column:
    """Add `interval` to `timestamp`, treating a day as exactly 24 hours."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(interval))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned `period`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        (unix_seconds(period_start(timestamp, DAY)) / DAY.total_seconds()).cast("int")
    )


def utc_month_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC month."""
    epoch_days = unix_date(trunc(utc_day(timestamp), "month"))
    return timestamp_micros(epoch_days.cast("long") * to_micros(DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_micros(timestamp), lit(to_micros(DAY))) / to_micros(HOUR)).cast(
        "int"
    )
