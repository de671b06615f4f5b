"""Date and time helpers for UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def instant(moment: datetime | date) -> Column:
    """Build a ``timestamp_ntz`` literal. Dates map to midnight; timezone-aware datetimes are converted to UTC."""
    if isinstance(moment, datetime) and moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def truncate_to_day(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of the month."""
    return F.trunc(date_col, "month")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(timestamp_col).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp_col)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def time_bucket_index(timestamp_col: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(
        F.floor(seconds_between(instant(_EPOCH), F.col(timestamp_col)))
        / width.total_seconds()
    )


def to_zoned(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to Spark's timezone-aware ``timestamp``, which watermarks require."""
    return F.timestamp_seconds(seconds_between(instant(_EPOCH), timestamp))


def from_zoned(timestamp: Column) -> Column:
    return instant(_EPOCH) + F.lit(timedelta(microseconds=1)) * F.unix_micros(timestamp)
