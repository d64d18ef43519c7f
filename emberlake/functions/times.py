"""Calendar and duration arithmetic in UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the epoch-aligned bucket index of ``timestamp``, truncating ``width`` to seconds."""
    return F.floor(F.unix_seconds(timestamp) / int(width.total_seconds()))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(timestamp, HOUR) * int(HOUR.total_seconds()))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, flooring each to a whole second first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def mean_minutes(total_seconds: Column, count: Column) -> Column:
    """Return the mean duration in minutes, or null if ``count`` is zero.

    Summing whole seconds and dividing once gives bit-identical results for any partitioning,
    unlike averaging fractional minutes.
    """
    return F.try_divide(total_seconds, count * 60)
