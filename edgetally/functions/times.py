"""Parse request timestamps and truncate them to UTC time buckets."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    substring,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

HOUR = 3600
DAY = 24 * HOUR


def utc_time(text: Column, separator: str = " ") -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp. Return null if invalid."""
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d\z"
    return when(text.rlike(pattern), concat(text, lit("Z")).try_cast("timestamp"))


def utc_hour(time: Column | str) -> Column:
    return timestamp_seconds(floor(unix_seconds(time) / HOUR) * HOUR)


def utc_day(time: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Return the Monday of the UTC week."""
    return trunc(utc_day(time), "week")


def date_parts(text: Column) -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``day`` from a string's date prefix, without validation."""
    return {
        "year": substring(text, 1, 4),
        "month": substring(text, 6, 2),
        "day": substring(text, 9, 2),
    }
