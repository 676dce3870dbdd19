"""Timezone-naive date and timestamp expressions, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, hour, make_dt_interval, when

# Sentinels: the end timestamp of an open history row, and a source's watermark before its first load.
OPEN_END = datetime(9999, 12, 31)
INITIAL_WATERMARK = datetime(1800, 1, 1)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
HOUR_BANDS = 8

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def moment(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; a date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def day(value: date) -> Column:
    return expr(f"DATE '{value.isoformat()}'")


def seconds_interval(seconds: float) -> Column:
    return expr(f"INTERVAL '{seconds:f}' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("long")


def epoch_seconds(time_col: str) -> Column:
    return seconds_between(moment(date(1970, 1, 1)), col(time_col))


def time_bucket(time_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing the timestamp."""
    return floor(epoch_seconds(time_col) / bucket_seconds)


def day_of(time_col: str) -> Column:
    return col(time_col).cast("date")


def hour_start(time_col: str) -> Column:
    return day_of(time_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_col)
    )


def hour_band(time_col: str) -> Column:
    """Bucket the time of day into ``HOUR_BANDS`` equal bands and return the zero-based index."""
    return (hour(time_col) * HOUR_BANDS / 24).cast("int")


def parse_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format; return null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict YYYY-MM-DD HH:MM:SS format; return null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )
