"""Date and time arithmetic in the market's wall-clock time.

`date_trunc`, `unix_timestamp` and similar functions interpret a `timestamp_ntz` in the session time
zone, which shifts times that fall in a daylight-saving gap. These expressions use no time zone.
"""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, unix_date

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400


def date_literal(day: dt.date | None) -> Column:
    """Return a date literal, or a null of date type if `day` is None."""
    return lit(day and day.isoformat()).cast("date")


def is_date_in(date: Column, days: Iterable[dt.date]) -> Column:
    """Check whether `date` is in `days`, using a set lookup."""
    return unix_date(date).isin([(day - dt.date(1970, 1, 1)).days for day in days])


def start_of_day(day: dt.date | None) -> Column:
    """Return midnight at the start of `day` as a `timestamp_ntz`."""
    return date_literal(day).cast("timestamp_ntz")


def time_bucket(time: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket that contains `time`.

    Buckets align to midnight if `bucket_seconds` divides a day evenly.
    """
    elapsed = (col(time) - start_of_day(dt.date.min)).cast("bigint")
    return floor(elapsed / bucket_seconds)


def period_start(bucket: Column, bucket_seconds: Column | int) -> Column:
    """Return the start time of a bucket, given its index from `time_bucket`."""
    return start_of_day(dt.date.min) + (bucket * bucket_seconds).cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration from `start` to `end` in decimal seconds."""
    return (end - start).cast("decimal(18,6)")


def microseconds(time: str) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01, for use in bitwise operations."""
    return (seconds_between(start_of_day(dt.date.min), col(time)) * 1_000_000).cast(
        "bigint"
    )
