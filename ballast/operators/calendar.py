"""Trading calendar helpers. Lookup tables have at most one row per day, so they can be broadcast."""

import datetime as dt
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    posexplode,
    sequence,
    sort_array,
    when,
)

from ballast.functions.clock import date_literal


def is_session(calendar: DataFrame, day: dt.date | None) -> bool:
    """Return whether `day` is a trading day."""
    return not calendar.filter(col("date") == date_literal(day)).isEmpty()


def get_sessions_between(
    calendar: DataFrame, start: dt.date | None, end: dt.date | None
) -> list[dt.date]:
    """Return the sorted trading days from `start` to `end` inclusive; empty if either is None."""
    sessions = calendar.filter(
        col("date").between(date_literal(start), date_literal(end))
    )
    return sorted(day for (day,) in sessions.select("date").collect())


def create_dates_df(spark: SparkSession, dates: Sequence[dt.date]) -> DataFrame:
    """Create a DataFrame with a single `date` column from `dates`."""
    return spark.createDataFrame(pa.table({"date": pa.array(dates, pa.date32())}))


def build_date_sequence(df: DataFrame, col_name: str = "date") -> DataFrame:
    """Return a column's distinct dates or session times, with `number`, `previous` and `next`."""
    sorted_values = df.agg(sort_array(collect_set(col_name)).alias("all"))
    return sorted_values.select(
        "all", posexplode("all").alias("number", col_name)
    ).select(
        col_name,
        "number",
        get("all", col("number") - 1).alias("previous"),
        get("all", col("number") + 1).alias("next"),
    )


def with_session(df: DataFrame, calendar: DataFrame, time_col: str) -> DataFrame:
    """Add the session hours for the date of `time_col`, along with `phase` and `is_open`.

    A session is the half-open interval `[open_ts, close_ts)`.
    """
    session_hours = calendar.select(col("date").alias("_day"), "open_ts", "close_ts")
    df = df.join(
        broadcast(session_hours), col(time_col).cast("date") == col("_day"), "left"
    )
    in_session = (col("open_ts") <= col(time_col)) & (col(time_col) < col("close_ts"))
    return df.drop("_day").withColumns(
        {
            "phase": _session_phase(col(time_col)),
            "is_open": col("open_ts").isNotNull() & in_session,
        }
    )


def with_next_open(df: DataFrame, calendar: DataFrame, time_col: str) -> DataFrame:
    """Add `next_open`, the first market open strictly after `time_col`, or null if there is none."""
    ts = col(time_col)
    interval_dates = sequence(col("previous").cast("date"), col("open_ts").cast("date"))
    intervals = build_date_sequence(calendar, "open_ts").select(
        explode(interval_dates).alias("_day"),
        col("previous").alias("_since"),
        col("open_ts").alias("_until"),
    )
    join_condition = (
        (ts.cast("date") == col("_day")) & (col("_since") <= ts) & (ts < col("_until"))
    )
    first_open = calendar.agg(F.min("open_ts")).scalar()
    return df.join(broadcast(intervals), join_condition, "left").select(
        *df.columns,
        coalesce("_until", when(ts < first_open, first_open)).alias("next_open")
    )


def _session_phase(ts: Column) -> Column:
    return (
        when(col("open_ts").isNull(), "closed")
        .when(ts < col("open_ts"), "before")
        .when(ts < col("close_ts"), "regular")
        .otherwise("after")
    )
