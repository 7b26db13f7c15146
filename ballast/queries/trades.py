"""Queries over the trade feed."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from ballast.functions.clock import SECONDS_PER_MINUTE, time_bucket, period_start
from ballast.operators import audits, frames, momentum, ticks
from ballast.operators.calendar import with_next_open, with_session
from ballast.sources.inputs import InputTables

QUARTER_HOUR = 15 * SECONDS_PER_MINUTE


def market_is_open(spark: SparkSession, folder: str) -> DataFrame:
    """Label each distinct tick as before, during or after a session, or on a non-trading day."""
    inputs = InputTables(spark, folder)
    distinct_ticks = inputs["ticks"].select("tick_id", "ticker", "ts").distinct()
    return with_session(distinct_ticks, inputs["market_calendar"], "ts").drop(
        "open_ts", "close_ts"
    )


def market_clock(
    spark: SparkSession, folder: str, at: Sequence[dt.datetime | dt.date] | None = None
) -> DataFrame:
    """Return the session hours, open status, and next open and close for each timestamp in `at`.

    Dates are interpreted as midnight. Defaults to every 15 minutes over the calendar's date range.
    """
    calendar = InputTables(spark, folder)["market_calendar"]
    if at is None:
        first_day, last_day = (
            agg_fn("date").cast("timestamp_ntz") for agg_fn in (F.min, F.max)
        )
        bucket_range = sequence(
            *(time_bucket(column, QUARTER_HOUR) for column in ("first", "last"))
        )
        bounds = calendar.agg(
            first_day.alias("first"),
            (last_day + dt.timedelta(hours=23.75)).alias("last"),
        )
        buckets = bounds.select(explode(bucket_range).alias("number"))
        timestamps = buckets.select(
            period_start(col("number"), QUARTER_HOUR).alias("ts")
        )
    else:
        timestamp_array = lit([ts.isoformat() for ts in at]).cast(
            "array<timestamp_ntz>"
        )
        timestamps = spark.range(1).select(explode(timestamp_array).alias("ts"))
    with_hours = with_session(
        timestamps.withColumn("date", col("ts").cast("date")), calendar, "ts"
    )
    close_times = calendar.select(col("close_ts").alias("open_ts"))
    with_next_close = with_next_open(with_hours, close_times, "ts").withColumnRenamed(
        "next_open", "next_close"
    )
    return with_next_open(with_next_close, calendar, "ts").select(
        "ts", "date", "open_ts", "close_ts", "is_open", "next_open", "next_close"
    )


def bars_resample(
    spark: SparkSession,
    folder: str,
    timeframes: Sequence[str] = ("5min", "15min", "day"),
) -> DataFrame:
    """Resample regular-session ticks into OHLC bars at the given timeframes."""
    return ticks.resample_ticks(
        _load_session_ticks(InputTables(spark, folder)), timeframes
    )


def intraday_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling momentum on five-minute bars, with windows that can span sessions."""
    return momentum.compute_bar_scores(
        ticks.get_period_closes(_load_session_ticks(InputTables(spark, folder)), "5min")
    )


def bars_ticks_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the broker's daily closes with the last trade of each session."""
    inputs = InputTables(spark, folder)
    bars = frames.newest_bars(frames.explode_frames(inputs["bar_frames"]))
    return audits.reconcile_closes(
        bars, ticks.get_period_closes(_load_session_ticks(inputs), "day")
    )


def approx_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute outlier-robust daily price bands per ticker, for setting limit prices."""
    return ticks.compute_price_bands(InputTables(spark, folder)["ticks"])


def _load_session_ticks(inputs: InputTables) -> DataFrame:
    return ticks.filter_session_ticks(inputs["ticks"], inputs["market_calendar"])
