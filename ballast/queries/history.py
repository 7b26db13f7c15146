"""Queries that read, reshape and audit daily bars."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ballast.operators import audits, frames, quotes
from ballast.plans.history import History
from ballast.plans.requests import request_bars
from ballast.sources.inputs import InputTables
from ballast.strategy import DEFAULT_STRATEGY

# (timeframe, start offset, end offset, max bars). Offsets are days before the latest bar date.
STANDING_REQUESTS = (
    ("day", 0, 0, 200),
    ("day", 125, 7, 60),
    ("5min", 7, 1, 200),
    ("1min", 0, 0, 200),
)


def bars_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the broker's wide frames, keeping the latest version per date and ticker."""
    bars = frames.deduplicate_bars_with_counts(
        frames.explode_frames(InputTables(spark, folder)["bar_frames"])
    )
    return frames.to_storage_schema(bars, "volume", "versions")


def bars_scan(
    spark: SparkSession, folder: str, days: int = DEFAULT_STRATEGY.lookback_days
) -> DataFrame:
    """Return the broker's bars for all universe tickers within `days` of the latest bar date."""
    inputs = InputTables(spark, folder)
    latest_date = frames.get_latest_bar_date(inputs["bar_frames"])
    bars = frames.select_bars(
        inputs["bar_frames"], inputs["universe_members"], latest_date, days
    )
    return bars.select("ticker", "date", *quotes.PRICE_COLUMNS, "volume")


def bar_request(spark: SparkSession, folder: str) -> DataFrame:
    """Run `STANDING_REQUESTS`, numbered from 1, for all universe tickers; see `request_bars`."""
    inputs, results = InputTables(spark, folder), []
    latest_date = frames.get_latest_bar_date(inputs["bar_frames"])
    for request_id, (timeframe, *day_offsets, num_bars) in enumerate(
        STANDING_REQUESTS, 1
    ):
        start, end = (
            latest_date and latest_date - dt.timedelta(days=days)
            for days in day_offsets
        )
        bars = request_bars(inputs, None, start, end, num_bars, timeframe)
        request_cols = lit(request_id).alias("request"), lit(timeframe).alias(
            "timeframe"
        )
        date_col = col("bar_start").cast("date").cast("string").alias("date")
        results.append(
            bars.select(
                *request_cols, "ticker", "bar_start", date_col, *bars.columns[2:]
            )
        )
    return reduce(DataFrame.unionByName, results)


def quotes_history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored closes with parsed dates; the other price columns are pruned."""
    return quotes.replace_nan_with_null(_history(spark, folder).quotes).select(
        "date", "ticker", "close"
    )


def history_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored closes in ascending date order, with row numbers starting at 1."""
    history = _history(spark, folder)
    return quotes.sort_history(history.quotes, split=history.has_hot_ticker)


def lookback_range(
    spark: SparkSession, folder: str, days: int = DEFAULT_STRATEGY.lookback_days
) -> DataFrame:
    """Return the stored quotes within `days` calendar days of the latest date, inclusive."""
    return _get_recent_quotes(_history(spark, folder), days)


def latest_cross_section(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored quotes for the latest date. Only these tickers can be selected."""
    return _get_recent_quotes(_history(spark, folder), days=0)


def last_n_bars(
    spark: SparkSession,
    folder: str,
    days: int = 365,
    limit: int = DEFAULT_STRATEGY.bar_limit,
) -> DataFrame:
    """Return each universe ticker's stored bars for its latest `limit` dates in the lookback."""
    history = _history(spark, folder)
    universe_quotes = quotes.filter_by_tickers(
        _get_recent_quotes(history, days),
        InputTables(spark, folder)["universe_members"],
    )
    latest_quotes = quotes.select_latest_days(
        universe_quotes, limit, split=history.has_hot_ticker
    )
    return latest_quotes.select("ticker", "date", "recency", *quotes.PRICE_COLUMNS)


def quotes_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the stored daily quotes to weekly and monthly bars."""
    return quotes.resample_quotes(_history(spark, folder).by_ticker())


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's last known close, used to convert weights to share quantities."""
    return quotes.last_prices(quotes.sum_daily_closes(_history(spark, folder).quotes))


def quote_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive sessions without a valid close, including trailing gaps."""
    inputs = InputTables(spark, folder)
    return audits.find_gaps(History.of(inputs).quotes, inputs["market_calendar"])


def quote_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid dates, prices and ranges, duplicates, jumps and stale prices in the history."""
    inputs = InputTables(spark, folder)
    return audits.find_anomalies(inputs["quotes_history"], inputs["market_calendar"])


def universe_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each universe's tickers that have quotes, are current and have enough rows to score."""
    inputs = InputTables(spark, folder)
    history = History.of(inputs)
    return audits.compute_coverage(
        inputs["universe_members"], history.quotes, history.latest_date
    )


def _history(spark: SparkSession, folder: str) -> History:
    return History.of(InputTables(spark, folder))


def _get_recent_quotes(history: History, days: int) -> DataFrame:
    return quotes.replace_nan_with_null(
        history.leading_up_to([history.latest_date], days).quotes
    )
