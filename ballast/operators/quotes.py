"""Stored daily quotes and the price series derived from them.

The store allows several rows per ticker and date. The allocation pipeline sums their closes, as a
pivot with a sum would (`sum_daily_closes`); market statistics take the maximum
(`get_daily_prices`). Both aggregate to one row per ticker and date before any window sort, so the
number of dates bounds the size of a window partition.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    date_sub,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
)

from ballast.functions.cleaning import is_iso_date, is_price, nan_to_null, price_or_null
from ballast.functions.clock import date_literal, is_date_in
from ballast.operators.ranking import sort_with_row_number
from ballast.operators.skew import skew_safe_join

PRICE_COLUMNS = ("open", "close", "high", "low")


def parse_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Parse stored quotes into `ticker`, a typed `date` and prices, dropping invalid dates."""
    return raw_quotes.filter(is_iso_date("date")).select(
        col("tickr").alias("ticker"),
        col("date").try_cast("date").alias("date"),
        *PRICE_COLUMNS,
    )


def filter_stored_by_date(
    raw_quotes: DataFrame, start: dt.date | None, end: dt.date | None
) -> DataFrame:
    """Keep quotes from `start` through `end`, comparing strings to allow predicate pushdown."""
    start_str, end_str = (date_literal(day).cast("string") for day in (start, end))
    return raw_quotes.filter(col("date").between(start_str, end_str))


def filter_by_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Keep the rows whose ticker appears in `tickers`, which may contain duplicates."""
    return skew_safe_join(
        df, tickers.select("ticker").distinct(), ["ticker"], "left_semi"
    )


def replace_nan_with_null(quotes: DataFrame) -> DataFrame:
    """Replace NaN prices with nulls."""
    return quotes.withColumns({name: nan_to_null(name) for name in PRICE_COLUMNS})


def sort_history(quotes: DataFrame, *, split: bool) -> DataFrame:
    """Sort all closes by date, ticker and close, and number them consecutively in `row_no`.

    With `split`, even duplicates of a single row are spread across tasks.
    """
    closes = replace_nan_with_null(quotes).select("date", "ticker", "close")
    order_by = ["date", "ticker", asc_nulls_last("close")]
    return sort_with_row_number(closes, order_by, "row_no", split_ties=split)


def select_latest_days(quotes: DataFrame, limit: int, *, split: bool) -> DataFrame:
    """Keep the rows of each ticker's latest `limit` dates; `recency` ranks those dates from 1.

    With `split`, the distinct dates are ranked instead of the rows, and then joined back.
    """
    recency = dense_rank().over(Window.partitionBy("ticker").orderBy(desc("date")))
    if not split:
        return quotes.withColumn("recency", recency).filter(col("recency") <= limit)
    ranked_dates = (
        quotes.select("ticker", "date").distinct().withColumn("recency", recency)
    )
    return quotes.join(ranked_dates.filter(col("recency") <= limit), ["ticker", "date"])


def get_daily_prices(quotes: DataFrame) -> DataFrame:
    """Return the highest valid close per `ticker` and `date` as `price`."""
    return _aggregate_daily(quotes, F.max(price_or_null("close")))


def sum_daily_closes(quotes: DataFrame) -> DataFrame:
    """Return the sum of valid closes per `ticker` and `date` as `price`, including duplicates."""
    return _aggregate_daily(quotes, F.sum(price_or_null("close")))


def last_prices(prices: DataFrame) -> DataFrame:
    """Return each ticker's latest `price`, however stale, and its `price_date`."""
    return prices.groupBy("ticker").agg(
        F.max("date").alias("price_date"), max_by("price", "date").alias("price")
    )


def forward_fill_prices(prices: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Forward-fill each ticker's `price` onto `days`, starting from its first price."""
    first_day, last_day = (
        date_literal(bound_fn(days, default=None)) for bound_fn in (min, max)
    )
    next_date = lead("date").over(Window.partitionBy("ticker").orderBy("date"))
    return (
        prices.withColumn("since", greatest("date", first_day))
        .withColumn("until", least(date_sub(next_date, 1), last_day))
        .filter(col("since") <= col("until"))
        .select("ticker", explode(sequence("since", "until")).alias("date"), "price")
        .filter(is_date_in(col("date"), days))
    )


def compute_returns(prices: DataFrame) -> DataFrame:
    """Add `ret`, the return since the previous price, and drop each ticker's first row."""
    previous_price = lag("price").over(Window.partitionBy("ticker").orderBy("date"))
    returns = prices.withColumn("ret", col("price") / previous_price - 1)
    return returns.filter(col("ret").isNotNull())


def resample_quotes(
    quotes: DataFrame, timeframes: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Build OHLC bars per week, month, quarter or year from the rows with four valid prices."""
    if unknown := set(timeframes) - {"week", "month", "quarter", "year"}:
        raise ValueError(f"unknown timeframes: {sorted(unknown)}")
    for name in PRICE_COLUMNS:
        quotes = quotes.filter(is_price(name))
    daily_bars = quotes.groupBy("ticker", "date").agg(
        *(F.max(name).alias(name) for name in ("open", "high", "close")),
        F.min("low").alias("low"),
    )
    periods = (
        struct(lit(name).alias("timeframe"), trunc("date", name).alias("period_start"))
        for name in timeframes
    )
    return (
        daily_bars.select("*", inline(array(*periods)))
        .groupBy("timeframe", "ticker", "period_start")
        .agg(
            min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date").alias("close"),
            count("*").alias("n_days"),
        )
    )


def _aggregate_daily(quotes: DataFrame, price_agg: Column) -> DataFrame:
    """Aggregate to one non-null `price` per ticker and date.

    Filtering last keeps the input identical to what other steps read, so they can reuse its shuffle.
    """
    return (
        quotes.groupBy("ticker", "date")
        .agg(price_agg.alias("price"))
        .filter("price IS NOT NULL")
    )
