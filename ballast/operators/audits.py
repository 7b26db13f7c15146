"""Data quality checks for market data that passes schema validation but distorts scores and weights.

The only tables broadcast here have one row per day.
"""

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    when,
)

from ballast.functions.cleaning import is_iso_date, is_price, price_or_null
from ballast.functions.clock import date_literal
from ballast.operators.calendar import build_date_sequence
from ballast.operators.quotes import PRICE_COLUMNS
from ballast.operators.skew import skew_safe_join
from ballast.session import materialise
from ballast.strategy import DEFAULT_STRATEGY

# A ratio to the previous price outside these bounds suggests an unadjusted split or a bad print.
JUMP_DOWN, JUMP_UP = 0.6, 1.5
STALE_DAYS = 4


def find_anomalies(raw_quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per stored `tickr`, `date` string and detected `issue`."""
    has_valid_prices = reduce(and_, map(is_price, PRICE_COLUMNS))
    low, high = col("low"), col("high")
    out_of_range = ~(col("open").between(low, high) & col("close").between(low, high))
    sessions = calendar.select(
        col("date").cast("string"), lit(True).alias("in_session")
    )
    daily_stats = (
        raw_quotes.groupBy("tickr", "date")
        .agg(
            count("*").alias("n_rows"),
            bool_and(has_valid_prices).alias("priced"),
            bool_or(has_valid_prices & out_of_range).alias("outside"),
            F.max(price_or_null("close")).alias("price"),
        )
        .join(broadcast(sessions), "date", "left")
        .withColumn("is_real", is_iso_date("date"))
    )

    # Exclude rows with no price or an invalid date from the series by giving each its own partition.
    price = col("price")
    invalid_row_key = when(price.isNull() | ~col("is_real"), col("date"))
    series_window = Window.partitionBy("tickr", invalid_row_key).orderBy("date")
    prev_prices = [lag(price, i + 1).over(series_window) for i in range(STALE_DAYS)]
    checks = {
        "bad_date": ~col("is_real"),
        "no_session": col("is_real") & col("in_session").isNull(),
        "duplicate": col("n_rows") > 1,
        "bad_price": ~col("priced"),
        "bad_range": col("outside"),
        "jump": (price > JUMP_UP * prev_prices[0])
        | (price < JUMP_DOWN * prev_prices[0]),
        "stale": reduce(and_, (price == prev_price for prev_price in prev_prices)),
    }
    issues = array(*(when(condition, name) for name, condition in checks.items()))
    return (
        daily_stats.withColumn("found", issues)
        .select("tickr", "date", explode("found").alias("issue"))
        .filter(col("issue").isNotNull())
    )


def find_gaps(quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find runs of sessions with no price, between a ticker's first price and the market's last.

    Gaps are derived from consecutive prices, which avoids a cross join of tickers and sessions.
    """
    sessions = broadcast(build_date_sequence(calendar))
    valid_quotes = quotes.filter(is_price("close")).join(sessions, "date")
    last_quoted_session = valid_quotes.agg(F.max("number")).scalar()
    next_quoted_session = lead("number").over(
        Window.partitionBy("ticker").orderBy("number")
    )
    intervals = (
        valid_quotes.select("ticker", "number", "next")
        .distinct()
        .withColumn("resumes", next_quoted_session)
        .withColumn("end", coalesce(col("resumes") - 1, last_quoted_session))
    )
    end_dates = sessions.select(
        col("number").alias("end"), col("date").alias("gap_end")
    )
    return (
        intervals.filter(col("end") > col("number"))
        .join(end_dates, "end")
        .select(
            "ticker",
            col("next").alias("gap_start"),
            "gap_end",
            (col("end") - col("number")).cast("bigint").alias("n_sessions"),
            col("resumes").isNull().alias("still_open"),
        )
    )


def reconcile_closes(
    bars: DataFrame, trades: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Compare the broker's closes with each day's last trade, on the dates that have trades."""
    trades = materialise(
        trades.select("ticker", col("bar_start").cast("date").alias("date"), "close")
    )
    trade_dates = broadcast(trades.select("date").distinct())
    bar_closes = (
        bars.join(trade_dates, "date", "left_semi")
        .filter(is_price("close"))
        .select("ticker", "date", col("close").alias("bar_close"))
    )
    verdict = (
        when(col("bar_close").isNull(), "no_bar")
        .when(col("tick_close").isNull(), "no_ticks")
        .when(F.abs(col("tick_close") / col("bar_close") - 1) > tolerance, "differs")
        .otherwise("agrees")
    )
    joined = bar_closes.join(
        trades.withColumnRenamed("close", "tick_close"), ["ticker", "date"], "full"
    )
    return joined.withColumn("verdict", verdict)


def compute_coverage(
    members: DataFrame,
    quotes: DataFrame,
    as_of: dt.date | None,
    min_rows: int = DEFAULT_STRATEGY.min_rows,
) -> DataFrame:
    """Count each universe's tickers that are quoted, current on `as_of`, and have enough history."""
    ticker_stats = quotes.groupBy("ticker").agg(
        count("*").alias("n_rows"), F.max("date").alias("last")
    )
    is_current = col("last") == date_literal(as_of)
    return (
        skew_safe_join(
            members.select("universe_id", "ticker").distinct(),
            ticker_stats,
            ["ticker"],
            "left",
        )
        .groupBy("universe_id")
        .agg(
            count("*").alias("n_members"),
            count("last").alias("n_quoted"),
            count_if(is_current).alias("n_current"),
            count_if(is_current & (col("n_rows") >= min_rows)).alias("n_ready"),
            F.max("last").alias("latest_date"),
        )
    )
