"""Operators on trade ticks, the largest table and the one most skewed by ticker."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    floor,
    inline,
    last,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    when,
)

from ballast.functions.cleaning import is_price, sum_if
from ballast.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    time_bucket,
    period_start,
)
from ballast.operators.calendar import with_session
from ballast.operators.skew import skew_safe_join

# Seconds per bar. Each divides the next, so that longer bars can be built from shorter ones.
TIMEFRAMES = {
    "minute": SECONDS_PER_MINUTE,
    "5min": 5 * SECONDS_PER_MINUTE,
    "15min": 15 * SECONDS_PER_MINUTE,
    "day": SECONDS_PER_DAY,
}

TRADE_ORDER = ("ts", "tick_id")


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks with a finite, positive price."""
    return ticks.filter(is_price("price")).select(
        "tick_id", "ticker", "ts", "price", "shares"
    )


def filter_session_ticks(ticks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the ticks that occurred during market hours."""
    return with_session(ticks, calendar, "ts").filter("is_open").select(*ticks.columns)


def build_bars(ticks: DataFrame, timeframe: str) -> DataFrame:
    """Aggregate deduplicated, priced ticks into one OHLCV bar per ticker and period."""
    return (
        filter_priced_ticks(ticks)
        .distinct()
        .groupBy("ticker", _bar_start("ts", timeframe))
        .agg(
            min_by("price", struct(*TRADE_ORDER)).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", struct(*TRADE_ORDER)).alias("close"),
            sum_if(col("shares") > 0, col("shares")).alias("volume"),
            count("*").alias("n_ticks"),
        )
    )


def resample_ticks(ticks: DataFrame, timeframes: Sequence[str]) -> DataFrame:
    """Build bars at several timeframes. Ticks are read once; longer bars roll up from the shortest."""
    shortest, *longer = sorted(set(timeframes), key=TIMEFRAMES.__getitem__)
    bars = build_bars(ticks, shortest)
    result = bars.select(lit(shortest).alias("timeframe"), "*")
    if not longer:
        return result
    periods = (
        struct(
            lit(timeframe).alias("timeframe"),
            _bar_start("bar_start", timeframe).alias("start"),
        )
        for timeframe in longer
    )
    rolled_up = (
        bars.select("*", inline(array(*periods)))
        .groupBy("timeframe", "ticker", "start")
        .agg(
            min_by("open", "bar_start").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "bar_start").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("n_ticks").alias("n_ticks"),
        )
    )
    return result.unionByName(rolled_up.withColumnRenamed("start", "bar_start"))


def get_period_closes(ticks: DataFrame, timeframe: str) -> DataFrame:
    """Return each bar's `close`. Duplicates cannot affect it, so no deduplication shuffle is needed."""
    grouped = filter_priced_ticks(ticks).groupBy("ticker", _bar_start("ts", timeframe))
    return grouped.agg(max_by("price", struct(*TRADE_ORDER)).alias("close"))


def compute_price_bands(ticks: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute each ticker's daily 5%, 50% and 95% price quantiles, with rank error 1/`accuracy`."""
    bands = (
        filter_priced_ticks(ticks)
        .select("tick_id", "ticker", col("ts").cast("date").alias("date"), "price")
        .distinct()
        .groupBy("ticker", "date")
        .agg(
            count("*").alias("n_ticks"),
            percentile_approx("price", [0.05, 0.5, 0.95], accuracy).alias("bands"),
        )
    )
    quantile_cols = {
        name: col("bands")[i] for i, name in enumerate(["p05", "p50", "p95"])
    }
    return bands.withColumns(quantile_cols).drop("bands")


def get_prices_as_of(lookups: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the latest same-day trade `price` as of each distinct `ticker` and `ts` in `lookups`.

    This as-of join never sorts more than one minute of one ticker's ticks in a task. Each lookup
    uses the ticks of its own minute if possible, and falls back to the close of an earlier minute.
    """
    minute_keys = ["ticker", "minute"]
    lookups = lookups.select(
        "ticker", "ts", time_bucket("ts", SECONDS_PER_MINUTE).alias("minute")
    )
    trades = filter_priced_ticks(ticks).withColumn(
        "minute", time_bucket("ts", SECONDS_PER_MINUTE)
    )
    has_lookup = bool_or(col("tick_id").isNull()).alias("asked")

    trade_sort_key = when(col("tick_id").isNotNull(), struct(*TRADE_ORDER))
    prior_minutes_window = (
        Window.partitionBy(
            "ticker", floor(col("minute") * SECONDS_PER_MINUTE / SECONDS_PER_DAY)
        )
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_closes = (
        trades.unionByName(lookups, allowMissingColumns=True)
        .groupBy(*minute_keys)
        .agg(max_by("price", trade_sort_key).alias("close"), has_lookup)
        .withColumn(
            "carried", last("close", ignorenulls=True).over(prior_minutes_window)
        )
        .filter("asked")
        .select(*minute_keys, "carried")
    )

    running_window = (
        Window.partitionBy(*minute_keys)
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    intra_minute_prices = (
        skew_safe_join(
            trades, lookups.select(*minute_keys).distinct(), minute_keys, "left_semi"
        )
        .unionByName(lookups, allowMissingColumns=True)
        .groupBy(*minute_keys, "ts")
        .agg(max_by("price", "tick_id").alias("price"), has_lookup)
        .withColumn("price", last("price", ignorenulls=True).over(running_window))
        .filter("asked")
    )
    return skew_safe_join(intra_minute_prices, prior_closes, minute_keys).select(
        "ticker", "ts", coalesce("price", "carried").alias("price")
    )


def _bar_start(time_col: str, timeframe: str) -> Column:
    seconds = TIMEFRAMES[timeframe]
    return period_start(time_bucket(time_col, seconds), seconds).alias("bar_start")
