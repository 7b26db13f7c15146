"""Paper trading: simulate fills for submitted orders against the trade feed.

An order consumes its ticker's ticks in time order until it is filled. A direct join would produce
orders times ticks rows on a hot ticker, so volume is pre-aggregated by price for each day, quarter
hour and quarter minute. An order's lifetime is covered by as few of those periods as possible, and
only the period in which it completes is expanded, level by level, down to individual ticks.
"""

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, when, zeroifnull

from ballast.functions.cleaning import is_finite
from ballast.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    time_bucket,
    period_start,
)
from ballast.operators.calendar import with_next_open
from ballast.operators.ranking import first_per_key
from ballast.operators.skew import (
    skew_safe_join,
    apply_bloom_filter,
    repartition_by_keys,
)
from ballast.operators.ticks import (
    TRADE_ORDER,
    filter_priced_ticks,
    filter_session_ticks,
)
from ballast.session import materialise, materialise_as_parquet

# Period length in seconds at each aggregation level. The level after the last holds single ticks.
LEVEL_PERIODS = (SECONDS_PER_DAY, 15 * SECONDS_PER_MINUTE, 15)
TICK_LEVEL = len(LEVEL_PERIODS)

ORDER_COLUMNS = ("order_id", "ticker", "qty", "lowest", "highest")


def _parent_period(time_col: str, level: int) -> Column:
    return (time_bucket(time_col, LEVEL_PERIODS[level - 1]) if level else lit(0)).cast(
        "long"
    )


def _prefilter_ticks(ticks: DataFrame, orders: DataFrame, level: int) -> DataFrame:
    """Bloom-filter ticks by the ticker and parent period (`within`) of `orders`.

    A few false positives may remain.
    """
    bucketed = ticks.withColumn("within", _parent_period("ts", level))
    return apply_bloom_filter(bucketed, orders, ["ticker", "within"])


def _aggregate_volume_by_price(
    ticks: DataFrame, orders: DataFrame, level: int
) -> DataFrame:
    """Sum `shares` by `price` and period at `level`, within the parent periods of `orders`."""
    ticks = _prefilter_ticks(ticks, orders, level)
    if level == TICK_LEVEL:
        volume_by_price = ticks.withColumn("start", col("ts"))
    else:
        start = period_start(
            time_bucket("ts", LEVEL_PERIODS[level]), LEVEL_PERIODS[level]
        )
        volume_by_price = ticks.groupBy("ticker", start.alias("start"), "price").agg(
            F.sum("shares").alias("shares"),
            F.max("ts").alias("ts"),
            lit(0).alias("tick_id"),
        )
    return volume_by_price.withColumn("within", _parent_period("start", level))


def _compute_available_liquidity(
    orders: DataFrame, volume_by_price: DataFrame, level: int, period_filter: Column
) -> DataFrame:
    """Sum the shares and cost inside each order's price bounds, per eligible period.

    A period is eligible if it is in the order's parent period and matches `period_filter`.
    """
    return (
        skew_safe_join(orders, volume_by_price, ["ticker", "within"])
        .filter(period_filter & col("price").between(col("lowest"), col("highest")))
        .groupBy(*ORDER_COLUMNS, "start", "tick_id")
        .agg(
            F.sum("shares").alias("shares"),
            F.sum(col("shares") * col("price")).alias("cost"),
            F.max("ts").alias("ts"),
            lit(level).alias("level"),
        )
    )


def _consume_liquidity(liquidity: DataFrame) -> DataFrame:
    """Keep each order's periods until it is filled, adding the shares `taken` from each."""
    time_window = Window.partitionBy("order_id").orderBy("start", "tick_id")
    prior_shares = F.sum("shares").over(time_window) - col("shares")
    fill_qty = least("shares", col("qty") - prior_shares)
    return liquidity.withColumn("taken", fill_qty).filter(col("taken") > 0)


def _with_execution_bounds(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add each order's price bounds (`lowest`, `highest`) and session close time (`closes`)."""
    is_limit = col("order_type") == "limit"
    side = col("side")
    time_in_force = col("time_in_force")
    limit_price = when(is_finite("limit_price"), col("limit_price"))
    close_times = calendar.select(col("close_ts").alias("open_ts"))
    orders_with_close = with_next_open(orders, close_times, "submitted_at").toDF(
        *orders.columns, "next_close"
    )
    just_before = col("submitted_at") - dt.timedelta(microseconds=1)
    orders_with_open = with_next_open(
        orders_with_close.withColumn("before", just_before), calendar, "before"
    )
    sessions = broadcast(calendar.select(col("open_ts").alias("next_open"), "close_ts"))
    expires_at = when(time_in_force == "day", col("next_close")).when(
        time_in_force == "opg", col("close_ts")
    )
    return orders_with_open.join(sessions, "next_open", "left").select(
        *("order_id", "qty", "submitted_at", "time_in_force", "next_open"),
        col("symbol").alias("ticker"),
        when(is_limit & (side == "sell"), limit_price).otherwise(0.0).alias("lowest"),
        when(is_limit & (side == "buy"), limit_price)
        .otherwise(float("inf"))
        .alias("highest"),
        expires_at.alias("closes"),
    )


def simulate_fills(
    orders: DataFrame, ticks: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Simulate fills for the market and limit `orders` submitted since the feed's first day.

    An order matches its symbol's in-session ticks from submission onwards, at its limit price or
    better; a non-finite limit matches none. A 'day' order matches only the first session to close
    after submission, and an 'opg' order only the first tick of the first session to open. Orders
    do not compete for shares. An order that is not 'filled' is 'expired' if the feed has reached
    the close of its session, and 'open' otherwise.
    """
    feed_start, feed_end = (
        lit(ts and ts.isoformat()).cast("timestamp_ntz")
        for ts in ticks.agg(F.min("ts"), F.max("ts")).first()
    )
    submitted_at = col("submitted_at")
    start = col("start")
    time_in_force = col("time_in_force")
    is_valid = col("side").isin("buy", "sell") & col("order_type").isin(
        "market", "limit"
    )
    eligible_orders = orders.filter(
        is_valid & (col("qty") > 0) & (submitted_at >= feed_start.cast("date"))
    )
    live_orders = materialise(_with_execution_bounds(eligible_orders, calendar))
    valid_ticks = filter_priced_ticks(filter_session_ticks(ticks, calendar)).filter(
        col("shares") > 0
    )
    # Partition by ticker and hour so that partial aggregation shrinks the later shuffles.
    relevant_ticks = apply_bloom_filter(
        valid_ticks, live_orders, ["ticker"]
    ).withColumn("hour", time_bucket("ts", SECONDS_PER_HOUR))
    deduped_ticks = materialise_as_parquet(
        repartition_by_keys(relevant_ticks, "ticker", "hour").distinct().drop("hour")
    )

    opg_orders = live_orders.filter(time_in_force == "opg").withColumn(
        "within", _parent_period("next_open", 1)
    )
    opg_day_ticks = _prefilter_ticks(deduped_ticks, opg_orders, 1).withColumn(
        "start", col("ts")
    )
    opening_ticks = first_per_key(opg_day_ticks, ["ticker", "within"], TRADE_ORDER)
    liquidity_dfs = [
        _compute_available_liquidity(opg_orders, opening_ticks, TICK_LEVEL, lit(True))
    ]
    for level in range(TICK_LEVEL + 1):
        regular_orders = live_orders.filter(time_in_force != "opg").withColumn(
            "within", _parent_period("submitted_at", level)
        )
        after_submission = (
            start >= submitted_at if level == TICK_LEVEL else start > submitted_at
        )
        in_force = (time_in_force != "day") | (start < col("closes"))
        liquidity_dfs.append(
            _compute_available_liquidity(
                regular_orders,
                _aggregate_volume_by_price(deduped_ticks, regular_orders, level),
                level,
                after_submission & in_force,
            )
        )

    consumed = _consume_liquidity(reduce(DataFrame.union, liquidity_dfs))
    for level in range(1, TICK_LEVEL + 1):
        consumed = materialise(consumed)
        needs_expansion = (col("level") == level - 1) & (col("taken") < col("shares"))
        to_expand = consumed.filter(needs_expansion).select(
            *ORDER_COLUMNS, _parent_period("start", level).alias("within")
        )
        expanded = _compute_available_liquidity(
            to_expand,
            _aggregate_volume_by_price(deduped_ticks, to_expand, level),
            level,
            lit(True),
        )
        consumed = _consume_liquidity(
            consumed.filter(~needs_expansion).drop("taken").union(expanded)
        )

    fills = consumed.groupBy("order_id").agg(
        F.sum("taken").alias("taken"),
        F.sum(col("cost") / col("shares") * col("taken")).alias("cost"),
        F.max("ts").alias("last_fill_at"),
    )
    status = when(col("taken") == col("qty"), "filled")
    status = status.when(col("closes") <= feed_end, "expired")
    return live_orders.join(fills, "order_id", "left").select(
        "order_id",
        status.otherwise("open").alias("status"),
        zeroifnull("taken").alias("filled_qty"),
        (col("cost") / col("taken")).alias("filled_avg_price"),
        "last_fill_at",
    )
