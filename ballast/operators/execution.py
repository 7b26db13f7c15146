"""Execution analytics: fill rates, slippage, realised profit and position reconciliation.

`orders` always holds the latest state of each order, as returned by `broker.current_orders`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from ballast.functions.cleaning import sum_if
from ballast.functions.clock import seconds_between
from ballast.operators import broker
from ballast.operators.ranking import with_running_sums
from ballast.operators.skew import has_hot_group, skew_safe_join
from ballast.operators.ticks import get_prices_as_of
from ballast.session import materialise


def compute_fill_rates(orders: DataFrame) -> DataFrame:
    """Compute fill statistics and exact median fill time per month, order type and time in force.

    There are only a few, very large groups, so the median is derived from a cumulative count over
    the distinct fill times. Spark's built-in median would collect each group's values in one task.
    """
    group_keys = ["month_start", "order_type", "time_in_force"]
    is_filled = col("status") == "filled"
    fill_seconds = when(
        is_filled, seconds_between(col("submitted_at"), col("updated_at"))
    )
    count_exprs = {
        "n_orders": count("*"),
        "n_filled": count_if(is_filled),
        "n_rejected": count_if(col("status") == "rejected"),
        "n_open": count_if(broker.is_open()),
    }
    histogram = materialise(
        orders.withColumn(
            "month_start", trunc(col("submitted_at").cast("date"), "month")
        )
        .groupBy(*group_keys, fill_seconds.cast("double").alias("wait"))
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            *(F.sum(name).alias(name) for name in ("qty", "filled_qty")),
        )
    )
    cumulative = with_running_sums(
        histogram,
        group_keys,
        ["wait"],
        running={"through": col("n_filled")},
        totals={"all_filled": col("n_filled")},
        split=has_hot_group(histogram, *group_keys),
    )
    running_count = col("through")
    is_median = (col("all_filled") / 2).between(
        running_count - col("n_filled"), running_count
    )
    return cumulative.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        try_divide(F.sum("filled_qty"), F.sum("qty")).alias("share_filled"),
        avg(when(is_median, col("wait"))).alias("median_seconds"),
    )


def compute_slippage(orders: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute each fill's slippage against the last same-day trade before its submission.

    Positive slippage means the fill price was worse than the arrival price.
    """
    fills = broker.filter_fills(orders).withColumns(
        {"ticker": col("symbol"), "ts": col("submitted_at")}
    )
    slippage = broker.side_sign() * (col("filled_avg_price") - col("price"))
    return skew_safe_join(
        fills, get_prices_as_of(fills, ticks), ["ticker", "ts"], "left"
    ).select(
        "order_id",
        "account_id",
        "symbol",
        "side",
        col("price").alias("arrival_price"),
        (10_000 * slippage / col("price")).alias("slippage_bps"),
        (slippage * col("filled_qty")).alias("cost"),
    )


def compute_fifo_profit(orders: DataFrame) -> DataFrame:
    """Compute realised profit per account and symbol using FIFO matching.

    The k-th share bought is matched with the k-th share sold, so the matched shares are the first
    min(bought, sold) on each side. Running sums identify them without joining buys to sells.
    """
    group_keys = ["account_id", "symbol"]
    fills = materialise(
        broker.filter_fills(orders).select(
            *group_keys,
            "side",
            "updated_at",
            "order_id",
            "filled_qty",
            "filled_avg_price",
        )
    )
    is_buy = col("side") == "buy"
    qty = col("filled_qty")
    price = col("filled_avg_price")
    buy_qty = when(is_buy, qty).otherwise(0)
    sell_qty = when(~is_buy, qty).otherwise(0)
    cumulative = with_running_sums(
        fills,
        group_keys,
        ["updated_at", "order_id"],
        running={"bought": buy_qty, "sold": sell_qty},
        totals={"all_bought": buy_qty, "all_sold": sell_qty},
        split=has_hot_group(fills, *group_keys),
    )
    running_qty = when(is_buy, col("bought")).otherwise(col("sold"))
    unmatched_qty = least(
        qty, greatest(running_qty - least("all_bought", "all_sold"), lit(0))
    )
    return cumulative.groupBy(*group_keys).agg(
        sum_if(is_buy, qty - unmatched_qty).alias("matched_qty"),
        F.sum(-broker.side_sign() * (qty - unmatched_qty) * price).alias("profit"),
        F.sum(broker.side_sign() * qty).alias("open_qty"),
        try_divide(F.sum(unmatched_qty * price), F.sum(unmatched_qty)).alias(
            "open_price"
        ),
    )


def reconcile_positions(positions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return positions that differ from the account's net filled quantity, labelled by `issue`."""
    holdings = broker.typed_positions(positions).withColumnRenamed("ticker", "symbol")
    joined = holdings.join(
        broker.aggregate_orders(orders), ["account_id", "symbol"], "full"
    ).select(
        "account_id",
        "symbol",
        when(col("valid").isNull(), 0).otherwise(col("qty")).alias("held"),
        zeroifnull(col("bought") - col("sold")).alias("net_filled"),
        _position_issue().alias("issue"),
    )
    difference = col("held") - col("net_filled")
    return joined.filter(~difference.eqNullSafe(0)).select(
        "account_id",
        "symbol",
        "held",
        "net_filled",
        difference.alias("difference"),
        "issue",
    )


def estimate_crowding(order_log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate the distinct accounts trading each symbol, per week and per trailing four weeks.

    One HyperLogLog sketch is built per symbol and week, then merged for the four-week windows.
    """
    week_start = trunc(col("submitted_at").cast("date"), "week").alias("week_start")
    sketches = (
        order_log.filter(col("filled_qty") > 0)
        .groupBy("symbol", week_start)
        .agg(hll_sketch_agg("account_id", lg_config_k).alias("sketch"))
    )
    weekly_estimate = when(col("weeks_ago") == 0, hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("weeks_ago", explode(lit([0, 1, 2, 3])))
        .groupBy(
            "symbol", date_add("week_start", 7 * col("weeks_ago")).alias("week_start")
        )
        .agg(
            F.max(weekly_estimate).alias("accounts_week"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts_4_weeks"),
        )
        .filter(col("accounts_week").isNotNull())
    )


def _position_issue() -> Column:
    return (
        when(~col("valid"), "bad_qty")
        .when(col("valid").isNull(), "no_position")
        .when(col("n_orders").isNull(), "no_orders")
        .otherwise("mismatch")
    )
