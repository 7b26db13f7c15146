"""Find the first trade that reaches each limit order's price."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence, shiftright

from ballast.functions.cleaning import is_finite
from ballast.functions.clock import microseconds
from ballast.operators.ranking import first_per_key, top_n
from ballast.operators.skew import skew_safe_join, apply_bloom_filter
from ballast.operators.ticks import filter_priced_ticks
from ballast.session import materialise

TOUCH_TIMEOUT = dt.timedelta(minutes=30)

# Time is bucketed into cells of 2**bits microseconds: about a minute, then 64x finer per level.
CELL_BITS = (26, 20, 14, 8, 2)
TICKS_PER_CELL = 1024

# Ticks are prefiltered on 18-minute cells, so each order adds only a few keys to the Bloom filter.
BLOOM_CELL_BITS = 30


def filter_new_limit_orders(order_log: DataFrame) -> DataFrame:
    """Return the log records for new limit orders with a finite limit price."""
    is_new_limit_order = (col("status") == "new") & (col("order_type") == "limit")
    return order_log.filter(is_new_limit_order & is_finite("limit_price")).select(
        "record_id", "order_id", "symbol", "side", "limit_price", "submitted_at"
    )


def find_first_touches(
    orders: DataFrame,
    ticks: DataFrame,
    timeout: dt.timedelta = TOUCH_TIMEOUT,
    ticks_per_cell: int = TICKS_PER_CELL,
) -> DataFrame:
    """Return each order's first tick at its limit price or better within `timeout` of submission.

    Joining each order to every tick in its time window is quadratic for a heavily traded ticker.
    Instead, orders are joined to each time cell's price range, keeping only the first two cells
    that reach the limit: the first may have reached it before the order was submitted, in which
    case the second contains the match. Cells are refined until they hold about `ticks_per_cell`
    ticks. Ticks in cells with no active order are filtered out before any shuffle.
    """
    trades = filter_priced_ticks(ticks).select(
        col("ticker").alias("symbol"),
        "tick_id",
        col("ts").alias("touch_ts"),
        col("price").alias("touch_price"),
        microseconds("ts").alias("at"),
    )
    start = microseconds("submitted_at")
    order_windows = orders.distinct().withColumns(
        {"first": start, "last": start + (timeout // dt.timedelta(microseconds=1) - 1)}
    )

    bits = CELL_BITS[0]
    bucketed = trades.withColumn("cell", shiftright("at", BLOOM_CELL_BITS))
    trades = apply_bloom_filter(
        bucketed, _explode_cells(order_windows, BLOOM_CELL_BITS), ["symbol", "cell"]
    ).drop("cell")
    price_ranges = materialise(_aggregate_price_ranges(trades, bits))
    max_cell_ticks = price_ranges.agg(F.max("n_ticks")).first()[0] or 0
    candidates = skew_safe_join(
        _explode_cells(order_windows, bits), price_ranges, ["symbol", "cell"]
    )
    candidates = _select_first_two_cells(candidates, order_windows.columns)
    for finer_bits in CELL_BITS[1:]:
        if max_cell_ticks >> (CELL_BITS[0] - bits) <= ticks_per_cell:
            break
        parent_cell = shiftright("cell", bits - finer_bits)
        child_ranges = _aggregate_price_ranges(trades, finer_bits).withColumn(
            "parent", parent_cell
        )
        candidates = skew_safe_join(
            candidates.withColumnRenamed("cell", "parent"),
            child_ranges,
            ["symbol", "parent"],
        )
        in_window = col("cell").between(
            shiftright("first", finer_bits), shiftright("last", finer_bits)
        )
        candidates = _select_first_two_cells(
            candidates.filter(in_window), order_windows.columns
        )
        bits = finer_bits

    bucketed = trades.withColumn("cell", shiftright("at", bits))
    touches = skew_safe_join(bucketed, candidates, ["symbol", "cell"]).filter(
        col("at").between(col("first"), col("last"))
        & _reaches_limit("touch_price", "touch_price")
    )
    # Aggregating with min keeps one row per order, whereas ranking would sort every order-tick pair.
    first_touch_times = touches.groupBy(*order_windows.columns).agg(
        F.min("at").alias("at")
    )
    tied_ticks = skew_safe_join(trades, first_touch_times, ["symbol", "at"]).filter(
        _reaches_limit("touch_price", "touch_price")
    )
    return first_per_key(tied_ticks, ["record_id"], ["touch_ts", "tick_id"]).select(
        "record_id", "order_id", "symbol", "tick_id", "touch_ts", "touch_price"
    )


def _explode_cells(order_windows: DataFrame, bits: int) -> DataFrame:
    cells = sequence(shiftright("first", bits), shiftright("last", bits))
    return order_windows.withColumn("cell", explode(cells))


def _aggregate_price_ranges(trades: DataFrame, bits: int) -> DataFrame:
    return trades.groupBy("symbol", shiftright("at", bits).alias("cell")).agg(
        F.min("touch_price").alias("low"),
        F.max("touch_price").alias("high"),
        count("*").alias("n_ticks"),
    )


def _select_first_two_cells(
    candidates: DataFrame, order_columns: list[str]
) -> DataFrame:
    matching_cells = candidates.filter(_reaches_limit("low", "high"))
    return top_n(matching_cells, ["record_id"], ["cell"], 2).select(
        *order_columns, "cell"
    )


def _reaches_limit(low_col: str, high_col: str) -> Column:
    side, limit = col("side"), col("limit_price")
    return ((side == "buy") & (col(low_col) <= limit)) | (
        (side == "sell") & (col(high_col) >= limit)
    )
