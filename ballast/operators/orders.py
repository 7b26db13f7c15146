"""Rebalancing orders that move accounts from their holdings to their targets, and pre-trade checks.

`split` indicates that some account has too many rows to be sorted in one task. Callers detect
this skew from the positions, which is cheaper than computing the orders twice.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    desc_nulls_last,
    least,
    lit,
    when,
    zeroifnull,
)

from ballast.functions.cleaning import nan_to_null, sum_if, whole_number
from ballast.operators import broker
from ballast.operators.optimiser import fail_oversized_allocations, explode_portfolios
from ballast.operators.ranking import with_running_sums
from ballast.operators.skew import skew_safe_join

HOLDING_KEYS = ["account_id", "ticker"]

# All price fields of an order, and those required by each order type.
PRICE_FIELDS = ("limit_price", "stop_price")
PRICE_FIELDS_BY_ORDER_TYPE = {
    "market": set(),
    "limit": {"limit_price"},
    "stop": {"stop_price"},
    "stop_limit": {"stop_price", "limit_price"},
}

# Day, good till cancelled, opening auction, closing auction, immediate or cancel, fill or kill.
TIMES_IN_FORCE = ("day", "gtc", "opg", "cls", "ioc", "fok")

# Floating-point tolerance when comparing cumulative cost with buying power.
FUNDS_TOLERANCE = 0.00005

# A position has at most 15 digits, so a buy up to this target fits a bigint even covering a short.
MAX_TARGET_SHARES = 2**63 - 10**15


@dataclass(frozen=True)
class OrderTerms:
    """Execution instructions for the broker.

    Attributes:
        order_type: 'market', 'limit', 'stop' or 'stop_limit'.
        time_in_force: One of `TIMES_IN_FORCE`.
        limit_margin: Limit offset as a fraction of the last price: above for buys, below for sells.
        stop_margin: The equivalent offset for a stop order's trigger price.
    """

    order_type: str = "market"
    time_in_force: str = "gtc"
    limit_margin: float = 0.0
    stop_margin: float = 0.0

    def __post_init__(self) -> None:
        if self.order_type not in PRICE_FIELDS_BY_ORDER_TYPE:
            raise ValueError(
                f"order_type must be one of {', '.join(PRICE_FIELDS_BY_ORDER_TYPE)}"
            )
        if self.time_in_force not in TIMES_IN_FORCE:
            raise ValueError(
                f"time_in_force must be one of {', '.join(TIMES_IN_FORCE)}"
            )
        if not all(abs(margin) < 1 for margin in (self.limit_margin, self.stop_margin)):
            raise ValueError("margins must lie between -1 and 1")

    def prices(self) -> dict[str, Column]:
        """Return the order type's price columns, derived from `side` and the last `price`."""
        margins = {"limit_price": self.limit_margin, "stop_price": self.stop_margin}
        return {
            name: when(col("qty") > 0, col("price") * (1 + broker.side_sign() * margin))
            for name, margin in margins.items()
            if name in PRICE_FIELDS_BY_ORDER_TYPE[self.order_type]
        }


MARKET_ORDER_TERMS = OrderTerms()


def fail_overflowing_targets(targets: DataFrame) -> DataFrame:
    """Mark accounts as failed if their targets could overflow a bigint order quantity."""
    return fail_oversized_allocations(targets, array_max("shares") > MAX_TARGET_SHARES)


def compute_rebalance_trades(targets: DataFrame, positions: DataFrame) -> DataFrame:
    """Compare `held` with `target` for each account and ticker; add the `side` and `qty` to trade.

    `targets` has one row per account, with its `tickers` and `shares`. An account is skipped if
    its allocation failed, since an empty target would sell everything, or if one of its positions
    has an invalid quantity. A short position is covered only when its target is positive.
    """
    valid_targets = targets.filter(col("status") == "ok")
    eligible_accounts = valid_targets.join(
        broker.find_accounts_with_invalid_qty(positions), "account_id", "left_anti"
    )
    target_holdings = explode_portfolios(valid_targets).select(
        *HOLDING_KEYS, col("allocation").alias("target")
    )
    current_holdings = positions.select(
        "account_id", col("symbol").alias("ticker"), whole_number("qty").alias("held")
    )
    holdings = (
        target_holdings.unionByName(current_holdings, allowMissingColumns=True)
        .groupBy(*HOLDING_KEYS)
        .agg(*(zeroifnull(F.max(name)).alias(name) for name in ("held", "target")))
    )
    eligible_holdings = skew_safe_join(
        holdings, eligible_accounts.select("account_id", "as_of"), ["account_id"]
    ).select("account_id", "as_of", "ticker", "held", "target")
    held, target = col("held"), col("target")
    side = when(held > target, "sell").when((target > held) & (target > 0), "buy")
    return eligible_holdings.withColumns(
        {"side": side, "qty": when(side.isNotNull(), F.abs(target - held)).otherwise(0)}
    )


def with_submission_sequence(
    trades: DataFrame, *, split: bool, **running: Column
) -> DataFrame:
    """Number each account's orders in `seq`: sells first, to free up cash, then by ticker.

    Each extra keyword argument adds a running sum column, computed in the same order.
    """
    order_by = [desc_nulls_last("side"), "ticker"]
    amounts = {"seq": lit(1), **running}
    numbered = with_running_sums(trades, ["account_id"], order_by, amounts, split=split)
    return numbered.withColumn(
        "seq", when(col("side").isNotNull(), col("seq").cast("int"))
    )


def build_tickets(
    orders: DataFrame,
    order_type: str = "market",
    time_in_force: str = "gtc",
    **prices: Column,
) -> DataFrame:
    """Add execution instructions; `prices` must be exactly the fields the order type requires.

    Price fields that do not apply to the order type are null.
    """
    if (
        PRICE_FIELDS_BY_ORDER_TYPE[OrderTerms(order_type, time_in_force).order_type]
        != prices.keys()
    ):
        raise ValueError(
            f"there is no {order_type!r} order with the prices {sorted(prices)}"
        )
    terms = {"order_type": lit(order_type), "time_in_force": lit(time_in_force)}
    return orders.withColumns(
        terms | dict.fromkeys(PRICE_FIELDS, lit(None).cast("double")) | prices
    )


def subtract_open_orders(proposed: DataFrame, orders: DataFrame) -> DataFrame:
    """Reduce proposed orders by `working_qty`, the quantity of open orders on the same side."""
    open_totals = broker.aggregate_orders(orders.filter(broker.is_open()))
    working_qty = when(col("side") == "buy", col("working_buy")).otherwise(
        col("working_sell")
    )
    return (
        proposed.join(
            open_totals.withColumnRenamed("symbol", "ticker"), HOLDING_KEYS, "left"
        )
        .select(*proposed.columns, zeroifnull(working_qty).alias("working_qty"))
        .withColumn("qty", col("qty") - col("working_qty"))
        .filter(col("qty") > 0)
    )


def run_pre_trade_checks(
    proposed: DataFrame,
    accounts: DataFrame,
    assets: DataFrame,
    orders: DataFrame,
    prices: DataFrame,
    *,
    split: bool,
) -> DataFrame:
    """Add `seq` and `verdict` to each proposed order: the first check it fails, or 'ok'.

    Buys consume buying power in `seq` order, and sells add to it. An order that fails one of the
    earlier checks does not affect buying power.
    """
    tradability = broker.get_latest_listings(assets).select(
        "ticker", ((col("status") == "active") & col("tradable")).alias("tradable")
    )
    open_orders = orders.filter(broker.is_open()).select(
        "account_id", col("symbol").alias("ticker"), lit(True).alias("pending")
    )
    funds = accounts.select(
        "account_id", zeroifnull(nan_to_null("buying_power")).alias("funds")
    )

    enriched = skew_safe_join(
        proposed, tradability.join(prices, "ticker", "left"), ["ticker"], "left"
    )
    enriched = skew_safe_join(
        enriched.join(open_orders.distinct(), HOLDING_KEYS, "left"),
        funds,
        ["account_id"],
    )
    enriched = enriched.withColumn(
        "obstacle",
        when(~col("tradable").eqNullSafe(True), "not_tradable")
        .when(col("pending"), "open_order")
        .when(col("price").isNull(), "no_price"),
    )
    cost = when(
        col("obstacle").isNull(), broker.side_sign() * col("qty") * col("price")
    )
    enriched = with_submission_sequence(
        enriched, split=split, spent=cost.otherwise(0.0)
    )
    exceeds_funds = (col("side") == "buy") & (
        col("spent") - col("funds") > FUNDS_TOLERANCE
    )
    verdict = coalesce("obstacle", when(exceeds_funds, "no_funds").otherwise("ok"))
    return enriched.select(*proposed.columns, "seq", verdict.alias("verdict"))


def compute_net_flow(proposed: DataFrame, volumes: DataFrame) -> DataFrame:
    """Compute each ticker's internally crossable quantity, net quantity and participation rate.

    Participation is relative to the mean volume. A total that overflows a bigint is null.
    """
    qty = col("qty").cast("decimal(19,0)")
    buy_qty = col("buy_qty")
    sell_qty = col("sell_qty")
    side_totals = proposed.groupBy("ticker").agg(
        count("*").alias("n_accounts"),
        sum_if(col("side") == "buy", qty).alias("buy_qty"),
        sum_if(col("side") == "sell", qty).alias("sell_qty"),
    )
    totals = {
        "buy_qty": buy_qty,
        "sell_qty": sell_qty,
        "net_qty": buy_qty - sell_qty,
        "crossed_qty": least(buy_qty, sell_qty),
    }
    return side_totals.join(volumes, "ticker", "left").select(
        "ticker",
        "n_accounts",
        *(total.try_cast("bigint").alias(name) for name, total in totals.items()),
        "mean_volume",
        (F.abs(buy_qty - sell_qty) / col("mean_volume")).alias("participation"),
    )
