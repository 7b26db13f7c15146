"""Parse, validate and deduplicate broker records: accounts, holdings, assets and orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, greatest, lit, when

from ballast.functions.cleaning import is_price, money, sum_if, whole_number
from ballast.operators.ranking import first_per_key
from ballast.operators.skew import skew_safe_join
from ballast.strategy import DEFAULT_STRATEGY, Strategy

OPEN_STATUSES = ("new", "partially_filled")


class BlockedAccountError(RuntimeError):
    """Raised in strict mode when the broker has blocked an account from trading."""


def require_unblocked(accounts: DataFrame) -> None:
    """Raise `BlockedAccountError` if any account is blocked."""
    blocked_summary = accounts.filter(_is_blocked()).agg(
        F.count("*"), F.min("account_id")
    )
    count, example_id = blocked_summary.first()
    if count:
        raise BlockedAccountError(
            f"{count} accounts may not trade, among them account {example_id}"
        )


def filter_investable_accounts(
    accounts: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return unblocked accounts with valid settings, defaulting `portfolio_size` and `budget`."""
    return accounts.filter(~_is_blocked() & _has_valid_settings()).select(
        "account_id",
        "universe_id",
        coalesce("portfolio_size", lit(strategy.portfolio_size)).alias(
            "portfolio_size"
        ),
        coalesce("portfolio_value", lit(strategy.budget)).alias("budget"),
    )


def check_account_eligibility(
    accounts: DataFrame,
    positions: DataFrame,
    members: DataFrame,
    *,
    strict: bool = False,
) -> DataFrame:
    """Set each account's `verdict` to the first rebalance check it fails, or 'ok'.

    With `strict`, a blocked account raises `BlockedAccountError` instead.
    """
    if strict:
        require_unblocked(accounts)
    universes = members.select("universe_id", lit(True).alias("listed")).distinct()
    invalid_qty_accounts = find_accounts_with_invalid_qty(positions).withColumn(
        "unreadable", lit(True)
    )
    verdict = (
        when(_is_blocked(), "blocked")
        .when(~_has_valid_settings(), "bad_settings")
        .when(col("listed").isNull(), "no_universe")
        .when(col("unreadable"), "bad_position")
        .otherwise("ok")
    )
    return (
        skew_safe_join(accounts, universes, ["universe_id"], "left")
        .join(invalid_qty_accounts, "account_id", "left")
        .select("account_id", "buying_power", verdict.alias("verdict"))
    )


def typed_positions(positions: DataFrame) -> DataFrame:
    """Cast and deduplicate positions. A non-integer quantity becomes null, with `valid` false."""
    parsed = positions.select(
        "account_id",
        col("symbol").alias("ticker"),
        whole_number("qty").alias("qty"),
        money("market_value").alias("market_value"),
    )
    return parsed.distinct().withColumn("valid", col("qty").isNotNull())


def parse_holdings(positions: DataFrame) -> DataFrame:
    """Return the distinct `account_id`, `ticker` and `qty` of positions with an integer quantity."""
    parsed = positions.select(
        "account_id", col("symbol").alias("ticker"), whole_number("qty").alias("qty")
    )
    return parsed.filter(col("qty").isNotNull()).distinct()


def find_accounts_with_invalid_qty(positions: DataFrame) -> DataFrame:
    """Return the accounts with a position whose quantity is not an integer."""
    return (
        positions.filter(whole_number("qty").isNull()).select("account_id").distinct()
    )


def filter_active_listings(
    assets: DataFrame, exchanges: Sequence[str] = ()
) -> DataFrame:
    """Return the active assets on the given exchanges, or on all exchanges if none is given."""
    active = assets.filter(col("status") == "active").drop("status")
    return active.filter(col("exchange").isin(*exchanges)) if exchanges else active


def get_latest_listings(assets: DataFrame) -> DataFrame:
    """Return the latest listing for each symbol, keyed by `ticker`."""
    listings = assets.withColumnRenamed("symbol", "ticker")
    return first_per_key(listings, ["ticker"], [desc("asset_id")])


def with_tradable(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Add each ticker's `asset_id` and `tradable` flag (false for an unknown ticker or null flag)."""
    listings = get_latest_listings(assets).select("ticker", "asset_id", "tradable")
    return skew_safe_join(df, listings, ["ticker"], "left").select(
        *df.columns, "asset_id", coalesce("tradable", lit(False)).alias("tradable")
    )


def latest_record_ordering() -> list[Column]:
    """Return the sort keys that put an order's latest record first.

    Records can arrive late, so `updated_at` takes precedence over `record_id`.
    """
    return [desc("updated_at"), desc("record_id")]


def current_orders(order_log: DataFrame, state: str = "all") -> DataFrame:
    """Return each order's latest record and `state`, filtered by 'open', 'closed' or 'all'."""
    if state not in ("open", "closed", "all"):
        raise ValueError(f"state must be 'open', 'closed' or 'all', not {state!r}")
    orders = first_per_key(order_log, ["order_id"], latest_record_ordering())
    orders = orders.withColumn("state", when(is_open(), "open").otherwise("closed"))
    return orders if state == "all" else orders.filter(col("state") == state)


def is_open() -> Column:
    """Return whether an order's status allows further fills."""
    return col("status").isin(*OPEN_STATUSES)


def filter_fills(orders: DataFrame) -> DataFrame:
    """Return buy and sell orders with shares filled at a valid price, regardless of status."""
    has_fill = col("side").isin("buy", "sell") & (col("filled_qty") > 0)
    return orders.filter(has_fill & is_price("filled_avg_price"))


def aggregate_orders(orders: DataFrame) -> DataFrame:
    """Aggregate order counts, filled quantities and working quantities per account and symbol."""
    is_buy = col("side") == "buy"
    is_sell = col("side") == "sell"
    unfilled_qty = greatest(col("qty") - col("filled_qty"), lit(0))
    return orders.groupBy("account_id", "symbol").agg(
        F.count("*").alias("n_orders"),
        count_if(is_open()).alias("n_open"),
        sum_if(is_buy, col("filled_qty")).alias("bought"),
        sum_if(is_sell, col("filled_qty")).alias("sold"),
        sum_if(is_buy & is_open(), unfilled_qty).alias("working_buy"),
        sum_if(is_sell & is_open(), unfilled_qty).alias("working_sell"),
    )


def side_sign() -> Column:
    """Return -1 for a sell order and 1 otherwise."""
    return when(col("side") == "sell", -1).otherwise(1)


def _is_blocked() -> Column:
    return col("trading_blocked").eqNullSafe(True)


def _has_valid_settings() -> Column:
    size = col("portfolio_size")
    value = col("portfolio_value")
    return (size.isNull() | (size > 0)) & (value.isNull() | is_price("portfolio_value"))
