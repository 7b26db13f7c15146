"""Queries over accounts, their holdings and tradable assets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballast.operators import broker, optimiser, quotes, valuation
from ballast.operators.skew import has_hot_group
from ballast.plans.allocation import Allocator
from ballast.plans.history import History
from ballast.sources.inputs import InputTables
from ballast.strategy import TRADING_DAYS


def account_gate(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Check each account's eligibility for rebalancing, with the reason if it is ineligible."""
    inputs = InputTables(spark, folder)
    return broker.check_account_eligibility(
        inputs["accounts"],
        inputs["positions"],
        inputs["universe_members"],
        strict=strict,
    )


def positions_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the broker's raw positions to typed columns and flag unparseable quantities."""
    return broker.typed_positions(InputTables(spark, folder)["positions"])


def active_assets(
    spark: SparkSession, folder: str, exchanges: Sequence[str] = ("NORX", "HARB")
) -> DataFrame:
    """Return the active assets on the given exchanges, or on all if `exchanges` is empty."""
    return broker.filter_active_listings(
        InputTables(spark, folder)["assets"], exchanges
    )


def tradable_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each ticker in each universe is tradable with the broker."""
    inputs = InputTables(spark, folder)
    return broker.with_tradable(inputs["universe_members"].distinct(), inputs["assets"])


def account_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's long value, short value and concentration at the latest closes."""
    inputs = InputTables(spark, folder)
    return valuation.value_accounts(inputs["accounts"], _load_market_values(inputs))


def exposure_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up all accounts' exposure by ticker, by exchange and in total to show crowding."""
    inputs = InputTables(spark, folder)
    return valuation.compute_exposure(_load_market_values(inputs), inputs["assets"])


def allocation_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the drift of each account's long holdings from its optimised weights."""
    inputs = InputTables(spark, folder)
    allocator = Allocator.of(inputs)
    targets = allocator.optimised(inputs["accounts"]).filter(col("status") == "ok")
    prices = quotes.last_prices(allocator.history.closes())
    market_values = valuation.with_market_value(
        broker.parse_holdings(inputs["positions"]), prices
    )
    return valuation.drift(market_values, optimiser.explode_portfolios(targets))


def holdings_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily volatility, 95% value at risk and expected shortfall per account."""
    inputs = InputTables(spark, folder)
    holdings = broker.parse_holdings(inputs["positions"])
    returns = History.of(inputs).returns()
    is_skewed = has_hot_group(inputs["positions"], "account_id", fan_out=TRADING_DAYS)
    return valuation.value_at_risk(holdings, returns, split=is_skewed)


def _load_market_values(inputs: InputTables) -> DataFrame:
    prices = quotes.last_prices(quotes.get_daily_prices(History.of(inputs).quotes))
    return valuation.with_market_value(
        broker.parse_holdings(inputs["positions"]), prices
    )
