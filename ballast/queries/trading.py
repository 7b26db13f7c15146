"""Queries that generate, validate and publish rebalancing orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballast.operators import frames, orders
from ballast.operators.orders import PRICE_FIELDS, OrderTerms
from ballast.plans.daily import run_day
from ballast.plans.rebalance import Rebalancer
from ballast.plans.warehouse import Warehouse
from ballast.sources.inputs import InputTables


def daily_trading_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh both quote tables from the broker's bars, then rebalance every account from them."""
    return run_day(InputTables(spark, folder), Warehouse(spark, output)).lines.drop(
        *PRICE_FIELDS
    )


def rebalance_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare holdings with optimised targets and publish the resulting sell and buy orders."""
    order_lines = Rebalancer(InputTables(spark, folder)).publish_optimised(
        Warehouse(spark, output)
    )
    return order_lines.drop(*PRICE_FIELDS)


def order_tickets(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    terms: OrderTerms = OrderTerms("limit", "day", limit_margin=0.005),
) -> DataFrame:
    """Build optimised order tickets with `terms` and publish those that pass pre-trade checks."""
    return Rebalancer(InputTables(spark, folder)).publish_tickets(
        Warehouse(spark, output), terms
    )


def rebalance_order_terms(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    terms: OrderTerms = OrderTerms("stop_limit", "day", limit_margin=0.01),
) -> DataFrame:
    """Rebalance with the given order terms, withholding orders that fail pre-trade checks."""
    return Rebalancer(InputTables(spark, folder)).publish_screened(
        Warehouse(spark, output), terms
    )


def skipped_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts skipped by the optimised rebalance, with the reason for each."""
    return Rebalancer(InputTables(spark, folder)).skipped_accounts()


def equal_weight_rebalance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish orders that rebalance each account to equal weights across its momentum picks."""
    tickets = Rebalancer(InputTables(spark, folder)).publish_equal_weight(
        Warehouse(spark, output)
    )
    return tickets.drop(*PRICE_FIELDS)


def sell_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return sell orders for holdings above their equal-weight target (0 if not picked)."""
    return _get_equal_weight_trades(spark, folder, "sell")


def buy_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return buy orders for picks held below their equal-weight target.

    A buy also covers any short position in the same ticker.
    """
    return _get_equal_weight_trades(spark, folder, "buy")


def limit_order_tickets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the equal-weight orders as limit orders, net of open order quantities."""
    rebalancer = Rebalancer(InputTables(spark, folder))
    warehouse = Warehouse(spark, output)
    return rebalancer.publish_limit_orders(rebalancer.equal_weight_trades(), warehouse)


def pretrade_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check the equal-weight orders for untradable assets, open orders and insufficient funds."""
    rebalancer = Rebalancer(InputTables(spark, folder))
    checked_orders = rebalancer.screen(rebalancer.equal_weight_trades())
    return checked_orders.select(
        "account_id", "ticker", "seq", "side", "qty", "verdict"
    )


def net_order_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Net all accounts' equal-weight orders per ticker and compare with average daily volume."""
    inputs = InputTables(spark, folder)
    volumes = frames.compute_mean_volumes(
        frames.newest_bars(frames.explode_frames(inputs["bar_frames"]))
    )
    return orders.compute_net_flow(Rebalancer(inputs).equal_weight_trades(), volumes)


def _get_equal_weight_trades(spark: SparkSession, folder: str, side: str) -> DataFrame:
    return (
        Rebalancer(InputTables(spark, folder))
        .equal_weight_trades()
        .filter(col("side") == side)
    )
