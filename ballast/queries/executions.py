"""Queries over the orders that have been sent to the broker."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ballast.operators import broker, calendar, execution, learning, paper, performance
from ballast.plans.history import History
from ballast.sources.inputs import InputTables


def orders_by_status(spark: SparkSession, folder: str, state: str = "all") -> DataFrame:
    """Return the latest record of each order, filtered by `state`: 'open', 'closed' or 'all'."""
    return broker.current_orders(InputTables(spark, folder)["order_log"], state).select(
        *("order_id", "account_id", "symbol", "side", "qty"),
        *("order_type", "time_in_force", "limit_price"),
        *("status", "state", "filled_qty", "submitted_at", "updated_at"),
    )


def market_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to the market hours of its submission date and the next market open."""
    inputs = InputTables(spark, folder)
    orders = _orders(inputs).select("order_id", "submitted_at")
    orders_with_session = calendar.with_session(
        orders, inputs["market_calendar"], "submitted_at"
    )
    return calendar.with_next_open(
        orders_with_session.drop("phase"), inputs["market_calendar"], "submitted_at"
    )


def order_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fill rate and time to fill by month, order type and time in force."""
    return execution.compute_fill_rates(_orders(InputTables(spark, folder)))


def order_slippage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fill's slippage against the last trade before the order was submitted."""
    inputs = InputTables(spark, folder)
    return execution.compute_slippage(_orders(inputs), inputs["ticks"])


def paper_trade_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate fills against the trade feed, respecting order type, limit and time in force."""
    inputs = InputTables(spark, folder)
    return paper.simulate_fills(
        _orders(inputs), inputs["ticks"], inputs["market_calendar"]
    )


def positions_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions that do not match the account's net filled quantity."""
    inputs = InputTables(spark, folder)
    return execution.reconcile_positions(inputs["positions"], _orders(inputs))


def realized_profit_fifo(spark: SparkSession, folder: str) -> DataFrame:
    """Compute realised profit per account and ticker using FIFO matching."""
    return execution.compute_fifo_profit(_orders(InputTables(spark, folder)))


def account_daily_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's realised plus unrealised profit as of each session's close."""
    inputs = InputTables(spark, folder)
    history = History.of(inputs)
    sessions = calendar.get_sessions_between(
        inputs["market_calendar"], dt.date.min, history.latest_date
    )
    return performance.daily_profit(_orders(inputs), history.prices(), sessions)


def approx_trading_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct accounts trading each ticker over one and four weeks to gauge crowding."""
    return execution.estimate_crowding(InputTables(spark, folder)["order_log"])


def limit_fill_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict fill probabilities for the last two weeks' limit orders, training on earlier ones."""
    inputs = InputTables(spark, folder)
    return learning.predict_fill_probabilities(
        _orders(inputs), History.of(inputs).prices()
    )


def _orders(inputs: InputTables) -> DataFrame:
    return broker.current_orders(inputs["order_log"])
