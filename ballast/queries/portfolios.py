"""Queries for current and historical portfolio returns, risk, weights and share allocations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, size, when

from ballast.functions.arrays import dot
from ballast.operators import estimates, evaluation, optimiser
from ballast.operators.quotes import filter_by_tickers, replace_nan_with_null
from ballast.plans import replay
from ballast.plans.allocation import Allocator
from ballast.plans.warehouse import Warehouse
from ballast.sources.inputs import InputTables
from ballast.strategy import DEFAULT_STRATEGY


def universe_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uncleaned close price history of every ticker picked by any universe."""
    allocator = Allocator.of(InputTables(spark, folder))
    picks = allocator.universe_picks(alone=True)
    history = filter_by_tickers(replace_nan_with_null(allocator.history.quotes), picks)
    return history.select("ticker", "date", "close")


def price_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the close prices of each universe's picks by date and rank, without filling gaps."""
    return estimates.build_price_matrix(
        *_load_picks_and_closes(spark, folder), DEFAULT_STRATEGY.portfolio_size
    )


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily returns of each universe's picks from date-aligned, forward-filled prices."""
    return estimates.compute_aligned_returns(*_load_picks_and_closes(spark, folder))


def expected_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the annualised mean and compounded historical returns of each universe's picks."""
    return estimates.compute_mean_returns(*_load_picks_and_closes(spark, folder))


def sample_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the annualised covariance of daily returns for every pair of a universe's picks."""
    return estimates.explode_covariance(_models(spark, folder))


def max_sharpe_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute regularised maximum-Sharpe weights per universe, zeroing negligible weights."""
    weights = optimiser.explode_portfolios(
        optimiser.optimise_weights(_models(spark, folder))
    )
    return weights.select("universe_id", "ticker", "status", "weight")


def clean_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and cleaned optimiser weights for universes with a valid model."""
    valid_models = _models(spark, folder).filter(col("status") == "ok")
    weights = optimiser.explode_portfolios(optimiser.optimise_weights(valid_models))
    return weights.select("universe_id", "ticker", "raw_weight", "weight")


def regularisation_sweep(
    spark: SparkSession, folder: str, gammas: Sequence[float] = (0, 1, 2, 5)
) -> DataFrame:
    """Compare the Sharpe ratio and diversification across regularisation strengths."""
    trials = optimiser.explode_portfolios(
        optimiser.sweep_gamma(_models(spark, folder), gammas)
    )
    return trials.select(
        "universe_id", "gamma", "ticker", "weight", "sharpe", "effective_n"
    )


def efficient_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five long-only portfolios per universe, from minimum volatility to maximum return."""
    points = optimiser.explode_portfolios(
        optimiser.compute_efficient_frontier(_models(spark, folder))
    )
    return points.select(
        "universe_id", "point", "ticker", "target_return", "volatility", "weight"
    )


def share_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the whole-share allocation closest to equal weights for each account's picks.

    `allocation` and `leftover` are null for an account whose share counts overflow a bigint.
    """
    inputs = InputTables(spark, folder)
    allocations = optimiser.allocate_optimal_shares(
        Allocator.of(inputs).equally_weighted(inputs["accounts"])
    )
    leftover_cash = greatest(col("budget") - dot("shares", "prices"), lit(0.0))
    amount_columns = {
        "target_value": col("budget") / size("tickers"),
        "leftover": when(col("status") == "ok", leftover_cash),
    }
    return optimiser.explode_portfolios(allocations.withColumns(amount_columns)).select(
        "account_id", "ticker", "price", "target_value", "allocation", "leftover"
    )


def target_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's target: momentum picks, weights and whole shares within budget."""
    inputs = InputTables(spark, folder)
    targets = optimiser.explode_portfolios(
        Allocator.of(inputs).targets(inputs["accounts"])
    )
    return targets.select(
        "account_id", "as_of", "ticker", "status", "weight", "price", "allocation"
    )


def allocation_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill the daily run's allocation for every universe at each month end."""
    return replay.backfill_allocations(
        InputTables(spark, folder), Warehouse(spark, output)
    )


def max_sharpe_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the next-month returns of optimised weights and equal weights."""
    allocator = Allocator.of(InputTables(spark, folder))
    history = allocator.history
    weights = optimiser.explode_portfolios(
        allocator.past_weights(history.month_ends[:-1])
    )
    returns = evaluation.compute_monthly_returns(history.prices(), history.month_ends)
    return evaluation.compare_with_equal_weights(weights, returns)


def daily_rebalance_backtest(
    spark: SparkSession, folder: str, reinvest: bool = False
) -> DataFrame:
    """Backtest rebalancing every session, returning each account's daily trades, cash and value."""
    return replay.backtest(InputTables(spark, folder), reinvest=reinvest)


def backtest_performance(
    spark: SparkSession, folder: str, reinvest: bool = False
) -> DataFrame:
    """Summarise each account's backtest return, risk and turnover.

    The benchmark is an equal-weight portfolio of the account's universe.
    """
    return replay.backtest_summary(InputTables(spark, folder), reinvest=reinvest)


def _load_picks_and_closes(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    allocator = Allocator.of(InputTables(spark, folder))
    return allocator.universe_picks(), allocator.history.closes()


def _models(spark: SparkSession, folder: str) -> DataFrame:
    return Allocator.of(InputTables(spark, folder)).universe_models()
