"""Portfolio optimisation: compute weights from risk models and convert them to whole shares.

Each portfolio is one row, with array columns aligned to its `tickers`. Tasks solve thousands of
rows per batch, and `explode_portfolios` converts the result back to long format.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    rint,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ballast.functions.arrays import dot, map_portfolios
from ballast.functions.shares import UNCOUNTABLE, whole_shares
from ballast.functions.weights import (
    minimise_volatility,
    maximise_sharpe,
    build_risk_matrix,
    portfolio_variance,
)
from ballast.operators.picks import PORTFOLIO
from ballast.operators.skew import skew_safe_join, repartition_by_keys
from ballast.strategy import DEFAULT_STRATEGY, Strategy

# Status of an allocation that failed because a share count overflows a bigint.
TOO_MANY_SHARES = "too_many_shares"


def clean_weight(weight: Column, cutoff: float = 1e-4, decimals: int = 5) -> Column:
    """Zero weights with magnitude below `cutoff` and round the rest half to even, without rescaling."""
    return when(F.abs(weight) < cutoff, 0.0).otherwise(
        rint(weight * 10**decimals) / 10**decimals
    )


def optimise_weights(
    risk_models: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
    gamma: Column | None = None,
) -> DataFrame:
    """Add regularised maximum-Sharpe `raw_weights` and their cleaned form, `weights`.

    If the risk model failed or the solver did not converge, both are null and `status` is
    'failed'. `gamma` overrides the strategy's value per row.
    """
    risk_free_rate = strategy.risk_free_rate
    raw_weights = map_portfolios(
        lambda mu, cov, penalty: maximise_sharpe(
            mu - risk_free_rate, build_risk_matrix(cov), penalty
        ),
        when(col("status") == "ok", col("mu")),
        "cov",
        (lit(strategy.gamma) if gamma is None else gamma).cast("double"),
    )
    return risk_models.withColumn("raw_weights", raw_weights).withColumns(
        {
            "weights": transform("raw_weights", lambda weight: clean_weight(weight)),
            "status": when(col("raw_weights").isNull(), "failed").otherwise("ok"),
        }
    )


def sweep_gamma(
    risk_models: DataFrame,
    gammas: Sequence[float],
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Optimise `weights` for each valid risk model and `gamma`, adding `sharpe` and `effective_n`."""
    trials = risk_models.filter(col("status") == "ok").withColumn(
        "gamma", explode(lit([*gammas]))
    )
    excess_return = dot("weights", "mu") - strategy.risk_free_rate
    return optimise_weights(trials, strategy, col("gamma")).withColumns(
        {
            "sharpe": excess_return / _volatility(),
            "effective_n": 1 / dot("weights", "weights"),
        }
    )


def compute_efficient_frontier(risk_models: DataFrame, n_points: int = 5) -> DataFrame:
    """Compute minimum-volatility `weights` at evenly spaced target returns per valid risk model.

    `weights` and `volatility` are null where the solver did not converge.
    """
    target_fraction = col("point") / (n_points - 1)
    min_return = array_min("mu")
    max_return = array_max("mu")
    weights = map_portfolios(
        lambda mu, cov, fraction: minimise_volatility(
            mu, build_risk_matrix(cov), fraction
        ),
        "mu",
        "cov",
        target_fraction,
    )
    return (
        risk_models.filter(col("status") == "ok")
        .withColumn("point", explode(lit([*range(n_points)])))
        .withColumns(
            {
                "target_return": min_return
                + target_fraction * (max_return - min_return),
                "weights": weights,
            }
        )
        .withColumn("volatility", _volatility())
    )


def assign_equal_weights(portfolios: DataFrame, prices: DataFrame) -> DataFrame:
    """Filter each portfolio to tickers that have a price, adding `prices` and equal `weights`."""
    portfolio_tickers = portfolios.select(
        *PORTFOLIO, "as_of", explode("tickers").alias("ticker")
    )
    ticker_prices = sort_array(collect_list(struct("ticker", "price")))
    return (
        skew_safe_join(portfolio_tickers, prices, ["ticker"])
        .groupBy(*PORTFOLIO, "as_of")
        .agg(
            lit("ok").alias("status"),
            ticker_prices["ticker"].alias("tickers"),
            ticker_prices["price"].alias("prices"),
            array_repeat(1 / count("*"), count("*").cast("int")).alias("weights"),
        )
    )


def join_accounts(portfolios: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each account to its weighted portfolio for each date, dropping unmatched accounts."""
    columns = ("as_of", "status", "tickers", "weights", "prices")
    return skew_safe_join(accounts, portfolios.select(*PORTFOLIO, *columns), PORTFOLIO)


def allocate_optimal_shares(
    portfolios: DataFrame, partition_by: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Add the whole `shares` that best approximate `weights` without exceeding `budget`.

    Rows are repartitioned on `partition_by`, which should identify them uniquely so that a popular
    portfolio does not cause skew. Pass an empty sequence to keep the current partitioning.
    """
    shares = map_portfolios(whole_shares, "weights", "prices", "budget")
    return _counted(
        (
            repartition_by_keys(portfolios, *partition_by)
            if partition_by
            else portfolios
        ).withColumn("shares", shares)
    )


def allocate_floored_shares(portfolios: DataFrame) -> DataFrame:
    """Add `shares` by splitting `budget` equally across tickers and dropping fractional shares."""
    budget_per_ticker = col("budget") / size("tickers")
    return _counted(
        portfolios.withColumn(
            "shares", transform("prices", lambda price: budget_per_ticker / price)
        )
    )


def fail_oversized_allocations(
    allocations: DataFrame, is_oversized: Column
) -> DataFrame:
    """Set `status` to `TOO_MANY_SHARES` and `shares` to null for oversized 'ok' allocations."""
    should_fail = (col("status") == "ok") & is_oversized
    return allocations.withColumns(
        {
            "status": when(should_fail, TOO_MANY_SHARES).otherwise(col("status")),
            "shares": when(~should_fail, col("shares").try_cast("array<bigint>")),
        }
    )


def explode_portfolios(portfolios: DataFrame) -> DataFrame:
    """Explode to one row per portfolio and `ticker`, with the matching element of each array column.

    Portfolios with any status other than 'ok' are reported as 'failed', with null weights.
    """
    if {"status", "weights"} <= set(portfolios.columns):
        is_ok = col("status") == "ok"
        status = when(is_ok, "ok").otherwise("failed")
        weights = when(is_ok, col("weights"))
        portfolios = portfolios.withColumns({"status": status, "weights": weights})
    element_names = {
        "raw_weights": "raw_weight",
        "weights": "weight",
        "prices": "price",
        "shares": "allocation",
    }
    array_columns = [name for name in element_names if name in portfolios.columns]
    return (
        portfolios.select("*", posexplode("tickers").alias("_place", "ticker"))
        .withColumns(
            {element_names[name]: col(name)[col("_place")] for name in array_columns}
        )
        .drop("_place", "tickers", *array_columns)
    )


def _counted(allocations: DataFrame) -> DataFrame:
    """Truncate `shares` to integers, failing allocations whose share counts are null or too large."""
    return fail_oversized_allocations(
        allocations, ~(array_max("shares") < UNCOUNTABLE).eqNullSafe(True)
    )


def _volatility() -> Column:
    """Compute portfolio volatility from `weights`, using the same risk matrix as the solvers."""
    return map_portfolios(
        lambda weights, cov: np.sqrt(
            portfolio_variance(weights, build_risk_matrix(cov))
        )[:, None],
        "weights",
        "cov",
    )[0]
