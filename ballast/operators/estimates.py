"""Return and risk estimates for a portfolio's tickers.

A portfolio's dates are the union of its tickers' price dates. Missing prices are forward-filled,
so a gap gives a return of 0, and returns are undefined up to and including a ticker's first price.
A ticker's returns therefore depend on the portfolio it is in.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    expm1,
    flatten,
    get,
    lag,
    last,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    posexplode,
    size,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from ballast.functions.arrays import (
    Panel,
    to_list_array,
    forward_fill,
    batch_rows_by_length,
)
from ballast.operators.series import apply_with_series, pack_series, unpack_series
from ballast.operators.skew import skew_safe_join, repartition_by_keys
from ballast.strategy import DEFAULT_STRATEGY, TRADING_DAYS, Strategy

MODEL_SCHEMA = """
    status string, prices array<double>, mu array<double>, cov array<double>, n_dates array<int>"""

# Limits for a portfolio to share its universe's batch: tickers, and covariance cells over all dates.
SHARING_TICKERS, SHARING_CELLS = 32, 100_000


def build_price_matrix(
    picks: DataFrame, prices: DataFrame, portfolio_size: int
) -> DataFrame:
    """Pivot prices to one row per universe and date, with each pick's price in `close_<rank>`.

    Series are repartitioned by universe while packed, so the pivot and any window over it need
    no further shuffle.
    """
    series = skew_safe_join(picks, pack_series(prices, "price"), ["ticker"])
    daily_prices = unpack_series(repartition_by_keys(series, "universe_id"), "price")
    return daily_prices.groupBy("universe_id", "date").agg(
        *(
            F.max(when(col("rank") == rank, col("price"))).alias(f"close_{rank}")
            for rank in range(1, portfolio_size + 1)
        )
    )


def compute_aligned_returns(picks: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each pick's forward-filled `price` and its `ret` on every date of its universe."""
    ticker_days = coalesce("days", array())
    all_days = concat(ticker_days, array_except("shared_days", ticker_days))
    by_date = Window.partitionBy("universe_id", "ticker").orderBy("day")
    fill_window = by_date.rowsBetween(Window.unboundedPreceding, 0)
    return (
        _with_shared_days(picks, pack_series(prices, "price"))
        .select(
            "universe_id",
            "ticker",
            "values",
            posexplode(all_days).alias("place", "day"),
        )
        .withColumn("price", get("values", "place"))
        .withColumn("price", last("price", ignorenulls=True).over(fill_window))
        .select(
            "universe_id",
            "ticker",
            date_from_unix_date("day").alias("date"),
            "price",
            (col("price") / lag("price").over(by_date) - 1).alias("ret"),
        )
    )


def compute_mean_returns(picks: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each pick's annualised return, arithmetic (`mu`) and compounded (`mu_compounded`).

    A forward-filled date adds a return of 0, so a ticker's summed and compounded returns are the
    same in every universe. Only the number of returns has to be computed per universe.
    """
    prev_price = lag("price").over(Window.partitionBy("ticker").orderBy("date"))
    series = pack_series(
        prices.withColumn("ret", col("price") / prev_price - 1),
        "price",
        zeroifnull(F.sum("ret")).alias("total"),
        (log(max_by("price", "date")) - log(min_by("price", "date"))).alias(
            "log_growth"
        ),
        unix_date(F.min("date")).alias("first_day"),
    )
    n_returns = size(F.filter("shared_days", lambda day: day > col("first_day")))
    return_stats = _with_shared_days(picks, series).withColumn(
        "n_returns", n_returns.cast("bigint")
    )
    return return_stats.select(
        "universe_id",
        "ticker",
        "n_returns",
        (TRADING_DAYS * try_divide("total", "n_returns")).alias("mu"),
        expm1(TRADING_DAYS * try_divide("log_growth", "n_returns")).alias(
            "mu_compounded"
        ),
    )


def build_risk_models(
    portfolios: DataFrame,
    prices: DataFrame,
    n_batches: int,
    strategy: Strategy = DEFAULT_STRATEGY,
    max_age_days: int | None = None,
    n_as_of_dates: int = 1,
) -> DataFrame:
    """Add the optimiser's inputs to each portfolio, as arrays aligned with its `tickers`.

    The inputs are the latest `prices`, the annualised returns `mu`, and the annualised covariances
    `cov` with their observation counts `n_dates`, both flattened in row-major order. `status` is
    'failed' if an estimate is missing and 'ok' otherwise. Prices after a portfolio's `as_of`, or
    more than `max_age_days` before it, are excluded.

    Portfolios are hash-partitioned into `n_batches` batches, where the tickers^2 * dates products
    are computed by matrix multiplication instead of a self-join. A batch holds only the series of
    picked tickers. A universe's picks largely overlap across portfolio sizes and across its
    `n_as_of_dates` dates, so its portfolios share a batch and one copy of each series. Only large
    portfolios are distributed over several batches.
    """
    n_tickers = size("tickers").cast("long")
    n_splits = ceil(n_tickers * n_tickers * max(n_as_of_dates, 1) / SHARING_CELLS)
    split_key = struct(n_tickers, pmod(xxhash64("as_of"), n_splits))
    salt = when((n_tickers > SHARING_TICKERS) | (n_splits > 1), split_key)
    batch_id = pmod(xxhash64("universe_id", salt), lit(n_batches))
    estimate_models = partial(
        _models, compounding=strategy.compounding, max_age_days=max_age_days
    )
    return apply_with_series(
        portfolios, batch_id, prices, estimate_models, MODEL_SCHEMA
    )


def explode_covariance(models: DataFrame) -> DataFrame:
    """Explode covariance matrices to long format: one row per universe and ordered pair of picks."""
    n_tickers = size("tickers")
    flat_index = col("cell")
    return models.select("*", posexplode("cov").alias("cell", "value")).select(
        "universe_id",
        col("tickers")[(flat_index / n_tickers).cast("int")].alias("ticker_a"),
        col("tickers")[flat_index % n_tickers].alias("ticker_b"),
        col("n_dates")[flat_index].cast("bigint").alias("n_dates"),
        col("value").alias("cov"),
    )


def _with_shared_days(picks: DataFrame, series: DataFrame) -> DataFrame:
    """Left-join picks to their packed series and add `shared_days`, their universe's union of days."""
    universe_days = collect_list("days").over(Window.partitionBy("universe_id"))
    joined = repartition_by_keys(
        skew_safe_join(picks, series, ["ticker"], "left"), "universe_id"
    )
    return joined.withColumn("shared_days", array_distinct(flatten(universe_days)))


def _models(
    portfolios: pa.Table, panel: Panel, compounding: bool, max_age_days: int | None
) -> pa.Table:
    as_of = portfolios["as_of"].cast(pa.int32()).to_numpy()
    stop = panel.days.searchsorted(as_of, side="right")
    start = (
        0 * stop
        if max_age_days is None
        else panel.days.searchsorted(as_of - max_age_days)
    )
    tickers = portfolios["tickers"].combine_chunks()
    models = []
    for rows in batch_rows_by_length(tickers, int((stop - start).max(initial=0))):
        ticker_indices = panel.rows_of(tickers.take(rows).flatten()).reshape(
            len(rows), -1, 1
        )
        day_indices = stop[rows, None] + np.arange(
            -(stop - start)[rows].max(initial=1), 0
        )
        day_indices[day_indices < start[rows, None]] = -1
        last_prices, mu, cov, n_dates = _compute_moments(
            panel.values[ticker_indices, day_indices[:, None, :]], compounding
        )
        status = np.where(
            np.isfinite(cov + mu[:, None]).all(axis=(1, 2)), "ok", "failed"
        )
        model = portfolios.take(rows).append_column("status", pa.array(status))
        for name, values in {
            "prices": last_prices,
            "mu": mu,
            "cov": cov,
            "n_dates": n_dates,
        }.items():
            model = model.append_column(name, to_list_array(values))
        models.append(model)
    return pa.concat_tables(models)


def _compute_moments(prices: np.ndarray, compounding: bool) -> tuple[np.ndarray, ...]:
    """Compute the last prices, annualised returns and covariances, and observation counts.

    `prices` has shape (portfolios, tickers, days).
    """
    has_price = ~np.isnan(prices)
    filled = forward_fill(prices)
    with np.errstate(all="ignore"):
        returns = filled[:, :, 1:] / filled[:, :, :-1] - 1
        valid_mask = ~np.isnan(returns) & has_price.any(axis=1, keepdims=True)[:, :, 1:]
        returns, valid_mask = np.where(valid_mask, returns, 0), valid_mask.astype(float)
        n_returns = valid_mask.sum(axis=2)
        n_dates = valid_mask @ valid_mask.mT
        mean = returns.sum(axis=2) / n_returns
        centred = (returns - np.nan_to_num(mean)[:, :, None]) * valid_mask
        pairwise_sums = centred @ valid_mask.mT
        cov = (centred @ centred.mT - pairwise_sums * pairwise_sums.mT / n_dates) / (
            n_dates - 1
        )
        mu = TRADING_DAYS * mean
        if compounding:
            mu = np.expm1(TRADING_DAYS * np.log1p(returns).sum(axis=2) / n_returns)
        cov = np.where(n_dates > 1, TRADING_DAYS * (cov + cov.mT) / 2, np.nan)
    return filled[:, :, -1], mu, cov, n_dates.astype(np.int32)
