"""Momentum score: the annualised slope of log prices, in percent, times the fit's R-squared."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    count,
    expm1,
    lit,
    log,
    regr_r2,
    regr_slope,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ballast.functions.cleaning import is_price, price_or_null, has_multiple_values
from ballast.strategy import TRADING_DAYS

# Fixed-point scale for log prices, large enough that quantisation changes a score by under 1e-10.
LOG_PRICE_SCALE = 2.0**44


def momentum(slope: Column, r2: Column) -> Column:
    """Return the annualised percentage growth implied by a daily log slope, weighted by `r2`."""
    return 100 * expm1(TRADING_DAYS * slope) * r2


def trend_aggregates(position: Column, min_rows: int) -> list[Column]:
    """Return the `n_rows`, `slope` and `r2` aggregates for regressing log `close` on `position`.

    `slope` and `r2` are null if the group has fewer than `min_rows` rows or an invalid close, and
    0 if its close is constant.
    """
    log_close = log(price_or_null("close"))
    n_rows = count("*")
    is_scorable = (n_rows >= min_rows) & bool_and(is_price("close"))

    def guard_statistic(statistic: Column) -> Column:
        return when(
            is_scorable,
            when(has_multiple_values("close"), zeroifnull(statistic)).otherwise(0.0),
        )

    return [
        n_rows.alias("n_rows"),
        guard_statistic(regr_slope(log_close, position)).alias("slope"),
        guard_statistic(regr_r2(log_close, position)).alias("r2"),
    ]


def fixed_point_log(name: str) -> Column:
    """Return the log price as an integer scaled by `LOG_PRICE_SCALE`, or null if it is invalid."""
    return (
        (log(price_or_null(name)) * LOG_PRICE_SCALE)
        .cast("bigint")
        .cast("decimal(17,0)")
    )


def running_trend_sums(window: WindowSpec, x: Column, y: Column) -> Column:
    """Return a struct of running sums for regressing `fixed_point_log` prices y on row numbers x.

    A trailing window is the difference of two running sums, so its cost is independent of length.
    The sums are integers, so the difference is exact: a low-volatility period after a large move
    loses no precision, and identical windows get identical scores regardless of earlier rows.
    """
    sums = {"rows": count("*"), "priced": count(y), "y": F.sum(y)}
    sums |= {"xy": F.sum(x * y), "yy": F.sum(y * y)}
    return struct(*(total.over(window).alias(name) for name, total in sums.items()))


def momentum_between(
    start_sums: Column, end_sums: Column, last_x: Column, min_rows: int
) -> Column:
    """Return the momentum of the rows between two `running_trend_sums` structs.

    The range excludes the row of `start_sums` and includes that of `end_sums`. A null `start_sums`
    counts as zero. The rows must be numbered consecutively, ending at `last_x`.
    """
    n, n_priced, sum_y, sum_xy, sum_yy = (
        end_sums[name] - coalesce(start_sums[name], lit(0))
        for name in ("rows", "priced", "y", "xy", "yy")
    )
    sxx = n * (n * n - 1) / 12
    sxy = (2 * sum_xy - (2 * last_x - n + 1) * sum_y).cast("double") / 2
    syy = (n * sum_yy - sum_y * sum_y).cast("double") / n
    slope = try_divide(sxy, sxx)
    r2 = coalesce(try_divide(slope * sxy, syy), lit(0.0))
    # Multiply by the guard: branching on it would prevent Spark's subexpression elimination.
    return momentum(slope / LOG_PRICE_SCALE, r2) * when(
        (n >= min_rows) & (n_priced == n), 1.0
    )
