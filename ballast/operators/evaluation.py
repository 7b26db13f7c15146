"""Evaluate the momentum signal against forward returns."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    floor,
    inline,
    lag,
    lead,
    lit,
    max_by,
    product,
    sequence,
    size,
    sqrt,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    var_pop,
    when,
)

from ballast.operators.calendar import create_dates_df, build_date_sequence
from ballast.operators.picks import select_top_members
from ballast.operators.ranking import compute_mean_ranks, with_running_sums
from ballast.operators.skew import skew_safe_join


def compute_monthly_returns(
    prices: DataFrame, month_ends: Sequence[dt.date]
) -> DataFrame:
    """Compute each ticker's past and forward returns at every month end (`as_of`) from its first price.

    `forward_return` runs from the latest price on or before `as_of` to the latest price on or
    before the next of `month_ends`, and is null in the last month. `past_return` requires a price
    dated exactly on the previous month end, and is null otherwise. `month_no` is the index of the
    month end.
    """
    # Safe to broadcast: one row per month, regardless of the number of tickers.
    months = build_date_sequence(create_dates_df(prices.sparkSession, month_ends))
    months = broadcast(
        months.withColumnsRenamed({"date": "as_of", "number": "month_no"})
    )
    by_month = Window.partitionBy("ticker").orderBy("month_no")
    fill_until = lead("month_no", 1, len(month_ends)).over(by_month) - 1
    month_end_prices = (
        prices.join(months, trunc("date", "month") == trunc("as_of", "month"))
        .groupBy("ticker", "month_no")
        .agg(F.max("date").alias("priced_on"), max_by("price", "date").alias("price"))
        .withColumn("until", fill_until)
        .withColumn("month_no", explode(sequence("month_no", "until")))
        .join(months, "month_no")
    )
    past_return = col("price") / lag("price").over(by_month) - 1
    has_prev_month_end_price = lag("priced_on").over(by_month) == col("previous")
    return month_end_prices.select(
        "ticker",
        "as_of",
        "month_no",
        when(has_prev_month_end_price, past_return).alias("past_return"),
        (lead("price").over(by_month) / col("price") - 1).alias("forward_return"),
    )


def unpivot_window_scores(
    daily_scores: DataFrame, windows: Mapping[str, int]
) -> DataFrame:
    """Unpivot to one row per `ticker`, date (`as_of`) and `window_rows`, dropping null `momentum`.

    `windows` maps each score column of `daily_scores` to its window length.
    """
    score_structs = (
        struct(lit(length).alias("window_rows"), col(name).alias("momentum"))
        for name, length in windows.items()
    )
    unpivoted = daily_scores.select(
        "ticker", col("date").alias("as_of"), inline(array(*score_structs))
    )
    return unpivoted.filter(col("momentum").isNotNull())


def compute_decile_returns(scores: DataFrame, *, split: bool) -> DataFrame:
    """Aggregate forward returns by date and momentum decile, from 1 (weakest) to 10 (strongest)."""
    ranked = with_running_sums(
        scores.filter(col("forward_return").isNotNull()),
        ["as_of"],
        ["momentum", "ticker"],
        running={"place": lit(1)},
        totals={"n": lit(1)},
        split=split,
    )
    decile = (floor(10 * (col("place") - 1) / col("n")) + 1).cast("int")
    return ranked.groupBy("as_of", decile.alias("decile")).agg(
        count("*").alias("n_tickers"),
        avg("forward_return").alias("mean_return"),
        avg((col("forward_return") > 0).cast("int")).alias("share_up"),
    )


def compute_rank_correlations(
    daily_scores: DataFrame, horizons: Sequence[int] = (1, 5, 21), *, split: bool
) -> DataFrame:
    """Compute the Spearman correlation of momentum and forward return per date and `horizon` (days)."""
    by_date = Window.partitionBy("ticker").orderBy("date")
    forward_returns = (
        struct(
            lit(horizon).alias("horizon"),
            (lead("price", horizon).over(by_date) / col("price") - 1).alias("outcome"),
        )
        for horizon in horizons
    )
    pairs = (
        daily_scores.filter(col("price").isNotNull())
        .withColumn("outcomes", array(*forward_returns))
        .select("date", "momentum", inline("outcomes"))
        .filter(col("momentum").isNotNull() & col("outcome").isNotNull())
    )
    ranks = compute_mean_ranks(
        pairs, ["date", "horizon"], "momentum", "outcome", split=split
    )
    correlation = try_divide(
        covar_pop("momentum", "outcome"), sqrt(var_pop("momentum") * var_pop("outcome"))
    )
    return ranks.groupBy("date", "horizon").agg(
        count("*").alias("n_tickers"),
        when(count("*") >= 3, correlation).alias("correlation"),
    )


def walk_forward(
    scores: DataFrame, members: DataFrame, portfolio_size: int
) -> DataFrame:
    """Backtest each universe's month-end picks with equal weights, per `window_rows`."""
    valid_scores = scores.filter(col("forward_return").isNotNull())
    monthly_portfolios = (
        select_top_members(
            valid_scores, members, portfolio_size, ["window_rows", "as_of"]
        )
        .groupBy("universe_id", "window_rows", "as_of", "month_no")
        .agg(
            collect_list("ticker").alias("picks"),
            avg("forward_return").alias("period_return"),
        )
    )
    by_month = Window.partitionBy("universe_id", "window_rows").orderBy("month_no")
    is_consecutive = lag("month_no").over(by_month) == col("month_no") - 1
    new_picks = when(is_consecutive, array_except("picks", lag("picks").over(by_month)))
    return monthly_portfolios.select(
        "universe_id",
        "window_rows",
        "as_of",
        size("picks").alias("n_picks"),
        size(new_picks.otherwise(col("picks"))).alias("n_new"),
        "period_return",
        product(1 + col("period_return")).over(by_month).alias("growth"),
    )


def summarise_walk_forward(results: DataFrame) -> DataFrame:
    """Summarise return, volatility and turnover per universe and window length."""
    return results.groupBy("universe_id", "window_rows").agg(
        count("*").cast("int").alias("n_months"),
        avg("period_return").alias("mean_return"),
        stddev_samp("period_return").alias("sd_return"),
        max_by("growth", "as_of").alias("growth"),
        (F.sum("n_new") / F.sum("n_picks")).alias("turnover"),
    )


def compare_with_equal_weights(weights: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each month-end portfolio's next-month return under optimised and equal weights."""
    valid_returns = returns.filter(col("forward_return").isNotNull())
    return (
        skew_safe_join(
            weights.filter(col("status") == "ok"), valid_returns, ["ticker", "as_of"]
        )
        .groupBy("universe_id", "as_of")
        .agg(
            count("*").cast("int").alias("n_picks"),
            avg("forward_return").alias("equal_return"),
            F.sum(col("weight") * col("forward_return")).alias("optimised_return"),
        )
    )
