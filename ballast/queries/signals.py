"""Queries for momentum scores, the resulting picks and their forward performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ballast.operators import evaluation, learning, luck, momentum, picks
from ballast.plans.allocation import Allocator
from ballast.plans.history import History
from ballast.session import materialise
from ballast.sources.inputs import InputTables
from ballast.strategy import DEFAULT_STRATEGY


def rolling_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a momentum score for every stored quote from its trailing window of log prices."""
    history = _history(spark, folder)
    return momentum.compute_rolling_scores(
        history.by_ticker(), split=history.has_hot_ticker
    ).drop("close")


def momentum_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's full-history momentum score, regression slope and R-squared."""
    history = _history(spark, folder)
    return momentum.compute_full_history_scores(
        history.quotes, split=history.has_hot_ticker
    )


def top_momentum(
    spark: SparkSession, folder: str, size: int = DEFAULT_STRATEGY.portfolio_size
) -> DataFrame:
    """Return the market's top `size` tickers by momentum on the latest date."""
    scores = Allocator.of(InputTables(spark, folder)).scores(alone=True)
    return picks.select_top_scores(scores, size).select(
        "rank", "ticker", "as_of", "momentum"
    )


def universe_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each universe's top ten members by momentum on the latest date."""
    top_picks = Allocator.of(InputTables(spark, folder)).universe_picks(alone=True)
    return top_picks.select("universe_id", "ticker", "as_of", "rank", "momentum")


def momentum_leaders_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the market's top ten tickers by momentum on each date, with their streak lengths."""
    daily_scores = _history(spark, folder).daily_scores()
    return picks.compute_leader_streaks(daily_scores, DEFAULT_STRATEGY.portfolio_size)


def momentum_decile_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean next-month return for each momentum decile of the market."""
    history = _history(spark, folder)
    return evaluation.compute_decile_returns(
        _compute_month_end_scores(history), split=history.has_hot_date
    )


def momentum_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each date's rank correlation of momentum with next-day, -week and -month returns."""
    history = _history(spark, folder)
    return evaluation.compute_rank_correlations(
        history.daily_scores(), split=history.has_hot_date
    )


def momentum_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly equal-weight return and turnover of each universe's top ten."""
    return _run_walk_forward(spark, folder, [DEFAULT_STRATEGY.window]).drop(
        "window_rows"
    )


def momentum_luck_test(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that random picks do at least as well as each universe's top ten."""
    inputs = InputTables(spark, folder)
    size = DEFAULT_STRATEGY.portfolio_size
    scores = materialise(_compute_month_end_scores(History.of(inputs)))
    members = inputs["universe_members"]
    walk_forward_results = evaluation.walk_forward(scores, members, size)
    return luck.run_monte_carlo_test(walk_forward_results, scores, members, size)


def momentum_window_sweep(
    spark: SparkSession,
    folder: str,
    window_lengths: Sequence[int] = (40, 60, 90, 125, 200),
) -> DataFrame:
    """Compare walk-forward results across window lengths, to tune the window for each universe."""
    return evaluation.summarise_walk_forward(
        _run_walk_forward(spark, folder, window_lengths)
    )


def next_month_return_model(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each ticker's next-month return at every month end, training on earlier months."""
    return learning.forecast_returns(_compute_month_end_scores(_history(spark, folder)))


def _history(spark: SparkSession, folder: str) -> History:
    return History.of(InputTables(spark, folder))


def _compute_month_end_scores(
    history: History, lengths: Sequence[int] = (DEFAULT_STRATEGY.window,)
) -> DataFrame:
    windows = {f"momentum_{length}": length for length in lengths}
    scores = history.daily_scores(windows=windows, dates=history.month_ends)
    returns = evaluation.compute_monthly_returns(history.prices(), history.month_ends)
    return evaluation.unpivot_window_scores(scores, windows).join(
        returns, ["ticker", "as_of"]
    )


def _run_walk_forward(
    spark: SparkSession, folder: str, lengths: Sequence[int]
) -> DataFrame:
    inputs = InputTables(spark, folder)
    scores = _compute_month_end_scores(History.of(inputs), lengths)
    return evaluation.walk_forward(
        scores, inputs["universe_members"], DEFAULT_STRATEGY.portfolio_size
    )
