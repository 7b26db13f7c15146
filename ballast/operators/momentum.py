"""Momentum scores per ticker: rolling, on the latest date, and over the full history.

A ticker's rows are ordered by date and then by close. Duplicate rows count as separate
observations, and window lengths are in rows, not days. With `split`, a ticker's rows are spread
across tasks to handle skew.
"""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    greatest,
    lag,
    last,
    max_by,
    sequence,
    unix_date,
    when,
)

from ballast.functions.cleaning import is_finite, price_or_null
from ballast.functions.clock import date_literal
from ballast.functions.trend import (
    trend_aggregates,
    momentum,
    momentum_between,
    running_trend_sums,
    fixed_point_log,
)
from ballast.operators.ranking import with_row_number, top_n
from ballast.operators.skew import get_max_group_rows
from ballast.strategy import DEFAULT_STRATEGY, Strategy

ROW_ORDER = ("date", "close")


def compute_rolling_scores(
    quotes: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
    windows: Mapping[str, int] | None = None,
    max_age_days: int | None = None,
    *,
    split: bool,
) -> DataFrame:
    """Score every quote over its trailing window.

    Returns the columns `ticker`, `row_no`, `date`, `close` and `momentum`.

    Args:
        windows: Window length by score column name. These scores are computed in one pass and
            replace the default `momentum` column.
        max_age_days: Also exclude rows more than this many days old from each window, to match a
            daily run that retains only a limited history.
    """
    windows = windows or {"momentum": strategy.window}
    closes = quotes.select("ticker", *ROW_ORDER, unix_date("date").alias("day"))
    partition_by = ["ticker"]
    order_by = ["day", "close"]
    numbered = with_row_number(closes, partition_by, order_by, "row_no", split=split)
    if split:
        numbered = _split_into_overlapping_blocks(numbered, max(windows.values()) - 1)
        partition_by = ["ticker", "block"]
        order_by = ["day", "row_no"]
    cumulative = _with_running_sums(
        numbered, partition_by, order_by, windows, max_age_days
    )
    if split:
        cumulative = cumulative.filter("is_own")
    score_columns = (_momentum_score(name, strategy) for name in windows)
    return cumulative.select(
        "ticker", col("row_no").cast("bigint"), *ROW_ORDER, *score_columns
    )


def daily_scores(
    rolling_scores: DataFrame, score_columns: Iterable[str] = ("momentum",)
) -> DataFrame:
    """Return the last row's scores and the highest valid close (`price`) per ticker and date."""
    return rolling_scores.groupBy("ticker", "date").agg(
        *(max_by(name, "row_no").alias(name) for name in score_columns),
        F.max(price_or_null("close")).alias("price"),
    )


def compute_bar_scores(
    bars: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compute rolling momentum over intraday bars.

    The number of bars per ticker is bounded by the time range, so no skew handling is needed.
    """
    numbered = with_row_number(bars, ["ticker"], ["bar_start"], "row_no", split=False)
    cumulative = _with_running_sums(
        numbered, ["ticker"], ["bar_start"], {"momentum": strategy.window}
    )
    return cumulative.select(
        "ticker", "bar_start", "close", _momentum_score("momentum", strategy)
    )


def compute_trailing_scores(
    quotes: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compute each ticker's `momentum`, `last_date` and `n_rows` over its latest window.

    Only the latest window is scored. Unless `quotes` is already partitioned by ticker, each task
    limits its rows to one window per ticker before the shuffle.
    """
    newest_first = [desc(name) for name in ROW_ORDER]
    return (
        top_n(
            quotes.select("ticker", *ROW_ORDER),
            ["ticker"],
            newest_first,
            strategy.window,
            "age",
        )
        .groupBy("ticker")
        .agg(
            F.max("date").alias("last_date"),
            *trend_aggregates(-col("age"), strategy.min_rows),
        )
        .select(
            "ticker",
            "last_date",
            col("n_rows").cast("int"),
            momentum(col("slope"), col("r2")).alias("momentum"),
        )
    )


def latest_scores(
    quotes: DataFrame, as_of: dt.date | None, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return `ticker`, `as_of` and `momentum` for tickers whose latest quote is on `as_of`."""
    current_scores = compute_trailing_scores(quotes, strategy).filter(
        col("last_date") == date_literal(as_of)
    )
    return current_scores.select("ticker", col("last_date").alias("as_of"), "momentum")


def compute_full_history_scores(quotes: DataFrame, *, split: bool) -> DataFrame:
    """Fit one trend per ticker over its full history. Scores that overflow a double become null."""
    closes = quotes.select("ticker", *ROW_ORDER)
    return (
        with_row_number(closes, ["ticker"], ROW_ORDER, "row_no", split=split)
        .groupBy("ticker")
        .agg(*trend_aggregates(col("row_no"), min_rows=2))
        .withColumn("momentum", momentum(col("slope"), col("r2")))
        .withColumn("momentum", when(is_finite("momentum"), col("momentum")))
    )


def _split_into_overlapping_blocks(df: DataFrame, overlap: int) -> DataFrame:
    """Split each ticker into blocks, copying each block's last `overlap` rows into the next."""
    block_size = max(get_max_group_rows(df) // 16, 2 * overlap)
    primary_block, last_block = (
        floor((col("row_no") + offset) / block_size) for offset in (0, overlap)
    )
    blocks = df.withColumn("block", explode(sequence(primary_block, last_block)))
    return blocks.withColumn("is_own", col("block") == primary_block)


def _with_running_sums(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    windows: Mapping[str, int],
    max_age_days: int | None = None,
) -> DataFrame:
    """Add each row's running `sums`, plus a column per window with the sums before its start."""
    window_spec = Window.partitionBy(*partition_by).orderBy(*order_by)
    start = Window.unboundedPreceding
    prior_sums = {
        name: lag("sums", length).over(window_spec) for name, length in windows.items()
    }
    if max_age_days is not None:
        expired_window = (
            Window.partitionBy(*partition_by)
            .orderBy("day")
            .rangeBetween(start, -max_age_days - 1)
        )
        expired_sums = last("sums").over(expired_window)
        # Structs compare by their first field, so this selects the sums that cover more rows.
        prior_sums = {
            name: greatest(lagged, expired_sums) for name, lagged in prior_sums.items()
        }
    sums = running_trend_sums(
        window_spec.rowsBetween(start, 0), col("row_no"), col("log")
    )
    return (
        df.withColumn("log", fixed_point_log("close"))
        .withColumn("sums", sums)
        .withColumns(prior_sums)
    )


def _momentum_score(window_name: str, strategy: Strategy) -> Column:
    score = momentum_between(
        col(window_name), col("sums"), col("row_no"), strategy.min_rows
    )
    return score.alias(window_name)
