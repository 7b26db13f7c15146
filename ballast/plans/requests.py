"""Serve broker-style market data requests from the input tables."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ballast.functions.clock import start_of_day
from ballast.operators import frames, ticks
from ballast.operators.quotes import filter_by_tickers
from ballast.operators.ranking import top_n
from ballast.sources.inputs import InputTables


def request_bars(
    inputs: InputTables,
    tickers: Sequence[str] | None,
    start: dt.date | None,
    end: dt.date | None,
    num_bars: int,
    timeframe: str = "day",
) -> DataFrame:
    """Return the latest `num_bars` bars per ticker between the dates `start` and `end`, inclusive.

    Daily bars are the latest version of the broker's bars; intraday bars are aggregated from
    in-session ticks. If `tickers` is None, the tickers of all universes are used. The date filter
    is pushed down to the scan.
    """
    timeframe = "minute" if timeframe == "1min" else timeframe
    if timeframe not in ticks.TIMEFRAMES or num_bars < 1:
        raise ValueError(f"ask for at least one bar of {', '.join(ticks.TIMEFRAMES)}")

    def filter_date_range(df: DataFrame, time_col: str) -> DataFrame:
        end_exclusive = start_of_day(end) + dt.timedelta(days=1)
        return df.filter(
            (col(time_col) >= start_of_day(start)) & (col(time_col) < end_exclusive)
        )

    def filter_requested_tickers(df: DataFrame) -> DataFrame:
        if tickers is None:
            return filter_by_tickers(df, inputs["universe_members"])
        return df.filter(col("ticker").isin([*tickers]))

    if timeframe == "day":
        exploded_bars = frames.explode_frames(
            filter_date_range(inputs["bar_frames"], "bar_time")
        )
        bars = frames.newest_bars(exploded_bars).withColumn(
            "bar_start", col("date").cast("timestamp_ntz")
        )
    else:
        session_ticks = ticks.filter_session_ticks(
            filter_date_range(inputs["ticks"], "ts"), inputs["market_calendar"]
        )
        bars = ticks.build_bars(session_ticks, timeframe)
    latest_bars = top_n(
        filter_requested_tickers(bars), ["ticker"], [desc("bar_start")], num_bars
    )
    return latest_bars.select(
        "ticker", "bar_start", "open", "high", "low", "close", "volume"
    )
