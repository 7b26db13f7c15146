"""Streaming queries that process all available input and then stop.

Rerunning a query with the same `output` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from ballast.sources.inputs import InputTables
from ballast.streaming.bars import LiveMomentum, QuoteIngest
from ballast.streaming.orders import LimitTouches, OrderFills
from ballast.streaming.trades import AccountValues, MinuteBars


def stream_quotes_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the broker's bar frames into a quote table, quarantining invalid bars."""
    return QuoteIngest(spark, output).catch_up(
        InputTables(spark, folder).stream("bar_frames")
    )


def stream_momentum(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update each ticker's momentum as daily bars and their corrections arrive."""
    return LiveMomentum(spark, output).catch_up(
        InputTables(spark, folder).stream("bar_frames")
    )


def stream_minute_bars(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate the trade feed into one-minute bars, updating them when late ticks arrive."""
    return MinuteBars(spark, output).catch_up(
        InputTables(spark, folder).stream("ticks")
    )


def stream_account_value(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Mark each account's holdings to market using the latest trade prices."""
    inputs = InputTables(spark, folder)
    return AccountValues(spark, inputs["positions"], output).catch_up(
        inputs.stream("ticks")
    )


def stream_order_fills(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate filled and open quantities per account and ticker from the order log."""
    return OrderFills(spark, output).catch_up(
        InputTables(spark, folder).stream("order_log")
    )


def stream_limit_touches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find the first trade to reach each new order's limit price within 30 minutes of submission."""
    inputs = InputTables(spark, folder)
    events = LimitTouches.merge(inputs.stream("order_log"), inputs.stream("ticks"))
    return LimitTouches(spark, output).catch_up(events)
