"""Queries that validate and store quotes."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit

from ballast.operators import loads
from ballast.operators.frames import get_latest_bar_date
from ballast.plans import refresh
from ballast.plans.daily import refresh_snapshot_and_history
from ballast.plans.warehouse import Warehouse
from ballast.sources.inputs import InputTables
from ballast.strategy import DEFAULT_STRATEGY


def refresh_daily_quotes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    day: dt.date | None = None,
) -> DataFrame:
    """Overwrite `daily_quotes` with the universe tickers' bars for `day` (default: the latest)."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse(spark, output)
    return _refresh_and_read(
        inputs, warehouse, "daily_quotes", day, 0, DEFAULT_STRATEGY.bar_limit
    )


def refresh_quotes_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    day: dt.date | None = None,
    lookback_days: int = DEFAULT_STRATEGY.lookback_days,
    bar_limit: int = DEFAULT_STRATEGY.bar_limit,
) -> DataFrame:
    """Overwrite `quotes_history` with the universe tickers' bars in the lookback up to `day`."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse(spark, output)
    return _refresh_and_read(
        inputs, warehouse, "quotes_history", day, lookback_days, bar_limit
    )


def refresh_quotes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh both quote tables and return a summary row for each."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse(spark, output)
    replaced_tables = refresh_snapshot_and_history(
        inputs, warehouse, get_latest_bar_date(inputs["bar_frames"])
    )
    summaries = (
        warehouse[name]
        .read()
        .agg(
            lit(name).alias("table_name"),
            lit(name in replaced_tables).alias("replaced"),
            count("*").alias("n_rows"),
            lit(len(warehouse[name].schema)).alias("n_columns"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        for name in ("daily_quotes", "quotes_history")
    )
    return reduce(DataFrame.unionByName, summaries)


def quotes_history_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected bars into a stored copy of the history, retaining older rows."""
    return refresh.merge_bars(InputTables(spark, folder), Warehouse(spark, output))


def quotes_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each validation error that rejects a load, with its line, column and raw value."""
    invalid_lines = loads.find_invalid_lines(InputTables(spark, folder)["quote_loads"])
    raw_values = create_map(
        *(expr for name in loads.REQUIRED_COLUMNS for expr in (lit(name), col(name)))
    )
    errors = invalid_lines.withColumn("column_name", explode("faults"))
    return errors.select(
        "line_id",
        *loads.LOAD_KEYS,
        "column_name",
        raw_values[col("column_name")].alias("text")
    )


def quote_load_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report each load's status, size and error counts by column, and quarantine invalid lines."""
    return refresh.report_loads(
        InputTables(spark, folder)["quote_loads"], Warehouse(spark, output)
    )


def store_quote_loads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite each destination with its latest valid load and return the stored rows."""
    return refresh.store_loads(
        InputTables(spark, folder)["quote_loads"], Warehouse(spark, output)
    )


def _refresh_and_read(
    inputs: InputTables,
    warehouse: Warehouse,
    table: str,
    day: dt.date | None,
    days: int,
    limit: int,
) -> DataFrame:
    """Refresh and read `table`. Return no rows if a closed market caused a skipped refresh."""
    day = day or get_latest_bar_date(inputs["bar_frames"])
    report = refresh.refresh_quotes(inputs, warehouse, table, day, days, limit)
    return warehouse[table].read(partitions=None if report else [])
