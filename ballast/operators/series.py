"""Time series packed into one row per ticker, which is far cheaper to join than a row per date.

A series has at most one value per date, so the number of dates bounds the size of a packed row.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    explode,
    posexplode,
    struct,
    unix_date,
)
from pyspark.sql.types import StructType

from ballast.functions.arrays import Panel
from ballast.operators.skew import skew_safe_join, get_task_count


def pack_series(series: DataFrame, value_col: str, *aggregates: Column) -> DataFrame:
    """Collect one row per ticker, with unsorted parallel arrays of epoch `days` and `values`."""
    point = struct(unix_date("date").alias("days"), col(value_col).alias("values"))
    points = series.groupBy("ticker").agg(
        collect_list(point).alias("points"), *aggregates
    )
    return points.select("*", "points.days", "points.values").drop("points")


def unpack_series(series: DataFrame, value_col: str) -> DataFrame:
    """Explode the output of `pack_series` into one row per element, with its `date` and value."""
    points = series.select("*", posexplode("days").alias("_place", "_day"))
    point_cols = {
        "date": date_from_unix_date("_day"),
        value_col: col("values")[col("_place")],
    }
    return points.withColumns(point_cols).drop("days", "values", "_place", "_day")


def apply_with_series(
    portfolios: DataFrame,
    batch_id: Column,
    prices: DataFrame,
    func: Callable[[pa.Table, Panel], pa.Table],
    added_columns_ddl: str,
    passthrough_cols: Sequence[str] = ("*",),
) -> DataFrame:
    """Apply `func` to each batch of portfolios and the prices of their `tickers` to add columns.

    `batch_id` numbers the batches from 0, and they are assigned to tasks round-robin. A ticker's
    series is sent once to each batch that needs it, however many of its portfolios hold the
    ticker. `func` must return `passthrough_cols` followed by the added columns.
    """
    batched = portfolios.withColumn("_batch", batch_id.cast("int"))
    batch_tickers = batched.select(
        col("_batch").alias("_for"), explode("tickers").alias("ticker")
    )
    series = skew_safe_join(
        batch_tickers.distinct(), pack_series(prices, "price"), ["ticker"]
    )

    def process_batch(batch_portfolios: pa.Table, batch_series: pa.Table) -> pa.Table:
        return func(batch_portfolios.drop("_batch"), Panel.of(batch_series))

    left, right = (
        df.repartitionById(get_task_count(df), key).groupBy(key)
        for df, key in ((batched, "_batch"), (series, "_for"))
    )
    schema = StructType(
        [
            *portfolios.select(*passthrough_cols).schema,
            *StructType.fromDDL(added_columns_ddl),
        ]
    )
    return left.cogroup(right).applyInArrow(process_batch, schema)
