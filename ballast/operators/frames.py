"""Transformations for the broker's daily bars, delivered as frames with an array entry per ticker."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    dense_rank,
    desc,
    lead,
    max_by,
    posexplode,
    struct,
    when,
)

from ballast.functions.cleaning import is_finite
from ballast.functions.clock import start_of_day
from ballast.operators.quotes import (
    PRICE_COLUMNS,
    filter_by_tickers,
    replace_nan_with_null,
)
from ballast.operators.ranking import top_n

# Deduplication order per ticker and date: keep the latest frame, then the last array position.
VERSION_COLUMNS = ("frame_id", "place")


def get_latest_bar_date(frames: DataFrame) -> dt.date | None:
    """Return the date of the latest frame, or None if there are no frames."""
    return frames.agg(F.max("bar_time").cast("date")).first()[0]


def explode_frames(frames: DataFrame) -> DataFrame:
    """Explode frames to one row per array entry, replacing NaN with null.

    Entries with no prices represent missing bars and are dropped.
    """
    bars = frames.select(
        "frame_id",
        col("bar_time").cast("date").alias("date"),
        posexplode("bars").alias("place", "bar"),
    ).select(*VERSION_COLUMNS, "date", "bar.*")
    bars = replace_nan_with_null(bars.withColumnRenamed("tickr", "ticker"))
    return bars.filter(coalesce(*PRICE_COLUMNS).isNotNull())


def newest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest version of the bar for each ticker and date."""
    latest_bar = max_by(
        struct(*PRICE_COLUMNS, "volume", *VERSION_COLUMNS), struct(*VERSION_COLUMNS)
    )
    return (
        bars.filter(col("ticker").isNotNull())
        .groupBy("ticker", "date")
        .agg(latest_bar.alias("bar"))
        .select("ticker", "date", "bar.*")
    )


def deduplicate_bars_with_counts(bars: DataFrame) -> DataFrame:
    """Deduplicate like `newest_bars`, adding the number of frames with each bar as `versions`.

    Requires only one shuffle and one sort.
    """
    window = Window.partitionBy("ticker", "date")
    return (
        bars.filter(col("ticker").isNotNull())
        .withColumn(
            "is_newest", lead("place").over(window.orderBy(*VERSION_COLUMNS)).isNull()
        )
        .withColumn(
            "versions", dense_rank().over(window.orderBy("frame_id")).cast("bigint")
        )
        .filter("is_newest")
        .drop("is_newest")
    )


def select_bars(
    frames: DataFrame, tickers: DataFrame, end_date: dt.date | None, lookback_days: int
) -> DataFrame:
    """Return deduplicated bars for `tickers`, from `lookback_days` before `end_date` through it.

    The date filter is applied before exploding the frames, so it is pushed down to the scan.
    """
    bar_time = col("bar_time")
    end_ts = start_of_day(end_date)
    in_range = (bar_time >= end_ts - dt.timedelta(days=lookback_days)) & (
        bar_time < end_ts + dt.timedelta(days=1)
    )
    return filter_by_tickers(
        newest_bars(explode_frames(frames.filter(in_range))), tickers
    )


def is_storable() -> Column:
    """Check that a bar has a ticker and four finite prices. Zero and negative prices are allowed."""
    is_valid = col("ticker").isNotNull()
    for name in PRICE_COLUMNS:
        is_valid &= is_finite(name)
    return is_valid


def find_rejected_bars(bars: DataFrame) -> DataFrame:
    """Return the bars that fail validation, with the invalid column names in `faults`."""
    invalid_columns = array(
        when(col("ticker").isNull(), "ticker"),
        *(when(~is_finite(name), name) for name in PRICE_COLUMNS),
    )
    return bars.filter(~is_storable()).withColumn(
        "faults", array_compact(invalid_columns)
    )


def to_storage_schema(bars: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Project bars to the warehouse schema: `date` as a string, `tickr` and the four prices."""
    key_columns = col("date").cast("string"), col("ticker").alias("tickr")
    return bars.select(*key_columns, *PRICE_COLUMNS, *extra_columns)


def compute_mean_volumes(bars: DataFrame, n_bars: int = 20) -> DataFrame:
    """Compute each ticker's `mean_volume` over its latest `n_bars` bars with positive volume."""
    traded_bars = bars.filter(col("volume") > 0).select("ticker", "date", "volume")
    recent_bars = top_n(traded_bars, ["ticker"], [desc("date")], n_bars)
    return recent_bars.groupBy("ticker").agg(avg("volume").alias("mean_volume"))
