"""Jobs that refresh the quote tables. A failed job leaves each table unchanged."""

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_diff, desc, lit

from ballast.functions.clock import date_literal
from ballast.operators import frames, loads
from ballast.operators.calendar import is_session
from ballast.operators.ranking import top_n
from ballast.plans.warehouse import Warehouse
from ballast.session import materialise
from ballast.sources.inputs import InputTables
from ballast.sources.tables import Table
from ballast.strategy import DEFAULT_STRATEGY

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row and column counts of a table, read back after a load."""

    path: str
    rows: int
    columns: int


def store_quotes(quotes: DataFrame, table: Table) -> LoadReport:
    """Overwrite `table` with the six required columns of `quotes`; any invalid value fails the load."""
    table.replace(loads.enforce_required_columns(quotes))
    stored = table.read()
    report = LoadReport(table.path, stored.count(), len(stored.columns))
    log.info(
        "%s now holds %d rows of %d columns", report.path, report.rows, report.columns
    )
    return report


def refresh_tables(
    inputs: InputTables,
    warehouse: Warehouse,
    lookbacks: Mapping[str, int],
    day: dt.date | None,
    bar_limit: int = DEFAULT_STRATEGY.bar_limit,
) -> dict[str, LoadReport]:
    """Overwrite each table with the universe tickers' bars for its lookback window ending on `day`.

    The frames are read once, for the longest of the `lookbacks`. Incomplete bars are written to
    `<table>_rejects`, with no fallback to an older version. On a non-trading day nothing is
    written and the result is empty.
    """
    if not is_session(inputs["market_calendar"], day):
        log.warning(
            "%s is not a trading day; nothing changes in %s", day, ", ".join(lookbacks)
        )
        return {}
    max_lookback = max(lookbacks.values())
    bars = frames.select_bars(
        inputs["bar_frames"], inputs["universe_members"], day, max_lookback
    )
    if bar_limit <= max_lookback:
        bars = top_n(bars, ["ticker"], [desc("date")], bar_limit)
    bars = materialise(bars.drop("volume"))
    reports = {}
    for table_name, lookback_days in lookbacks.items():
        table_bars = bars.filter(date_diff(date_literal(day), "date") <= lookback_days)
        warehouse[f"{table_name}_rejects"].replace(
            frames.find_rejected_bars(table_bars)
        )
        quotes = frames.to_storage_schema(table_bars.filter(frames.is_storable()))
        reports[table_name] = store_quotes(quotes, warehouse[table_name])
    return reports


def refresh_quotes(
    inputs: InputTables,
    warehouse: Warehouse,
    table_name: str,
    day: dt.date | None,
    lookback_days: int,
    bar_limit: int = DEFAULT_STRATEGY.bar_limit,
) -> LoadReport | None:
    """Run `refresh_tables` for a single table. Returns None on a non-trading day."""
    return refresh_tables(
        inputs, warehouse, {table_name: lookback_days}, day, bar_limit
    ).get(table_name)


def merge_bars(inputs: InputTables, warehouse: Warehouse) -> DataFrame:
    """Upsert the broker's latest bars into `merged_history` and return it with an `outcome` column.

    The table is initialised from the input history. Only month partitions with incoming bars are
    rewritten, and they are published together. Incomplete bars go to `merged_history_rejects`.
    """
    history = warehouse["merged_history"]
    kept_outcome = {"outcome": lit("kept")}
    if not history.partitions():
        history.replace(inputs["quotes_history"].withColumns(kept_outcome))

    bars = frames.newest_bars(frames.explode_frames(inputs["bar_frames"]))
    bars = materialise(bars.drop("volume"))
    warehouse["merged_history_rejects"].replace(frames.find_rejected_bars(bars))
    incoming = frames.to_storage_schema(bars.filter(frames.is_storable()))

    merge_keys = ["date", "tickr"]
    months = {
        month for (month,) in incoming.select(history.partition_by).distinct().collect()
    }
    existing = history.read(months)
    existing_keys = existing.select(
        *merge_keys, lit("updated").alias("outcome")
    ).distinct()
    upserts = incoming.join(existing_keys, merge_keys, "left").fillna(
        "inserted", ["outcome"]
    )
    unchanged = existing.join(incoming, merge_keys, "left_anti").withColumns(
        kept_outcome
    )
    history.replace_partitions(unchanged.unionByName(upserts), months)

    other_partitions = history.read(set(history.partitions()) - months).withColumns(
        kept_outcome
    )
    return history.read(months).unionByName(other_partitions)


def report_loads(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write invalid lines to `loaded_quotes_rejects` and return each load's validation result."""
    warehouse["loaded_quotes_rejects"].replace(loads.find_invalid_lines(lines))
    return loads.validate_loads(lines)


def store_loads(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply the valid loads to `loaded_quotes`, which holds every destination, and read it back.

    Destinations are hashed into buckets, and only the buckets referenced by `lines` are rewritten.
    """
    table = warehouse["loaded_quotes"]
    buckets = [
        bucket for (bucket,) in lines.select(table.partition_by).distinct().collect()
    ]
    table.replace_partitions(loads.apply_loads(table.read(buckets), lines), buckets)
    return table.read()
