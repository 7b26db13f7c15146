"""The daily run: refresh both quote tables, then rebalance every account."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ballast.operators.broker import require_unblocked
from ballast.operators.frames import get_latest_bar_date
from ballast.operators.orders import MARKET_ORDER_TERMS, OrderTerms
from ballast.plans.allocation import Allocator
from ballast.plans.history import History
from ballast.plans.rebalance import Rebalancer
from ballast.plans.refresh import LoadReport, refresh_tables
from ballast.plans.warehouse import Warehouse
from ballast.sources.inputs import InputTables
from ballast.strategy import DEFAULT_STRATEGY, Strategy

RUN_LINES_SCHEMA = """
    account_id bigint, as_of date, ticker string, held bigint, target bigint, side string,
    qty bigint, seq int, order_type string, time_in_force string, limit_price double,
    stop_price double"""


@dataclass(frozen=True)
class DailyRun:
    """The result of a daily run.

    Attributes:
        day: The run date.
        loads: The size of each quote table written; empty if the market was closed.
        lines: Each rebalanced account's holdings compared with its targets. Rows with a positive
            `qty` are the published tickets.
    """

    day: dt.date | None
    loads: dict[str, LoadReport]
    lines: DataFrame


def refresh_snapshot_and_history(
    inputs: InputTables,
    warehouse: Warehouse,
    day: dt.date | None,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> dict[str, LoadReport]:
    """Rebuild the day's snapshot and the trailing history, unless the market is closed."""
    lookbacks = {"daily_quotes": 0, "quotes_history": strategy.lookback_days}
    return refresh_tables(inputs, warehouse, lookbacks, day, strategy.bar_limit)


def run_day(
    inputs: InputTables,
    warehouse: Warehouse,
    day: dt.date | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    *,
    terms: OrderTerms = MARKET_ORDER_TERMS,
    strict: bool = False,
) -> DailyRun:
    """Run the pipeline for `day`, which defaults to the date of the broker's latest bar.

    The run is idempotent: every step overwrites its output atomically and tickets are written
    last, so an interrupted run can be retried without duplicating tickets.
    With `strict`, a blocked account fails the run up front instead of being skipped.
    """
    if strict:
        require_unblocked(inputs["accounts"])
    day = day or get_latest_bar_date(inputs["bar_frames"])
    load_reports = refresh_snapshot_and_history(inputs, warehouse, day, strategy)
    if not load_reports:
        return DailyRun(
            day, load_reports, inputs.spark.createDataFrame([], RUN_LINES_SCHEMA)
        )
    history = History(warehouse["quotes_history"].read())
    allocator = Allocator(history, inputs["universe_members"], strategy)
    lines = Rebalancer(inputs, allocator, day).publish_optimised(warehouse, terms)
    return DailyRun(day, load_reports, lines)
