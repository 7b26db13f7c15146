"""Tests for the shuffle volume and memory usage of expensive jobs on synthetic market data."""

import datetime as dt
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ballast.functions.arrays import Panel
from ballast.operators import estimates, paper, touches
from ballast.plans.warehouse import LIMIT_ORDERS_SCHEMA
from ballast.sources.inputs import SCHEMAS
from tests.support import day, make_df, moment, rows_of, settings, measure_shuffle_bytes

OPENING = moment("2024-07-01 09:30")
TICKS = 200_000


@pytest.fixture(autouse=True)
def no_join_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def ticks(spark):
    """Generate ten single-share ticks per second, priced from 10 to 14."""
    return spark.range(TICKS).selectExpr(
        "id AS tick_id",
        "concat('A', id div 1000000) AS ticker",
        f"timestampadd(MILLISECOND, 100 * id, timestamp_ntz '{OPENING}') AS ts",
        "10D + id % 5 AS price",
        "1L AS shares",
    )


def test_paper_trading_shuffles_full_tick_feed_only_once(spark, ticks):
    order_fields = {
        "symbol": "A0",
        "side": "buy",
        "order_type": "market",
        "time_in_force": "gtc",
    }
    order = order_fields | {"order_id": 1, "qty": 500, "submitted_at": OPENING}
    orders_df = make_df(spark, SCHEMAS["order_log"], [order])
    trading_session = day("2024-07-01"), OPENING, OPENING + dt.timedelta(hours=7)
    calendar_df = make_df(spark, SCHEMAS["market_calendar"], [trading_session])

    def run():
        fills_df = paper.simulate_fills(orders_df, ticks, calendar_df)
        assert rows_of(fills_df) == [
            (1, "filled", 500, 12.0, OPENING + dt.timedelta(seconds=49.9))
        ]

    full_shuffle_bytes = measure_shuffle_bytes(
        spark, ticks.repartition("tick_id").toArrow
    )
    assert measure_shuffle_bytes(spark, run) < 1.5 * full_shuffle_bytes


def test_ticks_irrelevant_to_limit_orders_are_not_shuffled(spark, ticks):
    orders_df = make_df(
        spark, LIMIT_ORDERS_SCHEMA, [(1, 1, "A0", "sell", 13.0, OPENING)]
    )

    def run():
        assert rows_of(
            touches.find_first_touches(orders_df, ticks), "record_id", "tick_id"
        ) == [(1, 3)]

    full_shuffle_bytes = measure_shuffle_bytes(
        spark, ticks.repartition("tick_id").toArrow
    )
    assert measure_shuffle_bytes(spark, run) < 0.5 * full_shuffle_bytes


def test_risk_model_memory_does_not_scale_with_portfolios_times_days():
    tickers = [f"T{n}" for n in range(10)]
    days = np.arange(300)
    closes = np.random.default_rng(0).uniform(10, 11, (10, 300))
    panel = Panel(
        pa.array(tickers), days, np.pad(closes, (0, 1), constant_values=np.nan)
    )
    portfolios = pa.table(
        {"as_of": [day("1971-01-01")] * 2000, "tickers": [tickers] * 2000}
    )
    tracemalloc.start()
    try:
        models = estimates._models(portfolios, panel, False, None)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert models["status"].to_pylist() == ["ok"] * 2000
    assert peak_bytes < 30e6


@pytest.fixture
def prices(spark):
    """Generate 300 days of prices for 1,000 tickers, ten per universe."""
    return spark.range(300_000).selectExpr(
        "string(id % 1000) AS ticker",
        "date_from_unix_date(int(id div 1000)) AS date",
        "10 + pmod(xxhash64(id), 1000003) / 1000003D AS price",
    )


def make_daily_holdings(spark, num_dates: int):
    """Build ten-ticker holdings for 100 universes on each of the last `num_dates` days."""
    return spark.range(100 * num_dates).selectExpr(
        "id % 100 AS universe_id",
        "10 AS portfolio_size",
        "date_from_unix_date(int(299 - id div 100)) AS as_of",
        "transform(sequence(0, 9), n -> string(id % 100 * 10 + n)) AS tickers",
    )


def test_price_series_is_shuffled_once_per_universe_across_dates(spark, prices):
    single_date_df, multi_date_df = (
        estimates.build_risk_models(make_daily_holdings(spark, n), prices, 64)
        for n in (1, 20)
    )
    assert measure_shuffle_bytes(
        spark, multi_date_df.toArrow
    ) < 1.2 * measure_shuffle_bytes(spark, single_date_df.toArrow)
