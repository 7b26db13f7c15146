"""Tests for bar requests, the market clock and order terms with non-default arguments."""

import pytest

from ballast.operators.orders import OrderTerms, build_tickets
from ballast.plans.requests import request_bars
from ballast.plans.warehouse import Warehouse
from ballast.queries.trades import market_clock
from ballast.queries.trading import (
    order_tickets,
    rebalance_order_terms,
    rebalance_orders,
)
from ballast.sources.inputs import InputTables
from tests.awkward import LAST_BAR_DAY, QUOTE_DATES, make_quote
from tests.support import assert_frames_equal, day, moment, rows_of, write_tables


def run_bar_request(spark, data_dir, *request_args):
    return request_bars(InputTables(spark, data_dir), *request_args)


def test_single_day_request_returns_latest_bar_per_ticker(spark, awkward):
    bars = run_bar_request(
        spark, awkward, ["AAA", "NEW1", "NONE"], LAST_BAR_DAY, LAST_BAR_DAY, 9, "day"
    )
    assert rows_of(bars, "ticker", "bar_start", "close") == [
        ("AAA", moment("2024-07-05"), 61.0),
        ("NEW1", moment("2024-07-05"), 4.0),
    ]


def test_limit_keeps_latest_bars_in_range(spark, awkward):
    bars = run_bar_request(
        spark, awkward, ["UNLISTED"], day("2024-01-01"), day("2024-06-09"), 2, "day"
    )
    assert rows_of(bars, "bar_start") == [
        (moment("2024-06-06"),),
        (moment("2024-06-07"),),
    ]


def test_intraday_bars_are_aggregated_from_session_ticks(spark, awkward):
    early_close = day("2024-07-03")
    assert rows_of(
        run_bar_request(spark, awkward, ["CC-C"], early_close, early_close, 5, "15min")
    ) == [
        ("CC-C", moment("2024-07-03 09:30"), 11.0, 13.0, 11.0, 13.0, 0),
        ("CC-C", moment("2024-07-03 12:45"), 14.0, 14.0, 14.0, 14.0, 0),
    ]
    with pytest.raises(ValueError):
        run_bar_request(spark, awkward, None, early_close, early_close, 5, "fortnight")


def test_market_clock_returns_session_hours_and_open_status(spark, awkward):
    session_open, session_close, next_open = map(
        moment, ["2024-07-03 09:30", "2024-07-03 13:00", "2024-07-04 09:30"]
    )
    times = [day("2024-07-03"), session_open, session_close, day("2024-07-06")]
    clock = market_clock(spark, awkward, times)
    assert rows_of(clock.drop("date", "next_close")) == [
        (moment("2024-07-03"), session_open, session_close, False, session_open),
        (session_open, session_open, session_close, True, next_open),
        (session_close, session_open, session_close, False, next_open),
        (moment("2024-07-06"), None, None, False, moment("2024-07-08 09:30")),
    ]


def test_stop_limit_tickets_are_stored_with_both_prices(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        quotes_history=[
            make_quote(date, ticker, 8.0)
            for date in QUOTE_DATES[-5:]
            for ticker in ("NEW", "OLD")
        ],
        universe_members=[(1, "NEW")],
        accounts=[(1, 1, 100.0, False, 1, 100.0)],
        positions=[(1, "OLD", "3", None), (1, "UNPRICED", "1", None)],
        assets=[
            (n, name, name, "NORX", "active", True)
            for n, name in enumerate(["NEW", "OLD"])
        ],
    )
    terms = OrderTerms("stop_limit", "ioc", limit_margin=0.25, stop_margin=0.125)
    tickets = order_tickets(spark, data_dir, f"{tmp_path}/tickets", terms)
    assert rows_of(
        Warehouse(spark, tmp_path / "tickets")["order_tickets"].read(), "seq"
    ) == [(1,), (3,)]
    assert rows_of(tickets.drop("account_id", "as_of")) == [
        (1, "OLD", "sell", 3, "stop_limit", "ioc", 6.0, 7.0, "ok"),
        (2, "UNPRICED", "sell", 1, "market", "ioc", None, None, "not_tradable"),
        (3, "NEW", "buy", 12, "stop_limit", "ioc", 10.0, 9.0, "ok"),
    ]

    order_lines = rebalance_order_terms(spark, data_dir, f"{tmp_path}/out", terms)
    assert rows_of(order_lines, "seq", "verdict") == [
        (1, "ok"),
        (2, "not_tradable"),
        (3, "ok"),
    ]
    stored = Warehouse(spark, tmp_path / "out")["order_tickets"].read()
    assert rows_of(stored, "seq", "limit_price", "stop_price") == [
        (1, 6.0, 7.0),
        (3, 10.0, 9.0),
    ]


def test_order_terms_preserve_trades_and_only_valid_orders_are_stored(
    spark, awkward, tmp_path
):
    order_lines = rebalance_order_terms(spark, awkward, str(tmp_path))
    baseline = rebalance_orders(spark, awkward).drop("order_type", "time_in_force")
    assert_frames_equal(order_lines.select(*baseline.columns), baseline)
    zero_qty_rows = rows_of(
        order_lines.filter("qty = 0"), "stop_price", "limit_price", "verdict"
    )
    assert set(zero_qty_rows) == {(None, None, None)}
    stored = Warehouse(spark, tmp_path)["order_tickets"].read()
    assert_frames_equal(
        stored, order_lines.filter("verdict = 'ok'").select(*stored.columns)
    )


def test_unknown_order_terms_are_rejected(spark):
    with pytest.raises(ValueError, match="time_in_force"):
        build_tickets(spark.range(1), time_in_force="nonsense")
    with pytest.raises(ValueError, match="order_type"):
        OrderTerms("trailing")
