"""Tests for daily account P&L against manually calculated results."""

import pytest
from ballast.queries.executions import account_daily_profit
from tests.support import day, make_df, moment, rows_of, weekdays, write_tables


def make_fill(
    order_id: int,
    account_id: int,
    symbol: str,
    signed_qty: int,
    price: float,
    filled_at: str,
) -> dict:
    return {
        "record_id": order_id,
        "order_id": order_id,
        "account_id": account_id,
        "symbol": symbol,
        "side": "buy" if signed_qty > 0 else "sell",
        "status": "filled",
        "filled_qty": abs(signed_qty),
        "filled_avg_price": price,
        "updated_at": moment(filled_at),
    }


def test_fills_are_marked_to_market_each_session(spark, tmp_path):
    thursday, friday, monday, tuesday, _ = sessions = weekdays("2024-03-07", 5)
    closes = [
        ("2024-03-07", "A", 11.0),
        ("2024-03-07", "A", 10.0),
        ("2024-03-09", "A", 13.0),
        ("2024-03-12", "A", 0.0),
        ("2024-03-12", "B", 4.0),
    ]
    data_dir = write_tables(
        tmp_path,
        market_calendar=[{"date": date} for date in sessions],
        quotes_history=[dict(zip(("date", "tickr", "close"), row)) for row in closes],
        order_log=[
            make_fill(1, 1, "A", 2, 10.0, "2024-01-02 10:00"),
            make_fill(2, 1, "A", -2, 12.0, "2024-03-08 10:00"),
            make_fill(3, 1, "A", 1, 14.0, "2024-03-12 10:00"),
            make_fill(4, 2, "B", -1, 5.0, "2024-03-10 10:00"),
            make_fill(5, 2, "B", -1, 7.0, "2024-03-10 10:00"),
            make_fill(6, 3, "A", 1, 9.0, "2024-03-13 10:00"),
        ],
    )
    assert rows_of(account_daily_profit(spark, data_dir)) == [
        (1, thursday, 20.0, 22.0, 2.0, 2.0),
        (1, friday, -4.0, 0.0, 4.0, 2.0),
        (1, monday, -4.0, 0.0, 4.0, 0.0),
        (1, tuesday, 10.0, 13.0, 3.0, -1.0),
        (2, monday, -12.0, -14.0, -2.0, -2.0),
        (2, tuesday, -12.0, -8.0, 4.0, 6.0),
    ]
