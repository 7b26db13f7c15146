"""Tests for paper trading against a naive order-tick join, and Monte Carlo against exact p-values."""

import datetime as dt
import math
import random
from itertools import combinations, product

import numpy as np
import pytest

from ballast.operators import luck
from ballast.queries import executions, executions_sql, signals
from tests.support import (
    assert_frames_equal,
    day,
    make_df,
    moment,
    rows_of,
    run_duckdb_sql,
    write_tables,
)


def test_paper_trade_fills_match_tick_by_tick_reference(spark, tmp_path):
    rng = random.Random(0)
    days = ["2024-07-01", "2024-07-02", "2024-07-03"]

    def random_timestamp() -> dt.datetime:
        seconds = rng.choice([0, 3600, rng.randrange(40), 5 * rng.randrange(-20, 740)])
        return moment(f"{rng.choice(days)} 09:30") + dt.timedelta(seconds=seconds)

    prices = [9.0, 10.0, 10.5, 11.0, 0.0, math.nan]
    sizes = [1, 5, 40, 0, None]
    ticks = [
        (n, "A", random_timestamp(), rng.choice(prices), rng.choice(sizes))
        for n in range(2000)
    ]
    orders = [
        {
            "record_id": n,
            "order_id": n,
            "symbol": rng.choice("AAAAa"),
            "side": rng.choice(["buy", "buy", "sell", "short"]),
            "qty": rng.choice([0, 1, 30, 700, 4000, 10**6]),
            "order_type": rng.choice(["market", "limit", "limit", "stop"]),
            "time_in_force": rng.choice(["day", "opg", "gtc", "ioc"]),
            "limit_price": rng.choice([10.0, 10.5, 10.5, None, math.nan, math.inf]),
            "submitted_at": random_timestamp()
            + dt.timedelta(rng.choice([0, 0, 0, 0, -1, 2])),
        }
        for n in range(900)
    ]
    sessions = [
        (day(d), moment(f"{d} 09:30"), moment(f"{d} 10:30"))
        for d in [*days, "2024-07-04"]
    ]
    data_dir = write_tables(
        tmp_path, ticks=ticks + ticks[:300], order_log=orders, market_calendar=sessions
    )
    expected = run_duckdb_sql(data_dir, executions_sql.PAPER_TRADE_ORDERS)
    assert_frames_equal(executions.paper_trade_orders(spark, data_dir), expected)
    outcomes = {(row["status"], row["filled_qty"] > 0) for row in expected.to_pylist()}
    assert len(outcomes) == 5


@pytest.mark.parametrize("members_per_block", [2, 100])
def test_monte_carlo_p_values_approximate_exact_p_values(
    spark, monkeypatch, members_per_block
):
    monkeypatch.setattr(luck, "MEMBERS_PER_BLOCK", members_per_block)
    returns = np.random.default_rng(0).normal(0, 0.1, (3, 7))
    universe_sizes = {-1: 1, 2: 2, 3: 4, 4: 7}
    scores = [
        (f"T{n}", month, float(returns[month, n])) for month, n in np.ndindex(3, 7)
    ]
    members = [
        (universe, f"T{n}")
        for universe, size in universe_sizes.items()
        for n in range(size)
    ]
    backtest_rows, expected = [], []
    for universe, size in universe_sizes.items():
        monthly_growths = [
            [1 + np.mean(sample) for sample in combinations(r[:size], min(size, 2))]
            for r in returns
        ]
        growths = np.prod(list(product(*monthly_growths)), axis=1)
        backtest_rows += [
            (universe, day(f"2024-0{n}-28"), float(growths[0])) for n in (1, 2, 3)
        ]
        expected.append(
            (universe, 3, growths[0], growths.mean(), np.mean(growths >= growths[0]))
        )

    actual = luck.run_monte_carlo_test(
        make_df(spark, "universe_id long, as_of date, growth double", backtest_rows),
        make_df(spark, "ticker string, month_no int, forward_return double", scores),
        make_df(
            spark, "universe_id long, ticker string", members * 2 + [(3, "UNSCORED")]
        ),
        size=2,
    )
    for row, (*exact, p) in zip(rows_of(actual), expected, strict=True):
        assert row[:4] == pytest.approx(exact)
        assert abs(row[4] - p) <= 0.1 * math.sqrt(p * (1 - p))


def test_monte_carlo_uses_walk_forward_growth_and_is_deterministic(spark, awkward):
    backtest_rows = rows_of(
        signals.momentum_walk_forward(spark, awkward), "universe_id", "as_of", "growth"
    )
    first, second = (signals.momentum_luck_test(spark, awkward) for _ in range(2))
    assert_frames_equal(first, second)
    growths = dict(rows_of(first, "universe_id", "growth"))
    assert growths == pytest.approx(
        {universe: growth for universe, _, growth in backtest_rows}
    )
    for growth, random_growth, p_value in rows_of(
        first, "growth", "random_growth", "p_value"
    ):
        assert (
            p_value == 1
            if growth == pytest.approx(random_growth, 1e-12)
            else 0 <= p_value <= 1
        )
