"""Test the backtest against a reference that simulates each account day by day."""

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ballast.functions.shares import whole_shares
from ballast.functions.weights import maximise_sharpe
from ballast.queries.portfolios import backtest_performance, daily_rebalance_backtest
from ballast.sources.inputs import SCHEMAS
from tests import by_hand
from tests.awkward import QUOTE_DATES
from tests.support import assert_frames_equal, to_pandas, write_tables


@pytest.fixture(
    scope="module", params=[True, False], ids=["reinvesting", "fixed budget"]
)
def reinvest(request) -> bool:
    return request.param


@pytest.fixture(scope="module")
def options(reinvest) -> dict:
    """Return the backtest's keyword arguments. A fixed budget is the default and needs none."""
    return {"reinvest": True} if reinvest else {}


@pytest.fixture(scope="module")
def result(spark, awkward, options) -> pd.DataFrame:
    daily_results = to_pandas(daily_rebalance_backtest(spark, awkward, **options))
    return daily_results.sort_values(["account_id", "date"])


@pytest.fixture(scope="module")
def views(awkward) -> dict[dt.date, by_hand.Market]:
    quotes = by_hand.history(awkward)
    members = by_hand.table(awkward, "universe_members")
    return {
        date: by_hand.Market(
            quotes[quotes.date.between(date - dt.timedelta(125), date)], members
        )
        for date in QUOTE_DATES
    }


def target(
    snapshot: by_hand.Market, tickers: list[str], prices: pd.Series, budget: float
) -> pd.Series | None:
    if not tickers or not (model := snapshot.model(tickers)):
        return None
    weights = maximise_sharpe(model[0][None] - 0.02, model[1][None], np.ones(1))
    weights = weights.round(5) * (weights >= 1e-4)
    shares = whole_shares(weights, prices[tickers].to_numpy()[None], np.array([budget]))
    return pd.Series(shares[0], tickers)


def test_investable_accounts_have_one_row_per_session(result):
    assert set(result.account_id) == {*range(1, 11), 15, 16, 17, 19}
    assert all(
        list(rows.date) == QUOTE_DATES for _, rows in result.groupby("account_id")
    )


@pytest.mark.parametrize(
    "account, universe, size, budget",
    [
        pytest.param(2, 1, 3, 5000.0, id="picks come and go"),
        pytest.param(5, 3, 10, 1e4, id="the last allocations fail"),
        pytest.param(7, 5, 10, 1e4, id="the only ticker is delisted"),
        pytest.param(9, 7, 10, 1e4, id="no share is affordable"),
        pytest.param(15, None, 10, 1e4, id="no universe"),
    ],
)
def test_holdings_and_cash_are_carried_forward(
    awkward, reinvest, result, views, account, universe, size, budget
):
    closes = by_hand.pivot_closes(by_hand.history(awkward), "max").ffill()
    holdings = pd.Series(dtype=float)
    cash = budget
    expected = []
    for date, snapshot in views.items():
        closes_and_equity = closes.loc[date], cash + (holdings * closes.loc[date]).sum()
        prices, capital = closes_and_equity if reinvest else (snapshot.prices, budget)
        target_shares = target(
            snapshot, snapshot.picks(universe, size), prices, capital
        )
        prev_holdings = holdings
        holdings = holdings if target_shares is None else target_shares
        flows = (holdings.sub(prev_holdings, fill_value=0) * closes.loc[date]).dropna()
        buys = flows[flows > 0]
        sells = -flows[flows < 0]
        market_value = (holdings * closes.loc[date]).sum()
        cash -= flows.sum()
        trade_stats = (
            target_shares is not None,
            len(buys),
            len(sells),
            buys.sum(),
            sells.sum(),
        )
        expected.append(
            (
                *trade_stats,
                (holdings > 0).sum(),
                market_value,
                cash,
                cash + market_value,
            )
        )

    actual = result[result.account_id == account].drop(columns=["account_id", "date"])
    assert (actual.pop("status") == np.where(actual.rebalanced, "ok", "held")).all()
    np.testing.assert_allclose(actual.to_numpy(float), expected, atol=1e-6)


def test_performance_metrics_match_daily_results(spark, awkward, options, result):
    closes = by_hand.pivot_closes(by_hand.history(awkward), "max")
    returns = closes / closes.ffill().shift() - 1
    accounts = by_hand.table(awkward, "accounts").set_index("account_id")
    members = by_hand.table(awkward, "universe_members")
    expected = []
    for account, rows in result.groupby("account_id"):
        is_active = rows.rebalanced.cummax().shift(fill_value=False)
        if not is_active.any():
            continue
        budget = accounts.portfolio_value.fillna(1e4)[account]
        daily_returns = rows.value.diff()[is_active] / budget
        active_days = rows[is_active]
        volatility = 252**0.5 * daily_returns.std()
        sharpe = (
            (252 * daily_returns.mean() - 0.02) / volatility
            if volatility >= 1e-4
            else np.nan
        )
        max_drawdown = (rows.value.cummax() - rows.value).max() / budget
        turnover = (active_days.bought_value + active_days.sold_value).mean() / (
            2 * budget
        )
        tickers = members.ticker[
            members.universe_id == accounts.universe_id[account]
        ].unique()
        benchmark = (
            returns.reindex(index=active_days.date, columns=tickers).mean(axis=1).sum()
        )
        expected.append(
            (
                account,
                len(active_days),
                daily_returns.sum(),
                volatility,
                sharpe,
                max_drawdown,
                turnover,
                benchmark,
            )
        )

    actual = to_pandas(backtest_performance(spark, awkward, **options)).sort_values(
        "account_id"
    )
    assert 5 < len(expected) < result.account_id.nunique()
    np.testing.assert_allclose(actual.to_numpy(float), expected, atol=1e-9)


def test_reinvesting_has_no_negative_cash_or_lookahead_bias(spark, data_root, tmp_path):
    input_dir = data_root / "sf0.001"
    full_run = daily_rebalance_backtest(spark, str(input_dir), reinvest=True).toArrow()
    assert min(full_run["cash"].to_pylist()) > -1e-6

    tables = {
        name: pq.read_table(input_dir / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    tables["quotes_history"] = [
        row for row in tables["quotes_history"] if row["date"] < "2024"
    ]
    truncated_run = daily_rebalance_backtest(
        spark, write_tables(tmp_path, **tables), reinvest=True
    )
    assert_frames_equal(
        truncated_run, full_run.filter(pc.year(full_run["date"]).to_numpy() < 2024)
    )
