"""Tests for the optimisation queries against a per-portfolio reference implementation."""

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
import pytest

from ballast.operators.optimiser import clean_weight, explode_portfolios
from ballast.plans.allocation import Allocator
from ballast.queries import accounts, portfolios
from ballast.sources.inputs import InputTables
from ballast.strategy import Strategy
from tests import by_hand
from tests.by_hand import Market
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_frames_equal,
    make_df,
    to_pandas,
    settings,
)


@pytest.fixture(scope="module")
def today(market) -> Market:
    return Market.of(market)


@pytest.fixture(scope="module")
def solvable(today) -> set[int]:
    return {
        u for u in today.members.index if today.picks(u) and today.model(today.picks(u))
    }


@pytest.fixture(scope="module")
def targets(spark, market) -> pd.DataFrame:
    return to_pandas(portfolios.target_allocation(spark, market))


@pytest.fixture(scope="module")
def backfill(spark, market) -> pd.DataFrame:
    return to_pandas(portfolios.allocation_backfill(spark, market))


def month_ends(data_dir: str) -> list[dt.date]:
    dates = by_hand.history(data_dir).date
    return list(dates.groupby(dates.map(lambda date: date.replace(day=1))).max())


def test_each_universe_gets_optimal_weights_or_fails_in_isolation(
    spark, market, today, solvable
):
    result = to_pandas(portfolios.max_sharpe_weights(spark, market))
    assert set(result.universe_id) == {u for u in today.members.index if today.picks(u)}
    for universe, rows in result.groupby("universe_id"):
        assert sorted(rows.ticker) == sorted(today.picks(universe))
        assert set(rows.status) == {"ok" if universe in solvable else "failed"}
        if universe in solvable:
            by_hand.assert_optimal_weights(
                rows.weight.to_numpy(), *today.model(list(rows.ticker)), 1
            )
        else:
            assert rows.weight.isna().all()


def test_cleaning_zeroes_tiny_weights_and_rounds_to_five_decimals(
    spark, market, solvable
):
    result = to_pandas(portfolios.clean_weights(spark, market))
    assert set(result.universe_id) == solvable
    np.testing.assert_allclose(result.groupby("universe_id").raw_weight.sum(), 1)
    np.testing.assert_array_equal(
        result.weight, result.raw_weight.round(5) * (result.raw_weight >= 1e-4)
    )


def test_cleaning_rounds_half_to_even_without_rescaling(spark):
    raw = make_df(
        spark, "w double", [(0.599954,), (0.399996,), (0.00005,), (1 / 64,), (3 / 64,)]
    )
    cleaned = [weight for (weight,) in raw.select(clean_weight(raw.w)).collect()]
    assert cleaned == [0.59995, 0.4, 0, 0.01562, 0.04688]


def test_regularisation_sweep_is_optimal_for_each_gamma(spark, market, today, solvable):
    result = to_pandas(portfolios.regularisation_sweep(spark, market))
    trials = result.groupby(["universe_id", "gamma"])
    assert set(trials.groups) == set(product(solvable, [0, 1, 2, 5]))
    for (_, gamma), rows in trials:
        w, (mu, cov) = rows.weight.to_numpy(), today.model(list(rows.ticker))
        by_hand.assert_optimal_weights(w, mu, cov, gamma)
        np.testing.assert_allclose(
            rows.sharpe, (w @ mu - 0.02) / np.sqrt(w @ cov @ w), 1e-8
        )
        np.testing.assert_allclose(rows.effective_n, 1 / (w @ w), 1e-8)


def test_frontier_meets_target_returns_with_non_decreasing_volatility(
    spark, market, today, solvable
):
    result = to_pandas(portfolios.efficient_frontier(spark, market))
    points = result.groupby(["universe_id", "point"])
    assert set(points.groups) == set(product(solvable, range(5)))
    for (_, point), rows in points:
        w, (mu, cov) = rows.weight.to_numpy(), today.model(list(rows.ticker))
        target = mu.min() + point / 4 * np.ptp(mu)
        np.testing.assert_allclose(rows.target_return, target, atol=1e-9)
        np.testing.assert_allclose(rows.volatility, np.sqrt(w @ cov @ w), 1e-8)
        assert w.min() >= 0 and abs(w.sum() - 1) < 1e-9 and w @ mu > target - 1e-7

        # The objective is convex, so at its minimum no feasible vertex gives a descent direction.
        gradient, excess = cov @ w, mu - target + 1e-12
        above, below = excess >= 0, excess < 0
        mix = excess[above, None] / (excess[above, None] - excess[below])
        vertex_values = np.r_[
            gradient[above],
            ((1 - mix) * gradient[above, None] + mix * gradient[below]).ravel(),
        ]
        assert vertex_values.min() > (1 - 1e-5) * (w @ gradient)
    assert (
        points.volatility.first().groupby("universe_id").diff().dropna() > -1e-9
    ).all()


def test_optimiser_uses_compounded_returns_when_enabled(spark, awkward):
    models = Allocator.of(
        InputTables(spark, awkward), Strategy(compounding=True)
    ).universe_models()
    actual = explode_portfolios(
        models.select("universe_id", "tickers", models.mu.alias("weights"))
    )
    expected = portfolios.expected_returns(spark, awkward).drop("n_returns", "mu")
    assert_frames_equal(actual.toDF(*expected.columns), expected)


def test_share_allocation_converts_equal_weights_to_closest_whole_shares(
    spark, market, today
):
    result = dict(
        list(
            to_pandas(portfolios.share_allocation(spark, market)).groupby("account_id")
        )
    )
    for account in by_hand.load_eligible_accounts(market).itertuples():
        picks = [
            t
            for t in today.picks(account.universe_id, account.portfolio_size)
            if t in today.prices
        ]
        if picks:
            rows = result.pop(account.account_id)
            budget = account.portfolio_value
            shares = rows.allocation.to_numpy()
            prices = today.prices[rows.ticker].to_numpy()
            assert sorted(rows.ticker) == sorted(picks)
            np.testing.assert_allclose(rows.price, prices)
            np.testing.assert_allclose(rows.target_value, budget / len(picks))
            np.testing.assert_allclose(
                rows.leftover, budget - shares @ prices, atol=1e-7
            )
            by_hand.assert_optimal_shares(
                shares, np.full(len(picks), 1 / len(picks)), prices, budget
            )
    assert not result


def test_target_allocation_is_valid_for_each_account(market, today, targets):
    assert set(targets.as_of) == {today.as_of}
    result = dict(list(targets.groupby("account_id")))
    for account in by_hand.load_eligible_accounts(market).itertuples():
        if picks := today.picks(account.universe_id, account.portfolio_size):
            by_hand.assert_valid_target_portfolio(
                result.pop(account.account_id), today, picks, account.portfolio_value
            )
    assert not result


def test_drift_is_half_l1_distance_to_target_weights(spark, market, today, targets):
    positions = by_hand.table(market, "positions").drop_duplicates()
    positions = positions[positions.qty.str.fullmatch("[0-9]{1,15}")].copy()
    positions["worth"] = positions.qty.astype(int) * positions.symbol.map(
        today.prices
    ).fillna(0)

    result = to_pandas(accounts.allocation_drift(spark, market)).set_index("account_id")
    solved = targets[targets.status == "ok"].groupby("account_id")
    assert sorted(result.index) == sorted(solved.groups)
    for account_id, rows in solved:
        market_values = (
            positions[positions.account_id == account_id].set_index("symbol").worth
        )
        current_weights = market_values / market_values.sum()
        target_weights = rows.set_index("ticker").weight
        drift_metrics = [
            current_weights.drop(target_weights.index, errors="ignore").sum(),
            current_weights.sub(target_weights, fill_value=0).abs().sum() / 2,
        ]
        expected = [
            market_values.sum(),
            *(drift_metrics if market_values.sum() else [np.nan, np.nan]),
        ]
        np.testing.assert_allclose(result.loc[account_id], expected, atol=1e-9)


def test_backfill_uses_only_lookback_window_of_each_month_end(market, backfill):
    quotes = by_hand.history(market)
    members = by_hand.table(market, "universe_members")
    result = dict(list(backfill.groupby(["universe_id", "as_of"])))
    for as_of in month_ends(market):
        snapshot = Market(
            quotes[quotes.date.between(as_of - dt.timedelta(125), as_of)], members
        )
        for universe in snapshot.members.index:
            if picks := snapshot.picks(universe):
                by_hand.assert_valid_target_portfolio(
                    result.pop((universe, as_of)), snapshot, picks, 10_000
                )
    assert not result


def test_splitting_hot_tickers_leaves_backfill_unchanged(spark, awkward):
    expected = portfolios.allocation_backfill(spark, awkward)
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_frames_equal(portfolios.allocation_backfill(spark, awkward), expected)


def test_walk_forward_evaluates_weights_on_next_month_returns(spark, market, backfill):
    month_end_dates = month_ends(market)
    prices = (
        by_hand.pivot_closes(by_hand.history(market), "max")
        .ffill()
        .reindex(month_end_dates, method="ffill")
    )
    forward_returns = (prices.shift(-1) / prices - 1).stack().rename("ret")
    holdings = backfill[backfill.status == "ok"].join(
        forward_returns, ["as_of", "ticker"], how="inner"
    )
    expected = (
        holdings.assign(earned=holdings.weight * holdings.ret)
        .groupby(["universe_id", "as_of"])
        .agg(
            n_picks=("ret", "size"),
            equal_return=("ret", "mean"),
            optimised_return=("earned", "sum"),
        )
    )
    result = to_pandas(portfolios.max_sharpe_walk_forward(spark, market))
    result = result.set_index(["universe_id", "as_of"]).sort_index()
    pd.testing.assert_frame_equal(result, expected, check_dtype=False)
