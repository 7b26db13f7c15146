"""Tests for the numerical solvers against closed-form solutions and brute-force search."""

from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballast.functions import shares as share_search
from ballast.functions import weights as solver
from ballast.functions.shares import whole_shares
from ballast.functions.weights import (
    minimise_volatility,
    maximise_sharpe,
    build_risk_matrix,
    portfolio_variance,
)
from tests import by_hand


def random_models(
    seed: int, count: int, size: int, days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate risk models, some with constant prices, duplicate series, outliers or negative drift."""
    returns = np.random.default_rng(seed).normal(0.001, 0.02, (count, size, days))
    returns[::5, 0] = returns[::10, -1] = 0
    returns[1::7, 0] = returns[1::7, -1]
    returns[2::9, 0, 0] = 9
    returns[3::11] -= 0.02
    covariances = np.array([252 * np.cov(series).ravel() for series in returns])
    return 252 * returns.mean(axis=2), build_risk_matrix(covariances)


def estimate_mean_and_covariance(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    returns = prices[:, :, 1:] / prices[:, :, :-1] - 1
    covariances = np.array([252 * np.cov(series).ravel() for series in returns])
    return 252 * returns.mean(axis=2), build_risk_matrix(covariances)


def random_walks(count: int, size: int, days: int) -> np.ndarray:
    return 100 * np.exp(
        np.random.default_rng(1).normal(5e-4, 0.02, (count, size, days)).cumsum(2)
    )


def least_variance(mu: np.ndarray, cov: np.ndarray, target: float) -> float:
    """Find the minimum variance over all ticker subsets, with the return constraint active or inactive."""
    min_variance = np.inf
    for size in range(1, len(mu) + 1):
        for subset, num_active in product(
            map(list, combinations(range(len(mu)), size)), (1, 2)
        ):
            a_eq = np.array([np.ones(size), mu[subset]])[:num_active]
            b_eq = [1, target][:num_active]
            basis = np.linalg.solve(cov[np.ix_(subset, subset)], a_eq.T)
            w = basis @ np.linalg.pinv(a_eq @ basis) @ b_eq
            if (
                w.min() > -1e-9
                and abs(w.sum() - 1) < 1e-9
                and w @ mu[subset] > target - 1e-9
            ):
                min_variance = min(min_variance, w @ cov[np.ix_(subset, subset)] @ w)
    return min_variance


@pytest.mark.parametrize("gamma, first", [(0.0, 1 / 3), (1.0, 0.43273)])
def test_max_sharpe_matches_known_weights_for_uncorrelated_tickers(gamma, first):
    weights = maximise_sharpe(
        np.array([[0.10, 0.05]]), np.diag([0.04, 0.01])[None], np.array([gamma])
    )
    np.testing.assert_allclose(weights[0], [first, 1 - first], atol=1e-5)


@pytest.mark.parametrize("size, days", [(1, 50), (2, 50), (5, 3), (10, 90), (25, 90)])
@pytest.mark.parametrize("gamma", [0.0, 1.0, 5.0])
def test_max_sharpe_weights_are_locally_optimal(size, days, gamma):
    mu, cov = random_models(size, 40, size, days)
    for case in zip(maximise_sharpe(mu - 0.02, cov, np.full(len(mu), gamma)), mu, cov):
        by_hand.assert_optimal_weights(*case, gamma)


@pytest.mark.parametrize("days", [2, 4])
def test_max_sharpe_converges_with_near_zero_weights_and_singular_covariance(days):
    mu, cov = random_models(days, 4000, 8, days)
    weights = maximise_sharpe(mu - 0.02, cov, np.zeros(len(mu)))
    volatility = np.sqrt(portfolio_variance(weights, cov))[:, None]
    sharpe = np.vecdot(weights, mu - 0.02)[:, None] / volatility
    # At the optimum, no ticker's excess return exceeds the Sharpe ratio times its marginal risk.
    residuals = mu - 0.02 - sharpe * np.matvec(cov, weights) / volatility
    assert residuals.max() < 1e-4


@pytest.mark.parametrize("close, wild", [(1e-6, 1), (1e-12, 1), (1e-6, 2)])
def test_adding_tickers_with_price_outliers_does_not_worsen_optimum(close, wild):
    prices = random_walks(40, 10, 200)
    prices[:, range(wild), range(50, 50 + 9 * wild, 9)] = close

    def compute_optimal_metrics(
        mu: np.ndarray, cov: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        w_min_vol = minimise_volatility(mu, cov, np.zeros(40))
        w_sharpe = maximise_sharpe(mu, cov, np.zeros(40))
        return portfolio_variance(w_min_vol, cov), np.vecdot(w_sharpe, mu) / np.sqrt(
            portfolio_variance(w_sharpe, cov)
        )

    (variance, sharpe), (clean_variance, clean_sharpe) = (
        compute_optimal_metrics(*estimate_mean_and_covariance(subset))
        for subset in (prices, prices[:, wild:])
    )
    assert (variance <= clean_variance * (1 + 1e-9)).all() and (
        sharpe >= clean_sharpe - 1e-9
    ).all()


def test_eigenvalue_floor_is_accurate_for_ill_conditioned_covariance():
    singular_cov = np.array([[1e16, 0, 0], [0, 0.04, 0.04], [0, 0.04, 0.04]])
    regularised = build_risk_matrix(singular_cov.reshape(1, 9))[0, 1:, 1:]
    np.testing.assert_allclose(np.linalg.eigvalsh(regularised), [1e-6, 0.08], 1e-6)


@pytest.mark.parametrize("gamma", [0.0, 1.0])
def test_max_sharpe_converges_quickly_with_more_tickers_than_observations(
    gamma, monkeypatch
):
    monkeypatch.setattr(solver, "MAX_STEPS", 40)
    mu, cov = estimate_mean_and_covariance(random_walks(1, 500, 87))
    (w,) = maximise_sharpe(mu, cov, np.array([gamma]))
    volatility = np.sqrt(w @ cov[0] @ w)
    gradient = (
        2 * gamma * w - mu[0] / volatility + w @ mu[0] * (cov[0] @ w) / volatility**3
    )
    assert w @ gradient - gradient.min() < 1e-6 * np.abs(gradient).max()


def test_max_sharpe_escapes_suboptimal_stationary_point_at_equal_weights():
    cov = build_risk_matrix(np.zeros((1, 4)))
    assert sorted(maximise_sharpe(np.full((1, 2), -0.02), cov, np.ones(1))[0]) == [0, 1]


def test_batched_weights_match_individual_solves():
    mu, cov = random_models(3, 30, 8, 60)
    batched = maximise_sharpe(mu, cov, np.ones(30))
    individual = [maximise_sharpe(mu[[i]], cov[[i]], np.ones(1))[0] for i in range(30)]
    np.testing.assert_allclose(batched, individual, atol=1e-9)


@pytest.mark.parametrize("size, days", [(1, 50), (2, 50), (4, 3), (6, 90)])
@pytest.mark.parametrize("level", [0, 0.25, 0.5, 0.75, 1])
def test_frontier_portfolios_have_minimum_variance(size, days, level):
    mu, cov = random_models(size, 25, size, days)
    weights = minimise_volatility(mu, cov, np.full(len(mu), level))
    targets = mu.min(axis=1) + level * np.ptp(mu, axis=1)
    assert (weights >= 0).all() and (np.vecdot(weights, mu) > targets - 1e-7).all()
    np.testing.assert_allclose(weights.sum(axis=1), 1)
    np.testing.assert_allclose(
        portfolio_variance(weights, cov), [*map(least_variance, mu, cov, targets)], 1e-4
    )


def test_min_volatility_is_optimal_when_target_equals_a_ticker_return():
    mu = np.tile([0.0, 0.1, 0.2, 0.3, 0.4], (60, 1))
    covariances = random_models(8, 60, 5, 8)[1]
    for level in (0.25, 0.5, 0.75):
        actual = portfolio_variance(
            minimise_volatility(mu, covariances, np.full(60, level)), covariances
        )
        np.testing.assert_allclose(
            actual,
            [least_variance(mu[0], cov, 0.4 * level) for cov in covariances],
            1e-4,
        )


@pytest.mark.parametrize(
    "budget, weights, prices, expected",
    [
        pytest.param(1000, [0.6, 0.4], [100, 50], [6, 8], id="exact fit"),
        pytest.param(
            100, [0.5, 0.5], [60, 10], [1, 4], id="fewer cheap shares buy a dear one"
        ),
        pytest.param(
            100, [0.5, 0.5], [60, 60], [1, 0], id="a tie goes to the first ticker"
        ),
        pytest.param(100, [0.5, 0.5], [150, 200], [0, 0], id="nothing is affordable"),
        pytest.param(1e16, [1.0], [2.0], [5 * 10**15], id="sixteen digits"),
        pytest.param(
            0.3, [1.0, 0.0], [0.1, 0.01], [3, 0], id="an exact fit in decimals only"
        ),
    ],
)
def test_known_share_counts(budget, weights, prices, expected):
    actual = whole_shares(
        np.array([weights]), np.array([prices], float), np.array([budget], float)
    )
    assert actual[0].tolist() == expected


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(700, 15_000)), min_size=1, max_size=4
    ),
    st.integers(1, 15_000),
)
def test_share_counts_minimise_allocation_error(tickers, budget_in_cents):
    raw_weights, cents = np.array(tickers).T
    weights = raw_weights / max(raw_weights.sum(), 1)
    prices = cents / 100
    budget = budget_in_cents / 100
    candidates = np.array(
        [*product(*(range(budget_in_cents // price + 1) for price in cents))]
    )
    feasible = candidates[candidates @ cents <= budget_in_cents]
    min_error = by_hand.allocation_error(feasible, weights, prices, budget).min()

    actual = whole_shares(weights[None], prices[None], np.array([budget]))[0]
    assert actual @ cents <= budget_in_cents
    assert (
        by_hand.allocation_error(actual, weights, prices, budget)
        <= min_error + 1e-4 * budget
    )


@pytest.mark.parametrize("size", [3, 10, 40])
def test_share_counts_are_optimal_across_wide_price_range(size):
    rng = np.random.default_rng(size)
    weights = rng.dirichlet(np.ones(size), 30).round(5)
    weights[::3] = 1 / size
    prices = np.exp(rng.uniform(-3, 7.5, (30, size))).round(2)
    budgets = rng.choice([5.0, 1000.0, 10_000.0, 250_000.0], 30)
    for case in zip(whole_shares(weights, prices, budgets), weights, prices, budgets):
        by_hand.assert_optimal_shares(*case)


def test_share_search_avoids_enumeration_for_near_zero_prices():
    weights = np.array([[0.4, 0.3, 0.3]])
    prices = np.array([[45, 2e-12, 1e-12]])
    actual = whole_shares(weights, prices, np.array([100.0]))
    assert actual[0, 0] == 1 and actual[0, 1:] @ [2e-12, 1e-12] == pytest.approx(55)


def test_splitting_share_search_at_memory_limit_preserves_result(monkeypatch):
    rng = np.random.default_rng(0)
    problems = (
        rng.dirichlet(np.ones(8), 50),
        rng.uniform(5, 900, (50, 8)),
        np.full(50, 1e4),
    )
    expected = whole_shares(*problems)
    monkeypatch.setattr(share_search, "MAX_CELLS", 10)
    np.testing.assert_array_equal(whole_shares(*problems), expected)


def test_single_portfolio_search_uses_bounded_chunks(monkeypatch):
    rng = np.random.default_rng(2)
    problems = (
        np.full((20, 12), 1 / 12),
        rng.uniform(5, 900, (20, 12)).round(2),
        np.full(20, 5e3),
    )
    original_complete = share_search._complete
    chunk_sizes = []

    def spy_complete(partials, *args):
        chunk_sizes.append(len(partials.owner) * (partials.shares.shape[1] > 0))
        return original_complete(partials, *args)

    for name, value in {
        "MAX_CELLS": 10,
        "LEAST_PIECE": 3,
        "_complete": spy_complete,
    }.items():
        monkeypatch.setattr(share_search, name, value)
    for case in zip(whole_shares(*problems), *problems):
        by_hand.assert_optimal_shares(*case)
    assert max(chunk_sizes) == 3


def test_share_count_overflow_returns_nan_only_for_affected_portfolios():
    prices = np.array([[2.0, 1e-300], [2.0, 1e-300], [2.0, 4.0]])
    weights = np.array([[0.5, 0.5], [1.0, 0.0], [0.5, 0.5]])
    actual = whole_shares(weights, prices, np.array([100.0, 1e12, 1e300]))
    np.testing.assert_array_equal(actual, [[np.nan] * 2, [5e11, 0], [np.nan] * 2])
