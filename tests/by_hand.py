"""Unoptimised reference implementations of the strategy that share no code with the library."""

import datetime as dt
import re
from functools import cache

import numpy as np
import pandas as pd


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def real_day(text: str) -> dt.date | None:
    try:
        return (
            dt.date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A)
            else None
        )
    except ValueError:
        return None


def parse_quotes(raw_quotes: pd.DataFrame) -> pd.DataFrame:
    quotes = raw_quotes.assign(date=raw_quotes["date"].map(real_day)).dropna(
        subset="date"
    )
    return quotes.rename(columns={"tickr": "ticker"}).sort_values(
        ["ticker", "date", "close"]
    )


@cache
def history(folder: str) -> pd.DataFrame:
    return parse_quotes(table(folder, "quotes_history"))


def pivot_closes(quotes: pd.DataFrame, agg_func: str) -> pd.DataFrame:
    """Pivot valid closes by date and ticker, aggregating duplicates with 'sum' or 'max'."""
    valid_quotes = quotes[np.isfinite(quotes.close) & (quotes.close > 0)]
    return valid_quotes.groupby(["date", "ticker"]).close.agg(agg_func).unstack()


def compute_ticker_returns(folder: str) -> pd.DataFrame:
    """Compute returns by date and ticker, relative to each ticker's previous available price."""
    prices = pivot_closes(history(folder), "max")
    return prices / prices.ffill().shift() - 1


def compute_unit_vectors(folder: str) -> pd.DataFrame:
    returns = compute_ticker_returns(folder)
    returns = returns.loc[:, (returns.count() >= 40) & (returns.nunique() > 1)]
    centred = (returns - returns.mean()).fillna(0)
    return (centred / np.linalg.norm(centred, axis=0)).T


def momentum(closes: np.ndarray, min_rows: int = 40) -> float | None:
    if len(closes) < min_rows or not (np.isfinite(closes) & (closes > 0)).all():
        return None
    if np.ptp(closes) == 0:
        return 0.0
    (sxx, sxy), (_, syy) = np.cov(np.arange(len(closes)), np.log(closes / closes[0]))
    return 100 * np.expm1(252 * sxy / sxx) * sxy * sxy / (sxx * syy)


class Market:
    """A market snapshot as of the latest date in a quote history."""

    def __init__(self, quotes: pd.DataFrame, members: pd.DataFrame) -> None:
        self.as_of = quotes.date.max()
        self.cells = pivot_closes(quotes, "sum")
        self.prices = self.cells.ffill().iloc[-1]
        self.members = members.groupby("universe_id").ticker.agg(set)
        self.scores = {
            ticker: momentum(ticker_quotes.close.to_numpy()[-125:])
            for ticker, ticker_quotes in quotes.groupby("ticker")
            if ticker_quotes.date.iloc[-1] == self.as_of
        }

    @classmethod
    def of(cls, folder: str) -> "Market":
        return cls(history(folder), table(folder, "universe_members"))

    def picks(self, universe_id: int, size: int = 10) -> list[str]:
        candidates = self.members.get(universe_id, set()) & self.scores.keys()
        ranked = sorted(
            candidates,
            key=lambda t: (self.scores[t] is None, -(self.scores[t] or 0), t),
        )
        return ranked[:size]

    def model(self, tickers: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        prices = self.cells.reindex(columns=tickers).dropna(how="all").ffill()
        returns = prices / prices.shift() - 1
        if returns.count().min() < 2:
            return None
        eigvals, eigvecs = np.linalg.eigh(252 * returns.cov())
        return (
            252 * returns.mean().to_numpy(),
            eigvecs @ np.diag(eigvals.clip(1e-6)) @ eigvecs.T,
        )


def load_eligible_accounts(folder: str) -> pd.DataFrame:
    """Load accounts eligible for a target portfolio. Arrow dtypes keep null distinct from NaN."""
    accounts = pd.read_parquet(f"{folder}/accounts.parquet", dtype_backend="pyarrow")
    accounts = accounts.fillna(
        {"portfolio_size": 10, "portfolio_value": 1e4, "trading_blocked": False}
    )
    budget = accounts.portfolio_value.to_numpy(float)
    is_valid = (accounts.portfolio_size > 0) & np.isfinite(budget) & (budget > 0)
    return accounts[is_valid & ~accounts.trading_blocked].dropna(subset="universe_id")


def sharpe_cost(
    weights: np.ndarray, mu: np.ndarray, cov: np.ndarray, gamma: float
) -> np.ndarray:
    risk = np.sqrt(((weights @ cov) * weights).sum(axis=-1))
    return gamma * (weights**2).sum(axis=-1) - (weights @ mu - 0.02) / risk


def refine_weights(
    weights: np.ndarray, mu: np.ndarray, cov: np.ndarray, gamma: float
) -> np.ndarray:
    """Run a greedy local search over small pairwise weight transfers until the cost converges."""
    weights, identity = weights / weights.sum(), np.eye(len(weights))
    while True:
        step_sizes = np.minimum(weights, np.logspace(-3, -8, 6)[:, None])
        deltas = (identity[None] - identity[:, None]) * step_sizes[:, :, None, None]
        candidates = weights + deltas.reshape(-1, len(weights))
        costs = sharpe_cost(candidates, mu, cov, gamma)
        if not costs.min() < costs[0] - 1e-13 * (1 + abs(costs[0])):
            return weights
        weights = candidates[costs.argmin()]


def assert_optimal_weights(
    weights: np.ndarray, mu: np.ndarray, cov: np.ndarray, gamma: float
) -> None:
    assert (weights >= 0).all() and abs(weights.sum() - 1) < 0.002
    optimum = refine_weights(weights, mu, cov, gamma)
    uniform = np.full(len(mu), 1 / len(mu))
    assert np.abs(optimum - weights).max() < 5e-4
    assert (
        sharpe_cost(optimum, mu, cov, gamma)
        <= sharpe_cost(uniform, mu, cov, gamma) + 1e-9
    )


def allocation_error(
    shares: np.ndarray, weights: np.ndarray, prices: np.ndarray, budget: float
) -> np.ndarray:
    return (
        np.abs(weights * budget - shares * prices).sum(axis=-1)
        + budget
        - shares @ prices
    )


def min_allocation_error(
    weights: np.ndarray, prices: np.ndarray, budget: float
) -> float:
    """Find the exact minimum: round shares up, then solve a knapsack to recover the overspend."""
    scale = next(
        s
        for s in (100, 10_000)
        if np.allclose(s * prices, np.rint(s * prices), 0, 1e-6)
    )
    targets = weights * budget
    scaled_prices = np.rint(scale * prices).astype(int)
    shares = np.minimum(np.ceil(targets / prices), budget // prices).astype(int)
    overspend = max(shares @ scaled_prices - int(scale * budget + 1e-6), 0)
    min_costs = np.r_[0, np.full(overspend, np.inf)]

    def apply_sale(costs: np.ndarray, proceeds: int, cost: float) -> np.ndarray:
        return (
            np.r_[np.full(min(proceeds, overspend), costs[0]), costs][: overspend + 1]
            + cost
        )

    for count, price, scaled_price, target in zip(
        shares, prices, scaled_prices, targets
    ):
        if count:
            first_cost = 2 * (min(target, count * price) - (count - 1) * price)
            sale_costs = apply_sale(min_costs, scaled_price, first_cost)
            remaining = count - 1
            lot = 1
            while remaining:
                lot = min(lot, remaining)
                sale_costs = np.minimum(
                    sale_costs,
                    apply_sale(sale_costs, lot * scaled_price, 2 * lot * price),
                )
                remaining, lot = remaining - lot, 2 * lot
            min_costs = np.minimum(min_costs, sale_costs)
    return allocation_error(shares, weights, prices, budget) + min_costs[-1]


def assert_optimal_shares(
    shares: np.ndarray, weights: np.ndarray, prices: np.ndarray, budget: float
) -> None:
    assert (shares >= 0).all() and (shares[weights == 0] == 0).all()
    assert shares @ prices <= budget * (1 + 1e-12)
    min_error = min_allocation_error(weights, prices, budget)
    optimality_gap = allocation_error(shares, weights, prices, budget) - min_error
    assert -1e-9 * budget <= optimality_gap <= 1e-4 * budget


def assert_valid_target_portfolio(
    portfolio: pd.DataFrame, market: Market, expected_tickers: list[str], budget: float
) -> None:
    """Check one portfolio's `ticker`, `status`, `weight`, `price` and `allocation` columns."""
    assert sorted(portfolio.ticker) == sorted(expected_tickers)
    np.testing.assert_allclose(portfolio.price, market.prices.reindex(portfolio.ticker))
    model = market.model(list(portfolio.ticker))
    assert set(portfolio.status) == {"ok" if model else "failed"}
    if model is None:
        assert portfolio.weight.isna().all() and portfolio.allocation.isna().all()
        return
    weights = portfolio.weight.to_numpy()
    assert_optimal_weights(weights, *model, gamma=1)
    assert_optimal_shares(
        portfolio.allocation.to_numpy(), weights, portfolio.price.to_numpy(), budget
    )
