"""Discrete allocation: the integer share counts closest to target weights, for a portfolio batch.

The error of an allocation x is sum(|target - price * x|) plus the unspent budget. This equals a
constant minus twice sum(min(price * x, target)), the "on-target" value. Minimising the error is
therefore a knapsack problem: maximise the on-target value within the budget. Rounding down often
misses the optimum, which may underweight cheap tickers to afford one more expensive share.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

# Tolerances on the on-target value, as fractions of the budget. Twice their sum bounds the
# optimality gap of the error at less than 0.0001 of the budget.
PRUNING_LOSS = 2e-5
MERGING_LOSS = 0.5e-5
LAST_CENT_LOSS = 2.2e-5

# Fraction of the budget by which a purchase that fits exactly may exceed it in floating point.
FLOAT_SLACK = 1e-13

# The smallest share count that overflows a bigint.
UNCOUNTABLE = 2.0**63

# A batch whose search would exceed MAX_CELLS elements is split in half. A single portfolio is
# searched depth-first, in chunks of MAX_CELLS elements but at least LEAST_PIECE partials.
MAX_CELLS, LEAST_PIECE = 4_000_000, 1024


class _Partials(NamedTuple):
    """Partial allocations, with share counts fixed for the most expensive tickers only."""

    owner: np.ndarray
    cash: np.ndarray
    on_target: np.ndarray
    shares: np.ndarray

    def take(self, rows: np.ndarray) -> "_Partials":
        return self._make(field[rows] for field in self)


def whole_shares(
    weights: np.ndarray, prices: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Return share counts of shape (portfolios, tickers) that stay within each budget.

    A portfolio's result is NaN if any of its target share counts would overflow a bigint.
    """
    price_order = np.argsort(-prices, axis=1, kind="stable")
    targets = np.take_along_axis(weights, price_order, axis=1) * budgets[:, None]
    prices, shares = np.take_along_axis(prices, price_order, axis=1), np.full(
        prices.shape, np.nan
    )
    # Overflow is safe to ignore: an infinite quotient still compares correctly.
    with np.errstate(over="ignore"):
        in_range = (targets / prices < UNCOUNTABLE).all(axis=1)
        shares[in_range] = _branch_and_bound(
            targets[in_range], prices[in_range], budgets[in_range]
        )
    return np.take_along_axis(shares, np.argsort(price_order, axis=1), axis=1)


def _branch_and_bound(
    targets: np.ndarray, prices: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Run branch and bound one ticker at a time, vectorised across portfolios."""
    n_portfolios, n_tickers = prices.shape
    cash = budgets * (1 + FLOAT_SLACK)
    max_shares = np.minimum(np.ceil(targets / prices), np.floor(cash[:, None] / prices))
    targets = np.minimum(targets, max_shares * prices)
    best_shares = np.zeros_like(prices)
    best_score = np.full(n_portfolios, -np.inf)
    pending = [
        lambda: _Partials(
            np.arange(n_portfolios),
            cash,
            np.zeros(n_portfolios),
            np.zeros((n_portfolios, 0)),
        )
    ]

    while pending:
        partials = pending.pop()()
        ticker = partials.shares.shape[1]
        greedy_shares, gain, cash_left, bound = _complete(
            partials, targets[:, ticker:], prices[:, ticker:]
        )
        budget = budgets[partials.owner]
        # Spending the entire budget can overshoot in floating point, so such an allocation is
        # penalised and only wins if it is clearly better.
        exhausts_budget = cash_left < 2 * FLOAT_SLACK * budget
        score = (
            _budget_fraction(partials.on_target + gain, budget)
            - exhausts_budget * LAST_CENT_LOSS
        )
        improves = score > best_score[partials.owner]
        np.maximum.at(best_score, partials.owner, score)
        is_best = improves & (score == best_score[partials.owner])
        best_shares[partials.owner[is_best]] = np.hstack(
            [partials.shares[is_best], greedy_shares[is_best]]
        )

        can_improve = (
            _budget_fraction(partials.on_target + bound, budget)
            > best_score[partials.owner] + PRUNING_LOSS
        )
        # Once only very cheap tickers remain, the greedy solution is already within tolerance.
        can_improve &= (
            prices[:, ticker:].sum(axis=1)[partials.owner] > PRUNING_LOSS * budget
        )
        partials = _prune_dominated(
            partials.take(can_improve), budgets, MERGING_LOSS / n_tickers
        )
        if ticker == n_tickers - 1 or not len(partials.owner):
            continue

        # Reserving more cash than the cheaper tickers can use never improves the result.
        price = prices[partials.owner, ticker]
        usable_cash = np.vecdot(max_shares[:, ticker + 1 :], prices[:, ticker + 1 :])[
            partials.owner
        ]
        high = np.clip(
            np.floor(partials.cash / price), 0, max_shares[partials.owner, ticker]
        )
        low = np.clip(np.floor((partials.cash - usable_cash) / price), 0, high)
        choices = (high - low + 1).astype(np.int64)
        if n_portfolios > 1 and choices.sum() * n_tickers > MAX_CELLS:
            halves = np.array_split(np.arange(n_portfolios), 2)
            return np.vstack(
                [_branch_and_bound(targets[h], prices[h], budgets[h]) for h in halves]
            )
        chunk_size = max(MAX_CELLS // n_tickers, LEAST_PIECE)
        pending += _expand_branches(
            partials, high, choices, price, targets[partials.owner, ticker], chunk_size
        )[::-1]
    return best_shares


def _expand_branches(
    partials: _Partials,
    high: np.ndarray,
    choices: np.ndarray,
    price: np.ndarray,
    target: np.ndarray,
    chunk_size: int,
) -> list[Callable[[], _Partials]]:
    """Branch each partial on `choices` share counts from `high` down, in lazily built chunks."""
    end_offsets = choices.cumsum()

    def build_chunk(start: int) -> _Partials:
        branch = np.arange(start, min(start + chunk_size, end_offsets[-1]))
        parent = np.searchsorted(end_offsets, branch, side="right")
        quantity = high[parent] - (branch - (end_offsets - choices)[parent])
        cost = quantity * price[parent]
        return _Partials(
            partials.owner[parent],
            partials.cash[parent] - cost,
            partials.on_target[parent] + np.minimum(cost, target[parent]),
            np.column_stack([partials.shares[parent], quantity]),
        )

    return [
        partial(build_chunk, start) for start in range(0, end_offsets[-1], chunk_size)
    ]


def _complete(partials: _Partials, targets: np.ndarray, prices: np.ndarray) -> tuple:
    """Greedily allocate each partial's cash to the remaining tickers.

    Returns the share counts, the on-target value they add, the remaining cash, and an upper bound
    on the added value from the fractional-share relaxation.
    """
    owner = partials.owner
    rows = np.arange(len(partials.owner))
    floor_shares = np.floor(targets / prices)
    shortfall = np.maximum(targets - floor_shares * prices, 0)
    shares = floor_shares[owner]
    cash_left = partials.cash.copy()
    for ticker in range(prices.shape[1]):
        price = prices[owner, ticker]
        shares[:, ticker] = np.clip(np.floor(cash_left / price), 0, shares[:, ticker])
        cash_left -= shares[:, ticker] * price

    gain = partials.cash - cash_left
    bound = np.minimum(partials.cash, np.vecdot(floor_shares, prices)[owner])
    spare_cash = partials.cash - bound
    for next_tickers in np.argsort(-shortfall / prices, axis=1, kind="stable").T:
        ticker = next_tickers[owner]
        price = prices[owner, ticker]
        marginal_gain = shortfall[owner, ticker]
        round_up = (marginal_gain > 0) & (price <= cash_left)
        shares[rows, ticker] += round_up
        gain = gain + round_up * marginal_gain
        cash_left = cash_left - round_up * price
        bound = bound + np.clip(spare_cash / price, 0, 1) * marginal_gain
        spare_cash = spare_cash - price
    return shares, gain, cash_left, bound


def _prune_dominated(
    partials: _Partials, budgets: np.ndarray, resolution: float
) -> _Partials:
    """Drop partials for which another in the portfolio has at least as much cash and value.

    On-target values are compared in buckets of `resolution`, a fraction of the budget.
    """
    budget = budgets[partials.owner]
    cash_order = np.lexsort((-_budget_fraction(partials.cash, budget), partials.owner))
    value_bucket = (_budget_fraction(partials.on_target, budget) / resolution).astype(
        np.int64
    )
    running_max = np.maximum.accumulate(
        ((partials.owner << 40) + value_bucket)[cash_order]
    )
    return partials.take(cash_order[np.diff(running_max, prepend=-1) > 0])


def _budget_fraction(amount: np.ndarray, budget: np.ndarray) -> np.ndarray:
    """Return `amount` as a fraction of `budget`, rounded so that float noise cannot break ties."""
    return (amount / budget).round(10)
