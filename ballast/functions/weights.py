"""Long-only weight optimisation (Markowitz 1952, Sharpe 1966) for a batch of portfolios.

Vectors have shape (portfolios, tickers) and matrices (portfolios, tickers, tickers). One bad close
can make a ticker a billion times as volatile as the others, so every step scales each weight by
its risk. The result is NaN for any portfolio whose optimality cannot be confirmed.
"""

from typing import NamedTuple

import numpy as np

# Covariance matrices can be indefinite with unequal date ranges, and singular with constant prices.
EIGENVALUE_FLOOR = 1e-6

# Above this variance, rounding error would dominate the small eigenvalues of a matrix.
WILD_VARIANCE = 1e4

# Thresholds on the relative cost reduction. A gain below NOISE_GAIN can be masked by numerical
# noise, and a gain below NO_GAIN is treated as zero.
NOISE_GAIN, NO_GAIN = 1e-9, 1e-13

# Maximum number of Newton steps before a descent counts as failed. Few need more than 40.
MAX_STEPS = 2000


def build_risk_matrix(flat_cov: np.ndarray) -> np.ndarray:
    """Reshape flattened covariances to square matrices with eigenvalues clipped to the floor."""

    def clip_eigenvalues(
        matrix: np.ndarray, eigvals: np.ndarray, eigvecs: np.ndarray
    ) -> np.ndarray:
        return (
            matrix
            + (eigvecs * np.maximum(EIGENVALUE_FLOOR - eigvals, 0)[:, None])
            @ eigvecs.mT
        )

    n_tickers = round(flat_cov.shape[1] ** 0.5)
    risk = flat_cov.reshape(-1, n_tickers, n_tickers)
    eigvals, eigvecs = np.linalg.eigh(risk)
    ill_scaled = eigvals[:, -1] > WILD_VARIANCE
    eigvals[ill_scaled[:, None] & (eigvals > -1e-10 * eigvals[:, -1:])] = np.inf
    risk = clip_eigenvalues(risk, eigvals, eigvecs)
    if ill_scaled.any():
        # The small eigenvalues of S map to the large ones of inv(S + I), which a scaled inversion
        # computes accurately. The diagonal jitter covers rounding error in the extreme variances.
        jittered = risk[ill_scaled] * (1 + 1e-12 * np.eye(n_tickers))
        scale = np.sqrt(jittered.diagonal(axis1=1, axis2=2) + 1)
        scale = scale[:, :, None] * scale[:, None]
        inv_eigvals, eigvecs = np.linalg.eigh(
            np.linalg.inv((jittered + np.eye(n_tickers)) / scale) / scale
        )
        eigvals = 1 / np.where(np.abs(inv_eigvals) < 1e-12, 1e-12, inv_eigvals) - 1
        risk[ill_scaled] = clip_eigenvalues(jittered, eigvals, eigvecs)
    return risk


def portfolio_variance(weights: np.ndarray, risk: np.ndarray) -> np.ndarray:
    """Return the variance w'Sw of each portfolio."""
    return np.vecdot(weights, np.matvec(risk, weights))


def maximise_sharpe(
    excess_returns: np.ndarray, risk: np.ndarray, gamma: np.ndarray
) -> np.ndarray:
    """Find a local minimum of gamma * sum(w^2) - Sharpe ratio, descending from equal weights."""
    objective = _PenalisedSharpeObjective(excess_returns, risk, gamma[:, None])
    ones = np.ones_like(excess_returns)
    return _active_set_descent(
        objective,
        _projected_gradient_descent(objective, ones / excess_returns.shape[1]),
        ones > 0,
    )


def minimise_volatility(
    mu: np.ndarray, risk: np.ndarray, return_level: np.ndarray
) -> np.ndarray:
    """Find the minimum-volatility weights that meet a target return.

    The target is min(mu) + return_level * (max(mu) - min(mu)).
    """
    inv_var_weights = _normalise_weights(1 / risk.diagonal(axis1=1, axis2=2))
    weights = _active_set_descent(
        _VarianceObjective(risk, np.zeros_like(mu)),
        inv_var_weights,
        inv_var_weights > 0,
    )

    shortfall = mu.max(axis=1, keepdims=True) - mu
    shortfall /= np.maximum(shortfall.max(axis=1, keepdims=True), np.finfo(float).tiny)
    surplus = 1 - return_level[:, None] - shortfall
    is_binding = np.vecdot(weights, surplus) < 0

    # Where the minimum-variance portfolio misses the target, the return constraint is binding:
    # start from weights that meet it exactly, and descend while holding the return fixed.
    surplus = surplus[is_binding]
    total_surplus, total_deficit = (
        np.maximum(side, 0).sum(axis=1)[:, None] for side in (surplus, -surplus)
    )
    start = _normalise_weights(np.where(surplus < 0, total_surplus, total_deficit))
    weights[is_binding] = _active_set_descent(
        _VarianceObjective(risk[is_binding], surplus), start, start > 0
    )
    return weights


def _normalise_weights(w: np.ndarray) -> np.ndarray:
    return w / w.sum(axis=1, keepdims=True)


def _relative_variances(w: np.ndarray, risk: np.ndarray) -> np.ndarray:
    """Return each ticker's variance divided by the portfolio variance."""
    return risk.diagonal(axis1=1, axis2=2) / portfolio_variance(w, risk)[:, None]


class _Surroundings(NamedTuple):
    """Local quadratic model of an objective, with the equality constraints a step must satisfy."""

    gradient: np.ndarray
    hessian: np.ndarray
    conserved: np.ndarray

    def scaled(self, scale: np.ndarray, magnitude: np.ndarray) -> "_Surroundings":
        """Rescale the model for weights multiplied by `scale` and cost divided by `magnitude`."""
        constraints = self.conserved / scale[:, None]
        gradient_scale = 1 / (scale * magnitude[:, None])
        constraints /= (
            np.abs(constraints).max(axis=2, keepdims=True) + np.finfo(float).tiny
        )
        hessian = self.hessian * gradient_scale[:, :, None] / scale[:, None]
        return _Surroundings(self.gradient * gradient_scale, hessian, constraints)


class _VarianceObjective(NamedTuple):
    risk: np.ndarray
    surplus: np.ndarray

    def cost(self, w: np.ndarray) -> np.ndarray:
        return portfolio_variance(w, self.risk)

    magnitude = cost

    def units(self, w: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(_relative_variances(w, self.risk), 1))

    def around(self, w: np.ndarray) -> _Surroundings:
        constraints = np.stack([np.ones_like(w), self.surplus], axis=1)
        return _Surroundings(2 * np.matvec(self.risk, w), 2 * self.risk, constraints)


class _PenalisedSharpeObjective(NamedTuple):
    """L2-penalised negative Sharpe ratio of w / sum(w).

    The sum is unconstrained, so a step can exchange equal amounts of risk between tickers.
    """

    excess: np.ndarray
    risk: np.ndarray
    gamma: np.ndarray

    def cost(self, w: np.ndarray) -> np.ndarray:
        return np.vecdot(
            w,
            self.gamma * w
            - self.excess / np.sqrt(portfolio_variance(w, self.risk))[:, None],
        )

    def magnitude(self, w: np.ndarray) -> np.ndarray:
        return 1 + np.abs(self.cost(w))

    def units(self, w: np.ndarray) -> np.ndarray:
        return np.sqrt(_relative_variances(w, self.risk) + self.gamma)

    def gradient(self, w: np.ndarray) -> np.ndarray:
        sharpe, scaled_excess, beta, _ = self._terms(w)
        return (
            2 * self.gamma * (w - np.vecdot(w, w)[:, None])
            - scaled_excess
            + sharpe * beta
        )

    def around(self, w: np.ndarray) -> _Surroundings:
        sharpe, scaled_excess, beta, total_variance = self._terms(w)
        # Where the Sharpe ratio dominates the penalty, fix the return and minimise the variance.
        # That is nearly quadratic and converges in one step, whereas the ratio has a narrow peak.
        sharpe_dominates = sharpe > 0.1 + 100 * self.gamma * np.vecdot(w, w)[:, None]
        constraints = np.where(sharpe_dominates, self.excess, self.units(w))
        half_hessian = (~sharpe_dominates * (scaled_excess - 1.5 * sharpe * beta))[
            :, :, None
        ] * beta[:, None, :]
        half_hessian += (self.gamma * (3 * np.vecdot(w, w)[:, None] - 4 * w))[:, None]
        half_hessian += self.gamma[:, None] * np.eye(w.shape[1])
        hessian = (
            half_hessian
            + half_hessian.mT
            + (sharpe / total_variance)[:, None] * self.risk
        )
        return _Surroundings(self.gradient(w), hessian, constraints[:, None])

    def _terms(self, w: np.ndarray) -> tuple[np.ndarray, ...]:
        covariances = np.matvec(self.risk, w)
        total_variance = np.vecdot(w, covariances)[:, None]
        scaled_excess = self.excess / np.sqrt(total_variance)
        return (
            np.vecdot(w, scaled_excess)[:, None],
            scaled_excess,
            covariances / total_variance,
            total_variance,
        )


_Objective = _VarianceObjective | _PenalisedSharpeObjective


def _select_rows(batch: NamedTuple, rows: np.ndarray) -> NamedTuple:
    return batch._make(field[rows] for field in batch)


def _projected_gradient_descent(
    objective: _PenalisedSharpeObjective, w: np.ndarray, steps: int = 20
) -> np.ndarray:
    """Find most zero weights with cheap projected gradient steps, to reduce the Newton steps."""
    step_size = np.full((len(w), 1), 0.05)
    cost = objective.cost(w)
    for _ in range(steps):
        trial = w - step_size * objective.gradient(w)
        trial -= trial.max(axis=1, keepdims=True)
        shifts = (np.sort(trial)[:, ::-1].cumsum(axis=1) - 1) / np.arange(
            1, w.shape[1] + 1
        )
        trial = np.maximum(trial - shifts.max(axis=1, keepdims=True), 0)
        trial_cost = objective.cost(trial)
        improved = (trial_cost < cost)[:, None]
        w = np.where(improved, trial, w)
        cost = np.fmin(trial_cost, cost)
        step_size *= np.where(improved, 1.5, 0.3)
    return w


def _active_set_descent(
    objective: _Objective, start: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Run active-set Newton descent over w >= 0; any number of tickers may enter or leave per step.

    A portfolio has converged when a step over its free tickers predicts no gain and no other
    `eligible` ticker would lower the cost. Entering tickers that yield no gain in three consecutive
    retries are treated as numerical noise.
    """
    weights = start.copy()
    solution = np.full_like(start, np.nan)
    free = start > 0
    stall_count = np.zeros(len(start), int)
    rows = np.flatnonzero(np.isfinite(objective.cost(start)))
    for _ in range(MAX_STEPS):
        if not len(rows):
            break
        weights[rows], still_free, candidates, gain = _active_set_step(
            _select_rows(objective, rows), weights[rows], free[rows]
        )
        entering = candidates & eligible[rows] & ~still_free
        free[rows] = still_free | entering
        stall_count[rows] = np.where(gain < NO_GAIN, stall_count[rows] + 1, 0)
        converged = stall_count[rows] >= np.where(entering.any(axis=1), 4, 1)
        solution[rows[converged]] = weights[rows[converged]]
        rows = rows[~converged & np.isfinite(weights[rows]).all(axis=1)]
    return solution


def _active_set_step(
    objective: _Objective, w: np.ndarray, free: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Take the better of a truncated Newton step and a full one.

    The truncated step stops when the first weight reaches zero. The full step drops every ticker
    whose weight would go negative.

    Returns the new weights, masks of the tickers still free and of the candidates to enter, and
    the predicted gain.
    """
    scale = objective.units(w)
    model = _convexify(objective.around(w).scaled(scale, objective.magnitude(w)), free)
    x = w * scale
    direction, free, marginal_gain = _newton_direction(
        model, x, free, droppable=x < 1e-12
    )
    gain = -np.vecdot(model.gradient, direction)
    next_w, leaving = _line_search(objective, w, direction / scale, gain)
    still_free = free & ~leaving

    rows = np.flatnonzero(leaving.any(axis=1))
    full_step, full_free, _ = _newton_direction(
        _select_rows(model, rows), x[rows], free[rows], droppable=free[rows]
    )
    feasible = (
        np.abs(np.matvec(model.conserved[rows], full_step)).max(axis=1, initial=0)
        < 1e-12
    )
    rows = rows[feasible]
    full_step = full_step[feasible]
    full_free = full_free[feasible]
    full_w = _normalise_weights(
        np.maximum(x[rows] + full_step, 0) * full_free / scale[rows]
    )
    improved = _select_rows(objective, rows).cost(full_w) < _select_rows(
        objective, rows
    ).cost(next_w[rows])
    next_w[rows[improved]], still_free[rows[improved]] = (
        full_w[improved],
        full_free[improved],
    )
    # Do not add tickers while steps are being truncated, as that would shorten them further.
    truncated = leaving.any(axis=1) & (gain > NO_GAIN)
    return next_w, still_free, (marginal_gain > 1e-9) & ~truncated[:, None], gain


def _convexify(model: _Surroundings, free: np.ndarray) -> _Surroundings:
    """Make the curvature over the `free` tickers positive, so that the Newton step descends."""
    free_constraints = model.conserved * free[:, None]
    identity = np.eye(free.shape[1])
    pinv_t = np.linalg.solve(
        free_constraints @ free_constraints.mT
        + 1e-14 * np.eye(free_constraints.shape[1]),
        free_constraints,
    )
    projector = identity * free[:, None] - free_constraints.mT @ pinv_t
    eigvals, eigvecs = np.linalg.eigh(
        projector @ model.hessian @ projector + identity - projector
    )
    positive_eigvals = np.maximum(np.abs(eigvals), 1e-12)
    # The gradient vanishes at a saddle point, so force a small step along negative curvature.
    slope = np.vecmat(model.gradient, eigvecs)
    perturbation = np.copysign(
        np.maximum(0.05 * positive_eigvals - np.abs(slope), 0), slope
    ) * (eigvals < -1e-8)
    hessian = (
        model.hessian + (eigvecs * (positive_eigvals - eigvals)[:, None]) @ eigvecs.mT
    )
    return model._replace(
        gradient=model.gradient + np.matvec(eigvecs, perturbation), hessian=hessian
    )


def _newton_direction(
    model: _Surroundings, x: np.ndarray, free: np.ndarray, droppable: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Solve for the Newton step over `free` weights, zeroing `droppable` ones that go negative.

    Returns the step, a mask of the tickers still free, and the marginal cost reduction from adding
    each of the other tickers.
    """
    n_tickers = x.shape[1]
    n_constraints = model.conserved.shape[1]
    regulariser = np.broadcast_to(
        -1e-18 * np.eye(n_constraints), (len(x), n_constraints, n_constraints)
    )
    kkt_matrix = np.block(
        [[model.hessian, model.conserved.mT], [model.conserved, regulariser]]
    )
    solution = np.zeros((len(x), n_tickers + n_constraints))
    free = free.copy()
    rows = np.arange(len(x))
    while len(rows):
        kkt_mask = np.pad(
            free[rows], ((0, 0), (0, n_constraints)), constant_values=True
        )
        lhs = np.where(
            kkt_mask[:, :, None], kkt_matrix[rows], np.eye(n_tickers + n_constraints)
        )
        rhs = np.pad(
            np.where(free[rows], -model.gradient[rows], -x[rows]),
            ((0, 0), (0, n_constraints)),
        )
        solution[rows] = _solve_linear_systems(lhs, rhs)
        goes_negative = (
            free[rows]
            & droppable[rows]
            & (x[rows] + solution[rows, :n_tickers] < -1e-13)
        )
        free[rows] &= ~goes_negative
        rows = rows[goes_negative.any(axis=1)]
    marginal_gain = -model.gradient - np.matvec(kkt_matrix[:, :n_tickers], solution)
    return solution[:, :n_tickers], free, marginal_gain


def _solve_linear_systems(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:
        # The two equality constraints are linearly dependent over the remaining tickers.
        return np.matvec(np.linalg.pinv(lhs), rhs)


def _line_search(
    objective: _Objective, w: np.ndarray, direction: np.ndarray, gain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backtrack along `direction`; return the new weights and a mask of those that reached zero."""
    max_step = np.divide(
        w, -direction, out=np.full_like(w, np.inf), where=(direction < 0) & (w > 0)
    )
    step_size = np.minimum(max_step.min(axis=1), 1)
    rows = np.arange(len(w))
    cost = objective.cost(w)
    while len(rows := rows[step_size[rows] * gain[rows] > NOISE_GAIN]):
        trial = _normalise_weights(
            np.maximum(w[rows] + step_size[rows, None] * direction[rows], 0)
        )
        rows = rows[_select_rows(objective, rows).cost(trial) > cost[rows]]
        step_size[rows] /= 2
    leaving = max_step <= step_size[:, None]
    return (
        _normalise_weights(
            np.where(leaving, 0, np.maximum(w + step_size[:, None] * direction, 0))
        ),
        leaving,
    )
