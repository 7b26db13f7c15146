"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Adding `v v^T` to `Q D Q^T` reduces to decomposing `D + z z^T`, where `z = Q^T v`. Its eigenvalues
are the roots of the secular equation `1 + sum(z^2 / (d - lambda)) = 0`, one above each `d` (Bunch,
Nielsen and Sorensen, 1978).
"""

import math
from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(float).eps

# A root converges in about six iterations. This limit gives full precision even with pure bisection.
MAX_SECULAR_ITERATIONS = 200


def _secular_distances(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve `1 + sum(weights / (poles - lambda)) = 0` and return `poles[j] - roots[i]` at `[i, j]`.

    Each root is stored as an offset from its nearest pole, which keeps tiny distances accurate.
    Each iteration solves an approximation that uses only the two neighbouring poles, and falls back
    to bisection if the result is outside the bracket.
    """
    num_poles = len(poles)
    pole_diffs = poles - poles[:, None]
    gaps = np.append(np.diff(poles), 4 * weights.sum())
    in_upper_half = 1 + (weights / (pole_diffs - gaps[:, None] / 2)).sum(axis=1) < 0
    shifted_poles = pole_diffs[np.arange(num_poles) + in_upper_half]
    is_below = np.tri(num_poles)
    left = np.where(in_upper_half, -gaps, 0)
    right = np.where(in_upper_half, 0, gaps)
    low = left / 2
    high = right / 2
    roots = (left + right) / 2
    for _ in range(MAX_SECULAR_ITERATIONS):
        distances = shifted_poles - roots[:, None]
        terms = weights / distances
        residual = 1 + terms.sum(axis=1)
        converged = np.abs(residual) <= 8 * EPSILON * (1 + np.abs(terms).sum(axis=1))
        if converged.all():
            break
        low = np.where(residual < 0, roots, low)
        high = np.where(residual > 0, roots, high)
        slopes = terms / distances
        left_term = (slopes * is_below).sum(axis=1) * (left - roots)
        right_term = (slopes * (1 - is_below)).sum(axis=1) * (right - roots)
        left_weight = left_term * (left - roots)
        right_weight = right_term * (right - roots)
        quadratic = residual - left_term - right_term
        linear = quadratic * (left + right) + left_weight + right_weight
        constant = left_weight * right + right_weight * left
        sqrt_discriminant = np.sqrt(np.abs(linear**2 - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            estimate = np.where(
                linear > 0,
                2 * constant / (linear + sqrt_discriminant),
                (linear - sqrt_discriminant) / (2 * quadratic),
            )
        estimate = np.where(
            (low < estimate) & (estimate < high), estimate, (low + high) / 2
        )
        roots = np.where(converged, roots, estimate)
    return distances


def _deflate(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, z: np.ndarray
) -> np.ndarray:
    """Return the indices of the eigenpairs changed by an update normalised to unit scale.

    An eigenpair is unchanged if its component of `z` is negligible. For repeated eigenvalues,
    Givens rotations first zero out all but the last component. Modifies `eigenvectors` and `z` in
    place.
    """
    tolerance = 8 * EPSILON
    active = np.flatnonzero(np.abs(z) > tolerance)
    tied = np.flatnonzero(np.diff(eigenvalues[active]) <= tolerance)
    for pair in map(list, zip(active[tied], active[tied + 1])):
        norm = math.hypot(*z[pair])
        sine, cosine = z[pair] / norm
        eigenvectors[:, pair] = eigenvectors[:, pair] @ [
            [cosine, sine],
            [-sine, cosine],
        ]
        z[pair] = 0, norm
    return np.delete(active, tied)


def rank_one_update(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues (ascending) and eigenvectors (columns) after adding `update update^T`."""
    if not (squared_norm := update @ update):
        return eigenvalues, eigenvectors
    scale = eigenvalues[-1] + squared_norm
    eigenvalues, eigenvectors, z = (
        eigenvalues / scale,
        eigenvectors.copy(),
        update @ eigenvectors / math.sqrt(scale),
    )
    if len(active := _deflate(eigenvalues, eigenvectors, z)):
        poles = eigenvalues[active]
        distances = _secular_distances(poles, np.square(z[active]))
        # Recompute the weights for which these roots are exact, so that the eigenvectors stay
        # orthogonal (Gu and Eisenstat, 1994).
        ratios = distances / (poles - poles[:, None] - np.eye(len(active)))
        rotation = np.copysign(np.sqrt(ratios.prod(axis=0)), z[active]) / distances
        rotation /= np.linalg.norm(rotation, axis=1, keepdims=True)
        eigenvalues[active], eigenvectors[:, active] = (
            poles - distances.diagonal(),
            eigenvectors[:, active] @ rotation.T,
        )
    order = np.argsort(eigenvalues, kind="stable")
    return scale * eigenvalues[order], eigenvectors[:, order]


@dataclass(frozen=True)
class Spectrum:
    """The count and mean of a set of points, and the eigenpairs of their centred scatter matrix."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> "Spectrum":
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    def with_points(self, points: np.ndarray) -> "Spectrum":
        """Return the spectrum updated with a batch of points, centred on the batch mean.

        QR decomposition preserves the batch's scatter matrix and leaves at most one row per
        dimension, so the number of updates does not grow with the batch size.
        """
        mean = points[0] + (points - points[0]).mean(axis=0)
        return self._with(len(points), mean, np.linalg.qr(points - mean, mode="r"))

    def with_spectrum(self, other: "Spectrum") -> "Spectrum":
        """Return the spectrum merged with `other`, using one rank-one update per eigenpair."""
        return self._with(
            other.count, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _with(self, count: int, mean: np.ndarray, updates: np.ndarray) -> "Spectrum":
        total_count = self.count + count
        mean_delta = mean - self.mean
        eigenvalues = self.values
        eigenvectors = self.vectors
        for update in [
            *updates,
            math.sqrt(self.count * count / total_count) * mean_delta,
        ]:
            eigenvalues, eigenvectors = rank_one_update(
                eigenvalues, eigenvectors, update
            )
        return Spectrum(
            total_count,
            self.mean + mean_delta * (count / total_count),
            eigenvalues,
            eigenvectors,
        )
