"""Distributed ridge (L2-regularised) logistic regression that fits several models at once.

Each Newton step is one pass over the table. Tasks sum the loss, gradient and Hessian of their rows,
and only the totals are collected, so the collected size depends only on the number of features.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ballast.llm.batches import pack_rows, release_memory, unpack_rows

ROWS_PER_CHUNK = 1024

# A solver has converged when its next step is expected to lower the cost by less than about this.
TOLERANCE = 1e-6

INTERCEPT_PENALTY = 1e-3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def log_losses(log_odds: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, log_odds) - targets * log_odds


def margins(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the log-odds for each row of `features`. The last weight is the intercept."""
    # Avoid a matrix product, whose rounding would depend on a row's position in its batch.
    return (features * weights[:-1]).sum(axis=1) + weights[-1]


@dataclass(frozen=True)
class TrainingExamples:
    """Rows of `features`, their `targets` in [0, 1], and their sample weights (`times`)."""

    features: np.ndarray
    targets: np.ndarray
    times: np.ndarray | float = 1.0

    def measure(self, weights: np.ndarray) -> np.ndarray:
        """Return the loss, gradient and lower triangle of the Hessian at `weights`, concatenated."""
        design = np.column_stack([self.features, np.ones(len(self.features))])
        log_odds = design @ weights
        probabilities = sigmoid(log_odds)
        loss = np.sum(self.times * log_losses(log_odds, self.targets))
        gradient = design.T @ (self.times * (probabilities - self.targets))
        design *= np.sqrt(self.times * probabilities * (1 - probabilities))[:, None]
        hessian_tril = (design.T @ design)[np.tri(len(weights), dtype=bool)]
        return np.concatenate([[loss], gradient, hessian_tril])


def sum_over_chunks(
    df: DataFrame,
    chunk_fn: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    sizes: Sequence[int],
) -> list[np.ndarray]:
    """Sum the vectors, of the given `sizes`, that `chunk_fn` returns for each chunk of `df`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((1, size)) for size in sizes]
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_CHUNK):
                for total, vector in zip(
                    sums, chunk_fn(batch.slice(start, ROWS_PER_CHUNK))
                ):
                    total += vector
        for index, total in enumerate(sums):
            yield pa.record_batch({"number": [index], "sums": pack_rows(total)})
        release_memory()

    def merge_partials(partials: pa.Table) -> pa.Table:
        index = partials["number"][0].as_py()
        # Sort so that rounding does not depend on the order in which the partial sums arrive.
        terms = np.sort(unpack_rows(partials["sums"], np.float64, sizes[index]), axis=0)
        return pa.table(
            {"number": [index], "sums": pack_rows(terms.sum(axis=0, keepdims=True))}
        )

    sums_df = df.mapInArrow(sum_partition, "number long, sums binary")
    if df.rdd.getNumPartitions() > 1:
        sums_df = sums_df.groupBy("number").applyInArrow(merge_partials, sums_df.schema)
    totals = {index: np.frombuffer(sums) for index, sums in sums_df.collect()}
    return [totals.get(index, np.zeros(size)) for index, size in enumerate(sizes)]


class _NewtonSolver:
    """Damped Newton solver. `trial` is evaluated next; a step that raises the cost is halved."""

    def __init__(self, penalty: float, start: np.ndarray) -> None:
        self.ridge = np.append(np.full(len(start) - 1, penalty), INTERCEPT_PENALTY)
        self.weights = self.trial = start
        self.cost = self.promise = math.inf

    def advance(self, stats: np.ndarray) -> None:
        num_weights = len(self.trial)
        (loss,), gradient, hessian_tril = np.split(stats, [1, 1 + num_weights])
        cost = loss + self.ridge @ self.trial**2 / 2
        if cost > self.cost:
            self.trial, self.promise = (self.weights + self.trial) / 2, self.promise / 2
            return
        lower = np.zeros((num_weights, num_weights))
        lower[np.tri(num_weights, dtype=bool)] = hessian_tril
        gradient = gradient + self.ridge * self.trial
        step = np.linalg.solve(
            lower + np.tril(lower, -1).T + np.diag(self.ridge), gradient
        )
        self.weights, self.cost = self.trial, cost
        self.trial, self.promise = self.weights - step, gradient @ step


def fit_logistic(
    df: DataFrame,
    build_examples: Callable[[pa.RecordBatch], Sequence[TrainingExamples]],
    penalties: Sequence[float],
    initial_weights: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Fit one model per training set that `build_examples` returns for a chunk of `df`.

    Returns the weights of each model. Each has its own ridge penalty and initial weights. `df` is
    scanned once per step, so it should be materialised with `store`.
    """

    def evaluate_chunk(
        trials: dict[int, np.ndarray], chunk: pa.RecordBatch
    ) -> list[np.ndarray]:
        examples = build_examples(chunk)
        return [examples[index].measure(trial) for index, trial in trials.items()]

    solvers = list(map(_NewtonSolver, penalties, initial_weights))
    while trials := {
        i: solver.trial
        for i, solver in enumerate(solvers)
        if solver.promise > TOLERANCE
    }:
        sizes = [
            1 + len(trial) + math.comb(len(trial) + 1, 2) for trial in trials.values()
        ]
        for index, stats in zip(
            trials, sum_over_chunks(df, partial(evaluate_chunk, trials), sizes)
        ):
            solvers[index].advance(stats)
    return [solver.weights for solver in solvers]
