"""Conversions between Spark array columns and NumPy batches of equal-length rows."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrow_udf, lit, zip_with

# Maximum number of elements in a batch of matrices, which bounds memory use per task.
MAX_BATCH_ELEMENTS = 200_000


def to_numpy_array(column: pa.Array) -> np.ndarray:
    """Convert a scalar column to a vector, or a column of equal-length lists to a matrix."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    return to_numpy_array(column.flatten()).reshape(len(column), -1)


def to_list_array(batch: np.ndarray) -> pa.ListArray:
    """Convert `batch` to one flattened list per first-axis index, mapping NaN to null."""
    offsets = np.arange(len(batch) + 1, dtype=np.int32) * batch[0].size
    return pa.ListArray.from_arrays(offsets, pa.array(batch.ravel(), from_pandas=True))


def batch_rows_by_length(
    lists: pa.ListArray, values_per_item: int = 0
) -> Iterator[np.ndarray]:
    """Yield the row indices of non-empty lists, in batches of equal list length.

    Batches are sized to fit `MAX_BATCH_ELEMENTS`, whether each list expands to a square matrix
    or to `values_per_item` values per item.
    """
    lengths = to_numpy_array(lists.value_lengths().fill_null(0))
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        batch_size = max(
            1, MAX_BATCH_ELEMENTS // max(max(length, 8) ** 2, length * values_per_item)
        )
        for start in range(0, len(rows), batch_size):
            yield rows[start : start + batch_size]


def align_series(
    days: pa.ListArray, values: pa.ListArray, date_axis: np.ndarray
) -> np.ndarray:
    """Align series to a sorted `date_axis`, one matrix row each, with NaN for missing days."""
    matrix = np.full((len(days), len(date_axis)), np.nan)
    rows = np.repeat(np.arange(len(days)), to_numpy_array(days.value_lengths()))
    matrix[rows, np.searchsorted(date_axis, to_numpy_array(days.flatten()))] = (
        to_numpy_array(values.flatten())
    )
    return matrix


def forward_fill(values: np.ndarray) -> np.ndarray:
    """Forward-fill NaNs along the last axis, leaving leading NaNs unchanged."""
    last_valid_idx = np.maximum.accumulate(
        ~np.isnan(values) * np.arange(values.shape[-1]), axis=-1
    )
    return np.take_along_axis(values, last_valid_idx, axis=-1)


class Panel(NamedTuple):
    """Time series stored as a matrix of `values`, indexed by `tickers` and sorted `days`.

    The matrix is padded with a trailing row and column of NaN, so index -1 means "missing".
    """

    tickers: pa.Array
    days: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, series: pa.Table) -> "Panel":
        """Build a panel from a table with one row per `ticker` and `days` and `values` lists."""
        tickers, days, values = (
            series[c].combine_chunks() for c in ("ticker", "days", "values")
        )
        date_axis = np.unique(to_numpy_array(days.flatten()))
        matrix = align_series(days, values, date_axis)
        return cls(tickers, date_axis, np.pad(matrix, (0, 1), constant_values=np.nan))

    def rows_of(self, tickers: pa.Array) -> np.ndarray:
        """Return the row index of each ticker, or -1 if it is not in the panel."""
        return to_numpy_array(pc.index_in(tickers, self.tickers).fill_null(-1))


def map_portfolios(solver: Callable[..., np.ndarray], *columns: Column | str) -> Column:
    """An array<double> column that `solve` computes for many portfolios at a time.

    `solve` gets each column as an array with one row per portfolio, and returns such an array. The
    first column holds one number per ticker. The result is null where that is null or empty, and
    where `solve` answers with NaN.
    """

    @arrow_udf("array<double>")
    def solve_portfolios(*inputs: pa.Array) -> pa.Array:
        results = [pa.nulls(1, pa.list_(pa.float64()))]
        result_idx = np.zeros(len(inputs[0]), dtype=np.int64)
        for rows in batch_rows_by_length(inputs[0]):
            solutions = solver(
                *(to_numpy_array(column.take(rows)) for column in inputs)
            )
            solved_idx = np.flatnonzero(~np.isnan(solutions).any(axis=1))
            result_idx[rows[solved_idx]] = sum(map(len, results)) + solved_idx
            results.append(to_list_array(solutions))
        return pa.concat_arrays(results).take(result_idx)

    # The UDF is deterministic. Marking it otherwise stops Spark from re-evaluating it for a
    # filter on its output.
    return solve_portfolios.asNondeterministic()(*columns)


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))
