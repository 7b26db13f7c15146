"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

No task builds the covariance matrix of the raw vectors. Each partition maintains the
eigendecomposition of its scatter matrix with centred rank-one updates, and the per-partition
spectra are merged by further updates in a tree reduction. A second pass computes the covariance of
all vectors in the leading subspace, whose eigenpairs (Rayleigh-Ritz) remove the accumulated
rounding error. A third pass measures how far the whitened covariance is from the identity. The
input vectors are never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    col,
    floor,
    from_json,
    lit,
    posexplode,
    size,
    spark_partition_id,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from ballast.llm.batches import to_list_array, map_chunks, flat, coalesce_batches
from ballast.llm.spectra import Spectrum
from ballast.llm.tables import store, temporary_tables
from ballast.operators.skew import repartition_by_keys

BLOCK_BYTES = 8 << 20

# Number of spectra merged per task in the tree reduction.
FAN_IN = 8

# Number of extra directions, beyond the requested components, used in the refinement.
OVERSAMPLING = 16

# Components below this fraction of the total variance are treated as rounding noise.
ZERO_VARIANCE_TOLERANCE = 1e-20

SPECTRUM_SCHEMA = """part int, dimension int, count long, mean array<double>, values array<double>,
    vectors array<double>"""
VECTOR_TYPE = pa.list_(pa.float64())
WHITENED_TYPE = pa.struct(
    {
        "whitened": VECTOR_TYPE,
        "explained": VECTOR_TYPE,
        "n": pa.int64(),
        "identity_error": pa.float64(),
    }
)


@dataclass(frozen=True)
class PrincipalAxes:
    """The principal `directions` (unit columns) of `count` vectors, and the variance along each.

    The mean is `origin + offset`, stored separately to preserve precision far from zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def project(self, points: np.ndarray) -> np.ndarray:
        return (points - self.origin - self.offset) @ self.directions

    def whiten(self, points: np.ndarray) -> np.ndarray:
        return self.project(points) / np.sqrt(self.variances)


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of the finite vectors for each distinct dimension."""
    values, offsets = flat(vectors)
    lengths = np.diff(offsets)
    for dimension in np.unique(lengths[lengths > 0]):
        row_indices = np.flatnonzero(lengths == dimension)
        points = values[offsets[row_indices, None] + np.arange(dimension)]
        if (is_finite := np.isfinite(points).all(axis=1)).any():
            yield row_indices[is_finite], points[is_finite]


def _complete(vector: Column | str) -> Column:
    """Cast the vector to doubles, or return an empty array if it is null or contains a null."""
    non_null = array_compact(vector).cast("array<double>")
    return when(size(non_null) == array_size(vector), non_null).otherwise(array())


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for table in coalesce_batches(batches, BLOCK_BYTES):
        yield from (points for _, points in _group_by_dimension(table["embedding"]))


def _spectrum_to_row(partition_id: int, spectrum: Spectrum) -> pa.RecordBatch:
    keys = {"part": partition_id, "dimension": len(spectrum.mean)}
    array_columns = {
        name: [getattr(spectrum, name).ravel()]
        for name in ("mean", "values", "vectors")
    }
    key_columns = {name: pa.array([value], pa.int32()) for name, value in keys.items()}
    return pa.record_batch({**key_columns, "count": [spectrum.count], **array_columns})


def _spectrum_from_row(row: dict) -> Spectrum:
    vectors = np.reshape(row["vectors"], (row["dimension"], -1))
    return Spectrum(
        row["count"], np.array(row["mean"]), np.array(row["values"]), vectors
    )


def incremental_spectra(vectors: DataFrame) -> dict[int, Spectrum]:
    """Compute the spectrum of the valid vectors in the `embedding` column, per dimension."""

    def compute_partition_spectra(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_dimension = {}
        for points in _iter_blocks(batches):
            dimension = points.shape[1]
            by_dimension[dimension] = (
                by_dimension.get(dimension) or Spectrum.empty(dimension)
            ).with_points(points)
        yield from (_spectrum_to_row(0, spectrum) for spectrum in by_dimension.values())

    def merge_spectra(key: tuple, group: pa.Table) -> pa.Table:
        group_spectra = map(_spectrum_from_row, group.sort_by("part").to_pylist())
        return pa.table(
            _spectrum_to_row(
                key[1].as_py(), reduce(Spectrum.with_spectrum, group_spectra)
            )
        )

    with temporary_tables():
        partial_spectra = vectors.select(
            _complete("embedding").alias("embedding")
        ).mapInArrow(compute_partition_spectra, SPECTRUM_SCHEMA)
        spectra = store(partial_spectra.withColumn("part", spark_partition_id()))
        max_part = spectra.agg(F.max("part")).first()[0]
        while max_part:
            bucketed = spectra.withColumn("team", floor(col("part") / FAN_IN))
            grouped = repartition_by_keys(bucketed, "dimension", "team").groupBy(
                "dimension", "team"
            )
            spectra, max_part = (
                grouped.applyInArrow(merge_spectra, SPECTRUM_SCHEMA),
                max_part // FAN_IN,
            )
        return {
            row["dimension"]: _spectrum_from_row(row)
            for row in spectra.toArrow().to_pylist()
        }


def _compute_moments(
    vectors: DataFrame, transforms: dict[int, Callable[[np.ndarray], np.ndarray]]
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Compute the mean and covariance per dimension, after applying its centring transform."""

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for points in _iter_blocks(batches):
            dimension = points.shape[1]
            augmented = np.column_stack(
                [np.ones(len(points)), transforms[dimension](points)]
            )
            sums[dimension] = sums.get(dimension, 0) + (augmented.T @ augmented).ravel()
        for dimension, cells in sums.items():
            indices = np.arange(len(cells))
            yield pa.record_batch(
                {
                    "dimension": np.full_like(indices, dimension),
                    "cell": indices,
                    "sum": cells,
                }
            )

    totals = (
        vectors.select(_complete("embedding").alias("embedding"))
        .mapInArrow(compute_gram_matrices, "dimension long, cell long, sum double")
        .groupBy("dimension", "cell")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    moments = {}
    for dimension in transforms:
        cells = totals["sum"].to_numpy()[totals["dimension"].to_numpy() == dimension]
        means = cells.reshape(round(len(cells) ** 0.5), -1) / cells[0]
        moments[dimension] = means[0, 1:], means[1:, 1:] - np.outer(
            means[0, 1:], means[0, 1:]
        )
    return moments


def _leading_axes(spectrum: Spectrum, num_axes: int) -> PrincipalAxes:
    variances = spectrum.values[::-1] / spectrum.count
    directions = spectrum.vectors[:, ::-1][:, :num_axes]
    zero_offset = np.zeros_like(spectrum.mean)
    basis = np.linalg.qr(directions)[0]
    return PrincipalAxes(
        spectrum.count,
        spectrum.mean,
        zero_offset,
        basis,
        variances[:num_axes],
        variances.sum(),
    )


def _refine_axes(
    axes: PrincipalAxes, mean: np.ndarray, covariance: np.ndarray, components: int
) -> PrincipalAxes:
    """Return the leading Ritz pairs in `axes`, with each largest-magnitude entry made positive."""
    variances, rotation = np.linalg.eigh(covariance)
    selected = np.flatnonzero(
        variances > ZERO_VARIANCE_TOLERANCE * axes.total_variance
    )[::-1][:components]
    directions = axes.directions @ rotation[:, selected]
    signs = np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(selected))]
    )
    offset = axes.directions @ mean
    return replace(
        axes,
        offset=offset,
        directions=directions * signs,
        variances=variances[selected],
    )


def _whiten_vectors(
    axes_by_dimension: dict[int, PrincipalAxes], vectors: pa.Array
) -> pa.Array:
    chunks = [pa.nulls(1, WHITENED_TYPE)]
    take_indices = np.zeros(len(vectors), np.int64)
    next_index = 1
    for row_indices, points in _group_by_dimension(vectors):
        if axes := axes_by_dimension.get(points.shape[1]):
            offsets = len(axes.variances) * np.arange(len(row_indices) + 1)
            columns = [
                to_list_array(offsets, axes.whiten(points).ravel()),
                to_list_array(
                    offsets,
                    np.tile(axes.variances / axes.total_variance, len(row_indices)),
                ),
                np.full(len(row_indices), axes.count),
                np.full(len(row_indices), axes.identity_error),
            ]
            chunks.append(
                pa.StructArray.from_arrays(columns, fields=list(WHITENED_TYPE))
            )
            take_indices[row_indices], next_index = next_index + np.arange(
                len(row_indices)
            ), next_index + len(row_indices)
    return pa.concat_arrays(chunks).take(take_indices)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform, with principal `axes` keyed by vector dimension."""

    axes: dict[int, PrincipalAxes]

    def whiten(self, vector: Column | str) -> Column:
        """Return a struct of the `whitened` components, by descending variance, and fit statistics.

        `explained` is each component's explained variance ratio, `n` is the number of fitted
        vectors, and `identity_error` is the maximum absolute difference between their whitened
        covariance and the identity. Invalid vectors and dimensions unseen in fitting yield null.
        """
        return map_chunks(
            _complete(vector),
            lambda: partial(_whiten_vectors, self.axes),
            WHITENED_TYPE,
        )


def fit_whitening(vectors: DataFrame, components: int = 16) -> WhiteningModel:
    """Fit up to `components` principal components to the `embedding` column in three full passes.

    Vectors that are null, empty or contain a null or non-finite value are ignored. Each dimension
    is fitted separately, and duplicates are all counted. Uses the population covariance (dividing
    by n). Zero-variance directions cannot be whitened and are dropped, so a single vector has no
    components, and a model fitted on an empty table always yields null. Tied variances get an
    arbitrary orthogonal basis of their eigenspace. No other column is read.
    """
    spectra = incremental_spectra(vectors)
    initial_axes = {
        d: _leading_axes(spectrum, components + OVERSAMPLING)
        for d, spectrum in spectra.items()
    }
    subspace_moments = _compute_moments(
        vectors, {d: axes.project for d, axes in initial_axes.items()}
    )
    fitted = {
        d: _refine_axes(axes, *subspace_moments[d], components)
        for d, axes in initial_axes.items()
    }
    for d, (_, covariance) in _compute_moments(
        vectors, {d: a.whiten for d, a in fitted.items()}
    ).items():
        error = np.abs(covariance - np.eye(len(covariance))).max(initial=0)
        fitted[d] = replace(fitted[d], identity_error=float(error))
    return WhiteningModel(fitted)


def exact_deviation(vector_col: str, fitted_df: DataFrame) -> Column:
    """Return an integer vector's squared distance from the mean, times n^2: `sum((n * x - S)^2)`.

    `n` is the number of vectors in `fitted_df` with the same dimension as `x`, and `S` is their
    element-wise sum. The arithmetic is exact; the result is null if it overflows a bigint.
    """
    sums = (
        fitted_df.select(size(vector_col).alias("dimension"), posexplode(vector_col))
        .groupBy("dimension", "pos")
        .agg(
            F.count("*").alias("n"),
            F.sum(col("col").cast("decimal(38,0)")).alias("sum"),
        )
        .collect()
    )

    def square_deviation(x: Column, mean: Column) -> Column:
        scaled = try_multiply(mean[0], try_subtract(x, mean[1]))
        return try_multiply(*[try_subtract(scaled, mean[2])] * 2)

    deviation = lit(None).cast("long")
    for dimension in {row.dimension for row in sums}:
        dimension_sums = sorted(row for row in sums if row.dimension == dimension)
        # Decompose S as n * q + r so that intermediate products stay as small as the result.
        means = [[row.n, *divmod(int(row.sum), row.n)] for row in dimension_sums]
        means_col = from_json(lit(str(means)), "array<array<long>>")
        total = aggregate(
            zip_with(vector_col, means_col, square_deviation),
            lit(0).cast("long"),
            try_add,
        )
        deviation = when(size(vector_col) == dimension, total).otherwise(deviation)
    return deviation
