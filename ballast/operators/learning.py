"""Machine learning models trained on market-wide data.

Only model parameters are collected or broadcast: at most one row per cluster, month or date.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    arrow_udf,
    atan,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    date_sub,
    exp,
    greatest,
    lit,
    log1p,
    posexplode,
    when,
    zeroifnull,
    zip_with,
)

from ballast.functions.arrays import array_sum, to_list_array, to_numpy_array
from ballast.functions.cleaning import is_finite
from ballast.functions.clock import date_literal
from ballast.operators import broker
from ballast.operators.quotes import forward_fill_prices
from ballast.operators.skew import skew_safe_join
from ballast.session import materialise

# Training should stop on tolerance. Reaching this limit means it did not converge and fails the job.
MAX_ITERATIONS = 10_000

VECTORS_PER_TASK = 5000
FINAL_STATUSES = ("filled", "canceled", "expired")
FITS = pa.schema(
    {"as_of": pa.date32(), "n_train": pa.int64(), "terms": pa.list_(pa.float64())}
)


def cluster_tickers(
    vectors: DataFrame, n_clusters: int = 8, n_restarts: int = 3
) -> DataFrame:
    """Assign each ticker a k-means `cluster` and its squared `distance` from the cluster mean.

    Keeps the lowest-cost model of several seeded runs. Partitioning and sort order depend only on
    row count and content, so results are independent of input file layout and Spark cluster size.
    """
    row_count = vectors.count()
    if row_count == 0:
        return vectors.select(
            "ticker", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    features = materialise(
        vectors.repartition(-(-row_count // VECTORS_PER_TASK), "ticker")
        .sortWithinPartitions("ticker")
        .select("ticker", array_to_vector("vector").alias("features"))
    )
    k_means = KMeans(
        k=n_clusters, maxIter=MAX_ITERATIONS, tol=1e-3, predictionCol="cluster"
    )
    models = [k_means.fit(features, {k_means.seed: seed}) for seed in range(n_restarts)]
    _require_converged("k-means", max(model.summary.numIter for model in models))
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        features
    )

    # Recompute the means: training stops within tolerance, so the model's centroids differ slightly.
    means = assignments.groupBy("cluster").agg(
        Summarizer.mean(col("features")).alias("mean")
    )
    squared_diffs = zip_with(
        *map(vector_to_array, ["features", "mean"]), lambda a, b: (a - b) ** 2
    )
    return assignments.join(broadcast(means), "cluster").select(
        "ticker", "cluster", array_sum(squared_diffs).alias("distance")
    )


def compute_factor_loadings(vectors: DataFrame, n_factors: int = 3) -> DataFrame:
    """Compute each ticker's `loading` on the top singular vectors of the ticker-by-date matrix.

    These are the eigenvectors of the date-by-date Gram matrix, which is aggregated in one pass and
    whose size is independent of the number of tickers. Each factor's sign is chosen so that its
    loadings have a non-negative sum, and `explained` is its explained variance ratio.
    """
    gram, column_sums = _compute_gram_matrix(vectors)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    total_variance = eigenvalues.sum()
    # Drop factors with a singular value below 1e-6 or within the Gram matrix's floating-point error.
    tolerance = max(1e-12, total_variance * len(gram) * np.finfo(float).eps)
    top_indices = [
        i for i in np.argsort(-eigenvalues)[:n_factors] if eigenvalues[i] >= tolerance
    ]
    eigenvectors = eigenvectors[:, top_indices] * np.where(
        column_sums @ eigenvectors[:, top_indices] < 0, -1, 1
    )
    variance_ratios = lit((eigenvalues[top_indices] / total_variance).tolist()).cast(
        "array<double>"
    )

    @arrow_udf("array<double>")
    def project_onto_factors(batch: pa.Array) -> pa.Array:
        return to_list_array(to_numpy_array(batch) @ eigenvectors)

    loadings = vectors.select(
        "ticker", posexplode(project_onto_factors("vector")).alias("index", "loading")
    )
    return loadings.select(
        "ticker",
        (col("index") + 1).alias("factor"),
        "loading",
        variance_ratios[col("index")].alias("explained"),
    )


def forecast_returns(scores: DataFrame, min_train_rows: int = 30) -> DataFrame:
    """Forecast next month's return from momentum and last month's return, without look-ahead bias.

    Each month end uses an expanding-window least-squares fit on all earlier months. The fits share
    one aggregation: monthly means and covariances are pooled in date order and solved in closed form.
    """
    samples = materialise(
        scores.filter(col("past_return").isNotNull()).select(
            "ticker",
            "as_of",
            col("momentum").alias("a"),
            col("past_return").alias("b"),
            col("forward_return").alias("y"),
        )
    )
    monthly_stats = samples.groupBy("as_of").agg(
        count("y").alias("n"),
        array(*(avg(name) for name in "aby")).alias("mean"),
        array(*(covar_pop(row, column) for row in "aby" for column in "aby")).alias(
            "cov"
        ),
    )
    fits = scores.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            list(_fit_expanding_windows(monthly_stats.collect(), min_train_rows)), FITS
        )
    )
    coefficients = col("terms")
    prediction = (
        coefficients[0] + coefficients[1] * col("a") + coefficients[2] * col("b")
    )
    return samples.join(broadcast(fits), "as_of").select(
        "ticker", "as_of", "n_train", prediction.alias("prediction")
    )


def predict_fill_probabilities(
    orders: DataFrame, prices: DataFrame, holdout_days: int = 14
) -> DataFrame:
    """Predict fill probabilities for recent limit orders using logistic regression on earlier ones.

    Only orders with a final status are used. Those submitted in the last `holdout_days` are held
    out from training and scored, with their actual outcome in `filled`.
    """
    # Date each order by the day before submission, the latest day whose close was known at the time.
    finished_orders = (
        orders.filter(
            (col("order_type") == "limit") & col("status").isin(*FINAL_STATUSES)
        )
        .withColumnRenamed("symbol", "ticker")
        .withColumn("date", date_sub(col("submitted_at").cast("date"), 1))
    )
    price_dates = [
        day for (day,) in finished_orders.select("date").distinct().collect()
    ]
    samples = materialise(
        skew_safe_join(
            finished_orders,
            forward_fill_prices(prices, price_dates),
            ["ticker", "date"],
            "left",
        ).select(
            "order_id",
            "date",
            (col("status") == "filled").cast("double").alias("label"),
            array_to_vector(_order_features()).alias("features"),
        )
    )
    is_holdout = col("date") > date_sub(
        date_literal(max(price_dates, default=None)), holdout_days
    )
    train = samples.filter(~is_holdout)
    holdout = samples.filter(is_holdout)

    n_train, n_filled = train.agg(count("*"), count_if(col("label") == 1)).first()
    if 0 < n_filled < n_train:
        model = LogisticRegression(regParam=1e-3, maxIter=MAX_ITERATIONS, tol=1e-5).fit(
            train
        )
        _require_converged("the fill model", model.summary.totalIterations)
        holdout = model.transform(holdout)
        probability = vector_to_array("probability")[1]
    else:
        # Training needs both classes. Fall back to the smoothed base rate, assuming only that a
        # more aggressive limit price fills more often.
        odds = (
            (n_filled + 1)
            / (n_train - n_filled + 1)
            * exp(vector_to_array("features")[0])
        )
        probability = odds / (1 + odds)
    return holdout.select(
        "order_id",
        (col("label") == 1).alias("filled"),
        probability.alias("probability"),
    )


def _require_converged(model_name: str, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"{model_name} has not converged in {iterations} iterations"
        )


def _compute_gram_matrix(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return X'X and the column sums of X, where each row of X is one input vector."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            to_numpy_array(batch["vector"]) for batch in batches if batch.num_rows
        )
        sums = sum(np.vstack([x.T @ x, x.sum(axis=0)]) for x in matrices)
        if np.ndim(sums):
            yield pa.record_batch(
                {"row": np.arange(len(sums)), "cells": to_list_array(sums)}
            )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "row bigint, cells array<double>"
    )
    cells = (
        partial_sums.select("row", posexplode("cells"))
        .groupBy("row", "pos")
        .sum("col")
        .toArrow()
    )
    row_indices, col_indices, values = (column.to_numpy() for column in cells.columns)
    n_dates = col_indices.max(initial=-1) + 1
    sums = np.zeros((n_dates + 1, n_dates))
    sums[row_indices, col_indices] = values
    return sums[:-1], sums[-1]


def _fit_expanding_windows(
    monthly_stats: list[Row], min_train_rows: int
) -> Iterator[dict]:
    """Yield one regression fit per month, using the pooled moments of all earlier months."""
    n, mean, cov = 0, np.zeros(3), np.zeros((3, 3))
    for month in sorted(monthly_stats):
        coefficients = _solve_least_squares(mean, cov) if n >= min_train_rows else None
        yield {"as_of": month.as_of, "n_train": n, "terms": coefficients}
        if month.n:
            delta = month.mean - mean
            weight = month.n / (n + month.n)
            within_cov = (1 - weight) * cov + weight * np.reshape(month.cov, (3, 3))
            between_cov = weight * (1 - weight) * np.outer(delta, delta)
            n = n + month.n
            mean = mean + weight * delta
            cov = within_cov + between_cov


def _solve_least_squares(mean: np.ndarray, cov: np.ndarray) -> list[float] | None:
    """Regress the third variable on the first two.

    Returns the intercept and slopes, or None if there is no unique solution.
    """
    (var_a, cov_ab, cov_ay), (_, var_b, cov_by) = cov[:2].tolist()
    determinant = var_a * var_b - cov_ab * cov_ab
    has_constant_feature = (cov.diagonal() <= (1e-12 * mean) ** 2)[:2].any()
    if has_constant_feature or not determinant > 1e-12 * var_a * var_b:
        return None
    slopes = [
        (cov_ay * var_b - cov_by * cov_ab) / determinant,
        (cov_by * var_a - cov_ay * cov_ab) / determinant,
    ]
    return [float(mean[2] - mean[:2] @ slopes), *slopes]


def _order_features() -> Column:
    """Build the feature array from values known at submission time.

    Limit price aggressiveness is bounded with atan so that a stale close cannot dominate.
    """
    aggressiveness = broker.side_sign() * (col("limit_price") / col("price") - 1)
    aggressiveness = zeroifnull(when(is_finite("limit_price"), aggressiveness))
    features = [
        atan(aggressiveness / 0.02),
        col("time_in_force") == "gtc",
        col("time_in_force") == "opg",
        col("side") == "sell",
        log1p(greatest("qty", lit(0))),
    ]
    return array(*(feature.cast("double") for feature in features))
