"""Test rank-one updates and whitening against a direct eigendecomposition."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ballast.llm import queries
from ballast.llm.queries_sql import GRID_DEVIATIONS_SQL
from ballast.llm.spectra import Spectrum, rank_one_update
from ballast.llm.whitening import fit_whitening, incremental_spectra
from tests.llm.corpus import write_input_table, with_conflicting_columns
from tests.support import assert_frames_equal, make_df, to_pandas, rows_of

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def query(spark, tmp_path, rows):
    df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "of", "n", "place", "deviation", "pos"
    )
    return queries.whitened_embeddings(
        spark, write_input_table(df, tmp_path, "embeddings")
    )


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 5, 12),
        np.zeros(12),
        np.repeat([0.0, 1.0, 2.0], 4),
        1 + 1e-14 * np.arange(12),
        np.logspace(-12, 12, 12),
    ],
)
@pytest.mark.parametrize("weights", [1.0, 1e-9, 1e9, np.tile([0, 1e-13, 1], 4)])
def test_rank_one_update_is_accurate_with_repeated_eigenvalues_and_tiny_weights(
    values, weights
):
    rng = np.random.default_rng(0)
    vectors = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    update = vectors @ (weights * rng.normal(size=12))
    matrix = vectors * values @ vectors.T + np.outer(update, update)
    new_values, new_vectors = rank_one_update(values, vectors, update)
    assert (np.diff(new_values) >= 0).all()
    assert np.abs(new_vectors.T @ new_vectors - np.eye(12)).max() < 1e-13
    assert (
        np.abs(new_vectors * new_values @ new_vectors.T - matrix).max()
        < 1e-13 * matrix.max()
    )


@pytest.mark.parametrize("block", [1, 3, 200])
def test_spectrum_is_accurate_with_large_mean_for_any_block_size(block):
    points = 1e6 + np.random.default_rng(1).normal(size=(200, 6)) * np.arange(1, 7)
    spectrum = Spectrum.empty(6)
    for start in range(0, 200, block):
        spectrum = spectrum.with_points(points[start : start + block])
    expected = np.linalg.eigvalsh(np.cov(points.T, bias=True))
    np.testing.assert_allclose(spectrum.values / 200, expected, rtol=1e-8)


def test_merged_partition_spectra_match_covariance_before_refinement(spark):
    points = np.random.default_rng(2).normal(size=(300, 40)) + np.arange(300)[:, None]
    vectors = make_df(
        spark, VECTORS_SCHEMA, enumerate(points.tolist())
    ).repartitionByRange(20, "vec_id")
    (spectrum,) = incremental_spectra(vectors).values()
    scatter = spectrum.vectors * spectrum.values @ spectrum.vectors.T
    np.testing.assert_allclose(scatter / 300, np.cov(points.T, bias=True), rtol=1e-10)


def test_query_matches_direct_eigendecomposition_and_sql(spark, sample, tmp_path):
    embeddings = pq.read_table(f"{sample}/embeddings.parquet")["embedding"].to_pylist()
    valid = [*embeddings, *[embeddings[0]] * 200, [0.0] * 64]
    invalid = [
        None,
        *([entry, *embeddings[1][1:]] for entry in (None, float("nan"), float("-inf"))),
    ]
    result = query(spark, tmp_path, enumerate(valid + invalid))
    actual = to_pandas(result).sort_values(["vec_id", "component"])

    quantised = np.floor(64 * np.array(valid))
    distinct = np.unique(quantised, axis=0)
    values, vectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = (
        (quantised - distinct.mean(axis=0)) @ vectors[:, :16] / np.sqrt(values[:16])
    )
    whitened = actual.whitened.to_numpy().reshape(-1, 16)
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-10
    )
    np.testing.assert_allclose(
        actual.explained, np.tile(values[:16] / values.sum(), len(valid))
    )
    assert actual.component.tolist() == [*range(1, 17)] * len(valid)
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-12

    with duckdb.connect() as conn:
        conn.register("embeddings", pq.read_table(f"{tmp_path}/embeddings.parquet"))
        expected_deviations = pa.table(conn.sql(GRID_DEVIATIONS_SQL))
    assert_frames_equal(
        result.select("vec_id", "n", "deviation").distinct(), expected_deviations
    )


def test_handles_edge_case_vectors(spark, tmp_path):
    collinear_rows = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (None, [1.0, 1.0])]
    high_variance_rows = [(2, [1e15]), (3, [-1e15])]
    excluded_rows = [(4, [1.0, 2.0, 3.0]), (5, []), (6, [1e30]), (7, None)]
    result = query(spark, tmp_path, collinear_rows + high_variance_rows + excluded_rows)
    assert rows_of(result, "vec_id", "component", "n", "deviation") == [
        (1, 1, 2, 8192),
        (1, 1, 2, 8192),
        (2, 1, 2, None),
        (3, 1, 2, None),
        (None, 1, 2, 8192),
    ]
    whitened = [value for _, value in rows_of(result, "vec_id", "whitened")]
    assert whitened == pytest.approx([-1, -1, 1, -1, 1])


def test_whitens_equal_variances_and_returns_null_for_unseen_dimensions(spark):
    corners = [(n, [n % 2, n // 2 % 2, n // 4]) for n in range(8)]
    model = fit_whitening(make_df(spark, VECTORS_SCHEMA, corners))
    test_df = make_df(
        spark, VECTORS_SCHEMA, [*corners, (8, [1.0]), (9, None), (10, [1.0, None, 1.0])]
    )
    actual = [
        output
        for _, output in rows_of(test_df.select("vec_id", model.whiten("embedding")))
    ]
    whitened = np.array([output.whitened for output in actual[:8]])
    np.testing.assert_allclose(whitened.T @ whitened / 8, np.eye(3), atol=1e-12)
    assert actual[8:] == [None] * 3


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert query(spark, tmp_path, []).collect() == []
