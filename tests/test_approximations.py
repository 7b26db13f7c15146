"""Test that sketches, similarity searches and trained models stay within their error bounds."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, desc, lit, month, when

from ballast.operators import execution, learning, similarity
from ballast.plans.history import History
from ballast.queries import executions, market_sql, trades
from ballast.queries import market as market_queries
from ballast.sources.inputs import SCHEMAS, InputTables
from tests import by_hand
from tests.awkward import make_order_record
from tests.support import (
    assert_frames_equal,
    day,
    make_df,
    to_pandas,
    rows_of,
    run_duckdb_sql,
    settings,
)

VECTORS_SCHEMA = "ticker string, vector array<double>"


def assert_within_rank_error(
    actual: float, values: np.ndarray, quantile: float, epsilon: float
) -> None:
    n = len(values)
    ranks = np.clip(
        [np.floor((quantile - epsilon) * n), np.ceil((quantile + epsilon) * n) + 1],
        1,
        n,
    )
    low, high = np.sort(values)[ranks.astype(int) - 1]
    assert low <= actual <= high


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_vector_rows(matrix: np.ndarray) -> list[tuple]:
    return [(f"T{i:05d}", vector) for i, vector in enumerate(matrix.tolist())]


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_return_quantiles_are_within_rank_error(spark, market):
    returns = by_hand.compute_ticker_returns(market).dropna(how="all")
    result = to_pandas(market_queries.approx_return_quantiles(spark, market)).set_index(
        "date"
    )
    assert result.n_tickers.to_dict() == returns.count(axis=1).to_dict()
    for date, row in result.iterrows():
        for percentile in (1, 25, 50, 75, 99):
            assert_within_rank_error(
                row[f"p{percentile:02d}"],
                returns.loc[date].dropna(),
                percentile / 100,
                0.001,
            )


def test_price_bands_are_within_rank_error(spark, market):
    ticks = by_hand.table(market, "ticks").drop_duplicates("tick_id")
    ticks = ticks[np.isfinite(ticks.price) & (ticks.price > 0)]
    daily_prices = ticks.groupby(["ticker", ticks.ts.dt.date]).price
    result = to_pandas(trades.approx_price_bands(spark, market)).set_index(
        ["ticker", "date"]
    )
    assert result.n_ticks.to_dict() == daily_prices.size().to_dict()
    for key, prices in daily_prices:
        for percentile in (5, 50, 95):
            assert_within_rank_error(
                result.loc[key, f"p{percentile:02d}"], prices, percentile / 100, 0.005
            )


def test_approx_account_counts_are_within_tolerance(spark, market):
    log = by_hand.table(market, "order_log").query("filled_qty > 0")
    log = log.assign(week=log.submitted_at.dt.to_period("W").dt.start_time.dt.date)
    weekly_accounts = log.groupby(["symbol", "week"]).account_id.agg(set).to_dict()
    result = executions.approx_trading_accounts(spark, market).collect()
    assert sorted(row[:2] for row in result) == sorted(weekly_accounts)
    for symbol, week, weekly_count, four_week_count in result:
        four_week_accounts = set().union(
            *(
                weekly_accounts.get((symbol, week - dt.timedelta(weeks=n)), ())
                for n in range(4)
            )
        )
        assert (weekly_count, four_week_count) == pytest.approx(
            (len(weekly_accounts[symbol, week]), len(four_week_accounts)),
            rel=0.05,
            abs=2,
        )


def test_approx_account_counts_are_accurate_at_high_cardinality(spark):
    day_offset = when(col("id") < 150_000, 0).otherwise(21)
    log = spark.range(300_000).select(
        lit("AAA").alias("symbol"),
        (col("id") % 200_000).alias("account_id"),
        lit(1).alias("filled_qty"),
        date_add(lit(day("2024-01-03")), day_offset).alias("submitted_at"),
    )
    actual = rows_of(
        execution.estimate_crowding(log),
        "week_start",
        "accounts_week",
        "accounts_4_weeks",
    )
    np.testing.assert_allclose(
        [row[1:] for row in actual], [[150e3, 150e3], [150e3, 200e3]], 0.03
    )


def test_similar_pairs_have_high_recall_and_no_false_positives(spark, market):
    vectors = by_hand.compute_unit_vectors(market)
    similarities = (vectors @ vectors.T.rename_axis(columns="other")).stack()
    expected = {
        pair: score
        for pair, score in similarities.items()
        if score >= 0.9 and pair[0] < pair[1]
    }
    actual = market_queries.lookalike_ticker_pairs(spark, market).collect()
    assert len({row[:2] for row in actual}) == len(actual) >= 0.9 * len(expected) > 0
    for ticker_a, ticker_b, score in actual:
        assert score == pytest.approx(expected[ticker_a, ticker_b], abs=1e-9)


@pytest.mark.parametrize("block_size", [2000, 4])
def test_finds_similar_pairs_near_threshold_and_among_duplicates(spark, block_size):
    rng = np.random.default_rng(0)
    base = normalise_rows(rng.normal(size=(300, 80)))
    noise = rng.normal(size=(300, 80))
    orthogonal = normalise_rows(noise - np.vecdot(noise, base)[:, None] * base)
    matrix = np.vstack(
        [
            base,
            0.901 * base + np.sqrt(1 - 0.901**2) * orthogonal,
            np.tile(base[0], (30, 1)),
        ]
    )
    pairs = similarity.find_similar_pairs(
        make_df(spark, VECTORS_SCHEMA, to_vector_rows(matrix)), block_size=block_size
    )

    actual = {(int(a[1:]), int(b[1:])) for a, b, _ in pairs.collect()}
    assert actual <= {*zip(*np.nonzero(np.triu(matrix @ matrix.T >= 0.9, 1)))}
    assert sum((i, i + 300) in actual for i in range(300)) >= 290
    assert sum(a >= 600 for a, _ in actual) == 30 * 29 / 2


def test_tiling_universes_preserves_most_correlated_pairs(spark, market):
    inputs = InputTables(spark, market)
    returns = History.of(inputs).returns()
    tiled = similarity.find_most_correlated_pairs(
        inputs["universe_members"], returns, block_size=5
    )
    assert_frames_equal(
        tiled, run_duckdb_sql(market, market_sql.UNIVERSE_CORRELATED_PAIRS)
    )


def test_tickers_are_assigned_to_nearest_centroid(spark, market):
    vectors = by_hand.compute_unit_vectors(market)
    result = to_pandas(market_queries.ticker_clusters(spark, market))
    result = result.set_index("ticker").sort_index()
    assert list(result.index) == list(vectors.index) and set(result.cluster) <= {
        *range(8)
    }
    centroids = vectors.groupby(result.cluster).mean()
    distances = np.square(vectors.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    np.testing.assert_array_equal(
        centroids.index[distances.argmin(axis=1)], result.cluster
    )
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-9)


def test_clustering_recovers_synthetic_sectors_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    sector = np.arange(640) % 8
    matrix = normalise_rows(
        rng.normal(size=(8, 120))[sector] + rng.normal(size=(640, 120))
    )
    true_inertia = sum(
        np.square(matrix[sector == s] - matrix[sector == s].mean(axis=0)).sum()
        for s in range(8)
    )

    vectors = make_df(spark, VECTORS_SCHEMA, to_vector_rows(matrix))
    baseline = learning.cluster_tickers(vectors).toArrow()
    assert len(baseline["cluster"].unique()) == 8
    assert sum(baseline["distance"].to_pylist()) <= 1.08 * true_inertia
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_frames_equal(
            learning.cluster_tickers(vectors.orderBy(desc("ticker")).repartition(5)),
            baseline,
        )


def test_fewer_tickers_than_clusters_gives_one_cluster_per_distinct_vector(spark):
    vectors = make_df(
        spark, VECTORS_SCHEMA, [("A", [1.0, 0.0]), ("B", [1.0, 0.0]), ("C", [0.0, 1.0])]
    )
    (_, a, _), (_, b, _), (_, c, _) = actual = rows_of(
        learning.cluster_tickers(vectors)
    )
    assert a == b != c and {distance for *_, distance in actual} == {0}


def test_factors_match_leading_singular_vectors(spark, market):
    vectors = by_hand.compute_unit_vectors(market)
    u, singular_values, _ = np.linalg.svd(vectors, full_matrices=False)
    loadings = u[:, :3] * singular_values[:3] * np.sign(u[:, :3].sum(axis=0))
    result = to_pandas(market_queries.return_factors(spark, market))
    result = result.pivot(index="ticker", columns="factor")
    assert list(result.index) == list(vectors.index)
    np.testing.assert_allclose(result["loading"], loadings, atol=1e-8)
    np.testing.assert_allclose(
        result["explained"].iloc[0], singular_values[:3] ** 2 / len(vectors)
    )


def test_drops_factors_with_zero_explained_variance(spark):
    vector = normalise_rows(np.random.default_rng(2).normal(size=(1, 300)))
    factors = learning.compute_factor_loadings(
        make_df(spark, VECTORS_SCHEMA, to_vector_rows(np.tile(vector, (3000, 1))))
    )
    assert rows_of(factors.groupBy("factor").count()) == [(1, 3000)]


def test_fill_model_scores_all_recent_closed_limit_orders(spark, market):
    orders = by_hand.table(market, "order_log").sort_values(["updated_at", "record_id"])
    orders = orders.drop_duplicates("order_id", keep="last").query(
        "order_type == 'limit'"
    )
    orders = orders[orders.status.isin(["filled", "canceled", "expired"])]
    submit_dates = orders.submitted_at.dt.normalize()
    recent_orders = orders[submit_dates > submit_dates.max() - dt.timedelta(14)]

    result = to_pandas(executions.limit_fill_model(spark, market))
    expected_labels = zip(recent_orders.order_id, recent_orders.status == "filled")
    assert sorted(zip(result.order_id, result.filled)) == sorted(expected_labels)
    assert result.probability.between(0, 1).all()


def test_fill_model_held_out_auc_matches_limit_price_baseline(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    orders = by_hand.table(input_dir, "order_log").drop_duplicates("order_id")
    scored = to_pandas(executions.limit_fill_model(spark, input_dir)).merge(
        orders, on="order_id"
    )
    prices = by_hand.pivot_closes(by_hand.history(input_dir), "max").ffill()
    prev_dates = scored.submitted_at.dt.date - dt.timedelta(1)
    closes = prices.reindex(sorted(set(prev_dates)), method="ffill").stack()
    premium = (
        scored.limit_price / closes.reindex(zip(prev_dates, scored.symbol)).to_numpy()
        - 1
    )
    aggressiveness = premium * np.where(scored.side == "sell", -1, 1)

    assert len(scored) >= 1000
    baseline_auc = roc_auc(aggressiveness.fillna(0), scored.filled)
    assert roc_auc(scored.probability, scored.filled) >= baseline_auc - 0.02 > 0.6


def test_fill_model_has_no_label_leakage(spark, awkward):
    inputs = InputTables(spark, awkward)
    orders = executions.orders_by_status(spark, awkward)
    prices = History.of(inputs).prices()
    is_recent_fill = (col("status") == "filled") & (month("submitted_at") == 7)
    flipped = orders.withColumn(
        "status", when(is_recent_fill, "expired").otherwise(col("status"))
    )
    assert_frames_equal(
        *(
            learning.predict_fill_probabilities(df, prices).drop("filled")
            for df in (orders, flipped)
        )
    )


def test_aggressive_limits_have_higher_fill_probability_without_training_data(spark):
    records = [
        make_order_record(
            i, i, "expired", "2024-07-02 16:00", order_type="limit", limit_price=limit
        )
        for i, limit in enumerate([49.0, float("nan"), 51.0])
    ]
    orders = make_df(spark, SCHEMAS["order_log"], records)
    prices = make_df(
        spark,
        "ticker string, date date, price double",
        [("AAA", day("2024-07-01"), 50.0)],
    )
    low, unknown, high = (
        row[-1] for row in rows_of(learning.predict_fill_probabilities(orders, prices))
    )
    assert 0 < low < unknown == 0.5 < high < 1
