"""Tests for vantage-point tree nearest-neighbour search against brute force."""

import numpy as np
import pandas as pd
import pytest

from ballast.llm import neighbours, queries
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, rows_of

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(points: np.ndarray, query_ids) -> list[tuple]:
    results = []
    for query_id in query_ids:
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        nearest_ids = [
            n
            for n in np.argsort(distances, kind="stable")[:11].tolist()
            if n != query_id
        ][:10]
        results += [
            (query_id, rank, n, distances[n]) for rank, n in enumerate(nearest_ids, 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_factor_one_is_exact_with_ties_and_many_duplicate_vectors(spark):
    points = np.random.default_rng(0).integers(1, 12, (3000, 3)) + 1e6
    points[::3] = points[0]
    vectors = make_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    index = neighbours.build_index(vectors, shard_values=2000)
    actual = neighbours.search(
        index, vectors.where("vec_id % 50 = 0"), factor=1, block_size=25
    )
    shard_sizes = [len(ids) // 8 for (ids,) in index.trees.select("ids").collect()]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 1.1 * 2000 / 3
    assert rows_of(actual) == brute_force_neighbours(points, range(0, 3000, 50))


@pytest.mark.parametrize("factor", [1, neighbours.FACTOR])
def test_prunes_most_shards_for_clustered_vectors(spark, monkeypatch, factor):
    rng = np.random.default_rng(2)
    original_search_shards = neighbours._search_shards
    probe_counts = []
    points = np.repeat(10 * rng.normal(size=(20, 16)), 200, axis=0) + rng.normal(
        size=(4000, 16)
    )

    def spy_search_shards(trees, probes, *args):
        probe_counts.append(probes.count())
        return original_search_shards(trees, probes, *args)

    monkeypatch.setattr(neighbours, "_search_shards", spy_search_shards)
    vectors = make_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    index = neighbours.build_index(vectors, shard_values=4000)
    actual = rows_of(
        neighbours.search(index, vectors.where("vec_id % 100 = 0"), factor=factor)
    )
    expected = brute_force_neighbours(points, range(0, 4000, 100))
    assert actual == expected if factor == 1 else recall(actual, expected) >= 0.9
    assert sum(probe_counts) < 0.15 * 40 * index.trees.count()


@pytest.mark.parametrize("dimension", [4, 12])
def test_larger_factor_prunes_more_within_approximation_bound(dimension, monkeypatch):
    points = np.random.default_rng(1).normal(size=(8000, dimension))
    ids = np.arange(8000)
    tree = neighbours.VantageTree.build(ids, points)
    original_offer = neighbours._TopKNeighbours.offer
    comparison_counts = []

    def spy_offer(top_k, query_indices, leaf_ids, leaf_points):
        comparison_counts[-1] += len(query_indices) * len(leaf_points)
        original_offer(top_k, query_indices, leaf_ids, leaf_points)

    monkeypatch.setattr(neighbours._TopKNeighbours, "offer", spy_offer)
    exact_distances = np.array(brute_force_neighbours(points, range(100)))[
        :, 3
    ].reshape(100, 10)
    for factor in (1, neighbours.FACTOR, 8):
        comparison_counts.append(0)
        tree.search(
            top_k := neighbours._TopKNeighbours(ids[:100], points[:100], 10), factor
        )
        assert (top_k.scores <= factor * exact_distances).all()
        assert factor == 8 or (top_k.scores <= exact_distances[:, -1:]).mean() >= 0.9
    assert (
        100 * 8000 >= comparison_counts[0] > comparison_counts[1] > comparison_counts[2]
    )


def test_query_has_high_recall_and_exact_distances(spark, sample):
    vectors = pd.read_parquet(f"{sample}/embeddings.parquet").sort_values("vec_id")
    points = np.stack(vectors.embedding).astype(float)
    actual = rows_of(queries.nearest_neighbours(spark, sample))
    assert (
        recall(actual, brute_force_neighbours(points, range(0, len(points), 100)))
        >= 0.9
    )
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(points[query_id] - points[neighbour_id]), 1e-14
        )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [3.0, 0.0]),
        (0, [3.0, 0.0]),
        (1, [0.0, 4.0]),
        (2, [1.0]),
        (3, [3.0]),
        (4, [1.0] * 9),
    ]
    vectors = with_conflicting_columns(
        make_df(
            spark,
            VECTORS_SCHEMA,
            [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
        ),
        "shard",
    )
    assert rows_of(neighbours.search(neighbours.build_index(vectors), vectors)) == [
        (0, 1, 1, 5.0),
        (1, 1, 0, 5.0),
        (1, 2, 0, 5.0),
        (2, 1, 3, 2.0),
        (3, 1, 2, 2.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert neighbours.search(neighbours.build_index(empty_df), empty_df).collect() == []
