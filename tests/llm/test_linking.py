"""Tests for connected components and within-group linking against all-pairs union-find."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit

from ballast.llm import collisions, components, linking
from ballast.llm.components import connected_components
from ballast.llm.linking import Linker, merge_labels
from ballast.llm.prefixes import prefix_buckets
from tests.llm.corpus import smallest_reachable
from tests.support import make_df, rows_of, settings


def within_two(rows):
    values = rows["value"].to_numpy()
    return lambda left, right: np.abs(values[left] - values[right]) <= 2


def pairs_within_groups(memberships) -> set[tuple]:
    groups = defaultdict(set)
    for group, member in memberships:
        groups[group].add(member)
    return {
        pair for members in groups.values() for pair in combinations(sorted(members), 2)
    }


@pytest.mark.parametrize("task_edges", [1, 1000])
def test_chains_stars_and_duplicate_edges_resolve_to_minimum_id(
    spark, monkeypatch, task_edges
):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    chain = random.Random(0).sample(range(100, 200), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(300, 900)),
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    random.Random(0).shuffle(edges)
    expected = {
        node: root for node, root in smallest_reachable(edges).items() if node != root
    }
    assert (
        dict(connected_components(make_df(spark, "a long, b long", edges)).collect())
        == expected
    )


@pytest.mark.parametrize("crowd", [4, 1000])
def test_splitting_groups_into_blocks_preserves_components(spark, monkeypatch, crowd):
    monkeypatch.setattr(linking, "CROWD", crowd)
    rng = random.Random(1)
    values = [rng.choice([50, rng.randrange(500)]) for _ in range(300)]
    groups = {0: range(240), 1: range(230, 260), 2: range(260, 263), 3: [299]}
    edges = [
        (a, b)
        for members in groups.values()
        for a, b in combinations(members, 2)
        if abs(values[a] - values[b]) <= 2
    ]
    memberships = make_df(
        spark, "group long, id long", [(g, n) for g in groups for n in groups[g]]
    )
    payloads = make_df(spark, "id long, value long", enumerate(values))
    is_edge_target = col("id").isin([*{b for _, b in edges}])
    clusters_df = Linker(payloads, within_two, lit(1), 25, patience=4).classes(
        memberships,
        lambda large_groups: large_groups.withColumn("host", is_edge_target),
    )
    assert dict(clusters_df.collect()) == smallest_reachable(edges)


def test_finds_shared_keys_across_batches_with_a_hot_key(spark, monkeypatch):
    for name, value in {"SENT_BYTES": 1, "RECEIVED_BYTES": 1, "HOT": 3}.items():
        monkeypatch.setattr(collisions, name, value)
    rng = random.Random(2)
    ids = [rng.getrandbits(64) - 2**63 for _ in range(500)]
    rows = [
        (rng.choice(ids), rng.sample(range(-4000, 0), n % 7) + [7] * (n % 3 == 0))
        for n in range(900)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        df = make_df(spark, "id long, keys array<long>", rows).coalesce(3)
        actual = collisions.group_by_shared_keys(df, "keys", lambda keys: keys, 3000)
    assert pairs_within_groups(rows_of(actual)) == pairs_within_groups(
        (key, n) for n, keys in rows for key in keys
    )


@pytest.mark.parametrize("hot", [4, 1000])
def test_groups_ids_with_matching_tags_on_a_shared_key(spark, monkeypatch, hot):
    for name, value in {"SENT_BYTES": 1, "RECEIVED_BYTES": 1, "HOT": hot}.items():
        monkeypatch.setattr(collisions, name, value)
    rng = random.Random(4)
    tagged_keys = [
        (rng.choice([7, rng.randrange(-90, 0)]), rng.randrange(9)) for _ in range(600)
    ]
    rows = [
        (n, [key << collisions.NOTE_BITS | tag])
        for n, (key, tag) in enumerate(tagged_keys)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        df = make_df(spark, "id long, keys array<long>", rows).coalesce(3)
        actual = rows_of(
            collisions.group_by_shared_keys(
                df, "keys", lambda keys: keys, 600, np.equal
            )
        )
    matching_pairs = pairs_within_groups(zip(tagged_keys, range(600)))
    assert (
        matching_pairs
        <= pairs_within_groups(actual)
        <= pairs_within_groups((key, n) for n, (key, _) in enumerate(tagged_keys))
    )
    if hot > len(rows):
        assert {n for _, n in actual} == {n for pair in matching_pairs for n in pair}


def test_every_similar_pair_shares_a_prefix_bucket_with_one_side_as_host(spark):
    rng = random.Random(3)
    sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(300)]
    rows = [(0, n, list(tokens)) for n, tokens in enumerate(sets)]
    buckets = prefix_buckets(
        make_df(spark, "group long, id long, tokens array<long>", rows),
        75,
        lambda size, overlap: floor(175 * overlap / 75) - size,
    )
    member_buckets, host_buckets = ([set() for _ in sets] for _ in range(2))
    for group, n, is_host in buckets.collect():
        member_buckets[n].add(group)
        host_buckets[n] |= {group} if is_host else set()
    pairs = combinations(range(300), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 500
    assert all(
        host_buckets[a] & member_buckets[b] or host_buckets[b] & member_buckets[a]
        for a, b in similar_pairs
    )


def test_fully_matching_group_needs_one_comparison_per_member():
    comparison_counts = []

    def always_match(left, right):
        comparison_counts.append(len(left))
        return np.ones(len(left), bool)

    assert not merge_labels(np.zeros(5000), np.arange(5000), always_match).any()
    assert sum(comparison_counts) == 4999
