"""Tests for near-duplicate detection against exact all-pairs Jaccard similarity."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ballast.llm import queries
from ballast.llm.batches import unpack_rows
from ballast.llm.near_duplicates import (
    SKETCH_BITS,
    MinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ballast.llm.tables import MAX_BROADCAST_ROWS_KEY
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_pair_counter,
    documents,
    replace_words,
    generate_text,
    sentence,
    smallest_reachable,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, rows_of, settings


def reference_clusters(texts: dict[int, str]) -> list[tuple]:
    def get_shingles(text: str) -> set:
        words = text.encode().lower().split()
        return {b" ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {
            b""
        }

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    roots = smallest_reachable(
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets.items(), 2)
        if not left.isdisjoint(right) and 4 * len(left & right) >= 3 * len(left | right)
    )
    return sorted(
        (n, len(shingle_sets[n]), roots.get(n, n), roots.get(n, n) == n)
        for n in shingle_sets
    )


def numbered(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def test_query_clusters_match_brute_force(spark, sample, sample_docs):
    expected = reference_clusters(sample_docs.text.to_dict())
    assert rows_of(queries.near_duplicate_groups(spark, sample)) == expected


def test_multi_block_bucket_and_threshold_cases_match_brute_force(spark):
    variants = [replace_words(sentence(1, 150), n % 7, n) for n in range(200)]
    # Sharing 75 of 100 shingles is a match but 74 is not; chained matches cluster transitively.
    boundary_cases = [
        numbered(0, 104),
        numbered(0, 79),
        numbered(200, 304),
        numbered(200, 278),
    ]
    chain = [numbered(400 + shift, 504 + shift) for shift in (0, 36, 12, 24)]
    short_texts = ["Two words", "two\tWORDS\n", "words two", "É", "é"]
    texts = dict(enumerate([*variants, *boundary_cases, *chain, *short_texts]))
    with settings(spark, LARGE_DATA_SETTINGS | {MAX_BROADCAST_ROWS_KEY: "0"}):
        small_block_minhash = MinHash(block_sketches=40, block_bytes=50_000)
        actual = rows_of(
            cluster_near_duplicates(
                documents(spark, [*texts.items()]), small_block_minhash
            )
        )
    assert actual == reference_clusters(texts)
    assert [row[2] for row in actual[200:]] == [
        200,
        200,
        202,
        203,
        *[204] * 4,
        208,
        208,
        210,
        211,
        212,
    ]


@pytest.mark.parametrize(
    "own_words", [20, 32], ids=["similarity 0.67", "similarity 0.52"]
)
def test_comparisons_scale_linearly_with_documents_just_below_threshold(
    spark, own_words
):
    def count_comparisons(num_docs: int) -> int:
        template = numbered(0, 104 - own_words)
        starts = range(200, 200 * (num_docs + 1), 200)
        texts = [f"{template} {numbered(start, start + own_words)}" for start in starts]
        near_duplicates = [text.rsplit(" ", 10)[0] for text in texts[:300:10]]
        minhash, pair_counter = with_pair_counter(
            spark, MinHash, "sketch_test", "exact_test"
        )
        clusters_df = cluster_near_duplicates(
            documents(spark, [*enumerate(texts + near_duplicates)]), minhash
        )
        dropped = rows_of(clusters_df.filter("NOT kept"), "doc_id", "component_id")
        reference_texts = dict(enumerate(texts[:300])) | dict(
            enumerate(near_duplicates, num_docs)
        )
        assert dropped == [
            (n, root)
            for n, _, root, is_kept in reference_clusters(reference_texts)
            if not is_kept
        ]
        assert len(dropped) >= 30
        return pair_counter.value

    assert count_comparisons(6000) < 2.3 * count_comparisons(3000)


@pytest.mark.parametrize("similarity", [0.75, 0.9, 0.97])
def test_odd_sketches_estimate_high_jaccard_similarity(similarity):
    minhash = MinHash()
    starts = range(0, 200_000, 1000)
    texts = [
        numbered(n, n + 4 + round(400 * fraction))
        for n in starts
        for fraction in (1, similarity)
    ]
    sketches = unpack_rows(
        minhash.signatures(pa.array(texts)).field("sketch"), np.uint8, SKETCH_BITS // 8
    )
    hamming_distances = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    estimates = 1 + SKETCH_BITS / (4 * minhash.samples) * np.log(
        1 - 2 * hamming_distances / SKETCH_BITS
    )
    assert abs(estimates.mean() - similarity) < 0.01 and estimates.std() < 0.03
    assert hamming_distances.max() < minhash.sketch_limit()


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    extra_rows = [
        (20, replace_words(LONG_TEXT, 50, 0)),
        (21, generate_text(4)),
        (22, None),
        (23, "ONE"),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS + extra_rows), "keeper"
        )
    )
    assert [n for (n,) in rows_of(deduped_df, "doc_id")] == [
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        8,
        9,
        21,
        22,
    ]
    assert_conflicting_columns_preserved(deduped_df)


def test_edge_case_rows_each_form_their_own_cluster(odd_docs):
    actual = rows_of(cluster_near_duplicates(odd_docs))
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(
        doc_id == component_id and is_kept
        for doc_id, _, component_id, is_kept in actual
    )
    assert [row[1] for row in actual[:4]] == [0, 0, 0, 1]


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
    assert cluster_near_duplicates(no_docs).collect() == []
