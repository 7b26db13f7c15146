"""Fuzzy line deduplication: unit tests against reference implementations, and end-to-end tests."""

import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ballast.llm import line_dedup, linking, queries, simhash
from ballast.llm.batches import counts_to_offsets, pack
from ballast.llm.collisions import NOTE_BITS
from ballast.llm.edit_distance import (
    edit_distance,
    single_gap_edit_distance,
    within_edits,
)
from ballast.llm.line_dedup import (
    FuzzyLineMatcher,
    dedup_lines,
    normalised_words,
    simhash_keys,
    word_commonness,
)
from ballast.llm.tables import MAX_BROADCAST_ROWS_KEY
from ballast.llm.words import GOLDEN_RATIO_64
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_input_table,
    assert_conflicting_columns_preserved,
    with_pair_counter,
    documents,
    replace_words,
    sentence,
    smallest_reachable,
    with_conflicting_columns,
)
from tests.support import rows_of


def levenshtein(left, right) -> int:
    row = range(len(right) + 1)
    for left_item in left:
        prev_row, row = row, [row[0] + 1]
        for n, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[n] + (left_item != right_item),
                    prev_row[n + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_similar_pairs(lines: list[str], percent: int) -> list[tuple[int, int]]:
    def is_similar(left: list[str], right: list[str]) -> bool:
        return 100 * levenshtein(left, right) <= (100 - percent) * max(
            len(left), len(right)
        )

    pairs = combinations(range(len(lines)), 2)
    return [(a, b) for a, b in pairs if is_similar(lines[a].split(), lines[b].split())]


def pack_lines(lines: list[str]) -> pa.Array:
    words = normalised_words(pa.array(lines))
    return pack(words.offsets, words.hashes().astype(np.uint32))


def get_blocking_keys(
    lines: list[str], percent: int = 80
) -> list[dict[int, list[int]]]:
    """Return, for each line, a mapping from blocking key to the position tags of its occurrences."""
    keys = FuzzyLineMatcher(percent).shingle_keys(
        word_commonness(pack_lines(lines[::3])), pack_lines(lines)
    )
    keys_per_line = [{} for _ in lines]
    for tags_by_key, line_keys in zip(keys_per_line, keys.to_pylist()):
        for key in line_keys:
            tags_by_key.setdefault(key >> NOTE_BITS, []).append(key % 2**NOTE_BITS)
    return keys_per_line


def is_candidate_pair(left: dict, right: dict, percent: int = 80) -> bool:
    tag_pairs = [
        pair
        for key in left.keys() & right.keys()
        for pair in product(left[key], right[key])
    ]
    return (
        bool(tag_pairs)
        and FuzzyLineMatcher(percent).aligned(*np.array(tag_pairs).T).any()
    )


def reference_dedup_texts(texts: dict[int, str]) -> list[tuple[int, str]]:
    """Deduplicate lines across texts by comparing all pairs of distinct lines."""

    def tokenize(line: str) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\W_]+", line.lower()))

    def is_similar(shorter: tuple, longer: tuple) -> bool:
        max_edits = len(longer) // 5
        return (
            len(longer) - len(shorter) <= max_edits
            and edit_distance(shorter, longer) <= max_edits
        )

    lines = {tokenize(line) for text in texts.values() for line in text.split("\n")} - {
        ()
    }
    roots = smallest_reachable(
        p for p in combinations(sorted(lines, key=len), 2) if is_similar(*p)
    )
    seen, deduped = set(), []
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in text.split("\n"):
            if (
                not (root := roots.get(tokenize(line), tokenize(line)))
                or root not in seen
            ):
                retained_lines.append(line)
            seen.add(root)
        deduped.append((doc_id, "\n".join(retained_lines)))
    return deduped


def perturb_line(line: str, num_edits: int, seed: int) -> str:
    """Apply `num_edits` synthetic word substitutions, insertions or deletions to `line`."""
    words, rng = line.split(), random.Random(seed)
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        new_word = f"x{rng.getrandbits(30):x}"
        words[position : position + 1] = rng.choice(
            [[new_word], [new_word, words[position]], []]
        )
    return " ".join(words)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.text("abc", max_size=25),
    st.text("abc", max_size=25),
    st.sampled_from([1, 3, 64]),
)
def test_edit_distance_matches_levenshtein(left, right, strip_size):
    assert edit_distance(left, right, strip_size) == levenshtein(left, right)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=12), st.text("abc", min_size=1, max_size=12))
def test_single_gap_distance_is_upper_bound_on_edit_distance(left, right):
    items = np.frombuffer((left + right).encode(), np.uint8)
    offsets = counts_to_offsets([len(left), len(right)])
    forward, reverse, to_self = single_gap_edit_distance(
        items, offsets, np.array([0, 1, 1]), np.array([1, 0, 1])
    )
    assert (
        levenshtein(left, right) <= forward == reverse <= max(len(left), len(right))
        and to_self == 0
    )


def test_anchored_edit_check_is_exact_on_long_sequences():
    original = sentence(1, 3000).split()
    for variant in (
        perturb_line(" ".join(original), 400, 0).split(),
        original[500:] + original[:500],
    ):
        distance = edit_distance(original, variant)
        assert within_edits(original, variant, distance) and not within_edits(
            original, variant, distance - 1
        )


def candidate_recall(lines: list[str], num_edits: int) -> float:
    keys = get_blocking_keys(
        lines + [replace_words(line, num_edits, n) for n, line in enumerate(lines)]
    )
    return np.mean(
        [
            is_candidate_pair(left, right)
            for left, right in zip(keys, keys[len(lines) :])
        ]
    )


@pytest.mark.parametrize(
    "length, changes", [(12, 1), (12, 2), (50, 1), (50, 10), (100, 20)]
)
def test_similar_lines_share_a_blocking_key_and_unrelated_lines_do_not(length, changes):
    lines = [sentence(n, length) for n in range(200)]
    assert candidate_recall(lines, changes) == 1
    keys = get_blocking_keys(lines)
    assert not any(left.keys() & right.keys() for left, right in zip(keys, keys[1:]))


@pytest.mark.parametrize("changes", [10, 300])
def test_long_similar_lines_share_a_blocking_key(changes):
    lines = [" ".join(f"w{n}x{word}" for word in range(1500)) for n in range(200)]
    assert candidate_recall(lines, changes) == 1


@pytest.mark.parametrize("percent", [1, 49, 50, 66, 67, 75, 80])
def test_filters_have_no_false_negatives_on_two_word_vocabulary(percent):
    lines = [
        " ".join(line)
        for length in range(1, 8)
        for line in product("ab", repeat=length)
    ]
    similar_pairs = find_similar_pairs(lines, percent)
    keys = get_blocking_keys(lines, percent)
    assert all(is_candidate_pair(keys[a], keys[b], percent) for a, b in similar_pairs)
    all_pairs = np.array(list(combinations(range(len(lines)), 2)))
    is_match = FuzzyLineMatcher(percent).edit_test(
        pa.table({"words": pack_lines(lines)})
    )(*all_pairs.T)
    assert list(map(tuple, all_pairs[is_match])) == similar_pairs


@pytest.mark.parametrize("length", [8, 40, 204, 255, 256, 400, 520, 1200])
def test_lines_remain_candidates_at_maximum_position_shift(length):
    line = [f"w{n}" for n in range(length)]
    padding = [f"x{n}" for n in range(length // 4)]
    shift = length // 10
    variants = [
        padding + line,
        line + padding,
        line[length // 5 :],
        padding[:shift] + line[: length - shift],
    ]
    line_keys, *variant_keys = get_blocking_keys(
        [" ".join(words) for words in [line, *variants]]
    )
    assert all(
        is_candidate_pair(line_keys, keys) and is_candidate_pair(keys, line_keys)
        for keys in variant_keys
    )


def test_lines_sharing_a_phrase_at_distant_positions_are_not_candidates():
    phrase = "four quite rare words"
    filler = "the " * 30
    left, right = get_blocking_keys([f"{phrase} {filler}", f"{filler} {phrase}"])
    rare_keys = {key: tags for key, tags in left.items() if len(tags) == 1}
    assert rare_keys.keys() & right.keys() and not is_candidate_pair(rare_keys, right)


def test_sketch_prefilter_keeps_exactly_the_rows_with_a_match_in_their_tile():
    rng = np.random.default_rng(0)
    matcher = FuzzyLineMatcher()
    lines = [
        perturb_line(sentence(n % 300, 8 + n % 300), n // 300 * 2, n)
        for n in range(400)
    ]
    sizes = np.array([len(line.split()) for line in lines])
    table = pa.table(
        {
            "tile": np.arange(400) % 2,
            "sketch": line_dedup._packed_narrow_sketches(pack_lines(lines)),
            "least": sizes,
            "most": sizes + rng.integers(0, 3, 400),
            "radius": rng.choice([0, 0, 0, 12], 400),
        }
    ).sort_by("tile")
    pairs = np.array(
        [(a, b) for a, b in combinations(range(400), 2) if a // 200 == b // 200]
    )
    matched_indices = np.unique(pairs[matcher.sketch_test(table)(*pairs.T)])
    assert 100 < len(matched_indices) < 400
    assert (
        np.flatnonzero(matcher.sketch_screen(table)).tolist()
        == matched_indices.tolist()
    )


def test_word_frequencies_include_every_word_of_every_line(spark):
    words = pack_lines([*(f"the w{n}" for n in range(40_000)), "the " * 500 + "end"])
    lines_df = spark.createDataFrame(pa.table({"words": words})).repartition(3)
    np.testing.assert_array_equal(
        line_dedup._corpus_word_frequencies(lines_df), word_commonness(words)
    )


def test_word_set_features_are_independent_of_batch_position():
    lines = [
        "",
        "a",
        "a a a",
        "b a b a",
        *(sentence(n, 1 + n % 9) for n in range(2500)),
    ]
    batch_features = line_dedup._word_set_features(pack_lines(lines)).to_pylist()
    assert batch_features == [
        line_dedup._word_set_features(pack_lines([line]))[0].as_py() for line in lines
    ]
    assert [len(set(words)) for words in batch_features] == [
        len(line.split()) for line in lines
    ]
    assert len(set(batch_features[2]) & set(batch_features[3])) == 2


@pytest.mark.parametrize("stretches", [1, 2, 255, 256, 5000])
@pytest.mark.parametrize("least", [0, 2**32 - 50])
def test_selects_lowest_ranks_per_segment(stretches, least):
    rng = np.random.default_rng(stretches)
    sizes = rng.integers(1, 30, stretches)
    offsets = counts_to_offsets(sizes)
    counts = rng.integers(0, sizes + 1)
    ranks = rng.integers(least, 2**32, offsets[-1], np.uint32)
    is_selected = np.isin(
        np.arange(len(ranks)), line_dedup._lowest_rank_positions(ranks, offsets, counts)
    )
    for start, stop, count in zip(offsets, offsets[1:], counts):
        selected_by_rank = is_selected[start:stop][np.argsort(ranks[start:stop])]
        assert selected_by_rank[:count].all() and (count or not selected_by_rank.any())
    assert least or is_selected.sum() <= 1.01 * counts.sum()


def test_simhash_block_bits_are_majority_vote_of_assigned_features():
    lengths = [0, 5, 20, 700]
    blocks_per_feature = [4, 4, 2, 1]
    features = np.random.default_rng(0).integers(
        2**64, size=sum(lengths), dtype=np.uint64
    )
    offsets = counts_to_offsets(lengths)
    for line_idx, blocks in enumerate(
        simhash.compute_fingerprints(features, offsets)[0].tolist()
    ):
        line_features = features[offsets[line_idx] : offsets[line_idx + 1]].tolist()
        first_block = {
            feature: feature * int(GOLDEN_RATIO_64) % 2**64 >> 61
            for feature in line_features
        }
        for block_idx, block in enumerate(blocks):
            assigned = [
                f
                for f in line_features
                if (block_idx - first_block[f]) % 8 < blocks_per_feature[line_idx]
            ]
            bit_counts = (
                sum(feature >> bit & 1 for feature in assigned) for bit in range(64)
            )
            assert block == sum(
                (2 * count > len(assigned)) << bit
                for bit, count in enumerate(bit_counts)
            )


@pytest.mark.parametrize(
    "length, changes, recall",
    [
        (10, 1, 0.7),
        (20, 2, 0.85),
        (50, 3, 0.99),
        (50, 5, 0.9),
        (100, 3, 1.0),
        (50, 10, 0.3),
    ],
)
def test_simhash_blocking_meets_recall_without_false_positives(length, changes, recall):
    lines = [sentence(n, length) for n in range(300)]
    variants = [replace_words(line, changes, n) for n, line in enumerate(lines)]
    line_keys, variant_keys = (
        list(map(set, simhash_keys(pack_lines(x)).to_pylist()))
        for x in (lines, variants)
    )
    assert np.mean([bool(a & b) for a, b in zip(line_keys, variant_keys)]) >= recall
    assert not any(a & b for a, b in zip(line_keys, line_keys[1:]))


def test_query_matches_brute_force_and_simhash_alone_finds_most_duplicates(
    spark, sample_docs, tmp_path
):
    texts = sample_docs.text[sample_docs.n_chars < 2500][:25].to_dict()
    for copy_number, (doc_id, text) in product((1, 2), list(texts.items())):
        lines = enumerate(text.split("\n"), doc_id)
        perturbed = (
            perturb_line(line, len(line.split()) * copy_number // 11, n)
            for n, line in lines
        )
        texts[(-1) ** copy_number * 1000 + doc_id] = "\n".join(perturbed)
    docs = documents(spark, list(texts.items()))
    result = queries.texts_without_repeated_lines(
        spark, write_input_table(docs, tmp_path)
    )
    assert rows_of(result, "doc_id", "text") == reference_dedup_texts(texts)

    def count_removed_lines(deduped_df) -> int:
        return sum(n for (n,) in rows_of(deduped_df, "n_removed"))

    removed_by_simhash = count_removed_lines(
        dedup_lines(docs, FuzzyLineMatcher(complete=False))
    )
    assert (
        0.6 * count_removed_lines(result)
        < removed_by_simhash
        < count_removed_lines(result)
    )


def test_comparisons_scale_linearly_with_templated_lines(spark):
    def count_comparisons(num_lines: int) -> int:
        template = "this entry was posted in the forum by"
        lines = [f"{template} a{n} b{n} c{n}" for n in range(num_lines)]
        near_duplicates = [f"{template} x{n} b{n} y{n}" for n in range(0, 900, 9)]
        matcher, pair_counter = with_pair_counter(
            spark, FuzzyLineMatcher, "sketch_test", "edit_test"
        )
        result = dedup_lines(
            documents(spark, list(enumerate(lines + near_duplicates))), matcher
        )
        affected_ids = rows_of(result.filter("n_removed > 0"), "doc_id")
        assert affected_ids == [(num_lines + n,) for n in range(100)]
        return pair_counter.value

    assert count_comparisons(20_000) < 2.3 * count_comparisons(10_000)


def test_dissimilar_lines_in_a_large_bucket_are_pruned_before_verification(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "SCREEN_BLOCK", 100)
    lines = [" ".join(f"w{n}x{word}" for word in range(40)) for n in range(200)]
    lines += [replace_words(line, 8, n) for n, line in enumerate(lines[:20])]
    sketches = line_dedup._packed_narrow_sketches(pack_lines(lines)).to_pylist()
    matcher = FuzzyLineMatcher()
    sketches_df = support.make_df(
        spark,
        "id long, sketch binary, least long, most long, radius long",
        [(n, sketch, 40, 40, 0) for n, sketch in enumerate(sketches)],
    )
    linker = linking.Linker(sketches_df, matcher.sketch_test, lit(1), 512, patience=50)
    bucket_df = support.make_df(
        spark, "group long, id long", [(0, n) for n in range(220)]
    )
    candidates_df = linker.neighbourhoods(bucket_df, matcher.sketch_screen)
    assert rows_of(candidates_df, "id", "component") == [
        (n, 0) for n in [*range(20), *range(200, 220)]
    ]


def test_similarity_threshold_is_exact_for_very_long_lines(spark):
    line = sentence(3, 60_000).lower()[:-1]
    rows = [
        (1, line),
        (2, perturb_line(line, 6000, 0)),
        (3, replace_words(line, 12_001, 1)),
    ]
    assert rows_of(dedup_lines(documents(spark, rows)), "doc_id", "n_removed") == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]


@pytest.mark.parametrize("percent", [80, 90, 95])
def test_dedup_matches_brute_force_near_the_threshold(spark, percent):
    lines = []
    for length in (4, 5, 9, 12, 19, 20, 39, 50, 100):
        line, max_edits = (
            sentence(length, length).lower()[:-1],
            (100 - percent) * length // 100,
        )
        lines += [
            line,
            replace_words(line, max_edits, 1),
            replace_words(line, max_edits + 1, 2),
            f"{line} more",
        ]
        lines += [
            perturb_line(line, max_edits + seed % 2, seed) for seed in range(3, 9)
        ]
    roots = smallest_reachable(find_similar_pairs(lines, percent))
    result = dedup_lines(
        documents(spark, list(enumerate(lines))), FuzzyLineMatcher(percent)
    )
    assert rows_of(result, "doc_id", "n_removed") == [
        (n, roots.get(n, n) < n) for n in range(len(lines))
    ]


def test_keeps_first_occurrence_of_each_duplicate_cluster(spark):
    line = sentence(1, 60)
    distinct_lines = [sentence(n) for n in range(2, 6)]
    reversed_line = " ".join(reversed(line.split()))
    chinese = "".join(map(chr, range(0x4E00, 0x4E40)))
    rows = [
        (2, f"{line.upper()}!\n\n{distinct_lines[0]}\n---\n{distinct_lines[0]}\r"),
        (1, f"{distinct_lines[1]}\n{line}\n\n---"),
        (3, f"{replace_words(line, 1, 0)}\n{reversed_line}\n{distinct_lines[2]}"),
        (4, f"“{line}”"),
        (5, f"{chinese}\n{chinese[:30]}梦{chinese[31:]}。"),
        (None, f"{distinct_lines[3]}\n{distinct_lines[2]}"),
    ]
    result = dedup_lines(documents(spark, rows))
    assert rows_of(result, "doc_id", "text", "n_lines", "n_removed") == [
        (1, rows[1][1], 4, 0),
        (2, f"\n{distinct_lines[0]}\n---", 5, 2),
        (3, f"{reversed_line}\n{distinct_lines[2]}", 3, 1),
        (4, "", 1, 1),
        (5, chinese, 2, 1),
        (None, distinct_lines[3], 2, 1),
    ]


def test_identical_rows_across_batches_count_once_and_removals_reference_retained_line(
    spark,
):
    line = sentence(1, 60)
    near_duplicate = replace_words(line, 1, 0)
    rows = (
        [(1, f"{line}\nown\nOwn!")] * 5
        + [(2, near_duplicate)] * 3
        + [(None, f"last\n{near_duplicate}")] * 2
    )
    docs = documents(spark, rows).coalesce(2)
    matcher = FuzzyLineMatcher(complete=False)
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        result = dedup_lines(docs, matcher)
        duplicates_df = line_dedup.find_duplicate_lines(docs, matcher)
    expected = [(1, f"{line}\nown")] * 5 + [(2, "")] * 3 + [(None, "last")] * 2
    assert rows_of(result, "doc_id", "text") == expected
    position_cols = "place.row.doc_id", "place.line", "keeper.row.doc_id", "keeper.line"
    assert rows_of(duplicates_df, *position_cols) == [
        (1, 2, 1, 1),
        (2, 0, 1, 0),
        (None, 1, 1, 0),
    ]


def test_large_bucket_split_into_blocks_matches_brute_force(spark):
    lines = [replace_words(sentence(1, 20).lower()[:-1], n % 6, n) for n in range(150)]
    roots = smallest_reachable(find_similar_pairs(lines, 80))
    with support.settings(
        spark, support.LARGE_DATA_SETTINGS | {MAX_BROADCAST_ROWS_KEY: "0"}
    ):
        small_block_matcher = FuzzyLineMatcher(block_lines=10, block_bytes=8000)
        result = dedup_lines(
            documents(spark, list(enumerate(lines))), small_block_matcher
        )
        assert rows_of(result, "doc_id", "n_removed") == [
            (n, roots.get(n, n) < n) for n in range(150)
        ]


def test_unchanged_texts_are_not_shuffled_when_broadcast_is_disabled(spark):
    rng = random.Random(0)
    lines = [
        " ".join(f"{rng.getrandbits(40):x}" for _ in range(200)) for _ in range(2000)
    ]
    docs = documents(spark, list(enumerate([*lines, f"{lines[0]} more", lines[1]])))

    def run_dedup():
        assert rows_of(dedup_lines(docs), "text") == [
            (t,) for t in sorted([*lines, "", ""])
        ]

    no_broadcast_conf = {
        MAX_BROADCAST_ROWS_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with support.settings(spark, no_broadcast_conf):
        assert support.measure_shuffle_bytes(spark, run_dedup) < 20 * 200 * len(lines)


def test_edge_case_rows_without_duplicate_lines_are_unchanged(odd_docs):
    result = dedup_lines(with_conflicting_columns(odd_docs, "n_removed", "lines"))
    assert rows_of(result, "doc_id", "text") == rows_of(odd_docs, "doc_id", "text")
    assert rows_of(result, "n_removed") == [(0,)] * len(EDGE_CASE_ROWS)
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_handles_corpus_without_words(spark, rows):
    assert rows_of(dedup_lines(documents(spark, rows)), "doc_id", "text") == rows
