"""Tests for word classes and class model scores, using a reference scorer and held-out text."""

import math
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ballast.llm import queries
from ballast.llm.class_model import ClassModel, score_corpus, tag
from ballast.llm.queries_sql import UNIGRAM_SCORES_SQL
from ballast.llm.word_classes import (
    END_CLASS,
    RARE_CLASS,
    Exchange,
    count_class_bigrams,
    exchange,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_input_table,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_frames_equal,
    to_pandas,
    rows_of,
    settings,
)

WORD_CLASS_SIZES = {"det": 4, "adj": 40, "noun": 60, "verb": 40}


def generate_sentences(seed: int, sentences: int = 20) -> str:
    """Generate sentences from a toy grammar, prefixing each word with its part of speech."""
    rng = random.Random(seed)
    pos_tags = ["det", "adj", "noun", "verb", "det", "noun"] * sentences
    return " ".join(
        f"{pos}_{int(WORD_CLASS_SIZES[pos] * rng.random() ** 2)}" for pos in pos_tags
    )


def tokens(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


def build_reference_scorer(
    train_texts: list[str], class_by_word: dict[str, int], n_classes: int
):
    counts = Counter(w for text in train_texts for w in tokens(text))
    transition_counts = defaultdict(Counter)

    def iter_transitions(text):
        classes = [END_CLASS] * 2 + [
            class_by_word.get(word, RARE_CLASS) for word in tokens(text)
        ]
        return zip(tokens(text), zip(classes, classes[1:]), classes[2:])

    for _, history, word_class in (
        step for text in train_texts for step in iter_transitions(text)
    ):
        for start in range(3):
            transition_counts[history[start:]][word_class] += 1
    unknown_count = 1 + sum(count == 1 for count in counts.values())
    class_sizes = transition_counts[()] + Counter({RARE_CLASS: unknown_count})

    def transition_prob(history: tuple, word_class: int) -> float:
        observed = transition_counts[history]
        n_distinct = max(len(transition_counts[history]), 1)
        backoff_prob = (
            transition_prob(history[1:], word_class) if history else 1 / n_classes
        )
        return (observed[word_class] + n_distinct * backoff_prob) / (
            observed.total() + n_distinct
        )

    def word_prob(word: str, history: tuple, word_class: int) -> float:
        normaliser = sum(transition_prob(history, class_id) for class_id in class_sizes)
        return (
            transition_prob(history, word_class)
            / normaliser
            * counts.get(word, unknown_count)
            / class_sizes[word_class]
        )

    return lambda text: sum(
        math.log10(word_prob(*step)) for step in iter_transitions(text)
    )


@pytest.fixture(scope="module")
def toy_model(spark):
    docs = documents(spark, [(n, generate_sentences(n)) for n in range(200)])
    return ClassModel.fit(docs, Exchange(classes=10, anchors=60))


def test_exchange_converges_to_local_likelihood_maximum():
    word_ids = np.random.default_rng(0).zipf(1.5, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (np.roll(word_ids, 1), word_ids), 1)

    def log_likelihood(classes: np.ndarray) -> float:
        counts = count_class_bigrams(bigrams, classes, 6)
        totals = counts.sum(axis=1)
        previous = classes[np.roll(word_ids, 1)]
        current = classes[word_ids]
        return np.log(
            counts[previous, current] / totals[previous] / totals[current]
        ).sum()

    initial = np.r_[0, 1, 2 + np.arange(12) % 4]
    best = exchange(bigrams, initial, 6)
    neighbours = [
        np.where(np.arange(14) == w, c, best) for w in range(2, 14) for c in range(2, 6)
    ]
    assert (
        log_likelihood(initial)
        < log_likelihood(best)
        >= max(map(log_likelihood, neighbours)) - 1e-3
    )


def test_classes_recover_parts_of_speech_for_anchor_and_other_words(toy_model):
    words = to_pandas(toy_model.vocabulary).query("word != ''")
    assert (
        len(words) == sum(WORD_CLASS_SIZES.values())
        and (words["class"] > RARE_CLASS).all()
    )
    assert words.word.str.split("_").str[0].groupby(words["class"]).nunique().max() == 1


def test_word_order_affects_score_but_not_base_score(spark, toy_model):
    text = generate_sentences(999)
    shuffled = " ".join(random.Random(0).sample(text.split(), len(text.split())))
    scores = toy_model.score(documents(spark, [(1, text), (2, shuffled)]))
    original_row, shuffled_row = scores.orderBy("doc_id").collect()
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        original_row.score > original_row.base_score
        and shuffled_row.perplexity > 10 * original_row.perplexity
    )


def test_known_and_unknown_word_probabilities_sum_to_one_for_every_history(toy_model):
    words = to_pandas(toy_model.vocabulary)
    classes = np.append(words["class"], RARE_CLASS)
    emission_probs = (
        np.append(words["count"], toy_model.unknown) / toy_model.class_sizes[classes]
    )
    np.testing.assert_allclose(toy_model.transitions[..., classes] @ emission_probs, 1)


def test_vocabulary_join_scores_match_in_memory_lookup(spark, toy_model):
    docs = documents(
        spark, [(n, f"{generate_sentences(n)} new{n} NOUN_3") for n in range(300, 320)]
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        joined = toy_model.score_tagged(tag(docs, toy_model.vocabulary, common_words=3))
    assert_frames_equal(joined, toy_model.score(docs))


def test_edge_case_scores_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "One\x0bONE\x0c é É\xa0x"),
        (11, generate_sentences(1)),
        (12, generate_sentences(2)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "classes", "doc", "of"
    )
    is_training = col("doc_id") % 2 == 1
    method = Exchange(classes=8, anchors=30)
    result = score_corpus(docs, is_training, method)
    class_by_word = dict(
        rows_of(method.vocabulary(docs.where(is_training)), "word", "class")
    )
    reference_scorer = build_reference_scorer(
        [row[1] for row in rows if (row[0] or 0) % 2], class_by_word, 8
    )
    assert sorted(row.score for row in result.collect()) == pytest.approx(
        sorted(reference_scorer(row[1]) for row in rows)
    )
    assert_conflicting_columns_preserved(result)


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, sample, sample_docs
):
    docs = sample_docs.reset_index()
    docs["held_out"] = [zlib.crc32(str(n).encode()) % 7 == 2 for n in docs.doc_id]
    with duckdb.connect() as conn:
        conn.register("documents", pa.table(docs))
        expected = pa.table(conn.sql(UNIGRAM_SCORES_SQL))
    result = queries.language_model_scores(spark, sample)
    assert_frames_equal(result.select(*expected.column_names), expected)
    held_out = to_pandas(result.where("held_out"))
    assert (held_out.score > held_out.base_score).mean() > 0.95 and (
        held_out.score < 0
    ).all()


def test_empty_training_set_gives_zero_scores(spark):
    result = score_corpus(documents(spark, [(1, "two words"), (2, None)]), lit(False))
    columns = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    assert rows_of(result, *columns) == [(1, 0, 0, 0, 0), (3, 0, 0, 0, 0)]


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    assert (
        queries.language_model_scores(
            spark, write_input_table(no_docs, tmp_path)
        ).collect()
        == []
    )
