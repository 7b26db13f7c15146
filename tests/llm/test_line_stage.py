"""Tests for the corpus pipeline's line deduplication stage."""

import corpus_pipeline
from ballast.llm import line_dedup
from tests.support import make_df, rows_of

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long"


def test_passes_each_text_to_dedup_once(spark, monkeypatch):
    original_dedup_lines = line_dedup.dedup_lines
    captured_rows = []

    def spy_dedup_lines(docs):
        captured_rows.extend(docs.collect())
        return original_dedup_lines(docs)

    monkeypatch.setattr(line_dedup, "dedup_lines", spy_dedup_lines)
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, "menu", "a", 4), (2, "menu\nstory", None, 10)]
    )
    result = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    assert rows_of(result) == [(1, "menu", "a", 4), (2, "story", None, 5)]
    assert repr(captured_rows).count("story") == 1


def test_shingle_ranking_uses_full_corpus_word_counts(spark, monkeypatch):
    original_word_commonness = line_dedup.word_commonness
    word_totals = []

    def spy_word_commonness(*words):
        word_totals.append(line_dedup._count_word_buckets(*words).sum())
        return original_word_commonness(*words)

    monkeypatch.setattr(line_dedup, "word_commonness", spy_word_commonness)
    text = "\n".join([*(f"w{n}" for n in range(31_000)), "long " * 900])
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, text, "a", len(text))])
    assert rows_of(corpus_pipeline.remove_repeated_lines(spark, docs, "")) == rows_of(
        docs
    )
    assert word_totals == [31_900]
