"""Tests for licence scanning against a brute-force phrase search, and on reworded notices."""

import math
import random
import re

import pytest

from ballast.llm import queries
from ballast.llm.__main__ import main
from ballast.llm.licence_templates import LICENCE_BY_PHRASE, TEMPLATES
from ballast.llm.licences import scan_licences
from tests.llm.corpus import (
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

MIT = TEMPLATES[0].text
OTHER_LICENCES = {
    "gpl-3": "Public License, version 3",
    "all-rights-reserved": "All rights reserved",
}


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_template_scores(
    texts: list[str], templates: list, slack: int
) -> list[list[tuple]]:
    """Return each text's (label, score) template matches, trying every offset without an index."""
    corpus = [
        *texts,
        *LICENCE_BY_PHRASE,
        *(" ".join([t.text, *t.key_phrases]) for t in templates),
    ]
    word_sets = [set(words_of(doc)) for doc in corpus]

    def score_template(words: list[bytes], template) -> float:
        def occurs_between(ngram: list[bytes], low: int, high: int) -> bool:
            return any(
                words[i : i + len(ngram)] == ngram for i in range(max(low, 0), high + 1)
            )

        template_words = words_of(template.text)
        phrases = list(map(words_of, template.key_phrases))
        idf = [
            math.log1p(len(word_sets) / sum(word in word_set for word_set in word_sets))
            for word in template_words
        ]
        scores = [0.0]
        for start in range(-len(template_words), len(words)):
            low, high = start - slack, start + slack
            if all(
                occurs_between(phrase, low, high + len(template_words) - len(phrase))
                for phrase in phrases
            ):
                bigram_starts = [
                    n
                    for n in range(len(template_words) - 1)
                    if occurs_between(template_words[n : n + 2], low + n, high + n)
                ]
                scores.append(
                    sum(
                        idf[n]
                        for n in {*bigram_starts, *(n + 1 for n in bigram_starts)}
                    )
                    / sum(idf)
                )
        return max(scores)

    scored = (
        [(t.label, score_template(words_of(text), t)) for t in templates]
        for text in texts
    )
    return [sorted(match for match in matches if match[1] >= 0.7) for matches in scored]


def reference_mentions(text: str | None) -> tuple[int, list[tuple]]:
    words = words_of(text)
    phrases = [
        (phrase.encode().split(), label) for phrase, label in LICENCE_BY_PHRASE.items()
    ]
    return len(words), [
        (label, start)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]


def scan_notices(spark, texts: list[str]) -> list[list]:
    scanned = scan_licences(documents(spark, list(enumerate(texts))).coalesce(2))
    return [row.notices for row in sorted(scanned.collect())]


def test_query_counts_all_mentions_and_adds_labels(spark, sample, sample_docs):
    rows = queries.licence_report(spark, sample).collect()
    assert len(rows) == len(sample_docs)
    for row in rows:
        text = sample_docs.text[row.doc_id]
        n_words, mentions = reference_mentions(text)
        starts = [start for _, start in mentions]
        base_labels = {label for label, _ in mentions}
        bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            n_words,
            len(starts),
            *bounds,
            ",".join(sorted(base_labels)),
        )
        assert row.labels == ",".join(
            sorted(base_labels | {k for k, v in OTHER_LICENCES.items() if v in text})
        )
        assert 0.7 <= row.score <= 1 if row.labels else row.score == 0


def test_detects_all_templates_in_one_document(spark):
    (notices,) = scan_notices(
        spark, ["\n".join([LONG_TEXT, *(t.text for t in TEMPLATES)])]
    )
    assert sorted((n.label, n.score) for n in notices) == sorted(
        (t.label, 1.0) for t in TEMPLATES
    )


def test_tolerates_rewording_but_requires_word_order_and_key_phrases(spark):
    reworded = MIT.replace("this software", "the Acme Widget").replace("merge, ", "")
    texts = [
        "one two three " + reworded.upper().replace(" ", "\n# "),
        MIT.replace("free of charge", "for a charge"),
        " ".join([*sorted(MIT.split()), "free of charge without restriction"]),
        "Licensed under the GNU General Public License, version 2. " + generate_text(1),
        "All of their rights were reserved for the public.",
    ]
    actual = scan_notices(spark, texts)
    assert [[notice.label for notice in notices] for notices in actual] == [
        ["mit"],
        [],
        [],
        ["gpl-2"],
        [],
    ]
    assert actual[0][0].word in (3, 4) and 0.8 < actual[0][0].score < 1


@pytest.mark.parametrize("slack", [0, 6])
def test_index_scores_match_brute_force_sliding_window(spark, slack):
    rng, texts = random.Random(0), []
    templates = [t for t in TEMPLATES if len(words_of(t.text)) > 1][::4]
    # Add synthetic noise to the notices by replacing, deleting and inserting words.
    for template in templates * 6:
        parts = template.text.split()
        for _ in range(rng.randrange(len(parts) // 8 + 2)):
            index = rng.randrange(len(parts))
            parts[index : index + rng.randrange(2)] = ["filler"] * rng.choice(
                [0, 1, 1, 5, 9]
            )
        texts.append(" ".join(["intro"] * rng.randrange(20) + parts))
    docs = documents(spark, list(enumerate(texts))).coalesce(2)
    scanned = sorted(scan_licences(docs, templates, slack=slack).collect())
    expected = brute_force_template_scores(texts, templates, slack)
    assert 20 < sum(map(bool, expected)) < len(texts)
    assert [sorted((n.label, n.score) for n in row.notices) for row in scanned] == [
        [(label, pytest.approx(score)) for label, score in matches]
        for matches in expected
    ]


def test_handles_edge_cases_and_does_not_match_across_rows(spark, odd_docs):
    texts = [
        "cc by",
        "nc",
        "CC-BY_NC cc by nc",
        "under the MİT license",
        LONG_TEXT + " cc by nc",
    ]
    docs = odd_docs.unionByName(
        with_conflicting_columns(documents(spark, list(enumerate(texts))).coalesce(1))
    )
    scanned = scan_licences(with_conflicting_columns(docs, "mentions", "n_words"))
    for row in scanned.collect():
        assert (
            row.n_words,
            [mention[:2] for mention in row.mentions],
        ) == reference_mentions(row.text)
    assert_conflicting_columns_preserved(scanned)


def test_empty_input_returns_no_rows(no_docs):
    assert scan_licences(no_docs).collect() == []


def test_cli_saves_report(spark, sample, sample_docs, tmp_path):
    main(["licence_report", "--data", sample, "--save", f"{tmp_path}/report"])
    assert spark.read.parquet(f"{tmp_path}/report").count() == len(sample_docs)
