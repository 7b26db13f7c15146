"""Tests for Merkle tree fingerprints against a reference implementation, and for edit detection."""

import hashlib
import re

import pytest
from pyspark.sql.functions import col

from ballast.llm.fingerprints import tree_similarity, locate_edits, merkle_tree
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, rows_of


def root_by_hand(text: str | None) -> str:
    def digest(level: str, content: str) -> str:
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections, previous = [], ""
    for paragraph in (text or "").split("\n"):
        sentences = re.split("(?<=[.!?]) |(?<=[。！？])", paragraph)
        node = digest(
            "paragraph", "".join(digest("sentence", sentence) for sentence in sentences)
        )
        if not previous.strip(" \t\r") or node < "2" or paragraph.startswith("#"):
            sections.append("")
        sections[-1] += node
        previous = paragraph
    return digest("root", "".join(digest("section", nodes) for nodes in sections))


def reference_similarity(left: str | None, right: str | None) -> float:
    """Compute length-weighted Jaccard similarity over the texts' sentences, without digests."""
    if (left or "") == (right or ""):
        return 1.0
    segmented = (re.sub("(?<=[。！？])", "\n", text or "") for text in (left, right))
    a, b = (set(re.split("\n|(?<=[.!?]) ", text)) for text in segmented)
    intersection, union = (
        sum(len(sentence) + 1 for sentence in sentences) for sentences in (a & b, a | b)
    )
    return intersection / (union + 1)


def trees(spark, rows):
    return documents(spark, rows).withColumn("tree", merkle_tree("text"))


def test_edge_case_roots_match_reference_without_python_udfs(odd_docs):
    roots_df = odd_docs.select("text", merkle_tree("text")["root"])
    assert all(root == root_by_hand(text) for text, root in roots_df.collect())
    assert not re.search(
        "Python|ArrowEval", roots_df._jdf.queryExecution().simpleString()
    )


def test_only_equal_texts_share_a_root(spark):
    texts = [
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\nb\n",
        "ab",
        "a\r\nb",
        "# a\nb",
        "",
        "\n",
        "a\nb",
        None,
    ]
    texts += ["a. b", "a.b", "a.  b", "a.\nb", "a. ", "a.", "a。b", "a。 b", "a。"]
    roots = rows_of(trees(spark, list(enumerate(texts))), "doc_id", "tree.root")
    assert [root for _, root in roots] == list(map(root_by_hand, texts))
    assert len({root for _, root in roots}) == len(texts) - 2


def test_similarity_measures_sentence_overlap(spark):
    cases = [
        ("aaaa\nbbbb", "aaaa\nbbbb", 1.0),
        (None, "", 1.0),
        ("aaaa\nbbbb", "bbbb\naaaa", 10 / 11),
        ("aaaa\nbbbb", "aaaa\nccccccccc", 5 / 21),
        ("aaaa", "bbbb", 0.0),
        ("aaa. bbb! cccc", "aaa. bbb! dddd", 10 / 21),
        ("aaa. bbb.", "aaa.\nbbb.", 10 / 11),
    ]
    pairs_df = make_df(spark, "one string, other string, expected double", cases)
    for actual, expected in pairs_df.select(
        tree_similarity(*map(merkle_tree, ["one", "other"])), "expected"
    ).collect():
        assert actual == pytest.approx(expected)


def test_similarity_matches_reference_for_original_and_spliced_documents(
    spark, sample_docs
):
    texts = [
        *sample_docs.text[:150],
        *(text or "" for _, text, *_ in EDGE_CASE_ROWS),
        "梦。好！\n梦。",
    ]
    pairs = list(zip(texts, texts[1:] + texts[:1]))
    # Create synthetic edits by replacing the second half of each text with that of another.
    pairs += [
        (left, left[: len(left) // 2] + right[len(right) // 2 :])
        for left, right in pairs
    ]
    pairs_df = make_df(
        spark, "n int, one string, other string", [(n, *p) for n, p in enumerate(pairs)]
    )
    actual = rows_of(
        pairs_df.select("n", tree_similarity(merkle_tree("one"), merkle_tree("other")))
    )
    assert [value for _, value in actual] == pytest.approx(
        [reference_similarity(*p) for p in pairs]
    )


def test_locates_edited_paragraphs(spark):
    old = generate_text(1, 200).split("\n")
    new = [
        *old[:20],
        "inserted",
        *old[20:90],
        "rewritten",
        *old[91:150],
        *old[151:],
        old[0],
    ]
    before = [
        (1, "\n".join(old)),
        (2, "same"),
        (2, "same"),
        (3, "gone"),
        (5, "a\nb"),
        (None, "x"),
    ]
    after = [(1, "\n".join(new)), (2, "same"), (4, None), (5, "b\na")]
    edits = locate_edits(trees(spark, before), trees(spark, after))
    assert rows_of(edits, "doc_id", "change", "paragraph", "n_chars") == [
        (1, "added", 20, 8),
        (1, "added", 91, 9),
        (1, "added", 200, len(old[0])),
        (1, "removed", 90, len(old[90])),
        (1, "removed", 150, len(old[150])),
        (3, "removed", 0, 4),
        (4, "added", 0, 0),
    ]


def test_locates_edited_sentences_within_paragraph(spark):
    before = trees(spark, [(1, "Title\nOne. Two. Three.\nEnd"), (2, "Same. Words.")])
    after = trees(
        spark, [(1, "Title\nOne. Three. Fourteen.\nEnd"), (2, "Same.\nWords.")]
    )
    edits = locate_edits(before, after, by_sentence=True)
    assert rows_of(edits, "doc_id", "change", "paragraph", "sentence", "n_chars") == [
        (1, "added", 1, 2, 9),
        (1, "removed", 1, 1, 4),
    ]


def test_insertion_preserves_other_section_digests(spark):
    text = generate_text(2, 200)
    digests = (
        trees(spark, [(1, text), (2, "new\n" + text)])
        .select("tree.sections.digest")
        .collect()
    )
    old, new = (set(row.digest) for row in digests)
    assert len(old) > 10 and len(old ^ new) <= 2


def test_empty_input_returns_no_edits(no_docs):
    empty_df = no_docs.withColumn("tree", merkle_tree(col("text")))
    assert locate_edits(empty_df, empty_df).collect() == []
