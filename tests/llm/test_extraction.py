"""Tests for main-text extraction on held-out layouts, handwritten pages and malformed HTML."""

import html
import re
from itertools import product

import numpy as np
import pandas as pd
import pytest

from ballast.llm import extraction, queries
from ballast.llm.boosting import fit_trees
from ballast.llm.dom import LABEL_ATTRIBUTE, parse
from ballast.llm.layouts import generate_training_page
from tests.llm.corpus import LONG_TEXT, sentence, with_conflicting_columns
from tests.llm.pages import HANDWRITTEN_PAGES
from tests.support import make_df, rows_of

A, B, C, OTHER = (sentence(n, 45) for n in range(4))
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport", "About")
)

# Synthetic pages mapped to their expected article text blocks.
PAGES = {
    f"""<!DOCTYPE html><title>Site</title><script>document.write("</p>{OTHER}")</script>
    <header><a href="/">Site</a><nav><ul>{MENU}</ul></nav></header>
    <div id="cookieBanner">We use cookies, as everyone does. <button>Accept</button></div>
    <main><article><h1>Fish &amp; chips</h1><p>{A}<div class="ad-slot">Buy now, pay later.</div>
    <h2>More</h2><p>{B}</p><ul><li>Salt<li>Vinegar</ul><p hidden>{OTHER}</p></article>
    <section id="comments"><h2>Comments</h2><div><p>{OTHER}</p></div><div><p>{C}</p></div></section>
    </main><aside><p>{OTHER}</p></aside><footer>&copy; Site</footer>""": [
        *("Fish & chips", A, "More", B, "Salt", "Vinegar")
    ],
    f"""<div><div><ul>{MENU}</ul></div><div><h1>Plain</h1><p>{A}</p><p>{B}</p><p>{C}</p></div>
    <div><a href="/a">Terms</a> | <a href="/b">Privacy</a></div></div>""": [
        "Plain",
        A,
        B,
        C,
    ],
    f"""<div class="page has-sidebar"><div class="post-body"><h1>Wrapped</h1><p>{A}
    <p>a\t<b>b</b>c<br>d&#233; &lt;e&gt;<form><p>Sign up today.</p><input></form><p>{B}</div>
    <div class="sidebar"><p>{OTHER}</p></div>""": [
        "Wrapped",
        A,
        "a bc dé <e>",
        B,
    ],
    f"<table><tr><td><ul>{MENU}</ul><td><h1>Old</h1><p>{A}<p>{B}</table>": [
        "Old",
        A,
        B,
    ],
    f"<html><body><p>{A}</p><p>{B}</p></body></html>": [A, B],
    f"<nav><ul>{MENU}</ul></nav><footer>&copy; Site</footer>": [],
}


@pytest.fixture(scope="module")
def extract(spark):
    model = extraction.train_extractor(extraction.generate_training_pages(spark))

    def extract_texts(pages: list) -> list[str]:
        pages_df = with_conflicting_columns(
            make_df(spark, "page_id long, html string", enumerate(pages)), "text"
        )
        extracted = pages_df.coalesce(2).withColumn(
            "text", extraction.extract_main_text("html", model)
        )
        return [text for _, text in rows_of(extracted, "page_id", "text")]

    return extract_texts


def test_extracts_articles_from_handwritten_pages(extract):
    assert extract(list(PAGES)) == ["\n\n".join(blocks) for blocks in PAGES.values()]


@pytest.fixture(scope="module")
def hand_written_texts(extract) -> dict[str, str]:
    return dict(
        zip(
            HANDWRITTEN_PAGES, extract([page for page, _ in HANDWRITTEN_PAGES.values()])
        )
    )


@pytest.mark.parametrize("name", HANDWRITTEN_PAGES)
def test_extracts_exact_article_text_from_common_markup(hand_written_texts, name):
    assert hand_written_texts[name].split("\n\n") == HANDWRITTEN_PAGES[name][1]


def test_learns_non_english_class_names_from_labelled_pages(spark):
    def build_page(seed: int, label_attribute: str) -> str:
        parts = [
            f'<div class="{name}" {label_attribute}="{is_main}">{sentence(seed + is_main, 40)}</div>'
            for is_main, name in enumerate(["werbung", "inhalt"])
        ]
        return "".join(parts[:: 1 if seed % 2 else -1])

    train_df = make_df(
        spark, "html string", [(build_page(n, LABEL_ATTRIBUTE),) for n in range(100)]
    )
    test_df = make_df(
        spark,
        "page_id long, html string",
        [(n, build_page(n, "title")) for n in (500, 501)],
    )
    text = extraction.extract_main_text("html", extraction.train_extractor(train_df))
    assert rows_of(test_df.select("page_id", text)) == [
        (n, sentence(n + 1, 40)) for n in (500, 501)
    ]


def test_high_precision_and_recall_on_held_out_layouts(extract):
    pages = [generate_training_page(seed) for seed in range(10**6, 10**6 + 300)]
    texts = extract([page.replace(LABEL_ATTRIBUTE, "title") for page in pages])
    actual = {
        (n, block)
        for n, text in enumerate(texts)
        for block in text.split("\n\n")
        if block
    }
    labelled_blocks = (
        page.blocks([node.is_main for node in page.nodes]) for page in map(parse, pages)
    )
    expected = {
        (n, block) for n, blocks in enumerate(labelled_blocks) for block in blocks
    }
    assert len(actual & expected) >= 0.96 * max(len(actual), len(expected))


def test_extracts_edge_case_pages_without_truncation(extract):
    long_page = "<article><h1>Long</h1><p>" + LONG_TEXT.replace("\n", "<p>")
    deep_page = "<div>" * 3000 + f"<article><p>{A}</p><![odd]></span><p>{B}"
    pages = [None, "", "<!-- open", long_page, deep_page, deep_page]
    full_text = "Long\n\n" + LONG_TEXT.replace("\n", "\n\n")
    assert extract(pages) == ["", "", "", full_text, f"{A}\n\n{B}", f"{A}\n\n{B}"]
    assert extract([]) == []


def test_parses_arbitrarily_long_numeric_character_references():
    page = parse(f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#0;</p>")
    assert page.nodes[1].text == "A \ufffd \ufffd"


def test_query_returns_article_text_for_every_page(spark, sample):
    def extract_article(page: str) -> str:
        parts = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = pd.read_parquet(f"{sample}/pages.parquet").itertuples(index=False)
    expected = sorted(
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in pages
    )
    assert rows_of(queries.page_texts(spark, sample)) == expected


@pytest.mark.parametrize("seed", range(20))
def test_decoding_finds_optimal_consistent_selection(seed):
    parent = np.array([0, 0, 1, 1, 3, 3, 0, 6, 0])
    levels = list(map(np.array, [[0], [1, 6, 8], [2, 3, 7], [4, 5]]))
    log_odds = np.random.default_rng(seed).normal(size=9)

    def is_consistent(mask: np.ndarray) -> bool:
        return set(parent[1:][mask[1:]]) == {node for node in parent if mask[node]}

    best = max(
        filter(is_consistent, map(np.array, product([False, True], repeat=9))),
        key=log_odds.dot,
    )
    np.testing.assert_array_equal(
        extraction.select_content_nodes(log_odds, parent, levels), best
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4)).astype(np.float32)
    labels = features[:, 0] * features[:, 1] > 0
    model = fit_trees(features[:5000], labels[:5000])
    assert np.mean((model.log_odds(features[5000:]) > 0) == labels[5000:]) > 0.95
