"""Test the prefix-table encoder and the decoder against the sentencepiece library."""

import hashlib
import os

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ballast.llm import queries, tokenizer
from tests.llm.corpus import generate_text
from tests.support import make_df

REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=os.path.join(os.environ["TOKENIZER_DIR"], tokenizer.DEFAULT_MODEL)
)
VOCABULARY = tokenizer.Vocabulary.load()
ENCODER = tokenizer.Encoder(VOCABULARY)
DECODER = tokenizer.Decoder(VOCABULARY)

FRAGMENTS = [
    " ",
    " " * 7,
    "▁",
    "a",
    "the",
    "ing",
    "é",
    "\n",
    "\r",
    "梦",
    "🧿",
    "=",
    "-",
    "<s>",
    "1",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=60).map(
    "".join
)


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_eos=True)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5), st.booleans())
def test_encoder_matches_sentencepiece(texts, include_long_text):
    texts = texts + [generate_text(1, 20)] * include_long_text
    assert ENCODER(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_tied_merges_apply_left_to_right():
    texts = [
        pattern * repeats + "x"
        for pattern in (" ", "=", "ab")
        for repeats in range(200)
    ]
    assert ENCODER(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 28705])
        | st.integers(120, 300)
        | st.integers(0, 31999)
    )
)
def test_decoder_matches_sentencepiece(ids):
    assert DECODER(pa.array([ids], tokenizer.TOKEN_IDS_TYPE)).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) or ""
    ]


def test_edge_case_rows_round_trip(odd_docs):
    encoded = odd_docs.withColumn("ids", tokenizer.encode("text", VOCABULARY))
    rows = encoded.withColumn("decoded", tokenizer.decode("ids", VOCABULARY)).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row.ids == library_ids(row.text)
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_empty_input_returns_no_rows(no_docs):
    assert no_docs.select(tokenizer.round_trip("text", VOCABULARY)).collect() == []


def test_missing_ids_decode_to_empty_string_and_invalid_ids_to_null(spark):
    ids_df = make_df(
        spark, "ids array<int>", [(None,), ([],), ([264, None],), ([32000],), ([-1],)]
    )
    decoded = ids_df.coalesce(1).select(tokenizer.decode("ids", VOCABULARY)).collect()
    assert [text for (text,) in decoded] == ["", "", None, None, None]


def test_round_trip_query_hashes_match_sentencepiece(spark, sample, sample_docs):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(REFERENCE_TOKENIZER.decode(ids)),
        )
        for doc_id, ids in sample_docs.text.map(library_ids).items()
    }
    assert (
        set(map(tuple, queries.token_round_trip(spark, sample).collect())) == expected
    )
