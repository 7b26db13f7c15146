"""Feature extraction for the two document views used by the quality classifiers.

The content view has word, character and repetition features of the text. The metadata view ignores
the words. It has descriptive columns, such as source and language, and layout features: line count,
line lengths and compression ratio.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log2, rint, struct, xxhash64
from pyspark.sql.types import NumericType

from ballast.llm.batches import (
    map_chunks,
    offsets_to_segment_ids,
    pack_rows,
    run_starts,
    unpack_rows,
)
from ballast.llm.tables import sanitise_text
from ballast.llm.words import GOLDEN_RATIO_64, NON_WHITESPACE, Words, encode_texts

# Byte classes, matched in order. The last pattern is a catch-all.
BYTE_CLASS_PATTERNS = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[\x80-\xFF]",
    rb"\n",
    rb"\s",
    rb"[.,]",
    rb".",
)
BYTE_CLASS_TABLE = bytes(
    next(
        class_id
        for class_id, pattern in enumerate(BYTE_CLASS_PATTERNS)
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)
KIND_PAIRS = len(BYTE_CLASS_PATTERNS) ** 2
WORD_BUCKETS = 128
WORD_LENGTHS = 13
REPETITION_MEASURES = 3
TAG_BUCKETS = 96
OUTLINE_MEASURES = 4
OUTLINE_STEPS = 16

CONTENT_WIDTH = KIND_PAIRS + WORD_BUCKETS + WORD_LENGTHS + REPETITION_MEASURES
TOTAL_WIDTH = CONTENT_WIDTH + TAG_BUCKETS + OUTLINE_MEASURES * OUTLINE_STEPS
CONTENT = slice(0, CONTENT_WIDTH)
METADATA = slice(CONTENT_WIDTH, TOTAL_WIDTH)


def _histograms(offsets: np.ndarray, values: np.ndarray, num_bins: int) -> np.ndarray:
    flat_indices = offsets_to_segment_ids(offsets) * num_bins + values.astype(np.int64)
    return np.bincount(flat_indices, minlength=(len(offsets) - 1) * num_bins).reshape(
        -1, num_bins
    )


def _repetition_features(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count consecutive duplicate words, repeated trigrams and repeats of the most frequent word."""
    num_docs = len(offsets) - 1
    doc_idx = offsets_to_segment_ids(offsets)
    shift = np.uint64(32)

    def count_values_per_doc(
        values: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(doc_indices.view(np.uint64) << shift | values >> shift)
        starts = run_starts(keys)
        return (keys[starts] >> shift).view(np.int64), np.diff(starts, append=len(keys))

    repeats_previous = (hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    in_same_doc = doc_idx[2:] == doc_idx[:-2]
    trigrams = (
        hashes[2:] + GOLDEN_RATIO_64 * (hashes[1:-1] + GOLDEN_RATIO_64 * hashes[:-2])
    )[in_same_doc]
    trigram_doc_idx, trigram_counts = count_values_per_doc(
        trigrams, doc_idx[2:][in_same_doc]
    )
    top_word_repeats = np.zeros(num_docs, np.int64)
    word_doc_idx, word_counts = count_values_per_doc(hashes, doc_idx)
    np.maximum.at(top_word_repeats, word_doc_idx, word_counts - 1)
    trigram_repeats = np.bincount(trigram_doc_idx, trigram_counts - 1, num_docs)
    return np.column_stack(
        [
            np.bincount(doc_idx[1:][repeats_previous], minlength=num_docs),
            trigram_repeats,
            top_word_repeats,
        ]
    )


def content_view(texts: pa.Array) -> np.ndarray:
    """Return square-root frequencies of byte-class bigrams, word hashes, word lengths and repeats."""
    data, offsets = encode_texts(texts)
    byte_classes = np.frombuffer((b"\n" + data).translate(BYTE_CLASS_TABLE), np.uint8)
    bigrams = byte_classes[:-1] * len(BYTE_CLASS_PATTERNS) + byte_classes[1:]
    byte_features = [
        np.bincount(doc_bigrams, minlength=KIND_PAIRS)
        for doc_bigrams in np.split(bigrams, offsets[1:-1])
    ]
    words = Words.of(texts, NON_WHITESPACE)
    hashes = words.hashes()
    lengths = np.minimum(words.ends - words.starts, WORD_LENGTHS)
    word_features = np.hstack(
        [
            _histograms(words.offsets, hashes % WORD_BUCKETS, WORD_BUCKETS),
            _histograms(words.offsets, lengths - 1, WORD_LENGTHS),
            _repetition_features(hashes, words.offsets),
        ]
    )
    n_bytes = np.diff(offsets)[:, None]
    n_words = np.maximum(np.diff(words.offsets), 1)[:, None]
    return np.sqrt(np.hstack([byte_features / n_bytes, word_features / n_words]))


def metadata_view(texts: pa.Array, tags: pa.ListArray) -> np.ndarray:
    """Return indicator features for the hashed `tags` and the log-bucketed layout statistics."""
    layout_stats = []
    for data in texts.cast(pa.large_binary()).to_pylist():
        line_lengths = list(map(len, data.split(b"\n")))
        compressed_size = len(pa.compress(data, "lz4_raw"))
        layout_stats.append(
            (
                len(line_lengths),
                max(line_lengths),
                len(data) / len(line_lengths),
                (len(data) / compressed_size) ** 4,
            )
        )
    buckets = np.minimum(
        np.log2(1 + np.array(layout_stats)).astype(int), OUTLINE_STEPS - 1
    )
    offsets = tags.offsets.to_numpy()
    tag_features = _histograms(
        offsets - offsets[0], tags.flatten().to_numpy() % TAG_BUCKETS, TAG_BUCKETS
    )
    return np.hstack(
        [tag_features, np.eye(OUTLINE_STEPS)[buckets].reshape(len(texts), -1)]
    )


def _concat_views(rows: pa.StructArray) -> np.ndarray:
    texts, tags = rows.flatten()
    return np.hstack([content_view(texts), metadata_view(texts, tags)]).astype(
        np.float16
    )


def map_views(
    docs: DataFrame, metadata: Sequence[str], func, return_type: pa.DataType
) -> Column:
    """Apply `func` to the concatenated feature matrix of both views for each batch of `docs`.

    Each `metadata` column is hashed into one tag. Numeric columns are first bucketed by order of
    magnitude, and null is a separate category.
    """

    def hash_column(name: str) -> Column:
        value = col(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = rint(log2(F.abs(value.cast("double")) + 1))
        return xxhash64(lit(name), value)

    tags = array(*map(hash_column, metadata)).cast("array<long>")
    inputs = struct(sanitise_text("text").alias("text"), tags.alias("tags"))
    return map_chunks(
        inputs, lambda: lambda rows: func(_concat_views(rows)), return_type
    )


def packed_views(docs: DataFrame, metadata: Sequence[str]) -> Column:
    return map_views(docs, metadata, pack_rows, pa.binary())


def unpack_views(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_rows(packed, np.float16, TOTAL_WIDTH)
