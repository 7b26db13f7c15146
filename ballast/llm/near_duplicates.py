"""Detect near-duplicate documents using MinHash LSH, odd sketches and exact set comparison.

Identical shingle sets are deduplicated first. The remaining sets become candidates if they share a
band of MinHash samples. Each document's samples are also hashed into a parity bitmap, its odd
sketch (Mitzenmacher, Pagh and Pham, 2014). Shared samples cancel in the XOR of two sketches, so its
popcount estimates high similarities accurately from 128 bytes. Candidates that pass the sketch
filter are grouped into neighbourhoods, and only their texts are fetched and compared exactly. Large
groups whose members fall just below the threshold are first split by their rarest shingles.
"""

import math
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from ballast.llm.batches import (
    to_list_array,
    map_chunks,
    counts_to_offsets,
    pack_rows,
    run_starts,
    unpack_rows,
)
from ballast.llm.collisions import group_by_shared_keys
from ballast.llm.linking import Linker, PairPredicate
from ballast.llm.prefixes import prefix_buckets
from ballast.llm.tables import (
    broadcast_if_small,
    row_key,
    temp_column_name,
    store,
    stores_result,
    sanitise_text,
)
from ballast.llm.words import (
    NON_WHITESPACE,
    Words,
    splitmix64,
    generate_seeds,
    hash_sequences,
)
from ballast.operators.skew import skew_safe_join

SKETCH_BITS = 1024

# Sketch test tolerance, in standard deviations above the mean for a pair at the threshold.
SKETCH_MARGIN = 5.0

# Sketch tests are cheap, so all pairs are tested in LSH buckets of up to this many documents.
SKETCH_MAX_ATTEMPTS = 128

# Batch size for both the shingles permuted at once and the documents whose samples are in memory.
STRIDE = 256

SIGNATURE_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "sketch": pa.binary(),
    }
)


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `percent`.

    With the defaults, the false negative rate is below three in a million for a pair exactly at
    the threshold, and far lower for more similar pairs. The two block sizes limit memory per task
    and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    samples: int = 512
    bands: int = 48
    band_samples: int = 5
    block_sketches: int = 512
    block_bytes: int = 500_000

    def __post_init__(self):
        if self.bands * self.band_samples > self.samples or not 0 < self.percent <= 100:
            raise ValueError(
                "the bands must fit into the samples, and percent be from 1 to 100"
            )

    def signatures(self, texts: pa.Array) -> pa.Array:
        starts = range(0, len(texts), STRIDE)
        return pa.concat_arrays(
            [self._signatures(texts[start : start + STRIDE]) for start in starts]
        )

    def _signatures(self, texts: pa.Array) -> pa.Array:
        salts = generate_seeds(self.samples)
        permutations = salts.astype(np.uint32) | 1
        min_hashes = np.full((len(texts), self.samples), 2**32 - 1, np.uint32)
        shingle_sets = self._hashed_sets(texts)
        for shingles, doc_min_hashes in zip(shingle_sets, min_hashes):
            for start in range(0, len(shingles), STRIDE):
                permuted = (
                    shingles[start : start + STRIDE, None].astype(np.uint32)
                    * permutations
                )
                np.minimum(doc_min_hashes, permuted.min(axis=0), out=doc_min_hashes)
        samples = splitmix64(min_hashes + salts)
        banded = samples[:, : self.bands * self.band_samples].reshape(
            -1, self.band_samples
        )
        bit_indices = (samples % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
            len(texts)
        )[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(texts)) & 1
        )
        columns = [
            pa.array([len(shingles) for shingles in shingle_sets]),
            pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ]
            ),
            to_list_array(
                self.bands * np.arange(len(texts) + 1),
                banded.sum(axis=1).view(np.int64),
            ),
            pack_rows(np.packbits(parities.astype(bool)).reshape(len(texts), -1)),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(SIGNATURE_TYPE))

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words.of(texts, NON_WHITESPACE)
        width = self.shingle_words
        word_hashes = words.hashes()
        padded = np.append(word_hashes, np.zeros(width, np.uint64))
        window_hashes = splitmix64(
            sum(
                padded[i : i + len(word_hashes)] * (seed | 1)
                for i, seed in enumerate(generate_seeds(width))
            )
        )
        shingle_sets = []
        for start, stop in zip(words.offsets, words.offsets[1:]):
            if 0 < stop - start < width:
                shingle_sets.append(
                    hash_sequences(word_hashes[start:stop], np.array([0, stop - start]))
                )
            else:
                sorted_hashes = np.sort(
                    window_hashes[start : max(start, stop - width + 1)]
                )
                shingle_sets.append(sorted_hashes[run_starts(sorted_hashes)])
        return shingle_sets

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self._hashed_sets(texts)
        return to_list_array(
            counts_to_offsets([*map(len, shingle_sets)]),
            np.concatenate(shingle_sets).view(np.int64),
        )

    def sketch_limit(self) -> float:
        """Return the maximum Hamming distance between the sketches of a candidate pair.

        With k samples per document, similarity J leaves m = 2 k (1 - J) samples unmatched across
        the pair, which set n / 2 (1 - exp(-2 m / n)) of the n bits in the XOR. Both sampling and
        hashing into the bitmap add variance.
        """
        similarity, n = self.percent / 100, SKETCH_BITS
        unmatched = 2 * self.samples * (1 - similarity)
        slope = math.exp(-2 * unmatched / n)
        sampling_variance = 2 * unmatched * similarity * slope**2
        hashing_variance = n / 4 * (1 - slope**2) - unmatched * slope**2
        return n / 2 * (1 - slope) + SKETCH_MARGIN * math.sqrt(
            sampling_variance + hashing_variance
        )

    def sketch_test(self, rows: pa.Table) -> PairPredicate:
        sketches = unpack_rows(rows["sketch"], np.uint64, SKETCH_BITS // 64)
        max_distance = self.sketch_limit()
        return (
            lambda a, b: np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1)
            <= max_distance
        )

    def exact_test(self, rows: pa.Table) -> PairPredicate:
        """Build a predicate that verifies sketch matches on the raw shingles, not their hashes."""
        sketch_filter = self.sketch_test(rows)
        texts = rows["text"]

        @cache
        def get_shingles(row: int) -> set[bytes]:
            words = texts[row].as_py().encode().lower().split()
            shifted = (words[i:] for i in range(min(self.shingle_words, len(words))))
            return set(map(b" ".join, zip(*shifted)))

        def is_similar(a: set, b: set) -> bool:
            overlap = len(a) - len(a - b)
            return 100 * overlap >= self.percent * (len(a) + len(b) - overlap)

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = sketch_filter(left, right)
            pairs = zip(left[is_match].tolist(), right[is_match].tolist())
            is_match[is_match] = [
                is_similar(get_shingles(a), get_shingles(b)) for a, b in pairs
            ]
            return is_match

        return verify_pairs


def _split_by_rare_shingles(
    method: MinHash, texts: DataFrame, crowds: DataFrame
) -> DataFrame:
    """Split the large candidate groups in `crowds` by prefix filtering.

    Sets of sizes n and m are similar at p percent if they overlap by at least p (n + m) / (100 + p).
    """
    tokens = map_chunks(col("text"), lambda: method.shingle_lists, pa.list_(pa.int64()))
    return prefix_buckets(
        crowds.join(texts, "id").select("group", "id", tokens.alias("tokens")),
        method.percent,
        lambda size, overlap: floor((100 + method.percent) * overlap / method.percent)
        - size,
    )


@stores_result
def _assign_representatives(docs: DataFrame, method: MinHash) -> DataFrame:
    """Return each document's `row` key, `n_shingles` and smallest key in its cluster (`keeper`)."""
    keyed = docs.select(row_key().alias("row"), sanitise_text("text").alias("text"))
    signature = map_chunks(col("text"), lambda: method.signatures, SIGNATURE_TYPE)
    signatures = store(keyed.select("row", signature.alias("of")).select("row", "of.*"))
    distinct_sets = store(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("row").alias("row"),
            *(first(name).alias(name) for name in ("bands", "sketch")),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    buckets = group_by_shared_keys(
        distinct_sets,
        "bands",
        lambda bands: bands,
        method.bands * distinct_sets.count(),
    )
    neighbourhoods = Linker(
        distinct_sets.select("id", "sketch"),
        method.sketch_test,
        lit(1),
        method.block_sketches,
        SKETCH_MAX_ATTEMPTS,
    ).neighbourhoods(buckets)
    candidates = store(
        distinct_sets.select("id", "row", "digest", "sketch").join(neighbourhoods, "id")
    )
    candidate_texts = store(
        keyed.join(
            broadcast_if_small(candidates.select("row", "id"), candidates.count()),
            "row",
        )
        .select("id", "text")
        .dropDuplicates(["id"])
        .join(candidates.select("id", "sketch"), "id")
        .withColumn("bytes", octet_length("text"))
    )
    weight = col("bytes") + method.block_bytes // method.block_sketches
    clusters = (
        Linker(candidate_texts, method.exact_test, weight, method.block_bytes)
        .classes(
            neighbourhoods.toDF("id", "group"),
            partial(_split_by_rare_shingles, method, candidate_texts),
        )
        .join(candidates.select("id", "row", "digest"), "id")
    )
    cluster_reps = clusters.groupBy("component").agg(F.min("row").alias("of_class"))
    cluster_rep_by_digest = skew_safe_join(
        clusters, cluster_reps, ["component"]
    ).select("digest", "of_class")
    reps_by_digest = distinct_sets.select("digest", col("row").alias("of_set")).join(
        cluster_rep_by_digest, "digest", "left"
    )
    return skew_safe_join(signatures, reps_by_digest, ["digest"], "left").select(
        "row", "n_shingles", coalesce("of_class", "of_set", "row").alias("keeper")
    )


def cluster_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Cluster `docs`, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Texts are split on ASCII whitespace and A to Z are lowercased. A text shorter than one shingle
    counts as a single shingle. `component_id` is the smallest id in the connected component, and
    the document with that id is kept. Every match is verified against the full texts.

    Null texts and texts with no words match nothing. Duplicate rows get identical results, and
    different texts with the same id are separate documents. `component_id` is null only if the
    component has no non-null id. Empty input returns no rows. Only `doc_id` and `text` are read.
    """
    doc_id = col("row.doc_id")
    representative_id = col("keeper.doc_id")
    return _assign_representatives(docs, method).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        representative_id.alias("component_id"),
        doc_id.eqNullSafe(representative_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each near-duplicate cluster.

    Exact duplicates are reduced to one row. All rows with no words and all columns are preserved.
    """
    key_col = temp_column_name()
    is_representative_col = temp_column_name()
    duplicate_keys = store(
        _assign_representatives(docs, method)
        .filter(col("n_shingles") > 0)
        .groupBy(
            col("row").alias(key_col),
            (col("row") == col("keeper")).alias(is_representative_col),
        )
        .count()
        .filter(~col(is_representative_col) | (col("count") > 1))
        .drop("count")
    )
    keyed = docs.withColumn(key_col, row_key())
    flagged = keyed.join(
        broadcast_if_small(duplicate_keys, duplicate_keys.count()), key_col, "left"
    )
    deduplicated = flagged.filter(col(is_representative_col)).dropDuplicates([key_col])
    return (
        flagged.filter(col(is_representative_col).isNull())
        .union(deduplicated)
        .drop(key_col, is_representative_col)
    )
