"""Token alignment between two tokenizers, for cross-tokenizer distillation or transfer.

Two tokenizations A and B of a text are split into groups at every byte offset where both have a
token boundary, and the two tokens ending there are linked. These shared boundaries (cuts) are found
with a two-pointer merge of the token end offsets. The merge is vectorized across the batch: one
state array holds the pointers for all texts, and each step advances all of them at once.

Linked tokens end at the same byte, so one is a suffix of the other. The number of distinct linked
id pairs is therefore bounded by the byte size of the two vocabularies, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from ballast.llm.batches import (
    to_list_array,
    map_chunks,
    flat,
    counts_to_offsets,
    offsets_to_segment_ids,
    run_starts,
    segment_sums,
)
from ballast.llm.tables import sanitise_text
from ballast.llm.token_bytes import ByteTokenizer

# Long texts are split into lanes of about this many tokens so that they do not stall the batch.
TOKENS_PER_LANE = 128

TEXT_CHUNK_BYTES = 1 << 20

TOKEN_IDS_TYPE = pa.list_(pa.int32())
LINKS_TYPE = pa.struct(
    {"a_id": TOKEN_IDS_TYPE, "b_id": TOKEN_IDS_TYPE, "count": TOKEN_IDS_TYPE}
)
ALIGNMENT_TYPE = pa.struct(
    {
        "a_ids": TOKEN_IDS_TYPE,
        "b_ids": TOKEN_IDS_TYPE,
        "a_cuts": TOKEN_IDS_TYPE,
        "b_cuts": TOKEN_IDS_TYPE,
    }
    | {"groups": pa.string(), "links": LINKS_TYPE}
)
LINK_SUPPORT_TYPE = pa.struct(
    {"n_links": pa.int64(), "n_best": pa.int64(), "count_sum": pa.int64()}
)


@dataclass(frozen=True)
class EncodedBatch:
    """Flat token `ids`, per-text `offsets`, and each token's end byte within the batch (`ends`)."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray


def _split_into_lanes(
    a: EncodedBatch, b: EncodedBatch, tokens_per_lane: int
) -> np.ndarray:
    """Return one column per lane, holding its first A, first B and last A token index.

    A lane is a whole text, or the part of one between known shared boundaries.
    """
    sampled_ends = a.ends[::tokens_per_lane]
    shared_ends = sampled_ends[
        b.ends[np.searchsorted(b.ends, sampled_ends)] == sampled_ends
    ]
    lane_ends = np.union1d(shared_ends, a.ends[a.offsets[a.offsets > 0] - 1])
    last_a = np.searchsorted(a.ends, lane_ends)
    last_b = np.searchsorted(b.ends, lane_ends)
    return np.array(
        [np.append(0, last_a + 1)[:-1], np.append(0, last_b + 1)[:-1], last_a]
    )


def match_token_boundaries(
    a: EncodedBatch, b: EncodedBatch, tokens_per_lane: int = TOKENS_PER_LANE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of every link, in order.

    Each lane advances past the token that ends first. If both end at the same byte, it records a
    link and advances past both. Finished lanes are dropped from the state.
    """
    matches = np.full(len(a.ids), -1)
    state = _split_into_lanes(a, b, tokens_per_lane)
    while state.shape[1]:
        a_idx, b_idx, last_a = state
        end_diff = a.ends[a_idx] - b.ends[b_idx]
        is_match = end_diff == 0
        matches[a_idx[is_match]] = b_idx[is_match]
        a_idx += end_diff <= 0
        b_idx += end_diff >= 0
        if (finished := a_idx > last_a).any():
            state = state[:, ~finished]
    linked_idx = np.flatnonzero(matches >= 0)
    return linked_idx, matches[linked_idx]


class Aligner:
    """Computes token alignments for an Arrow array of texts."""

    def __init__(self, a: ByteTokenizer, b: ByteTokenizer):
        self.encoders = [tokenizer.encoder() for tokenizer in (a, b)]
        self.surfaces = [
            pa.array(tokenizer.surfaces, pa.binary()) for tokenizer in (a, b)
        ]
        self.lengths = [
            pc.binary_length(surfaces).to_numpy() for surfaces in self.surfaces
        ]
        self.size = max(len(a.surfaces), len(b.surfaces))
        self.spellings = pa.array(
            [f"{n}{sep}" for sep in ",|;" for n in range(self.size)]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        a, b = self._encode(texts)
        a_idx, b_idx = match_token_boundaries(a, b)
        offsets = np.searchsorted(a_idx, a.offsets)
        text_ids = offsets_to_segment_ids(offsets)
        columns = [
            to_list_array(a.offsets, a.ids),
            to_list_array(b.offsets, b.ids),
            to_list_array(offsets, (a_idx + 1 - a.offsets[text_ids]).astype(np.int32)),
            to_list_array(offsets, (b_idx + 1 - b.offsets[text_ids]).astype(np.int32)),
            self._written(a, b, a_idx, b_idx),
            self._counted(text_ids, a.ids[a_idx], b.ids[b_idx], offsets),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(ALIGNMENT_TYPE))

    def _encode(self, texts: pa.Array) -> list[EncodedBatch]:
        """Encode with both tokenizers. Texts that fail to round-trip in either get no tokens."""
        expected_bytes = pc.binary_join_element_wise("", texts, " ").cast(pa.binary())
        token_lists = [encode(texts) for encode in self.encoders]
        is_lossless = np.ones(len(texts), bool)
        for (ids, offsets), surfaces in zip(map(flat, token_lists), self.surfaces):
            decoded = pc.binary_join(to_list_array(offsets, surfaces.take(ids)), b"")
            is_lossless &= pc.equal(decoded, expected_bytes).to_numpy(
                zero_copy_only=False
            )
        encoded = []
        for (ids, offsets), lengths in zip(map(flat, token_lists), self.lengths):
            counts = np.diff(offsets)
            ids = ids[np.repeat(is_lossless, counts)]
            encoded.append(
                EncodedBatch(
                    ids,
                    counts_to_offsets(counts * is_lossless),
                    counts_to_offsets(lengths[ids])[1:],
                )
            )
        return encoded

    def _written(
        self, a: EncodedBatch, b: EncodedBatch, a_idx: np.ndarray, b_idx: np.ndarray
    ) -> pa.Array:
        group_sizes = np.column_stack(
            [np.diff(a_idx, prepend=-1), np.diff(b_idx, prepend=-1)]
        )
        is_a = np.repeat(np.tile([True, False], len(a_idx)), group_sizes.ravel())
        a_codes = a.ids.copy()
        b_codes = b.ids.copy()
        interleaved = np.empty(len(is_a), np.int32)
        a_codes[a_idx] += self.size
        b_codes[b_idx] += 2 * self.size
        interleaved[np.flatnonzero(is_a)], interleaved[np.flatnonzero(~is_a)] = (
            a_codes,
            b_codes,
        )
        token_strings = to_list_array(
            a.offsets + b.offsets, self.spellings.take(interleaved)
        )
        return pc.ascii_rtrim(pc.binary_join(token_strings, ""), ";")

    def _counted(self, text_ids, a_ids, b_ids, offsets: np.ndarray) -> pa.Array:
        keys = np.sort((text_ids * self.size + a_ids) * self.size + b_ids)
        starts = run_starts(keys)
        pairs = np.divmod(keys[starts] % self.size**2, self.size)
        pair_offsets = np.searchsorted(starts, offsets)
        columns = [*pairs, np.diff(starts, append=len(keys))]
        list_arrays = [
            to_list_array(pair_offsets, column.astype(np.int32)) for column in columns
        ]
        return pa.StructArray.from_arrays(list_arrays, fields=list(LINKS_TYPE))


def align(text: Column | str, a: ByteTokenizer, b: ByteTokenizer) -> Column:
    """Return a struct column aligning the `a` and `b` tokenizations of each full text.

    `a_ids` and `b_ids` are the token ids, and `a_cuts` and `b_cuts` are the exclusive end index of
    each group. `groups` formats the alignment as `a1,a2|b1;a3|b2,b3`. `links` holds three parallel
    arrays: the `a_id` and `b_id` of each linked pair, and its `count` in this text.

    A text that is null or empty, or whose bytes do not round-trip through both tokenizers, yields
    empty arrays and empty `groups`. Rows are aligned independently, so duplicates get equal results.
    """
    return map_chunks(
        sanitise_text(text), lambda: Aligner(a, b), ALIGNMENT_TYPE, TEXT_CHUNK_BYTES
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Aggregate the `links` column into a total `count` per (`a_id`, `b_id`) pair.

    Duplicate rows are counted every time they occur. Empty input returns no rows.
    """
    pairs_df = aligned_df.select("links.*").select(
        inline(arrays_zip(*LINKS_TYPE.names))
    )
    return pairs_df.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))


def link_support(links: Column | str, counts_df: DataFrame) -> Column:
    """Return a struct column measuring how common a text's `links` are in `count_links` output.

    `n_links` is the number of links. `n_best` counts those whose pair is the most frequent for its
    B id, including ties. `count_sum` is the sum of their counts in `counts_df`. A pair missing from
    `counts_df` has count 0 and is never best.
    """

    def encode_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        return b_ids.astype(np.int64) << 32 | a_ids

    a_ids, b_ids, totals = map(
        np.asarray, counts_df.select(*LINKS_TYPE.names).toArrow().columns
    )
    max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, b_ids, totals)
    known_pairs = pa.array(encode_pairs(a_ids, b_ids))
    is_best, totals = np.append(totals == max_counts[b_ids], False), np.append(
        totals, 0
    )

    def compute_support(rows: pa.Array) -> pa.Array:
        (a_ids, offsets), (b_ids, _), (row_counts, _) = map(flat, rows.flatten())
        pair_idx = (
            pc.index_in(encode_pairs(a_ids, b_ids), known_pairs)
            .fill_null(-1)
            .to_numpy()
        )
        sums = [
            segment_sums(row_counts * weights, offsets)
            for weights in (1, is_best[pair_idx], totals[pair_idx])
        ]
        return pa.StructArray.from_arrays(sums, fields=list(LINK_SUPPORT_TYPE))

    return map_chunks(
        col(links) if isinstance(links, str) else links,
        lambda: compute_support,
        LINK_SUPPORT_TYPE,
    )
