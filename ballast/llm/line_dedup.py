"""Exact and fuzzy line-level deduplication across a corpus.

Lines are normalised and exact duplicates are collapsed. The remaining lines are linked if their
word-level edit similarity is high, and only the first occurrence in each connected component is
kept.

Candidate pairs come from a join on the blocks of each line's SimHash and are verified on the words.
SimHash finds most links, but edit distance puts no hard bound on SimHash distance. A second, exact
pass therefore adds the missing links, treating each component as a single item. An edit changes
only the few shingles (word n-grams) around it, so similar lines share one of their rarest shingles
at about the same position; it also flips at most two bits of a line's sketch. When two components
pass both filters, their lines are verified too.

Words are compared by 32-bit hashes, and whole lines by 64-bit hashes. Texts are scanned twice. If
the lines to drop are too many to broadcast, texts are scanned once more and the affected documents
are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    rank,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ballast.llm import simhash
from ballast.llm.batches import (
    to_list_array,
    map_chunks,
    coalesce_batches,
    counts_to_offsets,
    offsets_to_segment_ids,
    pack,
    pack_rows,
    pieces,
    run_starts,
    unpack,
    unpack_rows,
)
from ballast.llm.collisions import NOTE_BITS, TASK_KEYS, group_by_shared_keys
from ballast.llm.edit_distance import single_gap_edit_distance, within_edits
from ballast.llm.linking import Linker, PairPredicate
from ballast.llm.prefixes import prefix_buckets
from ballast.llm.tables import (
    broadcast_if_small,
    row_key,
    temp_column_name,
    sparse_join,
    store,
    stores_result,
    choose_num_partitions,
    sanitise_text,
)
from ballast.llm.words import (
    ALPHANUMERIC,
    GOLDEN_RATIO_64,
    Words,
    splitmix64,
    hash_sequences,
)
from ballast.operators.skew import skew_safe_join

SHINGLE_WORDS = 3

# A key encodes the number of shingles before and after it, one byte each, capped at this value.
FAR = 255

# Number of 64-bit lanes in a shuffled sketch, in one computed locally from the words, and in either
# once folded for a quick first check. Wider sketches can distinguish longer lines.
SKETCH_LANES, WIDE_LANES, FOLDED_LANES = 16, 64, 4

# Splitting a bucket costs thousands of sketch comparisons per line, so smaller ones are not split.
CROWDED_BUCKET = 4096

STRIP, PAIRS_AT_ONCE = 48, 1 << 15

# Number of word hash bits used by the filters. Collisions only add candidates.
FILTER_BITS = 22

# Number of hash buckets for word counts, and of stripes in which they are aggregated. The counts
# affect only performance.
WORD_SLOTS, STRIPES = 1 << 19, 64

WIDE_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
UNSPACED_CHARACTER = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def normalised_words(lines: pa.Array) -> Words:
    """Tokenise into lowercase alphanumeric runs, or single characters in scripts without spaces."""
    separators = f"({UNSPACED_CHARACTER})|{WIDE_PUNCTUATION}"
    if (non_ascii := pc.invert(pc.string_is_ascii(lines))).true_count:
        spaced = pc.replace_substring_regex(
            pc.utf8_lower(lines.filter(non_ascii)), separators, r" \1 "
        )
        lines = pc.replace_with_mask(lines, non_ascii, spaced)
    return Words.of(lines, ALPHANUMERIC)


def _count_word_buckets(lines: pa.Array, times: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(
        unpack(lines, np.uint32)[0] & (WORD_SLOTS - 1), times, WORD_SLOTS
    )


def word_commonness(lines: pa.Array, times: np.ndarray | None = None) -> np.ndarray:
    """Return the log-scaled frequency of each word hash bucket in the packed `lines`.

    Each word counts once, unless `times` provides per-word weights.
    """
    return (2 * np.log2(1 + 2 * _count_word_buckets(lines, times))).astype(np.uint8)


def _corpus_word_frequencies(lines: DataFrame) -> np.ndarray:
    """Compute `word_commonness` over the `words` column, collecting only the per-bucket totals."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_SLOTS, np.int64)
        for table in coalesce_batches(batches, counts.nbytes):
            counts += _count_word_buckets(table["words"])
        stripes = pack_rows(counts.reshape(STRIPES, -1))
        yield pa.record_batch({"stripe": np.arange(STRIPES), "counts": stripes})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((STRIPES, WORD_SLOTS // STRIPES), np.int64)
        for batch in batches:
            for stripe, packed_counts in zip(*batch.to_pydict().values()):
                counts[stripe] += np.frombuffer(packed_counts, np.int64)
        slots = np.flatnonzero(counts).astype(np.uint32)
        yield pa.record_batch(
            {"slot": pack_rows(slots[:, None]), "times": counts.take(slots)}
        )

    partials = lines.select("words").mapInArrow(
        count_partition, "stripe long, counts binary"
    )
    totals = (
        partials.repartition("stripe")
        .mapInArrow(merge_counts, "slot binary, times long")
        .toArrow()
    )
    return word_commonness(totals["slot"], totals["times"].to_numpy())


def _numbered(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert packed `lines` to sets of 64-bit (word, occurrence index) hashes, with offsets."""
    words, offsets = unpack(lines, np.uint32)
    line_bits = 32 - FILTER_BITS
    keys = np.repeat(
        np.arange(len(lines), dtype=np.uint32) << FILTER_BITS, np.diff(offsets)
    )
    keys |= words >> line_bits
    for chunk in np.split(keys, offsets[:: 2**line_bits]):
        chunk.sort()
    positions = np.arange(len(keys), dtype=np.uint32)
    occurrences = positions - np.maximum.accumulate(
        positions * (keys != np.roll(keys, 1))
    )
    return (
        splitmix64((keys << line_bits).astype(np.uint64) << 32 | occurrences),
        offsets,
    )


def _word_set_features(lines: pa.Array) -> pa.Array:
    features, offsets = _numbered(lines)
    return to_list_array(offsets, features.view(np.int64))


def simhash_keys(lines: pa.Array) -> pa.Array:
    return simhash.block_keys(*_numbered(lines))


def _compute_sketches(lines: pa.Array, num_lanes: int) -> np.ndarray:
    """Build a sketch of `num_lanes` 64-bit lanes per packed line. Each word flips one bit."""
    hashes, offsets = _numbered(lines)
    sketches = np.zeros(len(lines) * num_lanes, np.uint64)
    lane_indices = (
        offsets_to_segment_ids(offsets) * num_lanes
        + hashes.astype(np.uint16) % num_lanes
    )
    np.bitwise_xor.at(sketches, lane_indices, np.uint64(1) << (hashes >> 58))
    return sketches.reshape(-1, num_lanes)


def _fold_sketches(sketches: np.ndarray) -> np.ndarray:
    """XOR-fold into shorter sketches, one lane per row. Hamming distances never increase."""
    return np.bitwise_xor.reduce(
        sketches.reshape(len(sketches), -1, FOLDED_LANES), axis=1
    ).T.copy()


def _summary_arrays(rows: pa.Table) -> tuple[np.ndarray, ...]:
    sketches = unpack_rows(rows["sketch"], np.uint64, SKETCH_LANES)
    return sketches, *(rows[name].to_numpy() for name in ("least", "most", "radius"))


def _packed_narrow_sketches(lines: pa.Array) -> pa.Array:
    return pack_rows(_compute_sketches(lines, SKETCH_LANES))


def _hamming_distances(pairs: pa.Array) -> pa.Array:
    """Return the Hamming distance between the two sketches packed into each of `pairs`."""
    left, right = np.hsplit(unpack_rows(pairs, np.uint64, 2 * SKETCH_LANES), 2)
    return pa.array(np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int32))


def _ranked_shingles(
    words: np.ndarray, offsets: np.ndarray, width: int, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, 32-bit ranks (rarest first) and offsets of all `width`-word shingles.

    Lines are padded at both ends, so that every word appears in `width` shingles.
    """
    padding = np.repeat(offsets, width - 1)
    word_scores = np.insert(
        frequencies.take(words & (WORD_SLOTS - 1)), padding, frequencies.max()
    )
    words = np.insert(words, padding, 0).astype(np.uint64)
    num_shingles = len(words) - width + 1
    shingles = np.zeros(num_shingles, np.uint64)
    scores = np.zeros(num_shingles, np.uint8)
    for shift in range(width):
        shingles += words[shift : shift + num_shingles]
        shingles *= GOLDEN_RATIO_64
        scores += word_scores[shift : shift + num_shingles]
    ranks = scores.astype(np.uint32) << 24 | (shingles >> 40).astype(np.uint32)
    return shingles, ranks, offsets + (width - 1) * np.arange(len(offsets))


def _lowest_rank_positions(
    ranks: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the positions of the `counts` lowest 32-bit `ranks` per segment, plus any near ties.

    Each rank drops its low bits to make room for the segment id, as narrow integers sort much faster.
    """
    sizes = np.diff(offsets)
    bits = len(counts).bit_length()
    ranks = (
        np.repeat(np.arange(len(counts), dtype=np.uint32) << 32 - bits, sizes)
        | ranks >> bits
    )
    cutoffs = (np.sort(ranks)[offsets[:-1] + counts - 1] + 1) * (counts > 0)
    return np.flatnonzero(ranks < np.repeat(cutoffs, sizes))


@dataclass(frozen=True)
class FuzzyLineMatcher:
    """Links lines whose word edit distance is at most (100 - `percent`)% of the longer line.

    If `complete` is false, only the links found by SimHash are used. The two block sizes bound
    task memory, and do not affect the result when `complete` is true.
    """

    percent: int = 80
    complete: bool = True
    block_lines: int = 512
    block_bytes: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    @property
    def shingle_words(self) -> int:
        return min(SHINGLE_WORDS, 100 // max(100 - self.percent, 1))

    def allowed_edits(self, words: np.ndarray | int) -> np.ndarray | int:
        return (100 - self.percent) * words // 100

    def shingle_keys(self, frequencies: np.ndarray, lines: pa.Array) -> pa.Array:
        """Return each packed line's rarest shingles, one more than the allowed edits can change.

        Shingles are short enough that linked lines always share some. The rarest shared shingle is
        a key of both lines for any `frequencies`, because all lower-ranked ones were changed by
        edits. A line too short for any edit has no keys. Each key encodes its position, for
        `aligned`.
        """
        words, offsets = unpack(lines, np.uint32)
        sizes = np.diff(offsets)
        width = self.shingle_words
        shingles, ranks, bounds = _ranked_shingles(words, offsets, width, frequencies)
        # A longer match allows more edits, but each inserted word changes one shingle fewer.
        insertions = np.arange(width)[:, None]
        max_changed = (width * self.allowed_edits(sizes + insertions) - insertions).max(
            axis=0
        )
        selected = _lowest_rank_positions(
            ranks, bounds, (max_changed + 1) * (self.allowed_edits(sizes + 1) > 0)
        )
        key_offsets = np.searchsorted(selected, bounds)
        before = np.minimum(
            selected - np.repeat(bounds[:-1], np.diff(key_offsets)), FAR
        )
        after = np.minimum(
            np.repeat(bounds[1:] - 1, np.diff(key_offsets)) - selected, FAR
        )
        masked_hashes = shingles.take(selected).view(np.int64) & -(2**NOTE_BITS)
        return to_list_array(key_offsets, masked_hashes | before << 8 | after)

    def aligned(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the allowed edits can shift a shingle between two encoded positions.

        Each word of length difference between the parts before the shingle costs one edit, as does
        each word of length difference between the parts after it.
        """
        positions = np.array([left, right], np.int32)
        before, after = positions >> 8, positions & FAR
        sizes = np.where(np.maximum(before, after) < FAR, before + after + 2, 2**24)
        sizes -= self.shingle_words
        longer_size = np.minimum(
            np.maximum(*sizes), 100 * np.minimum(*sizes) // self.percent
        )
        min_edits = np.abs(np.subtract(*before)) + np.abs(np.subtract(*after))
        return min_edits <= self.allowed_edits(longer_size)

    def _close(
        self,
        sketches: np.ndarray,
        least: np.ndarray,
        most: np.ndarray,
        radius: np.ndarray,
    ) -> PairPredicate:
        """Build a predicate for whether two groups of lines may be linked, given one sketch of each.

        A group's lines have between `least` and `most` words, and sketches within `radius` bits of
        the group's sketch. A substitution flips two bits; an insertion or deletion flips one.
        """
        max_match_size = 100 * most // self.percent
        edits = self.allowed_edits(most)
        folded = _fold_sketches(sketches)

        def may_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = (least.take(left) <= max_match_size.take(right)) & (
                least.take(right) <= max_match_size.take(left)
            )
            indices = np.flatnonzero(mask)
            a, b = left.take(indices), right.take(indices)
            max_flips = (
                2 * np.maximum(edits.take(a), edits.take(b))
                + radius.take(a)
                + radius.take(b)
            )
            budget = max_flips.copy()
            for lane in folded:
                budget -= np.bitwise_count(lane.take(a) ^ lane.take(b))
            mask[indices] = passed = budget >= 0
            indices = indices[passed]
            a = a[passed]
            b = b[passed]
            max_flips = max_flips[passed]
            size_gap = np.maximum(np.maximum(least[a] - most[b], least[b] - most[a]), 0)
            mask[indices] = (
                np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1)
                <= max_flips - size_gap
            )
            return mask

        return may_match

    def sketch_test(self, rows: pa.Table) -> PairPredicate:
        return self._close(*_summary_arrays(rows))

    def sketch_screen(self, rows: pa.Table) -> np.ndarray:
        """Return a mask that is False for rows of large tiles with no `sketch_test` match.

        Such tiles fill up with lines that merely quote the same phrase. Once sorted by length, a
        strip of rows has all its candidates in one slice, and is compared with them all at once.
        """
        sketches, least, most, radius = summaries = _summary_arrays(rows)
        may_match = self._close(*summaries)
        folded = _fold_sketches(sketches)
        bounds = np.append(run_starts(rows["tile"].to_numpy()), len(rows))
        is_candidate = np.repeat(np.diff(bounds) <= STRIP, np.diff(bounds))
        for tile in np.flatnonzero(np.diff(bounds) > STRIP):
            tile_rows = bounds[tile] + np.argsort(
                least[bounds[tile] : bounds[tile + 1]]
            )
            lanes = folded.take(tile_rows, axis=1)
            radii = radius[tile_rows].astype(np.int32)
            max_flips = 2 * self.allowed_edits(most[tile_rows]).astype(np.int32)
            ends = np.searchsorted(
                least[tile_rows], 100 * most[tile_rows] // self.percent, "right"
            )
            for strip_start in range(0, len(tile_rows), STRIP):
                strip = slice(strip_start, strip_start + STRIP)
                window = slice(strip_start, ends[strip].max())
                if is_candidate[tile_rows[window]].all():
                    continue
                budget = (
                    np.maximum.outer(max_flips[strip], max_flips[window])
                    + radii[strip, None]
                )
                for lane in lanes:
                    budget -= np.bitwise_count(lane[strip, None] ^ lane[window])
                a, b = np.divmod(
                    np.flatnonzero(budget >= -radii[window]), budget.shape[1]
                )
                pairs = tile_rows[strip_start + np.array([a, b])[:, a < b]]
                for start in range(0, pairs.shape[1], PAIRS_AT_ONCE):
                    chunk = pairs[:, start : start + PAIRS_AT_ONCE]
                    chunk = chunk[:, ~is_candidate[chunk].all(axis=0)]
                    is_candidate[chunk[:, may_match(*chunk)]] = True
        return is_candidate

    def edit_test(self, rows: pa.Table) -> PairPredicate:
        """Build a predicate for whether two lines are within the allowed edit distance.

        Cheap lower and upper bounds decide most pairs; the rest are checked individually.
        """
        words, offsets = unpack(rows["words"], np.uint32)
        sizes = np.diff(offsets)
        may_match = self._close(
            _compute_sketches(rows["words"], WIDE_LANES), sizes, sizes, 0 * sizes
        )

        def iter_lines(indices: np.ndarray) -> Iterator[list[int]]:
            return (words[offsets[row] : offsets[row + 1]].tolist() for row in indices)

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = may_match(left, right)
            left, right = left[mask], right[mask]
            max_edits = self.allowed_edits(np.maximum(sizes[left], sizes[right]))
            similar = single_gap_edit_distance(words, offsets, left, right) <= max_edits
            pending = ~similar
            results = map(
                within_edits,
                iter_lines(left[pending]),
                iter_lines(right[pending]),
                max_edits[pending],
            )
            similar[pending] = list(results)
            mask[mask] = similar
            return mask

        return is_match


def _extract_line_occurrences(rows: pa.StructArray, texts: pa.Array) -> pa.RecordBatch:
    """Return a row per line that has words. Only the first of equal lines carries its `words`."""
    split_texts = pc.split_pattern(texts, "\n")
    words = normalised_words(split_texts.flatten())
    non_empty = np.flatnonzero(np.diff(words.offsets))
    hashes = words.hashes()
    sizes = np.diff(words.offsets)[non_empty]
    digests = hash_sequences(hashes, counts_to_offsets(sizes)).view(np.int64)
    is_first = np.zeros(len(non_empty), bool)
    is_first[np.unique(digests, return_index=True)[1]] = True
    text_offsets = split_texts.offsets.to_numpy()
    text_indices = offsets_to_segment_ids(text_offsets)[non_empty]
    first_occurrence_words = hashes.astype(np.uint32)[np.repeat(is_first, sizes)]
    return pa.record_batch(
        {
            "row": rows.take(text_indices),
            "line": pa.array(non_empty - text_offsets[text_indices], pa.int32()),
            "digest": digests,
            "words": pack(counts_to_offsets(sizes * is_first), first_occurrence_words),
        }
    )


def _sorted_distinct_indices(rows: pa.StructArray) -> pa.Array:
    """Return one index per distinct row key in `rows`, in ascending key order."""
    keys = pa.RecordBatch.from_struct_array(rows)
    order = pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    is_new = np.arange(len(order)) == 0
    for column in keys.take(order).columns:
        is_new[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]).fill_null(False))
    return order.filter(is_new)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return the `place`, a unique `id` and the `digest` of every line that has words.

    The first occurrence of a digest carries its packed `words` and the word count, `size`; later
    occurrences have size 0. Only lines that come first in their batch are ranked by digest, so no
    digest becomes a hot key. A duplicate row appears once per batch that contains it, with the same
    result each time.
    """

    def split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(
                batch.take(_sorted_distinct_indices(batch["row"])).to_struct_array()
            ):
                yield _extract_line_occurrences(chunk.field("row"), chunk.field("text"))

    keyed = docs.select(sanitise_text("text").alias("text"), row_key().alias("row"))
    schema = f"row {dict(keyed.dtypes)['row']}, line int, digest long, words binary"
    size = shiftright(octet_length("words"), 2).cast("long")
    partition_key = when(size > 0, col("digest")).otherwise(xxhash64("row", "line"))
    order = [*(col("row")[name] for name in keyed.schema["row"].dataType.names), "line"]
    is_first = rank().over(Window.partitionBy(partition_key).orderBy(*order)) == 1
    return (
        keyed.mapInArrow(split_lines, schema)
        .withColumn("words", when(is_first, col("words")).otherwise(lit(b"")))
        .withColumns({"place": struct("row", "line"), "size": size})
        .select(
            "place",
            monotonically_increasing_id().alias("id"),
            "digest",
            "size",
            "words",
        )
    )


def _build_linker(method: FuzzyLineMatcher, lines: DataFrame) -> Linker:
    weight = 4 * col("size") + method.block_bytes // method.block_lines
    return Linker(
        lines.select("id", "size", "words"),
        method.edit_test,
        weight,
        method.block_bytes,
    )


def _split_by_rare_words(
    percent: int, lines: DataFrame, crowds: DataFrame
) -> DataFrame:
    """Split the oversized groups in `crowds` by prefix filtering on their words.

    Similar lines share at least `percent`% of the longer line's words.
    """
    tokens = map_chunks(col("words"), lambda: _word_set_features, pa.list_(pa.int64()))
    members = crowds.join(lines, "id").select("group", "id", tokens.alias("tokens"))
    return prefix_buckets(
        members, percent, lambda _, overlap: floor(100 * overlap / percent)
    )


@stores_result
def _simhash_components(
    lines: DataFrame, count: int, method: FuzzyLineMatcher
) -> DataFrame:
    buckets = group_by_shared_keys(
        lines, "words", simhash_keys, simhash.NUM_BLOCKS * count
    )
    return _build_linker(method, lines).first_classes(buckets)


def _semi_join(rows: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    distinct_keys = store(keys_df.select(column).distinct())
    return sparse_join(rows, distinct_keys, column, distinct_keys.count())


@stores_result
def _summarise_components(labelled: DataFrame) -> DataFrame:
    """Summarise each component for `FuzzyLineMatcher._close`.

    Returns its `label` as `id`, the root line's `sketch`, and the size range and sketch radius.
    """
    sketch = map_chunks(col("words"), lambda: _packed_narrow_sketches, pa.binary())
    sketched = store(labelled.select("id", "label", "size", sketch.alias("sketch")))
    is_root = col("id") == col("label")
    roots = sketched.filter(is_root).drop("id")
    non_roots = sketched.filter(~is_root).select(
        "label", "size", col("sketch").alias("own")
    )
    distance = map_chunks(
        concat("own", "sketch"), lambda: _hamming_distances, pa.int32()
    )
    stats = store(
        skew_safe_join(
            non_roots, _semi_join(roots, non_roots, "label").drop("size"), ["label"]
        )
        .select("label", "size", distance.alias("flips"))
        .groupBy("label")
        .agg(F.min("size"), F.max("size"), F.max("flips"))
        .toDF("label", "least", "most", "radius")
    )
    return sparse_join(roots, stats, "label", stats.count(), outer=True).select(
        col("label").alias("id"),
        "sketch",
        F.least("least", "size").alias("least"),
        greatest("most", "size").alias("most"),
        zeroifnull("radius").alias("radius"),
    )


@stores_result
def _candidate_groups(
    lines: DataFrame, words: int, known: DataFrame, method: FuzzyLineMatcher
) -> DataFrame:
    """Return memberships that group together `lines` whose link may still be missing."""
    key_fn = partial(method.shingle_keys, _corpus_word_frequencies(lines))
    labelled = sparse_join(lines, known, "id", known.count(), outer=True).withColumn(
        "label", coalesce("component", "id")
    )
    by_label = labelled.withColumn("id", col("label"))
    buckets = group_by_shared_keys(by_label, "words", key_fn, words, method.aligned)
    summaries = _summarise_components(
        _semi_join(labelled, buckets.toDF("group", "label"), "label")
    )
    sketch_linker = Linker(
        summaries, method.sketch_test, lit(1), method.block_lines, CROWDED_BUCKET
    )
    groups = sketch_linker.neighbourhoods(buckets, method.sketch_screen).toDF(
        "component", "group"
    )
    non_roots = skew_safe_join(
        known.filter(col("id") != col("component")), groups, ["component"]
    )
    return non_roots.select("group", "id").union(groups.select("group", "component"))


@stores_result
def _add_missing_links(
    lines: DataFrame, words: int, known: DataFrame, method: FuzzyLineMatcher
) -> DataFrame:
    """Add all missing links to the `known` components of `lines`. `words` is the total word count."""
    memberships = _candidate_groups(lines, words, known, method)
    candidates = store(
        _semi_join(lines.select("id", "size", "words"), memberships, "id")
    )
    split = partial(_split_by_rare_words, method.percent, candidates)
    return _build_linker(method, candidates).classes(memberships, split, known)


@stores_result
def _fuzzy_duplicate_lines(lines: DataFrame, method: FuzzyLineMatcher) -> DataFrame:
    """Return the `digest` and `place` of first occurrences linked to an earlier line, `keeper`."""
    distinct = lines.filter(col("size") > 0)
    num_lines, num_words = distinct.agg(F.count("*"), zeroifnull(F.sum("size"))).first()
    distinct = distinct.coalesce(choose_num_partitions(distinct, num_words, TASK_KEYS))
    components = _simhash_components(distinct, num_lines, method)
    if method.complete:
        components = _add_missing_links(distinct, num_words, components, method)
    first_occurrences = distinct.select("id", "digest", "place")
    linked = store(sparse_join(first_occurrences, components, "id", components.count()))
    canonical = linked.groupBy("component").agg(F.min("place").alias("keeper"))
    duplicates = skew_safe_join(linked, canonical, ["component"]).filter(
        col("place") != col("keeper")
    )
    return duplicates.select("digest", "place", "keeper")


def find_duplicate_lines(
    docs: DataFrame, method: FuzzyLineMatcher = FuzzyLineMatcher()
) -> DataFrame:
    """Return each duplicate line's `place`, and the place of its group's first line as `keeper`.

    A place is a document's `row` key and a zero-based `line` number. Each place is listed once,
    even if its row is duplicated.
    """
    lines = store(_explode_lines(docs), compressed=False)
    fuzzy_dupes = _fuzzy_duplicate_lines(lines, method)
    first_occurrences = lines.filter(col("size") > 0)
    copies = lines.filter(col("size") == 0)
    first_places = (
        _semi_join(first_occurrences, copies, "digest")
        .groupBy("digest")
        .agg(F.min("place").alias("first"))
    )
    originals = first_places.join(
        fuzzy_dupes.drop("place").distinct(), "digest", "left"
    )
    exact_dupes = skew_safe_join(copies, originals, ["digest"]).select(
        "place", coalesce("keeper", "first")
    )
    return fuzzy_dupes.drop("digest").union(exact_dupes).distinct()


@stores_result
def _lines_to_drop(docs: DataFrame, method: FuzzyLineMatcher) -> DataFrame:
    """Return the `lines` to drop from each `row`.

    Exact duplicates are always dropped, so their `keeper` is not looked up.
    """
    lines = store(_explode_lines(docs), compressed=False)
    copies = lines.filter(col("size") == 0)
    duplicates = (
        _fuzzy_duplicate_lines(lines, method)
        .select("place")
        .union(copies.select("place"))
    )
    return duplicates.groupBy("place.row").agg(collect_set("place.line").alias("lines"))


def dedup_lines(
    docs: DataFrame, method: FuzzyLineMatcher = FuzzyLineMatcher()
) -> DataFrame:
    """Remove lines that duplicate an earlier line, and add `n_lines` and `n_removed` columns.

    Lines are ordered by `doc_id`, nulls last, and then by line number. They end at a line feed,
    may be of any length, and are compared ignoring case and punctuation. Lines without words,
    including blank lines, are always kept. Kept lines are not modified.

    Every row is returned. A row whose lines are all removed gets an empty text, and a null text
    stays null and has no lines. Rows with the same id and text count as one document and get
    identical results. Empty input returns no rows. The two counts overwrite existing columns of the
    same names; other columns pass through.
    """
    key_col = temp_column_name()
    removed_col = temp_column_name()
    lines_col = temp_column_name()
    removals = _lines_to_drop(docs, method).toDF(key_col, removed_col)
    num_removed = removals.agg(F.sum(F.size(removed_col))).first()[0] or 0
    kept_indices = array_except(
        sequence(lit(0), F.size(lines_col) - 1), col(removed_col)
    )
    deduped_text = array_join(
        transform(kept_indices, lambda index: col(lines_col)[index]), "\n"
    )
    return (
        sparse_join(
            docs.withColumn(key_col, row_key()),
            removals,
            key_col,
            num_removed,
            outer=True,
        )
        .withColumn(lines_col, F.split("text", "\n"))
        .withColumns(
            {
                "text": when(col(removed_col).isNull(), col("text")).otherwise(
                    deduped_text
                ),
                "n_lines": coalesce(array_size(lines_col), lit(0)),
                "n_removed": coalesce(array_size(removed_col), lit(0)),
            }
        )
        .drop(key_col, removed_col, lines_col)
    )
