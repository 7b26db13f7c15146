"""Levenshtein distance between sequences, using the bit-parallel algorithm of Myers (1999)."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

import numpy as np

from ballast.llm.batches import counts_to_offsets, concat_ranges, segment_sums

# Rows of the dynamic programming table processed at once. Bitmask memory is up to quadratic in this.
STRIP_WIDTH = 8192

LONG, ANCHORS_APART = 2000, 32


def _common_prefix_length(one: Sequence, other: Sequence) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(one, other)) if a != b)
    return next(mismatches, min(len(one), len(other)))


def edit_distance(
    one: Sequence[Hashable], other: Sequence[Hashable], strip_width: int = STRIP_WIDTH
) -> int:
    """Return the fewest insertions, deletions and substitutions that turn `one` into `other`."""
    for _ in ("front", "back"):
        prefix_length = _common_prefix_length(one, other)
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]
    # Horizontal deltas between adjacent columns of the last computed row.
    deltas = [1] * len(other)
    for start in range(0, len(one), strip_width):
        rows, masks = one[start : start + strip_width], {}
        for bit, item in enumerate(rows):
            masks[item] = masks.get(item, 0) | 1 << bit
        last_bit = len(rows) - 1
        all_ones = (1 << len(rows)) - 1
        # Myers' notation: pv/mv and ph/mh mark the +1/-1 vertical and horizontal deltas.
        pv, mv = all_ones, 0
        for column, item in enumerate(other):
            eq, delta = masks.get(item, 0), deltas[column]
            xv = eq | mv
            eq |= delta < 0
            xh = (((eq & pv) + pv) ^ pv) | eq
            ph, mh = mv | ~(xh | pv), pv & xh
            deltas[column] = (ph >> last_bit & 1) - (mh >> last_bit & 1)
            ph = ph << 1 | (delta > 0)
            mh = mh << 1 | (delta < 0)
            pv, mv = (mh | ~(xv | ph)) & all_ones, ph & xv
    return len(one) + sum(deltas)


def _find_anchors(
    one: Sequence[Hashable], other: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of the longest common subsequence of trigrams unique in each input."""

    def index_unique_trigrams(items: Sequence[Hashable]) -> dict[tuple, int]:
        trigrams = list(zip(items, items[1:], items[2:]))
        counts = Counter(trigrams)
        return {
            trigram: i for i, trigram in enumerate(trigrams) if counts[trigram] == 1
        }

    other_positions = index_unique_trigrams(other)
    tails = []
    chains = [None]
    for trigram, i in index_unique_trigrams(one).items():
        if (j := other_positions.get(trigram)) is not None:
            length = bisect_left(tails, j)
            tails[length : length + 1] = [j]
            chains[length + 1 : length + 2] = [((i, j), chains[length])]
    chain, anchors = chains[-1], []
    while chain:
        anchor, chain = chain
        anchors.append(anchor)
    return anchors[::-1]


def within_edits(
    one: Sequence[Hashable], other: Sequence[Hashable], allowed: int
) -> bool:
    """Return whether the edit distance is at most `allowed`.

    Long sequences are first split at anchors and compared segment by segment. This fast path takes
    linear time and resolves nearly all similar pairs.
    """
    if (Counter(one) - Counter(other)).total() > allowed:
        return False
    if len(one) > LONG:
        split_points = [
            (0, 0),
            *_find_anchors(one, other)[::ANCHORS_APART],
            (len(one), len(other)),
        ]
        spans = zip(split_points, split_points[1:])
        if (
            sum(edit_distance(one[a:b], other[c:d]) for (a, c), (b, d) in spans)
            <= allowed
        ):
            return True
    return edit_distance(one, other) <= allowed


def single_gap_edit_distance(
    items: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the edit distance for each pair of non-empty segments of `items`.

    The bound is exact if the segments differ only by substitutions and one contiguous insertion
    into the shorter one.
    """
    lengths = np.diff(offsets)
    min_lengths = np.minimum(lengths[left], lengths[right])
    prefix_mismatches, suffix_mismatches = (
        items[concat_ranges(edges[left] - shift, min_lengths)]
        != items[concat_ranges(edges[right] - shift, min_lengths)]
        for edges, shift in ((offsets, 0), (offsets[1:], min_lengths))
    )
    bounds = counts_to_offsets(min_lengths)
    cum_diff = counts_to_offsets(prefix_mismatches.view(np.int8) - suffix_mismatches)
    min_diff = np.minimum(
        np.minimum.reduceat(cum_diff, bounds)[:-1], cum_diff[bounds[1:]]
    )
    substitutions = (
        segment_sums(suffix_mismatches, bounds) + min_diff - cum_diff[bounds[:-1]]
    )
    return substitutions + np.abs(lengths[left] - lengths[right])
