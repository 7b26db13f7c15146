"""SimHash fingerprints (Charikar, 2002), split into blocks that serve as similarity join keys.

Each fingerprint bit is the majority vote of that bit across the feature hashes. By the pigeonhole
principle, fingerprints whose Hamming distance is below the number of blocks match in at least one
block. If every feature voted in every block, one edit would flip bits in all of them, and only
blocks too narrow to distinguish unrelated lines would still match. The projection is therefore
sparse: a feature votes in one block, and in the following blocks only if its line is short. An edit
then affects few blocks, so the blocks can be wide.
"""

import numpy as np
import pyarrow as pa

from ballast.llm.batches import (
    to_list_array,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from ballast.llm.words import GOLDEN_RATIO_64, generate_seeds

NUM_BLOCKS = 8

# Feature count thresholds. Below each one, a line's features vote in twice as many blocks.
SHORT_LINES = (32, 12)

# A block with fewer votes is not selective enough to use as a join key.
MIN_VOTES = 3

# Used to count eight bit positions at once, with one counter in each byte of a uint64.
BYTE_LOW_BITS_MASK = np.uint64(0x0101_0101_0101_0101)

# Longer lines are downsampled by hash to about this many features, so each counter fits in a byte.
MAX_VOTING_FEATURES = 1024


def compute_fingerprints(
    features: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit blocks and per-block vote counts for each segment of 64-bit `features`."""
    lengths = np.diff(offsets)
    line_idx = offsets_to_segment_ids(offsets)
    hashes = features * GOLDEN_RATIO_64 >> 32
    block_idx = NUM_BLOCKS * line_idx + (hashes * NUM_BLOCKS >> 32).view(np.int64)
    if len(long_lines := np.flatnonzero(lengths > MAX_VOTING_FEATURES)):
        feature_idx = concat_ranges(offsets[long_lines], lengths[long_lines])
        dropped_idx = feature_idx[
            hashes[feature_idx].astype(np.uint16) * lengths[line_idx[feature_idx]]
            >= MAX_VOTING_FEATURES << 16
        ]
        features = np.delete(features, dropped_idx)
        block_idx = np.delete(block_idx, dropped_idx)
    counters = np.zeros((9, NUM_BLOCKS * len(lengths)), np.uint64)
    counters[8] = np.bincount(block_idx, minlength=NUM_BLOCKS * len(lengths))
    for bit in range(8):
        np.add.at(counters[bit], block_idx, features >> bit & BYTE_LOW_BITS_MASK)
    counters = counters.reshape(9, len(lengths), NUM_BLOCKS)
    for level, threshold in enumerate(SHORT_LINES):
        short_lines = np.flatnonzero(lengths < threshold)
        counters[:, short_lines] += np.roll(counters[:, short_lines], 2**level, axis=2)
    votes = counters[8]
    majority_bias = (0x7F - votes // 2) * BYTE_LOW_BITS_MASK
    blocks = np.zeros_like(votes)
    for bit in range(8):
        blocks |= (counters[bit] + majority_bias >> 7 & BYTE_LOW_BITS_MASK) << bit
    return blocks, votes


def block_keys(features: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the join keys for each segment of `features`, one per block with enough votes."""
    blocks, votes = compute_fingerprints(features, offsets)
    has_enough_votes = votes >= MIN_VOTES
    keys = (blocks ^ generate_seeds(NUM_BLOCKS))[has_enough_votes].view(np.int64)
    return to_list_array(counts_to_offsets(has_enough_votes.sum(axis=1)), keys)
