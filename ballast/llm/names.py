"""Score HTML element names (classes, id, role) as main-content signals using feature hashing.

A word's meaning depends on context: `social` marks a row of buttons, `category-social` an article
and `social-history` one of its sections. Each name is therefore scored individually, by logistic
regression over its words and their positions. Names containing a rare word, and ids that repeat a
heading, usually describe a topic rather than the page layout, so they get separate weights.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from ballast.llm.batches import counts_to_offsets, offsets_to_segment_ids

HASH_BUCKETS = 1 << 18

# A word is frequent if it occurs in at least this many distinct names in the training pages.
FREQUENT_NAME_THRESHOLD = 4

STEPS, RIDGE = 150, 0.05

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# (kind, words), where kind is 'class', 'id', or 'anchor' for an id that repeats a heading.
Name = tuple[str, str]


def normalise_name(name: str) -> str:
    """Convert a name such as `side_bar-2` or `sideBar` to lowercase, space-separated words."""
    return " ".join(NAME_WORD_PATTERN.findall(name)).lower()


def _hash_token(token: str) -> int:
    return zlib.crc32(token.encode()) % HASH_BUCKETS


def _hash_name_features(name: Name, is_frequent: np.ndarray) -> list[int]:
    kind, words = name[0], name[1].split()
    is_layout_name = kind != "anchor" and all(
        is_frequent[_hash_token(word)] for word in words
    )
    tokens = [*words, f"last={words[-1]}"]
    if len(words) > 1:
        tokens.append(f"first={words[0]}")
    if not is_layout_name:
        tokens = [f"{kind}:{token}" for token in ["", *tokens]] + tokens * (
            kind == "class"
        )
    return list(map(_hash_token, tokens))


@dataclass(frozen=True)
class NameModel:
    """Logistic model with a frequent-word flag (`familiar`) and a weight per hash bucket."""

    familiar: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, names: Sequence[Name], main_counts: np.ndarray, total_counts: np.ndarray
    ) -> "NameModel":
        """Fit the model on distinct `names`, given their main-text and total element counts."""
        word_hashes = [
            _hash_token(word) for _, name in names for word in set(name.split())
        ]
        is_frequent = (
            np.bincount(np.array(word_hashes, int), minlength=HASH_BUCKETS)
            >= FREQUENT_NAME_THRESHOLD
        )
        features = [_hash_name_features(name, is_frequent) for name in names]
        name_idx = offsets_to_segment_ids(
            counts_to_offsets(np.array([*map(len, features)], int))
        )
        used_buckets, feature_idx = np.unique(
            np.array([*chain(*features)], int), return_inverse=True
        )
        coefs = np.zeros(len(used_buckets))
        grad_sq_sum = np.full(len(used_buckets), 1e-9)
        prior = np.log(
            (main_counts.sum() + 1) / ((total_counts - main_counts).sum() + 1)
        )
        for _ in range(STEPS):
            log_odds = prior + np.bincount(name_idx, coefs[feature_idx], len(names))
            residuals = main_counts - total_counts * (0.5 + 0.5 * np.tanh(log_odds / 2))
            gradient = (
                np.bincount(feature_idx, residuals[name_idx], len(used_buckets))
                - RIDGE * coefs
            )
            grad_sq_sum += gradient**2
            coefs += gradient / np.sqrt(grad_sq_sum)
        weights = np.zeros(HASH_BUCKETS, np.float32)
        weights[used_buckets] = coefs
        return cls(is_frequent, weights)

    def score(self, name: Name) -> float:
        """Return the name's contribution to the log-odds that its element contains main text."""
        return float(self.weights[_hash_name_features(name, self.familiar)].sum())
