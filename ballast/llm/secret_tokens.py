"""Tokenisation and feature extraction for the secret tagger: token shape, context and file type."""

import re

import numpy as np
import pyarrow as pa

from ballast.llm.batches import offsets_to_segment_ids
from ballast.llm.words import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    Words,
    byte_mask_table,
    encode_texts,
)

# Keywords that indicate a secret, keywords that indicate a non-secret, and other informative words.
SECRET_CUES = """apikey auth authorization bearer credential key pass passphrase passwd password
    pwd secret token"""
NON_SECRET_CUES = """build checksum color commit etag host id md5 name order path sha256 url user
    uuid version"""
OTHER_WORDS = """akia basic begin end env environ false getenv ghp glpat http https live none npm
    null private sk test true xoxb your"""
LEXICON = [
    word.encode() for word in f"{SECRET_CUES} {NON_SECRET_CUES} {OTHER_WORDS}".split()
]

# A word id is 0 for an unknown word, the byte value for a symbol, or 128 plus the lexicon index.
VOCABULARY_SIZE = 128 + len(LEXICON)
CUE_BY_WORD = np.repeat(
    [0, 1, 2, 0],
    [
        128,
        *(len(words.split()) for words in (SECRET_CUES, NON_SECRET_CUES, OTHER_WORDS)),
    ],
).astype(np.int8)
IS_QUOTE, IS_ASSIGNMENT = (
    np.isin(np.arange(VOCABULARY_SIZE), list(symbols)) for symbols in (b"\"'`", b":=")
)
PRIVATE, KEY = (128 + LEXICON.index(word) for word in (b"private", b"key"))

# One bit flag per character class: lowercase, uppercase, digit, non-hex letter, non-ASCII.
CHAR_CLASS_PATTERNS = (rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[g-zG-Z]", rb"[\x80-\xFF]")
CHAR_CLASS_FLAGS = bytes(
    sum(
        bool(re.match(pattern, bytes([byte]))) << bit
        for bit, pattern in enumerate(CHAR_CLASS_PATTERNS)
    )
    for byte in range(256)
)
LENGTH_BUCKETS = np.searchsorted([1, 3, 5, 8, 12, 19, 31], np.arange(33)).astype(
    np.int16
)
PLAIN_SHAPES, SHAPES = 32 * 8, 32 * 8 * 4
VALUE_BYTES = byte_mask_table(rb"[0-9A-Za-z\x80-\xFF+/_-]")
IS_CODE_SYMBOL = np.isin(np.arange(VOCABULARY_SIZE), list(b'"/:=[]_{}'))

WORD_NEIGHBOURS = (-4, -3, -2, -1, 1, 2)
SHAPE_NEIGHBOURS = (-2, -1, 1, 2)
SETTINGS, FILE_KINDS = 12, 6
TEMPLATE_SIZES = (
    *[VOCABULARY_SIZE * 2] * len(WORD_NEIGHBOURS),
    *[SHAPES * 2] * len(SHAPE_NEIGHBOURS),
    VOCABULARY_SIZE * 4,
    VOCABULARY_SIZE * SETTINGS,
    SHAPES * 4,
    SHAPES * 4,
    SHAPES * FILE_KINDS,
    PLAIN_SHAPES * SETTINGS,
)
FEATURE_COUNT = sum(TEMPLATE_SIZES)


class TokenBatch:
    """A batch of texts tokenised into alphanumeric runs and single symbols."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = encode_texts(texts)
        is_alnum = np.frombuffer(self.data.translate(ALPHANUMERIC), bool)
        is_non_space = np.frombuffer(self.data.translate(NON_WHITESPACE), bool)
        is_continuation = is_alnum & np.roll(is_alnum, 1)
        self.starts = np.flatnonzero(is_non_space & ~is_continuation)
        self.ends = np.flatnonzero(np.roll(is_non_space, 1) & ~is_continuation)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.owner = offsets_to_segment_ids(self.offsets)
        self.is_word = is_alnum[self.starts]

    def _neighbour(self, values: np.ndarray, distance: int) -> np.ndarray:
        """Return the value `distance` tokens ahead (behind if negative), or 0 outside the text."""
        shifted = np.roll(values, -distance)
        for step in range(min(-distance, 0), max(-distance, 0)):
            boundary_idx = self.offsets + step
            shifted[
                boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(shifted))]
            ] = 0
        return shifted

    def _shapes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's shape, its enclosing value's shape, and whether it starts that value.

        A shape encodes the character classes, the length and the number of transitions between
        lowercase, uppercase and digits. A value is a contiguous run of words and of the symbols
        found in encoded keys.
        """
        char_flags = np.frombuffer(self.data.translate(CHAR_CLASS_FLAGS), np.uint8)
        char_class = char_flags & 7
        is_transition = np.append(
            (char_class[1:] != char_class[:-1])
            & (char_class[1:] > 0)
            & (char_class[:-1] > 0),
            False,
        )
        token_stats = [
            np.bitwise_or.reduceat(char_flags, self.starts).astype(np.int16),
            self.ends - self.starts,
            np.bincount(
                np.searchsorted(self.ends, np.flatnonzero(is_transition), "right"),
                None,
                len(self.ends),
            ),
        ]
        in_value = np.frombuffer(self.data.translate(VALUE_BYTES), bool)
        is_value_start = ~(in_value[self.starts] & in_value[self.starts - 1])
        value_idx = np.cumsum(is_value_start) - 1
        continuation_idx = np.flatnonzero(~is_value_start)
        value_stats = [token_stat[is_value_start] for token_stat in token_stats]
        for ufunc, value_stat, token_stat in zip(
            (np.bitwise_or, np.add, np.add), value_stats, token_stats
        ):
            ufunc.at(
                value_stat, value_idx[continuation_idx], token_stat[continuation_idx]
            )

        def encode_shape(
            flags: np.ndarray, length: np.ndarray, transitions: np.ndarray
        ) -> np.ndarray:
            transition_bucket = (
                (transitions > 1).astype(np.int16)
                + (transitions > 4)
                + (5 * transitions > 2 * length + 5)
            )
            return (
                flags
                + 32 * LENGTH_BUCKETS[np.minimum(length, 32)]
                + PLAIN_SHAPES * transition_bucket
            )

        return (
            encode_shape(*token_stats),
            encode_shape(*value_stats)[value_idx],
            is_value_start,
        )

    def _settings(self, word_ids: np.ndarray, adjoins_prev: np.ndarray) -> np.ndarray:
        """Encode whether each token starts or continues an assigned value, and its key's cue type."""
        follows_quote = self._neighbour(IS_QUOTE[word_ids], -1)
        cue = CUE_BY_WORD[word_ids]
        is_assignment = IS_ASSIGNMENT[word_ids]
        key_type = is_assignment * (
            1
            + np.where(
                follows_quote, self._neighbour(cue, -2), self._neighbour(cue, -1)
            )
        )
        start_key_type = np.where(
            follows_quote, self._neighbour(key_type, -2), self._neighbour(key_type, -1)
        )
        is_reset = (start_key_type > 0) | ~adjoins_prev | follows_quote
        last_reset_idx = np.maximum.accumulate(
            np.where(is_reset, np.arange(len(word_ids)), 0)
        )
        return np.where(
            start_key_type > 0,
            start_key_type + 4 * follows_quote,
            8 + start_key_type[last_reset_idx],
        ).astype(np.int16)

    def _file_kinds(self, word_ids: np.ndarray) -> np.ndarray:
        """Encode each token's file type (prose, mixed or code) and whether it has a private key."""
        token_counts = np.maximum(np.diff(self.offsets), 1)
        is_code_symbol = IS_CODE_SYMBOL[word_ids]
        symbol_density = (
            np.bincount(self.owner[is_code_symbol], minlength=len(token_counts))
            / token_counts
        )
        file_types = np.searchsorted([0.1, 0.25], symbol_density).astype(np.int16)
        file_types[
            np.unique(
                self.owner[
                    (word_ids == KEY) & (self._neighbour(word_ids, -1) == PRIVATE)
                ]
            )
        ] += 3
        return file_types[self.owner]

    def features(self) -> np.ndarray:
        """Return feature indices, with one row per `TEMPLATE_SIZES` entry and one column per token."""
        lexicon_idx = Words(
            self.data.lower(), self.starts, self.ends, self.offsets
        ).codes(LEXICON)
        first_bytes = np.frombuffer(self.data, np.uint8)[self.starts]
        word_ids = np.where(
            self.is_word, (lexicon_idx >= 0) * (128 + lexicon_idx), first_bytes
        ).astype(np.int16)
        adjoins_prev = self.starts == np.roll(self.ends, 1)
        adjoins_next = np.roll(adjoins_prev, -1)
        spacing = adjoins_prev + np.int16(2) * adjoins_next
        shape, value_shape, is_value_start = self._shapes()
        assignment_context = self._settings(word_ids, adjoins_prev)

        def encode_neighbour(values: np.ndarray, distance: int) -> np.ndarray:
            return 2 * self._neighbour(values, distance) + (
                adjoins_prev if distance < 0 else adjoins_next
            )

        templates = [
            *(encode_neighbour(word_ids, distance) for distance in WORD_NEIGHBOURS),
            *(encode_neighbour(shape, distance) for distance in SHAPE_NEIGHBOURS),
            4 * word_ids + spacing,
            SETTINGS * word_ids + assignment_context,
            4 * shape + spacing,
            4 * value_shape + np.int16(2) * is_value_start + self.is_word,
            FILE_KINDS * value_shape + self._file_kinds(word_ids),
            SETTINGS * (value_shape % PLAIN_SHAPES) + assignment_context,
        ]
        template_offsets = np.cumsum([0, *TEMPLATE_SIZES[:-1]], dtype=np.uint16)
        return np.array(templates, np.uint16) + template_offsets[:, None]
