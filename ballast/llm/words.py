"""Vectorised tokenisation and word hashing for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ballast.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    offsets_to_segment_ids,
)

# 2**64 divided by the golden ratio; its multiples are evenly distributed over the 64-bit range.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def byte_mask_table(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_WHITESPACE = byte_mask_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_mask_table(rb"[0-9A-Za-z\x80-\xFF]")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_seeds(count: int) -> np.ndarray:
    """Return `count` pseudorandom 64-bit seeds, identical on every machine."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def hash_sequences(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each segment of 64-bit `items`, or 0 if it is empty."""
    positions = np.arange(1, len(items) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(
        splitmix64(items + positions.view(np.uint64) * GOLDEN_RATIO_64),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[offsets])


def encode_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return one UTF-8 buffer of newline-terminated `texts`, and the offsets of the texts."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return b"\n".join([*encoded, b""]), counts_to_offsets(
        pc.binary_length(texts).to_numpy() + 1
    )


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, stored as spans over one byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`; text `t` contains words `offsets[t]:offsets[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, mask_table: bytes) -> "Words":
        """Tokenise into maximal runs of bytes matching a `byte_mask_table`, lowercasing ASCII."""
        data, text_offsets = encode_texts(texts)
        in_word = np.frombuffer(b"\0" + data.translate(mask_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data.lower(), starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        hashes = self._eight_bytes(self.starts, self.ends)
        lengths = self.ends - self.starts
        long_indices = np.flatnonzero(lengths > 8)
        offsets = counts_to_offsets((lengths[long_indices] - 1) // 8)
        segment_ids = offsets_to_segment_ids(offsets)
        starts = self.starts[long_indices][segment_ids] + 8 * (
            np.arange(1, len(segment_ids) + 1) - offsets[segment_ids]
        )
        hashes[long_indices] += hash_sequences(
            self._eight_bytes(starts, self.ends[long_indices][segment_ids]), offsets
        )
        return splitmix64(hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64)

    def codes(self, vocabulary: list[bytes]) -> np.ndarray:
        """Return the index of each word in `vocabulary`, or -1 if it is out of vocabulary."""
        boundaries = np.column_stack([self.starts, self.ends]).ravel()
        words_and_gaps = to_binary_array(
            np.append(boundaries, len(self.data)), self.data
        )
        indices = pc.index_in(words_and_gaps, pa.array(vocabulary, pa.binary()))
        return indices.fill_null(-1).to_numpy()[::2].copy()

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack up to the first eight bytes of each span into a uint64."""
        sliding_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        excess_bits = 8 * np.maximum(8 - (ends - starts), 0)
        return sliding_view[starts] << excess_bits.view(np.uint64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each pre-tokenised word."""
    data, offsets = encode_texts(words)
    return Words(data, offsets[:-1], offsets[1:] - 1, np.arange(len(offsets))).hashes()
