"""SentencePiece BPE encoding and decoding, using dynamic programming over prefixes.

BPE has two useful properties. Dropping the last token of an encoding gives the encoding of the
shorter text, and a token sequence is a valid encoding if and only if every adjacent pair is. Each
prefix therefore has exactly one possible last token: of the pieces ending there, found with an
Aho-Corasick automaton, the one compatible with the last token of the preceding prefix. The ids are
recovered by backtracking through this table. Runtime is linear in the text length, regardless of
word length.
"""

import math
import os
import re
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce

from ballast.llm.batches import (
    to_binary_array,
    to_list_array,
    map_chunks,
    counts_to_offsets,
)
from ballast.llm.tables import sanitise_text
from ballast.llm.words import GOLDEN_RATIO_64

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Approximate chunk size. Each distinct word is encoded only once per chunk.
TEXT_CHUNK_BYTES = 1 << 20

# Switch from vectorised to per-word processing when at most this many words remain.
SMALL_BATCH_WORDS = 100

# Transitions, matches and compatibility checks each have a cache of 2 ** CACHE_BITS entries.
CACHE_BITS = 20

# Detects unsupported models: normalising or non-BPE ones encode this differently from `Encoder`.
PROBE_TEXT = "  The ﬁrst  Ａ unbelievably\tlong-winded naïveté, 2024 \U0001f9ff\n "


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary, with the whitespace marker replaced by a plain space.

    `pieces` and `surfaces` are indexed by token id. Byte and special tokens are never merged: their
    piece is empty, and their surface holds their decoded bytes.
    """

    pieces: list[str]
    surfaces: list[bytes]
    scores: dict[str, float]
    byte_ids: list[int]
    end_id: int

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model, by default `piece_bpe_32k.model` in `TOKENIZER_DIR`.

        The file is only needed on the driver. Raises `ValueError` unless it is a BPE model with
        byte fallback and no text normalisation.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [""] * model.get_piece_size()
        surfaces = []
        byte_ids = {}
        for token_id in range(len(pieces)):
            piece = model.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if model.is_byte(token_id):
                byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(model.decode([token_id]).encode())
            else:
                pieces[token_id] = piece
                surfaces.append(piece.encode())
        if len(byte_ids) < 256:
            raise ValueError(f"{path} does not fall back on bytes")
        scores = {
            piece: model.get_score(token_id)
            for token_id, piece in enumerate(pieces)
            if piece
        }
        vocabulary = cls(
            pieces, surfaces, scores, [byte_ids[n] for n in range(256)], model.eos_id()
        )
        if Encoder(vocabulary, add_end=False)(
            pa.array([PROBE_TEXT])
        ).to_pylist() != model.encode([PROBE_TEXT]):
            raise ValueError(
                f"{path} is not a merge-type model that leaves text as it is"
            )
        return vocabulary


class _MemoisedPairFunction:
    """Memoises a function of two small integers, using a direct-mapped cache for array inputs."""

    def __init__(self, function: Callable[[int, int], int]):
        self.function = function
        self.one = lru_cache(1 << 14)(function)
        self.keys = np.full(1 << CACHE_BITS, -1)
        self.results = np.zeros(1 << CACHE_BITS, np.int32)

    def many(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - CACHE_BITS).view(
            np.int64
        )
        results = self.results.take(slots)
        misses = np.flatnonzero(self.keys.take(slots) != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = map(
                self.function,
                (new_keys >> 32).tolist(),
                (new_keys & 0xFFFFFFFF).tolist(),
            )
            results[misses] = np.fromiter(computed, np.int32)[inverse]
            self.keys[slots[misses]] = keys[misses]
            self.results[slots[misses]] = results[misses]
        return results


class _MergeChecker:
    """Checks whether BPE encodes the concatenation of two tokens as those same two tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.pieces = vocabulary.pieces
        self.scores = vocabulary.scores
        self.history = lru_cache(None)(self._history)

    def _history(self, token: int) -> list[tuple[str, str, float]] | None:
        """Return the merge steps that build a token, or None if BPE cannot produce it.

        Each step holds the current first and last symbols and the score of the next merge.
        """
        piece, steps = self.pieces[token], []
        symbols = list(piece)
        while len(symbols) > 1:
            pair_scores = [
                self.scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(pair_scores)
            if best_score == -math.inf:
                return None
            steps.append((symbols[0], symbols[-1], best_score))
            pos = pair_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*steps, (piece, piece, -math.inf)]

    def compatible(self, left: int, right: int) -> bool:
        """Check that no merge crosses the token boundary, replaying by score (leftmost on ties)."""
        left_steps = self.history(left)
        right_steps = self.history(right)
        i = 0
        j = 0
        if not self.pieces[left] or right_steps is None:
            return right_steps is not None
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self.scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


class _AhoCorasickAutomaton:
    """An Aho-Corasick automaton over the bytes of all pieces, with lazily computed transitions.

    A state is the longest suffix of the input that is a prefix of some piece; 0 is the start state.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = {
            piece.encode(): n for n, piece in enumerate(vocabulary.pieces) if piece
        }
        self.ordered = [*sorted(self.tokens), b""]
        self.prefixes, self.states = [b""], {b"": 0}

    def step(self, state: int, byte: int) -> int:
        suffix = self.prefixes[state] + bytes([byte])
        pieces = self.ordered
        while not pieces[bisect_left(pieces, suffix, hi=len(self.tokens))].startswith(
            suffix
        ):
            suffix = suffix[1:]
        if suffix not in self.states:
            self.states[suffix] = len(self.prefixes)
            self.prefixes.append(suffix)
        return self.states[suffix]

    def match(self, state: int, length_limit: int) -> int:
        """Return the id of the longest multi-byte match shorter than `length_limit`, or -1."""
        suffix = self.prefixes[state]
        for length in range(min(len(suffix), length_limit - 1), 1, -1):
            if suffix[-length:] in self.tokens:
                return self.tokens[suffix[-length:]]
        return -1


class Encoder:
    """Encodes an Arrow array of texts as token ids, with one prefix table entry per UTF-8 byte.

    No token can span two bytes that are never adjacent in any piece. Texts are split at these
    boundaries into independent words, so each distinct word is encoded only once.
    """

    def __init__(self, vocabulary: Vocabulary, add_end: bool = True):
        self.end_id = vocabulary.end_id
        self.add_end = add_end
        automaton = _AhoCorasickAutomaton(vocabulary)
        self.step = _MemoisedPairFunction(automaton.step)
        self.match = _MemoisedPairFunction(automaton.match)
        self.compatible = _MemoisedPairFunction(_MergeChecker(vocabulary).compatible)
        self.lengths = np.array(
            [len(surface) for surface in vocabulary.surfaces], np.int32
        )
        self.any_length = int(self.lengths.max()) + 1
        byte_tokens = [
            automaton.tokens.get(bytes([b]), n)
            for b, n in enumerate(vocabulary.byte_ids)
        ]
        self.token_of_byte = np.array(byte_tokens, np.int32)
        self.may_join = np.zeros(1 << 16, bool)
        byte_pairs = {
            a << 8 | b for piece in automaton.tokens for a, b in zip(piece, piece[1:])
        }
        self.may_join[list(byte_pairs)] = True

    def last_tokens(self, words: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return each word prefix's last token: a compatible match, else the single-byte token."""
        data = np.frombuffer(words, np.uint8)
        table = self.token_of_byte[data]
        pos = offsets[:-1]
        stop = offsets[1:]
        state = np.zeros(len(offsets) - 1, np.int32)
        prefix_len = 1
        while len(pos) > SMALL_BATCH_WORDS:
            state = self.step.many(state, data[pos])
            pending = np.arange(len(pos))
            length = self.any_length
            while len(pending):
                token = self.match.many(state[pending], length)
                pending = pending[token >= 0]
                token = token[token >= 0]
                end, length = pos[pending], self.lengths[token]
                prev_token = np.where(
                    length < prefix_len, table[end - length], self.end_id
                )
                is_compatible = self.compatible.many(prev_token, token) > 0
                table[end[is_compatible]] = token[is_compatible]
                pending = pending[~is_compatible]
                length = length[~is_compatible]
            has_next = pos + 1 < stop
            pos = pos[has_next] + 1
            stop = stop[has_next]
            state = state[has_next]
            prefix_len = prefix_len + 1
        for word_state in zip(pos.tolist(), stop.tolist(), state.tolist()):
            self._finish_word(words, table, prefix_len, *word_state)
        return table

    def _finish_word(
        self, words, table, prefix_len: int, pos: int, stop: int, state: int
    ) -> None:
        """Fill in the rest of one word with a scalar loop, when too few remain to vectorise."""
        step = self.step.one
        match = self.match.one
        compatible = self.compatible.one
        for prefix_len, end in enumerate(range(pos, stop), prefix_len):
            state = step(state, words[end])
            length = self.any_length
            while (token := match(state, length)) >= 0:
                length = self.lengths.item(token)
                if compatible(
                    table.item(end - length) if length < prefix_len else self.end_id,
                    token,
                ):
                    table[end] = token
                    break

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        offsets = counts_to_offsets(pc.binary_length(words).to_numpy())
        table = self.last_tokens(
            b"".join(words.to_numpy(zero_copy_only=False)), offsets
        )
        is_token_end = np.zeros(len(table), bool)
        first, last = offsets[:-1], offsets[1:] - 1
        while len(last):
            is_token_end[last] = True
            last = last - self.lengths[table[last]]
            first, last = first[last >= first], last[last >= first]
        return to_list_array(
            counts_to_offsets(is_token_end)[offsets], table[is_token_end]
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        text_bytes = (
            pc.replace_substring(texts, SPACE_MARK, " ")
            .cast(pa.large_binary())
            .to_pylist()
        )
        prefixed = [text and b" " + text for text in text_bytes]
        data = b"".join(prefixed)
        text_offsets = counts_to_offsets([len(text) for text in prefixed])
        padded = np.frombuffer(b" " + data + b" ", np.uint8)
        is_word_start = ~self.may_join[padded[:-1].astype(np.uint16) << 8 | padded[1:]]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(word_offsets, data).dictionary_encode()
        ids_by_word = self._word_ids(words.dictionary).take(words.indices)
        offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if not self.add_end:
            return to_list_array(offsets, ids_by_word.values)
        ids_with_eos = np.insert(
            ids_by_word.values.to_numpy(), offsets[1:], self.end_id
        )
        return to_list_array(offsets + np.arange(len(offsets)), ids_with_eos)


class Decoder:
    """Decodes an Arrow array of token id lists into texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.end_id = vocabulary.end_id
        self.surfaces = pa.array(vocabulary.surfaces)
        self.is_control = np.array([not surface for surface in vocabulary.surfaces])
        self.opens_word = np.array(
            [piece.startswith(" ") for piece in vocabulary.pieces]
        )

    def __call__(self, rows: pa.ListArray) -> pa.Array:
        offsets = counts_to_offsets(rows.value_lengths().to_numpy())
        ids = rows.flatten().fill_null(-1).to_numpy()
        is_invalid = (ids < 0) | (ids >= len(self.surfaces))
        ids = np.where(is_invalid, self.end_id, ids)
        # A control token ends a run of bytes, even in the middle of a multi-byte character.
        is_control = self.is_control.take(ids)
        run_offsets = np.union1d(offsets, np.flatnonzero(is_control))
        runs = pc.binary_join(
            to_list_array(run_offsets, self.surfaces.take(ids)), b""
        ).to_pylist()
        first_runs = np.searchsorted(run_offsets, offsets)
        texts = []
        for start, stop, run_start, run_stop in zip(
            offsets, offsets[1:], first_runs, first_runs[1:]
        ):
            text = "".join(map(_decode_utf8, runs[run_start:run_stop]))
            if text and self.opens_word[ids[start + is_control[start:stop].argmin()]]:
                text = text[1:]
            texts.append(None if is_invalid[start:stop].any() else text)
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )


def encode(text: Column | str, vocabulary: Vocabulary, add_end: bool = True) -> Column:
    """Encode text as token ids, exactly matching the sentencepiece library without sampling.

    Null or empty text yields only the EOS id, if `add_end` is set. Rows are encoded independently,
    so duplicate rows get identical results.
    """
    return map_chunks(
        sanitise_text(text),
        lambda: Encoder(vocabulary, add_end),
        TOKEN_IDS_TYPE,
        TEXT_CHUNK_BYTES,
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids, exactly matching the sentencepiece library.

    A null or empty array yields the empty string. An array containing a null or an
    out-of-vocabulary id yields null.
    """
    return map_chunks(coalesce(ids, array()), lambda: Decoder(vocabulary), pa.string())


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode text in one Python pass, returning a struct of `ids` and `decoded`."""
    result_type = pa.struct({"ids": TOKEN_IDS_TYPE, "decoded": pa.string()})

    def make_round_trip():
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder(ids)], fields=list(result_type)
            )

        return encode_and_decode

    return map_chunks(
        sanitise_text(text), make_round_trip, result_type, TEXT_CHUNK_BYTES
    )
