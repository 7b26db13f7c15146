"""Tokenizer adapters for alignment, exposing a text's token ids and the bytes of each token.

Both tokenizers prepend a space to non-empty text so that their byte offsets line up. Their model
files are only needed on the driver.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from ballast.llm.batches import to_list_array, counts_to_offsets
from ballast.llm.tokenizer import Encoder, Vocabulary

DEFAULT_BYTE_LEVEL_MODEL = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-level vocabularies represent these bytes as Latin-1 and map the rest, in order, from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteTokenizer(Protocol):
    """A tokenizer whose `surfaces` map ids to bytes and whose `encoder` builds a batch encoder."""

    surfaces: list[bytes]

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]: ...


@dataclass(frozen=True)
class PieceTokens:
    """A SentencePiece model. The whitespace marker maps to a space and `<0xHH>` to a raw byte."""

    vocabulary: Vocabulary

    @classmethod
    def load(cls, path: str | None = None) -> "PieceTokens":
        return cls(Vocabulary.load(path))

    @property
    def surfaces(self) -> list[bytes]:
        return self.vocabulary.surfaces

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        return Encoder(self.vocabulary, add_end=False)


@dataclass(frozen=True)
class ByteLevelTokens:
    """A byte-level BPE vocabulary. Special tokens have no bytes and are encoded as plain text."""

    definition: str
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str | None = None) -> "ByteLevelTokens":
        """Load a `tokenizers` file, by default `byte_bpe_50k.json` in `TOKENIZER_DIR`.

        Raises `ValueError` unless the tokenizer has no normalizer, uses the standard byte-level
        pre-tokenizer and assigns token ids in merge order.
        """
        path = path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_BYTE_LEVEL_MODEL
        )
        definition = Path(path).read_text("utf-8")
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if config["normalizer"] or not is_byte_level:
            raise ValueError(
                f"{path} is not a byte-level vocabulary that leaves text as it is"
            )
        merge_ids = [
            vocab["".join(merge).replace(" ", "")]
            for merge in config["model"]["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(
                f"{path} does not number its tokens in the order of their merges"
            )
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100)
        )
        special_ids = {token["id"] for token in config["added_tokens"]}
        surfaces = [b""] * (max(vocab.values()) + 1)
        for piece, token_id in vocab.items():
            if token_id not in special_ids:
                surfaces[token_id] = piece.translate(codepoint_to_byte).encode(
                    "latin-1"
                )
        return cls(definition, surfaces)

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Build a batch encoder on tiktoken, which gives the same ids four times as fast.

        Falls back to `tokenizers` when tiktoken's regex engine fails, which happens on runs of
        about a million characters.
        """
        ranks = {
            surface: token_id
            for token_id, surface in enumerate(self.surfaces)
            if surface
        }
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

        @cache
        def get_fallback_tokenizer() -> tokenizers.Tokenizer:
            tokenizer = tokenizers.Tokenizer.from_str(self.definition)
            tokenizer.encode_special_tokens = True
            return tokenizer

        def encode_text(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                return np.array(
                    get_fallback_tokenizer().encode(text, add_special_tokens=False).ids
                )

        def encode_batch(texts: pa.Array) -> pa.ListArray:
            ids = [encode_text(text and f" {text}") for text in texts.to_pylist()]
            return to_list_array(
                counts_to_offsets([*map(len, ids)]),
                np.concatenate(ids).astype(np.int32),
            )

        return encode_batch
