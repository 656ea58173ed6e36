"""Load a byte-level BPE tokenizer to split text, encode words and map token ids to bytes."""

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyfold.llm.batches import binary_array, get_bytes_and_offsets, lookup_byte_flags

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_ASCII_NON_LETTER = (_BYTES < 128) & ~_IS_LETTER
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_IS_NON_SPACE = (_BYTES > ord(" ")) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes; non-printable bytes and space use code points 256+."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and special tokens, serialized with the Spark tasks."""

    definition: str
    special_tokens: tuple[bytes, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a local ``tokenizers`` file, by default the 50k tokenizer in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = file.read_text("utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        return cls(
            definition, tuple(token["content"].encode() for token in added_tokens)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The cache is useless on distinct words and would stay in worker memory after each task.
        tokenizer.model._resize_cache(0)
        return tokenizer

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text losslessly into words that encode the same alone as in context.

        Splits occur only where the tokenizer's own regex splits under every Unicode version:
        after a run of ASCII letters, and before the last whitespace character preceding a visible
        character. That whitespace becomes a separate word unless it is a plain space. Special
        tokens are never split.
        """
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        prev_bytes, next_bytes = data[:-1], data[1:]
        is_last_space = (
            lookup_byte_flags(prev_bytes, _IS_SPACE)
            & lookup_byte_flags(next_bytes, _IS_NON_SPACE)
            & ~is_boundary[1:-1]
        )
        is_boundary[1:-1] |= lookup_byte_flags(
            prev_bytes, _IS_LETTER
        ) & lookup_byte_flags(next_bytes, _IS_ASCII_NON_LETTER)
        is_boundary[:-2] |= is_last_space
        is_boundary[1:-1] |= is_last_space & (prev_bytes != ord(" "))
        for token in self.special_tokens:
            for match in re.finditer(re.escape(token), data):
                is_boundary[max(match.start() - 1, 0) : match.end() + 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).view(pa.string())
        return pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, offsets).astype(np.int32), words
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def pieces(self) -> pa.RecordBatch:
        """Return every token's ``id`` and its bytes as ``piece``."""
        config = json.loads(self.definition)
        char_to_byte = _build_char_to_byte_map()
        token_to_id = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pieces = [
            (
                bytes(map(char_to_byte.get, piece))
                if char_to_byte.keys() >= set(piece)
                else piece.encode()
            )
            for piece in token_to_id
        ]
        return pa.record_batch(
            {"id": pa.array(token_to_id.values(), pa.int32()), "piece": pieces}
        )
