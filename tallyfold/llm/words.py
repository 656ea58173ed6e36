"""Vectorized word hashing for a chunk of texts, without creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfold.llm.batches import get_bytes_and_offsets, lookup_byte_flags

_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# The base must be odd so that its powers are invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise into order-sensitive pair hashes."""
    return mix64(first * _HASH_BASE + second)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """A chunk of texts tokenized into lowercase words (runs of letters, marks and digits).

    ``text_of`` holds the index of the source text for each word, in word order.
    """

    def __init__(self, texts: pa.Array) -> None:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
        )
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(normalized.cast(pa.string()), "", " ")
        )
        boundaries = np.flatnonzero(
            np.diff(lookup_byte_flags(data, _IS_WORD_BYTE), prepend=False)
        )
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        # A word's polynomial hash is the difference of two prefix sums, shifted to offset 0.
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * _powers(_HASH_BASE, len(data)), out=self._sums[1:])
        self._back = _powers(pow(_HASH_BASE, -1, 2**64), len(data))[self._starts]
        word_counts = np.diff(np.searchsorted(self._starts, offsets))
        self.text_of = np.repeat(np.arange(len(texts)), word_counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes if given."""
        ends = (
            np.minimum(self._ends, self._starts + max_bytes)
            if max_bytes
            else self._ends
        )
        return mix64((self._sums[ends] - self._sums[self._starts]) * self._back)
