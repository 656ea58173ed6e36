"""Helpers for running NumPy and Arrow code over a text column in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.llm.columns import sanitize_utf8

# Intermediate arrays use a few dozen bytes per byte of text, so a task needs tens of megabytes.
CHUNK_BYTES = 1 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices that exceed ``limit`` by at most their last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over slices of about ``limit`` bytes, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def concat_chunks(chunks: Iterable[pa.Array]) -> pa.Array:
    """Concatenate per-chunk results into one array and release unused Arrow memory."""
    result = pa.concat_arrays(list(chunks))
    pa.default_memory_pool().release_unused()
    return result


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column in chunks; it must return one value per input text."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return concat_chunks(
            func(texts[chunk]) for chunk in iter_text_chunks(texts, chunk_bytes)
        )

    return apply_in_chunks(sanitize_utf8(text))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and their offsets, including the end offset."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`get_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat ``values`` and list offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_group_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within it, given contiguous group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def sorted_distinct(values: np.ndarray, min_count: int = 1) -> np.ndarray:
    """Return sorted distinct values with at least ``min_count`` occurrences. Sorts in place."""
    values.sort()
    candidates = values[min_count - 1 :]
    candidates = candidates[candidates == values[: len(candidates)]]
    return np.concatenate(
        [candidates[:1], candidates[1:][candidates[1:] != candidates[:-1]]]
    )


def lookup_byte_flags(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` for bytes and 256 flags, avoiding NumPy's 64-bit index copy."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), bool)
