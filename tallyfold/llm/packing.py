"""Pack documents into as few training sequences as possible, splitting only oversized ones.

A single packing plan is computed for the whole corpus from its histogram of piece lengths (see
:mod:`tallyfold.llm.packing_plan`). Pieces of equal length are then indexed, and the plan maps
index ranges to sequences.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm import bpe
from tallyfold.llm.batches import (
    binary_array,
    list_array,
    map_texts,
    sizes_to_offsets,
    get_group_positions,
)
from tallyfold.llm.columns import unique_column_name
from tallyfold.llm.numbering import with_shuffled_index
from tallyfold.llm.packing_plan import PackingPattern, plan_sequences
from tallyfold.llm.vocabulary import Vocabulary
from tallyfold.sources.parquet import materialize

DEFAULT_SEQUENCE_LENGTH = 2048
TOKEN_TYPE = np.dtype("<u4")

_SLOT_FIELDS = ("length", "first", "end", "per_sequence", "sequence_id", "offset")


def _split_token_ids(ids: pa.ListArray, capacity: int, eos_id: int) -> pa.ListArray:
    """Split each document into pieces, each with a ``start`` offset and serialized ``tokens``."""
    offsets = ids.offsets.to_numpy()
    tokens = np.insert(ids.values.to_numpy(), offsets[1:], eos_id).astype(TOKEN_TYPE)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices, piece_indices = get_group_positions(piece_counts)
    starts = np.maximum(
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - piece_indices) * capacity,
        0,
    )
    byte_offsets = (
        np.append(sizes_to_offsets(doc_lengths)[doc_indices] + starts, len(tokens))
        * TOKEN_TYPE.itemsize
    )
    pieces = pa.StructArray.from_arrays(
        [starts, binary_array(tokens, byte_offsets)], ["start", "tokens"]
    )
    return list_array(pieces, sizes_to_offsets(piece_counts))


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
    sample_size: int = 50_000,
) -> DataFrame:
    """Replace ``text`` with one row per ``piece``, with its ``start``, ``length`` and ``tokens``.

    ``eos_id`` is appended to each document's token ids, so a null or empty text has one token.
    Only documents longer than ``capacity`` are split; every piece but the first is full length.
    ``tokens`` holds little-endian 32-bit ids. Texts are tokenized without a shuffle, using
    precomputed encodings of the frequent words in about ``sample_size`` documents. The sample
    affects only performance.
    """
    sample_modulus = max(-(-documents.count() // sample_size), 1)
    sample = documents.filter(F.pmod(F.xxhash64(key), sample_modulus) == 0)
    frequent_words, _ = bpe.split_words_by_frequency(
        bpe.build_word_table(sample, vocabulary, text), vocabulary
    )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        return _split_token_ids(frequent_words.encode(texts), capacity, eos_id)

    return_type = "array<struct<start: bigint, tokens: binary>>"
    pieces = map_texts(text, tokenize_and_split, return_type, bpe.LOOKUP_CHUNK_BYTES)
    index_col = unique_column_name(documents, "_number")
    piece_col = unique_column_name(documents, "_piece")
    exploded = documents.select(
        "*", F.posexplode(pieces).alias(index_col, piece_col)
    ).drop(text)
    new_columns = {
        "piece": F.col(index_col),
        "start": F.col(piece_col)["start"],
        "length": (F.length(F.col(piece_col)["tokens"]) / TOKEN_TYPE.itemsize).cast(
            "bigint"
        ),
        "tokens": F.col(piece_col)["tokens"],
    }
    return exploded.withColumns(new_columns).drop(index_col, piece_col)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one slot per pattern and length, mapping a piece index range to sequence positions."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            first_index = assigned_counts[length]
            assigned_counts[length] += per_sequence * repeats
            rows.append(
                (
                    length,
                    first_index,
                    assigned_counts[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += length * per_sequence
        sequence_id += repeats
    return pa.table(
        {"slot": pa.array(rows, pa.struct(dict.fromkeys(_SLOT_FIELDS, pa.int64())))}
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    key: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Every ``length`` must be between 1 and ``capacity``. Pieces of equal length are assigned in
    order of their key's hash, and duplicate rows each get their own position. Other columns pass
    through, and empty input produces no sequences.
    """
    pieces = materialize(pieces)
    length_counts = dict(pieces.groupBy("length").count().collect())
    index_col = unique_column_name(pieces, "_number")
    slot_col = unique_column_name(pieces, "_slot")
    # Each pattern depletes some length, so this table scales with the capacity, not the row count.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(length_counts, capacity))
    )
    length, first_index, end_index, per_sequence, sequence_id, offset = (
        F.col(slot_col)[field] for field in _SLOT_FIELDS
    )
    joined = with_shuffled_index(pieces, "length", key, index_col).join(
        F.broadcast(slots.toDF(slot_col)),
        (F.col("length") == length)
        & (F.col(index_col) >= first_index)
        & (F.col(index_col) < end_index),
    )
    index_in_slot = F.col(index_col) - first_index
    new_columns = {
        "sequence_id": sequence_id
        + F.call_function("div", index_in_slot, per_sequence),
        "offset": offset + index_in_slot % per_sequence * length,
    }
    return joined.withColumns(new_columns).drop(index_col, slot_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``tokens`` per ``sequence_id``, with the piece offsets as ``boundaries``."""
    concatenated_tokens = F.expr("listagg(tokens) WITHIN GROUP (ORDER BY offset)")
    return packed_pieces.groupBy("sequence_id").agg(
        concatenated_tokens.alias("tokens"),
        F.sort_array(F.collect_list("offset")).alias("boundaries"),
    )
