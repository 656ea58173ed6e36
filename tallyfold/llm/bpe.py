"""BPE encoding via a lookup table of distinct words, and decoding via a table of token pieces.

Merging byte pairs is the expensive part of encoding, and most words in a corpus are repeats. Texts
are therefore split into words, each distinct word is encoded once, and the token ids are joined
back by position. Word frequencies are heavily skewed, so a bounded set of the most frequent words
is broadcast and joined map-side, and only occurrences of the remaining words are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.batches import (
    CHUNK_BYTES,
    binary_array,
    slice_by_size,
    get_bytes_and_offsets,
    iter_text_chunks,
    concat_chunks,
    list_array,
    map_texts,
    sizes_to_offsets,
)
from tallyfold.llm.columns import unique_column_name, sanitize_utf8
from tallyfold.llm.settings import shuffles_released
from tallyfold.llm.vocabulary import Vocabulary
from tallyfold.operators.joins import lookup
from tallyfold.sources.parquet import materialize

# Maximum size in bytes of the broadcast words and their token ids.
BROADCAST_BYTES = 32 << 20
# Every lookup scans all frequent words, so use larger chunks to amortize the cost.
LOOKUP_CHUNK_BYTES = 4 * CHUNK_BYTES

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def build_word_table(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Materialize a table of each distinct ``word`` with its ``count`` and token ``ids``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [
                vocabulary.split(batch[0][chunk]).values
                for chunk in iter_text_chunks(batch[0])
            ]
            counts = pc.value_counts(pa.chunked_array(words, pa.string()))
            yield pa.record_batch(counts.flatten(), names=["word", "count"])

    partial_counts = documents.select(sanitize_utf8(text_col)).mapInArrow(
        count_words, "word string, count long"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    ids = map_texts("word", vocabulary.encode, "array<int>")
    with shuffles_released(documents.sparkSession):
        return materialize(word_counts.withColumn("ids", ids))


@dataclass(frozen=True)
class FrequentWords:
    """The most frequent words and their token ids, held in a compressed broadcast variable."""

    vocabulary: Vocabulary
    broadcast: Broadcast

    @cached_property
    def _table(self) -> pa.RecordBatch:
        return pa.ipc.open_stream(self.broadcast.value).read_next_batch()

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Split texts into words and return word ranks, text offsets and each text's rare words.

        Frequency ranks are 1-based; rare words have rank 0.
        """
        words = self.vocabulary.split(texts)
        dict_encoded = words.values.dictionary_encode()
        matches = pc.index_in(self._table["word"], dict_encoded.dictionary)
        rank_lookup = np.zeros(len(dict_encoded.dictionary), np.int32)
        rank_lookup[matches.drop_null()] = np.flatnonzero(matches.is_valid()) + 1
        ranks = rank_lookup[dict_encoded.indices]
        offsets = words.offsets.to_numpy()
        rare_indices = np.flatnonzero(ranks == 0)
        return (
            ranks,
            offsets,
            list_array(
                words.values.take(rare_indices), np.searchsorted(rare_indices, offsets)
            ),
        )

    def fill_in(
        self, ranks: np.ndarray, offsets: np.ndarray, rare_ids: pa.Array
    ) -> pa.ListArray:
        """Assemble each text's token ids, given the ids of its rare words in occurrence order."""
        is_frequent = ranks > 0
        combined_ids = pa.concat_arrays(
            [
                self._table["ids"].take(ranks[is_frequent] - 1),
                rare_ids.cast(_TOKEN_IDS_TYPE),
            ]
        )
        indices = (
            np.where(
                is_frequent,
                np.cumsum(is_frequent),
                is_frequent.sum() + np.cumsum(~is_frequent),
            )
            - 1
        )
        ordered_ids = combined_ids.take(indices)
        return list_array(ordered_ids.values, ordered_ids.offsets.to_numpy()[offsets])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, encoding rare words locally instead of joining them."""
        ranks, offsets, rare_words = self.look_up(texts)
        dict_encoded = rare_words.values.dictionary_encode()
        rare_ids = self.vocabulary.encode(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return self.fill_in(ranks, offsets, rare_ids)


def split_words_by_frequency(
    word_table: DataFrame, vocabulary: Vocabulary, max_bytes: int = BROADCAST_BYTES
) -> tuple[FrequentWords, DataFrame]:
    """Broadcast the most frequent words that fit in ``max_bytes``; return them and the rest."""
    row_bytes = F.octet_length("word") + 4 * F.size("ids") + 8
    # Log-scale histogram: eight buckets per doubling of the count, so at most 512 buckets.
    bucket = F.floor(8 * F.log2("count"))
    bucket_sizes = word_table.groupBy(bucket).agg(F.sum(row_bytes)).collect()
    valid_cutoffs = (
        n
        for n, _ in bucket_sizes
        if sum(size for m, size in bucket_sizes if m >= n) <= max_bytes
    )
    is_frequent = bucket >= min(valid_cutoffs, default=512)
    rows = word_table.filter(is_frequent).toArrow()
    rows = rows.sort_by([("count", "descending"), ("word", "ascending")])
    schema = pa.schema({"word": pa.string(), "ids": _TOKEN_IDS_TYPE})
    sink = pa.BufferOutputStream()
    columns = [rows[field.name].cast(field.type).combine_chunks() for field in schema]
    with pa.ipc.new_stream(
        sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(pa.record_batch(columns, schema=schema))
    broadcast = word_table.sparkSession.sparkContext.broadcast(
        sink.getvalue().to_pybytes()
    )
    return FrequentWords(vocabulary, broadcast), word_table.filter(~is_frequent)


def _encode_varints(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode lists of integers below 2^28 as unsigned LEB128 varints, one binary value per list."""
    sizes = 1 + sum(numbers >= 1 << bits for bits in (7, 14, 21))
    starts = sizes_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    for byte in range(4):
        indices = np.flatnonzero(sizes > byte)
        data[starts[indices] + byte] = (
            numbers[indices] >> 7 * byte & 127 | (sizes[indices] > byte + 1) << 7
        )
    return binary_array(data, starts[offsets])


def _decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`_encode_varints` back into numbers and offsets."""
    data, offsets = get_bytes_and_offsets(encoded)
    starts = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    sizes = np.diff(starts)
    numbers = np.zeros(len(sizes), np.int32)
    for byte in range(4):
        indices = np.flatnonzero(sizes > byte)
        numbers[indices] |= (data[starts[indices] + byte] & 127).astype(
            np.int32
        ) << 7 * byte
    return numbers, np.searchsorted(starts, offsets)


def _encode_word_ranks(frequent_words: FrequentWords, text_col: str) -> Column:
    """Encode text as varint word ranks, about a third of its size, to reduce shuffle volume."""

    def encode_ranks(texts: pa.Array) -> pa.Array:
        return _encode_varints(*frequent_words.look_up(texts)[:2])

    return map_texts(text_col, encode_ranks, "binary", LOOKUP_CHUNK_BYTES)


def _extract_rare_words(frequent_words: FrequentWords, text_col: str) -> Column:
    def get_rare_words(texts: pa.Array) -> pa.Array:
        return frequent_words.look_up(texts)[2]

    return map_texts(text_col, get_rare_words, "array<string>", LOOKUP_CHUNK_BYTES)


def _resolve_token_ids(
    frequent_words: FrequentWords, ranks_col: str, rare_ids_col: str
) -> Column:
    @F.arrow_udf("array<int>")
    def resolve_ids(encoded_ranks: pa.Array, rare_ids: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(encoded_ranks, CHUNK_BYTES // 2)
        return concat_chunks(
            frequent_words.fill_in(
                *_decode_varints(encoded_ranks[chunk]), rare_ids[chunk].flatten()
            )
            for chunk in chunks
        )

    return resolve_ids(ranks_col, rare_ids_col)


def _document_join_key(documents: DataFrame, key_col: str, text_col: str) -> Column:
    """Return the document key, plus a 96-bit text hash if any key is null or duplicated."""
    key_counts = documents.groupBy(F.col(key_col).alias("key")).count()
    if key_counts.filter("count > 1 OR key IS NULL").isEmpty():
        return F.col(key_col)
    return F.struct(key_col, F.xxhash64(text_col), F.hash(text_col))


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    key_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace ``text_col`` with token ``ids`` that exactly match the ``tokenizers`` library.

    No special tokens are added, but any that appear in the text are encoded. Null or empty text
    yields no ids. Every row is kept and encoded from its own text, even if its key is null or
    duplicated. Other columns pass through, except that an existing ``ids`` column is overwritten.
    Empty input produces an empty result.
    """
    word_table = build_word_table(documents, vocabulary, text_col)
    frequent_words, rare_table = split_words_by_frequency(
        word_table, vocabulary, broadcast_bytes
    )
    join_key = unique_column_name(documents, "_document")
    rare_ids_col = unique_column_name(documents, "_rare_ids")
    documents = documents.withColumn(
        join_key, _document_join_key(documents, key_col, text_col)
    )

    rare_words = F.posexplode(_extract_rare_words(frequent_words, text_col)).alias(
        "position", "word"
    )
    occurrences = documents.select(join_key, rare_words)
    encoded = lookup(occurrences, rare_table.drop("count"), ["word"], "inner")
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    # A document's words are spread across all partitions, so map-side aggregation would not help.
    rare_ids_by_doc = (
        encoded.repartition(join_key)
        .groupBy(join_key)
        .agg(ordered_ids.alias(rare_ids_col))
    )

    joined = documents.withColumn(
        text_col, _encode_word_ranks(frequent_words, text_col)
    ).join(rare_ids_by_doc, join_key, "left")
    return joined.withColumn(
        "ids", _resolve_token_ids(frequent_words, text_col, rare_ids_col)
    ).drop(join_key, rare_ids_col, text_col)


def decode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Replace ``ids_col`` with the decoded text in ``text_col``, including special tokens.

    A null array decodes to an empty string, and null or unknown ids are skipped. Invalid UTF-8
    becomes the replacement character. The piece table is only as large as the vocabulary, so it is
    sent to every task and hash-joined against whole arrays of ids, which preserves token order.
    """
    piece_table = vocabulary.pieces()

    def join_pieces(id_lists: pa.Array) -> pa.Array:
        matches = pc.index_in(id_lists.flatten(), piece_table["id"])
        data, starts = get_bytes_and_offsets(
            piece_table["piece"].take(matches).fill_null(b"")
        )
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return binary_array(data, starts[sizes_to_offsets(sizes)])

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_size(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), CHUNK_BYTES // 4
        )
        return concat_chunks(join_pieces(id_lists[chunk]) for chunk in chunks)

    return documents.withColumn(
        text_col, sanitize_utf8(decode_ids(ids_col).cast("string"))
    ).drop(ids_col)
