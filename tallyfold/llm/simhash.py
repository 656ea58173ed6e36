"""Near-duplicate detection with SimHash fingerprints.

Texts are read once and never shuffled. Only distinct fingerprints enter the trie self-join, so
any number of exact duplicates collapses to a single leaf.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.batches import map_texts
from tallyfold.llm.classes import keep_representatives, assign_component_ids
from tallyfold.llm.trie_join import MAX_LEAVES, find_hamming_pairs
from tallyfold.sources.parquet import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_SHINGLES_PER_BATCH = 60_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the bitwise majority of the XXH64 hashes of all shingles, including duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the :func:`simhash` of a text column as a bigint, or 0 for null text."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array([simhash(data, shingle_words) for data in encoded], pa.int64())

    return map_texts(text, fingerprint_batch, "bigint")


def _materialize_members(documents: DataFrame, key: str, node: Column) -> DataFrame:
    return materialize(documents.select(F.col(key).alias("key"), node.alias("node")))


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
    max_leaves: int = MAX_LEAVES,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (its cluster's lowest key).

    Fingerprints within Hamming distance ``max_distance`` are connected, including the fingerprint
    0 of null and empty texts. Duplicate rows are preserved. A row with a null key can connect other
    rows but cannot label a cluster, so a cluster with only null keys has a null ``component_id``.
    Other columns are ignored, and empty input gives empty output.
    """
    members = _materialize_members(documents, key, fingerprint(text, shingle_words))
    edges = find_hamming_pairs(members.select("node"), max_distance, max_leaves)
    return assign_component_ids(members, edges).toDF(key, "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the lowest key in each :func:`cluster_by_simhash` cluster, unchanged.

    Duplicate rows are reduced to one, and a key with texts in several clusters can represent each
    of them. Rows with a null key cannot represent a cluster and are dropped.
    """
    node = fingerprint(text, shingle_words)
    members = _materialize_members(documents, key, node)
    edges = find_hamming_pairs(members.select("node"), max_distance)
    return keep_representatives(documents, members, edges, node, key, text)
