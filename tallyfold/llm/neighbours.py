"""Approximate nearest neighbour search by Euclidean distance, using a permutation index.

Rows are hash-partitioned by id into evenly sized segments, so duplicate vectors do not cause skew.
Each segment has its own inverted index (see :mod:`tallyfold.llm.permutations`). Queries are joined
to the segments in blocks: a segment's vectors are ranked by Spearman footrule distance, the top
candidates are reranked by exact distance, and each segment emits at most ``k`` rows per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyfold.llm.permutations import (
    POSTING_TYPE,
    IndexSegment,
    as_matrix,
    find_nearest_pivots,
    estimate_shortlist_size,
)
from tallyfold.operators.distribution import sample_n
from tallyfold.operators.ordering import top_n_per_group

_SEGMENT_DTYPES = {
    "ids": np.int64,
    "vectors": np.float64,
    "starts": np.int64,
    "members": POSTING_TYPE,
    "positions": POSTING_TYPE,
}
_QUERY_BLOCK_DTYPES = {
    "query_ids": np.int64,
    "query_vectors": np.float64,
    "orders": POSTING_TYPE,
}


@dataclass(frozen=True)
class IndexSettings:
    """Index build and search parameters.

    The pivots and the shortlist size are derived from a sample of at most ``pivots`` plus
    ``segment_size`` vectors. The shortlist is sized to reach the target ``recall`` at ``k`` on one
    segment of that sample; having more segments improves recall. Each vector is added to the
    posting lists of its ``depth`` nearest pivots, capped at a quarter of all pivots.
    """

    pivots: int = 2048
    depth: int = 128
    segment_size: int = 4096
    block_size: int = 1024
    k: int = 10
    recall: float = 0.98
    min_shortlist: int = 100

    def __post_init__(self) -> None:
        if max(self.pivots, 2 * self.segment_size) > np.iinfo(POSTING_TYPE).max:
            raise ValueError(
                "too many pivots, or too large a segment, for a 16-bit posting"
            )


def _filter_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    vectors = rows.select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    return vectors.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda v: v != 0)
    )


def _partition_vectors(vectors: DataFrame, num_buckets: int) -> GroupedData:
    """Hash vectors into even buckets, fixing the partition count to prevent AQE coalescing."""
    num_partitions = min(
        num_buckets, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucketed = vectors.withColumn("part", F.pmod(F.xxhash64("id"), num_buckets))
    return bucketed.repartition(num_partitions, "part").groupBy("part")


def _deduplicate_vectors(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    ids, first_indices = np.unique(table["id"].to_numpy(), return_index=True)
    return ids, as_matrix(table["vector"].take(first_indices), dim)


def _serialize_arrays(arrays: dict[str, np.ndarray]) -> dict[str, list[bytes]]:
    return {name: [array.tobytes()] for name, array in arrays.items()}


def _deserialize_arrays(
    batch: pa.RecordBatch, row: int, dtypes: dict
) -> list[np.ndarray]:
    return [
        np.frombuffer(batch[name][row].as_buffer(), dtype)
        for name, dtype in dtypes.items()
    ]


def _binary_schema(dtypes: dict) -> str:
    return ", ".join(f"{name} binary" for name in dtypes)


def _search_blocks(
    batch: pa.RecordBatch, k: int, shortlist_size: int
) -> Iterator[pa.RecordBatch]:
    """For each (segment, query block) row, yield every query's nearest neighbours in the segment."""
    for row in range(len(batch)):
        ids, vectors, *postings = _deserialize_arrays(batch, row, _SEGMENT_DTYPES)
        segment = IndexSegment(ids, vectors.reshape(len(ids), -1), *postings)
        query_ids, *flat_arrays = _deserialize_arrays(batch, row, _QUERY_BLOCK_DTYPES)
        queries = zip(
            query_ids, *(array.reshape(len(query_ids), -1) for array in flat_arrays)
        )
        neighbour_ids, scores = zip(
            *(segment.search(*query, k, shortlist_size) for query in queries)
        )
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbours) for neighbours in neighbour_ids]
        )
        columns = [
            repeated_query_ids,
            np.concatenate(neighbour_ids),
            np.concatenate(scores),
        ]
        yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])


class PermutationIndex:
    """An index over the valid vectors of a table, stored in ``segments`` as one row per segment.

    Rows with a null id, or a vector that is null, zero, or has a null or non-finite component,
    are excluded from both the index and the queries. Rows are deduplicated by id. Vectors of
    different lengths are compared as if zero-padded. Other columns are ignored. A search with
    fewer than ``k`` candidates, such as on an empty table, returns all available candidates.
    """

    def __init__(
        self,
        rows: DataFrame,
        settings: IndexSettings = IndexSettings(),
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> None:
        self.settings = settings
        self._columns = (key, vector)
        vectors = _filter_valid_vectors(rows, key, vector)
        num_vectors, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        self.segment_count = max(-(-num_vectors // settings.segment_size), 1)

        sample_df = sample_n(
            vectors, "id", settings.pivots + settings.segment_size, seed=0
        )
        sample = (
            as_matrix(sample_df.toArrow()["vector"], dim)
            if num_vectors
            else np.zeros((1, 1))
        )
        _, first_indices = np.unique(sample, axis=0, return_index=True)
        sample = sample[np.sort(first_indices)]
        self.pivots = pivots = sample[: settings.pivots]
        self.depth = depth = max(min(settings.depth, len(pivots) // 4), 1)
        calibration_sample = sample[::-1][: settings.segment_size]
        shortlist_size = estimate_shortlist_size(
            calibration_sample, pivots, depth, settings.k, settings.recall
        )
        self.shortlist = max(shortlist_size, settings.min_shortlist)

        def build_segment(table: pa.Table) -> pa.Table:
            segment = IndexSegment.build(
                *_deduplicate_vectors(table, pivots.shape[1]), pivots, depth
            )
            return pa.table(
                {"part": table["part"][:1]} | _serialize_arrays(vars(segment))
            )

        schema = f"part bigint, {_binary_schema(_SEGMENT_DTYPES)}"
        self.segments = _partition_vectors(vectors, self.segment_count).applyInArrow(
            build_segment, schema
        )

    def _blocks(self, queries: DataFrame) -> DataFrame:
        """Group the valid queries into blocks of about ``block_size``, with their pivot rankings."""
        pivots, depth = self.pivots, self.depth

        def build_block(table: pa.Table) -> pa.Table:
            ids, vectors = _deduplicate_vectors(table, pivots.shape[1])
            arrays = ids, vectors, find_nearest_pivots(vectors, pivots, depth)
            return pa.table(_serialize_arrays(dict(zip(_QUERY_BLOCK_DTYPES, arrays))))

        queries = _filter_valid_vectors(queries, *self._columns)
        num_blocks = max(-(-queries.count() // self.settings.block_size), 1)
        return _partition_vectors(queries, num_blocks).applyInArrow(
            build_block, _binary_schema(_QUERY_BLOCK_DTYPES)
        )

    def search(self, queries: DataFrame, exact: bool = False) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and distance ``score`` of the ``k`` nearest.

        A query's own id is excluded, and ties are broken by the smaller id. ``exact`` runs a
        brute-force search over every vector, which provides the ground truth for :func:`recall`.
        """
        k = self.settings.k
        shortlist_size = (
            np.iinfo(POSTING_TYPE).max + 1 if exact else max(self.shortlist, k)
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_blocks(batch, k, shortlist_size)

        segment_ids = F.sequence(F.lit(0).cast("bigint"), F.lit(self.segment_count - 1))
        replicated_blocks = self._blocks(queries).withColumn(
            "part", F.explode(segment_ids)
        )
        # Use a sort-merge join: both sides grow with the data and Spark cannot estimate their sizes.
        candidates = (
            replicated_blocks.hint("merge")
            .join(self.segments, "part")
            .mapInArrow(
                search_partition, "query_id bigint, vec_id bigint, score double"
            )
        )
        nearest = top_n_per_group(
            candidates, ["query_id"], ["score", "vec_id"], k, "rank"
        )
        return nearest.select("query_id", "rank", "vec_id", "score")


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1 if there are none."""
    retrieved = approximate.select("query_id", "vec_id", F.lit(1).alias("found"))
    joined = exact.join(retrieved, ["query_id", "vec_id"], "left")
    hits, total = joined.agg(F.count("found"), F.count("*")).first()
    return hits / total if total else 1.0
