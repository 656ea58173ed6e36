"""Permutation index segments, which represent each vector by its ranking of the nearest pivots.

Nearby vectors have similar pivot rankings. See Amato, Gennaro and Savino, "MI-File: using
inverted files for scalable approximate similarity search" (2014).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfold.llm.batches import sizes_to_offsets, get_group_positions

# A posting stores a vector's index and the pivot's rank for that vector, in 16 bits each.
POSTING_TYPE = np.uint16

_ROWS_PER_BATCH = 512


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a float64 matrix, zero-padded to at least ``width`` columns."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=width)))
    matrix[get_group_positions(sizes)] = pc.list_flatten(vectors).to_numpy()
    return matrix


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indices of each vector's ``depth`` nearest pivots, nearest first."""
    centroid = pivots.mean(axis=0)
    pivots = pivots - centroid
    squared_norms = (pivots**2).sum(axis=1)
    rankings = []
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        batch = vectors[start : start + _ROWS_PER_BATCH, : len(centroid)] - centroid
        distance_scores = squared_norms - 2 * batch @ pivots.T
        nearest = np.argpartition(distance_scores, depth - 1)[:, :depth]
        order = np.argsort(
            np.take_along_axis(distance_scores, nearest, 1), kind="stable"
        )
        rankings.append(np.take_along_axis(nearest, order, 1))
    return np.concatenate(rankings).astype(POSTING_TYPE)


@dataclass(frozen=True)
class IndexSegment:
    """Vectors sorted by ascending id, with their inverted index.

    The postings of pivot ``p`` are the slice ``starts[p]:starts[p + 1]`` of ``members`` (the
    vector indices) and of ``positions`` (the pivot's rank for each of those vectors).
    """

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    members: np.ndarray
    positions: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, depth: int
    ):
        """Build a segment that indexes each vector under its ``depth`` nearest pivots."""
        pivot_indices = find_nearest_pivots(vectors, pivots, depth).ravel()
        members, positions = np.divmod(np.argsort(pivot_indices, kind="stable"), depth)
        starts = sizes_to_offsets(np.bincount(pivot_indices, minlength=len(pivots)))
        return cls(
            ids,
            vectors,
            starts,
            *(a.astype(POSTING_TYPE) for a in (members, positions))
        )

    def footrule(self, ranking: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule distance from a query's pivot ranking to every vector's.

        A pivot missing from a ranking is ranked one past its end. Only the postings of the
        query's own pivots are read.
        """
        depth = len(ranking)
        list_starts = self.starts[ranking]
        query_ranks, offsets = get_group_positions(
            self.starts[1:][ranking] - list_starts
        )
        postings = list_starts[query_ranks] + offsets
        scores = depth - np.maximum(query_ranks, self.positions[postings])
        return depth * (depth + 1) - 2 * np.bincount(
            self.members[postings], scores, len(self.ids)
        )

    def distances(self, query: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Compute the Euclidean distances from ``query`` to the vectors at ``indices``.

        The query may have more dimensions than the indexed vectors.
        """
        width = self.vectors.shape[1]
        squared_distances = ((self.vectors[indices] - query[:width]) ** 2).sum(axis=1)
        return np.sqrt(squared_distances + (query[width:] ** 2).sum())

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        ranking: np.ndarray,
        k: int,
        shortlist_size: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the ``k`` approximate nearest neighbours.

        The best ``shortlist_size`` candidates by footrule distance, including ties and excluding
        the query itself, are reranked by Euclidean distance.
        """
        indices = np.flatnonzero(self.ids != query_id)
        if len(indices) > shortlist_size:
            dists = self.footrule(ranking)[indices]
            indices = indices[
                dists <= np.partition(dists, shortlist_size - 1)[shortlist_size - 1]
            ]
        distances = self.distances(query, indices)
        nearest = np.argsort(distances, kind="stable")[:k]
        return self.ids[indices[nearest]], distances[nearest]


def estimate_shortlist_size(
    sample: np.ndarray,
    pivots: np.ndarray,
    depth: int,
    k: int,
    recall: float,
    trials: int = 200,
) -> int:
    """Estimate the footrule shortlist size needed to reach ``recall`` at ``k`` on the sample."""
    sample_ids = np.arange(len(sample))
    segment = IndexSegment.build(sample_ids, sample, pivots, depth)
    ranks = []
    for query_id, ranking in enumerate(
        find_nearest_pivots(sample[:trials], pivots, depth)
    ):
        true_neighbours, _ = segment.search(
            query_id, sample[query_id], ranking, k, len(sample)
        )
        footrule = segment.footrule(ranking)
        ranks += np.searchsorted(np.sort(footrule), footrule[true_neighbours]).tolist()
    return int(np.quantile(ranks or [0], recall, method="higher")) + 1
