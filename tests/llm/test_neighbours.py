"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tallyfold.llm.neighbours import IndexSettings, PermutationIndex, recall
from tallyfold.llm.permutations import IndexSegment, find_nearest_pivots
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_tuples

SMALL_INDEX_SETTINGS = IndexSettings(
    pivots=256, depth=48, segment_size=1000, block_size=20, min_shortlist=10
)


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def brute_force_neighbours(vectors, query_ids):
    rows = []
    for query_id in query_ids:
        candidates = (
            (math.dist(vectors[query_id], v), vec_id)
            for vec_id, v in enumerate(vectors)
            if vec_id != query_id
        )
        for rank, (score, vec_id) in enumerate(sorted(candidates)[:10], 1):
            rows.append(
                {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}
            )
    return rows


def test_inverted_index_footrule_distance_matches_brute_force():
    vectors, pivots = np.random.default_rng(0).normal(size=(2, 60, 5))
    ranks = (
        np.linalg.norm(vectors[:, None] - pivots, axis=2)
        .argsort()
        .argsort()
        .clip(max=12)
    )
    segment = IndexSegment.build(np.arange(60), vectors, pivots, depth=12)
    for query_ranks, pivot_order in zip(
        ranks, find_nearest_pivots(vectors, pivots, 12)
    ):
        assert np.array_equal(
            segment.footrule(pivot_order), np.abs(ranks - query_ranks).sum(axis=1)
        )


@pytest.mark.parametrize("spread", [0, 3], ids=["uniform", "clustered"])
def test_recall_is_high_with_small_shortlist(spark, as_if_large, spread):
    rng = np.random.default_rng(1)
    centres = spread * rng.normal(size=(20, 24))
    vectors = (rng.normal(size=(4000, 24)) + rng.choice(centres, 4000)).tolist()
    df = embeddings(spark, list(enumerate(vectors)))
    index = PermutationIndex(df, SMALL_INDEX_SETTINGS)
    queries_df = df.filter("vec_id % 80 = 0")
    assert index.segment_count == 4 and index.shortlist < 200

    exact_df = index.search(queries_df, exact=True)
    assert_same_rows(exact_df, brute_force_neighbours(vectors, range(0, 4000, 80)))
    assert 0.95 <= recall(index.search(queries_df), exact_df) <= 1
    assert recall(exact_df.filter("rank <= 4"), exact_df) == 0.4


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 8))
    vectors[::3] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    result_df = PermutationIndex(df, SMALL_INDEX_SETTINGS).search(
        df.filter("vec_id IN (6, 2997)")
    )
    assert_same_rows(result_df, brute_force_neighbours(vectors, [6, 2997]))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*rows, (2, [3.0]), (-3, [3.0, 0.0, 4.0])])
    )
    assert collect_sorted_tuples(PermutationIndex(df).search(df)) == [
        *[
            (-3, 1, 1, 4),
            (-3, 2, 2, 4),
            (1, 1, 2, 0),
            (1, 2, -3, 4),
            (2, 1, 1, 0),
            (2, 2, -3, 4),
        ]
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_empty_or_single_row_input(spark, rows):
    df = embeddings(spark, rows)
    result_df = PermutationIndex(df).search(df)
    assert result_df.collect() == [] and recall(result_df, result_df) == 1
