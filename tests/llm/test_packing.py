"""Tests that sequence packing preserves all tokens and leaves little unused capacity."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tallyfold.llm.packing_plan import best_fit_decreasing, plan_sequences
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_numbered_documents,
)
from tests.support import make_df, collect_sorted_tuples

LENGTH_COUNTS = st.dictionaries(st.integers(1, 40), st.integers(1, 12), max_size=15)


def expand_patterns(patterns):
    return sorted(
        sorted(lengths) for lengths, repeats in patterns for _ in range(repeats)
    )


def tokens(data):
    return np.frombuffer(data, "<u4").tolist()


def assert_contiguous(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(LENGTH_COUNTS)
def test_plan_includes_each_piece_exactly_once(counts):
    sequences = expand_patterns(plan_sequences(counts, 40))
    assert Counter(length for lengths in sequences for length in lengths) == counts
    assert all(0 < sum(lengths) <= 40 for lengths in sequences)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(LENGTH_COUNTS)
def test_histogram_best_fit_matches_per_piece_best_fit(counts):
    loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_load = max((load for load in loads if load + length <= 40), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert sorted(map(sum, expand_patterns(best_fit_decreasing(counts, 40)))) == sorted(
        loads
    )


def test_single_pair_and_triple_complements_outperform_best_fit():
    full_sequences = [
        [4, 16],
        [4, 4, 5, 7],
        [4, 4, 5, 7],
        [4, 6, 10],
        [6, 6, 8],
        [6, 6, 8],
    ]
    counts = Counter(length for lengths in full_sequences * 10 for length in lengths)
    planned_sequences = expand_patterns(plan_sequences(counts, 20))
    assert {len(lengths) for lengths in planned_sequences if sum(lengths) == 20} >= {
        2,
        3,
        4,
    }
    assert len(planned_sequences) < len(
        expand_patterns(best_fit_decreasing(counts, 20))
    )


def test_plan_for_trillion_pieces_is_compact_and_near_optimal():
    rng = random.Random(1)
    counts = {
        length: rng.randrange(10**12 // (length + 300)) for length in range(1, 2049)
    }
    patterns = plan_sequences(counts, 2048)
    lower_bound = sum(length * count for length, count in counts.items()) / 2048
    assert (
        len(patterns) < 5000
        and sum(repeats for _, repeats in patterns) < 1.0001 * lower_bound
    )


@pytest.mark.parametrize("length", [0, 41, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="between 1 and 40"):
        plan_sequences({length: 1}, 40)


def test_splits_only_oversized_documents_with_remainder_first(spark, vocabulary):
    pieces_df = split_into_pieces(
        make_numbered_documents(spark, [" a" * n for n in (3, 4, 7, 9)]),
        vocabulary,
        capacity=4,
    )
    assert collect_sorted_tuples(
        pieces_df.select("doc_id", "piece", "start", "length")
    ) == [
        *[(0, 0, 0, 4), (1, 0, 0, 1), (1, 1, 1, 4), (2, 0, 0, 4), (2, 1, 4, 4)],
        *[(3, 0, 0, 2), (3, 1, 2, 4), (3, 2, 6, 4)],
    ]


def test_edge_case_rows_round_trip_through_packed_sequences(odd, vocabulary, ids_of):
    packed_df = pack_pieces(split_into_pieces(odd, vocabulary, sample_size=3))
    rows = packed_df.collect()
    assert_contiguous(rows, 2048)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        assert row.offset in sequences[row.sequence_id].boundaries
        actual[row.doc_id] += tokens(sequences[row.sequence_id].tokens)[row.offset :][
            : row.length
        ]
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += [*ids_of(text), 0]
    assert actual == expected
    assert_passed_through(
        packed_df, "piece", "start", "length", "tokens", "sequence_id", "offset"
    )


def test_packs_skewed_lengths_independently_of_partitioning(
    spark, as_if_large, configure
):
    rng = random.Random(2)
    lengths = [7 if n % 3 == 0 else rng.randint(1, 64) for n in range(3000)]
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces_df = make_df(spark, rows, doc_id="int", piece="int", length="int")
    packed_rows = pack_pieces(pieces_df, 64).collect()
    assert assert_contiguous(packed_rows, 64) <= 1.01 * math.ceil(sum(lengths) / 64)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert sorted(pack_pieces(pieces_df.repartition(5), 64).collect()) == sorted(
        packed_rows
    )


def test_handles_empty_input(empty, vocabulary):
    assert (
        assemble_sequences(pack_pieces(split_into_pieces(empty, vocabulary))).collect()
        == []
    )
