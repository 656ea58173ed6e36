"""Rows are distributed by shard weight, and topology changes move as few rows as possible."""

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyfold.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpus import assert_passed_through
from tests.support import get_executed_plan, collect_sorted_tuples

NUM_ROWS = 40_000
TREE = ShardTree.even(24)


def count_shard_moves(spark, old_tree, new_tree):
    counts_df = (
        spark.range(NUM_ROWS)
        .groupBy(old_tree.shard_of("id"), new_tree.shard_of("id"))
        .count()
    )
    return {(old, new): count for old, new, count in counts_df.collect() if old != new}


def assert_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_row_counts_are_proportional_to_weights(spark):
    shard_specs = [
        ("a", "x", 1),
        ("a", "x", 3),
        ("a", "y", 2),
        ("b", "x", 4),
        ("c", "z", 0),
    ]
    tree = ShardTree(tuple(Shard(*spec) for spec in shard_specs))
    counts = Counter(
        dict(
            collect_sorted_tuples(
                spark.range(NUM_ROWS).groupBy(tree.shard_of("id")).count()
            )
        )
    )
    for shard_id, (_, _, weight) in enumerate(shard_specs):
        expected = NUM_ROWS * weight / 10
        assert abs(counts[shard_id] - expected) <= 4 * math.sqrt(expected)


@pytest.mark.parametrize("count", [1, 13, 40])
def test_adding_shard_moves_only_its_share_of_rows(spark, count):
    moves = count_shard_moves(
        spark, ShardTree.even(count), ShardTree.even(count).grown()
    )
    assert set(moves) == {(old, count) for old in range(count)}
    assert sum(moves.values()) == pytest.approx(NUM_ROWS / (count + 1), rel=0.1)


def test_adding_shard_to_full_regions_yields_next_even_tree():
    assert ShardTree.even(40).grown() == ShardTree.even(41)


def test_pinned_weights_limit_moves_to_one_rack(spark):
    region, rack, _ = TREE.shards[5]
    pinned_tree = ShardTree(
        (*TREE.shards, Shard(region, rack)), {(region,): 8, (region, rack): 4}
    )
    assert set(count_shard_moves(spark, TREE, pinned_tree)) == {
        (old, 24) for old in range(4, 8)
    }


def test_no_row_moves_between_unchanged_subtrees(spark):
    reweighted_tree = ShardTree((TREE.shards[0]._replace(weight=3), *TREE.shards[1:]))
    moves = count_shard_moves(spark, TREE, reweighted_tree)
    assert moves and all(
        new < (1 if old < 4 else 4 if old < 8 else 8) for old, new in moves
    )


def test_slots_are_contiguous_and_independent_of_partitioning(
    spark, as_if_large, configure
):
    keys_df = spark.range(3000).toDF("doc_id")
    unbalanced_tree = ShardTree.even(8).grown(weight=4)
    assigned_df = assign_shards(keys_df, unbalanced_tree)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|SinglePartition", get_executed_plan(assigned_df)
    )
    rows = sorted(assigned_df.collect())
    assert_contiguous(rows)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        sorted(assign_shards(keys_df.repartition(5), unbalanced_tree).collect()) == rows
    )


def test_hot_key_maps_to_one_shard_but_spans_multiple_tasks(spark, as_if_large):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, -1, id) AS source")
    assigned_df = assign_shards(skewed_df, TREE, "source", row_id="id")
    rows = assigned_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert_contiguous(rows)
    hot_key_rows = [row for row in rows if row.source == -1]
    assert len({row.shard for row in hot_key_rows}) == 1
    assert (
        max(Counter(row.task for row in hot_key_rows).values()) < len(hot_key_rows) / 2
    )


def test_handles_edge_case_rows(odd, empty):
    assigned_df = assign_shards(odd, ShardTree.even(3))
    rows = assigned_df.collect()
    assert (
        len(rows) == odd.count()
        and len({row.shard for row in rows if row.doc_id == 6}) == 1
    )
    assert_contiguous(rows)
    assert_passed_through(assigned_df, "shard", "slot")
    assert assign_shards(empty, TREE).collect() == []


def test_output_files_are_sorted_by_slot_and_size_limited(spark, tmp_path):
    assigned_df = assign_shards(spark.range(500).toDF("doc_id"), ShardTree.even(3))
    write_shards(assigned_df, str(tmp_path / "shards"), slots_per_file=50)
    file_slots = [
        pq.read_table(path)["slot"].to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert all(slots == sorted(slots) and len(slots) <= 50 for slots in file_slots)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        written_df.select(assigned_df.columns)
    ) == collect_sorted_tuples(assigned_df)


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="positive"):
        ShardTree(tuple(Shard("a", "x", weight) for weight in weights))
