"""Find all pairs of 64-bit values within a Hamming distance using a binary trie self-join.

Node pairs are traversed from the root. A pair's distance is the number of bits in which the two
paths differ, and a pair that exceeds the maximum distance (``budget``) is pruned along with its
descendants. Spark traverses the top of the trie four bits at a time and keeps splitting any node
that is too large for one task, which also handles skew from clusters of near-duplicates. Tasks
then complete the traversal locally on pairs of small subtrees.

By the pigeonhole principle, one half of a pair's bits contains at most half of its differences.
The join therefore uses two tries, the second with the halves swapped, and each allows only half
the budget in its upper half. This finds the same pairs as one trie with far fewer candidates.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyfold.llm.batches import sizes_to_offsets
from tallyfold.operators.joins import lookup
from tallyfold.sources.parquet import materialize

MAX_LEAVES = 16_384

_HASH_BITS = 64
_HALF_BITS = _HASH_BITS // 2
_STRIDE = 4


def _child_ranges(
    leaves: np.ndarray, start: np.ndarray, end: np.ndarray, bit: int
) -> tuple:
    """Split each node's range of sorted leaves into the ranges of its 0 child and its 1 child."""
    cumulative_ones = sizes_to_offsets(leaves >> bit & 1)
    middle = end - (cumulative_ones[end] - cumulative_ones[start])
    return (start, middle), (middle, end)


def join_subtrees(left: np.ndarray, right: np.ndarray, budget: int) -> np.ndarray:
    """Return the (left, right) leaf pairs within the distance budget as a two-row array.

    Leaves must be sorted, distinct and unsigned, and the subtrees identical or disjoint.
    """
    is_self_join = left[0] == right[0]
    frontier = np.array([[0], [len(left)], [0], [len(right)], [0]])
    leaf_pairs = []
    for bit in reversed(range(_HASH_BITS)):
        left_start, left_end, right_start, right_end, distances = frontier
        max_distance = budget // 2 if bit >= _HALF_BITS else budget
        right_children = _child_ranges(right, right_start, right_end, bit)
        pairs = []
        for left_bit, (a_start, a_end) in enumerate(
            _child_ranges(left, left_start, left_end, bit)
        ):
            for right_bit, (b_start, b_end) in enumerate(right_children):
                child_distances = distances + (left_bit != right_bit)
                is_candidate = (
                    (a_start < a_end)
                    & (b_start < b_end)
                    & (child_distances <= max_distance)
                )
                indices = np.flatnonzero(
                    is_candidate & (a_start <= b_start)
                    if is_self_join
                    else is_candidate
                )
                pairs.append(
                    [
                        row[indices]
                        for row in (a_start, a_end, b_start, b_end, child_distances)
                    ]
                )
        frontier = np.concatenate(pairs, axis=1)
        # Stop descending when both nodes have one leaf; their distance is computed directly below.
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        leaf_pairs.append(
            [left[frontier[0, is_leaf_pair]], right[frontier[2, is_leaf_pair]]]
        )
        frontier = frontier[:, ~is_leaf_pair]
        if not frontier.size:
            break
    pairs = np.concatenate(leaf_pairs, axis=1)
    distances = np.bitwise_count(pairs[0] ^ pairs[1])
    return pairs[:, (distances > 0) & (distances <= budget)]


def _prefix_mask(depth: int) -> Column:
    return F.lit(-1 << (_HASH_BITS - depth) if depth else 0).cast("bigint")


def _node(trie: Column, bits: Column, depth: int) -> Column:
    """Build the struct that identifies the node at ``depth`` on the path to ``bits``."""
    mask = _prefix_mask(depth)
    return F.struct(
        trie.alias("trie"), bits.bitwiseAND(mask).alias("path"), mask.alias("mask")
    )


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, depth: int, budget: int
) -> DataFrame:
    """Replace the parents of ``nodes`` with their children and prune pairs over the budget."""
    parent = _node(F.col("node.trie"), F.col("node.path"), depth - _STRIDE)
    for side in ("a", "b"):
        pairs = lookup(pairs, nodes.select(parent.alias(side), "node"), [side])
        pairs = pairs.withColumn(side, F.coalesce("node", side)).drop("node")
    diff_bits = F.expr("(a.path ^ b.path) & a.mask & b.mask")
    return pairs.filter(
        (F.col("a.path") <= F.col("b.path"))
        & (F.bit_count(diff_bits) <= budget)
        & (F.bit_count(F.shiftrightunsigned(diff_bits, _HALF_BITS)) <= budget // 2)
    )


def _traverse_top_levels(
    leaves: DataFrame, budget: int, max_leaves: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (``a``, ``b``) of small subtrees, and each leaf with its ``node``."""
    root = _node(F.col("id").cast("int"), F.col("id"), 0)
    pairs = leaves.sparkSession.range(2, numPartitions=1).select(
        root.alias("a"), root.alias("b")
    )
    assigned_leaves = []
    for depth in range(_STRIDE, _HASH_BITS + 1, _STRIDE):
        leaves = leaves.select(
            _node(F.col("trie"), F.col("bits"), depth).alias("node"), "bits"
        )
        size_metrics = Observation()
        node_sizes = (
            leaves.groupBy("node")
            .count()
            .observe(size_metrics, F.max("count").alias("leaves"))
        )
        nodes = materialize(node_sizes)
        pairs = _expand_node_pairs(pairs, nodes, depth, budget)
        if (size_metrics.get["leaves"] or 0) <= max_leaves:
            break
        oversized_nodes = nodes.filter(F.col("count") > max_leaves).select("node")
        assigned_leaves.append(lookup(leaves, oversized_nodes, ["node"], "left_anti"))
        leaves = lookup(leaves, oversized_nodes, ["node"], "left_semi")
        leaves = materialize(leaves.select("node.trie", "bits"))
    return pairs, reduce(DataFrame.union, assigned_leaves, leaves)


def find_hamming_pairs(
    values: DataFrame, budget: int, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return all pairs at Hamming distance 1 to ``budget``, with ``source`` less than ``target``.

    ``values`` must have a single bigint column; nulls and duplicates are ignored. No task holds
    more than two subtrees of ``max_leaves`` values at a time.
    """
    distinct_values = values.toDF("value").dropna().distinct()
    swapped = F.shiftleft("value", _HALF_BITS).bitwiseOR(
        F.shiftrightunsigned("value", _HALF_BITS)
    )
    leaves = distinct_values.select(
        F.posexplode(F.array("value", swapped)).alias("trie", "bits")
    )
    pairs, leaves = _traverse_top_levels(leaves, budget, max_leaves)
    subtrees = leaves.groupBy("node").agg(F.collect_list("bits"))
    for side in ("a", "b"):
        pairs = lookup(pairs, subtrees.toDF(side, f"{side}_leaves"), [side], "inner")

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trie, *sides in zip(*batch.columns):
                left, right = (
                    np.sort(side.values.to_numpy().view(np.uint64)) for side in sides
                )
                matches = join_subtrees(left, right, budget)
                if trie.as_py():
                    matches = matches << _HALF_BITS | matches >> _HALF_BITS
                # Deduplicate across tries: the first emits the pairs it is guaranteed to find.
                in_first_trie = (
                    np.bitwise_count((matches[0] ^ matches[1]) >> _HALF_BITS)
                    <= budget // 2
                )
                matches = matches[:, in_first_trie != bool(trie.as_py())].astype(
                    np.int64
                )
                yield pa.record_batch(
                    [matches.min(0), matches.max(0)], names=["source", "target"]
                )

    subtree_pairs = pairs.select("a.trie", "a_leaves", "b_leaves")
    return subtree_pairs.mapInArrow(join_partition, "source bigint, target bigint")
