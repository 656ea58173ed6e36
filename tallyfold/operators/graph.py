"""Iterative graph algorithms on an edge table with non-null ``source`` and ``target`` ids.

Each pass is materialized to shared storage, so losing an executor recomputes at most one pass.
"""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.aggregates import compute_gram_matrix
from tallyfold.operators.joins import lookup
from tallyfold.sources.parquet import materialize, materialize_with_count

# Pointer jumps a node makes to find its leader in each connected components pass.
_POINTER_JUMP_ROUNDS = 3
# PageRank materializes its scores once per pass and typically converges in three or four passes.
_ITERATIONS_PER_PASS = 12
_MAX_PASSES = 100


def compute_shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and the minimum ``hops`` for every reachable pair."""
    distinct_edges = (
        edges.filter("source != target").select("source", "target").distinct()
    )
    visited = frontier = materialize(distinct_edges.withColumn("hops", F.lit(1)))
    next_hops = visited.selectExpr("source AS target", "target AS next")
    for hops in count(2):
        extended_paths = lookup(frontier, next_hops, ["target"], "inner").filter(
            "source != next"
        )
        reached = extended_paths.selectExpr("source", "next AS target").distinct()
        unvisited = reached.join(visited, ["source", "target"], "left_anti")
        frontier, frontier_size = materialize_with_count(
            unvisited.withColumn("hops", F.lit(hops))
        )
        if not frontier_size:
            return visited
        visited = visited.union(frontier)


def _relabel_nodes(df: DataFrame, leaders: DataFrame, *columns: str) -> DataFrame:
    """Replace each node id in ``columns`` with its leader, if it has one."""
    for column in columns:
        joined = lookup(df, leaders.toDF(column, "_leader"), [column])
        df = joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
    return df


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct undirected edges, without self-loops, and return their count too."""
    endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return materialize_with_count(
        edges.filter("source != target").selectExpr(*endpoints).distinct()
    )


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a nearby ``leader`` that is shared by as many nodes as possible.

    Each node points to its neighbour with the lowest hash. Following the pointers quickly ends in
    a two-node cycle, whose lower id becomes the leader of every node that reached it.
    """
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    min_hash_neighbour = F.expr(f"min_by(neighbour, xxhash64(neighbour, {seed:d}))")
    pointers = adjacency.groupBy("node").agg(min_hash_neighbour).toDF("at", "next")
    walks = pointers.selectExpr("at AS node", "next AS at")
    for _ in range(_POINTER_JUMP_ROUNDS):
        advanced = lookup(walks, pointers, ["at"])
        walks = advanced.selectExpr("node", "at AS previous", "next AS at")
    return walks.selectExpr("node", "least(previous, at) AS leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the lowest id connected to it.

    Each pass contracts nodes into their leaders and keeps only the edges between leaders. A star
    collapses in one pass and a chain shrinks by a constant factor, so the number of passes is
    logarithmic. This is randomised contraction: see Bögeholz, Brand and Todor, "In-database
    connected component analysis" (2020).
    """
    edges, edge_count = _materialize_edges(edges)
    leader_maps = []
    while edge_count:
        leader_maps.append(materialize(_assign_leaders(edges, seed=len(leader_maps))))
        edges, edge_count = _materialize_edges(
            _relabel_nodes(edges, leader_maps[-1], "source", "target")
        )
    if not leader_maps:
        return edges.toDF("node", "component")

    labels = leader_maps.pop()
    while leader_maps:
        labels = _relabel_nodes(leader_maps.pop(), labels, "leader")
    labels = materialize(labels)
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup(labels, component_ids, ["leader"]).select("node", "component")


def _build_transition_matrix(edges: DataFrame, damping: float) -> tuple[DataFrame, int]:
    """Return the ``node`` to ``target`` transition probabilities (``chance``) and the node count.

    Teleportation goes through a virtual hub node with a null id, which needs two edges per node
    instead of one per pair. Each node also has a zero-probability self-loop that carries its
    score history between iterations.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), target, 0D) AS (node, weight)"
    )
    nodes, node_count = materialize_with_count(
        endpoints.groupBy("node").agg(F.sum("weight").alias("leaving"))
    )
    weighted = lookup(edges.withColumnRenamed("source", "node"), nodes, ["node"])
    link_edges = weighted.selectExpr(
        "node", "target", f"{damping}D * weight / leaving AS chance"
    )
    to_hub = f"node, bigint(NULL), if(leaving > 0, 1 - {damping}D, 1D)"
    from_hub = f"bigint(NULL), node, 1D / {max(node_count, 1)}"
    self_loop = "node, node, 0D"
    virtual_edges = nodes.selectExpr(f"stack(3, {to_hub}, {from_hub}, {self_loop})")
    hub_self_loop = edges.sparkSession.sql("SELECT bigint(NULL), bigint(NULL), 0D")
    return materialize(link_edges.union(virtual_edges).union(hub_self_loop)), node_count


def _run_power_iterations(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    """Run one pass and return each ``node``'s initial and per-iteration scores as ``steps``."""
    previous_steps = "any_value(if(node <=> target, steps, NULL), true)"
    steps = F.expr(
        f"array_append({previous_steps}, sum(element_at(steps, -1) * chance)) AS steps"
    )
    history = scores.selectExpr("node", "array(score) AS steps")
    for _ in range(_ITERATIONS_PER_PASS):
        contributions = lookup(
            transitions, history, ["node"], "inner", nulls_match=True
        )
        history = contributions.groupBy(F.expr("target AS node")).agg(steps)
    return materialize(history)


def _compute_extrapolation_weights(history: DataFrame) -> tuple[np.ndarray, float]:
    """Return the weights that combine a pass's iterates with the least residual, and its norm."""
    deltas = [
        f"(steps[{step + 1}] - steps[{step}])" for step in range(_ITERATIONS_PER_PASS)
    ]
    gram = compute_gram_matrix(history, deltas)
    if not gram.any():
        return np.full(len(deltas), 1 / len(deltas)), 0.0
    regularized = gram + 1e-15 * gram.trace() * np.eye(len(deltas))
    weights = np.linalg.solve(regularized, np.ones(len(deltas)))
    return weights / weights.sum(), abs(weights.sum()) ** -0.5


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Edges must have a positive ``weight``.

    Dangling nodes distribute their score uniformly over all nodes. After each pass, reduced-rank
    extrapolation combines the iterates into a better estimate, which saves about two thirds of
    the shuffles. Iteration stops when the residual of that estimate is below ``tolerance``.
    """
    transitions, node_count = _build_transition_matrix(edges, damping)
    scores = (
        transitions.select("node")
        .distinct()
        .withColumn("score", F.lit(1 / (node_count + 1)))
    )
    if not node_count:
        return scores.limit(0)
    for _ in range(_MAX_PASSES):
        history = _run_power_iterations(transitions, scores)
        weights, residual = _compute_extrapolation_weights(history)
        weighted_sum = " + ".join(
            f"{weight}D * steps[{index}]" for index, weight in enumerate(weights, 1)
        )
        scores = history.selectExpr("node", f"{weighted_sum} AS score")
        if residual < tolerance:
            node_scores = scores.filter("node IS NOT NULL")
            return node_scores.withColumn(
                "score", F.col("score") / node_scores.agg(F.sum("score")).scalar()
            )
    raise RuntimeError(f"PageRank still moves by {residual} after {_MAX_PASSES} passes")
