"""Test graph algorithms against exact solutions on small graphs."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyfold.flights.jobs import airport_importance
from tallyfold.operators.graph import (
    connected_components,
    compute_shortest_path_lengths,
    pagerank,
)
from tests.support import (
    assert_same_rows,
    make_df,
    read_table_rows,
    collect_sorted_tuples,
)


def make_edges_df(spark, weights):
    rows = [(*edge, weight) for edge, weight in weights.items()]
    return make_df(spark, rows, source="bigint", target="bigint", weight="bigint")


def solve_exact_pagerank(weights):
    nodes = sorted({node for edge in weights for node in edge})
    size = len(nodes)
    transitions = np.array(
        [[weights.get((a, b), 0) for b in nodes] for a in nodes], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(size) - 0.85 * transitions.T, [0.15 / size] * size),
        )
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    ids = random.Random(5).sample(range(-5000, 5000), 1202)
    chain = ids[:800]
    star = ids[800:1200]
    pair = ids[1200:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
        (7000, 7000),
    ]
    components_df = connected_components(
        make_df(spark, edges, source="bigint", target="bigint")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    )


def test_shortest_path_lengths_in_directed_cycle(spark):
    cycle = {(node, (node + 1) % 7): 1 for node in range(7)}
    expected = [(a, b, (b - a) % 7) for a in range(7) for b in range(7) if a != b]
    lengths_df = compute_shortest_path_lengths(
        make_edges_df(spark, {**cycle, (3, 3): 1, (10, 11): 1})
    )
    assert collect_sorted_tuples(lengths_df) == [*expected, (10, 11, 1)]


def test_pagerank_with_cycles_disconnected_components_and_dangling_nodes(spark):
    weights = {(n, (n + 1) % 9): n + 1 for n in range(9)}
    weights |= {
        (20, 0): 3,
        (20, 21): 1,
        (30, 31): 1,
        (31, 30): 9,
        (32, 30): 2,
        (32, 32): 1,
    }
    scores = dict(collect_sorted_tuples(pagerank(make_edges_df(spark, weights))))
    assert scores == pytest.approx(solve_exact_pagerank(weights), rel=1e-9)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_airport_importance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    operated_flights = (
        row for row in read_table_rows(data_dir, "flight") if row["cancelled"] == 0
    )
    routes = (
        (row["origin_airport_id"], row["dest_airport_id"]) for row in operated_flights
    )
    weights = Counter(
        route for route in routes if None not in route and route[0] != route[1]
    )
    departures = Counter(origin for origin, _ in weights.elements())
    expected = [
        {"airport_id": airport, "departures": departures[airport], "score": score}
        for airport, score in (solve_exact_pagerank(weights) if weights else {}).items()
    ]
    assert_same_rows(airport_importance(spark, data_dir), expected)
