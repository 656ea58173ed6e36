"""Graph analysis of the route network, with airports as nodes and routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.flights.selection import ROUTE_KEY
from tallyfold.operators.graph import compute_shortest_path_lengths, pagerank
from tallyfold.sources.parquet import materialize


def _build_route_edges(flights: DataFrame) -> DataFrame:
    without_self_loops = flights.filter("origin_airport_id != dest_airport_id")
    return (
        without_self_loops.groupBy(*ROUTE_KEY)
        .count()
        .toDF("source", "target", "weight")
    )


def compute_min_legs(flights: DataFrame) -> DataFrame:
    """Return the minimum number of ``legs`` from each airport to every other reachable airport."""
    return compute_shortest_path_lengths(_build_route_edges(flights)).toDF(
        *ROUTE_KEY, "legs"
    )


def airport_importance(flights: DataFrame) -> DataFrame:
    """Return each airport's departures and PageRank ``score``, weighting routes by flight count."""
    edges = materialize(_build_route_edges(flights))
    departures = edges.groupBy("source").agg(F.sum("weight")).toDF("node", "departures")
    return (
        pagerank(edges)
        .join(departures, "node", "left")
        .selectExpr(
            "node AS airport_id", "coalesce(departures, 0) AS departures", "score"
        )
    )
