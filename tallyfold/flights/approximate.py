"""Approximate aggregations using sketches whose size is independent of the number of flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.aggregates import aggregate_sketches

DELAY_PERCENTILES = (50, 75, 90, 95, 99)
# At this KLL sketch size, the normalized rank error rarely exceeds 0.1%.
QUANTILE_SKETCH_SIZE = 4000
# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# With this many counters, a route's count error is below ROUTE_SKETCH_ERROR times all flights.
MAX_TRACKED_ROUTES = 6000
ROUTE_SKETCH_ERROR = 0.0005


def estimate_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Estimate departure delay percentiles per origin airport for the in-scope flights."""
    airport_sketches = aggregate_sketches(
        flights.filter("origin_airport_id IS NOT NULL AND dep_delay IS NOT NULL"),
        by=["origin_airport_id"],
        build=f"kll_sketch_agg_double(dep_delay, {QUANTILE_SKETCH_SIZE})",
        merge=f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})",
    )
    percentile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {percentile / 100}D) AS p{percentile}"
        for percentile in DELAY_PERCENTILES
    )
    return airport_sketches.selectExpr(
        "origin_airport_id", "count AS n", *percentile_exprs
    )


def estimate_distinct_aircraft(flights: DataFrame) -> DataFrame:
    """Estimate distinct tail numbers per origin airport, by month and across ``all`` months."""
    group_cols = ["origin_airport_id", "year", "month"]
    monthly_sketches = aggregate_sketches(
        flights.filter("tail_num != ''").dropna(subset=group_cols),
        by=group_cols,
        build=f"hll_sketch_agg(tail_num, {HLL_PRECISION_BITS})",
        merge="hll_union_agg(sketch)",
    )
    estimates = monthly_sketches.groupingSets(
        [group_cols, group_cols[:1]], *group_cols
    ).agg(
        F.sum("count").alias("flights"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft"),
    )
    return estimates.selectExpr("if(month IS NULL, 'all', 'month') AS period", "*")


def find_frequent_routes(flights: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find routes with roughly ``min_share`` of all flights or more using a frequent-items sketch.

    The threshold is lowered by the sketch's error bound to avoid false negatives.
    """
    if min_share <= 2 * ROUTE_SKETCH_ERROR:
        raise ValueError(
            f"a share of {min_share} is too small for {MAX_TRACKED_ROUTES} counters"
        )
    route_sketch = aggregate_sketches(
        flights.selectExpr(
            "concat(origin_airport_id, ' ', dest_airport_id) AS route"
        ).dropna(),
        by=[],
        build=f"approx_top_k_accumulate(route, {MAX_TRACKED_ROUTES})",
        merge=f"approx_top_k_combine(sketch, {MAX_TRACKED_ROUTES})",
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_ROUTES})) AS (route, flights)"
    routes = route_sketch.selectExpr(top_k_expr, "count AS total")
    return routes.filter(
        F.col("flights") >= (min_share - ROUTE_SKETCH_ERROR) * F.col("total")
    ).selectExpr(
        "bigint(split_part(route, ' ', 1)) AS origin_airport_id",
        "bigint(split_part(route, ' ', 2)) AS dest_airport_id",
        "flights AS flights_estimate",
        "total",
    )
