"""Operators on half-open intervals ``[start, stop)`` over discrete time steps, such as months.

Cost scales with the number of intervals rather than their length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resolve_overlaps(
    intervals: DataFrame, key: str, value: str, priority: str
) -> DataFrame:
    """Split each key's intervals into disjoint ones, keeping the highest-``priority`` ``value``.

    All intervals of a key are processed in one task. A key has at most one split point per step.
    """
    key_window = Window.partitionBy(key)
    starts, stops = (
        F.collect_set(bound).over(key_window) for bound in ("start", "stop")
    )
    with_split_points = intervals.withColumn(
        "cuts", F.sort_array(F.array_union(starts, stops))
    )
    segment_indices = F.expr(
        "sequence(array_position(cuts, start), array_position(cuts, stop) - 1)"
    )
    segments = with_split_points.withColumn("cut", F.explode(segment_indices))
    bounds = F.expr("cuts[int(cut) - 1] AS start"), F.expr("cuts[int(cut)] AS stop")
    return segments.groupBy(key, *bounds).agg(F.max_by(value, priority).alias(value))


def intersect_intervals(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the overlaps of left and right intervals per key, with the columns of both sides."""
    joined = left.join(
        right.withColumnsRenamed({"start": "_start", "stop": "_stop"}), key
    )
    overlap_bounds = {
        "start": F.greatest("start", "_start"),
        "stop": F.least("stop", "_stop"),
    }
    return (
        joined.withColumns(overlap_bounds)
        .filter("start < stop")
        .drop("_start", "_stop")
    )


def aggregate_per_step(
    intervals: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the ``count`` of active intervals and the sum of each measure per group and ``step``.

    Measures are added at an interval's start and subtracted at its stop, so they must be exact
    numeric types and non-null. Steps with no active interval produce no row.
    """
    events = intervals.selectExpr(
        *by, *measures, "stack(2, start, 1, stop, -1) AS (step, sign)"
    )
    deltas = events.groupBy(*by, "step").agg(
        F.sum("sign").alias("count"),
        *(F.expr(f"sum(sign * {name}) AS {name}") for name in measures),
    )
    # After the aggregation, each group has at most one row per step.
    step_window = Window.partitionBy(*by).orderBy("step")
    running_totals = deltas.withColumns(
        {
            "until": F.lead("step").over(step_window),
            **{name: F.sum(name).over(step_window) for name in ("count", *measures)},
        }
    )
    steps = F.expr("explode(sequence(step, until - 1))")
    return running_totals.filter("count > 0").withColumn("step", steps).drop("until")
