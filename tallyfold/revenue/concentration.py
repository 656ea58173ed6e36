"""Shares, segments and the concentration curve of the revenue attributed to actors."""

from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.numbers import percent_of
from tallyfold.operators.aggregates import with_share_of_total
from tallyfold.operators.joins import fill_missing_keys
from tallyfold.operators.ordering import with_row_number, with_running_totals
from tallyfold.schemas import MONEY_TOTAL_TYPE

TOP_PERCENTS = (1, 5, 10, 20, 50)
# Maximum rank error of an estimated cutoff, as a fraction of the actor count.
CUTOFF_RELATIVE_ERROR = 0.0002


def compute_revenue_shares(actors: DataFrame) -> DataFrame:
    """Compute each actor's percentage of total revenue, in descending order."""
    shares = with_share_of_total(actors, "actor_payload", "share")
    return shares.select("actor_id", "share").orderBy(F.desc("share"), "actor_id")


def segments(actors: DataFrame, percent: int = 20, from_top: bool = True) -> DataFrame:
    """Split actors into the first ``percent`` by revenue and the rest, with each revenue share."""
    revenue = F.col("actor_payload")
    sort_order = revenue.desc_nulls_last() if from_top else revenue.asc_nulls_last()
    ranked = with_row_number(actors, [sort_order, "actor_id"], "position")
    actor_count = ranked.agg(F.count("*")).scalar()
    segmented = ranked.withColumn(
        "in_first", 100 * F.col("position") <= percent * actor_count
    )
    in_first = F.col("in_first")

    def compute_share(in_segment: Column) -> Column:
        segment_revenue = F.coalesce(F.sum(F.when(in_segment, revenue)), F.lit(0))
        return percent_of(segment_revenue, F.sum(revenue))

    segment_shares = segmented.agg(
        F.array(compute_share(in_first), compute_share(~in_first))
    ).scalar()
    return segmented.select(
        *ranked.columns,
        F.when(in_first, f"{percent}%").otherwise(f"{100 - percent}%").alias("segment"),
        F.get(segment_shares, F.when(in_first, 0).otherwise(1)).alias("segment_share"),
    )


def compute_concentration_curve(actors: DataFrame) -> DataFrame:
    """Compute the cumulative revenue of the top 1%, 2%, ..., 100% of actors.

    Actors with equal revenue are ranked as one tie group, within which cumulative revenue is
    interpolated linearly.
    """
    tie_groups = actors.groupBy("actor_payload").agg(F.count("*").alias("size"))
    tie_groups = tie_groups.withColumn("each", F.expr("coalesce(actor_payload, 0)"))
    tie_groups = tie_groups.withColumn(
        "sum", F.expr("each * size").cast(MONEY_TOTAL_TYPE)
    )
    ranked = with_running_totals(tie_groups, [F.desc("actor_payload")], ["size", "sum"])
    # Find the percentages whose last actor falls in each tie group; most groups have none.
    percent_ranges = ranked.withColumns(
        {
            "lowest": F.expr("(100 * (size_so_far - size + 1) - 1) div size_total + 1"),
            "highest": F.expr(
                "least((100 * (size_so_far + 1) - 1) div size_total, 100)"
            ),
        }
    ).filter("lowest <= highest")
    points = percent_ranges.withColumn(
        "actor_pct", F.expr("explode(sequence(int(lowest), int(highest)))")
    )
    points = points.withColumn(
        "actors", F.expr("size_total * actor_pct div 100")
    ).selectExpr(
        "actor_pct", "actors", "sum_so_far - each * (size_so_far - actors) AS revenue"
    )
    curve = fill_missing_keys(
        points, "actor_pct", F.expr("sequence(1, 100)"), ["actors", "revenue"]
    )
    total_revenue = actors.agg(F.sum("actor_payload")).scalar()
    revenue = F.col("revenue")
    return curve.withColumns(
        {
            "revenue": revenue.cast(MONEY_TOTAL_TYPE),
            "revenue_pct": percent_of(revenue, total_revenue),
        }
    )


def estimate_cutoffs(actors: DataFrame) -> DataFrame:
    """Estimate the revenue cutoff for each top group and compute the group's exact revenue share.

    A quantile sketch finds the cutoffs in one pass without sorting; a second pass counts and sums.
    """
    revenue = F.col("actor_payload")
    probabilities = [1 - percent / 100 for percent in TOP_PERCENTS]
    cutoffs = actors.approxQuantile(
        "actor_payload", probabilities, CUTOFF_RELATIVE_ERROR
    )
    group_stats = []
    for percent, cutoff in zip_longest(TOP_PERCENTS, cutoffs):
        top_revenue = F.when(revenue.cast("double") >= F.lit(cutoff), revenue)
        group_stats.append(
            F.struct(
                F.lit(percent).alias("top_pct"),
                F.count(revenue).alias("n"),
                F.min(top_revenue).alias("cutoff"),
                F.count(top_revenue).alias("actors"),
                percent_of(F.sum(top_revenue), F.sum(revenue)).alias("revenue_pct"),
            )
        )
    return actors.agg(F.array(*group_stats).alias("groups")).select(F.inline("groups"))
