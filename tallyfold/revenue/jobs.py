"""Revenue jobs. Each reads the actor table from ``data_dir`` and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.revenue import concentration
from tallyfold.sources.tables import read_table


def _read_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "actor_analytics")


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's percentage of total revenue, in descending order."""
    return concentration.compute_revenue_shares(_read_actors(spark, data_dir))


def revenue_segments(
    spark: SparkSession, data_dir: str, *, percent: int = 20, from_top: bool = True
) -> DataFrame:
    """Split actors into two segments (by default the top 20% and the rest) with revenue shares."""
    return concentration.segments(_read_actors(spark, data_dir), percent, from_top)


def revenue_concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share of the top 1%, 2%, ..., 100% of actors."""
    return concentration.compute_concentration_curve(_read_actors(spark, data_dir))


def approx_revenue_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue cutoffs for the top 1% to 50% of actors, with each group's share."""
    return concentration.estimate_cutoffs(_read_actors(spark, data_dir))
