"""Exact percentiles, summary statistics, histograms and samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.bins import Bins
from tallyfold.functions.numbers import round_half_even
from tallyfold.operators.ordering import with_running_totals

SUMMARY_PERCENTS = (10, 25, 50, 75, 90, 95, 99)


def _percentile_sql(percent: int) -> str:
    """Build SQL that linearly interpolates the value at position ``percent * (n - 1) / 100``."""
    position = f"{percent} * (weight_total - 1)"
    lower = f"max(if(100 * (weight_so_far - weight) <= {position}, value, NULL))"
    upper = f"min(if(100 * (weight_so_far - 1) >= {position}, value, NULL))"
    fraction = f"max({position} % 100) / 100"
    return f"if({lower} = {upper}, {lower}, {lower} + {fraction} * ({upper} - {lower}))"


def summarize(
    df: DataFrame,
    column: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute exact ``n``, ``total``, ``mean``, ``std``, ``min``, ``p<percent>``, ``max`` per group.

    ``weight`` is an optional frequency weight column. Nulls are ignored, so an all-null group
    produces no row. Values are counted first and the counts are accumulated in slices, whereas
    ``F.percentile`` would hold all of a group's distinct values in one task's memory.
    """
    value = F.col(column).cast("double")
    row_count = F.count("*") if weight is None else F.sum(weight)
    counts = df.filter(value.isNotNull()).groupBy(*by, value.alias("value"))
    counts = counts.agg(row_count.alias("weight")).withColumn(
        "mass", F.expr("value * weight")
    )
    sum_of_squares = "sum(weight * pow(value - mass_total / weight_total, 2))"
    statistics = [
        "coalesce(sum(weight), 0) AS n",
        "sum(mass) AS total",
        "sum(mass) / sum(weight) AS mean",
        f"sqrt(try_divide({sum_of_squares}, sum(weight) - 1)) AS std",
        "min(value) AS min",
        *(f"{_percentile_sql(percent)} AS p{percent:d}" for percent in percents),
        "max(value) AS max",
    ]
    cumulative = with_running_totals(counts, ["value"], ["weight", "mass"], by)
    return cumulative.groupBy(*by).agg(*map(F.expr, statistics))


def describe(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Run :func:`summarize` with the standard percentiles, rounded to two decimals for display."""
    summary = summarize(df, column, SUMMARY_PERCENTS, by, weight).drop("total")
    statistics = [name for name in summary.columns if name not in (*by, "n")]
    return summary.withColumns(
        {name: round_half_even(F.col(name), 2) for name in statistics}
    )


def trim_at_percentile(df: DataFrame, column: str, percent: int) -> DataFrame:
    """Keep the rows whose value is at or below the column's exact percentile."""
    cutoff = summarize(df, column, [percent]).select(f"p{percent}").scalar()
    return df.filter(F.col(column) <= cutoff)


def histogram(
    df: DataFrame,
    value: Column,
    bins: Bins,
    output_col: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count values per group in ``[bin_lo, bin_hi)`` bins, filling empty bins with 0."""
    row_count = F.count("*") if weight is None else F.sum(weight)
    bin_counts = df.groupBy(*by, bins.left_closed(value).alias("bin_lo")).agg(
        row_count.alias(output_col)
    )
    entry = F.when(F.col("bin_lo").isNotNull(), F.struct("bin_lo", output_col))
    # The collected list is bounded: it holds at most one entry per bin.
    groups = bin_counts.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_counts")
    )
    return groups.select(
        *by, "_counts", F.explode(bins.lower_edges()).alias("bin_lo")
    ).select(
        *by,
        "bin_lo",
        (F.col("bin_lo") + bins.width).alias("bin_hi"),
        F.coalesce(F.try_element_at("_counts", "bin_lo"), F.lit(0)).alias(output_col),
    )


def sample_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` random rows, or all if there are fewer; ``key`` must be unique.

    Selects the rows with the lowest hashes of seed and key, so the sample is independent of row
    order and partitioning. A first pass counts hashes by order of magnitude and finds the lowest
    cutoff that covers ``n`` of them. Only about ``2 * n`` rows then reach the final sort, instead
    of ``n`` from every task.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1)
    magnitude = F.floor(F.log1p(key_hash)).alias("magnitude")
    # A 63-bit hash has one of 44 magnitudes, so this unpartitioned window is tiny.
    rows_below = F.sum("count").over(Window.orderBy("magnitude")) - F.col("count")
    buckets = (
        df.groupBy(magnitude)
        .count()
        .withColumn("lower", rows_below)
        .filter(F.col("lower") < n)
    )
    cutoff = buckets.agg(F.max("magnitude")).scalar()
    return df.filter(magnitude <= cutoff).orderBy(key_hash, key).limit(n)
