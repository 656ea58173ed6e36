"""Grouped rates, shares and comparisons."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.numbers import percent_of

_MERGE_BUCKETS = 64


def sum_columns(*columns: str) -> list[Column]:
    """Return each column's sum aliased to its original name, for combining partial aggregates."""
    return [F.sum(name).alias(name) for name in columns]


def count_rows(weight: str | None) -> Column:
    """Return a row count aggregate, weighted by the ``weight`` column if given."""
    return F.count("*") if weight is None else F.sum(weight)


def count_flagged(
    df: DataFrame,
    by: Sequence[Column | str],
    flag: Column,
    rows: str,
    flagged: str,
    weight: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Per group, count all rows as ``rows`` and those where ``flag`` is true as ``flagged``.

    These are the denominator and numerator of a rate. Unlike rates they are additive, so fact
    tables can be pre-aggregated before a join. ``weight`` is an optional frequency weight column.
    """
    flagged_count = (
        F.count_if(flag)
        if weight is None
        else F.sum(F.when(flag, df[weight]).otherwise(0))
    )
    aggs = {**extra_aggs, rows: count_rows(weight), flagged: flagged_count}
    return df.groupBy(*by).agg(*(expr.alias(name) for name, expr in aggs.items()))


def with_share_of_total(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add each row's percentage of the column's sum; null if that sum is 0."""
    return df.withColumn(
        output_col, percent_of(F.col(column), df.agg(F.sum(column)).scalar())
    )


def pct_of_parent_mean(
    total_col: str, count_col: str, parent_key: Sequence[str]
) -> Column:
    """Return a subgroup's mean as a percentage of its parent's, given one row per subgroup.

    The parent mean is the sum of ``total_col`` over the sum of ``count_col``, not a mean of means.
    """
    window = Window.partitionBy(*parent_key)
    subgroup_mean = F.try_divide(F.col(total_col).cast("double"), count_col)
    parent_mean = F.try_divide(
        F.sum(total_col).over(window).cast("double"), F.sum(count_col).over(window)
    )
    return percent_of(subgroup_mean, parent_mean)


def aggregate_sketches(
    df: DataFrame, by: Sequence[str], build: str, merge: str
) -> DataFrame:
    """Compute each non-empty group's ``count`` and ``sketch`` using the given SQL aggregates.

    Every task builds a partial sketch per group. These are first merged in salted buckets, so a
    single task does not have to merge all the partial sketches of a hot key.
    """
    salt = F.spark_partition_id() % _MERGE_BUCKETS
    partials = df.groupBy(*by, salt).agg(
        F.count("*").alias("count"), F.expr(f"{build} AS sketch")
    )
    # A constant key makes empty input produce no rows; some merge functions fail without sketches.
    groups = partials.groupBy(*by, F.lit(True).alias("_any"))
    return groups.agg(*sum_columns("count"), F.expr(f"{merge} AS sketch")).drop("_any")


def compute_gram_matrix(
    df: DataFrame, terms: Sequence[str], weight: str = "1"
) -> np.ndarray:
    """Compute the symmetric matrix of ``sum(weight * a * b)`` for a small set of SQL expressions."""
    upper_indices = np.triu_indices(len(terms))
    sum_exprs = (
        f"coalesce(sum({weight} * {terms[i]} * {terms[j]}), 0D)"
        for i, j in zip(*upper_indices)
    )
    matrix = np.zeros((len(terms), len(terms)))
    matrix[upper_indices] = matrix.T[upper_indices] = df.selectExpr(
        f"array({', '.join(sum_exprs)})"
    ).first()[0]
    return matrix


def find_groups_with_all_items(
    df: DataFrame, by: Sequence[str], item_col: str, required_items: Sequence[str]
) -> DataFrame:
    """Return the groups that contain every required item, with their matching row ``count``."""
    groups = df.filter(F.col(item_col).isin(*required_items)).groupBy(*by)
    counts = groups.agg(
        F.count("*").alias("count"), F.count_distinct(item_col).alias("_items")
    )
    return counts.filter(F.col("_items") == len(set(required_items))).drop("_items")


def compute_min_bundle_price(
    df: DataFrame,
    by: Sequence[str],
    item_col: str,
    price_col: str,
    items: Mapping[str, str],
    output_col: str,
) -> DataFrame:
    """For groups with every item, return each item's minimum price and their sum as ``output_col``.

    ``items`` maps each required value of ``item_col`` to the output column for its price.
    """
    min_price_exprs = (
        F.min(F.when(F.col(item_col) == value, F.col(price_col))).alias(column)
        for value, column in items.items()
    )
    min_prices = (
        df.filter(F.col(item_col).isin(*items)).groupBy(*by).agg(*min_price_exprs)
    )
    total = sum(F.col(column) for column in items.values())
    return min_prices.withColumn(output_col, total).filter(
        F.col(output_col).isNotNull()
    )
