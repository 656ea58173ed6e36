"""Joins that tolerate skewed keys.

None of these force a broadcast. Spark broadcasts a side that is under its size threshold and
shuffles it otherwise.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.schemas import quoted


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with few rows per key and append its non-key columns.

    AQE splits a skewed partition only if both sides come directly from the join's own shuffles,
    and a table that was just grouped by the join key would skip its shuffle. Wrapping the key in
    a no-op expression restores that shuffle and adds no cost to a broadcast join.
    """
    key_pairs = [(quoted(key), quoted(f"_lookup_{key}")) for key in on]
    key_exprs = (
        f"if({key} IS NULL, NULL, {key}) AS {alias}" for key, alias in key_pairs
    )
    value_columns = [quoted(name) for name in dimension.columns if name not in on]
    equality_op = "<=>" if nulls_match else "="
    condition = F.expr(
        " AND ".join(f"{key} {equality_op} {alias}" for key, alias in key_pairs)
    )
    joined = facts.join(
        dimension.selectExpr(*key_exprs, *value_columns), condition, how
    )
    return joined.drop(*(f"_lookup_{key}" for key in on))


def with_match_flag(
    facts: DataFrame, key: str, known_keys: DataFrame, flag_column: str
) -> DataFrame:
    """Add a non-null flag for whether ``key`` appears in the single-column ``known_keys``."""
    flagged_keys = known_keys.toDF(key).distinct().withColumn(flag_column, F.lit(True))
    return lookup(facts, flagged_keys, [key]).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def join_role_playing_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    roles: Mapping[str, Mapping[str, str]],
    how: str = "left",
) -> DataFrame:
    """Join a dimension once per role, such as origin and destination.

    ``roles`` maps each foreign key of ``facts`` to the columns to select and their aliases.
    """
    for foreign_key, aliases in roles.items():
        role_dimension = dimension.select(key, *aliases).toDF(
            foreign_key, *aliases.values()
        )
        facts = lookup(facts, role_dimension, [foreign_key], how)
    return facts


def fill_missing_keys(
    df: DataFrame, key: str, key_values: Column, zeros: Sequence[str]
) -> DataFrame:
    """Return one summary row per key in the constant array ``key_values``, adding missing ones.

    In added rows, the columns listed in ``zeros`` are 0 and the others are null.
    """
    all_keys = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(key_values).alias(key)
    )
    return all_keys.join(df, key, "left").fillna(0, list(zeros))


def as_of_snapshot(
    history: DataFrame, key: str, end_column: str, as_of: dt.date
) -> DataFrame:
    """Return each key's records with the earliest end date after ``as_of``, including ties.

    A key's records are processed in one task, so there must be at most one per key and start date.
    """
    end_date_rank = F.rank().over(Window.partitionBy(key).orderBy(end_column))
    unexpired = history.filter(F.col(end_column) > as_of)
    return (
        unexpired.withColumn("_rank", end_date_rank)
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def filter_extreme_rows(
    df: DataFrame, column: str, by: Sequence[str], highest: bool
) -> DataFrame:
    """Keep all rows with their group's maximum or minimum value. ``by`` must be non-null."""
    extreme_expr = F.max(column) if highest else F.min(column)
    group_extremes = df.groupBy(*by).agg(extreme_expr.alias(column))
    return lookup(df, group_extremes, [*by, column], "left_semi")
