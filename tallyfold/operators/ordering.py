"""Row numbers, ranks and running totals that avoid processing a whole group in one task.

A window function runs each window partition in a single task. These operators instead
range-partition the rows evenly, compute within each partition, and add an offset for the
preceding partitions. The partitioned rows are materialized first, because recomputing the sort
could produce different range boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.aggregates import sum_columns
from tallyfold.operators.joins import lookup
from tallyfold.sources.parquet import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the 0-based row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def with_row_number(
    df: DataFrame, order: SortOrder, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number within each group. ``order`` must have no ties."""
    if by:
        counted = with_running_totals(
            df.withColumn("_one", F.lit(1)), order, ["_one"], by
        )
        return counted.select(*df.columns, F.col("_one_so_far").alias(output_column))

    local_row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    partitioned = df.orderBy(*order).withColumns(
        {"_slice": F.spark_partition_id(), output_column: local_row_number}
    )
    materialized = materialize(partitioned)
    preceding_count = F.sum("count").over(Window.orderBy("_slice")) - F.col("count")
    # Safe to broadcast: at most one row per shuffle partition.
    offsets = F.broadcast(
        materialized.groupBy("_slice")
        .count()
        .select("_slice", preceding_count.alias("_offset"))
    )
    row_number = F.col(output_column) + F.col("_offset")
    return materialized.join(offsets, "_slice").select(
        *df.columns, row_number.alias(output_column)
    )


def with_running_totals(
    df: DataFrame, order: SortOrder, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each measure's running sum, ``<measure>_so_far``, and group total, ``<measure>_total``.

    Sums are computed per ``by`` group, treating null as a regular key value. Measures must be
    non-null and ``order`` must have no ties.
    """
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    materialized = materialize(partitioned)
    local_keys = ["_slice", *by]

    group_window = Window.partitionBy(*by)
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = {"_pieces": F.count("*").over(group_window)}
    for measure in measures:
        offset_columns[f"_{measure}_before"] = F.sum(measure).over(preceding_partitions)
        offset_columns[f"_{measure}_overall"] = F.sum(measure).over(group_window)
    partial_sums = materialized.groupBy(local_keys).agg(*sum_columns(*measures))
    # Only a partition's first and last groups can cross a boundary: at most two rows per partition.
    offsets = F.broadcast(
        partial_sums.withColumns(offset_columns).filter("_pieces > 1").drop(*measures)
    )

    local_window = Window.partitionBy(local_keys).orderBy(*order)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    output_columns = []
    for measure in measures:
        running_total = F.sum(measure).over(running_frame) + F.coalesce(
            f"_{measure}_before", F.lit(0)
        )
        total = F.coalesce(f"_{measure}_overall", F.sum(measure).over(full_frame))
        output_columns += [
            running_total.alias(f"{measure}_so_far"),
            total.alias(f"{measure}_total"),
        ]
    return lookup(materialized, offsets, local_keys, nulls_match=True).select(
        *df.columns, *output_columns
    )


def summary_row_number(order: SortOrder, by: Sequence[str] = ()) -> Column:
    """Return a 1-based int row number for a small summary, such as one row per airport or city.

    Each group runs in one task. Use :func:`with_row_number` if the row count grows with the input.
    """
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order))


def with_dense_rank(
    df: DataFrame, column: str, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a dense rank (1, 2, 2, 3) over a low-cardinality column, such as an integer percentage.

    Only the distinct values are sorted. Rows with a null in ``column`` or ``by`` get a null rank.
    """
    distinct_values = df.select(*by, column).dropna().distinct()
    ranks = distinct_values.withColumn(output_column, summary_row_number([column], by))
    return lookup(df, ranks, [*by, column])


def top_k(
    df: DataFrame, order: SortOrder, k: int, output_column: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order).limit(k).withColumn(output_column, summary_row_number(order))
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    n: int,
    output_column: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    For ``n`` up to ``windowGroupLimitThreshold``, Spark limits each group to ``n`` rows before the
    shuffle, which mitigates skew. Larger values fall back to :func:`with_row_number`.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = df.withColumn(
            output_column, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        numbered = with_row_number(df, order, output_column, by)
    return numbered.filter(F.col(output_column) <= n).withColumn(
        output_column, F.col(output_column).cast("int")
    )
