"""Contiguous row numbering within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.columns import unique_column_name


def with_shuffled_index(
    df: DataFrame, group_col: str, key: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row index within each group, ordered by the hash of ``key``.

    ``group_col`` must not contain nulls. The hash range is split into one bucket per shuffle
    partition. Rows are numbered within their bucket, then offset by the row count of the group's
    preceding buckets. No sampling is involved, so the result is deterministic across task retries.
    Rows with equal keys get consecutive indices.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_col = unique_column_name(df, "_lane")
    offset_col = unique_column_name(df, "_before")
    key_hash = F.xxhash64(*key)
    bucketed = df.withColumn(
        bucket_col, F.shiftright(F.shiftright(key_hash, 32) * num_buckets, 32)
    )

    bucket_counts = bucketed.groupBy(group_col, bucket_col).agg(
        F.count("*").alias(offset_col)
    )
    cumulative_count = F.sum(offset_col).over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    )
    offsets = bucket_counts.withColumn(offset_col, cumulative_count - F.col(offset_col))
    row_number = F.row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(key_hash, *key)
    )
    indexed = bucketed.join(offsets, [group_col, bucket_col]).withColumn(
        output_col, F.col(offset_col) + row_number - 1
    )
    return indexed.drop(bucket_col, offset_col)
