"""Helpers for repartitioning and skew detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition a small scan across all cores, for rows that are expensive to process.

    A scan that already uses more than half of the cores is not shuffled. This covers any large
    table, even if Spark packs its files into slightly fewer partitions than there are cores.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores, key)


def is_in_skewed_partition(df: DataFrame, keys: Sequence[str]) -> Column:
    """Flag rows that a shuffle by ``keys`` would put in a partition over twice the mean size.

    Eagerly scans the key columns and collects one count per shuffle partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(F.hash(*keys), F.lit(num_partitions))
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    skew_threshold = 2 * sum(partition_sizes.values()) / num_partitions
    skewed_ids = [
        index for index, size in partition_sizes.items() if size > skew_threshold
    ]
    return partition_id.isin(skewed_ids) if skewed_ids else F.lit(False)
