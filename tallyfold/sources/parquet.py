"""Read and write results and intermediate data as Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyfold.session import prefer_unsorted_writes
from tallyfold.sources.folders import join_path, create_temp_folder

# Partition column for tables whose partitions are read or overwritten independently.
PARTITION_COLUMN = "part"


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path, ``<name>.parquet``, which may be a file or a folder."""
    return join_path(data_dir, f"{name}.parquet")


def read_folders(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Read ``folders`` without listing any others; return an empty DataFrame if none are given."""
    return spark.read.schema(schema).parquet(*sorted(folders))


def collect_partition_values(df: DataFrame) -> set[str]:
    """Collect the distinct ``part`` values to the driver; their cardinality must be bounded."""
    return {str(value) for (value,) in df.select(PARTITION_COLUMN).distinct().collect()}


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    if partition_by:
        prefer_unsorted_writes(df.sparkSession)
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(df.columns) if partition_by else stored_df


def overwrite_partitions(df: DataFrame, path: str, column: str) -> DataFrame:
    """Overwrite only the partitions present in the summary ``df`` and return the full table.

    Each partition is written as one file, with the writes distributed across all cores.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    writer = df.repartition(parallelism, column).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=column)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, truncating its lineage.

    The data survives executor loss. Unlike a checkpoint, it is compressed, supports column
    pruning, and gives Spark accurate size statistics for choosing join strategies.
    """
    return store(df, create_temp_folder(df.sparkSession))


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of :func:`materialize` and its row count, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]
