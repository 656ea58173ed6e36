"""Resolve a job's input tables, so that one job can read another's output.

A ``data_dir`` is one of:

- a folder, where a table resolves to the first that exists of the merged ``<name>_versions``,
  the loaded ``warehouse/<name>`` and ``<name>.parquet``;
- ``catalog:<namespace>``, for the tables of a namespace in Spark's catalog;
- a ``jdbc:`` URL, for the tables of a database.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.schemas import TABLES, to_ddl, quoted
from tallyfold.sources.folders import join_path, exists
from tallyfold.sources.jdbc import JdbcTable
from tallyfold.sources.parquet import table_path
from tallyfold.sources.versions import VersionedTables

CATALOG_PREFIX = "catalog:"
DATABASE_PREFIX = "jdbc:"


def get_warehouse_folder(output_dir: str) -> str:
    """Return the folder that holds the loaded tables."""
    return join_path(output_dir, "warehouse")


def get_merged_versions(
    spark: SparkSession, output_dir: str, name: str
) -> VersionedTables:
    """Return the versioned store that downloads are merged into; the rows are in ``merged``."""
    return VersionedTables(spark, join_path(output_dir, f"{name}_versions"))


def _read_jdbc_table(spark: SparkSession, url: str, name: str) -> DataFrame:
    """Read a database table in parallel, range-partitioned on its first column."""
    table = JdbcTable(url, name)
    partition_column = next(iter(TABLES[name]))
    lower_bound, upper_bound = table.bounds(spark, partition_column)
    return table.read(
        spark,
        split=(
            None
            if lower_bound is None
            else (partition_column, lower_bound, upper_bound)
        ),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding inference from file footers."""
    columns = TABLES[name]
    if data_dir.startswith(CATALOG_PREFIX):
        namespace = quoted(data_dir.removeprefix(CATALOG_PREFIX))
        return spark.table(f"{namespace}.{name}").selectExpr(*columns)
    if data_dir.startswith(DATABASE_PREFIX):
        return _read_jdbc_table(spark, data_dir, name).selectExpr(*columns)
    versions = get_merged_versions(spark, data_dir, name)
    if versions.current_version():
        return versions.read("merged").selectExpr(*columns)
    reader = spark.read.schema(to_ddl(columns))
    warehouse_path = join_path(get_warehouse_folder(data_dir), name)
    if exists(spark, warehouse_path):
        return reader.parquet(warehouse_path).selectExpr(*columns)
    return reader.parquet(table_path(data_dir, name))


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a table's version, which is the number of merges committed to it."""
    if data_dir.startswith((CATALOG_PREFIX, DATABASE_PREFIX)):
        return 0
    return get_merged_versions(spark, data_dir, name).current_version()


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a folder has the table in any form; always true for a catalog or database."""
    if data_dir.startswith((CATALOG_PREFIX, DATABASE_PREFIX)):
        return True
    paths = table_path(data_dir, name), join_path(get_warehouse_folder(data_dir), name)
    return (
        any(exists(spark, path) for path in paths)
        or get_table_version(spark, data_dir, name) > 0
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each input table found in ``data_dir`` as a temporary view."""
    for name in TABLES:
        if has_table(spark, data_dir, name):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
