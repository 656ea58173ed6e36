"""Named tables and views in Spark's catalog."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold.schemas import ColumnTypes, to_ddl, quoted
from tallyfold.session import prefer_unsorted_writes
from tallyfold.sources.folders import to_absolute_uri, join_path, make_folder


class Namespace:
    """A catalog schema, created on first use, with Parquet tables stored under ``folder``.

    The tables are external, so a session with an empty catalog can :meth:`attach` tables
    written by an earlier session.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.spark = spark
        self.name = name
        prefer_unsorted_writes(spark)
        # The catalog would resolve a relative path against its own warehouse directory.
        self.folder = to_absolute_uri(spark, folder)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} LOCATION {{path}}",
            path=self.folder,
        )

    def qualified(self, table: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def path(self, table: str) -> str:
        """Return the storage location of a table."""
        return join_path(self.folder, table)

    def read(self, table: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualified(table))

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create or fully overwrite the table with ``df``."""
        writer = (
            df.write.format("parquet")
            .mode("overwrite")
            .option("path", self.path(table))
        )
        writer.saveAsTable(
            self.qualified(table), partitionBy=list(partition_by) or None
        )

    def recreate(
        self, table: str, columns: ColumnTypes, partition_by: Sequence[str] = ()
    ) -> None:
        """Drop the table if it exists and create it empty."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {quoted(name)}"
            for name, dtype in columns.items()
        )
        self.replace(table, self.spark.range(0).selectExpr(*null_exprs), partition_by)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table, matching columns by name."""
        columns = map(quoted, self.read(table).columns)
        df.selectExpr(*columns).write.insertInto(self.qualified(table))

    def replace_date(
        self, table: str, df: DataFrame, column: str, date: dt.date
    ) -> None:
        """Overwrite the ``date`` partition of a table partitioned by ``column`` with ``df``."""
        self.attach(table, dict(df.dtypes), [column])
        self.spark.sql(
            f"INSERT OVERWRITE {self.qualified(table)} "
            f"PARTITION ({quoted(column)} = DATE '{date.isoformat()}') BY NAME TABLE {{rows}}",
            rows=df.drop(column),
        )

    def attach(
        self,
        table: str,
        columns: ColumnTypes | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register an external table, inferring the schema from its files if ``columns`` is omitted.

        Raises ``ValueError`` if the table is already registered at a different location, since
        writes would go there instead.
        """
        name = self.qualified(table)
        if self.spark.catalog.tableExists(name):
            metadata_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
            location = metadata_df.filter("col_name = 'Location'").tail(1)[0].data_type
            if to_absolute_uri(self.spark, location) != self.path(table):
                raise ValueError(
                    f"{name} lies in {location}, not in {self.path(table)}"
                )
            return
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        columns_ddl = f"({to_ddl(columns)})" if columns else ""
        create_sql = f"CREATE TABLE {name} {columns_ddl} USING parquet {partition_clause} LOCATION {{path}}"
        make_folder(self.spark, self.path(table))
        self.spark.sql(create_sql, path=self.path(table))
        if partition_by:
            self.spark.catalog.recoverPartitions(name)

    def publish_view(self, view: str, query: str) -> None:
        """Create or replace a view defined by ``query``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
