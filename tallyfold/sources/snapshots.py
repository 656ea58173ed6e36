"""CSV outputs stored as one snapshot per run date."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyfold.schemas import ColumnTypes, to_ddl
from tallyfold.sources.csv import READ_OPTIONS, WRITE_OPTIONS, write_csv
from tallyfold.sources.folders import join_path, list_partition_values

# A nullValue that never occurs in the data makes the reader distinguish "" from an empty field.
_UNUSED_NULL_MARKER = "\0null\0"


@dataclass(frozen=True)
class DatedSnapshots:
    """A CSV table partitioned by ``run_date``, with one snapshot per partition."""

    folder: str
    columns: ColumnTypes
    sep: str = ","

    def write(self, df: DataFrame, source: DataFrame) -> int:
        """Overwrite the partitions for the run dates in ``source`` with ``df``; return the row count.

        An existing partition whose date is in ``source`` but not in ``df`` is emptied; dates in
        neither are preserved. Rows are rebalanced by date, so a small partition becomes one file
        regardless of the number of upstream tasks, and a large one is split across tasks.
        """
        existing_dates = list_partition_values(df.sparkSession, self.folder, "run_date")
        output_df = df.select(*self.columns)
        observation = Observation()
        # Safe to collect: there is at most one value per calendar day.
        run_dates_expr = F.expr("collect_set(string(run_date)) AS days")
        rebalanced_df = output_df.hint("rebalance", "run_date")
        observed_df = rebalanced_df.observe(
            observation, F.count("*").alias("rows"), run_dates_expr
        )
        writer = observed_df.write.options(
            partitionOverwriteMode="dynamic", **WRITE_OPTIONS
        )
        writer.partitionBy("run_date").csv(self.folder, mode="overwrite", sep=self.sep)

        if unwritten_dates := set(existing_dates) - set(observation.get["days"]):
            for date in unwritten_dates & set(source.agg(run_dates_expr).first()[0]):
                path = join_path(self.folder, f"run_date={date}")
                write_csv(output_df.drop("run_date").limit(0), path, self.sep)
        return observation.get["rows"]

    def read(self, spark: SparkSession, run_date: dt.date | None = None) -> DataFrame:
        """Read the snapshot for ``run_date``, or all snapshots, with the declared schema."""
        reader = spark.read.options(
            sep=self.sep, nullValue=_UNUSED_NULL_MARKER, **READ_OPTIONS
        )
        df = reader.schema(to_ddl(self.columns)).csv(self.folder).select(*self.columns)
        return df if run_date is None else df.filter(F.col("run_date") == run_date)
