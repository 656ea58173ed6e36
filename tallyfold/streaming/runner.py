"""Read a table as a stream and write its results exactly once across restarts.

No watermarks are used, because rows can arrive months late and none may be dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyfold.schemas import TABLES, to_ddl
from tallyfold.sources.folders import join_path, make_folder
from tallyfold.streaming.change_log import ChangeLog


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an input table in bounded micro-batches, processing each file exactly once."""
    # Use a glob so the path matches either a single file or a folder of files.
    path = join_path(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query, storing its checkpoint and output tables under ``folder``.

    By default a run processes the available data and returns; the next run resumes from the
    checkpoint. With a trigger interval such as ``every="5 minutes"`` it runs until stopped.
    """

    folder: str
    every: str | None = None

    def table_path(self, spark: SparkSession, name: str) -> str:
        """Return an output table's folder, creating it so that it exists before the first batch."""
        path = join_path(self.folder, name)
        make_folder(spark, path)
        return path

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_path = join_path(self.folder, "progress")
        writer.trigger(**trigger).start(
            checkpointLocation=checkpoint_path
        ).awaitTermination()

    def append(self, stream_df: DataFrame, name: str) -> DataFrame:
        """Append the stream's rows to the table ``name``, and return that table."""
        path = self.table_path(stream_df.sparkSession, name)
        self._run(stream_df.writeStream.format("parquet").option("path", path))
        return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)

    def for_each_batch(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each batch's new or updated rows to ``write_batch``; a restart may replay the last batch."""
        self._run(stream_df.writeStream.outputMode("update").foreachBatch(write_batch))

    def keep_current(
        self, aggregated_df: DataFrame, name: str, key_columns: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate into the :class:`ChangeLog` ``name`` and return its rows."""
        spark = aggregated_df.sparkSession
        change_log = ChangeLog(
            self.table_path(spark, name), aggregated_df.schema.toDDL(), key_columns
        )
        self.for_each_batch(aggregated_df, change_log.write)
        return change_log.read(spark)
