"""A keyed table with streaming upserts, stored as snapshots plus per-batch deltas."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.dedup import keep_latest
from tallyfold.sources.folders import (
    join_path,
    read_completion_marker,
    mark_complete,
    list_partition_values,
)
from tallyfold.sources.parquet import read_folders, store


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table in which each micro-batch writes its changed rows to its own folder.

    A full snapshot is also written every ``snapshot_every`` batches, so a read merges one
    snapshot with fewer than that many deltas. Batch writes are idempotent, and a snapshot is
    visible only once marked complete, so a crash at any point loses no data. Folders older than
    the two latest snapshots are never read again and can be deleted.
    """

    folder: str
    schema: str
    key: Sequence[str]
    snapshot_every: int = 16

    def _numbers(self, spark: SparkSession, kind: str) -> list[int]:
        return sorted(
            map(int, list_partition_values(spark, self.folder, kind)), reverse=True
        )

    def _path(self, kind: str, number: int) -> str:
        return join_path(self.folder, f"{kind}={number}")

    def _last_snapshot(self, spark: SparkSession) -> int:
        for snapshot_id in self._numbers(spark, "snapshot"):
            if (
                read_completion_marker(spark, self._path("snapshot", snapshot_id))
                is not None
            ):
                return snapshot_id
        return -1

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changed rows, and a full snapshot if one is due."""
        spark = changes_df.sparkSession
        store(changes_df, self._path("batch", batch_id))
        if batch_id - self._last_snapshot(spark) >= self.snapshot_every:
            store(self.read(spark), self._path("snapshot", batch_id))
            mark_complete(spark, self._path("snapshot", batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_id = self._last_snapshot(spark)
        paths = {
            n: self._path("batch", n)
            for n in self._numbers(spark, "batch")
            if n > snapshot_id
        }
        if snapshot_id >= 0:
            paths[snapshot_id] = self._path("snapshot", snapshot_id)
        if len(paths) <= 1:
            return read_folders(spark, list(paths.values()), self.schema)
        batch_dfs = (
            read_folders(spark, [path], self.schema).withColumn(
                "batch", F.lit(batch_id)
            )
            for batch_id, path in paths.items()
        )
        return keep_latest(
            reduce(DataFrame.union, batch_dfs), self.key, ["batch"]
        ).drop("batch")
