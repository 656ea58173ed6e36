"""Versioned tables that a job updates incrementally from their previous version."""

import json
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfold.concurrency import run_concurrently
from tallyfold.sources.folders import (
    join_path,
    read_completion_marker,
    mark_complete,
    list_partition_values,
)
from tallyfold.sources.parquet import PARTITION_COLUMN, read_folders, store


class VersionedTables:
    """Parquet tables that are committed atomically, with one numbered folder per version.

    A version is visible only once its completion marker, which holds the manifest, is written. A
    failed update leaves the previous version current, and the next one overwrites its partial output.

    A table with a ``part`` column is partitioned by it. An update writes only the partitions it
    has rows for, and its manifest references earlier versions' folders for the rest.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._staged: dict[str, DataFrame] = {}

    def _current(self) -> tuple[int, dict]:
        """Return the latest committed version and its manifest of schemas, folders and metrics."""
        versions = map(int, list_partition_values(self.spark, self.folder, "version"))
        for version in sorted(versions, reverse=True):
            if manifest_json := read_completion_marker(
                self.spark, join_path(self.folder, f"version={version}")
            ):
                return version, json.loads(manifest_json)
        return 0, {"tables": {}, "figures": {}}

    def current_version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return self._current()[0]

    def figures(self) -> dict[str, int]:
        """Return the metrics committed with the tables."""
        return self._current()[1]["figures"]

    def read(self, table: str, parts: Iterable[object] | None = None) -> DataFrame:
        """Read a table at the latest committed version, optionally only the partitions ``parts``."""
        schema, folders = self._current()[1]["tables"][table]
        partitions = (
            folders.keys() if parts is None else folders.keys() & set(map(str, parts))
        )
        return read_folders(
            self.spark, [join_path(self.folder, folders[p]) for p in partitions], schema
        )

    def stage(self, **tables: DataFrame) -> None:
        """Write tables for the next version; they become visible on the next :meth:`commit`."""
        folder = join_path(self.folder, f"version={self.current_version() + 1}")
        writes = (
            partial(
                store,
                df,
                join_path(folder, name),
                [PARTITION_COLUMN] if PARTITION_COLUMN in df.columns else [],
            )
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)
        self._staged |= tables

    def commit(
        self, metrics: Mapping[str, int] | None = None, **tables: DataFrame
    ) -> None:
        """Write and commit the next version. Concurrent writers to a folder are not supported."""
        self.stage(**tables)
        previous_version, manifest = self._current()
        version_dir = f"version={previous_version + 1}"
        table_entries = manifest["tables"]
        manifest["figures"] |= metrics or {}
        for name, df in self._staged.items():
            folders = {"": join_path(version_dir, name)}
            if PARTITION_COLUMN in df.columns:
                partitions = list_partition_values(
                    self.spark,
                    join_path(self.folder, version_dir, name),
                    PARTITION_COLUMN,
                )
                _, folders = table_entries.get(name, (None, {}))
                folders |= {
                    p: join_path(version_dir, name, f"{PARTITION_COLUMN}={p}")
                    for p in partitions
                }
            table_entries[name] = df.drop(PARTITION_COLUMN).schema.toDDL(), folders
        mark_complete(
            self.spark, join_path(self.folder, version_dir), json.dumps(manifest)
        )
        self._staged = {}
