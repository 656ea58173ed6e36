"""Spark session setup and the configuration that the jobs are tuned for."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_SMALL_BATCH_SIZE = "4m"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A task that writes fewer year or month partitions than this skips the pre-write sort.
    _MAX_FILE_WRITERS_KEY: "32",
    # Iterative jobs and full pipelines generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    Results are the same in any session; these settings only affect performance.
    """
    options = {
        "spark.app.name": "tallyfold",
        **RECOMMENDED_SETTINGS,
        **(settings or {}),
    }
    return SparkSession.builder.config(map=options).getOrCreate()


def _set_conf_if_unset(spark: SparkSession, key: str, value: str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def prefer_unsorted_writes(spark: SparkSession) -> None:
    """Enable concurrent file writers, one per partition, unless the session already sets a limit.

    By default Spark sorts all of a task's rows by partition in memory, spilling to disk.
    """
    _set_conf_if_unset(
        spark, _MAX_FILE_WRITERS_KEY, RECOMMENDED_SETTINGS[_MAX_FILE_WRITERS_KEY]
    )


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB instead of 64 MB, unless the session already sets a limit.

    Several off-heap copies of each batch are held across the JVM and the Python worker.
    """
    _set_conf_if_unset(spark, _ARROW_BATCH_BYTES_KEY, _SMALL_BATCH_SIZE)


def _parse_byte_size(size: str) -> int:
    number, unit = re.search(r"(\d+)([kmg]?)", size.lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g").index(unit)


def require_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB, lowering the session's limit if it is larger.

    Spark has no per-operator limit and reads this setting only at execution time, so the lower
    value stays in effect for the session.
    """
    current_limit = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None)
    if current_limit is None or _parse_byte_size(current_limit) > _parse_byte_size(
        _SMALL_BATCH_SIZE
    ):
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _SMALL_BATCH_SIZE)
