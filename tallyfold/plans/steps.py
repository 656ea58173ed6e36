"""Resumable pipeline steps: a restarted run skips completed steps and reruns incomplete ones."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyfold.concurrency import Result, run_concurrently
from tallyfold.operators.columns import union_with_label
from tallyfold.sources.folders import read_completion_marker, mark_complete

logger = logging.getLogger(__name__)


def run_once(
    spark: SparkSession, folder: str, write: Callable[[], Result], inputs: object = None
) -> Result | None:
    """Call ``write`` and mark ``folder`` complete, unless already complete for the same ``inputs``.

    ``inputs`` holds the versions and parameters the step depends on. ``write`` must overwrite any
    partial output from an interrupted attempt. Returns its result, or None if it was skipped.
    """
    if read_completion_marker(spark, folder) == repr(inputs):
        logger.info("skipping %s, which is finished", folder)
        return None
    result = write()
    mark_complete(spark, folder, repr(inputs))
    return result


def write_and_count_results(
    spark: SparkSession, writers: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Run ``writers`` concurrently and return each ``result`` name with its ``row_count``.

    Results are written eagerly, but read back and counted only when the returned DataFrame is
    evaluated.
    """
    tables = run_concurrently(spark, *writers.values())
    row_counts = (table.selectExpr("count(*) AS row_count") for table in tables)
    return union_with_label("result", dict(zip(writers, row_counts)))
