"""Summary metrics for a job run."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tallyfold.sources.folders import join_path, write_text

logger = logging.getLogger(__name__)


def write_metrics_report(
    spark: SparkSession, output_dir: str, name: str, metrics: Mapping[str, object]
) -> None:
    """Log the metrics and write them to ``reports/<name>.json`` under ``output_dir``."""
    metrics_json = json.dumps(metrics)
    logger.info("%s: %s", name, metrics_json)
    write_text(
        spark, join_path(output_dir, "reports", f"{name}.json"), metrics_json + "\n"
    )
