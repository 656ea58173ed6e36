"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.partitioning import spread
from tallyfold.session import prefer_small_batches
from tallyfold.sources.parquet import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with an inferred schema and configure the session for large rows."""
    prefer_small_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``doc_id`` and ``columns`` from ``documents``, with enough partitions for all cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return spread(documents.select("doc_id", *columns), "doc_id")
