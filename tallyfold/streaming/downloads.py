"""Ingest and monitor a download as its API responses arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.concurrency import run_concurrently
from tallyfold.flights.ingest import (
    HTTP_NO_CONTENT,
    HTTP_OK,
    parse_responses,
    extract_records,
)
from tallyfold.functions.dates import month_key
from tallyfold.operators.aggregates import sum_columns
from tallyfold.schemas import FLIGHT, to_ddl, without_id
from tallyfold.sources.folders import join_path, list_partition_values
from tallyfold.sources.parquet import PARTITION_COLUMN, collect_partition_values
from tallyfold.streaming.runner import StreamRunner

RECORD_SCHEMA = without_id(FLIGHT)
# Determines the partitioning of stored records, so it must not change for an existing table.
ORIGIN_BUCKETS = 8
# Maps each count column to the SQL predicate for the responses it counts.
OUTCOME_CONDITIONS = {
    "replies": "true",
    "ok": f"status = {HTTP_OK}",
    "no_data": f"status = {HTTP_NO_CONTENT}",
}


def monitor_download(responses_df: DataFrame, runner: StreamRunner) -> DataFrame:
    """Count distinct total, OK, empty and failed responses per endpoint and hour.

    The streaming state is a bitmap with one bit per response, in words of 64 consecutive ids.
    Setting a bit is idempotent, and unlike ``dropDuplicates`` this deduplicates before the shuffle.
    """
    # Avoid date_trunc, which would convert through the session time zone.
    hour_start = F.expr(
        "CAST(date(fetched_at) AS timestamp_ntz) + make_dt_interval(0, hour(fetched_at))"
    )
    keyed_df = responses_df.withColumns(
        {"hour_start": hour_start, "word": F.expr("reply_id >> 6")}
    )
    key_columns = ["endpoint", "hour_start", "word"]
    count_exprs = (
        F.expr(
            f"bit_count(bit_or(if({condition}, 1L << int(reply_id & 63), 0L))) AS {name}"
        )
        for name, condition in OUTCOME_CONDITIONS.items()
    )
    bitmap_counts_df = runner.keep_current(
        keyed_df.groupBy(key_columns).agg(*count_exprs), "replies", key_columns
    )
    hourly_df = bitmap_counts_df.groupBy("endpoint", "hour_start").agg(
        *sum_columns(*OUTCOME_CONDITIONS)
    )
    return hourly_df.withColumn("failed", F.expr("replies - ok - no_data"))


def _append_new_rows(df: DataFrame, path: str) -> None:
    """Append the distinct rows not already in the table, so replaying a batch is idempotent.

    The table is partitioned by ``part``, and only partitions present in the batch are read. The
    ``row_hash`` column is scanned first; full rows are read only from partitions with a match.
    """
    spark = df.sparkSession
    df = df.withColumn("row_hash", F.xxhash64(*df.drop(PARTITION_COLUMN).columns))

    def read_partitions(partitions: set[str]) -> DataFrame:
        folders = (
            join_path(path, f"{PARTITION_COLUMN}={partition}")
            for partition in sorted(partitions)
        )
        reader = spark.read.schema(df.schema).option("basePath", path)
        return reader.parquet(*folders).select(df.columns)

    new_rows_df = df.distinct()
    partitions = set(list_partition_values(spark, path, PARTITION_COLUMN))
    if partitions and (partitions := partitions & collect_partition_values(df)):
        hashes_df = df.select("row_hash").distinct()
        if matched_partitions := collect_partition_values(
            read_partitions(partitions).join(hashes_df, "row_hash", "left_semi")
        ):
            hash_matches_df = read_partitions(matched_partitions).join(
                hashes_df, "row_hash", "left_semi"
            )
            new_rows_df = df.subtract(hash_matches_df.select(df.columns))
    # Rebalance to avoid small files and to split large partitions across tasks.
    new_rows_df.hint("rebalance", PARTITION_COLUMN).write.parquet(
        path, mode="append", partitionBy=PARTITION_COLUMN
    )


def load_flight_records(responses_df: DataFrame, runner: StreamRunner) -> DataFrame:
    """Append deduplicated flight records to ``records`` and return that table.

    Records are deduplicated against the table itself, so no state store is needed. The table is
    partitioned by month and origin bucket. Malformed responses go to ``unreadable``, by fetch date.
    """
    spark = responses_df.sparkSession
    records_path, malformed_path = (
        runner.table_path(spark, name) for name in ("records", "unreadable")
    )
    bucket = F.pmod(F.hash("origin_airport_id"), ORIGIN_BUCKETS)
    partition_key = F.concat_ws(
        "_", month_key(F.col("year"), F.col("month")), bucket
    ).alias(PARTITION_COLUMN)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        parsed_df = parse_responses(batch_df, "flight").persist()
        try:
            records_df = extract_records(parsed_df).select(
                *RECORD_SCHEMA, partition_key
            )
            fetch_date = F.to_date("fetched_at").alias(PARTITION_COLUMN)
            malformed_df = parsed_df.filter("NOT readable").select(
                "reply_id", "body", fetch_date
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: _append_new_rows(records_df, records_path),
                lambda: _append_new_rows(malformed_df, malformed_path),
            )
        finally:
            parsed_df.unpersist()

    runner.for_each_batch(responses_df, process_batch)
    return (
        spark.read.schema(to_ddl(RECORD_SCHEMA))
        .parquet(records_path)
        .select(*RECORD_SCHEMA)
    )


def summarize_monthly_records(records_df: DataFrame) -> DataFrame:
    """Aggregate record counts, cancellations and delay minutes per month and origin."""
    return records_df.groupBy("year", "month", "origin_airport_id").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("cancelled") == 1).alias("cancellations"),
        F.sum("dep_delay_new").alias("delay_minutes"),
    )
