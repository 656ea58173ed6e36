"""Streaming jobs. Each processes the files available in ``data_dir`` and returns its result table.

Rerun a job with the same ``output_dir`` to resume from its checkpoint, or pass a trigger interval
as ``every`` to keep it running. Without an ``output_dir`` it starts from scratch in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.sources.folders import join_path, resolve_output_folder
from tallyfold.sources.tables import read_tables
from tallyfold.streaming import downloads, flights, offers
from tallyfold.streaming.runner import StreamRunner, read_stream


def _run(
    spark: SparkSession, name: str, output_dir: str | None, every: str | None
) -> StreamRunner:
    return StreamRunner(
        join_path(resolve_output_folder(spark, output_dir), name), every
    )


def stream_flight_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None
) -> DataFrame:
    """Ingest deduplicated flight records from API responses and return a monthly summary."""
    runner = _run(spark, "flight_ingest", output_dir, every)
    records_df = downloads.load_flight_records(
        read_stream(spark, data_dir, "api_replies"), runner
    )
    return downloads.summarize_monthly_records(records_df)


def stream_download_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None
) -> DataFrame:
    """Monitor a download's total, OK, empty and failed responses per endpoint and hour."""
    runner = _run(spark, "download_health", output_dir, every)
    return downloads.monitor_download(
        read_stream(spark, data_dir, "api_replies"), runner
    )


def stream_daily_reliability(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None
) -> DataFrame:
    """Incrementally update the daily reliability report, including all late-arriving records."""
    daily_df = flights.daily_reliability(read_stream(spark, data_dir, "flight"))
    return _run(spark, "daily_reliability", output_dir, every).keep_current(
        daily_df, "days", ["date"]
    )


def stream_aircraft_status(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None
) -> DataFrame:
    """Track each aircraft's last airport and totals from out-of-order flight records."""
    status_df = flights.aircraft_status(read_stream(spark, data_dir, "flight"))
    runner = _run(spark, "aircraft_status", output_dir, every)
    return runner.keep_current(status_df, "status", ["tail_num"])


def stream_delay_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None
) -> DataFrame:
    """Append an alert for each delayed departure, with its airport and weather, exactly once."""
    airport_list_df, weather_df = read_tables(
        spark, data_dir, "airport_list", "airport_weather"
    )
    alerts_df = flights.delay_alerts(
        read_stream(spark, data_dir, "flight"), airport_list_df, weather_df
    )
    return _run(spark, "delay_alerts", output_dir, every).append(alerts_df, "alerts")


def stream_offer_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None
) -> DataFrame:
    """Incrementally update offer counts and salary ranges per run date and search term."""
    counts_df = offers.offer_counts(read_stream(spark, data_dir, "offer_pages"))
    runner = _run(spark, "offer_counts", output_dir, every)
    return runner.keep_current(counts_df, "counts", ["run_date", "job"])
