"""Parse downloaded API responses into typed records and raw CSV files."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyfold.concurrency import run_concurrently
from tallyfold.operators.columns import union_with_label
from tallyfold.operators.dedup import keep_latest
from tallyfold.operators.json_records import explode_json_records, parse_json_object
from tallyfold.schemas import TABLES, without_id
from tallyfold.sources.csv import write_csv
from tallyfold.sources.files import read_json_records
from tallyfold.sources.folders import join_path, exists
from tallyfold.sources.parquet import materialize, store
from tallyfold.sources.reports import write_metrics_report

# Maps each table to the endpoint that returns its records as JSON arrays.
RECORD_ENDPOINTS = {
    "flight": "flight",
    "aircraft": "aircraft",
    "airport_weather": "weather",
}
AIRPORT_FIELDS = ("display_airport_name", "origin_city_name", "name")
# HTTP status codes for responses with and without data.
HTTP_OK = 200
HTTP_NO_CONTENT = 204


def get_raw_path(output_dir: str, table: str) -> str:
    """Return the directory containing a table's raw CSV files."""
    return join_path(output_dir, "raw", table)


def filter_successful_responses(replies: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's successful responses, including duplicate deliveries."""
    return replies.filter(
        (F.col("endpoint") == endpoint) & (F.col("status") == HTTP_OK)
    )


def parse_responses(replies: DataFrame, table: str) -> DataFrame:
    """Deduplicate a table's responses and parse them with :func:`explode_json_records`."""
    bodies = filter_successful_responses(replies, RECORD_ENDPOINTS[table]).select(
        "reply_id", "fetched_at", "body"
    )
    return explode_json_records(bodies.distinct(), "body", without_id(TABLES[table]))


def extract_records(parsed: DataFrame) -> DataFrame:
    """Extract the typed records from parsed responses."""
    return parsed.filter("position IS NOT NULL").drop("readable", "body")


def filter_malformed_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses whose body is not a single JSON array of objects."""
    return parsed.filter("NOT readable").select("reply_id", "body")


def ingest_records(replies: DataFrame, table: str, output_dir: str) -> DataFrame:
    """Write the downloaded records of a table as raw CSV and return them.

    Malformed responses are quarantined in ``unreadable/<table>``. The row count and per-column
    non-null counts are written to a metrics report. Each response body is parsed only once.
    """
    spark = replies.sparkSession
    parsed = materialize(parse_responses(replies, table).drop("fetched_at"))
    records = extract_records(parsed)
    observation = Observation()
    non_null_counts = (
        F.expr(f"count({name}) AS {name}") for name in without_id(TABLES[table])
    )
    observed_records = records.observe(
        observation, F.count("*").alias("row_count"), *non_null_counts
    )
    run_concurrently(
        spark,
        lambda: write_csv(observed_records, get_raw_path(output_dir, table)),
        lambda: store(
            filter_malformed_responses(parsed),
            join_path(output_dir, "unreadable", table),
        ),
    )
    write_metrics_report(spark, output_dir, f"{table}_ingest", observation.get)
    return records


def ingest_airports(replies: DataFrame, output_dir: str) -> DataFrame:
    """Write airports whose latest parseable response has all fields as raw CSV and return them.

    Airports whose latest parseable response is an error are written to ``airport_errors``.
    """
    schema = dict.fromkeys([*map(str.upper, AIRPORT_FIELDS), "error"], "string")
    airport_responses = filter_successful_responses(replies, "airport").filter(
        "airport_id IS NOT NULL"
    )
    parsed = parse_json_object(airport_responses, "body", schema).filter(
        "parsed IS NOT NULL"
    )
    flattened = parsed.selectExpr(
        "airport_id AS origin_airport_id",
        "fetched_at",
        "reply_id",
        "parsed.error",
        *(f"parsed.{name.upper()} AS {name}" for name in AIRPORT_FIELDS),
    )
    latest = materialize(
        keep_latest(flattened, ["origin_airport_id"], ["fetched_at", "reply_id"])
    )
    airports = (
        latest.filter("error IS NULL")
        .select("origin_airport_id", *AIRPORT_FIELDS)
        .dropna()
    )
    errors = latest.filter("error IS NOT NULL").selectExpr(
        "origin_airport_id AS airport_id", "error"
    )
    run_concurrently(
        replies.sparkSession,
        lambda: write_csv(airports, get_raw_path(output_dir, "airport_list")),
        lambda: write_csv(errors, join_path(output_dir, "airport_errors")),
    )
    return airports


def ingest_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read records from responses saved as JSON files under ``<input_dir>/<table>``.

    The result has ``table_name``, ``path`` and ``position`` plus the columns of all tables found;
    columns that do not belong to a row's table are null. Malformed files are quarantined in
    ``unreadable_files``.
    """
    parsed_by_table = {
        table: read_json_records(
            spark, join_path(input_dir, table), without_id(TABLES[table])
        )
        for table in RECORD_ENDPOINTS
        if exists(spark, join_path(input_dir, table))
    }
    if not parsed_by_table:
        raise FileNotFoundError(
            f"{input_dir} has none of the folders {', '.join(RECORD_ENDPOINTS)}"
        )
    parsed = materialize(union_with_label("table_name", parsed_by_table))
    malformed_files = parsed.filter("NOT readable").select("table_name", "path", "body")
    store(malformed_files, join_path(output_dir, "unreadable_files"))
    return extract_records(parsed)
