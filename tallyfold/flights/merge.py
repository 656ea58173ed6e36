"""Incrementally update stored tables from newly downloaded API responses."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyfold.flights.ingest import (
    RECORD_ENDPOINTS,
    filter_successful_responses,
    parse_responses,
    extract_records,
)
from tallyfold.flights.reporting import (
    ROUTE_YEAR_KEY,
    flag_delayed_flights,
    route_counts,
)
from tallyfold.functions.dates import month_key, parse_date
from tallyfold.operators.aggregates import sum_columns
from tallyfold.operators.columns import nan_to_null
from tallyfold.operators.dedup import upsert
from tallyfold.operators.joins import lookup
from tallyfold.operators.partitioning import spread
from tallyfold.schemas import FLIGHT_KEY
from tallyfold.sources.parquet import (
    PARTITION_COLUMN,
    materialize,
    materialize_with_count,
    collect_partition_values,
)
from tallyfold.sources.versions import VersionedTables

# Ordering columns that determine which downloaded record is the most recent.
RECENCY_COLUMNS = ("fetched_at", "reply_id", "position")


def _get_unprocessed_responses(
    replies: DataFrame, table: str, processed_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a table's successful responses that are not in ``processed_ids``, and their ids."""
    successful_ids = (
        filter_successful_responses(replies, RECORD_ENDPOINTS[table])
        .select("reply_id")
        .distinct()
    )
    # Materialize so a small set of new ids can be joined without shuffling all old response bodies.
    new_ids = materialize(successful_ids.join(processed_ids, "reply_id", "left_anti"))
    return lookup(replies, new_ids, ["reply_id"], "left_semi"), new_ids


def _merge_download(
    table: str,
    initial_rows: DataFrame,
    replies: DataFrame,
    tables: VersionedTables,
    key: Sequence[str],
    with_month_partition: Callable[[DataFrame], DataFrame],
    highest_id: int | None,
) -> DataFrame:
    """Upsert unprocessed responses into a new version of ``tables``, and return its rows.

    The first merge starts from ``initial_rows`` and needs a full scan to deduplicate them.
    Later merges start from the current version and read and write only the month partitions
    that appear in the new responses.
    """
    version = tables.current_version()
    if version:
        replies, _ = _get_unprocessed_responses(
            replies, table, tables.read("merged_replies")
        )
    parsed, parsed_count = materialize_with_count(parse_responses(replies, table))
    if version and not parsed_count:
        return tables.read("merged")

    updates = with_month_partition(extract_records(parsed))
    if version:
        existing = tables.read(
            "merged", collect_partition_values(updates.dropna(subset=list(key)))
        )
        highest_id = tables.figures()["last_id"]
    else:
        existing = nan_to_null(initial_rows)
    if highest_id is None:
        last_id = initial_rows.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    else:
        last_id = F.lit(highest_id).cast("bigint")
    existing = spread(with_month_partition(existing), PARTITION_COLUMN)
    merged, null_key_rows = upsert(
        existing,
        updates,
        [PARTITION_COLUMN, *key],
        RECENCY_COLUMNS,
        last_id,
        stored_has_keys=version > 0,
    )

    write_metrics = Observation()
    next_version = F.lit(version + 1)
    tables.stage(
        merged=merged.observe(write_metrics, F.max("id").alias("id")),
        set_aside=null_key_rows.withColumn(PARTITION_COLUMN, next_version),
        merged_replies=parsed.select("reply_id")
        .distinct()
        .withColumn(PARTITION_COLUMN, next_version),
    )
    tables.commit(
        {
            "last_id": max(
                tables.figures().get("last_id", 0), write_metrics.get["id"] or 0
            )
        }
    )
    return tables.read("merged")


def upsert_flights(
    flight: DataFrame,
    replies: DataFrame,
    tables: VersionedTables,
    highest_id: int | None = None,
) -> DataFrame:
    """Upsert downloaded flights into the ``merged`` table, and return that table.

    Merges are cumulative and can run in any order; only the first reads ``flight``. Rows with an
    incomplete key are quarantined in ``set_aside``. Earlier versions are immutable, so an
    interrupted merge can be retried. Pass the ``highest_id`` in ``flight``, if known, to avoid an
    extra scan on the first merge.
    """

    def with_month_partition(df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION_COLUMN, month_key(F.col("year"), F.col("month")))

    return _merge_download(
        "flight", flight, replies, tables, FLIGHT_KEY, with_month_partition, highest_id
    )


def upsert_weather(
    weather: DataFrame,
    replies: DataFrame,
    tables: VersionedTables,
    highest_id: int | None = None,
) -> DataFrame:
    """Upsert weather like :func:`upsert_flights`, keyed by station and ``day``.

    ``day`` is parsed from ``date``, so keys match regardless of the date format.
    """

    def with_month_partition(df: DataFrame) -> DataFrame:
        with_day = df.withColumn("day", parse_date(F.col("date")))
        return with_day.withColumn(
            PARTITION_COLUMN, month_key(F.year("day"), F.month("day"))
        )

    key = ["station", "day"]
    return _merge_download(
        "airport_weather",
        weather,
        replies,
        tables,
        key,
        with_month_partition,
        highest_id,
    )


def initialize_route_counts(tables: VersionedTables, flight: DataFrame) -> None:
    """Commit the initial route counts from ``flight``, unless a version already exists."""
    if not tables.current_version():
        counts = route_counts(flag_delayed_flights(flight)).withColumn(
            "added", F.expr("0L")
        )
        tables.commit(
            counts=counts, counted_replies=tables.spark.range(0).toDF("reply_id")
        )


def refresh_route_counts(tables: VersionedTables, replies: DataFrame) -> DataFrame:
    """Add flights from unprocessed responses to the route counts, and return the updated counts.

    The counts and the processed response ids are committed atomically, so neither a replayed
    batch nor a restart double-counts a response.
    """
    processed_ids = tables.read("counted_replies")
    new_responses, new_ids = _get_unprocessed_responses(
        replies, "flight", processed_ids
    )
    increment = route_counts(
        flag_delayed_flights(extract_records(parse_responses(new_responses, "flight")))
    )
    combined = tables.read("counts").unionByName(
        increment.withColumn("added", F.col("cnt"))
    )
    tables.commit(
        counts=combined.groupBy(*ROUTE_YEAR_KEY).agg(
            *sum_columns("cnt", "delays", "added")
        ),
        counted_replies=processed_ids.union(new_ids),
    )
    return tables.read("counts")
