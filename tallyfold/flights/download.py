"""Track which download requests are complete and which are still pending."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.flights.ingest import HTTP_NO_CONTENT, HTTP_OK
from tallyfold.functions.dates import month_series
from tallyfold.operators.columns import union_with_label
from tallyfold.operators.joins import lookup
from tallyfold.operators.json_records import parse_json_array, parse_json_object

REQUEST_KEY = ("endpoint", "airport_id", "request_month")


@dataclass(frozen=True)
class DownloadPeriod:
    """The range of months to download, from the month of ``start`` until ``stop`` (exclusive).

    If an airport has no flights in the ``probe`` month, its flight requests are skipped.
    """

    start: dt.date = dt.date(2019, 1, 1)
    stop: dt.date = dt.date(2020, 4, 1)
    probe: dt.date | None = dt.date(2019, 2, 1)

    def with_months(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``request_month`` in the period."""
        monthly_df = df.withColumn(
            "request_month", F.explode(month_series(self.start, self.stop))
        )
        return monthly_df.withColumn(
            "request_month", F.date_format("request_month", "yyyy-MM")
        )

    def is_skipped(self) -> Column:
        """Flag flight requests for airports with an empty probe month. Requires ``state``."""
        is_flight_request = F.col("endpoint") == "flight"
        is_probe = F.col("request_month").eqNullSafe(
            self.probe and f"{self.probe:%Y-%m}"
        )
        is_empty_probe = is_flight_request & is_probe & (F.col("state") == "empty")
        return is_flight_request & F.bool_or(is_empty_probe).over(
            Window.partitionBy("airport_id")
        )


def _with_request_state(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each request's ``attempts`` count and ``state`` (landed, empty, failed or missing)."""
    normalized_responses = responses.selectExpr(
        "endpoint",
        "if(endpoint IN ('airport', 'flight'), airport_id, NULL) AS airport_id",
        "if(endpoint IN ('weather', 'flight'), request_month, NULL) AS request_month",
        "reply_id",
        "status",
        f"if(status = {HTTP_OK} AND endpoint = 'airport', body, NULL) AS object",
        f"if(status = {HTTP_OK} AND endpoint != 'airport', body, NULL) AS records",
    )
    parsed = parse_json_object(normalized_responses, "object", {}).withColumnRenamed(
        "parsed", "airport"
    )
    outcomes = (
        parse_json_array(parsed, "records", {})
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count_distinct("reply_id").alias("attempts"),
            F.expr("bool_or(airport IS NOT NULL OR parsed IS NOT NULL) AS landed"),
            F.expr(f"bool_or(status = {HTTP_NO_CONTENT}) AS empty"),
        )
    )
    state = (
        F.when(F.col("landed"), "landed")
        .when(F.col("empty"), "empty")
        .when(F.col("attempts") > 0, "failed")
        .otherwise("missing")
    )
    return lookup(requests, outcomes, REQUEST_KEY, nulls_match=True).select(
        *REQUEST_KEY,
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        state.alias("state"),
    )


def _distinct_airport_ids(airports: DataFrame) -> DataFrame:
    return airports.toDF("airport_id").dropna().distinct()


def manifest(
    responses: DataFrame, airports: DataFrame, period: DownloadPeriod = DownloadPeriod()
) -> DataFrame:
    """Return the flight download state for each month and each ID in ``airports``."""
    requests = period.with_months(_distinct_airport_ids(airports)).withColumn(
        "endpoint", F.lit("flight")
    )
    return _with_request_state(
        requests, responses.filter("endpoint = 'flight'")
    ).select(
        "airport_id",
        F.to_date("request_month", "yyyy-MM").alias("month_start"),
        "attempts",
        "state",
        period.is_skipped().alias("skipped"),
    )


def get_pending_requests(manifest_df: DataFrame) -> DataFrame:
    """Return the flight requests needed to resume an interrupted download."""
    pending_requests = manifest_df.filter(
        "state IN ('failed', 'missing') AND NOT skipped"
    )
    return pending_requests.select("airport_id", "month_start", "attempts", "state")


def plan(
    responses: DataFrame, airports: DataFrame, period: DownloadPeriod = DownloadPeriod()
) -> DataFrame:
    """List every expected request to the four endpoints, with its state and a ``due`` flag."""
    airports = _distinct_airport_ids(airports)
    single_row = responses.sparkSession.range(1, numPartitions=1).drop("id")
    requests_by_endpoint = {
        "airport": airports,
        "weather": period.with_months(single_row),
        "aircraft": single_row,
        "flight": period.with_months(airports),
    }
    requests = _with_request_state(
        union_with_label("endpoint", requests_by_endpoint), responses
    )
    is_incomplete = F.col("state").isin("failed", "missing")
    return requests.withColumn("due", is_incomplete & ~period.is_skipped())


def never_asked(responses: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the IDs in ``airports`` that have no response from any endpoint."""
    requested_ids = responses.select("airport_id").distinct()
    return _distinct_airport_ids(airports).join(
        requested_ids, "airport_id", "left_anti"
    )
