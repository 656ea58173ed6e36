"""Reporting tables and views.

``reliability`` is the percentage of delayed departures, so lower is better.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.concurrency import run_concurrently
from tallyfold.flights.lookups import with_airports
from tallyfold.flights.selection import (
    DATE_PART_COLUMNS,
    ROUTE_KEY,
    filter_operated_flights,
    is_late,
    with_date,
)
from tallyfold.functions.numbers import half_up_sql
from tallyfold.operators.aggregates import count_flagged
from tallyfold.operators.ordering import with_dense_rank
from tallyfold.schemas import FLIGHT
from tallyfold.sources.catalog import Namespace

ROUTE_YEAR_KEY = ("year", *ROUTE_KEY)
# Minimum flights per year for a route to appear in the published ranking.
MAJOR_ROUTE_FLIGHTS = 10_000

RELIABILITY_SQL = half_up_sql("100 * sum(delays)", "sum(cnt)")

# Calendar reports over counts at daily or coarser grain, written in SQL so views can reuse them.
YEAR_MONTH_SQL = f"""
    SELECT year, month, sum(cnt) AS flights_amount, {RELIABILITY_SQL} AS reliability
    FROM {{counts}} GROUP BY year, month"""
YEAR_WEEKDAY_SQL = """
    SELECT year, day_of_week, sum(cnt) AS flights_amount
    FROM {counts} GROUP BY year, day_of_week"""
DAILY_RELIABILITY_SQL = (
    f"SELECT date, {RELIABILITY_SQL} AS reliability FROM {{counts}} GROUP BY date"
)

COUNT_TABLES = ("route_counts", "major_routes", "daily_counts")


def flag_delayed_flights(flight: DataFrame, threshold: int = 0) -> DataFrame:
    """Return operated flights with ``is_delayed``: 1 if over ``threshold`` minutes late, else 0."""
    return filter_operated_flights(flight).withColumn(
        "is_delayed", is_late(threshold).cast("int")
    )


def count_flagged_flights(flights: DataFrame, *by: str) -> DataFrame:
    """Count all flights as ``cnt`` and those flagged ``is_delayed`` as ``delays``, per group."""
    return count_flagged(flights, by, F.col("is_delayed") == 1, "cnt", "delays")


def route_counts(flights: DataFrame) -> DataFrame:
    """Apply :func:`count_flagged_flights` per year and route."""
    return count_flagged_flights(flights, *ROUTE_YEAR_KEY)


def route_reliability(
    counts: DataFrame, airport_list: DataFrame, min_flights: int = MAJOR_ROUTE_FLIGHTS
) -> DataFrame:
    """Inner-join airport names to :func:`route_counts` and add the reliability rank as ``nb``.

    ``major`` and non-major routes are ranked separately, across all years.
    """
    counts_with_names = with_airports(
        counts,
        airport_list,
        "inner",
        origin_airport_id={"display_airport_name": "origin_airport_name"},
        dest_airport_id={"display_airport_name": "dest_airport_name"},
    )
    routes = counts_with_names.selectExpr(
        "origin_airport_id",
        "origin_airport_name",
        "dest_airport_id",
        "dest_airport_name",
        "cnt",
        "year",
        f"{half_up_sql('100 * delays', 'cnt')} AS reliability",
        f"cnt >= {min_flights:d} AS major",
    )
    return with_dense_rank(routes, "reliability", "nb", by=["major"])


def year_month(flights: DataFrame) -> DataFrame:
    """Return the flight count and reliability per year and month."""
    return flights.sparkSession.sql(
        YEAR_MONTH_SQL, counts=count_flagged_flights(flights, "year", "month")
    )


def year_weekday(flights: DataFrame) -> DataFrame:
    """Return the flight count per year and stored ``day_of_week``."""
    counts = count_flagged_flights(flights, "year", "day_of_week")
    return flights.sparkSession.sql(YEAR_WEEKDAY_SQL, counts=counts)


def daily_reliability(flights: DataFrame) -> DataFrame:
    """Return reliability per date, grouping flights without a valid date into one row."""
    counts = with_date(count_flagged_flights(flights, *DATE_PART_COLUMNS))
    return flights.sparkSession.sql(DAILY_RELIABILITY_SQL, counts=counts)


def build_tables(
    namespace: Namespace, flight: DataFrame, airport_list: DataFrame
) -> None:
    """Overwrite each reporting table in full, so an interrupted build can be rerun safely."""
    namespace.replace("flight", flag_delayed_flights(flight), partition_by=["year"])
    flights = namespace.read("flight")

    def build_route_tables() -> None:
        namespace.replace("route_counts", route_counts(flights))
        major_routes = namespace.read("route_counts").filter(
            F.col("cnt") >= MAJOR_ROUTE_FLIGHTS
        )
        namespace.replace("major_routes", route_reliability(major_routes, airport_list))

    def build_daily_counts() -> None:
        namespace.replace(
            "daily_counts",
            with_date(
                count_flagged_flights(flights, *DATE_PART_COLUMNS, "day_of_week")
            ),
        )

    run_concurrently(namespace.spark, build_route_tables, build_daily_counts)


def register_tables(namespace: Namespace) -> None:
    """Register reporting tables built by an earlier session in the catalog."""
    namespace.attach("flight", {**FLIGHT, "is_delayed": "int"}, partition_by=["year"])
    for table in COUNT_TABLES:
        namespace.attach(table)


def publish_views(namespace: Namespace) -> None:
    """Publish ``flown_flights`` and the four reports, which read only small aggregate tables."""
    flight_table, routes_table, daily_table = map(
        namespace.qualified, ("flight", "major_routes", "daily_counts")
    )
    namespace.publish_view(
        "flown_flights", f"SELECT {', '.join(FLIGHT)}, is_delayed FROM {flight_table}"
    )
    namespace.publish_view("route_reliability", f"SELECT * FROM {routes_table}")
    namespace.publish_view("year_month", YEAR_MONTH_SQL.format(counts=daily_table))
    namespace.publish_view("year_weekday", YEAR_WEEKDAY_SQL.format(counts=daily_table))
    namespace.publish_view(
        "daily_reliability", DAILY_RELIABILITY_SQL.format(counts=daily_table)
    )
