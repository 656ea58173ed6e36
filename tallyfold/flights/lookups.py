"""Enrich flights with aircraft, airport and weather data without join fan-out.

The lookup tables contain duplicate keys, so each is deduplicated before the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.dates import parse_date
from tallyfold.operators.columns import nan_to_null
from tallyfold.operators.dedup import keep_latest
from tallyfold.operators.joins import lookup, join_role_playing_dimension

WEATHER_MEASURES = ("prcp", "snow", "snwd", "tmax", "awnd")


def deduplicate_aircraft(aircraft: DataFrame) -> DataFrame:
    """Keep the row with the latest known manufacture year per tail number; highest id wins ties."""
    valid_aircraft = nan_to_null(aircraft.filter("tail_num IS NOT NULL"))
    return keep_latest(valid_aircraft, ["tail_num"], ["manufacture_year", "id"])


def with_manufacture_year(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Add the latest ``manufacture_year`` registered for each flight's tail number."""
    latest_years = aircraft.groupBy("tail_num").agg(
        F.max("manufacture_year").alias("manufacture_year")
    )
    return lookup(flights, latest_years, ["tail_num"])


def deduplicate_airports(airport_list: DataFrame) -> DataFrame:
    """Keep the most recently loaded row for each airport."""
    valid_airports = airport_list.filter("origin_airport_id IS NOT NULL")
    return keep_latest(valid_airports, ["origin_airport_id"], ["id"])


def with_airports(
    flights: DataFrame,
    airport_list: DataFrame,
    how: str = "left",
    **roles: dict[str, str]
) -> DataFrame:
    """Add aliased airport columns for each airport id column named in ``roles``."""
    return join_role_playing_dimension(
        flights, deduplicate_airports(airport_list), "origin_airport_id", roles, how
    )


def _prepare_weather_readings(weather: DataFrame, columns: Sequence[str]) -> DataFrame:
    readings = weather.select(
        "id", "name", parse_date(F.col("date")).alias("date"), *columns
    )
    return nan_to_null(readings)


def weather_by_airport(weather: DataFrame, airport_list: DataFrame) -> DataFrame:
    """Return one row per weather reading and airport served by its station."""
    stations = deduplicate_airports(airport_list).select("name", "origin_airport_id")
    matched = lookup(
        _prepare_weather_readings(weather, ["station", *WEATHER_MEASURES]),
        stations,
        ["name"],
        "inner",
    )
    return matched.selectExpr(
        "id AS weather_id",
        "origin_airport_id",
        "station",
        "name",
        "date",
        *WEATHER_MEASURES
    )


def get_latest_daily_readings(weather: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest reading per ``station_name`` and ``date``."""
    latest_values = (F.max_by(column, "id").alias(column) for column in columns)
    readings = _prepare_weather_readings(weather, columns).withColumnRenamed(
        "name", "station_name"
    )
    return readings.groupBy("station_name", "date").agg(*latest_values)


def with_origin_weather(
    flights: DataFrame,
    airport_list: DataFrame,
    weather: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from the latest reading for each flight's ``date`` and origin station.

    Stations and readings are joined to the flights separately. Spark can estimate the size of
    each table but not of their join, so pre-joining them would shuffle the flights before that
    size is known.
    """
    flights_with_station = with_airports(
        flights, airport_list, origin_airport_id={"name": "station_name"}
    )
    daily_readings = get_latest_daily_readings(weather, columns)
    return lookup(flights_with_station, daily_readings, ["station_name", "date"]).drop(
        "station_name"
    )
