"""Reports and alerts over a stream of loaded flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.flights.lookups import get_latest_daily_readings, deduplicate_airports
from tallyfold.flights.reporting import count_flagged_flights, flag_delayed_flights
from tallyfold.flights.selection import (
    get_aircraft_legs,
    filter_operated_flights,
    is_late,
    with_date,
)
from tallyfold.functions.numbers import half_up_sql
from tallyfold.operators.joins import lookup
from tallyfold.sources.parquet import materialize


def daily_reliability(flights_df: DataFrame) -> DataFrame:
    """Compute flight count, delayed count and percent delayed per date; state is one row per day."""
    return count_flagged_flights(
        with_date(flag_delayed_flights(flights_df)), "date"
    ).selectExpr(
        "date",
        "cnt AS flights",
        "delays AS delayed",
        f"{half_up_sql('100 * delays', 'cnt')} AS reliability",
    )


def aircraft_status(flights_df: DataFrame) -> DataFrame:
    """Return each aircraft's totals and its latest flight by scheduled departure.

    The state is one row per tail number and does not depend on the order in which records arrive.
    """
    leg = F.struct("date", "crs_dep_time", "id", "dest_airport_id", "dep_delay_new")
    aircraft_df = (
        get_aircraft_legs(flights_df)
        .groupBy("tail_num")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_late()).alias("delayed"),
            F.max(leg).alias("last"),
        )
    )
    return aircraft_df.selectExpr(
        "tail_num",
        "flights",
        "delayed",
        "last.id AS last_id",
        "last.date AS last_date",
        "last.dest_airport_id AS last_airport_id",
        "last.dep_delay_new AS last_delay",
    )


def delay_alerts(
    flights_df: DataFrame, airport_list_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Enrich each delayed departure with its airport name and daily weather; stateless.

    Both lookup tables are deduplicated and materialized once to avoid recomputing them per batch.
    """
    weather_columns = ["prcp", "snow", "tmax"]
    airports_df = deduplicate_airports(airport_list_df).selectExpr(
        "origin_airport_id",
        "display_airport_name AS airport_name",
        "name AS station_name",
    )
    delayed_df = with_date(filter_operated_flights(flights_df).filter(is_late()))
    with_airport_df = lookup(
        delayed_df, materialize(airports_df), ["origin_airport_id"]
    )
    readings_df = materialize(get_latest_daily_readings(weather_df, weather_columns))
    return lookup(with_airport_df, readings_df, ["station_name", "date"]).selectExpr(
        "id",
        "date",
        "origin_airport_id",
        "airport_name",
        "dep_delay_new AS dep_delay",
        *weather_columns,
    )
