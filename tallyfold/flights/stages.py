"""The three persisted stages of the delay study. Each preserves all rows of the previous stage."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyfold.concurrency import run_concurrently
from tallyfold.flights.lookups import (
    WEATHER_MEASURES,
    with_airports,
    with_manufacture_year,
    with_origin_weather,
)
from tallyfold.flights.selection import is_weekend, with_date
from tallyfold.functions.bins import Bins
from tallyfold.operators.checks import check_unique, require_same_count
from tallyfold.sources.parquet import store

logger = logging.getLogger(__name__)

# The study's bins for distance (miles) and manufacture year.
DISTANCE_BINS = Bins(0, 2500, 100)
MANUFACTURE_PERIODS = Bins(1987, 2017, 3)


def save_clean_stage(flights: DataFrame, path: str) -> DataFrame:
    """Save trimmed flights with their delay flag, weekend flag and distance bin."""
    labels = {
        "is_weekend": is_weekend(),
        "distance_agg": DISTANCE_BINS.label(F.col("distance")),
    }
    return store(flights.withColumns(labels), path)


def save_aircraft_stage(
    flights: DataFrame, aircraft: DataFrame, path: str
) -> DataFrame:
    """Save flights with their manufacture year and its bin, checking for join fan-out."""
    period = MANUFACTURE_PERIODS.label(F.col("manufacture_year"))
    enriched = with_manufacture_year(flights, aircraft).withColumn(
        "manufacture_year_agg", period
    )
    write_metrics = Observation()
    observed = enriched.observe(write_metrics, F.count("*").alias("rows"))
    stage, expected_count = run_concurrently(
        flights.sparkSession, lambda: store(observed, path), flights.count
    )
    require_same_count("adding aircraft", expected_count, write_metrics.get["rows"])
    return stage


def airport_weather_stage(
    flights: DataFrame, airport_list: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each flight's delay flag, date, airports and weather; warn on duplicate airports."""
    duplicate_count = (
        check_unique(airport_list, ["origin_airport_id"]).first().repeated_keys
    )
    if duplicate_count:
        logger.warning(
            "%d airports are listed more than once; their last rows are used",
            duplicate_count,
        )
    weather_columns = ["station", *WEATHER_MEASURES]
    # Join the long name columns last to keep them out of any shuffle in the weather join.
    enriched = with_airports(
        with_origin_weather(with_date(flights), airport_list, weather, weather_columns),
        airport_list,
        origin_airport_id={
            "display_airport_name": "origin_airport_name",
            "origin_city_name": "origin_city_name",
        },
        dest_airport_id={
            "display_airport_name": "dest_airport_name",
            "origin_city_name": "destination_city_name",
        },
    )
    added_columns = [
        name
        for name in enriched.columns
        if name not in (*flights.columns, *weather_columns)
    ]
    return enriched.select("id", "is_delayed", *added_columns, *weather_columns)
