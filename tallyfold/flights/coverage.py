"""Gaps in airport weather coverage and the flights they affect."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.flights.lookups import deduplicate_airports
from tallyfold.flights.selection import DATE_PART_COLUMNS, with_date
from tallyfold.functions.dates import parse_date

# Date range covered by the flight tables.
COVERAGE_START_DATE = dt.date(2019, 1, 1)
COVERAGE_END_DATE = dt.date(2020, 3, 31)


def weather_gaps(
    flights: DataFrame,
    airport_list: DataFrame,
    weather: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Find each airport's runs of consecutive days without weather data, with flight counts.

    Both ``start_date`` and ``end_date`` are inclusive. Readings and flights are first reduced to
    one row per airport and day, so each window partition is bounded by the number of days.
    """
    airport_col = "origin_airport_id"
    reading_dates = weather.select(
        "name", parse_date(F.col("date")).alias("date")
    ).distinct()
    date_spine = F.explode(
        F.sequence(F.lit(start_date), F.lit(end_date), F.expr("INTERVAL 1 DAY"))
    )
    airport_days = deduplicate_airports(airport_list).select(
        airport_col, "name", date_spine.alias("date")
    )
    missing_days = airport_days.join(reading_dates, ["name", "date"], "left_anti")
    daily_counts = with_date(flights.groupBy(airport_col, *DATE_PART_COLUMNS).count())

    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    gap_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy(airport_col).orderBy("date")
    )
    gap_days = missing_days.join(
        daily_counts, [airport_col, "date"], "left"
    ).withColumn("run", gap_id)
    gaps = gap_days.groupBy(airport_col, "run").agg(
        F.min("date").alias("gap_start"),
        F.max("date").alias("gap_end"),
        F.count("*").cast("int").alias("days"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("flights"),
    )
    return gaps.drop("run")
