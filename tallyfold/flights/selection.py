"""Flight filters and the definition of a delayed flight.

There are three nested subsets. Reports use :func:`filter_operated_flights` and count any delay.
The delay study uses :func:`studied` and counts delays over 15 minutes. From the distance analysis
onward, it uses :func:`trimmed`, which also removes distance outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.dates import date_from_parts
from tallyfold.functions.numbers import round_half_even
from tallyfold.operators.aggregates import count_flagged, sum_columns
from tallyfold.operators.columns import nan_to_null
from tallyfold.operators.distribution import trim_at_percentile

DELAY_THRESHOLD = 15
# The study excludes 2020 because the data covers only three atypical months of it.
EXCLUDED_YEAR = 2020
# The study's distance cutoff in miles, which corresponds to OUTLIER_PERCENTILE.
MAX_DISTANCE = 2475
OUTLIER_PERCENTILE = 95

DATE_PART_COLUMNS = ("year", "month", "day_of_month")
ROUTE_KEY = ("origin_airport_id", "dest_airport_id")


def _filter_flights(flight: DataFrame, *conditions: str) -> DataFrame:
    """Filter non-cancelled flights before converting NaN to null, to allow predicate pushdown."""
    return nan_to_null(flight.filter(" AND ".join(("cancelled = 0", *conditions))))


def filter_operated_flights(flight: DataFrame) -> DataFrame:
    """Return the flights that were not cancelled."""
    return _filter_flights(flight)


def is_late(threshold: int = DELAY_THRESHOLD) -> Column:
    """Return whether the departure delay exceeds ``threshold`` minutes; false if it is null."""
    return F.expr(f"coalesce(dep_delay_new > {threshold:d}, false)")


def studied(
    flight: DataFrame,
    excluded_year: int = EXCLUDED_YEAR,
    threshold: int = DELAY_THRESHOLD,
) -> DataFrame:
    """Return operated flights outside ``excluded_year``, with ``dep_delay`` and ``is_delayed``."""
    filtered = _filter_flights(flight, f"(year IS NULL OR year != {excluded_year:d})")
    flagged = filtered.withColumn("is_delayed", is_late(threshold))
    return flagged.withColumnRenamed("dep_delay_new", "dep_delay")


def trimmed(
    flight: DataFrame,
    max_distance: int | None = MAX_DISTANCE,
    excluded_year: int = EXCLUDED_YEAR,
    threshold: int = DELAY_THRESHOLD,
) -> DataFrame:
    """Return :func:`studied` flights up to ``max_distance``; None derives it from the data."""
    if max_distance is None:
        flights = studied(flight, excluded_year, threshold)
        return trim_at_percentile(flights, "distance", OUTLIER_PERCENTILE)
    return studied(
        flight.filter(F.col("distance") <= max_distance), excluded_year, threshold
    )


@dataclass(frozen=True)
class AnalysisScope:
    """Delay study job options: delay threshold (minutes), excluded year, max distance (miles)."""

    threshold: int = DELAY_THRESHOLD
    excluded_year: int = EXCLUDED_YEAR
    max_distance: int | None = MAX_DISTANCE

    def studied(self, flight: DataFrame) -> DataFrame:
        """Apply :func:`studied` with this scope's settings."""
        return studied(flight, self.excluded_year, self.threshold)

    def trimmed(self, flight: DataFrame) -> DataFrame:
        """Apply :func:`trimmed` with this scope's settings."""
        return trimmed(flight, self.max_distance, self.excluded_year, self.threshold)


def with_date(flights: DataFrame) -> DataFrame:
    """Add the departure ``date``; null if it is incomplete or invalid."""
    return flights.withColumn("date", date_from_parts(*map(F.col, DATE_PART_COLUMNS)))


def get_aircraft_legs(flight: DataFrame) -> DataFrame:
    """Return operated flights with a tail number, valid ``date`` and scheduled departure time."""
    legs = with_date(
        _filter_flights(flight, "tail_num != ''", "crs_dep_time IS NOT NULL")
    )
    return legs.filter("date IS NOT NULL")


def is_weekend() -> Column:
    """Return whether ``day_of_week`` (Monday is 1) is after Friday; false if it is null."""
    return F.expr("coalesce(day_of_week > 5, false)")


def count_delays(
    flights: DataFrame,
    *by: Column | str,
    weight: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Count total ``flights`` and ``delayed`` flights per group, along with any ``extra_aggs``.

    If given, ``weight`` names a column with the number of flights each row represents.
    """
    return count_flagged(
        flights, by, F.col("is_delayed"), "flights", "delayed", weight, **extra_aggs
    )


def aggregate_delay_rates(delay_counts: DataFrame, *by: Column | str) -> DataFrame:
    """Sum the output of :func:`count_delays` per group and add the delay rate."""
    return with_delay_rate(
        delay_counts.groupBy(*by).agg(*sum_columns("flights", "delayed"))
    )


def with_delay_rate(delay_counts: DataFrame) -> DataFrame:
    """Add ``delays``, the ratio of ``delayed`` to ``flights``, rounded to two decimals."""
    return delay_counts.withColumn(
        "delays", round_half_even(F.try_divide("delayed", "flights"), 2)
    )
