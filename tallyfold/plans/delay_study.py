"""Delay study pipeline: three materialized stages and the results derived from them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.flights import delays, quality, stages, traffic
from tallyfold.flights.selection import ROUTE_KEY, AnalysisScope, count_delays
from tallyfold.operators.columns import union_batches
from tallyfold.operators.shared_counts import LazyCounts, build_shared_counts
from tallyfold.plans.steps import write_and_count_results, run_once
from tallyfold.sources.folders import join_path
from tallyfold.sources.parquet import store

_WEATHER_DEPENDENT_RESULTS = (
    "flights_airport_weather_stage",
    "temperature_stats",
    "delay_by_temperature",
)


def build_stage_counts(spark: SparkSession, output_dir: str) -> LazyCounts:
    """Build lazy flight counts over the stage tables. Evaluate them only after those are written.

    ``weather_month`` is the first day of a flight's month, or null if it has no weather data.
    """

    def read_aircraft_stage() -> DataFrame:
        return spark.read.parquet(join_path(output_dir, "flights_aircraft_stage"))

    def read_weather_stage() -> DataFrame:
        stage = spark.read.parquet(
            join_path(output_dir, "flights_airport_weather_stage")
        )
        weather_month = F.when(F.col("station").isNotNull(), F.trunc("date", "month"))
        return stage.withColumn("weather_month", weather_month)

    return {
        **build_shared_counts(
            read_aircraft_stage,
            routes=[*ROUTE_KEY, "is_delayed"],
            distances=["distance_group", "distance", "is_delayed"],
            aircraft=["year", "month", "manufacture_year", "is_delayed"],
        ),
        **build_shared_counts(
            read_weather_stage, weather=["weather_month", "tmax", "is_delayed"]
        ),
    }


def run_delay_study(
    flight: DataFrame,
    aircraft: DataFrame,
    airport_list: DataFrame,
    weather: DataFrame,
    output_dir: str,
    scope: AnalysisScope = AnalysisScope(),
    flights_above: int = traffic.COMPETING_ROUTE_FLIGHTS,
    flight_version: int = 0,
    weather_version: int = 0,
    counts: LazyCounts | None = None,
) -> DataFrame:
    """Write every stage and result as a table in ``output_dir`` and return their row counts.

    A rerun in the same folder reuses completed tables unless a parameter or the flight or weather
    version they depend on has changed. Callers that need :func:`build_stage_counts` for this
    folder afterwards can pass its result as ``counts`` to share the scans.
    """
    spark = flight.sparkSession
    counts = counts or build_stage_counts(spark, output_dir)
    flight_dependencies = (flight_version, scope)
    dependencies = {
        **dict.fromkeys(
            _WEATHER_DEPENDENT_RESULTS, (*flight_dependencies, weather_version)
        ),
        "route_delay_extremes": (*flight_dependencies, flights_above),
        "aircraft_conflicts": (),
    }

    def read_or_write(name: str, write: Callable[[str], DataFrame]) -> DataFrame:
        path = join_path(output_dir, name)
        written = run_once(
            spark,
            path,
            partial(write, path),
            dependencies.get(name, flight_dependencies),
        )
        return spark.read.parquet(path) if written is None else written

    def materialize(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return read_or_write(name, lambda path: store(build(), path))

    clean_stage = read_or_write(
        "flights_clean_stage", partial(stages.save_clean_stage, scope.trimmed(flight))
    )
    aircraft_stage = read_or_write(
        "flights_aircraft_stage",
        partial(stages.save_aircraft_stage, clean_stage, aircraft),
    )
    weather_stage = materialize(
        "flights_airport_weather_stage",
        partial(stages.airport_weather_stage, aircraft_stage, airport_list, weather),
    )

    # The initial analyses use the flights before long distances are filtered out.
    untrimmed = scope.studied(flight)
    untrimmed_counts = build_shared_counts(
        lambda: untrimmed,
        calendar=["month", "day_of_week", "is_delayed"],
        **{measure: [measure] for measure in delays.MEASURES},
    )

    def union_measure_counts() -> DataFrame:
        return union_batches(untrimmed_counts[measure]() for measure in delays.MEASURES)

    def count_by_manufacture_year() -> DataFrame:
        return count_delays(counts["aircraft"](), "manufacture_year", weight="count")

    def count_by_temperature() -> DataFrame:
        return count_delays(counts["weather"](), "tmax", weight="count")

    calendar_counts = untrimmed_counts["calendar"]
    delay_counts = untrimmed_counts["dep_delay"]
    route_counts = counts["routes"]
    distance_counts = counts["distances"]
    find_extremes = partial(traffic.route_delay_extremes, above=flights_above)
    analyses = {
        "delay_distance_stats": lambda: delays.delay_distance_stats(
            union_measure_counts(), weight="count"
        ),
        "temperature_stats": lambda: delays.temperature_stats(count_by_temperature()),
        "route_traffic": lambda: traffic.route_traffic(
            route_counts(), airport_list, weight="count"
        ),
        "delay_histograms": lambda: delays.delay_histograms(
            delay_counts(), delays.LONG_DELAY_MINUTES, "count"
        ),
        "delay_by_calendar": lambda: delays.delay_by_calendar(
            calendar_counts(), weight="count"
        ),
        "distance_delay_sample": partial(delays.distance_delay_sample, untrimmed),
        "delay_by_distance_bin": lambda: delays.delay_by_distance_bin(
            distance_counts(), weight="count"
        ),
        "delay_by_distance_group": lambda: delays.delay_by_distance_group(
            distance_counts(), "count"
        ),
        "aircraft_conflicts": partial(quality.aircraft_conflicts, aircraft),
        "delay_by_manufacture_year": lambda: delays.delay_by_manufacture_year(
            count_by_manufacture_year()
        ),
        "delay_by_manufacture_period": lambda: delays.delay_by_manufacture_period(
            count_by_manufacture_year()
        ),
        "airport_traffic": lambda: traffic.airport_traffic(
            route_counts(), airport_list, weight="count"
        ),
        "route_delay_extremes": lambda: find_extremes(
            route_counts(), airport_list, weight="count"
        ),
        "delay_by_temperature": lambda: delays.delay_by_temperature(
            count_by_temperature()
        ),
    }
    return write_and_count_results(
        spark,
        {
            "flights_clean_stage": lambda: clean_stage,
            "flights_aircraft_stage": lambda: aircraft_stage,
            "flights_airport_weather_stage": lambda: weather_stage,
            **{
                name: partial(materialize, name, build)
                for name, build in analyses.items()
            },
        },
    )
