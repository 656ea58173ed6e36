"""Flight job entry points. Each job reads its tables from ``data_dir`` and returns a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a new folder in the shared folder.
Later jobs can use that folder as their ``data_dir`` to read its loaded and merged tables.
"""

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyfold.flights import (
    approximate,
    chains,
    coverage,
    delays,
    download,
    ingest,
    lookups,
    merge,
    models,
    network,
    quality,
    reporting,
    stages,
    traffic,
    warehouse,
)
from tallyfold.flights.download import DownloadPeriod
from tallyfold.flights.lookups import WEATHER_MEASURES
from tallyfold.flights.selection import AnalysisScope, filter_operated_flights
from tallyfold.operators import checks
from tallyfold.operators.columns import union_with_label
from tallyfold.operators.learning import TrainingConfig
from tallyfold.schemas import FLIGHT_KEY
from tallyfold.sources.catalog import Namespace
from tallyfold.sources.csv import read_csv, write_csv
from tallyfold.sources.folders import join_path, resolve_output_folder, make_unique_name
from tallyfold.sources.jdbc import JdbcTable, create_in_memory_database
from tallyfold.sources.parquet import store, table_path
from tallyfold.sources.tables import (
    get_merged_versions,
    read_table,
    read_tables,
    get_warehouse_folder,
)
from tallyfold.sources.versions import VersionedTables

# Keys that joins and the pay report expect to be unique.
EXPECTED_KEYS = {
    "airport_list": ["origin_airport_id"],
    "aircraft": ["tail_num"],
    "airport_weather": ["name", "date"],
    "salaries": ["emp_no", "to_date"],
    "flight": FLIGHT_KEY,
}


def _read_operated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_operated_flights(read_table(spark, data_dir, "flight"))


def _read_flagged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.flag_delayed_flights(read_table(spark, data_dir, "flight"))


def _read_in_scope_flights(
    spark: SparkSession, data_dir: str, scope: AnalysisScope
) -> DataFrame:
    return scope.studied(read_table(spark, data_dir, "flight"))


def _read_trimmed_flights(
    spark: SparkSession, data_dir: str, scope: AnalysisScope
) -> DataFrame:
    return scope.trimmed(read_table(spark, data_dir, "flight"))


def _load_aircraft_delay_counts(
    spark: SparkSession, data_dir: str, scope: AnalysisScope
) -> DataFrame:
    aircraft = read_table(spark, data_dir, "aircraft")
    return delays.count_delays_by_aircraft(
        _read_trimmed_flights(spark, data_dir, scope), aircraft
    )


def _load_weather_delay_counts(
    spark: SparkSession, data_dir: str, scope: AnalysisScope
) -> DataFrame:
    airport_list, weather = read_tables(
        spark, data_dir, "airport_list", "airport_weather"
    )
    return delays.count_delays_with_weather(
        _read_trimmed_flights(spark, data_dir, scope), airport_list, weather
    )


def _read_airport_ids(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, {"origin_airport_id": "bigint"})


# Download and load


def airport_list_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the raw airport list from API responses, skipping errors and incomplete records."""
    responses = read_table(spark, data_dir, "api_replies")
    return ingest.ingest_airports(responses, resolve_output_folder(spark, output_dir))


def weather_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Union the monthly weather responses, whose schemas differ, into typed raw files."""
    responses = read_table(spark, data_dir, "api_replies")
    output_dir = resolve_output_folder(spark, output_dir)
    return ingest.ingest_records(responses, "airport_weather", output_dir)


def aircraft_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write aircraft records from API responses as typed raw files."""
    responses = read_table(spark, data_dir, "api_replies")
    return ingest.ingest_records(
        responses, "aircraft", resolve_output_folder(spark, output_dir)
    )


def flight_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write flight records as typed raw files and quarantine malformed API responses."""
    responses = read_table(spark, data_dir, "api_replies")
    return ingest.ingest_records(
        responses, "flight", resolve_output_folder(spark, output_dir)
    )


def download_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    period: DownloadPeriod = DownloadPeriod(),
    airports_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the flight download status per airport and month, and write the pending requests.

    Airports come from the origin_airport_id column of ``airports_csv``, defaulting to all
    airports with at least one response.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    responses = read_table(spark, data_dir, "api_replies")
    airports = (
        _read_airport_ids(spark, airports_csv)
        if airports_csv
        else responses.select("airport_id")
    )
    manifest = store(
        download.manifest(responses, airports, period),
        join_path(output_dir, "manifest"),
    )
    write_csv(download.get_pending_requests(manifest), join_path(output_dir, "resume"))
    return manifest


def download_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    period: DownloadPeriod = DownloadPeriod(),
    airports_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan requests for all endpoints, and write pending requests and unrequested airports.

    Airports come from the origin_airport_id column of ``airports_csv``, defaulting to the
    airport list.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    responses = read_table(spark, data_dir, "api_replies")
    if airports_csv:
        airports = _read_airport_ids(spark, airports_csv)
    else:
        airports = read_table(spark, data_dir, "airport_list").select(
            "origin_airport_id"
        )
    plan = store(
        download.plan(responses, airports, period), join_path(output_dir, "plan")
    )
    write_csv(
        plan.filter("due").select(*download.REQUEST_KEY), join_path(output_dir, "due")
    )
    write_csv(
        download.never_asked(responses, airports), join_path(output_dir, "never_asked")
    )
    return plan


def record_files_read(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read typed records from JSON files in the flight, aircraft and airport_weather folders."""
    return ingest.ingest_files(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Load the four typed tables from the raw CSV in ``data_dir``, and describe their columns."""
    folder = get_warehouse_folder(resolve_output_folder(spark, output_dir))
    schema = Namespace(spark, namespace or make_unique_name("warehouse"), folder)
    return warehouse.load_warehouse(schema, data_dir)


def database_round_trip(
    spark: SparkSession, data_dir: str, *, url: str | None = None
) -> DataFrame:
    """Write the aircraft table to ``url`` (default: an in-memory database) and read it back."""
    table = JdbcTable(url or create_in_memory_database(spark), "aircraft")
    return warehouse.copy_to_database(read_table(spark, data_dir, "aircraft"), table)


def flight_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    replies_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert newly downloaded flights and return the merge action for each flight.

    Upserts into the same output folder are cumulative. API responses are read from
    ``replies_dir``, which defaults to ``data_dir``.
    """
    responses = read_table(spark, replies_dir or data_dir, "api_replies")
    tables = get_merged_versions(
        spark, resolve_output_folder(spark, output_dir), "flight"
    )
    merged = merge.upsert_flights(
        read_table(spark, data_dir, "flight"), responses, tables
    )
    output_columns = ("tail_num", "dest_airport_id", "dep_delay_new", "cancelled")
    return merged.select(*FLIGHT_KEY, *output_columns, "action")


def weather_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    replies_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert newly downloaded weather and return the merge action for each station and day.

    Upserts into the same output folder are cumulative. API responses are read from
    ``replies_dir``, which defaults to ``data_dir``.
    """
    responses = read_table(spark, replies_dir or data_dir, "api_replies")
    tables = get_merged_versions(
        spark, resolve_output_folder(spark, output_dir), "airport_weather"
    )
    merged = merge.upsert_weather(
        read_table(spark, data_dir, "airport_weather"), responses, tables
    )
    return merged.selectExpr(
        "station", "day AS date", "name", *WEATHER_MEASURES, "action"
    )


# Reporting


def reporting_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Build the reporting tables and views, and return the ``flown_flights`` view."""
    folder = join_path(resolve_output_folder(spark, output_dir), "reporting")
    schema = Namespace(spark, namespace or make_unique_name("reporting"), folder)
    reporting.build_tables(
        schema, *read_tables(spark, data_dir, "flight", "airport_list")
    )
    reporting.publish_views(schema)
    return schema.read("flown_flights")


def report_route_reliability(
    spark: SparkSession,
    data_dir: str,
    *,
    min_flights: int = reporting.MAJOR_ROUTE_FLIGHTS,
) -> DataFrame:
    """Rank routes by yearly percentage of delayed departures, ranking major routes separately."""
    counts = reporting.route_counts(_read_flagged_flights(spark, data_dir))
    airport_list = read_table(spark, data_dir, "airport_list")
    return reporting.route_reliability(counts, airport_list, min_flights)


def report_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the operated flight count and percentage delayed per year and month."""
    return reporting.year_month(_read_flagged_flights(spark, data_dir))


def report_year_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the operated flight count per year and weekday."""
    return reporting.year_weekday(_read_flagged_flights(spark, data_dir))


def report_daily_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of delayed departures per day."""
    return reporting.daily_reliability(_read_flagged_flights(spark, data_dir))


def route_counts_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored route counts, counting each API response exactly once."""
    flight, responses = read_tables(spark, data_dir, "flight", "api_replies")
    tables = VersionedTables(
        spark, join_path(resolve_output_folder(spark, output_dir), "route_counts")
    )
    merge.initialize_route_counts(tables, flight)
    return merge.refresh_route_counts(tables, responses)


# Staging tables for the delay analysis


def flights_clean_stage(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: AnalysisScope = AnalysisScope(),
    output_dir: str | None = None,
) -> DataFrame:
    """Save in-scope flights with delay, weekend and distance labels, and return the labels."""
    path = join_path(resolve_output_folder(spark, output_dir), "flights_clean_stage")
    stage = stages.save_clean_stage(_read_trimmed_flights(spark, data_dir, scope), path)
    label_columns = ("is_delayed", "is_weekend", "distance_agg")
    return stage.select(
        "id", "year", "month", "day_of_week", "distance", "dep_delay", *label_columns
    )


def flights_aircraft_stage(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: AnalysisScope = AnalysisScope(),
    output_dir: str | None = None,
) -> DataFrame:
    """Save in-scope flights with their aircraft's manufacture year, and return the year columns."""
    path = join_path(resolve_output_folder(spark, output_dir), "flights_aircraft_stage")
    aircraft = read_table(spark, data_dir, "aircraft")
    stage = stages.save_aircraft_stage(
        _read_trimmed_flights(spark, data_dir, scope), aircraft, path
    )
    return stage.select("id", "tail_num", "manufacture_year", "manufacture_year_agg")


def flights_airport_weather_stage(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Return both airport names and the origin weather for each in-scope flight."""
    airport_list, weather = read_tables(
        spark, data_dir, "airport_list", "airport_weather"
    )
    stage = stages.airport_weather_stage(
        _read_trimmed_flights(spark, data_dir, scope), airport_list, weather
    )
    return stage.drop("is_delayed")


# Delay analyses


def delay_distance_stats(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Compute summary statistics for departure delay and distance, with exact percentiles."""
    return delays.delay_distance_stats(_read_in_scope_flights(spark, data_dir, scope))


def delay_histograms(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Bin delays by 10 minutes for all flights and for delayed ones with and without outliers."""
    return delays.delay_histograms(_read_in_scope_flights(spark, data_dir, scope))


def delay_by_calendar(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Compute the delay rate overall, by month, by weekday and on weekends."""
    return delays.delay_by_calendar(_read_in_scope_flights(spark, data_dir, scope))


def delay_length_by_weekday(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Summarize delay duration by weekday, reporting overnight flights separately."""
    return delays.delay_length_by_weekday(
        _read_in_scope_flights(spark, data_dir, scope)
    )


def distance_delay_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: AnalysisScope = AnalysisScope(),
    size: int = delays.SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Draw a fixed-size random sample of flights for plotting delay against distance."""
    return delays.distance_delay_sample(
        _read_in_scope_flights(spark, data_dir, scope), size, seed
    )


def delay_by_distance_bin(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: AnalysisScope = AnalysisScope(),
    computed_limit: bool = False,
) -> DataFrame:
    """Compute the delay rate per 100-mile bin, up to a fixed or computed distance limit."""
    scope = replace(scope, max_distance=None) if computed_limit else scope
    return delays.delay_by_distance_bin(_read_trimmed_flights(spark, data_dir, scope))


def delay_by_distance_group(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Compute the distance bounds and delay rate of each stored distance group."""
    return delays.delay_by_distance_group(_read_trimmed_flights(spark, data_dir, scope))


def flights_percentile_trim(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Summarize the effect per carrier of trimming delay or distance at its 95th percentile."""
    return delays.summarize_percentile_trim(
        _read_in_scope_flights(spark, data_dir, scope)
    )


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive delayed departures per aircraft and day."""
    return chains.delay_chains(read_table(spark, data_dir, "flight"))


def arrival_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum arrival delay minutes by carrier, month and cause, including unattributed minutes."""
    return delays.arrival_delay_causes(_read_operated_flights(spark, data_dir))


def aircraft_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate aircraft by tail number, keeping the row with the latest manufacture year."""
    return lookups.deduplicate_aircraft(read_table(spark, data_dir, "aircraft"))


def delay_by_manufacture_year(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Compute the delay rate per manufacture year and flag years with high flight volume."""
    return delays.delay_by_manufacture_year(
        _load_aircraft_delay_counts(spark, data_dir, scope)
    )


def delay_by_manufacture_period(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Compute the delay rate per three-year manufacture period."""
    return delays.delay_by_manufacture_period(
        _load_aircraft_delay_counts(spark, data_dir, scope)
    )


def weather_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weather readings to the airports that their stations serve."""
    weather, airport_list = read_tables(
        spark, data_dir, "airport_weather", "airport_list"
    )
    return lookups.weather_by_airport(weather, airport_list)


def temperature_stats(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Compute flight-weighted summary statistics for daily maximum temperature at the origin."""
    return delays.temperature_stats(_load_weather_delay_counts(spark, data_dir, scope))


def delay_by_temperature(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Compute the delay rate by daily maximum temperature at the origin."""
    return delays.delay_by_temperature(
        _load_weather_delay_counts(spark, data_dir, scope)
    )


def delay_by_weather_condition(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Compute the delay rate per origin in snow, rain and dry weather."""
    return delays.delay_by_weather_condition(
        _load_weather_delay_counts(spark, data_dir, scope)
    )


# Airports and routes


def airport_traffic(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Rank all airports by departures and by arrivals."""
    airport_list = read_table(spark, data_dir, "airport_list")
    return traffic.airport_traffic(
        _read_trimmed_flights(spark, data_dir, scope), airport_list
    )


def route_traffic(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Count flights and delays per route, ranked by descending flight count."""
    airport_list = read_table(spark, data_dir, "airport_list")
    return traffic.route_traffic(
        _read_trimmed_flights(spark, data_dir, scope), airport_list
    )


def route_delay_extremes(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: AnalysisScope = AnalysisScope(),
    count: int = 10,
    flights_above: int = traffic.COMPETING_ROUTE_FLIGHTS,
) -> DataFrame:
    """Return the least and most delayed routes with more than ``flights_above`` flights."""
    flights = _read_trimmed_flights(spark, data_dir, scope)
    airport_list = read_table(spark, data_dir, "airport_list")
    return traffic.route_delay_extremes(flights, airport_list, count, flights_above)


def worst_delays_per_airport(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: AnalysisScope = AnalysisScope(),
    count: int = 5,
) -> DataFrame:
    """Return the longest departure delays per origin."""
    return traffic.worst_delays_per_airport(
        _read_in_scope_flights(spark, data_dir, scope), count
    )


def airport_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each origin's monthly traffic, cancellations and delays with the whole network."""
    return traffic.airport_month_scorecard(
        *read_tables(spark, data_dir, "flight", "airport_list")
    )


def route_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs between each pair of connected airports."""
    return network.compute_min_legs(_read_operated_flights(spark, data_dir))


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by their PageRank in the route network."""
    return network.airport_importance(_read_operated_flights(spark, data_dir))


# Data quality


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and non-missing count of every stored flight and weather column."""
    tables = {
        t: spark.read.parquet(table_path(data_dir, t))
        for t in ("flight", "airport_weather")
    }
    profiles = {table: checks.profile_columns(df) for table, df in tables.items()}
    return union_with_label("table_name", profiles)


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the keys used by joins and the pay report are unique."""
    results = {
        table: checks.check_unique(read_table(spark, data_dir, table), key)
        for table, key in EXPECTED_KEYS.items()
    }
    return union_with_label("table_name", results)


def join_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights that a join to the raw aircraft or airport table would drop or duplicate."""
    tables = read_tables(spark, data_dir, "flight", "aircraft", "airport_list")
    return quality.measure_join_fanout(*tables)


def flight_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights loaded more than once, distinguishing exact duplicates from revisions."""
    return quality.flight_duplicates(read_table(spark, data_dir, "flight"))


def aircraft_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tail numbers registered with more than one manufacture year."""
    return quality.aircraft_conflicts(read_table(spark, data_dir, "aircraft"))


def weather_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    first: dt.date = coverage.COVERAGE_START_DATE,
    last: dt.date = coverage.COVERAGE_END_DATE,
) -> DataFrame:
    """Report date ranges with missing weather data per airport, and the flights affected."""
    airport_list, weather = read_tables(
        spark, data_dir, "airport_list", "airport_weather"
    )
    return coverage.weather_gaps(
        _read_operated_flights(spark, data_dir), airport_list, weather, first, last
    )


def flight_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate all flights, quarantine invalid ones, and return their rule violations."""
    tables = read_tables(spark, data_dir, "flight", "airport_list", "aircraft")
    return quality.validate_flights(*tables, resolve_output_folder(spark, output_dir))


# Approximate aggregations and models


def approx_delay_percentiles(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Estimate delay percentiles per origin."""
    return approximate.estimate_delay_percentiles(
        _read_in_scope_flights(spark, data_dir, scope)
    )


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft departing each origin, per month and overall."""
    return approximate.estimate_distinct_aircraft(
        _read_operated_flights(spark, data_dir)
    )


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes with at least 0.5% of all flights, with estimated counts."""
    return approximate.find_frequent_routes(_read_operated_flights(spark, data_dir))


def delay_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: AnalysisScope = AnalysisScope(),
    fitting: TrainingConfig = TrainingConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a delay classifier, and score held-out flights after each month's 21st."""
    tables = read_tables(spark, data_dir, "aircraft", "airport_list", "airport_weather")
    features = models.build_delay_features(
        _read_in_scope_flights(spark, data_dir, scope), *tables
    )
    return models.train_delay_classifier(
        features, resolve_output_folder(spark, output_dir), fitting
    )


def delay_forecast(spark: SparkSession, data_dir: str, *, model_path: str) -> DataFrame:
    """Predict the delay probability of every scheduled flight using a saved model."""
    tables = read_tables(
        spark, data_dir, "flight", "aircraft", "airport_list", "airport_weather"
    )
    return models.forecast_delays(model_path, *tables)


def delay_weather_regression(
    spark: SparkSession, data_dir: str, *, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Estimate the effect of temperature on delay odds, controlling for rain, wind and distance."""
    airport_list, weather = read_tables(
        spark, data_dir, "airport_list", "airport_weather"
    )
    return models.fit_weather_regression(
        _read_trimmed_flights(spark, data_dir, scope), airport_list, weather
    )
