"""Incremental refresh: load the flight tables, upsert new batches, rebuild downstream tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyfold.concurrency import run_concurrently
from tallyfold.flights import merge, reporting
from tallyfold.flights.selection import AnalysisScope, count_delays
from tallyfold.flights.warehouse import PARTITIONING
from tallyfold.operators.joins import lookup
from tallyfold.operators.shared_counts import LazyCounts
from tallyfold.plans.delay_study import run_delay_study, build_stage_counts
from tallyfold.plans.steps import run_once
from tallyfold.schemas import TABLES
from tallyfold.sources.catalog import Namespace
from tallyfold.sources.folders import join_path
from tallyfold.sources.tables import (
    get_merged_versions,
    read_tables,
    get_warehouse_folder,
)

_UPSERT_FUNCTIONS = {
    "flight": merge.upsert_flights,
    "airport_weather": merge.upsert_weather,
}
_MONTH_KEY = ["year", "month"]


def run_refresh(
    tables: Mapping[str, DataFrame],
    batches: Sequence[DataFrame],
    work_dir: str,
    namespace: str,
    scope: AnalysisScope,
    flights_above: int,
) -> DataFrame:
    """Load ``tables``, upsert ``batches`` in order, then build the reports and the delay study.

    Tables are loaded into ``namespace`` and reports into ``<namespace>_reporting``. A rerun in the
    same ``work_dir`` upserts only new API responses and rebuilds only the outputs that depend on
    them or on a changed parameter. Returns the monthly flight report with study coverage counts.
    """
    spark = tables["flight"].sparkSession
    warehouse_db = Namespace(spark, namespace, get_warehouse_folder(work_dir))
    reporting_db = Namespace(
        spark, f"{namespace}_reporting", join_path(work_dir, "reporting")
    )
    study_dir = join_path(work_dir, "delay_study")
    stage_counts = build_stage_counts(spark, study_dir)

    def load_table(table: str) -> int:
        observation = Observation()
        df = tables[table].observe(observation, F.max("id").alias("id"))
        warehouse_db.replace(table, df, PARTITIONING[table])
        return observation.get["id"] or 0

    def refresh_table(table: str) -> int:
        marker_dir = join_path(work_dir, "finished", f"load_{table}")
        max_id = run_once(spark, marker_dir, partial(load_table, table))
        warehouse_db.attach(table, TABLES[table], PARTITIONING[table])
        merged_versions = get_merged_versions(spark, work_dir, table)
        for batch in batches if table in _UPSERT_FUNCTIONS else []:
            _UPSERT_FUNCTIONS[table](
                warehouse_db.read(table), batch, merged_versions, max_id
            )
        return merged_versions.current_version()

    tasks = (partial(refresh_table, table) for table in PARTITIONING)
    table_versions = dict(zip(PARTITIONING, run_concurrently(spark, *tasks)))
    current_tables = dict(
        zip(PARTITIONING, read_tables(spark, work_dir, *PARTITIONING))
    )

    def build_reports() -> None:
        build = partial(
            reporting.build_tables,
            reporting_db,
            current_tables["flight"],
            current_tables["airport_list"],
        )
        run_once(
            spark,
            join_path(work_dir, "finished", "reporting"),
            build,
            table_versions["flight"],
        )
        reporting.register_tables(reporting_db)
        reporting.publish_views(reporting_db)

    def run_study() -> None:
        versions = table_versions["flight"], table_versions["airport_weather"]
        run_delay_study(
            *current_tables.values(),
            study_dir,
            scope,
            flights_above,
            *versions,
            stage_counts,
        )

    run_concurrently(spark, build_reports, run_study)
    return _with_monthly_coverage(reporting_db.read("year_month"), stage_counts)


def _with_monthly_coverage(
    monthly_report: DataFrame, stage_counts: LazyCounts
) -> DataFrame:
    """Add monthly counts of studied flights: total, delayed, with aircraft and with weather."""
    with_aircraft = F.expr("sum(count) FILTER (WHERE manufacture_year IS NOT NULL)")
    study_counts = count_delays(
        stage_counts["aircraft"](),
        *_MONTH_KEY,
        weight="count",
        with_aircraft=with_aircraft,
    )
    # Only flights with a valid date have weather data, so the month can be derived from the date.
    weather_counts = stage_counts["weather"]().filter("weather_month IS NOT NULL")
    monthly_weather = weather_counts.groupBy(
        F.year("weather_month"), F.month("weather_month")
    ).sum("count")
    count_columns = ["studied", "delayed", "with_aircraft", "with_weather"]
    joined = monthly_report
    for counts_df in (
        study_counts.withColumnRenamed("flights", "studied"),
        monthly_weather.toDF(*_MONTH_KEY, count_columns[-1]),
    ):
        joined = lookup(joined, counts_df, _MONTH_KEY, nulls_match=True)
    return joined.select(*monthly_report.columns, *count_columns).fillna(
        0, count_columns
    )
