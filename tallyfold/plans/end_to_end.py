"""Flights pipeline: landed API responses to raw files, typed tables and the reporting schema."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.concurrency import run_concurrently
from tallyfold.flights import ingest, reporting, warehouse
from tallyfold.operators.joins import with_match_flag
from tallyfold.plans.steps import run_once
from tallyfold.schemas import TABLES
from tallyfold.sources.catalog import Namespace
from tallyfold.sources.folders import join_path
from tallyfold.sources.tables import get_warehouse_folder


def run_flights_pipeline(
    responses: DataFrame, work_dir: str, namespace: str
) -> DataFrame:
    """Run the ingest, load and reporting steps, and return monthly flight coverage metrics.

    Typed tables are written to ``namespace`` and reports to ``<namespace>_reporting``. A rerun in
    the same ``work_dir`` skips completed steps, even in a session with an empty catalog.
    """
    spark = responses.sparkSession
    warehouse_db = Namespace(spark, namespace, get_warehouse_folder(work_dir))
    reporting_db = Namespace(
        spark, f"{namespace}_reporting", join_path(work_dir, "reporting")
    )

    def run_step(name: str, action: Callable[..., object], *args: object) -> None:
        run_once(spark, join_path(work_dir, "finished", name), partial(action, *args))

    def ingest_and_load(table: str) -> None:
        if table == "airport_list":
            run_step(f"ingest_{table}", ingest.ingest_airports, responses, work_dir)
        else:
            run_step(
                f"ingest_{table}", ingest.ingest_records, responses, table, work_dir
            )
        run_step(
            f"load_{table}",
            warehouse.load_table,
            warehouse_db,
            table,
            ingest.get_raw_path(work_dir, table),
        )
        warehouse_db.attach(table, TABLES[table], warehouse.PARTITIONING[table])

    run_concurrently(
        spark, *(partial(ingest_and_load, table) for table in warehouse.PARTITIONING)
    )

    flight, aircraft, airport_list = map(
        warehouse_db.read, ("flight", "aircraft", "airport_list")
    )
    run_step("reporting", reporting.build_tables, reporting_db, flight, airport_list)
    reporting.register_tables(reporting_db)
    reporting.publish_views(reporting_db)
    return compute_monthly_coverage(
        reporting_db.read("flown_flights"), aircraft, airport_list
    )


def compute_monthly_coverage(
    flights: DataFrame, aircraft: DataFrame, airport_list: DataFrame
) -> DataFrame:
    """Compute monthly flagged-flight counts, reliability, and origin and aircraft match counts."""
    airport_ids = airport_list.select("origin_airport_id")
    tail_numbers = aircraft.select("tail_num")
    flights = with_match_flag(
        flights, "origin_airport_id", airport_ids, "origin_listed"
    )
    flights = with_match_flag(flights, "tail_num", tail_numbers, "tail_listed")
    counts = reporting.count_flagged_flights(
        flights, "year", "month", "origin_listed", "tail_listed"
    )
    return counts.groupBy("year", "month").agg(
        F.expr("sum(cnt) AS flights_amount"),
        F.expr(f"{reporting.RELIABILITY_SQL} AS reliability"),
        F.expr("sum(if(origin_listed, cnt, 0)) AS with_origin"),
        F.expr("sum(if(tail_listed, cnt, 0)) AS with_aircraft"),
    )
