"""Test that physical plans scale to large tables: scan counts, pushdown and join strategies."""

import datetime as dt
import re

import pytest

from tallyfold.cli import get_all_jobs
from tests.support import get_executed_plan

JOBS = get_all_jobs()


def find_flight_scans(plan):
    return re.findall(r"FileScan parquet \[[^\]]*cancelled[^\]]*\]", plan)


@pytest.mark.parametrize(
    "name",
    [
        "report_route_reliability",
        "delay_histograms",
        "delay_by_calendar",
        "delay_by_manufacture_year",
        "route_delay_extremes",
        "airport_traffic",
        "approx_distinct_aircraft",
    ],
)
def test_flights_are_scanned_once(spark, sample_dir, name):
    assert len(find_flight_scans(get_executed_plan(JOBS[name](spark, sample_dir)))) == 1


def test_predicate_pushdown_and_column_pruning(spark, configure, sample_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(JOBS["delay_by_distance_bin"](spark, sample_dir))
    for pushed_filter in (
        "EqualTo(cancelled,0.0)",
        "LessThanOrEqual(distance,2475.0)",
        "EqualTo(year,2020)",
    ):
        assert pushed_filter in plan
    assert re.findall(r"(\w+)#", find_flight_scans(plan)[0]) == [
        "dep_delay_new",
        "cancelled",
        "distance",
        "year",
    ]


def test_worst_delays_apply_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(JOBS["worst_delays_per_airport"](spark, sample_dir))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


@pytest.mark.parametrize(
    "name", ["flights_airport_weather_stage", "clients_screen", "revenue_share"]
)
def test_large_tables_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, as_if_large, sample_dir, name
):
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


@pytest.mark.parametrize("name", ["offers_team_cost", "offers_salary_histogram"])
def test_pages_are_parsed_once(spark, sample_dir, name):
    assert get_executed_plan(JOBS[name](spark, sample_dir)).count("MapInArrow") == 1


@pytest.mark.parametrize("name", ["offers_team_cost", "offers_full_team_cities"])
def test_job_and_run_date_filters_are_pushed_down_to_page_scan(
    spark, configure, sample_dir, name
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        JOBS[name](spark, sample_dir, run_date=dt.date(2023, 5, 5))
    )
    assert re.search(r"PushedFilters: \[.*In\(job, \[data analyst", plan)
    assert "EqualTo(run_date,2023-05-05)" in plan
