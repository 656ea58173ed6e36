"""Tests that study pipeline outputs match the individual jobs' results, even after a restart."""

import datetime as dt
import json

import pytest

from tallyfold.cli import get_all_jobs
from tallyfold.definitions import load_sql_definitions
from tallyfold.flights import delays, reporting
from tallyfold.flights.selection import AnalysisScope
from tallyfold.plans import jobs
from tallyfold.sources.folders import COMPLETION_MARKER, make_unique_name
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, collect_dicts, query, write_tables


class SimulatedFailure(Exception):
    pass


def stop(*_arguments):
    raise SimulatedFailure


def assert_stores_every_result(spark, row_counts, data_dir, output_dir):
    definitions = load_sql_definitions()
    for job_name, row_count in row_counts:
        output_df = spark.read.parquet(str(output_dir / job_name))
        assert output_df.count() == row_count
        if job_name not in definitions:
            assert_same_rows(output_df, get_all_jobs()[job_name](spark, data_dir))
            continue
        expected = query(data_dir, definitions[job_name])
        assert_same_rows(
            output_df.select(*expected[0]) if expected else output_df, expected
        )


def list_part_files(directory):
    return set(directory.rglob("part-*"))


def test_delay_study_resumes_after_failure(spark, awkward_dir, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(delays, "delay_histograms", stop)
        jobs.delay_study_run(spark, awkward_dir, output_dir=str(tmp_path))
    completed_files = list_part_files(tmp_path / "flights_clean_stage")
    # Simulate a partially written output.
    (tmp_path / "route_traffic" / COMPLETION_MARKER).unlink()
    (tmp_path / "route_traffic" / "part-half.parquet").write_text("cut off")

    row_counts = jobs.delay_study_run(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).collect()
    assert len(row_counts) == 17
    assert list_part_files(tmp_path / "flights_clean_stage") == completed_files
    assert_stores_every_result(spark, row_counts, awkward_dir, tmp_path)


def test_delay_study_handles_empty_input(spark, empty_dir, tmp_path):
    row_counts = jobs.delay_study_run(
        spark, empty_dir, output_dir=str(tmp_path)
    ).collect()
    assert_stores_every_result(spark, row_counts, empty_dir, tmp_path)


def test_loan_study_overwrites_previous_outputs(
    spark, empty_dir, awkward_dir, tmp_path
):
    for data_dir, expected_unbalanced in ((awkward_dir, 2), (empty_dir, 0)):
        row_counts = jobs.loan_study_run(
            spark, data_dir, output_dir=str(tmp_path)
        ).collect()
        assert len(row_counts) == 10
        assert_stores_every_result(spark, row_counts, data_dir, tmp_path)
        report = json.loads((tmp_path / "reports" / "control_total.json").read_text())
        assert len(report["unbalanced"]) == expected_unbalanced


def test_refresh_recomputes_only_stale_outputs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables()
    output_dir = tmp_path / "out"
    tables["api_replies"] = [
        r for r in tables["api_replies"] if r["endpoint"] != "weather"
    ]

    def refresh_and_track_writes(data_dir, **options):
        existing_files = list_part_files(output_dir)
        result_df = jobs.flights_refresh_run(
            spark, data_dir, output_dir=str(output_dir), **options
        )
        new_paths = (
            path.relative_to(output_dir).parts
            for path in list_part_files(output_dir) - existing_files
        )
        return collect_dicts(result_df), {
            parts[parts[0] == "delay_study"] for parts in new_paths
        }

    no_weather_dir = write_tables(tmp_path / "in", **tables)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(delays, "delay_histograms", stop)
        refresh_and_track_writes(no_weather_dir)
    assert refresh_and_track_writes(no_weather_dir)[1] == {"delay_histograms"}

    rows, recomputed = refresh_and_track_writes(
        awkward_dir, cut=dt.date(2000, 1, 1), flights_above=3
    )
    assert_same_rows(
        rows, query(awkward_dir, load_sql_definitions()["flights_refresh_run"])
    )
    assert recomputed == {
        "airport_weather_versions",
        "flights_airport_weather_stage",
        "temperature_stats",
        "delay_by_temperature",
        "route_delay_extremes",
    }
    high_threshold_rows, recomputed = refresh_and_track_writes(
        awkward_dir, scope=AnalysisScope(threshold=100)
    )
    assert len(recomputed) == 16 and "reporting" not in recomputed
    assert sum(row["delayed"] for row in high_threshold_rows) < sum(
        row["delayed"] for row in rows
    )
