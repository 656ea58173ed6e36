"""Test the persisted payroll reports and the monthly backfill."""

import datetime as dt
import shutil

import pytest

from tallyfold.definitions import load_sql_definitions
from tallyfold.payroll import jobs, report
from tallyfold.sources.folders import make_unique_name
from tallyfold.sources.tables import read_tables
from tests.support import assert_same_rows, collect_dicts, query, collect_sorted_tuples

OCTOBER_END = dt.date(2000, 10, 31)
MARCH_END = dt.date(2001, 3, 31)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_payroll_report_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    start_time = dt.datetime.now()
    rows = collect_dicts(jobs.payroll_report(spark, data_dir))
    timestamps = {row.pop("report_generation_date") for row in rows}
    assert len(timestamps) <= 1 and all(
        start_time <= ts <= dt.datetime.now() for ts in timestamps
    )
    assert_same_rows(
        rows, query(data_dir, load_sql_definitions()["payroll_report_without_run_time"])
    )


def test_generation_timestamp_can_be_overridden(spark, awkward_dir):
    totals_df = report.compute_staff_totals(
        *read_tables(spark, awkward_dir, "salaries", "dept_emp"), OCTOBER_END
    )
    now = dt.datetime(2023, 6, 4, 12)
    assert (
        report.build_pay_report(totals_df, OCTOBER_END, now)
        .first()
        .report_generation_date
        == now
    )


def test_rerun_overwrites_only_target_month(spark, awkward_dir, tmp_path):
    def run_report(**options):
        # A new namespace simulates a new session with an empty catalog.
        namespace = make_unique_name("payroll")
        report_df = jobs.payroll_report(
            spark, awkward_dir, output_dir=str(tmp_path), namespace=namespace, **options
        )
        return collect_dicts(report_df), spark.table(f"{namespace}.payment_report")

    run_report()
    march_rows, _ = run_report(as_of=MARCH_END)
    october_rows, stored_df = run_report(as_of=OCTOBER_END, strict=True)
    assert march_rows and october_rows
    assert_same_rows(stored_df, march_rows + october_rows)


def test_strict_report_matches_single_month_backfill(spark, awkward_dir):
    strict_df = jobs.payroll_report(spark, awkward_dir, as_of=OCTOBER_END, strict=True)
    backfill_df = jobs.payroll_monthly_backfill(
        spark, awkward_dir, first=dt.date(2000, 10, 2), last=dt.date(2000, 11, 29)
    )
    assert not backfill_df.isEmpty()
    assert_same_rows(strict_df.drop("report_generation_date"), backfill_df)


def test_resumed_backfill_writes_only_missing_partitions(spark, awkward_dir, tmp_path):
    jobs.payroll_monthly_backfill(
        spark, awkward_dir, last=MARCH_END, output_dir=str(tmp_path)
    )
    shutil.rmtree(tmp_path / "monthly_report" / f"report_date={OCTOBER_END}")
    existing_files = set(tmp_path.rglob("part-*"))
    resumed_df = jobs.payroll_monthly_backfill(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    assert existing_files < set(tmp_path.rglob("part-*"))
    assert collect_sorted_tuples(resumed_df) == collect_sorted_tuples(
        jobs.payroll_monthly_backfill(spark, awkward_dir)
    )


def test_backfill_can_overwrite_single_partition(
    spark, awkward_dir, sample_dir, tmp_path
):
    def run_backfill(data_dir, start_date, **options):
        return collect_dicts(
            jobs.payroll_monthly_backfill(
                spark, data_dir, first=start_date, last=MARCH_END, **options
            )
        )

    initial_rows = run_backfill(awkward_dir, OCTOBER_END, output_dir=str(tmp_path))
    run_backfill(sample_dir, MARCH_END, replace=True, output_dir=str(tmp_path))
    unchanged_rows = [row for row in initial_rows if row["report_date"] != MARCH_END]
    stored_df = spark.read.parquet(str(tmp_path / "monthly_report"))
    assert_same_rows(stored_df, unchanged_rows + run_backfill(sample_dir, MARCH_END))
