"""Tests for the command-line interface."""

import datetime as dt
import re

import pytest

from tallyfold.cli import (
    DISPLAY_SORT_ORDER,
    get_all_jobs,
    build_parser,
    sort_for_display,
    main,
)
from tallyfold.flights.jobs import delay_by_calendar
from tallyfold.flights.selection import AnalysisScope
from tallyfold.payroll.jobs import payroll_department_avg
from tests.support import assert_same_rows


def test_help_lists_every_job():
    jobs = get_all_jobs()
    help_text = build_parser(jobs).format_help()
    assert all(name in help_text for name in jobs)


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "result")
    main(
        [
            "payroll_department_avg",
            awkward_dir,
            "--as-of",
            "2001-01-01",
            "--strict",
            "--save",
            path,
        ]
    )
    expected = payroll_department_avg(
        spark, awkward_dir, as_of=dt.date(2001, 1, 1), strict=True
    )
    assert_same_rows(spark.read.parquet(path), expected)


@pytest.mark.usefixtures("spark")
def test_show_prints_result(awkward_dir, capsys):
    main(["report_year_weekday", awkward_dir, "--show", "2"])
    assert "flights_amount" in capsys.readouterr().out


def test_grouped_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    main(
        [
            "delay_by_calendar",
            awkward_dir,
            "--threshold",
            "80",
            "--save",
            str(tmp_path / "r"),
        ]
    )
    expected = delay_by_calendar(spark, awkward_dir, scope=AnalysisScope(threshold=80))
    assert_same_rows(spark.read.parquet(str(tmp_path / "r")), expected)


@pytest.mark.usefixtures("spark")
def test_order_by_sorts_printed_rows(awkward_dir, capsys):
    main(["report_year_weekday", awkward_dir, "--show", "2", "--order-by", "year desc"])
    printed_rows = re.findall(r"\|(\d+) *\|(\d+)", capsys.readouterr().out)
    assert printed_rows == [("2020", "1"), ("2020", "5")]


@pytest.mark.parametrize("name", DISPLAY_SORT_ORDER)
def test_display_sort_columns_exist_in_job_output(spark, empty_dir, name):
    assert sort_for_display(
        get_all_jobs()[name](spark, empty_dir), DISPLAY_SORT_ORDER[name]
    ).columns
