"""Payroll jobs. Each reads its input tables from ``data_dir`` and returns a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a new folder in the shared folder.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.dates import last_day_of_month
from tallyfold.payroll import cost, history, report
from tallyfold.payroll.report import REPORT_DATE, REPORT_TABLE
from tallyfold.sources.catalog import Namespace
from tallyfold.sources.folders import join_path, resolve_output_folder, make_unique_name
from tallyfold.sources.tables import read_table, read_tables


def _read_history_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "salaries", "dept_emp")


def payroll_current_salary(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Return each employee's first salary record ending after ``as_of``."""
    return history.get_current_salaries(read_table(spark, data_dir, "salaries"), as_of)


def salary_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and invalid date ranges in the salary history."""
    return history.find_history_issues(read_table(spark, data_dir, "salaries"))


def payroll_department_avg(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = REPORT_DATE,
    strict: bool = False,
) -> DataFrame:
    """Compute headcount and mean salary per department, the baseline for the pay report."""
    totals = report.compute_staff_totals(
        *_read_history_tables(spark, data_dir), as_of, strict
    )
    return report.compute_department_averages(totals)


def payroll_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = REPORT_DATE,
    strict: bool = False,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Write the pay report for ``as_of`` to the report table, overwriting only that month."""
    totals = report.compute_staff_totals(
        *_read_history_tables(spark, data_dir), as_of, strict
    )
    report_df = report.build_pay_report(totals, as_of)
    payroll_db = Namespace(
        spark,
        namespace or make_unique_name("payroll"),
        resolve_output_folder(spark, output_dir),
    )
    month_end = last_day_of_month(as_of)
    payroll_db.replace_date(REPORT_TABLE, report_df, "report_date", month_end)
    return (
        payroll_db.read(REPORT_TABLE)
        .filter(F.col("report_date") == month_end)
        .select(report_df.columns)
    )


def payroll_employed_report(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Report pay by gender and department for employees active on ``as_of``. Writes no output."""
    totals = report.compute_staff_totals(
        *_read_history_tables(spark, data_dir), as_of, strict=True
    )
    return report.build_pay_report(totals, as_of).drop(
        "report_date", "report_generation_date"
    )


def payroll_monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first: dt.date = report.FIRST_MONTH_END,
    last: dt.date = report.LAST_MONTH_END,
    replace: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the report for each month end in a range, counting employees active on that day."""
    path = join_path(resolve_output_folder(spark, output_dir), "monthly_report")
    return report.backfill(
        *_read_history_tables(spark, data_dir), path, first, last, replace
    )


def payroll_cost_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    first: int = cost.FIRST_YEAR,
    last: int = cost.LAST_YEAR,
) -> DataFrame:
    """Compute payroll cost per department and year, prorating every change by day."""
    return cost.compute_cost_by_year(
        *_read_history_tables(spark, data_dir), first, last
    )
