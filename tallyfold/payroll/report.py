"""Pay report: mean salary and headcount by gender and department."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.dates import (
    month_number_to_last_day,
    month_number,
    run_timestamp,
)
from tallyfold.operators.aggregates import pct_of_parent_mean, sum_columns
from tallyfold.operators.intervals import (
    intersect_intervals,
    resolve_overlaps,
    aggregate_per_step,
)
from tallyfold.operators.joins import lookup
from tallyfold.payroll.history import get_current_salaries, filter_effective_on
from tallyfold.sources.folders import list_partition_values
from tallyfold.sources.parquet import overwrite_partitions

# Default report date, output table name and default date range for the monthly reports.
REPORT_DATE = dt.date(2000, 10, 11)
REPORT_TABLE = "payment_report"
FIRST_MONTH_END = dt.date(1985, 1, 31)
LAST_MONTH_END = dt.date(2002, 12, 31)

GROUP_COLUMNS = ("gender", "dept_name")
# Salaries are cast to this type before summing to avoid overflow and loss of precision.
SALARY_DECIMAL_TYPE = "decimal(19,0)"


def _filter_named_departments(dept_emp: DataFrame) -> DataFrame:
    return dept_emp.filter("dept_name IS NOT NULL")


def compute_staff_totals(
    salaries: DataFrame, dept_emp: DataFrame, as_of: dt.date, strict: bool = False
) -> DataFrame:
    """Aggregate salaries by gender and department.

    Returns the row ``count``, the non-null salary count (``known``) and the salary sum (``pay``).

    By default, every employee with a salary record ending after ``as_of``, including later hires,
    is counted in every department they are ever assigned to. With ``strict``, only the salaries
    and department assignments effective on ``as_of`` are counted.
    """
    if strict:
        effective_by_employee = filter_effective_on(salaries, as_of).groupBy("emp_no")
        current_salaries = effective_by_employee.agg(
            F.max_by("salary", "from_date").alias("salary")
        )
        dept_emp = filter_effective_on(dept_emp, as_of)
    else:
        current_salaries = get_current_salaries(salaries, as_of)
    employee_totals = current_salaries.groupBy("emp_no").agg(
        F.count("*").alias("count"),
        F.count("salary").alias("known"),
        F.sum(F.col("salary").cast(SALARY_DECIMAL_TYPE)).alias("pay"),
    )
    assignments = lookup(
        _filter_named_departments(dept_emp), employee_totals, ["emp_no"], "inner"
    )
    return assignments.groupBy(*GROUP_COLUMNS).agg(
        *sum_columns("count", "known", "pay")
    )


def _compute_report_metrics(totals: DataFrame, *period_columns: str) -> DataFrame:
    """Derive the report columns from each group's ``count``, ``known`` and ``pay`` totals."""
    return totals.select(
        *period_columns,
        *GROUP_COLUMNS,
        F.expr("try_divide(double(pay), known) AS avg_salary"),
        F.col("count").alias("amount"),
        pct_of_parent_mean("pay", "known", [*period_columns, "dept_name"]).alias(
            "diff"
        ),
    )


def compute_department_averages(totals: DataFrame) -> DataFrame:
    """Compute headcount and mean salary per department from :func:`compute_staff_totals`."""
    return totals.groupBy("dept_name").agg(
        F.sum("count").alias("amount"),
        F.expr("try_divide(double(sum(pay)), sum(known)) AS avg_salary"),
    )


def build_pay_report(
    totals: DataFrame, as_of: dt.date, now: dt.datetime | None = None
) -> DataFrame:
    """Build the report from :func:`compute_staff_totals`, dated at the month end of ``as_of``.

    ``diff`` is a group's mean salary as a percentage of its department's.
    """
    date_columns = {
        "report_date": F.last_day(F.lit(as_of)),
        "report_generation_date": run_timestamp(now),
    }
    return _compute_report_metrics(totals).withColumns(date_columns)


def build_monthly_reports(
    salaries: DataFrame, dept_emp: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Build the strict report for every month end from ``first`` to ``last`` in a single pass.

    Records are converted to month intervals. Only the months in which a group's totals change are
    shuffled, instead of one row per employee and month.
    """

    def to_month_intervals(history: DataFrame) -> DataFrame:
        bounds = {
            "start": month_number(F.greatest("from_date", F.lit(first))),
            "stop": month_number(F.least("to_date", F.date_add(F.lit(last), 1))),
        }
        return (
            history.filter("from_date < to_date")
            .withColumns(bounds)
            .filter("start < stop")
        )

    salary_intervals = resolve_overlaps(
        to_month_intervals(salaries), "emp_no", "salary", priority="from_date"
    )
    assignments = to_month_intervals(_filter_named_departments(dept_emp)).select(
        "emp_no", *GROUP_COLUMNS, "start", "stop"
    )
    measures = {
        "known": F.expr("int(salary IS NOT NULL)"),
        "pay": F.expr("coalesce(salary, 0)").cast(SALARY_DECIMAL_TYPE),
    }
    employment_intervals = intersect_intervals(
        salary_intervals, assignments, "emp_no"
    ).withColumns(measures)
    monthly_totals = aggregate_per_step(
        employment_intervals, GROUP_COLUMNS, list(measures)
    )
    return _compute_report_metrics(
        monthly_totals.withColumn(
            "report_date", month_number_to_last_day(F.col("step"))
        ),
        "report_date",
    )


def backfill(
    salaries: DataFrame,
    dept_emp: DataFrame,
    path: str,
    first: dt.date,
    last: dt.date,
    replace: bool = False,
) -> DataFrame:
    """Write the missing monthly partitions to ``path`` and return all rows in the date range.

    A partition becomes visible only once fully written, so a restart writes only the remaining
    ones. With ``replace``, existing partitions in the range are overwritten too.
    """
    existing_partitions = (
        []
        if replace
        else list_partition_values(salaries.sparkSession, path, "report_date")
    )
    reports = build_monthly_reports(salaries, dept_emp, first, last)
    missing_reports = reports.filter(
        ~F.col("report_date").cast("string").isin(existing_partitions)
    )
    table = overwrite_partitions(missing_reports, path, "report_date")
    return table.filter(F.col("report_date").between(first, last))
