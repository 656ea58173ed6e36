"""Salary history queries. Records are effective from ``from_date`` until ``to_date`` (exclusive).

An employee has at most one record per start date, which bounds the size of each window partition.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.joins import as_of_snapshot


def get_current_salaries(salaries: DataFrame, as_of: dt.date) -> DataFrame:
    """Return each employee's first record ending after ``as_of``, with a ``started`` flag."""
    started = (F.col("from_date") <= as_of).alias("started")
    current = as_of_snapshot(salaries, "emp_no", "to_date", as_of)
    return current.select("emp_no", "from_date", "to_date", "salary", started)


def filter_effective_on(history: DataFrame, date: dt.date) -> DataFrame:
    """Return the records that are effective on ``date``."""
    return history.filter((F.col("from_date") <= date) & (F.col("to_date") > date))


def find_history_issues(salaries: DataFrame) -> DataFrame:
    """Find records that are ``invalid``, follow a ``gap`` or ``overlap`` an earlier valid one."""
    is_valid = F.expr("coalesce(to_date > from_date, false)")
    employee_window = Window.partitionBy("emp_no").orderBy("from_date")
    preceding_rows = employee_window.rowsBetween(Window.unboundedPreceding, -1)
    covered_until = F.when(
        is_valid, F.max(F.when(is_valid, F.col("to_date"))).over(preceding_rows)
    )
    problem = (
        F.when(~is_valid, "invalid")
        .when(F.expr("covered_until < from_date"), "gap")
        .when(F.expr("covered_until > from_date"), "overlap")
    )
    flagged = salaries.withColumn("covered_until", covered_until).withColumn(
        "problem", problem
    )
    return flagged.filter("problem IS NOT NULL").select(
        "emp_no", "from_date", "to_date", "problem", "covered_until"
    )
