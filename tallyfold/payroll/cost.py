"""Payroll cost per department and calendar year, prorated by day.

Records are split only where the salary, department or year changes, so the work scales with the
number of records rather than days. An employee has at most one assignment per department.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.intervals import resolve_overlaps

FIRST_YEAR = 1985
LAST_YEAR = 2002

# A salary interval's endpoints, plus the year and department assignment boundaries within it.
_SPLIT_POINTS_SQL = """sort_array(array_distinct(filter(
    concat(array(start, stop),
           sequence(trunc(start, 'year'), stop, INTERVAL 1 YEAR),
           coalesce(concat(stays.start, stays.stop), array())),
    day -> day BETWEEN start AND stop)))"""


def compute_cost_by_year(
    salaries: DataFrame, dept_emp: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute distinct ``employees``, ``person_years`` and ``cost`` per year and department.

    Each day is paid once, using the active salary record with the latest start date; a null
    salary counts as zero. The day is split equally among the active department assignments, or
    attributed to a null department if there are none.
    """
    bounds = {
        "start": F.greatest("from_date", F.lit(dt.date(first_year, 1, 1))),
        "stop": F.least("to_date", F.date_add(F.lit(dt.date(last_year, 12, 31)), 1)),
    }

    def clip_to_year_range(history: DataFrame) -> DataFrame:
        return (
            history.filter("from_date < to_date")
            .withColumns(bounds)
            .filter("start < stop")
        )

    salary_intervals = resolve_overlaps(
        clip_to_year_range(salaries), "emp_no", "salary", priority="from_date"
    )
    assignment = F.struct("start", "stop", "dept_name")
    assignments = (
        clip_to_year_range(dept_emp)
        .groupBy("emp_no")
        .agg(F.collect_list(assignment).alias("stays"))
    )
    with_split_points = salary_intervals.join(assignments, "emp_no", "left").withColumn(
        "cuts", F.expr(_SPLIT_POINTS_SQL)
    )
    segments = with_split_points.selectExpr(
        "emp_no", "salary", "stays", "cuts", "posexplode(cuts) AS (n, day)"
    )
    segments = segments.filter("n + 1 < size(cuts)").selectExpr(
        "emp_no",
        "salary",
        "year(day) AS year",
        "datediff(cuts[n + 1], day) / dayofyear(make_date(year(day), 12, 31)) AS years",
        "filter(stays, stay -> stay.start <= day AND day < stay.stop).dept_name AS departments",
    )
    allocations = segments.selectExpr(
        "emp_no",
        "salary",
        "year",
        "years / greatest(size(departments), 1) AS years",
        "explode_outer(departments) AS dept_name",
    )
    return allocations.groupBy("year", "dept_name").agg(
        F.count_distinct("emp_no").alias("employees"),
        F.sum("years").alias("person_years"),
        F.expr("sum(years * coalesce(salary, 0)) AS cost"),
    )
