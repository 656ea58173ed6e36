"""Test jobs on small input tables against hand-calculated expected results."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tallyfold.cli import get_all_jobs
from tests.support import collect_sorted_tuples, write_tables

FLOWN_FLIGHT = {"year": 2019, "month": 3, "day_of_month": 1, "cancelled": 0.0}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, tables, **options):
        return collect_sorted_tuples(
            get_all_jobs()[name](spark, write_tables(tmp_path, **tables), **options)
        )

    return run_job


def rows(names, *values, **defaults):
    """Build row dicts from space-separated column names, with defaults and a 1-based id."""
    return [
        defaults | {"id": n} | dict(zip(names.split(), row))
        for n, row in enumerate(values, 1)
    ]


def day(text):
    return dt.date.fromisoformat(text)


def approx_rows(*expected):
    return [pytest.approx(row) for row in expected]


def test_delay_chains(run):
    flights = rows(
        "crs_dep_time origin_airport_id dest_airport_id dep_delay_new",
        *[(600, 1, 2, 20.0), (800, 2, 3, 0.0), (800, 2, 3, 30.0), (1000, 3, 4, 15.0)],
        *[
            (1200, 4, 5, 40.0),
            (1400, 6, 7, 50.0),
            (1600, 7, 8, 60.0),
            (1800, 8, 9, 70.0),
        ],
        tail_num="N1",
        **FLOWN_FLIGHT,
    )
    assert run("delay_chains", {"flight": flights}) == [
        (1, "N1", day("2019-03-01"), 1, 3, 2, 50),
        (6, "N1", day("2019-03-01"), 6, 9, 3, 180),
    ]


def test_airport_month_scorecard(run):
    flights = rows(
        "origin_airport_id dest_airport_id dep_delay_new cancelled",
        *[(1, 2, 0.0, 0.0), (1, 3, 20.0, 0.0), (1, 3, 99.0, 1.0), (2, None, 40.0, 0.0)],
        **FLOWN_FLIGHT,
    )
    airports = rows("origin_airport_id display_airport_name", (1, "Old"), (1, "New"))
    assert run(
        "airport_month_scorecard", {"flight": flights, "airport_list": airports}
    ) == approx_rows(
        (2019, 3, 1, "New", 3, 1, 2, 75, 1, 10, 19, 50),
        (2019, 3, 2, None, 1, 0, 0, 25, 2, 40, 40, 200),
    )


def test_flights_percentile_trim(run):
    values = [
        ("A", 100.0, 0.0),
        ("A", 200.0, 10.0),
        ("B", 1200.0, 10.0),
        ("B", None, None),
    ]
    flights = rows("op_unique_carrier distance dep_delay_new", *values, **FLOWN_FLIGHT)
    assert run("flights_percentile_trim", {"flight": flights}) == approx_rows(
        ("dep_delay", "A", 10, 2, 0, 0, 5),
        ("dep_delay", "B", 10, 1, 0, 1, 10),
        ("distance", "A", 1100, 2, 0, 0, 150),
        ("distance", "B", 1100, 0, 1, 1, None),
    )


def test_flight_duplicates(run):
    values = [
        (7, None),
        (8, 1.0),
        (7, float("nan")),
        (7, 5.0),
        (None, 1.0),
        (None, 1.0),
    ]
    defaults = FLOWN_FLIGHT | {"op_unique_carrier": "A", "origin_airport_id": 1}
    flights = rows("op_carrier_fl_num dep_delay_new", *values, **defaults)
    assert run("flight_duplicates", {"flight": flights}) == [
        (3, 1, 2, True),
        (4, 1, 3, False),
    ]


def test_weather_upsert(run):
    existing_rows = [
        ("2019-03-07", 1.0),
        ("2019-03-08", 2.0),
        ("2019-3-8", 3.0),
        ("2019-02-30", 4.0),
    ]
    downloads = [[("2019-3-7", 5.0), ("2019-03-09", 6.0)], [("2019-03-07", 7.0)]]
    bodies = (
        json.dumps(
            [{"STATION": "S", "DATE": date, "TMAX": tmax} for date, tmax in records]
        )
        for records in downloads
    )
    responses = zip([1, 2], [dt.datetime(2023, 6, 2), dt.datetime(2023, 6, 1)], bodies)
    tables = {
        "airport_weather": rows("date tmax", *existing_rows, station="S", name="OLD"),
        "api_replies": rows(
            "reply_id fetched_at body", *responses, endpoint="weather", status=200
        ),
    }
    assert run("weather_upsert", tables) == [
        ("S", day("2019-03-07"), None, None, None, None, 5, None, "updated"),
        ("S", day("2019-03-08"), "OLD", None, None, None, 3, None, "kept"),
        ("S", day("2019-03-09"), None, None, None, None, 6, None, "inserted"),
    ]


def test_arrival_delay_causes(run):
    values = [
        (30.0, 10.0, -5.0),
        (15.0, 15.0, 5.0),
        (14.0, 14.0, 0.0),
        (float("nan"), 9.0, 9.0),
    ]
    flights = rows(
        "arr_delay_new carrier_delay nas_delay",
        *values,
        op_unique_carrier="NA",
        **FLOWN_FLIGHT,
    )
    assert [row[3:] for row in run("arrival_delay_causes", {"flight": flights})] == [
        ("carrier", 2, 25, 50),
        ("late_aircraft", 0, 0, 0),
        ("nas", 1, 5, 10),
        ("security", 0, 0, 0),
        ("unexplained", 1, 20, 40),
        ("weather", 0, 0, 0),
    ]


def test_weather_gaps(run):
    tables = {
        "airport_list": rows("origin_airport_id name", (1, "A"), (2, "A"), (2, "a")),
        "airport_weather": rows(
            "date", ["2019-3-2"], ["2019-03-02"], ["2019-03-05"], name="A"
        ),
        "flight": rows(
            "day_of_month", [2], [3], [4], [4], origin_airport_id=1, **FLOWN_FLIGHT
        ),
    }
    assert run(
        "weather_gaps", tables, first=day("2019-03-01"), last=day("2019-03-05")
    ) == [
        (1, day("2019-03-01"), day("2019-03-01"), 1, 0),
        (1, day("2019-03-03"), day("2019-03-04"), 2, 3),
        (2, day("2019-03-01"), day("2019-03-05"), 5, 0),
    ]


def test_salary_history_check(run):
    def year_start(year):
        return dt.date(year, 1, 1)

    periods = [(1990, 1995), (1991, 1992), (1993, 1993), (1995, 1996), (1997, 1998)]
    salaries = [(1, 100, year_start(start), year_start(end)) for start, end in periods]
    assert run("salary_history_check", {"salaries": salaries}) == [
        (1, year_start(1991), year_start(1992), "overlap", year_start(1995)),
        (1, year_start(1993), year_start(1993), "invalid", None),
        (1, year_start(1997), year_start(1998), "gap", year_start(1996)),
    ]


def test_payroll_cost_by_year(run):
    salaries = [
        (1, 365 * 366, day("1999-12-30"), day("2000-01-05")),
        (1, 366 * 1000, day("2000-01-02"), day("2000-01-04")),
    ]
    dept_assignments = rows(
        "dept_name from_date to_date",
        ("A", day("1999-12-31"), day("2000-01-04")),
        ("B", day("2000-01-03"), day("9999-01-01")),
        emp_no=1,
    )
    tables = {"salaries": salaries, "dept_emp": dept_assignments}
    assert run("payroll_cost_by_year", tables) == approx_rows(
        (1999, None, 1, 1 / 365, 366),
        (1999, "A", 1, 1 / 365, 366),
        (2000, "A", 1, 2.5 / 366, 365 + 1000 + 500),
        (2000, "B", 1, 1.5 / 366, 500 + 365),
    )


def test_loans_rollup(run):
    values = [
        ("1998-01-05", 10),
        ("1998-01-20", None),
        ("1998-02-01", 20),
        ("1998-04-01", 60),
    ]
    loans = [
        {"date": day(date), "amount": amount and Decimal(amount)}
        for date, amount in values
    ]
    assert run("loans_rollup", {"loan": loans}) == [
        *[
            (0, 1998, 1, 1, 2, 10, 10),
            (0, 1998, 1, 2, 1, 20, 20),
            (0, 1998, 2, 4, 1, 60, 60),
        ],
        *[(1, 1998, 1, None, 3, 15, 30), (1, 1998, 2, None, 1, 60, 60)],
        *[(2, 1998, None, None, 4, 30, 90), (3, None, None, None, 4, 30, 90)],
    ]


def test_clients_screen_with_custom_thresholds(run):
    tables = {
        "loan": rows(
            "account_id", [1], [1], [2], amount=Decimal(60), payments=Decimal(10)
        ),
        "disp": rows("client_id account_id", (1, 1), (2, 2), (3, 1)),
        "bank_client": rows(
            "client_id birth_date",
            *[(1, day("1981-01-01")), (2, day("1981-01-01")), (3, day("1980-12-31"))],
        ),
    }
    thresholds = {"born_after": 1980, "loans_above": 1, "balance_above": 99}
    assert run("clients_screen", tables, **thresholds) == [(1, 2, 100)]


def test_revenue_concentration_curve(run):
    actors = list(enumerate([Decimal(30), None, Decimal(150), Decimal(20)]))
    curve = run("revenue_concentration_curve", {"actor_analytics": actors})
    assert [curve[percent - 1] for percent in (24, 25, 74, 75, 100)] == [
        (24, 0, 0, 0),
        (25, 1, 150, 75),
        (74, 2, 180, 90),
        (75, 3, 200, 100),
        (100, 4, 200, 100),
    ]
