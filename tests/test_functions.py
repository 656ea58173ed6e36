"""Test column expressions against hand-computed values and NumPy, pandas and datetime."""

import datetime as dt
import itertools
import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyfold.functions import dates
from tallyfold.functions.bins import Bins
from tallyfold.functions.numbers import half_up_sql, percent_of, round_half_even
from tallyfold.functions.text import isin_ignore_case, parse_money_range, recode
from tests.support import make_df

FRACTIONS = [(k, n) for n in range(1, 201) for k in range(n + 1)]


def evaluate(spark, expression, values, data_type):
    df = make_df(spark, [(value,) for value in values], x=data_type)
    return [row[0] for row in df.select(expression).collect()]


def test_half_even_rounding_matches_numpy(spark):
    ratios = [k / n for k, n in FRACTIONS]
    actual = evaluate(spark, round_half_even(F.col("x"), 2), ratios, "double")
    assert actual == list(np.round(ratios, 2))


def test_half_up_rounding_is_exact(spark):
    df = make_df(spark, [*FRACTIONS, (0, 0)], k="bigint", n="bigint")
    rounded = [row[0] for row in df.selectExpr(half_up_sql("100 * k", "n")).collect()]
    assert rounded == [
        *(math.floor(Fraction(100 * k, n) + Fraction(1, 2)) for k, n in FRACTIONS),
        None,
    ]


def test_percent_of_returns_null_for_zero_or_null_denominator(spark):
    actual = evaluate(spark, percent_of(F.lit(1), F.col("x")), [4, 0, None], "int")
    assert actual == [25, None, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_from_parts_returns_null_for_invalid_dates(
    spark, configure, tmp_path, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    years = [None, -1, 1900, 2019, 2020, 2**40]
    months = [None, 0, 2, 4, 12, 13]
    parts = list(
        itertools.product(years, months, [None, 0, 1, 29, 30, 31, 32, -(2**40)])
    )

    def get_expected_date(year, month, day):
        try:
            return dt.date(year, month, day)
        except (TypeError, ValueError, OverflowError):
            return None

    make_df(spark, parts, y="bigint", m="bigint", d="bigint").write.parquet(
        str(tmp_path / "parts")
    )
    date_col = dates.date_from_parts(F.col("y"), F.col("m"), F.col("d"))
    for *inputs, actual in (
        spark.read.parquet(str(tmp_path / "parts")).select("*", date_col).collect()
    ):
        assert actual == get_expected_date(*inputs)


def test_parse_date_accepts_only_year_month_day(spark):
    invalid = [
        "2019-02-29",
        "2019",
        "2019-03",
        " 2019-03-07",
        "2019-03-07\n",
        "2019-03-07T00",
        "",
        None,
    ]
    parsed = evaluate(
        spark,
        dates.parse_date(F.col("x")),
        ["2019-03-07", "2019-3-7", *invalid],
        "string",
    )
    assert parsed == [dt.date(2019, 3, 7)] * 2 + [None] * len(invalid)


def test_add_years_clamps_leap_day_to_month_end(spark):
    actual = evaluate(
        spark, dates.add_years(F.col("x"), 3), [dt.date(1996, 2, 29)], "date"
    )
    assert actual == [dt.date(1999, 2, 28)]


def test_month_number_converts_to_last_day_of_month(spark):
    days = [dt.date(1969, 12, 1), dt.date(2000, 2, 10), dt.date(9999, 1, 1)]
    month_ends = evaluate(
        spark,
        dates.month_number_to_last_day(dates.month_number(F.col("x"))),
        days,
        "date",
    )
    assert month_ends == [
        dt.date(1969, 12, 31),
        dt.date(2000, 2, 29),
        dt.date(9999, 1, 31),
    ]
    assert month_ends == [dates.last_day_of_month(day) for day in days]


def test_month_series_end_is_exclusive(spark):
    series = dates.month_series(dt.date(2019, 12, 1), dt.date(2020, 2, 1))
    assert evaluate(spark, series, [0], "int") == [
        [dt.date(2019, 12, 1), dt.date(2020, 1, 1)]
    ]
    with pytest.raises(ValueError):
        dates.month_series(dt.date(2020, 1, 1), dt.date(2020, 1, 1))


def test_calendar_labels_start_on_monday(spark):
    label = dates.calendar_label(F.col("x"), dates.WEEKDAY_NAMES)
    assert evaluate(spark, label, [1, 7, 0, -1, None], "bigint") == [
        "Monday",
        "Sunday",
        "0",
        "-1",
        None,
    ]


def test_right_closed_bins_match_pandas(spark):
    values = [-1, 0, 0.5, 100, 100.001, 2499, 2500, 2501, math.inf, None]
    cuts = pd.cut(pd.Series(values), range(0, 2501, 100))
    expected = [
        None if pd.isna(cut) else f"({cut.left:.0f}, {cut.right:.0f}]" for cut in cuts
    ]
    assert (
        evaluate(spark, Bins(0, 2500, 100).label(F.col("x")), values, "double")
        == expected
    )


def test_last_left_closed_bin_includes_upper_edge(spark):
    edges = evaluate(
        spark, Bins(0, 20, 10).left_closed(F.col("x")), [-1, 0, 10, 20, 21, None], "int"
    )
    assert edges == [None, 0, 10, 10, None, None]


@pytest.mark.parametrize("edges", [(0, 25, 10), (0, 0, 1), (0, 10, 0)])
def test_bins_must_divide_range_evenly(edges):
    with pytest.raises(ValueError):
        Bins(*edges)


def test_parse_money_range(spark):
    malformed = [
        "7 - 8 PLN",
        "1–2–3 PLN",
        "5 pln",
        "1" * 16 + "PLN",
        "٣ PLN",
        "PLN",
        "",
        None,
    ]
    texts = ["10\xa0000 – 15 000\nPLN", "9 000 EUR", *malformed]
    parsed = evaluate(spark, parse_money_range(F.col("x")), texts, "string")
    assert parsed == [(10000, 15000, "PLN"), (9000, 9000, "EUR")] + [(None,) * 3] * len(
        malformed
    )


def test_recode_replaces_only_exact_matches(spark):
    values = ["old", "older", None]
    actual = evaluate(spark, recode(F.col("x"), {"old": "new"}), values, "string")
    assert actual == ["new", "older", None]
    assert evaluate(spark, recode(F.col("x"), {}), values, "string") == values


def test_isin_ignore_case_matches_any_case_without_trimming(spark):
    actual = evaluate(
        spark,
        isin_ignore_case(F.col("x"), "OWNER"),
        ["oWnEr", " OWNER", None],
        "string",
    )
    assert actual == [True, False, None]
