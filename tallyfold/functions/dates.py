"""Date expressions that return null for invalid dates instead of raising an error."""

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts; null if any part is null or the date is invalid."""
    in_range = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    days_in_month = F.day(F.last_day(F.make_date(year, month, F.lit(1))))
    is_valid_day = (day <= 28) | (day <= days_in_month)
    return F.when(in_range, F.when(is_valid_day, F.make_date(year, month, day)))


def parse_date(text: Column) -> Column:
    """Parse a date such as ``2019-03-07`` or ``2019-3-7``; null for any other format."""
    return F.when(
        text.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), text.try_cast("date")
    )


def add_years(date: Column, years: int) -> Column:
    """Add calendar years; 29 February becomes 28 February in non-leap years."""
    return F.add_months(date, 12 * years)


def last_day_of_month(date: dt.date) -> dt.date:
    """Return the last day of the month for a Python date."""
    return date.replace(day=calendar.monthrange(date.year, date.month)[1])


def month_series(start: dt.date, stop: dt.date) -> Column:
    """Return an array with the first day of each month that overlaps ``[start, stop)``."""
    if stop <= start:
        raise ValueError(f"the period from {start} to {stop} is empty")
    first = start.replace(day=1)
    last = stop - dt.timedelta(days=1)
    return F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))


def month_number(date: Column) -> Column:
    """Return months since January 1970, so that consecutive months get consecutive integers."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def month_key(year: Column, month: Column) -> Column:
    """Return a ``yyyyMM`` key such as 201903, or 0 if out of range, to bound key cardinality."""
    in_range = year.between(1900, 2199) & month.between(1, 12)
    return F.when(in_range, year * 100 + month).otherwise(0).cast("int")


def month_number_to_last_day(number: Column) -> Column:
    """Convert a :func:`month_number` to the last day of that month."""
    return F.last_day(F.add_months(F.lit(dt.date(1970, 1, 1)), number))


def calendar_label(number: Column, names: list[str]) -> Column:
    """Look up a name by 1-based index, falling back to the number as a string if out of range."""
    name = F.element_at(F.lit(names), number.cast("int"))
    return F.when(number.between(1, len(names)), name).otherwise(number.cast("string"))


def run_timestamp(now: dt.datetime | None = None) -> Column:
    """Return the current timestamp, or ``now`` if given, for reproducible results."""
    return F.current_timestamp() if now is None else F.lit(now)
