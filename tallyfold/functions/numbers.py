"""Rounding, percentages and unit conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round a double the way NumPy and pandas do: scale it, then round half to even.

    ``F.bround`` rounds the decimal representation instead, so 23 / 40 gives 0.58 rather than 0.57.
    """
    scale = 10**digits
    return F.rint(value * scale) / scale


def half_up_sql(numerator: str, denominator: str) -> str:
    """Build SQL that divides two non-negative integer expressions, rounding half-up to an int.

    Integer arithmetic keeps ties exact. Returns a string so that persistent views can use it too.
    """
    return (
        f"int((2 * ({numerator}) + ({denominator})) div nullif(2 * ({denominator}), 0))"
    )


def percent_of(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as a double; null when ``total`` is 0."""
    return F.try_divide(part.cast("double"), total.cast("double")) * 100


def fahrenheit_to_celsius(degrees: Column) -> Column:
    """Convert Fahrenheit to Celsius without rounding."""
    return 5 * (degrees - 32) / 9
