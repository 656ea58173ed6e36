"""Expressions for cleaning and parsing strings."""

from collections.abc import Mapping
from itertools import chain, product

from pyspark.sql import Column
from pyspark.sql import functions as F

# One amount, or two separated by an en dash, then a currency code. Whitespace is removed first.
MONEY_RANGE_PATTERN = r"\A([0-9]{1,15})(?:–([0-9]{1,15}))?([A-Z]{3})\z"


def parse_money_range(text: Column) -> Column:
    """Read ``10 000 – 15 000 PLN`` into a struct of ``low``, ``high`` and ``currency``.

    A single amount is both ``low`` and ``high``. Any other text gives three nulls.
    """
    stripped = F.regexp_replace(text, r"(?U)\s+", "")
    low, high, currency = (
        F.nullif(F.regexp_extract(stripped, MONEY_RANGE_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    return F.struct(
        low.cast("bigint").alias("low"),
        F.coalesce(high, low).cast("bigint").alias("high"),
        currency.alias("currency"),
    )


def isin_ignore_case(value: Column, *codes: str) -> Column:
    """Return whether a value matches one of a few short codes, ignoring case.

    Listing every case variant allows predicate pushdown, which upper-casing the column prevents.
    """
    case_variants = (product(*zip(code.upper(), code.lower())) for code in codes)
    return value.isin(sorted({"".join(letters) for letters in chain(*case_variants)}))


def recode(value: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``; leave the rest unchanged."""
    if not replacements:
        return value
    lookup_map = F.map_from_arrays(
        F.lit(list(replacements)), F.lit(list(replacements.values()))
    )
    return F.coalesce(F.try_element_at(lookup_map, value), value)
