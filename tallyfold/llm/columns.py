"""Column helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_utf8(text: Column | str) -> Column:
    """Return valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
