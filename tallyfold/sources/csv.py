"""Read and write UTF-8 CSV with a header, preserving any text through a round trip."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyfold.operators.columns import cast_to_schema
from tallyfold.schemas import ColumnTypes

# Embedded quotes are escaped by doubling, and whitespace is not trimmed.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the file size to keep reads parallel.
WRITE_OPTIONS = {**_DIALECT, "lineSep": "\n", "maxRecordsPerFile": 250_000}
READ_OPTIONS = {**_DIALECT, "multiLine": True}


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite the folder ``path`` with ``df`` as CSV; nulls become empty fields."""
    df.write.options(sep=sep, **WRITE_OPTIONS).csv(path, mode="overwrite")


def _can_split_files(spark: SparkSession, path: str, sep: str) -> bool:
    """Return whether the files are large enough to split and every line is exactly one record."""
    lines_df = spark.read.text(path, lineSep="\n")
    files_df = spark.read.text(path, wholetext=True)
    if lines_df.rdd.getNumPartitions() <= files_df.rdd.getNumPartitions():
        return False
    field_pattern = rf'(?:"(?:[^"\r]++|"")*+"|[^"\r{re.escape(sep)}]*+)'
    # Reject whitespace-only records, which Spark would skip with multiLine disabled.
    record_pattern = rf"\A(?![\x00-\x20]++\z){field_pattern}(?:{re.escape(sep)}{field_pattern})*+\r?\z"
    return lines_df.filter(~lines_df.value.rlike(record_pattern)).isEmpty()


def read_csv(
    spark: SparkSession, path: str, columns: ColumnTypes, sep: str = ","
) -> DataFrame:
    """Read ``columns`` by header name, in any order or case; empty fields become null.

    Extra columns, such as an unnamed row index, are dropped. The read fails if headers differ
    between files, since values would end up in the wrong columns. Large files are split across
    tasks unless the input contains multiline values.
    """
    reader = spark.read.options(sep=sep, **READ_OPTIONS)
    if _can_split_files(spark, path, sep):
        reader = reader.option("multiLine", False)
    # Spark names an unnamed first column _c0, which would fail header validation.
    header = ["" if name == "_c0" else name for name in reader.csv(path).columns]
    string_schema = StructType([StructField(name, StringType()) for name in header])
    return cast_to_schema(
        reader.csv(path, schema=string_schema, enforceSchema=False), columns
    )
