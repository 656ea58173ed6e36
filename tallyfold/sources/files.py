"""Read folders of saved documents as one row per file.

Spark skips empty files and files whose name starts with a dot or an underscore.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.json_records import explode_json_records
from tallyfold.schemas import ColumnTypes

# Result pages are stored at <run date>/<search id>/<search term>_<page number>.html.
PAGE_PATH_PATTERN = r"([^/]*)/([^/]*)/([^/]+)_(-?[0-9]+)\.html\z"


def read_whole_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read files matching the glob ``pattern`` as ``path`` and UTF-8 ``text``."""
    reader = spark.read.format("binaryFile")
    files_df = reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    return files_df.select("path", F.col("content").cast("string").alias("text"))


def parse_page_path() -> dict[str, Column]:
    """Return metadata columns parsed from a page's ``path``; invalid components become null."""
    run_date, search_id, job, page = (
        F.regexp_extract("path", PAGE_PATH_PATTERN, n) for n in (1, 2, 3, 4)
    )
    return {
        "run_date": F.when(
            run_date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), run_date.try_cast("date")
        ),
        "search_id": search_id.try_cast("bigint"),
        "job": F.nullif(job, F.lit("")),
        "page": page.try_cast("int"),
    }


def read_html_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved result pages as ``search_id``, ``job``, ``page`` and ``html``.

    ``search_id`` is null if the name of the page's folder is not numeric.
    """
    files_df = read_whole_files(spark, folder, "*.html").withColumns(parse_page_path())
    return files_df.filter("job IS NOT NULL").selectExpr(
        "search_id", "job", "page", "text AS html"
    )


def read_json_records(
    spark: SparkSession, folder: str, columns: ColumnTypes
) -> DataFrame:
    """Read JSON array files as ``path`` plus the columns added by :func:`explode_json_records`."""
    files_df = read_whole_files(spark, folder, "*.json").withColumnRenamed(
        "text", "body"
    )
    return explode_json_records(files_df, "body", columns)
