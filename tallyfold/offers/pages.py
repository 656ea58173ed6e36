"""Import a folder tree of saved search result pages into the page table."""

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.joins import lookup
from tallyfold.operators.ordering import with_row_number
from tallyfold.schemas import OFFER_PAGES, to_ddl
from tallyfold.sources.files import parse_page_path, read_whole_files
from tallyfold.sources.folders import join_path, make_folder
from tallyfold.sources.parquet import materialize, read_folders, store, table_path
from tallyfold.sources.reports import write_metrics_report

SEARCH_KEY = ["run_date", "search_id", "job"]
PAGE_KEY = [*SEARCH_KEY, "page"]


def _assign_page_ids(new_pages: DataFrame, existing_pages: DataFrame) -> DataFrame:
    """Assign ids that encode the search number in the high 32 bits and the page in the low 32.

    Within a search, ids therefore increase with the page, even if pages are imported out of order.
    """
    search_number = F.shiftright("page_id", 32)
    existing_searches = existing_pages.groupBy(SEARCH_KEY).agg(
        F.max(search_number).alias("number")
    )
    max_number = existing_pages.agg(F.coalesce(F.max(search_number), F.lit(0))).scalar()
    new_keys = (
        new_pages.select(SEARCH_KEY)
        .distinct()
        .join(existing_searches, SEARCH_KEY, "left_anti")
    )
    new_searches = with_row_number(new_keys, SEARCH_KEY, "number").withColumn(
        "number", F.col("number") + max_number
    )
    page_id = F.shiftleft("number", 32) + F.col("page") + 2**31
    return lookup(
        new_pages, existing_searches.unionByName(new_searches), SEARCH_KEY, "inner"
    ).withColumn("page_id", page_id)


def import_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Append new pages to the page table in ``output_dir``, and return that table.

    Page paths have the form ``<run date>/<search id>/<search term>_<page>.html``. If ``run_date``
    is given, either folder may be missing; they default to that date and search 0. Files with other
    paths, and duplicate files for a page, are listed in ``misnamed_files``. Ids are assigned from
    the paths alone, and an interrupted import is safe to rerun.
    """
    target = table_path(output_dir, "offer_pages")
    make_folder(spark, target)
    existing = read_folders(spark, [target], to_ddl(OFFER_PAGES))
    files = read_whole_files(spark, input_dir)
    path_columns = parse_page_path()
    if run_date:
        for name, default in {"run_date": run_date, "search_id": 0}.items():
            path_columns[name] = F.coalesce(path_columns[name], F.lit(default))

    paths = materialize(files.select("path").withColumns(path_columns))
    valid_paths = paths.dropna().groupBy(PAGE_KEY).agg(F.min("path").alias("path"))
    misnamed = paths.select("path").join(valid_paths, "path", "left_anti")
    misnamed = store(misnamed, join_path(output_dir, "misnamed_files"))

    new_pages = materialize(
        _assign_page_ids(
            materialize(valid_paths.join(existing, PAGE_KEY, "left_anti")), existing
        )
    )
    pages = (
        files.join(new_pages, "path")
        .withColumnRenamed("text", "html")
        .select(*OFFER_PAGES)
    )
    observation = Observation()
    pages.observe(observation, F.count("*").alias("added")).write.parquet(
        target, mode="append"
    )
    write_metrics_report(
        spark,
        output_dir,
        "page_import",
        {**observation.get, "misnamed": misnamed.count()},
    )
    return read_folders(spark, [target], to_ddl(OFFER_PAGES))
