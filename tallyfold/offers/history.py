"""Maintain a deduplicated offer history by incrementally merging each run date's pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.offers.extract import clean_offers, extract_offers
from tallyfold.operators.joins import lookup
from tallyfold.sources.parquet import PARTITION_COLUMN, materialize
from tallyfold.sources.versions import VersionedTables

# Natural key that identifies the same offer across run dates.
OFFER_KEY = ("job", "name", "company", "location")


def merge_pages(tables: VersionedTables, pages: DataFrame) -> None:
    """Merge the pages' cleaned offers into the history, which is independent of merge order.

    For each offer, the history stores its latest listing and the set of dates it was seen (at most
    one entry per calendar day). Both are idempotent: merging the same pages again changes neither.
    """
    version = tables.current_version()
    listing = F.struct("run_date", "page_id", "position", "salary_low", "salary_high")
    history = (
        clean_offers(extract_offers(pages, OFFER_KEY))
        .groupBy(*OFFER_KEY)
        .agg(
            F.sort_array(F.collect_set("run_date")).alias("days"),
            F.max(listing).alias("latest"),
        )
    )
    if version:
        days = F.sort_array(F.array_distinct(F.flatten(F.collect_list("days"))))
        combined = history.unionByName(tables.read("offers"))
        history = combined.groupBy(*OFFER_KEY).agg(
            days.alias("days"), F.max("latest").alias("latest")
        )
    merged_pages = pages.select("page_id").withColumn(
        PARTITION_COLUMN, F.lit(version + 1)
    )
    tables.commit(offers=history, merged_pages=merged_pages)


def update_history(tables: VersionedTables, pages: DataFrame) -> None:
    """Parse and merge only the pages not yet in the history, including late-arriving ones.

    A new history is first backfilled with all run dates before the latest, which is then merged in.
    """
    if not tables.current_version():
        latest_date = pages.agg(F.max("run_date")).first()[0]
        merge_pages(tables, pages.filter(F.col("run_date") < F.lit(latest_date)))
    page_keys = pages.select("page_id", "run_date")
    unmerged = materialize(
        page_keys.join(tables.read("merged_pages"), "page_id", "left_anti")
    )
    # Distinct dates are few enough to collect, and let the scan skip the HTML of all other dates.
    if dates := [date for (date,) in unmerged.select("run_date").distinct().collect()]:
        candidates = pages.filter(F.col("run_date").isin(dates))
        merge_pages(
            tables,
            lookup(candidates, unmerged.select("page_id"), ["page_id"], "left_semi"),
        )


def read_history(tables: VersionedTables) -> DataFrame:
    """Return one row per offer with its first and last seen dates and its latest salary."""
    return tables.read("offers").selectExpr(
        *OFFER_KEY,
        "array_min(days) AS first_seen",
        "array_max(days) AS last_seen",
        "bigint(size(days)) AS days_seen",
        "latest.salary_low",
        "latest.salary_high",
    )
