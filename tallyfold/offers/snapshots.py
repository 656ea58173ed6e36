"""Define the offer snapshots stored per run date, and read offers from snapshots or pages."""

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.offers.extract import clean_offers, extract_offers
from tallyfold.sources.folders import join_path, exists
from tallyfold.sources.snapshots import DatedSnapshots
from tallyfold.sources.tables import has_table, read_table

EXTRACTED_SCHEMA = {
    "page_id": "bigint",
    "position": "int",
    "run_date": "date",
    "job": "string",
    "name": "string",
    "company": "string",
    "technology": "string",
    "location": "string",
    "salary_low": "bigint",
    "salary_high": "bigint",
    "salary_currency": "string",
}
CLEANED_SCHEMA = {**EXTRACTED_SCHEMA, "salary_avg": "double", "is_senior": "int"}
# Snapshots also store these page columns to preserve the offers' source order.
PAGE_ORDER_SCHEMA = {"search_id": "bigint", "page": "int"}


def interim(output_dir: str) -> DatedSnapshots:
    """Return the comma-separated snapshots of extracted offers."""
    return DatedSnapshots(
        join_path(output_dir, "interim"), EXTRACTED_SCHEMA | PAGE_ORDER_SCHEMA
    )


def processed(output_dir: str) -> DatedSnapshots:
    """Return the semicolon-separated snapshots of cleaned offers."""
    return DatedSnapshots(
        join_path(output_dir, "processed"), CLEANED_SCHEMA | PAGE_ORDER_SCHEMA, sep=";"
    )


@dataclass(frozen=True)
class OfferSource:
    """Reader for the offers in ``data_dir``, for one ``run_date`` or all.

    Offers are parsed from the page table if it exists, and read from snapshots otherwise.
    """

    spark: SparkSession
    data_dir: str
    run_date: dt.date | None = None

    def has_pages(self) -> bool:
        """Return whether ``data_dir`` contains a page table."""
        return has_table(self.spark, self.data_dir, "offer_pages")

    def pages(self) -> DataFrame:
        """Read the saved pages, filtered to ``run_date`` if set."""
        pages = read_table(self.spark, self.data_dir, "offer_pages")
        return (
            pages.filter(F.col("run_date") == self.run_date) if self.run_date else pages
        )

    def extracted(
        self, fields: Collection[str] | None = None, jobs: Collection[str] | None = None
    ) -> DataFrame:
        """Return listings for ``jobs`` (default all); ``fields`` limits what is parsed from pages."""
        job_filter = F.lit(True) if jobs is None else F.col("job").isin(*jobs)
        if self.has_pages():
            return extract_offers(self.pages().filter(job_filter), fields)
        return interim(self.data_dir).read(self.spark, self.run_date).filter(job_filter)

    def cleaned(
        self, fields: Collection[str] | None = None, jobs: Collection[str] | None = None
    ) -> DataFrame:
        """Return cleaned offers, with the same arguments as :meth:`extracted`."""
        snapshots = processed(self.data_dir)
        if self.has_pages() or not exists(self.spark, snapshots.folder):
            return clean_offers(self.extracted(fields, jobs))
        offers = snapshots.read(self.spark, self.run_date)
        return offers if jobs is None else offers.filter(F.col("job").isin(*jobs))
