"""Spark jobs for offers. Each reads ``data_dir`` and returns its result for one run date or all.

If that folder has no page table, the analysis jobs fall back to the snapshots written there by
``offers_extract`` or ``offers_clean``, so no HTML is parsed again. Jobs that write output take an
``output_dir``, which defaults to a new folder under the shared folder.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyfold.offers import extract, history, market, model, snapshots
from tallyfold.offers.pages import import_pages
from tallyfold.offers.snapshots import OfferSource
from tallyfold.operators.learning import TrainingConfig
from tallyfold.sources.files import read_html_pages
from tallyfold.sources.folders import join_path, resolve_output_folder
from tallyfold.sources.parquet import store
from tallyfold.sources.reports import write_metrics_report
from tallyfold.sources.versions import VersionedTables


def offer_page_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the length and digest of each saved HTML page under ``data_dir``."""
    return extract.compute_page_digests(read_html_pages(spark, data_dir))


def offer_page_files_import(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Import the saved HTML files under ``data_dir`` into the output folder's page table.

    ``run_date`` is the default for files that are not in a date-named folder.
    """
    return import_pages(
        spark, data_dir, resolve_output_folder(spark, output_dir), run_date
    )


def offer_pages_with_listings(
    spark: SparkSession, data_dir: str, *, run_date: dt.date | None = None
) -> DataFrame:
    """Find where each search's pagination ends and flag the pages before that point."""
    return extract.flag_pagination_end(OfferSource(spark, data_dir, run_date).pages())


def offers_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract every listing into the interim snapshot of its run date, and return the snapshots."""
    output_dir = resolve_output_folder(spark, output_dir)
    pages = OfferSource(spark, data_dir, run_date).pages()
    interim = snapshots.interim(output_dir)
    record_count = interim.write(extract.extract_offers(pages), source=pages)
    write_metrics_report(spark, output_dir, "offers_extract", {"records": record_count})
    return interim.read(spark, run_date).select(*snapshots.EXTRACTED_SCHEMA)


def offers_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the cleaned PLN offers as one snapshot per run date, and return the snapshots."""
    source = OfferSource(spark, data_dir, run_date)
    offers = source.extracted()
    processed = snapshots.processed(resolve_output_folder(spark, output_dir))
    processed.write(
        extract.clean_offers(offers), source.pages() if source.has_pages() else offers
    )
    return processed.read(spark, run_date).select(*snapshots.CLEANED_SCHEMA)


def offers_foreign_currency(
    spark: SparkSession, data_dir: str, *, run_date: dt.date | None = None
) -> DataFrame:
    """Return the offers that cleaning drops because they have no salary in PLN."""
    offers = OfferSource(spark, data_dir, run_date).extracted(["name", "location"])
    return extract.foreign_offers(offers).drop("run_date")


def offers_history_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally merge new pages into the stored history of distinct offers."""
    tables = VersionedTables(
        spark, join_path(resolve_output_folder(spark, output_dir), "history")
    )
    history.update_history(tables, OfferSource(spark, data_dir, run_date).pages())
    return history.read_history(tables)


def offers_first_per_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date | None = None,
    count: int = 5,
) -> DataFrame:
    """Return the first offers per snapshot and search term, for spot-checking a crawl."""
    offers = OfferSource(spark, data_dir, run_date).cleaned(
        ["name", "company", "location"]
    )
    return market.get_first_offers_per_job(offers, count)


def offers_count_by_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date | None = None,
    pay_above: int = market.LOW_SALARY_THRESHOLD,
) -> DataFrame:
    """Count offers with a mean salary above ``pay_above`` per snapshot and search term."""
    return market.count_by_job(
        OfferSource(spark, data_dir, run_date).cleaned([]), pay_above
    )


def offers_count_by_city(
    spark: SparkSession, data_dir: str, *, run_date: dt.date | None = None
) -> DataFrame:
    """Count offers per snapshot and city."""
    return market.count_by_city(
        OfferSource(spark, data_dir, run_date).cleaned(["location"])
    )


def offers_salary_histogram(
    spark: SparkSession, data_dir: str, *, run_date: dt.date | None = None
) -> DataFrame:
    """Compute the salary histogram per search term, in bins of 500."""
    return market.salary_histogram(OfferSource(spark, data_dir, run_date).cleaned([]))


def offers_pay_extremes(
    spark: SparkSession, data_dir: str, *, run_date: dt.date | None = None
) -> DataFrame:
    """Return each snapshot's highest-paid offers overall and lowest-paid offers per search term."""
    offers = OfferSource(spark, data_dir, run_date).cleaned(
        ["name", "company", "location"]
    )
    return market.pay_extremes(offers)


def offers_salary_series(
    spark: SparkSession, data_dir: str, *, run_date: dt.date | None = None
) -> DataFrame:
    """Return salaries as a numbered series in source order, per snapshot and search term."""
    return market.salary_series(OfferSource(spark, data_dir, run_date).cleaned([]))


def offers_salary_bands(
    spark: SparkSession, data_dir: str, *, run_date: dt.date | None = None
) -> DataFrame:
    """Compute benchmark salary ranges and the senior pay premium per search term."""
    return market.salary_bands(OfferSource(spark, data_dir, run_date).cleaned(["name"]))


def offers_full_team_cities(
    spark: SparkSession, data_dir: str, *, run_date: dt.date | None = None
) -> DataFrame:
    """Find the cities with analyst, engineer and scientist offers, and count those offers."""
    offers = OfferSource(spark, data_dir, run_date).cleaned(
        ["location"], jobs=market.TEAM_ROLE_COLUMNS
    )
    return market.find_cities_with_all_roles(offers)


def offers_team_cost(
    spark: SparkSession, data_dir: str, *, run_date: dt.date | None = None
) -> DataFrame:
    """Rank cities by the combined cost of an analyst, an engineer and a scientist, lowest first."""
    offers = OfferSource(spark, data_dir, run_date).cleaned(
        ["location"], jobs=market.TEAM_ROLE_COLUMNS
    )
    return market.team_cost(offers)


def offer_salary_model(
    spark: SparkSession,
    data_dir: str,
    *,
    fitting: TrainingConfig = TrainingConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate every offer's salary from its title, search term, city, technology and company."""
    output_dir = resolve_output_folder(spark, output_dir)
    estimates, fitted_model = model.estimate_salaries(
        OfferSource(spark, data_dir).extracted(), fitting
    )
    estimates = store(estimates, join_path(output_dir, "estimates"))
    if fitted_model:
        write_metrics_report(
            spark, output_dir, "convergence", fitted_model.convergence()
        )
    write_metrics_report(
        spark, output_dir, "held_out_error", model.held_out_error(estimates)
    )
    return estimates
