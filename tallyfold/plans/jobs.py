"""Jobs that run a full pipeline on the tables in ``data_dir``.

Pass the same ``output_dir`` to resume an interrupted run. If it is omitted, the run starts from
scratch in the shared folder.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.flights.selection import AnalysisScope
from tallyfold.flights.traffic import COMPETING_ROUTE_FLIGHTS
from tallyfold.flights.warehouse import PARTITIONING
from tallyfold.loans.clients import CARD_AS_OF_DATE
from tallyfold.loans.portfolio import RUN_YEAR
from tallyfold.offers.snapshots import OfferSource
from tallyfold.plans import delay_study, end_to_end, loan_study, offer_study, refresh
from tallyfold.sources.folders import resolve_output_folder, make_unique_name
from tallyfold.sources.tables import read_table, read_tables, get_table_version

# Default cutoff: API responses fetched on or after this date form the second batch.
SECOND_DOWNLOAD_DATE = dt.date(2023, 6, 8)


def flights_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Process landed API responses into raw files, typed tables and the reporting schema."""
    responses = read_table(spark, data_dir, "api_replies")
    output_dir = resolve_output_folder(spark, output_dir)
    return end_to_end.run_flights_pipeline(
        responses, output_dir, namespace or make_unique_name("flights")
    )


def flights_refresh_run(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: dt.date = SECOND_DOWNLOAD_DATE,
    scope: AnalysisScope = AnalysisScope(),
    flights_above: int = COMPETING_ROUTE_FLIGHTS,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Load the flight tables, upsert API responses, and run the reports and the delay study.

    Responses are upserted in two batches: those fetched before the ``cut`` date, then the rest.
    """
    tables = {name: read_table(spark, data_dir, name) for name in PARTITIONING}
    responses = read_table(spark, data_dir, "api_replies")
    before_cutoff = F.to_date("fetched_at") < cut
    batches = responses.filter(before_cutoff), responses.filter(~before_cutoff)
    destination = resolve_output_folder(
        spark, output_dir
    ), namespace or make_unique_name("flights")
    return refresh.run_refresh(tables, batches, *destination, scope, flights_above)


def delay_study_run(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: AnalysisScope = AnalysisScope(),
    flights_above: int = COMPETING_ROUTE_FLIGHTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the delay study and write its three stages and all results."""
    tables = read_tables(
        spark, data_dir, "flight", "aircraft", "airport_list", "airport_weather"
    )
    versions = (
        get_table_version(spark, data_dir, name)
        for name in ("flight", "airport_weather")
    )
    output_dir = resolve_output_folder(spark, output_dir)
    return delay_study.run_delay_study(
        *tables, output_dir, scope, flights_above, *versions
    )


def offer_study_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write dated offer snapshots, or reuse existing ones, and run all analyses on them."""
    source = OfferSource(spark, data_dir, run_date)
    return offer_study.run_offer_study(source, resolve_output_folder(spark, output_dir))


def loan_study_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_year: int = RUN_YEAR,
    card_date: dt.date = CARD_AS_OF_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the loan study, write all results and report any control total mismatch."""
    tables = read_tables(spark, data_dir, "loan", "disp", "bank_client")
    output_dir = resolve_output_folder(spark, output_dir)
    return loan_study.run_loan_study(*tables, run_year, card_date, output_dir)
