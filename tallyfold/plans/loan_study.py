"""Loan study pipeline: the analyses, the control total and the expired cards table."""

import datetime as dt
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tallyfold.loans import clients, districts, portfolio
from tallyfold.plans.steps import write_and_count_results
from tallyfold.sources.folders import join_path
from tallyfold.sources.parquet import store
from tallyfold.sources.reports import write_metrics_report

logger = logging.getLogger(__name__)


def run_loan_study(
    loan: DataFrame,
    disp: DataFrame,
    client: DataFrame,
    run_year: int,
    card_date: dt.date,
    output_dir: str,
) -> DataFrame:
    """Overwrite every result table in ``output_dir`` and return their row counts.

    A control total mismatch is reported but does not fail the run.
    """
    spark = loan.sparkSession
    bank_tables = (loan, disp, client)
    analyses = {
        "loans_account_ranking": partial(portfolio.account_ranking, loan),
        "loans_rollup": partial(portfolio.rollup, loan),
        "loans_repayment_by_gender": partial(
            portfolio.repayment_by_gender, *bank_tables
        ),
        "loans_control_total": partial(portfolio.control_total, *bank_tables),
        "loans_borrower_age": partial(portfolio.borrower_age, *bank_tables, run_year),
        "district_client_count": partial(districts.client_count, disp, client),
        "district_repaid_loans": partial(districts.repaid_loans, loan, disp),
        "district_loan_share": partial(districts.loan_share, *bank_tables),
        "clients_screen": partial(clients.screen, *bank_tables),
        "cards_expired_refresh": partial(
            clients.expired_cards, disp, client, card_date
        ),
    }

    def materialize(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return store(build(), join_path(output_dir, name))

    row_counts = write_and_count_results(
        spark,
        {name: partial(materialize, name, build) for name, build in analyses.items()},
    )

    control_totals = spark.read.parquet(join_path(output_dir, "loans_control_total"))
    # Safe to collect: the control total table has only two rows.
    unbalanced = [
        row.asDict() for row in control_totals.filter("NOT balanced").collect()
    ]
    write_metrics_report(spark, output_dir, "control_total", {"unbalanced": unbalanced})
    if unbalanced:
        logger.warning(
            "loan counts by owner differ from the plain counts: %s", unbalanced
        )
    return row_counts
