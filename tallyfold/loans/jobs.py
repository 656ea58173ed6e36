"""Loan job entry points. Each reads its tables from ``data_dir`` and returns a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new subfolder of the shared
folder.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyfold.loans import clients, districts, model, portfolio
from tallyfold.operators.learning import TrainingConfig, train_and_score
from tallyfold.sources.catalog import Namespace
from tallyfold.sources.folders import resolve_output_folder, make_unique_name
from tallyfold.sources.tables import read_table, read_tables


def _read_bank_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "loan", "disp", "bank_client")


def loans_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan count, average and total amount by year, quarter and month, with subtotals."""
    return portfolio.rollup(read_table(spark, data_dir, "loan"))


def loans_account_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank repaid loans by account loan count, loan amount and account average amount."""
    return portfolio.account_ranking(read_table(spark, data_dir, "loan"))


def loans_repayment_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repaid and unpaid loans by the account owner's gender."""
    return portfolio.repayment_by_gender(*_read_bank_tables(spark, data_dir))


def loans_control_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loan counts before and after the owner join, reporting lost and duplicate rows."""
    return portfolio.control_total(*_read_bank_tables(spark, data_dir))


def loans_borrower_age(
    spark: SparkSession, data_dir: str, *, run_year: int = portfolio.RUN_YEAR
) -> DataFrame:
    """Compute the average borrower age by gender."""
    return portfolio.borrower_age(*_read_bank_tables(spark, data_dir), run_year)


def district_client_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank home districts by number of account owners."""
    return districts.client_count(*read_tables(spark, data_dir, "disp", "bank_client"))


def district_repaid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank account districts by repaid loan count and by repaid amount."""
    return districts.repaid_loans(*read_tables(spark, data_dir, "loan", "disp"))


def district_loan_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each home district's percentage of the total repaid amount."""
    return districts.loan_share(*_read_bank_tables(spark, data_dir))


def clients_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    born_after: int = clients.BIRTH_YEAR_THRESHOLD,
    loans_above: int = clients.LOAN_COUNT_THRESHOLD,
    balance_above: int = clients.BALANCE_THRESHOLD,
) -> DataFrame:
    """Find young clients with many loans and a high balance."""
    return clients.screen(
        *_read_bank_tables(spark, data_dir), born_after, loans_above, balance_above
    )


def cards_expired_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = clients.CARD_AS_OF_DATE,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the table of cards that expired before ``as_of``, with cardholder addresses."""
    bank_namespace = Namespace(
        spark,
        namespace or make_unique_name("bank"),
        resolve_output_folder(spark, output_dir),
    )
    disp, client = read_tables(spark, data_dir, "disp", "bank_client")
    return clients.refresh_expired_cards(bank_namespace, disp, client, as_of)


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients linked through shared accounts and aggregate each group's loans."""
    return clients.find_linked_client_groups(
        *read_tables(spark, data_dir, "disp", "loan")
    )


def loan_default_model(
    spark: SparkSession,
    data_dir: str,
    *,
    fitting: TrainingConfig = TrainingConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Train a loan default model on loans granted before 2018 and score the later ones."""
    examples = model.build_loan_default_examples(*_read_bank_tables(spark, data_dir))
    return train_and_score(
        examples, "loan_id", resolve_output_folder(spark, output_dir), fitting
    )
