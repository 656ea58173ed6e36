"""Bank status codes and shared helpers for joining loans to clients through their accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.text import isin_ignore_case
from tallyfold.operators.aggregates import sum_columns
from tallyfold.operators.joins import lookup

# Status codes for repaid and unpaid loans, and the disposition type of an account owner.
REPAID_STATUSES = ("A", "C")
UNPAID_STATUSES = ("B", "D")
OWNER = "OWNER"


def has_status(*codes: str) -> Column:
    """Check whether a loan's status is one of ``codes``, ignoring case."""
    return isin_ignore_case(F.col("status"), *codes)


def owners(disp: DataFrame) -> DataFrame:
    """Filter dispositions (client-account links) to those where the client owns the account."""
    return disp.filter(isin_ignore_case(F.col("type"), OWNER))


def aggregate_loans_by_client(
    loan: DataFrame, disp: DataFrame, client: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return clients with additive ``aggregates`` of their loans, counted once per disposition.

    Loans are pre-aggregated per account to avoid a many-to-many join on accounts with many loans
    and many clients. Clients without a loan are excluded.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    account_totals = loan.groupBy("account_id").agg(*agg_exprs)
    client_accounts = lookup(
        disp.select("client_id", "account_id"), account_totals, ["account_id"], "inner"
    )
    client_totals = client_accounts.groupBy("client_id").agg(*sum_columns(*aggregates))
    return client_totals.join(client, "client_id")
