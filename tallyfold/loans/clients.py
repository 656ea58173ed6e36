"""Client-level reports: heavy borrower screening, expired cards and linked client groups."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.dates import add_years
from tallyfold.loans.bank import aggregate_loans_by_client
from tallyfold.operators.aggregates import sum_columns
from tallyfold.operators.graph import connected_components
from tallyfold.operators.joins import lookup
from tallyfold.schemas import MONEY_TOTAL_TYPE
from tallyfold.sources.catalog import Namespace

# Default screening thresholds, all exclusive lower bounds.
BIRTH_YEAR_THRESHOLD = 1990
LOAN_COUNT_THRESHOLD = 5
BALANCE_THRESHOLD = 1000
# Default as-of date, card validity period and table name for the expired cards table.
CARD_AS_OF_DATE = dt.date(1998, 4, 19)
CARD_VALID_YEARS = 3
CARD_TABLE = "cards_at_expiration"


def screen(
    loan: DataFrame,
    disp: DataFrame,
    client: DataFrame,
    born_after: int = BIRTH_YEAR_THRESHOLD,
    loans_above: int = LOAN_COUNT_THRESHOLD,
    balance_above: int = BALANCE_THRESHOLD,
) -> DataFrame:
    """Return young clients with many loans and a high balance on the accounts they own or use."""
    young_clients = client.filter(F.col("birth_date") > dt.date(born_after, 12, 31))
    balance = F.expr("sum(amount - payments)")
    borrowers = aggregate_loans_by_client(
        loan, disp, young_clients, loan_count=F.count("*"), balance=balance
    )
    exceeds_thresholds = (F.col("loan_count") > loans_above) & (
        F.col("balance") > balance_above
    )
    return borrowers.filter(exceeds_thresholds).select(
        "client_id", "loan_count", F.col("balance").cast("decimal(29,2)")
    )


def expired_cards(
    disp: DataFrame,
    client: DataFrame,
    as_of: dt.date,
    valid_years: int = CARD_VALID_YEARS,
) -> DataFrame:
    """Return cards that expired before ``as_of``, with addresses, for holders in known districts."""
    expiry = add_years(F.col("card_issued"), valid_years).alias("date_of_expiry")
    cards = disp.filter("card_id IS NOT NULL").select("client_id", "card_id", expiry)
    addresses = client.filter("a2 IS NOT NULL").selectExpr("client_id", "a3 AS address")
    return lookup(
        cards.filter(F.col("date_of_expiry") < as_of), addresses, ["client_id"], "inner"
    )


def refresh_expired_cards(
    namespace: Namespace, disp: DataFrame, client: DataFrame, as_of: dt.date
) -> DataFrame:
    """Overwrite the expired cards table with the snapshot for ``as_of`` and return the table."""
    namespace.replace(CARD_TABLE, expired_cards(disp, client, as_of))
    return namespace.read(CARD_TABLE)


def find_linked_client_groups(disp: DataFrame, loan: DataFrame) -> DataFrame:
    """Assign each client to a connected component of shared accounts and add the group's totals.

    Each client of an account is linked to the account's lowest client id, which needs one edge per
    disposition rather than one per client pair. The account's loans are attributed to that same
    client to avoid double counting.
    """
    client_accounts = disp.select("client_id", "account_id").dropna()
    accounts = client_accounts.groupBy("account_id").agg(
        F.min("client_id").alias("first_client")
    )
    edges = lookup(client_accounts, accounts, ["account_id"], "inner").select(
        "client_id", "first_client"
    )
    groups = connected_components(edges.toDF("source", "target")).toDF(
        "client_id", "group_id"
    )
    members = (
        client_accounts.select("client_id").distinct().join(groups, "client_id", "left")
    )
    members = members.withColumn("group_id", F.coalesce("group_id", "client_id"))

    account_totals = loan.groupBy("account_id").agg(
        F.count("*").alias("loans"), F.sum("amount").alias("amount")
    )
    by_first_client = accounts.join(account_totals, "account_id", "left").groupBy(
        "first_client"
    )
    client_totals = by_first_client.agg(
        F.count("*").alias("accounts"), *sum_columns("loans", "amount")
    )
    member_totals = members.join(
        client_totals, F.expr("client_id = first_client"), "left"
    )
    group_totals = member_totals.groupBy("group_id").agg(
        F.count("*").alias("group_clients"),
        F.sum("accounts").alias("group_accounts"),
        F.expr("coalesce(sum(loans), 0) AS group_loans"),
        F.expr("coalesce(sum(amount), 0)").cast(MONEY_TOTAL_TYPE).alias("group_amount"),
    )
    return lookup(members, group_totals, ["group_id"])
