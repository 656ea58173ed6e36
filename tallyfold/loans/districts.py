"""District-level reports on account owners and repaid loans.

A client's home district can differ from the account's, so each function states which it uses.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.numbers import percent_of
from tallyfold.loans.bank import (
    REPAID_STATUSES,
    has_status,
    owners,
    aggregate_loans_by_client,
)
from tallyfold.operators.joins import lookup
from tallyfold.operators.ordering import summary_row_number
from tallyfold.schemas import MONEY_TOTAL_TYPE


def client_count(disp: DataFrame, client: DataFrame) -> DataFrame:
    """Count account owners by home district name and rank the districts by that count."""
    owner_ids = (
        owners(disp).filter("account_id IS NOT NULL").select("client_id").distinct()
    )
    owner_clients = client.filter("a2 IS NOT NULL").join(owner_ids, "client_id")
    districts = owner_clients.groupBy("a2").agg(F.count("*").alias("owners"))
    return districts.withColumn(
        "position", summary_row_number([F.desc("owners"), "a2"])
    )


def repaid_loans(loan: DataFrame, disp: DataFrame) -> DataFrame:
    """Rank account districts by repaid loan count and amount, counting each loan once per owner."""
    repaid = loan.filter(
        has_status(*REPAID_STATUSES) & F.col("account_district_id").isNotNull()
    )
    accounts = repaid.groupBy(
        "account_id", F.col("account_district_id").alias("district_id")
    ).agg(F.count("*").alias("loans"), F.sum("amount").alias("amount"))
    owner_counts = owners(disp).groupBy("account_id").agg(F.count("*").alias("owners"))
    districts = (
        lookup(accounts, owner_counts, ["account_id"], "inner")
        .groupBy("district_id")
        .agg(
            F.expr("sum(loans * owners) AS repaid_loans"),
            F.expr("sum(amount * owners)")
            .cast(MONEY_TOTAL_TYPE)
            .alias("repaid_amount"),
        )
    )
    return districts.withColumns(
        {
            "count_position": summary_row_number(
                [F.desc("repaid_loans"), "district_id"]
            ),
            "amount_position": summary_row_number(
                [F.desc("repaid_amount"), "district_id"]
            ),
        }
    )


def loan_share(loan: DataFrame, disp: DataFrame, client: DataFrame) -> DataFrame:
    """Return each home district's repaid loan totals and percentage of the total repaid amount.

    ``customer_amount`` counts an owner once per loan; ``distinct_customers`` counts unique owners.
    """
    borrowers = aggregate_loans_by_client(
        loan.filter(has_status(*REPAID_STATUSES)),
        owners(disp),
        client.filter("district_id IS NOT NULL AND a2 IS NOT NULL"),
        loans=F.count("*"),
        amount=F.sum("amount"),
    )
    districts = borrowers.groupBy("district_id").agg(
        F.sum("loans").alias("customer_amount"),
        F.count("*").alias("distinct_customers"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("loans_given_amount"),
        F.sum("loans").alias("loans_given_count"),
    )
    # An unpartitioned window is safe here because there is only one row per district.
    total_amount = F.sum("loans_given_amount").over(Window.partitionBy())
    return districts.withColumn(
        "amount_share", percent_of(F.col("loans_given_amount"), total_amount)
    )
