"""Features and labels for predicting the probability of loan default."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.loans.bank import REPAID_STATUSES, UNPAID_STATUSES, has_status, owners
from tallyfold.operators.joins import lookup
from tallyfold.operators.learning import band, terms

# Loans granted before this date form the training set; the rest form the holdout set.
HOLDOUT_START_DATE = dt.date(2018, 1, 1)


def build_loan_default_examples(
    loan: DataFrame, disp: DataFrame, client: DataFrame
) -> DataFrame:
    """Build one labelled example per loan with a non-null date and a known outcome.

    Features are the loan's amount, payments, district and owner age (averaged over all owners).
    """
    owner_birth_dates = lookup(
        owners(disp), client.select("client_id", "birth_date"), ["client_id"], "inner"
    )
    accounts = owner_birth_dates.groupBy("account_id").agg(
        F.avg(F.year("birth_date")).alias("birth_year")
    )
    labelled_loans = loan.filter(
        has_status(*REPAID_STATUSES, *UNPAID_STATUSES) & F.col("date").isNotNull()
    )
    features = terms(
        amount=band(F.log("amount"), 9, 14, width=0.5),
        payments=band(F.log("payments"), 5, 11, width=0.25),
        payment_class=band(F.log("payments"), 5, 11, width=1),
        age=band(F.expr("year(date) - birth_year"), 20, 80, width=10),
        district="account_district_id",
    )
    return lookup(labelled_loans, accounts, ["account_id"]).select(
        "loan_id",
        has_status(*UNPAID_STATUSES).cast("int").alias("label"),
        (F.col("date") >= HOLDOUT_START_DATE).alias("held_out"),
        features,
    )
