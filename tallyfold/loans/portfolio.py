"""Loan portfolio reports: volumes over time, rankings and repayment by borrower demographics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.numbers import half_up_sql
from tallyfold.loans.bank import (
    REPAID_STATUSES,
    UNPAID_STATUSES,
    has_status,
    owners,
    aggregate_loans_by_client,
)
from tallyfold.operators.aggregates import sum_columns
from tallyfold.operators.joins import lookup, fill_missing_keys
from tallyfold.operators.ordering import with_row_number
from tallyfold.schemas import MONEY_TOTAL_TYPE

RUN_YEAR = 2023


def rollup(loan: DataFrame) -> DataFrame:
    """Roll up loan count, mean and sum by month (level 0), quarter (1), year (2) and total (3)."""
    levels = ("year", "quarter", "month")
    monthly_totals = loan.groupBy(
        *(F.expr(f"{level}(date) AS {level}") for level in levels)
    ).agg(
        F.count("*").alias("loans"),
        F.count("amount").alias("priced"),
        F.sum("amount").alias("sum"),
    )
    totals = monthly_totals.rollup(*levels).agg(
        F.bit_count(F.grouping_id()).alias("level"),
        F.sum("loans").alias("loans"),
        F.expr("try_divide(double(sum(sum)), sum(priced)) AS avg_amount"),
        F.sum("sum").cast(MONEY_TOTAL_TYPE).alias("sum_amount"),
    )
    return totals.select("level", *levels, "loans", "avg_amount", "sum_amount")


def account_ranking(loan: DataFrame) -> DataFrame:
    """Rank repaid loans by account loan count, loan amount and account average amount.

    Loans with a null ``account_id`` are treated as a single account.
    """
    repaid = loan.filter(has_status(*REPAID_STATUSES)).select(
        "loan_id", "account_id", "amount"
    )
    accounts = repaid.groupBy("account_id").agg(
        F.count("*").alias("account_loans"),
        F.expr("nullif(count(amount), 0) AS priced"),
        F.sum("amount").alias("sum"),
    )
    # Sort on whole and fractional cents to distinguish averages that are equal as doubles.
    accounts = accounts.selectExpr(
        "account_id",
        "account_loans",
        "double(sum) / priced AS account_avg_amount",
        "100 * sum div priced AS mean_cents",
        "double(100 * sum % priced) / priced AS cent_fraction",
    )
    sort_keys = [
        F.desc("account_loans"),
        F.desc("amount"),
        "mean_cents",
        "cent_fraction",
        "loan_id",
    ]
    loans = lookup(repaid, accounts, ["account_id"], nulls_match=True)
    return with_row_number(loans, sort_keys, "position").drop(
        "mean_cents", "cent_fraction"
    )


def repayment_by_gender(
    loan: DataFrame, disp: DataFrame, client: DataFrame
) -> DataFrame:
    """Count repaid and unpaid loans by owner gender, with the repayment rate in whole percent."""
    borrowers = aggregate_loans_by_client(
        loan.filter(has_status(*REPAID_STATUSES, *UNPAID_STATUSES)),
        owners(disp),
        client,
        repaid=F.count_if(has_status(*REPAID_STATUSES)),
        unpaid=F.count_if(has_status(*UNPAID_STATUSES)),
    )
    gender_totals = borrowers.groupBy("gender").agg(*sum_columns("repaid", "unpaid"))
    return gender_totals.withColumn(
        "repaid_pct", F.expr(half_up_sql("100 * repaid", "repaid + unpaid"))
    )


def control_total(loan: DataFrame, disp: DataFrame, client: DataFrame) -> DataFrame:
    """Reconcile repaid and unpaid loan counts before and after joining to account owners.

    ``lost`` counts loans with no known owner; ``extra`` counts rows added by additional owners.
    """
    known_owners = lookup(
        owners(disp), client.select("client_id"), ["client_id"], "left_semi"
    )
    owner_counts = known_owners.groupBy("account_id").agg(F.count("*").alias("owners"))
    accounts = loan.groupBy("account_id").agg(
        F.count_if(has_status(*REPAID_STATUSES)).alias("repaid"),
        F.count_if(has_status(*UNPAID_STATUSES)).alias("unpaid"),
    )
    status_classes = ["repaid", "unpaid"]
    account_counts = accounts.join(owner_counts, "account_id", "left").fillna(
        0, ["owners"]
    )
    by_class = account_counts.unpivot("owners", status_classes, "status_class", "count")
    totals = by_class.groupBy("status_class").agg(
        F.expr("sum(count) AS loans"),
        F.expr("sum(count * owners) AS joined"),
        F.expr("sum(if(owners = 0, count, 0)) AS lost"),
        F.expr("sum(count * greatest(owners - 1, 0)) AS extra"),
    )
    filled_totals = fill_missing_keys(
        totals, "status_class", F.lit(status_classes), zeros=totals.columns[1:]
    )
    return filled_totals.withColumn("balanced", F.expr("lost = 0 AND extra = 0"))


def borrower_age(
    loan: DataFrame, disp: DataFrame, client: DataFrame, run_year: int = RUN_YEAR
) -> DataFrame:
    """Compute the average owner age in ``run_year`` by gender, weighted by loan count."""
    borrowers = aggregate_loans_by_client(
        loan, owners(disp), client, loans=F.count("*")
    )
    mean_birth_year = half_up_sql(
        "sum(loans * year(birth_date))", "sum(if(birth_date IS NULL, 0, loans))"
    )
    return borrowers.groupBy("gender").agg(
        F.sum("loans").alias("loans"),
        (run_year - F.expr(mean_birth_year)).alias("avg_age"),
    )
