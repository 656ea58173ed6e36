"""Offer counts over a stream of saved result pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.offers.extract import HOME_CURRENCY, extract_offers


def offer_counts(pages_df: DataFrame) -> DataFrame:
    """Aggregate page and listing counts and the PLN salary range per run date and search term."""
    is_home_currency = F.col("salary_currency") == HOME_CURRENCY
    return (
        extract_offers(pages_df, keep_empty_pages=True)
        .groupBy("run_date", "job")
        .agg(
            F.expr("count_if(coalesce(position, 1) = 1) AS pages"),
            F.count("position").alias("listings"),
            F.count_if(is_home_currency).alias("pln_offers"),
            F.min(F.when(is_home_currency, F.col("salary_low"))).alias("lowest_salary"),
            F.max(F.when(is_home_currency, F.col("salary_high"))).alias(
                "highest_salary"
            ),
        )
    )
