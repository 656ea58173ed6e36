"""Offer study pipeline: parse the pages once, then run every analysis on the snapshots."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.concurrency import run_concurrently
from tallyfold.offers import market, snapshots
from tallyfold.offers.extract import clean_offers, foreign_offers
from tallyfold.offers.snapshots import OfferSource
from tallyfold.operators.columns import union_with_label
from tallyfold.sources.folders import join_path
from tallyfold.sources.snapshots import DatedSnapshots

# Result name -> (analysis of the cleaned offers, SQL expression summed for its control total).
ANALYSES = {
    "offers_salary_series": (market.salary_series, "(seq + 1) * salary_avg"),
    "offers_salary_bands": (
        partial(market.salary_bands, by=["run_date"]),
        "median_low",
    ),
    "offers_pay_extremes": (market.pay_extremes, "salary_low"),
    "offers_count_by_job": (market.count_by_job, "offers"),
    "offers_count_by_city": (market.count_by_city, "offers"),
    "offers_salary_histogram": (
        partial(market.salary_histogram, by=["run_date"]),
        "offers",
    ),
    "offers_team_cost": (market.team_cost, "team_cost"),
}


def run_offer_study(source: OfferSource, output_dir: str) -> DataFrame:
    """Write the snapshots and results by run date, and return result row counts and control totals.

    If the source has no pages, the study starts from its interim snapshots. Only the source's run
    dates are read and overwritten, each as CSV in ``<result>/run_date=<date>``.
    """
    spark, run_date = source.spark, source.run_date
    run_dates_df = listings = source.extracted()
    if source.has_pages():
        run_dates_df, interim = source.pages(), snapshots.interim(output_dir)
        interim.write(listings, run_dates_df)
        listings = interim.read(spark, run_date)
    processed = snapshots.processed(output_dir)
    processed.write(clean_offers(listings), run_dates_df)
    offers = processed.read(spark, run_date)

    def write_and_summarize(
        name: str, df: DataFrame, analyze: Callable, total_expr: str
    ) -> DataFrame:
        result_df = analyze(df)
        result_snapshots = DatedSnapshots(
            join_path(output_dir, name), dict(result_df.dtypes)
        )
        result_snapshots.write(result_df, run_dates_df)
        total = F.sum(F.expr(total_expr).cast("double")).alias("total")
        by_date = result_snapshots.read(spark, run_date).groupBy("run_date")
        return by_date.agg(F.count("*").alias("row_count"), total)

    tasks = {name: (offers, *analysis) for name, analysis in ANALYSES.items()}
    tasks["offers_foreign_currency"] = (listings, foreign_offers, "salary_low")
    totals = run_concurrently(
        spark,
        *(partial(write_and_summarize, name, *args) for name, args in tasks.items())
    )

    result_name = F.explode(F.lit(list(tasks))).alias("result")
    expected_keys = (
        listings.select("run_date").distinct().select("run_date", result_name)
    )
    summary = union_with_label("result", dict(zip(tasks, totals)))
    return expected_keys.join(summary, ["run_date", "result"], "left").fillna(0)
