"""Job market analytics computed from cleaned offers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.bins import Bins
from tallyfold.functions.numbers import percent_of
from tallyfold.operators.aggregates import (
    compute_min_bundle_price,
    find_groups_with_all_items,
)
from tallyfold.operators.columns import union_with_label
from tallyfold.operators.distribution import histogram, summarize
from tallyfold.operators.joins import filter_extreme_rows
from tallyfold.operators.ordering import (
    top_n_per_group,
    with_row_number,
    summary_row_number,
)
from tallyfold.sources.parquet import materialize

# The job board's location value for remote work, after cleaning.
REMOTE_LOCATION = "zdalnie"
# Maps each data team role to the output column for its lowest salary.
TEAM_ROLE_COLUMNS = {
    "data analyst": "analyst_low",
    "data engineer": "engineer_low",
    "data scientist": "scientist_low",
}
# Offers at or below this mean salary are excluded from the count per search term.
LOW_SALARY_THRESHOLD = 5000
SALARY_BINS = Bins(5000, 29500, 500)

SOURCE_ORDER = ("search_id", "page", "page_id", "position")
_OFFER_COLUMNS = (
    "page_id position run_date job name company location salary_low salary_high".split()
)


def _filter_on_site(offers: DataFrame) -> DataFrame:
    return offers.filter(F.col("location") != REMOTE_LOCATION)


def count_by_job(offers: DataFrame, above: int = LOW_SALARY_THRESHOLD) -> DataFrame:
    """Count offers with a mean salary greater than ``above``, per snapshot and search term."""
    filtered = offers.filter(F.col("salary_avg") > above)
    return filtered.groupBy("run_date", "job").agg(F.count("*").alias("offers"))


def count_by_city(offers: DataFrame) -> DataFrame:
    """Count offers per snapshot and city, excluding remote offers."""
    return (
        _filter_on_site(offers)
        .groupBy("run_date", "location")
        .agg(F.count("*").alias("offers"))
    )


def get_first_offers_per_job(offers: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` offers per snapshot and search term, in source order."""
    first_offers = top_n_per_group(
        offers, ["run_date", "job"], SOURCE_ORDER, n, "place"
    )
    return first_offers.select(*_OFFER_COLUMNS, "place")


def salary_histogram(
    offers: DataFrame, bins: Bins = SALARY_BINS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the histogram of mean salary per search term, within each ``by`` group."""
    return histogram(offers, F.col("salary_avg"), bins, "offers", by=[*by, "job"])


def pay_extremes(offers: DataFrame) -> DataFrame:
    """Return each snapshot's ``highest`` offers and its ``cheapest`` per search term, with ties."""
    materialized = materialize(offers.select(_OFFER_COLUMNS))
    extremes = {
        "highest": filter_extreme_rows(
            materialized, "salary_high", ["run_date"], highest=True
        ),
        "cheapest": filter_extreme_rows(
            materialized, "salary_low", ["run_date", "job"], highest=False
        ),
    }
    return union_with_label("kind", extremes)


def salary_series(offers: DataFrame) -> DataFrame:
    """Return mean salaries numbered from 0 in source order, per snapshot and search term."""
    # Materialize because sorting samples its input and would read the HTML a second time.
    materialized = materialize(
        offers.select("run_date", "job", *SOURCE_ORDER, "salary_avg")
    )
    return with_row_number(
        materialized, SOURCE_ORDER, "number", by=["run_date", "job"]
    ).selectExpr(
        "run_date", "job", "number - 1 AS seq", "page_id", "position", "salary_avg"
    )


def salary_bands(offers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the median range, mean salary and senior premium per search term and seniority."""
    group_key = [*by, "job", "is_senior"]
    bounds = offers.unpivot(group_key, ["salary_low", "salary_high"], "end", "salary")
    bands = (
        summarize(bounds, "salary", [50], by=[*group_key, "end"])
        .groupBy(group_key)
        .agg(
            F.max("n").alias("offers"),
            F.expr("max(if(end = 'salary_low', p50, NULL)) AS median_low"),
            F.expr("max(if(end = 'salary_high', p50, NULL)) AS median_high"),
            F.avg("mean").alias("mean_salary"),
        )
    )
    job_window = Window.partitionBy(*by, "job")
    non_senior_mean = F.max(F.expr("if(is_senior = 0, mean_salary, NULL)")).over(
        job_window
    )
    return bands.withColumn(
        "vs_regular", percent_of(F.col("mean_salary"), non_senior_mean)
    )


def find_cities_with_all_roles(
    offers: DataFrame, team: Mapping[str, str] = TEAM_ROLE_COLUMNS
) -> DataFrame:
    """Return each snapshot's cities with an offer for every role, and the count of those offers."""
    cities = find_groups_with_all_items(
        _filter_on_site(offers), ["run_date", "location"], "job", list(team)
    )
    return cities.withColumnRenamed("count", "offers")


def team_cost(
    offers: DataFrame, team: Mapping[str, str] = TEAM_ROLE_COLUMNS
) -> DataFrame:
    """Compute the minimum team cost in each city with every role, ranked within the snapshot."""
    group_key = ["run_date", "location"]
    costs = compute_min_bundle_price(
        _filter_on_site(offers), group_key, "job", "salary_low", team, "team_cost"
    )
    position = summary_row_number(["team_cost", "location"], by=["run_date"])
    return costs.withColumn("position", position)
