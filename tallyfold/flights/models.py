"""Models for predicting the probability of a departure delay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.flights.lookups import with_manufacture_year, with_origin_weather
from tallyfold.flights.selection import DATE_PART_COLUMNS, count_delays, with_date
from tallyfold.functions.numbers import fahrenheit_to_celsius
from tallyfold.operators.learning import (
    TrainingConfig,
    HashedLinearModel,
    band,
    fit_exact_logistic_regression,
    terms,
    train_and_score,
)
from tallyfold.sources.parquet import materialize

# Train/test split: days of the month up to and including this one are used for training.
LAST_TRAINING_DAY = 21


def build_delay_features(
    flights: DataFrame, aircraft: DataFrame, airport_list: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add ``terms``: the schedule, aircraft and weather features available before departure."""
    enriched = with_manufacture_year(with_date(flights), aircraft)
    enriched = with_origin_weather(
        enriched, airport_list, weather, ["prcp", "snow", "awnd", "tmax"]
    )
    feature_terms = terms(
        month="month",
        weekday="day_of_week",
        carrier="op_unique_carrier",
        origin="origin_airport_id",
        hour=band(F.col("crs_dep_time"), 0, 2400, width=100),
        part_of_day=band(F.col("crs_dep_time"), 0, 2400, width=400),
        distance=band(F.col("distance"), 0, 3000, width=1500),
        built=band(F.col("manufacture_year"), 1980, 2030, width=10),
        rain=band(F.col("prcp"), 0, 2, width=0.25),
        snow=band(F.col("snow"), 0, 6, width=2),
        wind=band(F.col("awnd"), 0, 25, width=5),
        warmth=band(F.col("tmax"), 15, 105, width=15),
    )
    return enriched.select(*flights.columns, feature_terms)


def train_delay_classifier(
    features: DataFrame, output_dir: str, config: TrainingConfig
) -> DataFrame:
    """Train on each month's first days, save the model, and score the held-out flights."""
    examples = features.filter(
        "dep_delay IS NOT NULL AND day_of_month IS NOT NULL"
    ).select(
        "id",
        F.col("is_delayed").cast("int").alias("label"),
        (F.col("day_of_month") > LAST_TRAINING_DAY).alias("held_out"),
        "terms",
    )
    return train_and_score(examples, "id", output_dir, config)


def forecast_delays(
    model_path: str,
    schedule: DataFrame,
    aircraft: DataFrame,
    airport_list: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Predict the delay ``probability`` of each scheduled flight; no labels are required.

    The saved model is never modified. A missing model raises an error instead of being retrained.
    """
    model = HashedLinearModel.load(schedule.sparkSession, model_path)
    features = build_delay_features(schedule, aircraft, airport_list, weather)
    return features.select("id", model.probability())


def fit_weather_regression(
    flights: DataFrame, airport_list: DataFrame, weather: DataFrame
) -> DataFrame:
    """Estimate delay odds ratios per degree Celsius, inch of rain, mph of wind and 1,000 miles.

    Flights with the same origin, day and distance share the same features, so the logistic
    regression is fit on grouped counts. The ratios are null if the data do not determine them.
    """
    measures = ["tmax", "prcp", "awnd"]
    daily_counts = with_date(
        count_delays(flights, "origin_airport_id", *DATE_PART_COLUMNS, "distance")
    )
    features = {
        "intercept": F.lit(1.0),
        "tmax_celsius": fahrenheit_to_celsius(F.col("tmax")),
        "prcp": F.col("prcp"),
        "awnd": F.col("awnd"),
        "distance_1000": F.col("distance") / 1000,
    }
    enriched = with_origin_weather(
        daily_counts, airport_list, weather, measures
    ).dropna(subset=measures)
    groups = materialize(
        enriched.withColumns(features).select(*features, "flights", "delayed")
    )
    coefficients = fit_exact_logistic_regression(
        groups, list(features), trials="flights", successes="delayed"
    )
    odds_ratios = (
        F.struct(
            F.lit(term).alias("term"), F.exp(F.lit(coefficient)).alias("odds_ratio")
        )
        for term, coefficient in zip(features, coefficients or [None] * len(features))
    )
    total = groups.selectExpr("coalesce(sum(flights), 0) AS n")
    return total.select(F.inline(F.array(*odds_ratios)), "n")
