"""Salary regression model, which also scores offers that have no usable salary."""

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.offers.extract import HOME_CURRENCY, clean_offers
from tallyfold.operators.learning import TrainingConfig, HashedLinearModel
from tallyfold.sources.parquet import materialize

# Snapshots up to and including this date form the training set; later ones form the test set.
TRAINING_END_DATE = dt.date(2023, 5, 20)
# Predictions are capped at this value, since no listing can state a higher salary.
MAX_SALARY = 1e15


def _build_examples(offers: DataFrame) -> DataFrame:
    is_labeled = F.col("salary_currency").eqNullSafe(HOME_CURRENCY)
    split = (
        F.when(~is_labeled, "unpriced")
        .when(F.col("run_date") <= TRAINING_END_DATE, "train")
        .otherwise("test")
    )
    title_tokens = F.regexp_extract_all(
        F.coalesce("name", F.lit("")), F.lit(r"[\p{L}\p{N}+#]+"), 0
    )
    fields = ("job", "location", "technology", "company")
    categorical_terms = F.array(
        *(F.concat_ws("=", F.lit(field), field) for field in fields)
    )
    return clean_offers(offers, currency=None).select(
        "page_id",
        "position",
        split.alias("split"),
        F.when(is_labeled, F.col("salary_avg")).alias("salary_avg"),
        F.transform(
            F.array_union(title_tokens, categorical_terms),
            lambda term: F.xxhash64(term),
        ).alias("terms"),
    )


def estimate_salaries(
    offers: DataFrame, config: TrainingConfig = TrainingConfig()
) -> tuple[DataFrame, HashedLinearModel | None]:
    """Return each offer's ``predicted`` mean salary and the model, both null without training data.

    Seniority, role and city have multiplicative effects, so a linear model is fitted to log salary.
    Offers with identical features, such as repeats across searches, become one weighted row.
    """
    examples = materialize(_build_examples(offers))
    output_columns = ("page_id", "position", "split", "salary_avg")
    train = examples.filter("split = 'train'").withColumn(
        "log_pay", F.log1p("salary_avg")
    )
    weighted_train = train.groupBy("terms").agg(
        F.avg("log_pay").alias("label"), F.count("*").alias("count")
    )
    model = HashedLinearModel.fit(
        weighted_train, LinearRegression(), prior=0.5, fitting=config
    )
    if model is None:
        return examples.selectExpr(*output_columns, "double(NULL) AS predicted"), None
    prediction = F.least(
        F.greatest(F.expm1(model.score()), F.lit(0.0)), F.lit(MAX_SALARY)
    )
    return examples.select(*output_columns, prediction.alias("predicted")), model


def held_out_error(estimates: DataFrame) -> dict[str, float | None]:
    """Compute the test set's mean absolute error for the model and a training-mean baseline."""
    baseline = estimates.filter("split = 'train'").agg(F.avg("salary_avg")).scalar()
    errors = (
        estimates.filter("split = 'test'")
        .withColumn("guess", baseline)
        .selectExpr(
            "count(*) AS rows",
            "avg(abs(predicted - salary_avg)) AS mean_absolute_error",
            "avg(abs(guess - salary_avg)) AS error_of_training_mean",
        )
    )
    return errors.first().asDict()
