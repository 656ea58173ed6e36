"""Sketches and samples stay within their error bounds, and models generalise to held-out rows."""

import json
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import HashingTF

from tallyfold.definitions import load_sql_definitions
from tallyfold.flights import approximate, jobs
from tallyfold.loans.jobs import loan_default_model
from tallyfold.operators.learning import (
    TrainingConfig,
    HashedLinearModel,
    fit_exact_logistic_regression,
    terms,
    train_and_score,
)
from tallyfold.revenue.jobs import approx_revenue_cutoff
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_df,
    query,
    read_table_rows,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_flown_values(data_dir, *columns, skip_year=0):
    """Return the given columns of non-cancelled flights, dropping rows with missing values."""
    flown = (
        row for row in read_table_rows(data_dir, "flight") if row["cancelled"] == 0
    )
    rows = (
        tuple(row[name] for name in columns)
        for row in flown
        if row["year"] != skip_year
    )
    return [
        row for row in rows if not any(pd.isna(value) or value == "" for value in row)
    ]


def test_delay_percentiles_are_within_error_bounds(spark, data_dir):
    delays = defaultdict(list)
    flights = read_flown_values(
        data_dir, "origin_airport_id", "dep_delay_new", skip_year=2020
    )
    for airport, delay in flights:
        delays[airport].append(delay)
    rows = jobs.approx_delay_percentiles(spark, data_dir).collect()
    assert len(rows) == len(delays)
    for airport, n, *estimates in rows:
        values = np.array(delays[airport])
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.75, 0.9, 0.95, 0.99), estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.002) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * n - 1


def test_distinct_aircraft_counts_are_within_error_bounds(spark, as_if_large, data_dir):
    tail_nums = defaultdict(list)
    flights = read_flown_values(
        data_dir, "origin_airport_id", "year", "month", "tail_num"
    )
    for airport, year, month, tail_num in flights:
        tail_nums["month", airport, year, month].append(tail_num)
        tail_nums["all", airport, None, None].append(tail_num)
    rows = jobs.approx_distinct_aircraft(spark, data_dir).collect()
    assert len(rows) == len(tail_nums)
    for row in rows:
        assert row.flights == len(tail_nums[row[:4]])
        assert row.aircraft == pytest.approx(
            len(set(tail_nums[row[:4]])), rel=0.03, abs=1
        )


def test_busy_route_counts_are_within_error_bounds(spark, as_if_large, data_dir):
    route_counts = Counter(
        read_flown_values(data_dir, "origin_airport_id", "dest_airport_id")
    )
    total = route_counts.total()
    actual = {
        row[:2]: row for row in jobs.approx_busy_routes(spark, data_dir).collect()
    }
    assert {
        route for route, count in route_counts.items() if count >= 0.005 * total
    } <= set(actual)
    for route, row in actual.items():
        assert row.total == total and route_counts[route] >= 0.003 * total
        assert abs(row.flights_estimate - route_counts[route]) <= 0.001 * total


def test_sketches_stay_accurate_beyond_capacity(spark, as_if_large):
    # Two routes account for 0.6% and 0.2% of flights; every other flight has a unique route.
    flights_df = spark.range(300_000, numPartitions=6).selectExpr(
        "1L AS origin_airport_id",
        "CASE WHEN id % 1000 < 6 THEN -1 WHEN id % 1000 < 8 THEN -2 ELSE id END AS dest_airport_id",
        "2019L AS year",
        "id % 2 AS month",
        "string(id % 50000) AS tail_num",
        "double(id) AS dep_delay",
    )
    [frequent_route] = approximate.find_frequent_routes(flights_df).collect()
    assert frequent_route == (1, -1, pytest.approx(1800, abs=150), 300_000)
    aircraft = {
        row.month: row.aircraft
        for row in approximate.estimate_distinct_aircraft(flights_df).collect()
    }
    assert aircraft == pytest.approx({0: 25_000, 1: 25_000, None: 50_000}, rel=0.03)
    percentiles = approximate.estimate_delay_percentiles(flights_df).first()[2:]
    assert percentiles == pytest.approx(
        [3000 * p for p in approximate.DELAY_PERCENTILES], abs=600
    )


def test_revenue_cutoffs_are_within_error_bounds(spark, data_dir):
    payloads = [
        row["actor_payload"] for row in read_table_rows(data_dir, "actor_analytics")
    ]
    payloads = [payload for payload in payloads if payload is not None]
    rows = approx_revenue_cutoff(spark, data_dir).collect()
    assert [row[:2] for row in rows] == [
        (percent, len(payloads)) for percent in (1, 5, 10, 20, 50)
    ]
    for percent, n, cutoff, num_actors, share in rows:
        if not n:
            assert (cutoff, num_actors, share) == (None, 0, None)
            continue
        top_payloads = [payload for payload in payloads if payload >= cutoff]
        expected_count = n * percent / 100
        tolerance = 0.001 * n + 1
        assert (
            cutoff in top_payloads
            and num_actors == len(top_payloads) >= expected_count - tolerance
        )
        assert num_actors - top_payloads.count(cutoff) <= expected_count + tolerance
        assert share == pytest.approx(float(100 * sum(top_payloads) / sum(payloads)))


def test_sample_matches_population_distribution(spark, sample_dir):
    sample = jobs.distance_delay_sample(spark, sample_dir).toPandas()
    population = jobs.distance_delay_sample(spark, sample_dir, size=10**6).toPandas()
    assert sample["id"].nunique() == len(sample) == 10_000 < len(population)
    for name in sample:
        for cutoff in population[name].quantile(np.linspace(0, 1, 41)):
            assert (
                abs(
                    (sample[name] <= cutoff).mean()
                    - (population[name] <= cutoff).mean()
                )
                < 0.02
            )


@pytest.mark.parametrize(
    "job, least_area, most_bias",
    [(jobs.delay_classifier, 0.66, 0.03), (loan_default_model, 0.65, 0.05)],
)
def test_classifiers_meet_held_out_auc_and_bias_thresholds(
    spark, sample_dir, tmp_path, job, least_area, most_bias
):
    scores = job(spark, sample_dir, output_dir=str(tmp_path)).toPandas()
    positives, negatives = (
        scores.probability[scores.label == label].to_numpy() for label in (1, 0)
    )
    auc = np.mean(
        [
            (negatives < score).mean() + (negatives == score).mean() / 2
            for score in positives
        ]
    )
    assert auc >= least_area
    assert abs(scores.probability.mean() - scores.label.mean()) <= most_bias
    report = json.loads((tmp_path / "reports" / "held_out_quality.json").read_text())
    assert report["roc_area"] == pytest.approx(auc, abs=0.001)


def test_sql_scoring_uses_same_feature_indices_as_hashing_tf(spark):
    model = HashedLinearModel(0.5, [float(index**2) for index in range(64)])
    df = spark.range(200).selectExpr("id", "nullif(id % 3, 0) AS kind")
    hashing_tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=64)
    hashed_df = hashing_tf.transform(df.select(terms(id="id", kind="kind")))
    for features, score in hashed_df.select("features", model.score()).collect():
        assert score == 0.5 + features.dot(np.array(model.weights))


def test_every_held_out_flight_is_scored(spark, data_dir):
    flights = read_flown_values(
        data_dir, "id", "dep_delay_new", "day_of_month", skip_year=2020
    )
    scores = jobs.delay_classifier(spark, data_dir).collect()
    assert sorted(row[:2] for row in scores) == sorted(
        (flight_id, delay > 15) for flight_id, delay, day in flights if day > 21
    )
    assert all(0 <= row.probability <= 1 for row in scores)


def test_every_held_out_loan_is_scored(spark, data_dir):
    labels = {"A": 0, "B": 1, "C": 0, "D": 1}
    expected = [
        {"loan_id": loan["loan_id"], "label": labels[loan["status"].upper()]}
        for loan in read_table_rows(data_dir, "loan")
        if loan["date"]
        and loan["date"].year >= 2018
        and (loan["status"] or "").upper() in labels
    ]
    scores_df = loan_default_model(spark, data_dir)
    assert_same_rows(
        scores_df.where("probability BETWEEN 0 AND 1").drop("probability"), expected
    )


def test_saved_model_scores_flights_before_departure(spark, awkward_dir, tmp_path):
    scores_df = jobs.delay_classifier(spark, awkward_dir, output_dir=str(tmp_path))
    tables = generate_edge_case_tables()
    null_outcomes = dict.fromkeys(["dep_delay_new", "nas_delay", "cancelled"])
    tables["flight"] = [flight | null_outcomes for flight in tables["flight"]]
    planned_dir = write_tables(tmp_path / "planned", **tables)
    forecast_df = jobs.delay_forecast(
        spark, planned_dir, model_path=str(tmp_path / "model.json")
    )
    assert forecast_df.where("probability BETWEEN 0 AND 1").count() == len(
        tables["flight"]
    )
    assert_same_rows(forecast_df.join(scores_df, "id", "semi"), scores_df.drop("label"))


@pytest.mark.parametrize(
    "label, held_out, chance", [(0, "id > 5", 0), (1, "id > 5", 1), (1, "true", 0.5)]
)
def test_handles_single_class_or_empty_training_set(
    spark, tmp_path, label, held_out, chance
):
    examples_df = spark.range(9).selectExpr(
        "id", f"{label} AS label", f"{held_out} AS held_out", "array(id) AS terms"
    )
    scores = train_and_score(examples_df, "id", str(tmp_path)).collect()
    assert scores and all(
        row.probability == pytest.approx(chance, abs=0.1) for row in scores
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_weather_regression_maximises_likelihood(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    weather = pd.DataFrame(
        query(data_dir, load_sql_definitions()["flights_airport_weather_stage"])
    )
    flights = pd.DataFrame(read_table_rows(data_dir, "flight")).merge(weather, on="id")
    flights = flights.assign(
        intercept=1.0,
        tmax_celsius=5 * (flights.tmax - 32) / 9,
        distance_1000=flights.distance / 1000,
    ).dropna(subset=["tmax", "prcp", "awnd"])
    fit = jobs.delay_weather_regression(spark, data_dir).toPandas()
    features = flights[fit.term].to_numpy()
    probabilities = 1 / (1 + np.exp(-features @ np.log(fit.odds_ratio)))
    gradient = (
        features.T @ ((flights.dep_delay_new > 15) - probabilities) / len(flights)
    )
    assert set(fit.n) == {len(flights)} and np.abs(gradient).max() < 1e-10


@pytest.mark.parametrize("rain", [1e8, 1e12])
def test_extreme_outlier_does_not_change_fit(spark, sample_dir, tmp_path, rain):
    tables = {
        t: read_table_rows(sample_dir, t)
        for t in ("flight", "airport_list", "airport_weather")
    }
    airport = {"id": 10**9, "origin_airport_id": 1, "name": "FLOODED"}
    day = {"year": 2019, "month": 1, "day_of_month": 1, "date": "2019-01-01"}
    flight = {"cancelled": 0.0, "distance": 100.0, "dep_delay_new": 60.0}
    for rows in tables.values():
        rows.append(airport | day | flight | {"prcp": rain, "tmax": 50.0, "awnd": 5.0})
    fit_df = jobs.delay_weather_regression(spark, write_tables(tmp_path, **tables))
    baseline_df = jobs.delay_weather_regression(spark, sample_dir)
    assert_same_rows(fit_df, baseline_df.withColumn("n", baseline_df.n + 1))


@pytest.mark.parametrize("unit", [1e-12, 1, 1e12])
def test_fit_is_invariant_to_feature_scale(spark, unit):
    groups = [(1, 0, 10**6, 1), (1, unit, 10, 9)]
    df = make_df(spark, groups, one="double", x="double", n="int", k="int")
    intercept, slope = fit_exact_logistic_regression(df, ["one", "x"], "n", "k")
    assert np.exp([intercept, intercept + slope * unit]) == pytest.approx(
        [1 / 999_999, 9]
    )


@pytest.mark.parametrize(
    "fitting, converged", [(TrainingConfig(), True), (TrainingConfig(64, 2), False)]
)
def test_convergence_is_reported(spark, sample_dir, tmp_path, fitting, converged):
    loan_default_model(spark, sample_dir, fitting=fitting, output_dir=str(tmp_path))
    report = json.loads((tmp_path / "reports" / "convergence.json").read_text())
    assert (
        report["converged"] is converged
        and report["iterations"] <= fitting.max_iterations
    )
    assert (
        len(HashedLinearModel.load(spark, str(tmp_path / "model.json")).weights)
        == fitting.slots
    )


def test_forecast_raises_when_model_is_missing(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        jobs.delay_forecast(spark, awkward_dir, model_path=str(tmp_path / "model.json"))


def test_weather_regression_handles_empty_input(spark, empty_dir):
    fit_df = jobs.delay_weather_regression(spark, empty_dir)
    assert fit_df.select("odds_ratio", "n").collect() == [(None, 0)] * 5


@pytest.mark.parametrize(
    "groups",
    [[(1, 2, 5, 1), (1, 2, 5, 3)], [(1, -1, 5, 0), (1, 1, 5, 5)]],
    ids=["constant", "separable"],
)
def test_fit_returns_none_without_unique_finite_solution(spark, groups):
    df = make_df(spark, groups, one="double", x="double", n="int", k="int")
    assert fit_exact_logistic_regression(df, ["one", "x"], "n", "k") is None
