"""Linear models: MLlib on hashed features for prediction, and an exact fit for inference.

An example's ``terms`` are an array of hashed categorical features, such as "carrier is NA" or
"hour is 17". Feature hashing needs no pass to build a vocabulary, and treats a missing or unseen
value as just another category.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cache
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.sources.folders import join_path, exists, read_text, write_text
from tallyfold.sources.parquet import materialize, store
from tallyfold.sources.reports import write_metrics_report

logger = logging.getLogger(__name__)

_SCORE_BINS = 10_000


@dataclass(frozen=True)
class TrainingConfig:
    """The number of hash buckets (``slots``) and the optimizer's ``max_iterations``.

    Colliding terms share a weight, so ``slots`` should far exceed the number of distinct terms.
    """

    slots: int = 2**14
    max_iterations: int = 100


def terms(**features: Column | str) -> Column:
    """Build the ``terms`` array column, with one hash per named feature."""
    hashes = (F.xxhash64(F.lit(name), value) for name, value in features.items())
    return F.array(*hashes).alias("terms")


def band(value: Column, lower_bound: float, upper_bound: float, width: float) -> Column:
    """Clamp a value to the bounds and return its fixed-width bin index, or null for NaN."""
    clamped = F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))
    return F.when(value.isNotNull() & ~F.isnan(value), F.ceil(clamped / width))


@dataclass(frozen=True)
class HashedLinearModel:
    """A linear model with an intercept and one weight per hash bucket."""

    intercept: float
    weights: list[float]
    iterations: int = 0
    converged: bool = True

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        estimator: LogisticRegression | LinearRegression,
        prior: float,
        fitting: TrainingConfig = TrainingConfig(),
    ) -> Self | None:
        """Fit ``label`` on ``terms``, weighting rows by ``count``. Return None without examples.

        ``prior`` is the regularization strength, expressed as an equivalent number of examples.
        It shrinks weights towards zero to avoid overfitting rare terms.
        """
        examples = materialize(examples)
        total_count = examples.agg(F.sum("count")).first()[0]
        if not total_count:
            return None
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=fitting.slots
        )
        estimator.setParams(
            weightCol="count", regParam=prior / total_count, standardization=False
        )
        estimator.setParams(maxIter=fitting.max_iterations, tol=1e-4)
        model = estimator.fit(hashing_tf.transform(examples))
        iterations = model.summary.totalIterations
        converged = iterations < fitting.max_iterations
        if not converged:
            logger.warning(
                "the model has not converged after %d iterations", iterations
            )
        return cls(
            model.intercept,
            model.coefficients.toArray().tolist(),
            iterations,
            converged,
        )

    def convergence(self) -> dict[str, object]:
        """Return convergence metrics and the fraction of slots used. If near 1, add more slots."""
        used_fraction = np.count_nonzero(self.weights) / len(self.weights)
        return {
            "iterations": self.iterations,
            "converged": self.converged,
            "slots_used": used_fraction,
        }

    def score(self) -> Column:
        """Return the intercept plus the sum of the weights of a row's ``terms``.

        Uses plain SQL to avoid building a vector per row; ``hash`` matches ``HashingTF``.
        """
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")

        def add_weight(acc: Column, term: Column) -> Column:
            return acc + weights[F.pmod(F.hash(term), len(self.weights))]

        return F.aggregate("terms", F.lit(self.intercept), add_weight)

    def probability(self) -> Column:
        """Return the probability of label 1, for a model whose score is the log-odds."""
        return (1 / (1 + F.exp(-self.score()))).alias("probability")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON file."""
        write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a model written by :meth:`save`."""
        if not exists(spark, path):
            raise FileNotFoundError(
                f"there is no saved model at {path}; train one first"
            )
        return cls(**json.loads(read_text(spark, path)))


def evaluate_classifier(predictions: DataFrame) -> dict[str, float | None]:
    """Return the row count, ROC AUC, and mean ``label`` and ``probability``.

    For the AUC, probabilities are grouped into bins of width 0.0001, so only the bins are sorted.
    """
    bins = predictions.groupBy(
        F.floor(F.col("probability") * _SCORE_BINS).alias("step")
    ).agg(
        F.expr("double(sum(label)) AS ones"),
        F.expr("double(sum(1 - label)) AS zeros"),
        F.expr("sum(probability) AS expected"),
    )
    bins = bins.withColumn("zeros_so_far", F.sum("zeros").over(Window.orderBy("step")))
    metrics = bins.selectExpr(
        "bigint(coalesce(sum(ones + zeros), 0)) AS rows",
        "try_divide(sum(ones * (zeros_so_far - zeros / 2)), sum(ones) * sum(zeros)) AS roc_area",
        "sum(ones) / sum(ones + zeros) AS mean_label",
        "sum(expected) / sum(ones + zeros) AS mean_probability",
    )
    return metrics.first().asDict()


def train_and_score(
    examples: DataFrame,
    key: str,
    output_dir: str,
    fitting: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the examples that are not ``held_out`` and return scores for the holdout set.

    Identical examples are aggregated into one weighted row, so with binned features the data read
    per iteration stays bounded as the table grows. With no training data, every probability is
    0.5. Writes ``model.json``, ``scores`` and a metrics report for each to ``output_dir``.
    """
    spark = examples.sparkSession
    training_counts = examples.filter("NOT held_out").groupBy("label", "terms").count()
    estimator = LogisticRegression(family="binomial")
    model = HashedLinearModel.fit(
        training_counts, estimator, prior=20.0, fitting=fitting
    )
    model = model or HashedLinearModel(intercept=0.0, weights=[0.0])
    model.save(spark, join_path(output_dir, "model.json"))
    write_metrics_report(spark, output_dir, "convergence", model.convergence())
    predictions = examples.filter("held_out").select(key, "label", model.probability())
    scores = store(predictions, join_path(output_dir, "scores"))
    write_metrics_report(
        spark, output_dir, "held_out_quality", evaluate_classifier(scores)
    )
    return scores


def _compute_likelihood_derivatives(
    groups: DataFrame,
    features: Sequence[str],
    trials: str,
    successes: str,
    coefficients: Sequence[float],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log-likelihood gradient, negative Hessian and each feature's max magnitude."""
    log_odds = " + ".join(
        f"_at[{index}] * {name}" for index, name in enumerate(features)
    )
    # Compute both probabilities directly, since 1 - p loses precision when p is near 1.
    probabilities = {
        "_yes": f"1 / (1 + exp(-({log_odds})))",
        "_no": f"1 / (1 + exp({log_odds}))",
    }
    df = groups.withColumn("_at", F.lit(np.array(coefficients)))
    df = df.withColumns({name: F.expr(sql) for name, sql in probabilities.items()})
    residual = f"({successes} * _no - ({trials} - {successes}) * _yes)"
    agg_exprs = (
        [f"sum({residual} * {a})" for a in features],
        [f"sum({trials} * _yes * _no * {a} * {b})" for a in features for b in features],
        [f"max(abs(double({a})))" for a in features],
    )
    totals = df.selectExpr(
        *(f"array({', '.join(exprs)})" for exprs in agg_exprs)
    ).first()
    gradient, neg_hessian, max_magnitudes = (
        np.array(values, float) for values in totals
    )
    return gradient, neg_hessian.reshape(len(features), -1), max_magnitudes


def _find_step_size(slope: Callable[[float], float]) -> float:
    """Line-search the Newton step size, given the log-likelihood's directional derivative.

    The step is halved while it overshoots the maximum. If the slope is still steep after a full
    step, as when an outlier dominates the Hessian, it is doubled while the slope stays positive.
    """
    step_size = 1.0
    if slope(step_size) > slope(0) / 4:
        while slope(2 * step_size) > 0:
            step_size *= 2
    while step_size and slope(step_size) < -slope(0) / 20:
        step_size /= 2
    return step_size


def fit_exact_logistic_regression(
    groups: DataFrame,
    features: Sequence[str],
    trials: str,
    successes: str,
    max_steps: int = 200,
) -> list[float] | None:
    """Fit maximum-likelihood coefficients for a few ``features`` using Newton's method.

    Each point evaluated costs one aggregation. All checks are invariant to feature scale. Logs the
    reason and returns None if no unique finite fit exists, and raises ``RuntimeError`` if the fit
    has not converged after ``max_steps``.
    """
    derivatives_at = cache(
        lambda *point: _compute_likelihood_derivatives(
            groups, features, trials, successes, point
        )
    )
    coefficients = np.zeros(len(features))
    for _ in range(max_steps):
        gradient, neg_hessian, max_magnitudes = derivatives_at(*coefficients)
        scale = np.sqrt(neg_hessian.diagonal())
        if not (np.isfinite(neg_hessian).all() and scale.all()):
            logger.warning(
                "no fit: an input is missing, zero or infinite, or decides the outcome"
            )
            return None
        scaled_hessian = neg_hessian / scale / scale[:, None]
        if np.linalg.matrix_rank(scaled_hessian, tol=1e-13) < len(features):
            logger.warning(
                "no fit: the inputs depend on each other, or decide the outcome"
            )
            return None
        step = np.linalg.solve(scaled_hessian, gradient / scale) / scale
        # Convergence is quadratic, so after a log-odds change this small only rounding error remains.
        if np.all(
            np.abs(step) * max_magnitudes
            < 1e-7 * (1 + np.abs(coefficients) * max_magnitudes)
        ):
            return (coefficients + step).tolist()
        coefficients = coefficients + step * _find_step_size(
            lambda t: derivatives_at(*(coefficients + t * step))[0] @ step
        )
    raise RuntimeError(f"the regression has not converged after {max_steps} steps")
