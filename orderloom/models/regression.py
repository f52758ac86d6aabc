"""Generalised linear models, fitted with MLlib and applied as native column expressions."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, to_column
from orderloom.sources.workspace import materialize, materialize_with_metrics

# Task completion order affects the last digits of a fit. Round coefficients to this many
# decimals to make the model reproducible across runs.
COEFFICIENT_DECIMALS = 6

# Minimum regularisation, which keeps collinear features solvable at any training set size.
MIN_PENALTY = 1e-6

# Bound the linear predictor so probabilities never reach exactly 0 or 1 and rates do not overflow.
MAX_LINEAR_PREDICTOR = 30.0

# Above `MANY_EXAMPLES` rows, warm-start from a fit on a sample of about `START_EXAMPLES` rows.
MANY_EXAMPLES = 200_000
START_EXAMPLES = 50_000
WARM_START_TASKS = 4

# Once a Newton step is this small, the starting point no longer affects the rounded coefficients.
CONVERGENCE_TOLERANCE = 1e-7
MAX_ITERATIONS = 25


def fit_glm(
    examples: DataFrame,
    features: Sequence[Column],
    label: ColumnOrName,
    family: str,
    *,
    weight: Column | None = None,
    ridge: float = 1.0,
) -> Column:
    """Fit a 'binomial', 'poisson' or 'gaussian' model and return its prediction as an expression.

    The expression applies to any DataFrame with the columns used by `features`. The L2 penalty has
    the weight of about `ridge` examples, so its effect decreases as the training set grows.
    Each pass of iteratively reweighted least squares aggregates one small matrix. Large training
    sets are warm-started from a sample, so only the last few iterations scan all rows.
    """
    columns = [feature.cast("double") for feature in features]
    names = [f"feature_{index}" for index in range(len(columns))]
    training, metrics = materialize_with_metrics(
        examples.select(
            *[column.alias(name) for column, name in zip(columns, names)],
            to_column(label).cast("double").alias("label"),
            (F.lit(1.0) if weight is None else weight).alias("weight"),
        ),
        examples=F.count("*"),
        lowest=F.min("label"),
        highest=F.max("label"),
        heaviest=F.max("weight"),
    )
    if metrics["lowest"] == metrics["highest"]:
        return F.lit(
            _constant_prediction(metrics["lowest"] or 0.0, metrics["examples"], family)
        )

    # Normalise the weights: large ones make MLlib's initial estimate extreme, and the fit can diverge.
    training = training.withColumn("weight", F.col("weight") / metrics["heaviest"])
    penalty = max(ridge / metrics["examples"], MIN_PENALTY)
    coefs = None
    if family != "gaussian" and metrics["examples"] > MANY_EXAMPLES:
        sample = training.sample(START_EXAMPLES / metrics["examples"], seed=1)
        start = _fit_mllib(
            materialize(sample.repartition(WARM_START_TASKS)), names, family, penalty
        )
        coefs = _refine_with_newton(training, names, family, penalty, start)
    if coefs is None:
        coefs = _fit_mllib(training, names, family, penalty)
    intercept, *slopes = [round(float(coef), COEFFICIENT_DECIMALS) for coef in coefs]
    predictor = sum(
        (column * slope for column, slope in zip(columns, slopes)), F.lit(intercept)
    )
    if family == "gaussian":
        return predictor
    predictor = clip(predictor, -MAX_LINEAR_PREDICTOR, MAX_LINEAR_PREDICTOR)
    return 1 / (1 + F.exp(-predictor)) if family == "binomial" else F.exp(predictor)


def clip(value: Column, lowest: float, highest: float) -> Column:
    """Clip `value` to the range [`lowest`, `highest`]."""
    return F.least(F.greatest(value, F.lit(lowest)), F.lit(highest))


def _fit_mllib(
    training: DataFrame, names: list[str], family: str, penalty: float
) -> np.ndarray:
    """Fit with MLlib's default initialisation; return the intercept and coefficients for `names`."""
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=penalty, tol=1e-4
    )
    model = regression.fit(
        training.withColumn("features", array_to_vector(F.array(*names)))
    )
    return np.array([model.intercept, *model.coefficients])


def _refine_with_newton(
    training: DataFrame,
    names: list[str],
    family: str,
    penalty: float,
    start: np.ndarray,
) -> np.ndarray | None:
    """Find the `_fit_mllib` optimum by Newton's method from `start`; return None if not converged."""
    coefs, current_loss = start, np.inf
    step = l2_weights = np.zeros_like(start)
    for _ in range(MAX_ITERATIONS):
        candidate = coefs + step
        loss, neg_gradient, hessian = _loss_at(training, names, family, candidate)
        loss_delta = loss - current_loss + l2_weights @ (candidate**2 - coefs**2) / 2
        # Backtrack on overshoot, as when the sample missed a rare outcome. Tolerate rounding error.
        if not loss_delta <= 1e-9 * abs(current_loss):
            step = step / 4
            continue
        coefs, current_loss = candidate, loss
        # As in MLlib, scale the penalty by the total working weight and exclude the intercept.
        l2_weights = penalty * hessian[0, 0] * (np.arange(len(coefs)) > 0)
        try:
            step = np.linalg.solve(
                hessian + np.diag(l2_weights), neg_gradient - l2_weights * coefs
            )
        except np.linalg.LinAlgError:
            return None
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return coefs + step
    return None


def _loss_at(
    training: DataFrame, names: list[str], family: str, fit: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total negative log-likelihood, its negative gradient and its Hessian at `fit`."""
    n_coefs = len(fit)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n_coefs + n_coefs**2)
        for batch in batches:
            label, weight, *features = [
                col.to_numpy(zero_copy_only=False) for col in batch.columns
            ]
            inputs = np.array([np.ones(len(label)), *features])
            predictor = fit @ inputs
            if family == "binomial":
                log_normaliser = np.logaddexp(0, predictor)
                mean = np.exp(predictor - log_normaliser)
                variance = mean * (1 - mean)
            else:
                log_normaliser = mean = variance = np.exp(predictor)
            loss = weight @ (log_normaliser - label * predictor)
            hessian = (inputs * (weight * variance)) @ inputs.T
            sums += np.r_[loss, inputs @ (weight * (label - mean)), hessian.ravel()]
        yield pa.record_batch({"sums": [sums]})

    numeric_df = training.select("label", F.col("weight").cast("double"), *names)
    partition_sums = numeric_df.mapInArrow(
        aggregate_partition, "sums ARRAY<DOUBLE>"
    ).collect()
    sums = np.sum([row.sums for row in partition_sums], axis=0)
    return sums[0], sums[1 : 1 + n_coefs], sums[1 + n_coefs :].reshape(n_coefs, n_coefs)


def _constant_prediction(label: float, examples: int, family: str) -> float:
    """Return the prediction for a constant label or empty training set, Laplace-smoothed if binomial."""
    return (label * examples + 1) / (examples + 2) if family == "binomial" else label
