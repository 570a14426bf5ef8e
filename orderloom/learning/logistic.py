"""Logistic regression on a few features, fitted by Newton's method and scored as a column expression.

Each iteration is one Spark aggregation that returns the gradient and the Hessian. Newton's method is
used instead of Spark ML's L-BFGS because it converges to full precision, so the same rows produce
the same scores regardless of partitioning.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    greatest,
    lit,
    log1p,
    var_pop,
    when,
    zeroifnull,
)

from orderloom.functions.measures import clamp
from orderloom.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Nondeterministic summation order adds floating-point noise to the coefficients. Rounding keeps scores reproducible.
COEFFICIENT_DIGITS = 10

# Beyond this, a probability would be rounded to exactly 0 or 1.
MAX_LOG_ODDS = 30.0

# Convergence is quadratic: the remaining error is about the square of the last step. A typical fit
# needs fewer than ten steps; extreme values and separable data need more.
RELATIVE_STEP_TOLERANCE = 1e-7
EPSILON = 1e-11
MAX_STEPS = 60


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with an intercept and one weight per feature column, trained on ``examples`` rows.

    ``converged`` is false if the optimizer did not converge within ``MAX_STEPS`` steps.
    """

    intercept: float
    weights: dict[str, float]
    examples: int
    converged: bool = True

    def probability(self) -> Column:
        """Return the predicted probability, strictly between 0 and 1."""
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-clamp(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)))


@scratch_scope()
def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str, penalty: float = 0.0
) -> LogisticModel:
    """Fit a logistic regression of the 0/1 ``label`` on non-null ``features``.

    Examples with identical features are first aggregated into one weighted row, so each iteration
    scans only distinct feature vectors. Constant or unbounded features get zero weight, and the
    model is intercept-only unless both classes are present.

    Args:
        penalty: The strength of the ridge penalty; 0 gives the maximum-likelihood fit.
    """
    grouped = examples.groupBy(*features).agg(
        F.count("*").alias("_cases"), F.sum(label).alias("_positives")
    )
    grouped = materialize(grouped, "examples")
    count, positives, variances = _compute_training_stats(grouped, features)
    intercept = math.log((positives + 0.5) / (count - positives + 0.5))
    weights = dict.fromkeys(features, 0.0)
    converged = True
    if 0 < positives < count:
        l2_penalties = {
            name: penalty * count * variance for name, variance in variances.items()
        }
        coefficients, converged = _minimize_loss(grouped, intercept, l2_penalties)
        intercept, *slopes = coefficients.round(COEFFICIENT_DIGITS).tolist()
        weights.update(zip(l2_penalties, slopes))
    if not converged:
        log.warning("the fit of %s has not converged after %d steps", label, MAX_STEPS)
    return LogisticModel(intercept, weights, count, converged)


def _compute_training_stats(
    grouped: DataFrame, features: Sequence[str]
) -> tuple[int, int, dict[str, float]]:
    """Return the total and positive example counts, and the variance of each usable feature."""
    totals = (zeroifnull(F.sum(name)) for name in ("_cases", "_positives"))
    variance_exprs = (
        when(F.min(name) < F.max(name), var_pop(name)).otherwise(0.0)
        for name in features
    )
    count, positives, *variances = grouped.agg(*totals, *variance_exprs).first()
    return (
        count,
        positives,
        {
            name: value
            for name, value in zip(features, variances)
            if 0 < value < math.inf
        },
    )


def _minimize_loss(
    grouped: DataFrame, intercept: float, l2_penalties: dict[str, float]
) -> tuple[np.ndarray, bool]:
    """Return the intercept and slopes that minimize the penalized loss, and whether the fit converged.

    A step that increases the loss is halved (backtracking).
    """
    loss_fn = _build_loss_function(grouped, list(l2_penalties))
    l2_matrix = np.diag([0.0, *l2_penalties.values()])
    best = np.array([intercept] + [0.0] * len(l2_penalties))
    best_loss = math.inf
    step = np.zeros_like(best)
    for _ in range(MAX_STEPS):
        candidate = best + step
        loss, gradient, hessian = loss_fn(candidate)
        loss += candidate @ l2_matrix @ candidate / 2
        if not (loss < best_loss or math.isclose(loss, best_loss)):
            step /= 2
            continue
        best, best_loss = candidate, loss
        # Diagonal preconditioning of the Hessian keeps precision independent of feature scale.
        hessian += l2_matrix
        scale = np.sqrt(np.diag(hessian)).clip(min=EPSILON)
        step = (
            -np.linalg.pinv(hessian / np.outer(scale, scale))
            @ ((gradient + l2_matrix @ best) / scale)
            / scale
        )
        if loss < EPSILON or np.all(
            np.abs(step) <= RELATIVE_STEP_TOLERANCE * np.abs(best) + EPSILON / scale
        ):
            return best + step, True
    return best, False


def _build_loss_function(
    grouped: DataFrame, features: Sequence[str]
) -> Callable[[np.ndarray], tuple]:
    """Return a function that computes the log loss, gradient and Hessian for given coefficients in one pass."""
    terms = [lit(1.0), *map(col, features)]
    count = col("_cases")
    positives = col("_positives")
    log_odds = col("_log_odds")
    probability = 1 / (1 + exp(-log_odds))
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    factors = {
        "_excess": count * probability - positives,
        "_variance": count * probability * (1 - probability),
    }
    upper_indices = np.triu_indices(len(terms))
    agg_exprs = (
        F.sum(count * softplus - positives * log_odds),
        array(*(F.sum(col("_excess") * term) for term in terms)),
        array(
            *(
                F.sum(col("_variance") * terms[row] * terms[column])
                for row, column in zip(*upper_indices)
            )
        ),
    )

    def evaluate(coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scored = grouped.withColumn(
            "_log_odds",
            sum(term * value for term, value in zip(terms, coefficients.tolist())),
        )
        loss, gradient, upper_triangle = (
            scored.withColumns(factors).agg(*agg_exprs).first()
        )
        hessian = np.zeros((len(terms), len(terms)))
        hessian[upper_indices] = hessian.T[upper_indices] = upper_triangle
        return loss, np.array(gradient), hessian

    return evaluate


def log_loss(label: Column, probability: Column) -> Column:
    """Aggregate labelled rows into their mean negative log-likelihood."""
    return avg(-F.log(when(label == 1, probability).when(label == 0, 1 - probability)))
