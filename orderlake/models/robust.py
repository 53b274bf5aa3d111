"""Linear demand model fitted with Huber loss, robust to outliers such as best sellers.

MLlib's Huber regression estimates a scale jointly with the coefficients, so it cannot fix the
threshold at a given number of units. This solver takes damped Newton steps, one aggregation each.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.errors import TrainingError
from orderlake.functions.columns import clip, nested_literal
from orderlake.models.line import (
    FEATURE,
    LABEL,
    LinearModel,
    RegressionSummary,
    summarize,
    select_training_data,
)
from orderlake.session import materialize

FIT_SCHEMA = "product_count bigint, slope double, intercept double, mean_loss double, iterations int"
MAX_ITERATIONS = 200
_TOLERANCE = 1e-5
# Weights for the curvature contributed by residuals beyond the threshold. A factor of 1 gives an
# iteratively reweighted least squares (IRLS) step, which always descends; a factor near 0 gives a
# Newton step, which converges fast near the optimum. Each scan tries them all and keeps the best.
_DAMPING_FACTORS = (*(0.6**power for power in range(8)), 1e-2, 1e-3, 1e-6)


@dataclass(frozen=True)
class RobustFit:
    """Fitted coefficients, mean loss across products, and iteration count."""

    product_count: int
    slope: float
    intercept: float
    mean_loss: float
    iterations: int


@dataclass(frozen=True)
class _LossEvaluation:
    """A model's loss, negative gradient and curvature.

    Derivatives are with respect to the intercept and slope, with prices centred on ``pivot``.
    """

    line: LinearModel
    pivot: float
    loss: float
    descent: np.ndarray
    inner_curvature: np.ndarray
    outer_curvature: np.ndarray

    def step(self, damping: float) -> LinearModel:
        curvature = self.inner_curvature + damping * self.outer_curvature
        scale = np.sqrt(np.where(curvature.diagonal() > 0, curvature.diagonal(), 1.0))
        scaled_step = np.linalg.lstsq(
            curvature / np.outer(scale, scale), self.descent / scale
        )[0]
        d_intercept, d_slope = map(float, scaled_step / scale)
        return LinearModel(
            self.line.slope + d_slope,
            self.line.intercept + d_intercept - d_slope * self.pivot,
        )

    def centre(self) -> float:
        """Return the weighted mean price, which is the best pivot for the next step."""
        weight, moment = (self.inner_curvature + self.outer_curvature)[0]
        return self.pivot + float(moment / weight)


def fit_robust_line(gold: DataFrame, threshold: float = 25.0) -> RobustFit:
    """Minimize the mean Huber loss: quadratic up to ``threshold`` units of error, then linear."""
    if threshold <= 0:
        raise ValueError("The threshold must be above zero.")
    training_data = materialize(select_training_data(gold))
    summary = summarize(training_data, at_least=2)
    pivot = summary.mean_price if summary.price_variance else summary.min_price
    best = _select_best_line(training_data, [summary.line], pivot, threshold)
    for iterations in range(1, MAX_ITERATIONS):
        if best.loss <= _dual_lower_bound(best, summary, threshold) * (1 + _TOLERANCE):
            break
        trial = _select_best_line(
            training_data,
            list(map(best.step, _DAMPING_FACTORS)),
            best.centre(),
            threshold,
        )
        if trial.loss >= best.loss:
            break
        best = trial
    else:
        raise TrainingError(
            f"The robust fit did not settle in {MAX_ITERATIONS} iterations."
        )
    return RobustFit(summary.products, *best.line, best.loss, iterations)


def _select_best_line(
    training_data: DataFrame, models: list[LinearModel], pivot: float, threshold: float
) -> _LossEvaluation:
    """Evaluate a few candidate models in one scan and return the result with the lowest loss."""
    candidates = nested_literal(
        [[*model, pivot] for model in models], "array<array<double>>"
    )
    candidate = F.col("candidate")
    price = F.col(FEATURE)
    residuals = training_data.select(
        "*", F.posexplode(candidates).alias("number", "candidate")
    ).select(
        "number",
        (F.col(LABEL) - LinearModel(candidate[0], candidate[1]).at(price)).alias(
            "residual"
        ),
        (price - candidate[2]).alias("offset"),
    )
    residual = F.col("residual")
    offset = F.col("offset")
    clipped_residual = clip(residual, -threshold, threshold)
    is_inlier = F.abs(residual) <= threshold

    def curvature_matrix(weight: Column) -> Column:
        cross_term = F.avg(weight * offset)
        return F.array(
            F.array(F.avg(weight), cross_term),
            F.array(cross_term, F.avg(weight * offset**2)),
        )

    metrics = residuals.groupBy("number").agg(
        F.avg(clipped_residual * (residual - clipped_residual / 2)).alias("loss"),
        F.array(F.avg(clipped_residual), F.avg(clipped_residual * offset)),
        curvature_matrix(is_inlier.cast("double")),
        curvature_matrix(F.when(is_inlier, 0.0).otherwise(threshold / F.abs(residual))),
    )
    best_index, loss, *derivatives = min(
        metrics.collect(), key=lambda row: (row.loss, row.number)
    )
    return _LossEvaluation(models[best_index], pivot, loss, *map(np.array, derivatives))


def _dual_lower_bound(
    evaluation: _LossEvaluation, summary: RegressionSummary, threshold: float
) -> float:
    """Return a lower bound on the optimal loss, by weak duality.

    The clipped residuals form a feasible dual point after removing their linear trend in price
    and rescaling them to lie within the threshold. The trend is zero at the optimum.
    """
    mean_clipped_residual, moment = evaluation.descent
    covariance = moment - mean_clipped_residual * (
        summary.mean_price - evaluation.pivot
    )
    trend = covariance / summary.price_variance if summary.price_variance else 0.0
    centred_bounds = (
        np.array([summary.min_price, summary.max_price]) - summary.mean_price
    )
    max_violation = np.abs(mean_clipped_residual + trend * centred_bounds).max()

    slope, intercept = evaluation.line
    mean_residual = summary.mean_quantity - intercept - slope * summary.mean_price
    trend_correction = mean_clipped_residual * mean_residual + covariance * (
        summary.slope - slope
    )
    return float(
        (evaluation.loss - trend_correction) * threshold / (threshold + max_violation)
    )
