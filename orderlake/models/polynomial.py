"""Polynomial degree selection by exact leave-one-out cross-validation.

In a least-squares fit, a product's leave-one-out residual is its residual divided by one minus its
leverage. One scan therefore gives the errors for all degrees, without refitting per product.

The monomial basis makes the normal equations ill-conditioned if even one price is an outlier.
Polynomials are therefore stored in Newton form, with maximally separated prices from the data as
nodes (Leja points). The basis terms are products of differences, which preserves precision.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.models.line import (
    FEATURE,
    LABEL,
    RegressionSummary,
    summarize,
    select_training_data,
)
from orderlake.session import materialize

# Above this leverage the closed-form residual is numerically unstable, so the model is refitted
# without that product. Leverages sum to the number of terms, which bounds the number of refits.
_MAX_LEVERAGE = 0.999
# An MSE below this fraction of the label variance is floating-point noise and is treated as zero.
_NOISE_FLOOR = 1e-20


@dataclass(frozen=True)
class Polynomial:
    """``c0 + c1 (x - n0) + c2 (x - n0) (x - n1) + ...`` for the coefficients c and nodes n."""

    nodes: list[float]
    coefficients: list[float]

    def at(self, price: Column | float) -> Column | float:
        """Evaluate the polynomial at a scalar price or a price column."""
        return _weighted_sum(self.coefficients, _newton_basis(price, self.nodes))


@dataclass(frozen=True)
class DegreeCandidate:
    """A degree's leave-one-out MSE and full-data fit. Both are None with too few distinct prices."""

    degree: int
    product_count: int
    loo_mse: float | None = None
    polynomial: Polynomial | None = None


@dataclass(frozen=True)
class _LeastSquaresFit:
    """Least-squares fits for every degree up to the number of nodes.

    ``whitening`` is the inverse Cholesky factor of the basis Gram matrix. It is triangular, so its
    leading blocks can be reused for lower degrees.
    """

    nodes: list[float]
    mean_quantity: float
    whitening: np.ndarray
    moments: np.ndarray

    def polynomial(self, degree: int) -> Polynomial:
        block = self.whitening[: degree + 1, : degree + 1]
        coefficients = block.T @ block @ self.moments[: degree + 1]
        coefficients[0] += self.mean_quantity
        return Polynomial(self.nodes[:degree], coefficients.tolist())

    def leverages(self, price: Column) -> list[Column]:
        terms = _newton_basis(price, self.nodes)
        leverages = []
        for degree, weights in enumerate(self.whitening.tolist()):
            increment = F.pow(_weighted_sum(weights[: degree + 1], terms), 2.0)
            leverages.append(increment + leverages[-1] if leverages else increment)
        return leverages


def compare_degrees(gold: DataFrame, max_degree: int = 3) -> list[DegreeCandidate]:
    """Fit and evaluate degrees 0 to ``max_degree``. Degree d requires d + 2 distinct prices."""
    training_data = materialize(select_training_data(gold))
    summary = summarize(training_data)
    max_feasible_degree = min(
        max_degree, training_data.select(FEATURE).distinct().count() - 2
    )
    candidates = [
        DegreeCandidate(degree, summary.products) for degree in range(max_degree + 1)
    ]
    if max_feasible_degree >= 0:
        fit = _fit_least_squares(training_data, summary, max_feasible_degree)
        for degree, sse in enumerate(_compute_leave_one_out_errors(training_data, fit)):
            mse = sse / summary.products
            mse = mse if mse > _NOISE_FLOOR * summary.quantity_variance else 0.0
            candidates[degree] = DegreeCandidate(
                degree, summary.products, mse, fit.polynomial(degree)
            )
    return candidates


def select_best_candidate(candidates: list[DegreeCandidate]) -> DegreeCandidate | None:
    """Return the lowest-MSE candidate, breaking ties by lower degree, or None if none has an MSE."""
    evaluated = [candidate for candidate in candidates if candidate.loo_mse is not None]
    return min(
        evaluated,
        key=lambda candidate: (candidate.loo_mse, candidate.degree),
        default=None,
    )


def _newton_basis(price: Column | float, nodes: list[float]) -> list:
    terms = [1.0]
    for node in nodes:
        terms.append((price - node) * terms[-1])
    return terms


def _weighted_sum(weights: list[float], terms: list) -> Column | float:
    return sum(term * weight for weight, term in zip(weights, terms))


def _fit_least_squares(
    training_data: DataFrame, summary: RegressionSummary, degree: int
) -> _LeastSquaresFit:
    price = F.col(FEATURE)
    nodes = [summary.min_price, summary.max_price][:degree]
    while len(nodes) < degree:
        next_node = F.max_by(price, F.abs(_newton_basis(price, nodes)[-1]))
        nodes.append(training_data.agg(next_node).first()[0])

    columns = [
        *map(F.lit, _newton_basis(price, nodes)),
        F.col(LABEL) - summary.mean_quantity,
    ]
    lower_indices = np.tril_indices(len(columns))
    cross_products = np.zeros((len(columns), len(columns)))
    cross_products[lower_indices] = training_data.agg(
        *[F.sum(columns[i] * columns[j]) for i, j in zip(*lower_indices)]
    ).first()
    gram = cross_products[:-1, :-1]
    moments = cross_products[-1, :-1]
    scale = np.sqrt(gram.diagonal())
    whitening = np.linalg.inv(np.linalg.cholesky(gram / np.outer(scale, scale))) / scale
    return _LeastSquaresFit(nodes, summary.mean_quantity, whitening, moments)


def _compute_leave_one_out_errors(
    training_data: DataFrame, fit: _LeastSquaresFit
) -> list[float]:
    """Return the sum of squared leave-one-out residuals (PRESS) for each degree."""
    price, quantity = F.col(FEATURE), F.col(LABEL)
    per_degree = [
        F.struct(
            F.lit(degree).alias("degree"),
            (quantity - fit.polynomial(degree).at(price)).alias("residual"),
            leverage.alias("leverage"),
        )
        for degree, leverage in enumerate(fit.leverages(price))
    ]
    is_high_leverage = F.col("leverage") > _MAX_LEVERAGE
    loo_residual = F.when(is_high_leverage, 0.0).otherwise(
        F.col("residual") / (1 - F.col("leverage"))
    )
    totals = (
        training_data.select(price, quantity, F.inline(F.array(*per_degree)))
        .groupBy("degree")
        .agg(
            F.sum(loo_residual**2),
            F.collect_list(F.when(is_high_leverage, F.array(price, quantity))),
        )
    )
    return [
        sse
        + sum(
            _compute_held_out_residual(training_data, *point, degree) ** 2
            for point in high_leverage_points
        )
        for degree, sse, high_leverage_points in sorted(totals.collect())
    ]


def _compute_held_out_residual(
    training_data: DataFrame, price: float, quantity: float, degree: int
) -> float:
    # Products sharing a price have leverage of at most 0.5, so this price identifies one product.
    remaining_data = training_data.filter(F.col(FEATURE) != price)
    return quantity - _fit_least_squares(
        remaining_data, summarize(remaining_data), degree
    ).polynomial(degree).at(price)
