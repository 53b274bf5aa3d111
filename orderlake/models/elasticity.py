"""Constant-elasticity demand curve, fitted by Poisson maximum likelihood.

For a given elasticity, the optimal intercept makes the forecasts sum to the units sold. That
leaves one equation: the forecast-weighted mean log price must equal the unit-weighted mean log
price. The left side increases monotonically with elasticity, so a bracketed Newton search always
finds the root, using one aggregation per iteration.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.errors import TrainingError
from orderlake.functions.columns import nested_literal
from orderlake.models.line import FEATURE, LABEL, require_numeric
from orderlake.session import materialize

MAX_ITERATIONS = 200
_TOLERANCE = 1e-10


class DemandCurve(NamedTuple):
    """Demand modelled as ``exp(intercept) * price ** elasticity``, which is never negative."""

    intercept: float
    elasticity: float

    def at(self, price: Column) -> Column:
        """Predict demand at a positive price."""
        return F.exp(F.log(price) * self.elasticity + self.intercept)


def forecast_with_demand_curve(gold: DataFrame) -> DataFrame:
    """Fit and apply the curve to products with a positive price and a non-negative quantity."""
    require_numeric(gold, FEATURE, LABEL)
    products = materialize(gold.filter((F.col(FEATURE) > 0) & (F.col(LABEL) >= 0)))
    curve = fit_demand_curve(products)
    return products.withColumns(
        {
            "forecast": curve.at(F.col(FEATURE)),
            "intercept": F.lit(curve.intercept),
            "elasticity": F.lit(curve.elasticity),
        }
    )


def fit_demand_curve(products: DataFrame) -> DemandCurve:
    """Fit the curve. Raises `TrainingError` if the likelihood has no finite maximum."""
    log_price = F.log(FEATURE)
    units = F.col(LABEL).cast("double")
    sold_log_price = F.when(units > 0, log_price)
    (
        product_count,
        total_units,
        mean_log_price,
        min_log_price,
        max_log_price,
        min_sold_log_price,
        max_sold_log_price,
    ) = products.agg(
        F.count("*"),
        F.sum(units),
        F.try_divide(F.sum(units * log_price), F.sum(units)),
        F.min(log_price),
        F.max(log_price),
        F.min(sold_log_price),
        F.max(sold_log_price),
    ).first()
    if product_count < 2 or not total_units:
        raise TrainingError(
            "A demand curve needs at least two products and a unit sold."
        )
    if min_log_price == max_log_price:
        return DemandCurve(math.log(total_units / product_count), 0.0)
    if max_sold_log_price == min_log_price or min_sold_log_price == max_log_price:
        raise TrainingError("All units were sold at one end of the price range.")

    elasticity = 0.0
    lower_bound = -math.inf
    upper_bound = math.inf
    for _ in range(MAX_ITERATIONS):
        # Compute weights relative to the log price with the largest weight to avoid overflow.
        ref_log_price = max_log_price if elasticity > 0 else min_log_price
        total_weight, residual, variance = _weighted_moments(
            products, elasticity, ref_log_price, mean_log_price
        )
        lower_bound, upper_bound = (
            (lower_bound, elasticity) if residual > 0 else (elasticity, upper_bound)
        )
        max_step = 4 * abs(elasticity) + 16 / (max_log_price - min_log_price)
        step = -residual / max(variance, abs(residual) / max_step) if residual else 0.0
        if min(abs(step), upper_bound - lower_bound) <= _TOLERANCE * max(
            abs(elasticity), 1 / (max_log_price - min_log_price)
        ):
            return DemandCurve(
                math.log(total_units / total_weight) - elasticity * ref_log_price,
                elasticity,
            )
        elasticity += step
        if not lower_bound < elasticity < upper_bound:
            elasticity = (lower_bound + upper_bound) / 2
    raise TrainingError(
        f"The demand curve did not settle in {MAX_ITERATIONS} iterations."
    )


def _weighted_moments(
    products: DataFrame, elasticity: float, ref_log_price: float, mean_log_price: float
) -> tuple[float, float, float]:
    """Return the total weight and the weighted mean and variance of the centred log price."""
    # Pass the parameters as a column, not literals, so every iteration generates the same code.
    params_literal = nested_literal(
        [[elasticity, ref_log_price, mean_log_price]], "array<array<double>>"
    )
    params, log_price = F.col("trial"), F.log(FEATURE)
    weight = F.exp(params[0] * (log_price - params[1]))
    deviation = log_price - params[2]
    total_weight, weighted_sum, weighted_sum_squares = (
        products.select(FEATURE, F.explode(params_literal).alias("trial"))
        .agg(
            F.sum(weight),
            F.sum(weight * deviation),
            F.sum(weight * deviation * deviation),
        )
        .first()
    )
    mean = weighted_sum / total_weight
    return total_weight, mean, weighted_sum_squares / total_weight - mean * mean
