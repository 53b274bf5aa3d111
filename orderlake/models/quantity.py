"""Predict order quantity from product and price."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.errors import TrainingError
from orderlake.functions.columns import clip
from orderlake.functions.regression import (
    ols_intercept,
    ols_slope,
    mean_squared_error,
    variance,
)
from orderlake.models.line import LinearModel
from orderlake.operators.skew import join_lookup
from orderlake.session import materialize

COEFFICIENTS_SCHEMA = "baseline double, cap double, discount_slope double, level_slope double, level_intercept double"

# Weight of the price-based prior, expressed as an equivalent number of orders.
_PRIOR_ORDERS = 10
# A log-price deviation this far from the product's mean is more likely a typo than a discount.
_MAX_LOG_PRICE_SHIFT = 0.5
# Below this fraction of the variance, an MSE computed from moments loses too much precision.
_MIN_UNEXPLAINED_SHARE = 1e-6


def price_responses(orders: DataFrame) -> DataFrame:
    """Fit an OLS regression of quantity on price for each product and report its MSE.

    Only orders with a positive price and quantity are used. All models are fitted in a single
    grouped aggregation.
    """
    price = F.col("price").cast("double")
    quantity = F.col("quantity")
    mse = F.col("mse")
    valid_orders = orders.filter((F.col("price") > 0) & (quantity > 0))
    explained_variance = ols_slope(price, quantity) ** 2 * variance(price)
    models = materialize(
        valid_orders.groupBy("product_name").agg(
            F.count("*").alias("order_count"),
            ols_slope(price, quantity).alias("slope"),
            ols_intercept(price, quantity).alias("intercept"),
            F.greatest(variance(quantity) - explained_variance, F.lit(0.0)).alias(
                "mse"
            ),
            variance(quantity).alias("variance"),
        )
    )

    # Recompute the MSE from per-order residuals when a fit explains nearly all of a large variance.
    is_imprecise = F.greatest(mse, F.lit(1.0)) < _MIN_UNEXPLAINED_SHARE * F.col(
        "variance"
    )
    precise_models = models.filter(~is_imprecise).drop("variance")
    imprecise_models = models.filter(is_imprecise).drop("variance", "mse")
    if imprecise_models.isEmpty():
        return precise_models
    forecast = LinearModel(F.col("slope"), F.col("intercept")).at(price)
    recomputed_models = (
        join_lookup(valid_orders, imprecise_models, "product_name", "order_id")
        .groupBy(*imprecise_models.columns)
        .agg(mean_squared_error(forecast, quantity).alias("mse"))
    )
    return precise_models.unionByName(recomputed_models)


def quantity_outlier_cap() -> Column:
    """Return an aggregate expression for the quantity outlier cap.

    The cap is three standard deviations above the mean of the positive quantities, in log space.
    Training clips quantities to it so that a single bulk order cannot dominate a forecast.
    """
    log_quantity = F.log(F.when(F.col("quantity") > 0, F.col("quantity")))
    return F.rint(F.exp(F.avg(log_quantity) + 3 * F.stddev_pop(log_quantity)))


@dataclass(frozen=True)
class Coefficients:
    """`QuantityModel` parameters shared by all products. ``baseline`` is the mean quantity."""

    baseline: float
    cap: float
    discount_slope: float
    level_slope: float
    level_intercept: float


@dataclass(frozen=True)
class QuantityModel:
    """Model of quantity as a per-product level plus a shared slope on log-price deviation.

    Each level is shrunk towards a price-based prior, more strongly for products with fewer
    training orders. Unseen products fall back to the prior. ``products`` has one row per
    product and is never collected to the driver.
    """

    coefficients: Coefficients
    products: DataFrame

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, floored at 1. Orders must have a positive price."""
        coeffs = self.coefficients
        log_price = F.log("price")
        mean_log_price = F.coalesce("usual_log_price", log_price)
        count = F.zeroifnull("training_orders")
        prior = LinearModel(coeffs.level_slope, coeffs.level_intercept).at(
            mean_log_price
        )
        level = (count * F.zeroifnull("level") + _PRIOR_ORDERS * prior) / (
            count + _PRIOR_ORDERS
        )
        prediction = level + coeffs.discount_slope * _clipped_log_price_shift(
            log_price, mean_log_price
        )
        joined = join_lookup(orders, self.products, "product_name", "order_id", "left")
        return joined.select(
            *orders.columns, clip(prediction, 1.0, coeffs.cap).alias("prediction")
        )


def fit_quantity_model(orders: DataFrame) -> QuantityModel:
    """Fit a `QuantityModel`. Orders must have a positive price and quantity."""
    baseline, cap = orders.agg(F.avg("quantity"), quantity_outlier_cap()).first()
    if baseline is None:
        raise TrainingError("There are no orders to learn from.")

    log_price = F.log("price")
    mean_log_prices = orders.groupBy("product_name").agg(
        F.avg(log_price).alias("usual_log_price")
    )
    capped_quantity = F.least("quantity", F.lit(cap))
    price_shift = _clipped_log_price_shift(log_price, F.col("usual_log_price"))
    moments = materialize(
        join_lookup(orders, materialize(mean_log_prices), "product_name", "order_id")
        .groupBy("product_name", "usual_log_price")
        .agg(
            F.count("*").alias("training_orders"),
            F.avg(capped_quantity).alias("mean_quantity"),
            F.avg(price_shift).alias("mean_shift"),
            ols_slope(price_shift, capped_quantity).alias("slope"),
            (variance(price_shift) * F.count("*")).alias("weight"),
        )
    )

    pooled_slope = F.try_divide(
        F.sum(F.col("slope") * F.col("weight")), F.sum("weight")
    )
    discount_slope = moments.agg(pooled_slope).first()[0] or 0.0
    level = (F.col("mean_quantity") - discount_slope * F.col("mean_shift")).alias(
        "level"
    )
    products = moments.select(
        "product_name", "usual_log_price", "training_orders", level
    )
    prior_columns = F.col("usual_log_price"), F.col("level")
    prior_coeffs = products.agg(
        ols_slope(*prior_columns), ols_intercept(*prior_columns)
    ).first()
    return QuantityModel(
        Coefficients(baseline, cap, discount_slope, *prior_coeffs), products
    )


def _clipped_log_price_shift(log_price: Column, mean_log_price: Column) -> Column:
    return clip(log_price - mean_log_price, -_MAX_LOG_PRICE_SHIFT, _MAX_LOG_PRICE_SHIFT)
