"""Jobs that train and save models other than the linear demand model."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import is_before
from orderlake.models import polynomial, quantity
from orderlake.models.forecast import forecast_weekly_demand
from orderlake.models.polynomial import Polynomial
from orderlake.models.quantity import Coefficients, QuantityModel
from orderlake.sources.files import require_disjoint_paths
from orderlake.sources.layers import read_gold, read_orders
from orderlake.sources.tables import read_table, replace_table, create_small_dataframe

_POLYNOMIAL_SCHEMA = "nodes array<double>, coefficients array<double>"
_COMPARISON_SCHEMA = "degree int, product_count bigint, loo_mse double, is_best boolean"


def select_polynomial(
    spark: SparkSession, gold: str, model: str, *, max_degree: int = 3
) -> DataFrame:
    """Compare polynomial regressions on price by leave-one-out error and save the best, if any."""
    require_disjoint_paths(spark, model, gold)
    candidates = polynomial.compare_degrees(read_gold(spark, gold), max_degree)
    best = polynomial.select_best_candidate(candidates)
    if best:
        replace_table(
            create_small_dataframe(
                spark, [asdict(best.polynomial)], _POLYNOMIAL_SCHEMA
            ),
            model,
        )
    rows = [
        {**asdict(candidate), "is_best": candidate is best} for candidate in candidates
    ]
    return create_small_dataframe(spark, rows, _COMPARISON_SCHEMA)


def load_polynomial(spark: SparkSession, model: str) -> Polynomial:
    """Load the model saved by `select_polynomial`."""
    return Polynomial(*read_table(spark, model, _POLYNOMIAL_SCHEMA).first())


def fit_price_responses(spark: SparkSession, orders: str, models: str) -> DataFrame:
    """Fit a linear regression of quantity on price per product and overwrite ``models``."""
    require_disjoint_paths(spark, models, orders)
    return replace_table(quantity.price_responses(read_orders(spark, orders)), models)


def train_quantity_model(
    spark: SparkSession, orders: str, model: str, cutoff: datetime
) -> DataFrame:
    """Train the quantity model on orders before ``cutoff`` and evaluate it on the later ones.

    Saves the model, test predictions and error metrics under ``model``. Predictions are made
    with the model reloaded from that path.
    """
    require_disjoint_paths(spark, model, orders)
    valid_orders = read_orders(spark, orders).filter(
        (F.col("price") > 0) & (F.col("quantity") > 0)
    )
    is_train = is_before(valid_orders, "order_date", cutoff)
    fitted = quantity.fit_quantity_model(valid_orders.filter(is_train))
    coefficients = create_small_dataframe(
        spark, [asdict(fitted.coefficients)], quantity.COEFFICIENTS_SCHEMA
    )
    replace_table(fitted.products, f"{model}/products")
    replace_table(coefficients, f"{model}/coefficients")

    scored_orders = load_quantity_model(spark, model).predict(
        valid_orders.filter(~is_train)
    )
    baseline = F.lit(fitted.coefficients.baseline).alias("baseline")
    predictions = replace_table(
        scored_orders.select("order_id", "quantity", "prediction", baseline),
        f"{model}/predictions",
    )
    metrics = predictions.agg(
        F.count("*").alias("test_orders"),
        F.avg(F.abs(F.col("quantity") - F.col("prediction"))).alias("mae"),
        F.avg(F.abs(F.col("quantity") - F.col("baseline"))).alias("baseline_mae"),
    )
    replace_table(metrics, f"{model}/errors")
    return predictions


def load_quantity_model(spark: SparkSession, model: str) -> QuantityModel:
    """Load the model saved by `train_quantity_model`."""
    coefficients = read_table(
        spark, f"{model}/coefficients", quantity.COEFFICIENTS_SCHEMA
    ).first()
    return QuantityModel(
        Coefficients(*coefficients), read_table(spark, f"{model}/products")
    )


def forecast_weeks(
    spark: SparkSession,
    orders: str,
    forecasts: str,
    cutoff: datetime,
    *,
    weeks: int = 4,
) -> DataFrame:
    """Forecast weekly demand per product from ``cutoff`` onward and overwrite ``forecasts``."""
    require_disjoint_paths(spark, forecasts, orders)
    return replace_table(
        forecast_weekly_demand(read_orders(spark, orders), cutoff, weeks), forecasts
    )
