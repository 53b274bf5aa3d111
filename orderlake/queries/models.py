"""Alternative demand models and further evaluation of the linear demand model."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.models import anomalies, elasticity, evaluation, robust
from orderlake.models.tiers import assign_price_tiers
from orderlake.operators.sampling import DEFAULT_SEED
from orderlake.plans import forecasting
from orderlake.queries.dataset import CUTOFF, Dataset
from orderlake.session import new_scratch_folder
from orderlake.sources.tables import replace_table, create_small_dataframe


def robust_demand_fit(
    spark: SparkSession, folder: str, threshold: float = 25.0
) -> DataFrame:
    """Fit a linear demand model with Huber loss and return the fit as a single row."""
    fit = robust.fit_robust_line(Dataset(spark, folder).products(), threshold)
    return create_small_dataframe(spark, [asdict(fit)], robust.FIT_SCHEMA)


def poisson_demand_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast demand per product using a constant price elasticity model."""
    return elasticity.forecast_with_demand_curve(Dataset(spark, folder).products())


def product_price_tiers(spark: SparkSession, folder: str, tiers: int = 5) -> DataFrame:
    """Return each product's price tier, with the tier's mean price and mean demand."""
    return assign_price_tiers(Dataset(spark, folder).products(), tiers)


def demand_cross_validation(
    spark: SparkSession, folder: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the linear demand model's out-of-fold predictions and errors per product."""
    return evaluation.cross_validate(Dataset(spark, folder).products(), folds, seed)


def demand_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return leave-one-out errors for polynomial regressions on price of degree 0 to 3."""
    work_dir = new_scratch_folder(spark, "selection")
    replace_table(Dataset(spark, folder).products(), f"{work_dir}/gold")
    return forecasting.select_polynomial(spark, f"{work_dir}/gold", f"{work_dir}/model")


def retrain_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear demand model on each snapshot and evaluate it on the next one."""
    return evaluation.backtest_snapshots(Dataset(spark, folder).snapshots())


def product_price_response(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of order quantity on price for each product."""
    orders_path = Dataset(spark, folder).orders_path
    return forecasting.fit_price_responses(
        spark, orders_path, new_scratch_folder(spark, "responses")
    )


def order_quantity_model(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return predicted and actual quantities for orders at or after the cutoff."""
    orders_path = Dataset(spark, folder).orders_path
    return forecasting.train_quantity_model(
        spark, orders_path, new_scratch_folder(spark, "model"), cutoff
    )


def weekly_demand_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual units per product for the four weeks from the cutoff."""
    orders_path = Dataset(spark, folder).orders_path
    return forecasting.forecast_weeks(
        spark, orders_path, new_scratch_folder(spark, "forecasts"), cutoff
    )


def order_anomaly_scores(
    spark: SparkSession, folder: str, threshold: float = anomalies.ANOMALY_THRESHOLD
) -> DataFrame:
    """How odd each order is in price, quantity and time, and whether that makes it an anomaly."""
    return anomalies.score_anomalies(Dataset(spark, folder).orders(), threshold)
