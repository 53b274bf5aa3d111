"""Queries for sketch-based approximate aggregation and sampling."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import sampling, sketches
from orderlake.operators.sampling import DEFAULT_SEED, TEST_FRACTION
from orderlake.plans.gold import build_customer_sketches
from orderlake.queries.dataset import Dataset
from orderlake.session import new_scratch_folder


def approx_customers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct customers per product across all snapshots."""
    return sketches.estimate_customers_per_product(Dataset(spark, folder).snapshots())


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's price range and approximate median and upper quantiles."""
    return sketches.estimate_price_quantiles(Dataset(spark, folder).snapshots())


def approx_best_sellers(
    spark: SparkSession, folder: str, share: float = 0.005
) -> DataFrame:
    """Find frequent products across all bronze rows, using ``share`` as the support threshold."""
    return sketches.find_frequent_products(Dataset(spark, folder).snapshots(), share)


def approx_rolling_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and rolling 28-day distinct customers from stored daily sketches."""
    orders_path = Dataset(spark, folder).orders_path
    return build_customer_sketches(
        spark, orders_path, new_scratch_folder(spark, "sketches")
    )


def approx_capture_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily quantiles of the lag between a commit and its arrival in the CDC topic."""
    return sketches.estimate_capture_lag(Dataset(spark, folder).changes("broker_at"))


def train_test_split(
    spark: SparkSession,
    folder: str,
    fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible random train/test split of the orders with an exact test set size."""
    orders_df = Dataset(spark, folder).orders().select("order_id", "product_name")
    return sampling.train_test_split(orders_df, "order_id", fraction, seed)


def stratified_order_sample(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible, weighted sample of the orders, stratified to include every product."""
    orders_df = (
        Dataset(spark, folder)
        .orders()
        .select("order_id", "product_name", "quantity", "price")
    )
    return sampling.stratified_sample(
        orders_df, "product_name", "order_id", fraction, seed
    )
