"""Queries for gold aggregates by product, customer and period."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import gold, snapshots
from orderlake.plans import gold as jobs
from orderlake.queries.dataset import Dataset
from orderlake.session import new_scratch_folder


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute units, mean price and order count per product, using all snapshots as silver."""
    return jobs.build_gold(
        spark, Dataset(spark, folder).snapshots_path, new_scratch_folder(spark, "gold")
    )


def gold_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 gold products by units sold."""
    return gold.get_top_products(gold.product_stats(Dataset(spark, folder).snapshots()))


def gold_overcount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the per-product overcount of gold built from all snapshots versus only the latest."""
    return snapshots.measure_snapshot_overcount(Dataset(spark, folder).snapshots())


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold from the latest snapshot, then upsert products whose orders have since changed."""
    dataset = Dataset(spark, folder)
    gold_path = new_scratch_folder(spark, "gold")
    return jobs.refresh_gold(
        spark, dataset.snapshots_path, dataset.orders_path, gold_path
    )


def gold_normalized_names(spark: SparkSession, folder: str) -> DataFrame:
    """Compute product statistics after normalizing case and whitespace in product names."""
    return gold.compute_normalized_product_stats(Dataset(spark, folder).orders())


def gold_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Build a table of daily product statistics and revenue that can be refreshed by date."""
    orders_path = Dataset(spark, folder).orders_path
    return jobs.build_daily_demand(
        spark, orders_path, new_scratch_folder(spark, "daily")
    )


def gold_customer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, units, revenue, products, and first and last order per customer."""
    orders_path = Dataset(spark, folder).orders_path
    return jobs.build_customer_stats(
        spark, orders_path, new_scratch_folder(spark, "customers")
    )


def gold_monthly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 products by units sold in each month."""
    return gold.get_monthly_top_products(Dataset(spark, folder).orders())


def weekly_demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly demand per product, with features derived only from prior weeks."""
    orders_path = Dataset(spark, folder).orders_path
    return jobs.build_weekly_features(
        spark, orders_path, new_scratch_folder(spark, "features")
    )
