"""Jobs that build the gold tables. ``orders`` is any stored table with one row per order."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.times import is_within_days
from orderlake.operators import gold as statistics
from orderlake.operators import sketches
from orderlake.operators.changes import live_orders
from orderlake.operators.keys import sum_per_key
from orderlake.session import cached, materialize
from orderlake.sources.bronze import BronzeReader
from orderlake.sources.database import read_source
from orderlake.sources.files import require_disjoint_paths
from orderlake.sources.keyed_table import KeyedTable
from orderlake.sources.layers import (
    gold_totals,
    read_gold,
    read_orders,
    silver_of_changes,
)
from orderlake.sources.tables import overwrite_day_partitions, replace_table


def build_gold(
    spark: SparkSession, silver: str, gold: str, *, silver_format: str = "parquet"
) -> DataFrame:
    """Overwrite gold with product statistics computed from the silver table."""
    require_disjoint_paths(spark, gold, silver)
    orders = read_orders(spark, silver, silver_format)
    return replace_table(statistics.product_stats(orders), gold)


def preview_gold(spark: SparkSession, gold: str, *, size: int = 20) -> DataFrame:
    """Return the top products in a gold table by total quantity."""
    return statistics.get_top_products(read_gold(spark, gold), size)


def refresh_gold(
    spark: SparkSession,
    bronze: str,
    source: str,
    gold: str,
    *,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge source changes since the latest snapshot into gold, writing only changed products.

    A new table is first initialized from that snapshot. Returns the merged statistics and each
    product's merge action relative to the snapshot.
    """
    table = gold_totals(spark, gold)
    before = BronzeReader(spark, bronze).read_newest()
    if table.version() == 0:
        table.upsert(statistics.compute_product_totals(before))

    after = read_source(spark, source, source_options)
    product_changes = materialize(statistics.compute_product_changes(before, after))
    table.upsert(statistics.compute_totals_upserts(product_changes, table.read()))

    actions = product_changes.select("product_name", "merge_action")
    return table.current().join(actions, "product_name", "right")


def sync_gold(spark: SparkSession, silver: str, gold: str) -> DataFrame:
    """Incrementally update gold with the CDC changes applied to silver since the last sync.

    Change events have no before image, so old values are read from the earlier silver version.
    Gold records the label of the last upsert it processed, which makes the job idempotent.
    """
    products = gold_totals(spark, gold)
    sync_gold_tables(silver_of_changes(spark, silver), products)
    return products.current()


def sync_gold_tables(orders: KeyedTable, products: KeyedTable) -> None:
    """Apply the incremental update of `sync_gold` to tables that are already open."""
    synced_label = products.last_label()
    latest_label = orders.last_label()
    if synced_label != latest_label:
        before, after = map(
            live_orders, orders.changes_between(synced_label, latest_label)
        )
        with cached(statistics.compute_product_totals(after, removed=before)) as deltas:
            totals = sum_per_key(
                products.lookup(deltas).unionByName(deltas), products.keys
            )
            products.upsert(totals, latest_label)


def build_daily_demand(
    spark: SparkSession,
    orders: str,
    daily: str,
    *,
    days: Sequence[date] = (),
    undated: bool = False,
) -> DataFrame:
    """Write product statistics and revenue, partitioned by day.

    If ``days`` or ``undated`` is set, only those partitions are overwritten.
    """
    require_disjoint_paths(spark, daily, orders)
    orders_df = read_orders(spark, orders)
    if days and not undated:
        orders_df = orders_df.filter(
            is_within_days(orders_df, "order_date", min(days), max(days))
        )
    demand = statistics.compute_daily_demand(orders_df)
    days_to_refresh = [*days, None] if undated else days
    return overwrite_day_partitions(
        demand, daily, "order_day", "product_name", days_to_refresh
    )


def build_customer_stats(spark: SparkSession, orders: str, customers: str) -> DataFrame:
    """Overwrite the gold table of per-customer statistics."""
    require_disjoint_paths(spark, customers, orders)
    return replace_table(
        statistics.compute_customer_stats(read_orders(spark, orders)), customers
    )


def build_weekly_features(spark: SparkSession, orders: str, features: str) -> DataFrame:
    """Overwrite the table of weekly demand and forecasting features per product."""
    require_disjoint_paths(spark, features, orders)
    return replace_table(
        statistics.weekly_features(read_orders(spark, orders)), features
    )


def build_customer_sketches(
    spark: SparkSession, orders: str, daily: str, *, trailing_days: int = 28
) -> DataFrame:
    """Write daily customer sketches and estimate rolling distinct counts from the sketches alone."""
    require_disjoint_paths(spark, daily, orders)
    daily_sketches = replace_table(
        sketches.build_daily_customer_sketches(read_orders(spark, orders)), daily
    )
    return sketches.estimate_rolling_customers(daily_sketches, trailing_days)
