"""Keyed table definitions, and readers that support both keyed and plain tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.errors import LocationError
from orderlake.operators import changes, gold, landed, monitoring, snapshots
from orderlake.operators.keys import sum_per_key
from orderlake.sources.keyed_table import KeyedTable, is_keyed_table
from orderlake.sources.tables import read_table


def silver_of_changes(spark: SparkSession, location: str) -> KeyedTable:
    """Latest change per order. Hidden tombstones stop late changes restoring deleted orders."""
    schema = f"{schemas.SILVER_ORDERS}, op string, lsn bigint"
    return KeyedTable(
        spark, location, schema, ["order_id"], changes.last_changes, changes.live_orders
    )


def silver_of_snapshots(spark: SparkSession, location: str) -> KeyedTable:
    """Latest snapshot state per order, with first-seen and last-seen timestamps."""
    tracking_schema = "first_seen_at timestamp, last_seen_at timestamp, revision bigint"

    def mark_deleted(orders_df: DataFrame) -> DataFrame:
        latest_snapshot_time = snapshots.newest_time(
            merged_snapshots(spark, location).read()
        )
        return snapshots.mark_deleted_orders(orders_df, latest_snapshot_time)

    schema = f"{schemas.SILVER_ORDERS}, {tracking_schema}"
    return KeyedTable(
        spark, location, schema, ["order_id"], snapshots.merge_sightings, mark_deleted
    )


def merged_snapshots(spark: SparkSession, silver_location: str) -> KeyedTable:
    """Metadata recording which ``write`` of each snapshot was merged into `silver_of_snapshots`."""
    schema = f"{schemas.SNAPSHOT_TIMES}, write string, revision bigint"
    return KeyedTable(
        spark, f"{silver_location}/_merged", schema, ["snapshot_at"], is_small=True
    )


def silver_of_exports(spark: SparkSession, location: str) -> KeyedTable:
    """Latest state per order, taken from its most recently landed export line."""
    schema = f"{schemas.SILVER_ORDERS}, file_name string, line_no bigint, landed_at timestamp"
    return KeyedTable(spark, location, schema, ["order_id"], landed.last_lines)


def gold_totals(spark: SparkSession, location: str) -> KeyedTable:
    """Exact totals per product, exposed as statistics. Zero totals mark a product as deleted."""
    keys = ["product_name"]
    return KeyedTable(
        spark, location, gold.TOTALS_SCHEMA, keys, present=gold.stats_from_totals
    )


def hourly_demand(spark: SparkSession, location: str) -> KeyedTable:
    """Orders, units and revenue per hour. Upserts increment the stored totals."""
    keys = ["hour_start"]
    sum_totals = partial(sum_per_key, keys=keys)
    return KeyedTable(
        spark, location, monitoring.HOURLY_SCHEMA, keys, sum_totals, is_small=True
    )


def daily_quality(spark: SparkSession, location: str) -> KeyedTable:
    """Daily counts of messages and data quality errors. Upserts increment the stored totals."""
    keys = ["arrival_day"]
    sum_totals = partial(sum_per_key, keys=keys)
    schema = monitoring.DAILY_SCHEMA
    add_status = monitoring.with_day_status
    return KeyedTable(
        spark, location, schema, keys, sum_totals, add_status, is_small=True
    )


def lines_set_aside(spark: SparkSession, location: str) -> KeyedTable:
    """Export lines rejected for having no order ID, with their raw text."""
    schema = "file_name string, line_no bigint, json_line string"
    return KeyedTable(spark, location, schema, landed.LINE_KEY)


def demand_fits(spark: SparkSession, location: str) -> KeyedTable:
    """Demand model fit for each version of a keyed gold table, with exact sufficient statistics."""
    schema = (
        "gold_version bigint, product_count bigint, slope double, intercept double, mse double, "
        "sums string"
    )
    return KeyedTable(spark, location, schema, ["gold_version"], is_small=True)


def registered_versions(spark: SparkSession, location: str) -> KeyedTable:
    """Backing table of a model registry, with one row per model version."""
    keys = ["model_name", "model_version"]
    return KeyedTable(spark, location, schemas.REGISTRY, keys, is_small=True)


def run_history(spark: SparkSession, location: str) -> KeyedTable:
    """Row counts, outcome and production model version for each backfill run."""
    schema = (
        "run_at timestamp, ingested_rows bigint, silver_rows bigint, gold_rows bigint, "
        "invalid_prices bigint, outcome string, production_version bigint"
    )
    return KeyedTable(spark, location, schema, ["run_at"], is_small=True)


_SILVER_TABLE_FACTORIES = (silver_of_changes, silver_of_snapshots, silver_of_exports)
_ALL_TABLE_FACTORIES = (
    *_SILVER_TABLE_FACTORIES,
    gold_totals,
    hourly_demand,
    daily_quality,
    lines_set_aside,
    demand_fits,
    registered_versions,
    run_history,
)


def open_keyed_table(
    spark: SparkSession,
    location: str,
    factories: Sequence[Callable] = _ALL_TABLE_FACTORIES,
) -> KeyedTable:
    """Open the existing keyed table at ``location`` with the first factory whose schema matches."""
    if is_keyed_table(spark, location):
        for table in (factory(spark, location) for factory in factories):
            if table.fits_stored_files():
                return table
    factory_names = ", ".join(factory.__name__ for factory in factories)
    raise LocationError(
        f"{location} holds none of these keyed tables: {factory_names}."
    )


def read_orders(
    spark: SparkSession, location: str, table_format: str = "parquet"
) -> DataFrame:
    """Read the non-deleted orders from a plain or keyed order table."""
    if not is_keyed_table(spark, location):
        return read_table(spark, location, table_format=table_format)
    orders_df = open_keyed_table(spark, location, _SILVER_TABLE_FACTORIES).current()
    return (
        orders_df.filter("NOT is_deleted")
        if "is_deleted" in orders_df.columns
        else orders_df
    )


def read_gold(spark: SparkSession, location: str) -> DataFrame:
    """Read the product statistics from a plain or keyed gold table.

    A plain table is read with its stored schema so that checks can detect schema drift.
    """
    if is_keyed_table(spark, location):
        return open_keyed_table(spark, location, [gold_totals]).current()
    return read_table(spark, location)
