"""Queries for source extraction and bronze snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.operators import snapshots
from orderlake.operators.silver import compute_layer_counts
from orderlake.plans.audit import rebuild_and_count
from orderlake.plans.bronze import compact_snapshots, ingest_snapshot, restore_snapshot
from orderlake.plans.retention import erase_inactive_customers
from orderlake.queries.dataset import ACTIVE_SINCE, AS_OF, RUN_TIME, Dataset
from orderlake.session import new_scratch_folder
from orderlake.sources.database import DEFAULT_RANGES, read_in_ranges
from orderlake.sources.tables import read_if_present


def ingest_source_to_bronze(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the full source table as a new bronze snapshot, identified by the run time."""
    bronze_path = new_scratch_folder(spark, "bronze")
    ingest_snapshot(spark, Dataset(spark, folder).orders_path, bronze_path, run_time)
    return read_if_present(spark, bronze_path, schemas.SNAPSHOTS)


def source_range_extract(
    spark: SparkSession, folder: str, ranges: int = DEFAULT_RANGES
) -> DataFrame:
    """Read the source in balanced key ranges, returning each order once with its range."""
    return read_in_ranges(spark, Dataset(spark, folder).orders_path, ranges=ranges)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders inserted, updated and deleted between consecutive snapshots."""
    return snapshots.diff_snapshots(Dataset(spark, folder).snapshots())


def bronze_snapshot_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact all snapshots into one row for each interval in which an order was unchanged."""
    bronze_path = Dataset(spark, folder).snapshots_path
    return compact_snapshots(spark, bronze_path, new_scratch_folder(spark, "compacted"))


def snapshot_restore(
    spark: SparkSession, folder: str, moment: datetime = AS_OF
) -> DataFrame:
    """Restore the latest snapshot as of ``moment`` from the compacted table instead of bronze."""
    compacted_path = new_scratch_folder(spark, "compacted")
    compact_snapshots(spark, Dataset(spark, folder).snapshots_path, compacted_path)
    return restore_snapshot(spark, compacted_path, moment)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a new snapshot, then count rows and units in the source, bronze, silver and gold."""
    dataset = Dataset(spark, folder)
    scratch_dir = new_scratch_folder(spark, "layers")
    bronze_paths = [dataset.snapshots_path]
    if ingest_snapshot(spark, dataset.orders_path, f"{scratch_dir}/bronze", RUN_TIME):
        bronze_paths.append(f"{scratch_dir}/bronze")
    counts_df = rebuild_and_count(
        spark, bronze_paths, f"{scratch_dir}/silver", f"{scratch_dir}/gold"
    )
    return compute_layer_counts({"source": dataset.orders()}).unionByName(counts_df)


def bronze_customer_retention(
    spark: SparkSession, folder: str, cutoff: datetime = ACTIVE_SINCE
) -> DataFrame:
    """Redact inactive customers' names, then count rows and units per raw store and customer."""
    dataset = Dataset(spark, folder)
    raw_paths = dataset.snapshots_path, dataset.topic_path, dataset.lines_path
    redacted_path = new_scratch_folder(spark, "erased")
    return erase_inactive_customers(
        spark, dataset.orders_path, *raw_paths, redacted_path, cutoff
    )
