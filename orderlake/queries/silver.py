"""Queries that build the silver layer from snapshots and export files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import from_epoch_micros
from orderlake.operators.silver import conform, get_recent_orders
from orderlake.plans.exports import (
    load_exports,
    quarantine_exports,
    reprocess_quarantine,
    upsert_exports,
)
from orderlake.plans.silver import build_silver, merge_snapshots
from orderlake.queries.dataset import Dataset
from orderlake.session import new_scratch_folder


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Cast all rows from all snapshots to the silver schema."""
    return build_silver(
        spark,
        Dataset(spark, folder).snapshots_path,
        new_scratch_folder(spark, "silver"),
    )


def silver_from_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from only the latest snapshot to avoid double-counting orders."""
    bronze_path = Dataset(spark, folder).snapshots_path
    return build_silver(
        spark, bronze_path, new_scratch_folder(spark, "silver"), latest_only=True
    )


def silver_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most recent silver rows."""
    return get_recent_orders(conform(Dataset(spark, folder).snapshots()))


def silver_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all snapshots in two incremental runs and return one row per order ever seen."""
    dataset = Dataset(spark, folder)
    silver_path = new_scratch_folder(spark, "silver")
    midpoint = _get_time_midpoint(dataset.snapshots(), "snapshot_at")
    merge_snapshots(spark, dataset.snapshots_path, silver_path, until=midpoint)
    return merge_snapshots(spark, dataset.snapshots_path, silver_path)


def landed_json_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Parse export lines that are JSON objects into typed rows. Unparseable values become null."""
    lines_path = Dataset(spark, folder).lines_path
    work_dir = new_scratch_folder(spark, "exports")
    return load_exports(spark, lines_path, f"{work_dir}/silver", f"{work_dir}/corrupt")


def landed_upsert_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the export files in two incremental runs, keeping the latest record per order."""
    dataset = Dataset(spark, folder)
    work_dir = new_scratch_folder(spark, "exports")
    paths = dataset.lines_path, f"{work_dir}/silver", f"{work_dir}/unkeyed"
    midpoint = _get_time_midpoint(dataset.lines(), "landed_at")
    upsert_exports(spark, *paths, until=midpoint)
    return upsert_exports(spark, *paths, after=midpoint)


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Route each export line to silver or quarantine and report the rules it violates."""
    lines_path = Dataset(spark, folder).lines_path
    work_dir = new_scratch_folder(spark, "exports")
    return quarantine_exports(
        spark, lines_path, f"{work_dir}/silver", f"{work_dir}/quarantine"
    )


def quarantine_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Apply known repairs to each quarantined export line and report whether it reached silver."""
    lines_path = Dataset(spark, folder).lines_path
    work_dir = new_scratch_folder(spark, "exports")
    table_paths = f"{work_dir}/silver", f"{work_dir}/quarantine"
    quarantine_exports(spark, lines_path, *table_paths)
    return reprocess_quarantine(spark, *table_paths, f"{work_dir}/repairs")


def _get_time_midpoint(df: DataFrame, column: str) -> datetime:
    """Return the midpoint between the earliest and latest timestamps in ``column``."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    return from_epoch_micros(
        0 if min_micros is None else (min_micros + max_micros) // 2
    )
