"""Ingestion and maintenance jobs for the bronze layer."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import to_epoch_micros, instant
from orderlake.operators import snapshots
from orderlake.operators.snapshots import SnapshotCalendar
from orderlake.schemas import SNAPSHOT_TIMES
from orderlake.sources import files
from orderlake.sources.bronze import (
    BronzeReader,
    snapshot_times_to_dataframe,
    write_snapshot,
)
from orderlake.sources.database import DEFAULT_RANGES, read_source
from orderlake.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

# The leading underscore hides this directory from readers of the compacted table.
_COVERED_SNAPSHOTS_PATH = "_covers/snapshots"


def ingest_snapshot(
    spark: SparkSession,
    source: str,
    bronze: str,
    run_time: datetime | None = None,
    *,
    source_options: Mapping[str, str] | None = None,
    ranges: int = DEFAULT_RANGES,
) -> int:
    """Write the source table to bronze as the snapshot for ``run_time`` and return its row count.

    ``run_time`` defaults to now. Any existing snapshot for the same second is replaced.
    """
    run_time = run_time or datetime.now(UTC)
    row_count = write_snapshot(
        read_source(spark, source, source_options, ranges), bronze, run_time
    )
    log.info(
        "Wrote %d orders to %s as the snapshot of %s.", row_count, bronze, run_time
    )
    return row_count


def take_over_bronze(
    spark: SparkSession,
    source: str,
    bronze: str,
    run_time: datetime | None = None,
    *,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest into a bronze directory populated by another tool and return all of its snapshots.

    Existing files are left unchanged. If any file's snapshot time cannot be determined, nothing
    is ingested. ``is_latest`` flags the latest snapshot.
    """
    if files.exists(spark, bronze):
        log.info(
            "%s holds %d snapshots.", bronze, len(BronzeReader(spark, bronze).writes())
        )
    ingest_snapshot(spark, source, bronze, run_time, source_options=source_options)
    reader = (
        BronzeReader(spark, bronze)
        if files.exists(spark, bronze)
        else BronzeReader(spark)
    )
    is_latest = F.col("snapshot_at") == instant(reader.newest_time())
    return reader.read().withColumn("is_latest", is_latest)


def compact_snapshots(spark: SparkSession, bronze: str, compacted: str) -> DataFrame:
    """Write one row per interval in which an order is unchanged, without modifying bronze.

    Snapshot timestamps are also stored, because a delete-only snapshot starts no new interval.
    """
    files.require_disjoint_paths(spark, compacted, bronze)
    reader = BronzeReader(spark, bronze)
    calendar = SnapshotCalendar([to_epoch_micros(ts) for ts in reader.writes()])
    intervals = replace_table(
        snapshots.compact_order_history(reader.read(), calendar), compacted
    )
    replace_table(
        snapshot_times_to_dataframe(spark, calendar.up_to()),
        f"{compacted}/{_COVERED_SNAPSHOTS_PATH}",
    )
    return intervals


def restore_snapshot(
    spark: SparkSession, compacted: str, moment: datetime
) -> DataFrame:
    """Reconstruct the latest snapshot at or before ``moment`` using only the compacted table."""
    timestamps = read_table(
        spark, f"{compacted}/{_COVERED_SNAPSHOTS_PATH}", SNAPSHOT_TIMES
    )
    return snapshots.restore(
        read_table(spark, compacted), SnapshotCalendar.of(timestamps), moment
    )
