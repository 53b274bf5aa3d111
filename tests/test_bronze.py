"""Tests that bronze snapshots are read in every storage layout and scanned only when needed."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlake.errors import LocationError
from orderlake.plans import silver
from orderlake.plans.bronze import ingest_snapshot, take_over_bronze
from orderlake.sources.bronze import BronzeReader
from tests.support import (
    day,
    frame,
    order,
    collect_sorted_rows,
    make_snapshot_rows,
    write_table,
)


@pytest.fixture
def ingest(spark, work):
    def run_ingest(snapshot_at: datetime | None, *orders: tuple) -> None:
        ingest_snapshot(
            spark, work.table("source_orders", orders), work.inbox, snapshot_at
        )

    return run_ingest


def write_snapshot_without_timestamp(work, name: str, row_count: int) -> None:
    rows = make_snapshot_rows(
        day(0), [order(order_id) for order_id in range(row_count)]
    )
    path = write_table(Path(work.inbox, name), "order_snapshots", rows)
    pq.write_table(pq.ParquetFile(path).read().drop_columns("snapshot_at"), path)


def test_reads_mixed_layouts_and_ingest_supersedes_snapshot_with_same_timestamp(
    spark, work
):
    work.deliver(
        "order_snapshots",
        make_snapshot_rows(day(1), [order(1)]) + make_snapshot_rows(day(2), [order(1)]),
    )
    write_snapshot_without_timestamp(work, "orders_20250109000000.parquet", 3)
    write_snapshot_without_timestamp(
        work, "orders_20250110000000.parquet/part-0.parquet", 4
    )
    partitioned_df = frame(
        spark, "order_snapshots", make_snapshot_rows(day(0.5), [order(1)])
    )
    partitioned_df.write.parquet(work.inbox, mode="append", partitionBy="snapshot_at")
    assert (
        silver.build_silver(spark, work.inbox, work / "s", latest_only=True).count()
        == 4
    )

    source_path = work.table(
        "source_orders", [order(order_id) for order_id in range(7)]
    )
    for snapshot_at in (day(2), day(3), day(3)):
        bronze_df = take_over_bronze(spark, source_path, work.inbox, snapshot_at)
    assert collect_sorted_rows(
        bronze_df.groupBy("snapshot_at", "is_latest").count()
    ) == [
        (day(0.5), False, 1),
        (day(1), False, 1),
        (day(2), False, 7),
        (day(3), False, 7),
        (day(4), True, 4),
    ]
    assert min(BronzeReader(spark, work.inbox).writes()) == day(0.5).replace(tzinfo=UTC)
    assert silver.build_silver(spark, work.inbox, work / "s").count() == 20


@pytest.mark.parametrize(
    "name", ["orders_old.parquet", "orders_20251301000000.parquet"]
)
def test_unknown_snapshot_timestamp_fails_before_any_write(spark, work, ingest, name):
    ingest(day(1), order(1))
    silver.build_silver(spark, work.inbox, work / "silver")
    write_snapshot_without_timestamp(work, name, 2)
    with pytest.raises(LocationError):
        silver.build_silver(spark, work.inbox, work / "silver", latest_only=True)
    with pytest.raises(LocationError):
        take_over_bronze(spark, work / "source_orders.parquet", work.inbox, day(2))
    assert spark.read.parquet(work / "silver").count() == 1
    assert len(list(Path(work.inbox).iterdir())) == 2


def test_partial_output_of_failed_ingest_is_not_read_as_latest_snapshot(
    spark, work, ingest
):
    ingest(day(1), order(1))
    incomplete_partition = Path(work.inbox, "snapshot_at=2025-01-08T00%3A00%3A00Z")
    (incomplete_partition / "_temporary").mkdir(parents=True)
    assert BronzeReader(spark, work.inbox).read_newest().count() == 1
    write_snapshot_without_timestamp(
        work, f"{incomplete_partition.name}/part-0.parquet", 2
    )
    with pytest.raises(LocationError):
        BronzeReader(spark, work.inbox).read_newest()


def test_run_time_defaults_to_now(spark, work, ingest):
    started_at = datetime.now(UTC).replace(microsecond=0)
    ingest(None, order(1))
    assert (
        started_at <= BronzeReader(spark, work.inbox).newest_time() <= datetime.now(UTC)
    )


def test_overwritten_snapshot_is_merged_again(spark, work, ingest):
    def merge_and_collect(silver_name: str = "silver") -> list[tuple]:
        merged_df = silver.merge_snapshots(spark, work.inbox, work / silver_name)
        return collect_sorted_rows(
            merged_df.drop("customer_name", "product_name", "price", "order_date")
        )

    ingest(day(1), order(1), order(2))
    ingest(day(2), order(1, quantity=9), order(2, quantity=9), order(3), order(5))
    merge_and_collect()
    ingest(day(2), order(1, quantity=5), order(4))
    assert merge_and_collect() == [
        (1, 5, day(1), day(2), False),
        (2, 1, day(1), day(1), True),
        (4, 1, day(2), day(2), False),
    ]
    ingest(day(3), order(1, quantity=6), order(3))
    assert merge_and_collect() == merge_and_collect("rebuilt")


def test_unneeded_snapshots_are_not_opened(spark, work, ingest):
    def corrupt_files(pattern: str) -> None:
        for part_file in Path(work.inbox).glob(f"{pattern}/*.parquet"):
            original_stat = part_file.stat()
            part_file.write_text("Corrupted for the test, so that opening it fails.")
            os.utime(
                part_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
            )

    ingest(day(1), order(1))
    ingest(day(2), order(2), order(3))
    silver.merge_snapshots(spark, work.inbox, work / "merged")
    corrupt_files("snapshot_at=2025-01-07*")
    assert (
        silver.build_silver(
            spark, work.inbox, work / "latest", latest_only=True
        ).count()
        == 2
    )
    corrupt_files("*")
    assert silver.merge_snapshots(spark, work.inbox, work / "merged").count() == 3
