"""Test the outputs and rerun behavior of the bronze, silver and gold batch jobs."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from orderlake.errors import LocationError
from orderlake.operators.gold import product_stats
from orderlake.operators.silver import conform
from orderlake.plans import audit, exports, gold, silver
from orderlake.plans.bronze import ingest_snapshot
from orderlake.plans.upkeep import read_keyed_table
from orderlake.queries.dataset import Dataset
from orderlake.sources.bronze import BronzeReader, read_snapshots
from orderlake.sources.layers import read_gold
from orderlake.sources.tables import replace_table
from tests.support import (
    START,
    assert_rows_equal,
    day,
    make_cdc_envelope,
    export_lines,
    frame,
    messages,
    order,
    collect_sorted_rows,
    make_snapshot_rows,
)


def list_parquet_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


def test_ingest_writes_one_snapshot_per_run_time(spark, work):
    def ingest(num_orders: int, run_time) -> int:
        source_path = work.table(
            "source_orders", [order(order_id) for order_id in range(num_orders)]
        )
        return ingest_snapshot(spark, source_path, work / "bronze", run_time)

    assert ingest(20, day(1)) == 20
    initial_files = list_parquet_files(work / "bronze")
    assert ingest(30, day(2)) == 30
    assert ingest(40, day(2) + timedelta(milliseconds=400)) == 40
    assert ingest(0, day(3)) == 0

    snapshots_df = read_snapshots(spark, work / "bronze")
    assert initial_files < list_parquet_files(work / "bronze")
    assert collect_sorted_rows(snapshots_df.groupBy("snapshot_at").count()) == [
        (day(1), 20),
        (day(2), 40),
    ]
    latest_files = BronzeReader(spark, work / "bronze").read_newest().inputFiles()
    assert len(latest_files) == len(list_parquet_files(work / "bronze") - initial_files)
    for latest_only, expected_count in ((False, 60), (True, 40)):
        silver_df = silver.build_silver(
            spark, [work / "bronze"], work / "s", latest_only=latest_only
        )
        assert silver_df.count() == expected_count


def test_conform_casts_invalid_values_to_null_without_dropping_rows(spark):
    schema = (
        "order_id string, customer_name string, product_name string, "
        "quantity bigint, price string, order_date string"
    )
    rows = [
        ("7", "Ada", "Lamp", 2, "1.5", "2025-01-06"),
        ("x", "", " ", 2**31, "dear", "soon"),
    ]
    expected = [(7, "Ada", "Lamp", 2, 1.5, START), (None, "", " ", None, None, None)]
    assert_rows_equal(conform(frame(spark, schema, rows)), expected)


def test_gold_uses_unweighted_average_and_counts_non_null_ids(spark):
    rows = [
        (1, "A", 1, 1000.0),
        (1, "A", 3, 500.0),
        (None, "B", 4, 30.0),
        (5, None, None, None),
    ]
    orders_df = frame(
        spark, "order_id bigint, product_name string, quantity int, price double", rows
    )
    expected = [("A", 4, 750.0, 2), ("B", 4, 30.0, 0), (None, None, None, 1)]
    assert_rows_equal(product_stats(orders_df), expected)


def test_silver_overwrites_data_and_schema_in_configured_format(spark, work):
    bronze_path = work.table(
        "order_snapshots", make_snapshot_rows(day(1), [order(1), order(2, quantity=3)])
    )
    spark.range(5).write.orc(work / "silver")
    silver.build_silver(spark, [bronze_path], work / "silver", silver_format="orc")
    gold_df = gold.build_gold(
        spark, work / "silver", work / "gold", silver_format="orc"
    )
    assert collect_sorted_rows(gold_df) == [("Lamp", 4, 10.0, 2)]


def test_missing_bronze_fails_without_modifying_silver(spark, work):
    spark.range(5).write.parquet(work / "silver")
    with pytest.raises(AnalysisException):
        silver.build_silver(spark, [work / "nowhere"], work / "silver")
    assert spark.read.parquet(work / "silver").count() == 5


def test_job_refuses_to_overwrite_its_input(spark, work):
    orders_path = work.table("source_orders", [order(1)])
    for output_path in (orders_path, f"file:{Path(orders_path).parent}/"):
        with pytest.raises(LocationError):
            gold.build_gold(spark, orders_path, output_path)
    assert Path(orders_path).exists()


@pytest.mark.parametrize("job", [gold.build_gold, gold.build_daily_demand])
def test_job_refuses_to_overwrite_non_table_paths(spark, work, job):
    orders_path = work.table("source_orders", [order(1)])
    notes_path = Path(work / "home/notes.txt")
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    ingest_snapshot(spark, orders_path, work / "bronze", START)
    for output_path in (notes_path, notes_path.parent, work / "bronze"):
        with pytest.raises(LocationError):
            job(spark, orders_path, str(output_path))
    assert notes_path.exists() and list_parquet_files(work / "bronze")


def test_merge_is_idempotent_and_handles_out_of_order_snapshots(spark, work):
    def merge(snapshot_at, *orders):
        work.deliver("order_snapshots", make_snapshot_rows(snapshot_at, orders))
        return silver.merge_snapshots(spark, work.inbox, work / "silver")

    merge(day(2), order(1, quantity=2), order(3))
    merge(day(3), order(1, quantity=3, date=None), order(2))
    merged_df = merge(day(1), order(1), order(2, quantity=9), order(4))
    assert collect_sorted_rows(
        merged_df.drop("customer_name", "product_name", "price")
    ) == [
        (1, 3, None, day(1), day(3), False),
        (2, 1, START, day(1), day(3), False),
        (3, 1, START, day(2), day(2), True),
        (4, 1, START, day(1), day(1), True),
    ]
    assert spark.read.parquet(work / "silver/batch=3").count() == 3
    assert collect_sorted_rows(
        gold.build_gold(spark, work / "silver", work / "gold")
    ) == [("Lamp", 4, 10.0, 2)]

    files_before = list_parquet_files(work / "silver")
    assert_rows_equal(
        silver.merge_snapshots(spark, work.inbox, work / "silver"),
        collect_sorted_rows(merged_df),
    )
    assert list_parquet_files(work / "silver") == files_before


def test_catch_up_is_idempotent_and_restarts_from_newer_snapshot(spark, work):
    envelopes = [
        make_cdc_envelope("u", 1, order(1, quantity=7), day(4)),
        make_cdc_envelope("d", 2, order(2), day(5)),
        make_cdc_envelope("c", 3, order(3), day(6)),
    ]
    changes_path = work.table("order_changes", messages(envelopes))

    def run_catch_up() -> list[tuple]:
        silver_df = silver.catch_up(spark, work.inbox, changes_path, work / "silver")
        return collect_sorted_rows(silver_df, "order_id", "quantity", "origin")

    work.deliver("order_snapshots", [])
    assert run_catch_up() == [(1, 7, "change"), (3, 1, "change")]
    work.deliver("order_snapshots", make_snapshot_rows(day(5), [order(1), order(2)]))
    assert run_catch_up() == run_catch_up() == [(1, 1, "snapshot"), (3, 1, "change")]
    work.deliver("order_snapshots", make_snapshot_rows(day(9), [order(2, quantity=4)]))
    assert run_catch_up() == [(2, 4, "snapshot")]


def test_gold_refresh_writes_only_changed_products(spark, work):
    old_orders = [order(1, "Same"), order(2, "Gone"), order(3, "Dearer")]
    new_orders = [
        order(1, "Same", customer="Bo"),
        order(2, "New"),
        order(3, "Dearer", price=11),
    ]
    bronze_path = work.table("order_snapshots", make_snapshot_rows(day(1), old_orders))

    def refresh(orders: list[tuple], batch_id: int) -> list[str]:
        source_path = work.table("source_orders", orders)
        gold.refresh_gold(spark, bronze_path, source_path, work / "gold")
        expected_df = product_stats(spark.read.parquet(source_path))
        assert_rows_equal(
            read_gold(spark, work / "gold"), collect_sorted_rows(expected_df)
        )
        return [
            row[0]
            for row in collect_sorted_rows(
                spark.read.parquet(work / f"gold/batch={batch_id}")
            )
        ]

    assert refresh(new_orders, 2) == ["Dearer", "Gone", "New"]
    assert refresh(new_orders, 3) == []
    assert refresh(old_orders, 4) == ["Dearer", "Gone", "New"]


def test_daily_refresh_overwrites_only_selected_days(spark, work):
    def build(orders: list[tuple], **options) -> list[tuple]:
        source_path = work.table("source_orders", orders)
        daily_df = gold.build_daily_demand(
            spark, source_path, work / "daily", **options
        )
        return collect_sorted_rows(daily_df, "order_day", "total_quantity")

    day_1, day_2, day_3 = (day(day_offset).date() for day_offset in (1, 2, 3))
    build(
        [
            order(order_id, date=date)
            for order_id, date in enumerate([day(1), day(2), day(3), None])
        ]
    )
    updated_orders = [
        order(order_id, quantity=5, date=date)
        for order_id, date in enumerate([day(1), day(2), None])
    ]
    assert build(updated_orders, days=[day_2, day_3]) == [
        (day_1, 1),
        (day_2, 5),
        (None, 1),
    ]
    assert build(updated_orders, undated=True) == [(day_1, 1), (day_2, 5), (None, 5)]
    assert build(updated_orders[:2], undated=True) == [(day_1, 1), (day_2, 5)]
    assert build(updated_orders[:1]) == [(day_1, 5)]


def test_export_upserts_handle_overlapping_and_out_of_order_loads(spark, work, awkward):
    lines_path = Dataset(spark, awkward).lines_path

    def load(table_name: str, *time_ranges: dict) -> tuple:
        for time_range in time_ranges:
            orders_df = exports.upsert_exports(
                spark,
                lines_path,
                work / table_name,
                work / f"{table_name}-x",
                **time_range,
            )
        return collect_sorted_rows(orders_df), collect_sorted_rows(
            read_keyed_table(spark, work / f"{table_name}-x")
        )

    full_load = load("once", {})
    assert all(full_load)
    assert (
        load("mixed", {"after": day(5)}, {"until": day(5)}, {"after": day(2)})
        == full_load
    )


def test_rejected_lines_preserve_raw_text(spark, work):
    # The first line is intentionally truncated.
    json_lines = [
        '{"order_id": 1, "p',
        '{"order_id": 2}',
        '{"order_id": 3, "price": 1, "quantity": 1}',
    ]
    lines_path = work.table("landed_orders", export_lines(json_lines, "f"))

    exports.load_exports(spark, lines_path, work / "all", work / "corrupt")
    assert collect_sorted_rows(spark.read.parquet(work / "corrupt")) == [
        ("f", 1, json_lines[0])
    ]

    exports.quarantine_exports(spark, lines_path, work / "sound", work / "quarantine")
    assert collect_sorted_rows(spark.read.parquet(work / "sound")) == [
        ("f", 3, 3, None, None, 1, 1.0, None)
    ]
    assert collect_sorted_rows(spark.read.parquet(work / "quarantine")) == [
        ("f", 1, None, "corrupt", json_lines[0]),
        ("f", 2, 2, "price,quantity", json_lines[1]),
    ]


def test_revenue_tables_handle_extreme_valid_prices(spark, work):
    prices = [("Ada", 1e8), ("Ada", 0.01), ("Bo", 1e30), ("Cy", 1e300), ("Cy", 1)]
    records = [
        {
            "order_id": 1,
            "customer_name": name,
            "product_name": name,
            "quantity": 3,
            "price": price,
        }
        for name, price in prices
    ]
    lines_path = work.table("landed_orders", export_lines(records))
    exports.quarantine_exports(spark, lines_path, work / "silver", work / "quarantine")
    expected = [("Ada", Decimal("300000000.03")), ("Bo", 3 * 10**30), ("Cy", None)]
    customers_df = gold.build_customer_stats(spark, work / "silver", work / "customers")
    assert collect_sorted_rows(customers_df, "customer_name", "revenue") == expected
    daily_df = gold.build_daily_demand(spark, work / "silver", work / "daily")
    assert collect_sorted_rows(daily_df, "product_name", "revenue") == expected


def test_previews_stored_layers_and_audit_counts_detect_row_loss(
    spark, work, monkeypatch
):
    orders = [order(1, "A", 2, date=day(2)), order(2, "B", 5), order(3, "B", 1)]
    bronze_path = work.table("order_snapshots", make_snapshot_rows(day(3), orders))
    layer_paths = [bronze_path], work / "silver", work / "gold"
    expected_counts = [("bronze", 3, 8), ("gold", 2, 8), ("silver", 3, 8)]
    assert (
        collect_sorted_rows(audit.rebuild_and_count(spark, *layer_paths))
        == expected_counts
    )
    assert collect_sorted_rows(
        silver.preview_silver(spark, work / "silver", size=1), "order_id"
    ) == [(1,)]
    assert collect_sorted_rows(gold.preview_gold(spark, work / "gold", size=1)) == [
        (1, "B", 6, 10.0, 2)
    ]

    def replace_with_row_loss(df, path):
        output_df = df.filter("quantity <> 5") if path == work / "silver" else df
        return replace_table(output_df, path)

    monkeypatch.setattr(audit, "replace_table", replace_with_row_loss)
    counts_after_loss = [("bronze", 3, 8), ("gold", 2, 3), ("silver", 2, 3)]
    assert (
        collect_sorted_rows(audit.rebuild_and_count(spark, *layer_paths))
        == counts_after_loss
    )
    assert (
        collect_sorted_rows(audit.count_layers(spark, *layer_paths))
        == counts_after_loss
    )


def test_reprocessing_moves_repaired_lines_exactly_once_despite_failures(
    spark, work, monkeypatch
):
    # All records except the first are intentionally invalid.
    faults = [
        {"price": 5},
        {"unit_price": "1,5", "order_date": "07.01.2025 12:00"},
        {"price": None, "unit_price": 3},
        {"price": "1,234"},
        {"price": "2,50", "order_date": "30.02.2025 10:00"},
        {"unit_price": None},
    ]
    records = [*({"order_id": 7, "quantity": 1} | fault for fault in faults), "{"]
    rows = export_lines(records)
    table_paths = work / "silver", work / "quarantine"
    exports.quarantine_exports(spark, work.table("landed_orders", rows), *table_paths)

    def fail_before_replace(df, path):
        if path == table_paths[1]:
            raise KeyboardInterrupt
        return replace_table(df, path)

    def fail_during_replace(df, path):
        failure_expr = F.when(
            F.lit(path == table_paths[1]), F.raise_error("injected failure")
        )
        return replace_table(df.filter(failure_expr.isNull()), path)

    faults = {
        fail_before_replace: KeyboardInterrupt,
        fail_during_replace: PySparkException,
    }
    for fault, expected_error in faults.items():
        with monkeypatch.context() as patch, pytest.raises(expected_error):
            patch.setattr(exports, "replace_table", fault)
            exports.reprocess_quarantine(spark, *table_paths, work / "repairs")
    assert not list_parquet_files(table_paths[1])
    outcomes_df = exports.reprocess_quarantine(spark, *table_paths, work / "repairs")
    assert collect_sorted_rows(
        outcomes_df, "line_no", "price", "order_date", "repairs", "recovered"
    ) == [
        (2, 1.5, day(1.5), "renamed,comma,day_first", True),
        (3, None, None, None, False),
        (4, None, None, None, False),
        (5, 2.5, None, "comma", False),
        (6, None, None, "renamed", False),
        (7, None, None, None, False),
    ]
    assert (
        exports.reprocess_quarantine(spark, *table_paths, work / "repairs").count() == 5
    )
    assert collect_sorted_rows(
        spark.read.parquet(table_paths[0]), "line_no", "price"
    ) == [(1, 5.0), (2, 1.5)]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(table_paths[1]), "line_no", "json_line"
    )
    assert quarantined_rows == [(row[1], row[3]) for row in rows[2:]]
