"""Tests for the state that streaming jobs persist across micro-batches."""

import os
from pathlib import Path

import pytest

from orderlake.errors import LocationError, RegistryError
from orderlake.plans.bronze import ingest_snapshot
from orderlake.plans.gold import build_gold, sync_gold
from orderlake.plans.silver import catch_up
from orderlake.plans.upkeep import read_keyed_table
from orderlake.sources import topic
from orderlake.sources.files import require_disjoint_paths
from orderlake.sources.layers import gold_totals
from orderlake.sources.registry import ModelRegistry
from orderlake.streaming import layers, logs, monitors, scoring
from tests.support import (
    START,
    make_cdc_envelope,
    frame,
    messages,
    order,
    request_body,
    collect_sorted_rows,
    make_snapshot_rows,
    version,
)


def test_batch_replay_after_lost_commit_is_idempotent(spark, work):
    work.deliver("order_changes", messages(["a", "a", None, ""]))
    for _ in range(2):
        logs.log_raw_messages(
            spark, work.inbox, work / "log", work / "check"
        ).awaitTermination()
        for commit in Path(work / "check/commits").iterdir():
            commit.unlink()
    assert collect_sorted_rows(spark.read.parquet(work / "log")) == [
        ("",),
        ("a",),
        ("a",),
        (None,),
    ]


def test_ingests_file_with_old_modification_time(spark, work):
    for payload in ("new", "old"):
        work.deliver("order_changes", messages([payload]))
        if payload == "old":
            os.utime(work / "inbox/1.parquet", (10**9, 10**9))
        logs.log_raw_messages(
            spark, work.inbox, work / "log", work / "check"
        ).awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(work / "log")) == [("new",), ("old",)]


def test_each_batch_updates_gold_and_regression_fit(spark, work):
    def process_batch(*payloads: str) -> tuple:
        work.deliver("order_changes", messages(payloads))
        paths = [work / name for name in ("silver", "gold", "fits", "checkpoint")]
        layers.maintain_demand_line(spark, work.inbox, *paths).awaitTermination()
        gold_df = gold_totals(spark, work / "gold").current()
        return collect_sorted_rows(gold_df), collect_sorted_rows(
            layers.read_latest_fit(spark, work / "fits")
        )

    assert collect_sorted_rows(layers.read_latest_fit(spark, work / "fits")) == [
        (0, None, None, None)
    ]
    after_insert = process_batch(
        make_cdc_envelope("c", 1, order(1, "A", 4, 10)),
        make_cdc_envelope("u", 5, order(2, "B", 2, 12)),
    )
    assert after_insert == (
        [("A", 4, 10.0, 1), ("B", 2, 12.0, 1)],
        [(2, -1.0, 14.0, 0.0)],
    )
    after_update = process_batch(
        make_cdc_envelope("u", 6, order(1, "B", 1, 20)),
        make_cdc_envelope("c", 2, order(2, "Stale")),
    )
    assert after_update == ([("B", 3, 16.0, 2)], [(1, None, None, None)])
    process_batch(make_cdc_envelope("d", 9, order(1)))
    assert process_batch(make_cdc_envelope("u", 8, order(1, "Revived")))[0] == [
        ("B", 2, 12.0, 1)
    ]
    assert read_keyed_table(spark, work / "fits").count() == 4
    assert collect_sorted_rows(
        build_gold(spark, work / "silver", work / "rebuilt")
    ) == [("B", 2, 12.0, 1)]


def test_stream_updates_silver_bootstrapped_from_snapshot(spark, work):
    bronze_path = work.table(
        "order_snapshots", make_snapshot_rows(START, [order(1), order(2), order(3)])
    )
    work.deliver("order_changes", messages([make_cdc_envelope("d", 1, order(1))]))
    catch_up(spark, bronze_path, work.inbox, work / "silver")
    silver_path = work / "silver/since-20250106T000000Z"
    gold_path = work / "gold"
    assert collect_sorted_rows(sync_gold(spark, silver_path, gold_path)) == [
        ("Lamp", 2, 10.0, 2)
    ]

    work.deliver(
        "order_changes",
        messages([make_cdc_envelope("u", 2, order(2, quantity=5, price=20))]),
    )
    layers.maintain_gold(
        spark, work.inbox, silver_path, gold_path, work / "checkpoint"
    ).awaitTermination()
    assert collect_sorted_rows(gold_totals(spark, gold_path).current()) == [
        ("Lamp", 6, 15.0, 2)
    ]
    with pytest.raises(LocationError):
        sync_gold(spark, work / "another silver", gold_path)


def test_invalid_messages_are_dead_lettered_with_partition_and_offset(spark, work):
    # The malformed messages are synthetic test data.
    payloads = [make_cdc_envelope("c", 1, order(1)), b"\xff{", None, "{}"]
    work.deliver("order_changes", messages(payloads, first_offset=10))
    paths = [work / name for name in ("report", "dead", "checkpoint")]
    monitors.monitor_quality(spark, work.inbox, *paths).awaitTermination()
    dead_letter_df = spark.read.parquet(work / "dead")
    assert collect_sorted_rows(
        dead_letter_df, "msg_partition", "msg_offset", "kind", "msg_value"
    ) == [
        (0, 11, "corrupt", b"\xff{"),
        (0, 13, "other", b"{}"),
    ]


@pytest.mark.parametrize("follow, later", [(True, ([30.0], 2)), (False, ([90.0], 1))])
def test_running_stream_reloads_model_only_when_following_promotions(
    spark, work, follow, later
):
    export_path = work.table(
        "model_versions", [version(1, "Production"), version(2, "None", 0.3, 0.0)]
    )
    registry = ModelRegistry(spark, work / "registry").start_from(export_path)
    first_request, second_request = (
        (request_id, START, None, request_body(100)) for request_id in (1, 2)
    )
    work.deliver("score_requests", [first_request])
    paths = [work / name for name in ("registry", "responses", "checkpoint")]
    query = scoring.answer_requests(
        spark, work.inbox, *paths, follow_promotions=follow, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        registry.promote("ProductDemandModel")
        work.deliver("score_requests", [first_request, second_request])
        # The first call may return after a poll that listed the inbox before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    responses = collect_sorted_rows(scoring.read_responses(spark, work / "responses"))
    assert responses == [(1, "ok", [90.0], 1), (2, "ok", *later)]


def test_scoring_requires_production_version(spark, work):
    registry_path = work.table("model_versions", [version(1, "Staging")])
    with pytest.raises(RegistryError):
        scoring.answer_requests(
            spark, work.inbox, registry_path, work / "out", work / "checkpoint"
        )


def test_raw_log_rejects_snapshot_directory(spark, work):
    ingest_snapshot(
        spark, work.table("source_orders", [order(1)]), work / "bronze", START
    )
    with pytest.raises(LocationError):
        logs.log_raw_messages(spark, work.inbox, work / "bronze", work / "checkpoint")


def test_kafka_source_uses_earliest_offsets_and_maps_to_storage_schema(spark):
    assert topic.kafka_options(spark, "kafka://one:9092,two:9092/shop.orders") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "shop.orders",
        "startingOffsets": "earliest",
        "minPartitions": "8",
    }
    with pytest.raises(LocationError):
        topic.kafka_options(spark, "kafka://one:9092")
    require_disjoint_paths(spark, "silver", "kafka://one:9092,two:9092/shop.orders")
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    mapped_df = topic.from_kafka_records(
        frame(spark, kafka_schema, [(b"k", b"v", "t", 3, 9, START, 0)])
    )
    assert mapped_df.dtypes == frame(spark, "order_changes", []).dtypes
    assert collect_sorted_rows(mapped_df) == [(9, 3, b"k", b"v", START)]
