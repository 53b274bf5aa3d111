"""Tests that KeyedTable upserts are atomic, idempotent and compacted into few batch directories."""

import random
import re
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlake.errors import LocationError
from orderlake.operators import keys
from orderlake.operators.keys import sum_per_key
from orderlake.plans import upkeep
from orderlake.sources import files, keyed_table, layers
from orderlake.sources.keyed_table import KeyedTable
from tests.support import (
    frame,
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
)

SCHEMA = "key bigint, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


@pytest.fixture
def sums(spark, tmp_path):
    sum_values = partial(sum_per_key, keys=["key"])
    return KeyedTable(spark, str(tmp_path / "sums"), SCHEMA, ["key"], sum_values)


def upsert(table: KeyedTable, rows: dict, label: str | None = None) -> None:
    table.upsert(frame(table.spark, SCHEMA, list(rows.items())).coalesce(1), label)


def get_input_batch_dirs(table: KeyedTable) -> set[str]:
    return {re.search(r"batch=\d+", path)[0] for path in table.read().inputFiles()}


def test_new_table_is_empty(table):
    assert table.version() == 0
    assert (table.read().columns, collect_sorted_rows(table.read())) == (
        ["key", "value"],
        [],
    )


def test_upserts_match_reference_dict_and_are_compacted(table, sums, monkeypatch):
    monkeypatch.setattr(keyed_table, "FAN_IN", 3)
    rng, expected_latest, expected_sums = random.Random(2), {}, {}
    for version in range(13):
        if version == 10:
            state_at_v10 = dict(expected_latest)
        rows = {key: rng.randrange(100) for key in rng.sample(range(12), 4)}
        upsert(table, rows, f"upsert-{version + 1}")
        upsert(sums, rows)
        expected_latest |= rows
        expected_sums |= {
            key: expected_sums.get(key, 0) + value for key, value in rows.items()
        }
    assert collect_sorted_rows(table.read()) == sorted(expected_latest.items())
    assert collect_sorted_rows(sums.read()) == sorted(expected_sums.items())
    assert get_input_batch_dirs(table) == {"batch=9", "batch=12", "batch=13"}
    changes = table.changes_between("upsert-10", "upsert-13")
    before, after = (dict(collect_sorted_rows(df)) for df in changes)
    assert before == {key: value for key, value in state_at_v10.items() if key in after}
    assert state_at_v10 | after == expected_latest


def test_upsert_with_replayed_label_is_idempotent(sums):
    upsert(sums, {1: 1}, "first")
    upsert(sums, {1: 10}, "second")
    upsert(sums, {1: 10}, "second")
    upsert(replace(sums), {1: 10}, "second")
    upsert(sums, {1: 100}, "third")
    assert collect_sorted_rows(sums.read()) == [(1, 111)]


def test_failed_write_leaves_table_unchanged(spark, table):
    upsert(table, {1: 1})
    failing_col = F.when(F.col("id") == 5, F.raise_error("lost")).otherwise(F.col("id"))
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(8).select(F.col("id").alias("key"), failing_col.alias("value"))
        )
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_uncommitted_files_are_ignored_then_overwritten(spark, table):
    upsert(table, {1: 1})
    frame(spark, SCHEMA, [(1, 666), (9, 666)]).write.parquet(
        f"{table.location}/batch=2"
    )
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    upsert(table, {2: 2})
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 2)]


def test_reads_have_snapshot_isolation(table):
    upsert(table, {1: 1})
    snapshot_df = table.read()
    upsert(table, {1: None})
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, 1)],
        [(1, None)],
    )


def test_lookup_pushes_down_key_range_filter(spark, table):
    upsert(table, {key: 0 for key in range(10)})
    upsert(table, {5: 1, 6: 1})
    result_df = table.lookup(frame(spark, "key bigint", [(3,), (6,)]))
    assert collect_sorted_rows(result_df) == [(3, 0), (6, 1)]
    assert "GreaterThanOrEqual(key,3)" in get_physical_plan(result_df)
    assert collect_sorted_rows(table.lookup(frame(spark, "key bigint", []))) == []


def test_scans_and_file_listings_stay_bounded_as_batches_accumulate(
    spark, table, monkeypatch
):
    batch_size, scanned_rows = 2_000, []
    for batch in range(1, 19):
        new_keys_df = spark.range(
            batch * batch_size, (batch + 1) * batch_size, numPartitions=1
        )
        batch_df = new_keys_df.union(spark.range(7, 8, numPartitions=1)).toDF("key")
        table.upsert(batch_df.withColumn("value", F.lit(batch)), f"batch-{batch}")
        if batch >= 15:
            before_df, after_df = table.changes_between(
                f"batch-{batch - 1}", f"batch-{batch}"
            )
            assert (collect_sorted_rows(before_df), after_df.count()) == (
                [(7, batch - 1)],
                batch_size + 1,
            )
            scanned_rows.append(
                count_scanned_rows(before_df.select("*")) - (batch_size + 1)
            )
    # The existing key is in one block per batch directory. There are 14 directories, then 15,
    # then the compacted one, then the compacted one plus a new batch.
    assert scanned_rows == [
        num_dirs * keyed_table.BLOCK_ROWS for num_dirs in (14, 15, 1, 2)
    ]
    sparse_keys_df = frame(
        spark, "key bigint", [(3 * batch_size,), (17 * batch_size + 900,)]
    )
    assert (
        count_scanned_rows(table.lookup(sparse_keys_df)) <= 4 * keyed_table.BLOCK_ROWS
    )

    list_calls, list_names = [], files.list_names
    monkeypatch.setattr(
        files, "list_names", lambda *args: list_calls.append(args) or list_names(*args)
    )
    assert table.version() == 18 and len(list_calls) == 1
    assert replace(table).version() == 18 and len(list_calls) < 18


@pytest.mark.parametrize("count", [3, 300])
@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_key_range_filter_retains_all_requested_keys(
    spark, monkeypatch, key_type, count
):
    monkeypatch.setattr(keys, "_MAX_CELLS", 100)
    key_values = [-(2**63), 2**63 - 1, *random.Random(1).sample(range(10**6), count)]
    keys_df = frame(spark, "key bigint", [(key,) for key in key_values])
    keys_df = keys_df.select(F.col("key").cast(key_type))
    assert keys_df.filter(keys.build_key_range_filter(keys_df, "key")).count() == len(
        key_values
    )


def test_upsert_rejects_plain_parquet_directory(spark, table):
    spark.range(3).write.parquet(table.location)
    with pytest.raises(LocationError):
        upsert(table, {1: 1})


def test_opening_table_requires_matching_table_type(spark, tmp_path):
    gold_table = layers.gold_totals(spark, str(tmp_path))
    for order_count in (1, 4):
        gold_table.upsert(
            frame(spark, gold_table.schema, [("Lamp", 6, 1000, order_count)])
        )
    with pytest.raises(LocationError):
        layers.read_orders(spark, gold_table.location)
    with pytest.raises(LocationError):
        upsert(KeyedTable(spark, gold_table.location, SCHEMA, ["key"]), {1: 1})
    current_df = upkeep.read_keyed_table(spark, gold_table.location)
    assert collect_sorted_rows(current_df) == [("Lamp", 6, 2.5, 4)]
