"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from orderlake.functions.times import is_within_days
from orderlake.operators import changes, gold, requests, snapshots
from orderlake.operators.silver import conform
from orderlake.queries.catalog import QUERIES
from orderlake.queries.dataset import Dataset
from orderlake.sources.bronze import BronzeReader
from tests.support import START, get_physical_plan


@pytest.fixture
def data(spark, sample_shop) -> Dataset:
    return Dataset(spark, sample_shop)


def get_scanned_columns(df) -> set[str]:
    (schema,) = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return set(re.findall(r"(\w+)#", schema))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("change_envelope_parse", 0),
        ("change_inserts_decode", 0),
        ("silver_preview", 0),
        ("source_range_extract", 0),
        ("gold_preview", 1),
        ("snapshot_diff", 1),
        ("score_request_batches", 1),
        ("score_requests_as_of", 1),
        ("approx_customers_per_product", 1),
        ("gold_as_of_time", 2),
    ],
)
def test_query_has_no_joins_and_expected_shuffle_count(
    spark, sample_shop, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, sample_shop))
    assert plan.count("Exchange") == shuffles
    assert not re.search(r"Join|Cartesian|Python(?! \[read_outsized\()|Pandas", plan)


def test_gold_prunes_columns_and_aggregates_before_shuffle(data):
    products_df = gold.product_stats(conform(data.snapshots()))
    assert get_scanned_columns(products_df) == {
        "order_id",
        "product_name",
        "quantity",
        "price",
    }
    assert "partial_sum" in get_physical_plan(products_df).partition("Exchange")[2]


def test_duplicate_and_superseded_changes_are_dropped_before_shuffle(data):
    for deduplicated_df in (
        changes.last_changes(data.changes()),
        changes.deduplicate_changes(data.changes()),
    ):
        assert get_scanned_columns(deduplicated_df) == {"msg_value", "json_value"}
        assert "partial_" in get_physical_plan(deduplicated_df).partition("Exchange")[2]


def test_request_deduplication_avoids_sort(data):
    assert "Sort" not in get_physical_plan(
        requests.deduplicate_requests(data.requests())
    )


def test_compaction_shuffles_once(data):
    calendar = snapshots.SnapshotCalendar.of(data.snapshots())
    assert (
        get_physical_plan(
            snapshots.compact_order_history(data.snapshots(), calendar)
        ).count("Exchange")
        == 1
    )


def test_latest_snapshot_filter_is_pushed_down(spark, data):
    assert "EqualTo(snapshot_at" in get_physical_plan(
        BronzeReader(spark, data.snapshots_path).read_newest()
    )


def test_date_range_filter_is_pushed_down(data):
    orders_df = data.orders()
    plan = get_physical_plan(
        orders_df.where(
            is_within_days(orders_df, "order_date", START.date(), START.date())
        )
    )
    assert "GreaterThanOrEqual(order_date,2025-01-06T00:00)" in plan


def test_monthly_top_products_applies_partial_limit_before_shuffle(data):
    pre_shuffle_plan = get_physical_plan(
        gold.get_monthly_top_products(data.orders())
    ).partition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* 10, Partial", pre_shuffle_plan)
