"""Test that splits, folds and samples are exactly sized, deterministic and unbiased."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.operators import sampling
from orderlake.queries import estimates
from orderlake.queries.dataset import Dataset
from tests.support import frame, group_by_key, get_physical_plan, collect_sorted_rows


def get_test_split_ids(df, **options) -> set[int]:
    split_df = sampling.train_test_split(df, "id", **options)
    return {key for key, split in collect_sorted_rows(split_df) if split == "test"}


@pytest.mark.parametrize(
    "size, fraction, expected",
    [
        (0, 0.2, 0),
        (1, 0.2, 1),
        (5, 0.2, 1),
        (6, 0.2, 2),
        (100, 0.07, 7),
        (9, 0, 0),
        (9, 1, 9),
    ],
)
def test_split_has_exact_test_set_size(spark, size, fraction, expected):
    assert len(get_test_split_ids(spark.range(size), fraction=fraction)) == expected


@pytest.mark.parametrize("bits_per_pass", [3, 12])
def test_split_matches_full_sort_by_hash(spark, monkeypatch, bits_per_pass):
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", bits_per_pass)
    df = spark.range(-20_000, 30_001)
    expected_df = df.orderBy(F.xxhash64(F.lit("split 42"), "id")).limit(10_001)
    assert get_test_split_ids(df) == {
        key for (key,) in collect_sorted_rows(expected_df)
    }


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(3_000)
    assert get_test_split_ids(df) == get_test_split_ids(
        df.repartition(5).sortWithinPartitions(F.desc("id"))
    )
    assert len(get_test_split_ids(df) & get_test_split_ids(df, seed=43)) < 200


def test_order_split_is_unbiased_and_avoids_shuffle(spark, sample_shop):
    split_df = estimates.train_test_split(spark, sample_shop)
    assert "Exchange" not in get_physical_plan(split_df)
    rows = collect_sorted_rows(split_df)
    assert [row[:2] for row in rows] == collect_sorted_rows(
        Dataset(spark, sample_shop).orders(), "order_id", "product_name"
    )
    assert sum(row[2] == "test" for row in rows) == math.ceil(len(rows) / 5)
    ((best_seller, _),) = Counter(row[1] for row in rows).most_common(1)
    deciles = [rows[len(rows) * i // 10 : len(rows) * (i + 1) // 10] for i in range(10)]
    for subset in (*deciles, [row for row in rows if row[1] == best_seller]):
        test_count = sum(row[2] == "test" for row in subset)
        assert abs(test_count - 0.2 * len(subset)) < 4 * math.sqrt(0.16 * len(subset))


@pytest.mark.parametrize("size", [5, 7, 20_004])
def test_fold_sizes_differ_by_at_most_one_row(spark, size):
    names_df = frame(
        spark, "name string", [(None,), ("",), *((f"p{n}",) for n in range(size - 2))]
    )
    fold_sizes = Counter(
        fold
        for _, fold in collect_sorted_rows(sampling.assign_folds(names_df, "name", 5))
    )
    assert sorted(fold_sizes) == [1, 2, 3, 4, 5]
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


@pytest.mark.parametrize("shop", ["sample_shop", "awkward", "empty_shop"])
def test_stratified_sample_takes_lowest_hash_decile_per_product(spark, request, shop):
    folder = request.getfixturevalue(shop)
    sample_hash = F.xxhash64(F.lit("sample 42"), "order_id")
    orders_df = Dataset(spark, folder).orders().withColumn("draw", sample_hash)
    sorted_rows = collect_sorted_rows(
        orders_df, "draw", "order_id", "product_name", "quantity", "price"
    )
    expected = []
    for rows in group_by_key((row[2], row[1:]) for row in sorted_rows).values():
        sample_size = -(-len(rows) // 10)
        expected += [(*row, len(rows) / sample_size) for row in rows[:sample_size]]
    assert collect_sorted_rows(
        estimates.stratified_order_sample(spark, folder)
    ) == sorted(expected)


def test_split_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError):
        sampling.train_test_split(spark.range(3), "id", 20)
