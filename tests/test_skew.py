"""Test that sliced windows and salted joins match naive results and distribute hot keys."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from orderlake.operators import skew
from orderlake.operators.skew import OrderedGroups
from tests.support import assert_rows_equal, frame, get_physical_plan, setting


def generate_skewed_rows(hot_keys: list) -> list[tuple]:
    rng = random.Random(5)
    keys = [rng.choice([f"cold {rng.randrange(900)}", *hot_keys]) for _ in range(6000)]
    return [
        (
            key,
            rng.choice([0, 0, rng.randrange(-(2**62), 2**62)]),
            row_id,
            rng.choice([None, row_id % 97]),
        )
        for row_id, key in enumerate(keys)
    ]


@pytest.mark.parametrize("hot_keys", [[], ["hot"], ["hot", None]])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_sequential_scan(spark, hot_keys, keys):
    rows = generate_skewed_rows(hot_keys)
    df = frame(spark, "key string, major bigint, minor bigint, value bigint", rows)
    value = F.col("value")
    groups = OrderedGroups.of(df.repartition(3), keys, [F.col("major"), F.col("minor")])
    result = groups.with_running(
        highest=skew.max_before(value),
        total=skew.sum_before(value),
        size=skew.group_sum(F.lit(1)),
    ).with_running(lowest_highest=skew.min_before(F.col("highest")))

    def get_group_key(row: tuple) -> str:
        return str(row[: len(keys)])

    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (get_group_key(row), *row[1:3])), get_group_key
    ):
        group_rows = list(group_rows)
        running_max = None
        running_sum = 0
        min_running_max = None
        for row in group_rows:
            expected.append(
                (*row, running_max, running_sum, len(group_rows), min_running_max)
            )
            min_running_max = (
                running_max if min_running_max is None else min_running_max
            )
            if row[3] is not None:
                running_max = max(running_max or 0, row[3])
                running_sum = running_sum + row[3]
    assert groups.has_large_groups == bool(hot_keys or not keys)
    assert_rows_equal(result.rows, expected)


def test_ranking_is_exact_with_max_slices(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_SLICES", skew.MAX_SLICES)
    groups = OrderedGroups.of(spark.range(200_000), [], [F.col("id")])
    ranked_df = groups.with_running(rank=skew.sum_before(F.lit(1))).rows
    assert ranked_df.filter("rank = id").count() == 200_000


def test_hot_key_is_split_into_small_window_partitions(spark):
    df = spark.range(90_000).select(F.greatest("id", F.lit(30_000)).alias("key"), "id")
    sliced_df = OrderedGroups.of(df, ["key"], [F.col("id")]).sliced
    window_sizes_df = sliced_df.groupBy(*set(sliced_df.columns) - {"id"}).count()
    assert window_sizes_df.agg(F.max("count")).first()[0] < 4_000


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "limit, strategy", [("10MB", "Broadcast"), ("1k", "SortMerge")]
)
def test_lookup_is_broadcast_only_within_threshold(spark, how, limit, strategy):
    facts = [(key, row_id) for key, _, row_id, _ in generate_skewed_rows(["hot"])]
    lookup = {key: len(key) for key, _ in facts if not key.endswith("7")}
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
        joined_df = skew.join_lookup(
            frame(spark, "key string, id bigint", facts),
            frame(spark, "key string, size int", list(lookup.items())),
            "key",
            "id",
            how,
        )
        assert strategy in get_physical_plan(joined_df)
        expected_facts = [row for row in facts if how == "left" or row[0] in lookup]
        assert_rows_equal(
            joined_df, [(*row, lookup.get(row[0])) for row in expected_facts]
        )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(30_000).select(
        F.greatest("id", F.lit(10_000)).alias("key"), "id"
    )
    lookup_df = spark.range(30_000).toDF("key")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = skew.join_lookup(facts_df, lookup_df, "key", "id")
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 6_000
