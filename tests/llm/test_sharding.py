"""Test that sharding produces exact shard sizes, preserves all rows and shuffles uniformly."""

from collections import Counter
from math import comb, prod

import numpy as np
import pytest

from orderlake.llm.sharding import (
    CommunicationMatrix,
    draw_hypergeometric,
    shuffle_into_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df
from tests.support import group_by_key, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "count, shards", [(0, 4), (3, 16), (1003, 16), (77, 1), (500, 45)]
)
def test_shards_are_balanced_contiguous_and_preserve_all_rows(spark, count, shards):
    rows = [(i % 7 or None, EDGE_CASE_TEXTS[i % 10]) for i in range(count)]
    docs_df = create_docs_df(spark, [(1, "long " * 10**6), *rows][:count])
    sharded_df = shuffle_into_shards(docs_df, shards)
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    assert collect_sorted_rows(sharded_df.select("row.*")) == collect_sorted_rows(
        docs_df
    )
    slots_by_shard = group_by_key(collect_sorted_rows(sharded_df, "shard", "slot"))
    expected_sizes = [
        count // shards + (shard < count % shards)
        for shard in range(min(shards, count))
    ]
    assert slots_by_shard == {
        shard: list(range(size)) for shard, size in enumerate(expected_sizes)
    }


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input_order(spark):
    def get_shuffled_ids(seed: int) -> np.ndarray:
        sharded_df = shuffle_into_shards(spark.range(20_000, numPartitions=10), 4, seed)
        return np.array(
            [
                row[2]
                for row in collect_sorted_rows(sharded_df, "shard", "slot", "row.id")
            ]
        )

    ids = get_shuffled_ids(1)
    assert (ids == get_shuffled_ids(1)).all() and (
        ids == get_shuffled_ids(2)
    ).mean() < 0.001
    bin_counts, *_ = np.histogram2d(ids, np.arange(len(ids)), bins=20)
    # The chi-squared statistic has 361 degrees of freedom, so its standard deviation is about 27.
    assert ((bin_counts - 50) ** 2 / 50).sum() == pytest.approx(361, abs=110)
    assert (np.diff(ids) > 0).mean() == pytest.approx(0.5, abs=0.01)


def test_matrix_row_follows_hypergeometric_distribution():
    frequencies = Counter(
        tuple(CommunicationMatrix((2, 3, 0, 2), 3, seed).row(1))
        for seed in range(3_000)
    )
    for row, count in frequencies.items():
        expected = 3_000 * prod(map(comb, (3, 2, 2), row)) / comb(7, 3)
        assert count == pytest.approx(expected, abs=4 * expected**0.5)


def test_matrix_marginals_are_exact_above_one_billion_rows():
    partition_sizes = (10**11, 0, 7, 3 * 10**10, 12_345)
    matrix = np.array(
        [
            CommunicationMatrix(partition_sizes, 6, 1).row(partition_id)
            for partition_id in range(5)
        ]
    )
    assert (
        tuple(matrix.sum(axis=1)) == partition_sizes and np.ptp(matrix.sum(axis=0)) <= 1
    )
    rng = np.random.default_rng(1)
    population = np.array([2 * 10**10] * 2)
    samples = [
        draw_hypergeometric(rng, population, 2 * 10**10)[0] for _ in range(1_000)
    ]
    assert np.std(samples) == pytest.approx(50_000, rel=0.1)
