"""Reproducible random splits, folds and samples with exact sizes.

Rows are assigned by a seeded hash of their key, so results do not depend on row order, file layout
or task retries. Keys must be unique. Splits, folds and samples are independent of each other, even
with the same seed.
"""

import math
from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import bucket_index
from orderlake.operators.skew import OrderedGroups, group_sum, sum_before
from orderlake.session import materialize

DEFAULT_SEED = 42
TEST_FRACTION = 0.2
_BITS_PER_PASS = 12
_OVERSAMPLING_FACTORS = (Decimal("1.05"), Decimal("1.25"), 2, 4)
# Hash bounds are broadcast only for the largest strata. The remaining strata are ranked in full.
_MAX_TRIMMED_STRATA = 100_000


class _RankTarget(NamedTuple):
    """The hash at zero-based ``rank`` among the ``size`` hashes that start with ``prefix``."""

    prefix: int
    rank: int
    size: int


def train_test_split(
    df: DataFrame, key: str, fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``: ``test`` for ``fraction`` of the rows, rounded up, ``train`` for the rest."""
    exact_fraction = _to_decimal_fraction(fraction)
    bucket = _bucket_by_hash_rank(
        df, _seeded_hash("split", seed, key), lambda n: [math.ceil(n * exact_fraction)]
    )
    return df.withColumn("split", F.when(bucket == 0, "test").otherwise("train"))


def assign_folds(
    df: DataFrame, key: str, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``fold`` column from 1 to ``num_folds``. Fold sizes differ by at most one row."""
    key_hash = _seeded_hash("fold", seed, key)
    bucket = _bucket_by_hash_rank(
        df, key_hash, lambda n: [n * k // num_folds for k in range(1, num_folds)]
    )
    return df.withColumn("fold", bucket + 1)


def stratified_sample(
    df: DataFrame, stratum_col: str, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``fraction`` of each stratum, rounded up. ``weight`` scales it back to full size.

    An initial scan counts the hashes within several candidate upper bounds per stratum. Only rows
    within the lowest bound that retains enough rows are then shuffled and ranked.
    """
    exact_fraction = _to_decimal_fraction(fraction)
    key_hash = _seeded_hash("sample", seed, key)

    def get_sample_size(stratum_size: Column) -> Column:
        return F.ceil(stratum_size * F.lit(exact_fraction)).cast("bigint")

    bounds = [
        min(int(exact_fraction * factor * 2**64), 2**64 - 1) - 2**63
        for factor in _OVERSAMPLING_FACTORS
    ]
    sufficient_bounds = [
        F.when(F.count_if(key_hash <= b) >= get_sample_size(F.count("*")), b)
        for b in bounds
    ]
    stratum_bounds = (
        df.groupBy(stratum_col)
        .agg(
            F.count("*").alias("_full_size"),
            F.coalesce(*sufficient_bounds).alias("_bound"),
        )
        .orderBy(F.desc("_full_size"))
        .limit(_MAX_TRIMMED_STRATA)
    )
    joined = df.join(F.broadcast(stratum_bounds), stratum_col, "left")
    candidates = materialize(
        joined.filter(F.col("_bound").isNull() | (key_hash <= F.col("_bound")))
    )
    ranked = OrderedGroups.of(candidates, [stratum_col], [key_hash]).with_running(
        _rank=sum_before(F.lit(1)), _size=group_sum(F.lit(1))
    )
    stratum_size = F.coalesce("_full_size", "_size")
    sampled = ranked.rows.filter(F.col("_rank") < get_sample_size(stratum_size))
    return sampled.select(
        *df.columns, (stratum_size / get_sample_size(stratum_size)).alias("weight")
    )


def _to_decimal_fraction(fraction: float) -> Decimal:
    """Validate a fraction and convert it to Decimal, since 0.07 * 100 > 7 in floating point."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie between 0 and 1, not {fraction}.")
    return Decimal(str(fraction))


def _seeded_hash(namespace: str, seed: int, key: str) -> Column:
    return F.xxhash64(F.lit(f"{namespace} {seed}"), key)


def _bucket_by_hash_rank(
    df: DataFrame, key_hash: Column, get_boundary_ranks: Callable[[int], list[int]]
) -> Column:
    """Return a zero-based bucket index, split at ``get_boundary_ranks(row_count)`` in hash order.

    Boundary hashes are found by radix selection, using histograms of increasingly long hash
    prefixes. This takes a few scans of the key column but avoids sorting or shuffling the rows.
    """
    remaining_bits = 64 - _BITS_PER_PASS
    histogram = _compute_histogram(df, F.shiftright(key_hash, remaining_bits))
    row_count = sum(count for _, count in histogram)
    targets = [
        _locate_rank(histogram, rank)
        for rank in get_boundary_ranks(row_count)
        if rank < row_count
    ]

    while remaining_bits and any(target.rank for target in targets):
        fits_in_one_pass = max(target.size for target in targets) <= 2**_BITS_PER_PASS
        pass_bits = (
            remaining_bits if fits_in_one_pass else min(_BITS_PER_PASS, remaining_bits)
        )
        candidates = df.filter(
            F.shiftright(key_hash, remaining_bits).isin([t.prefix for t in targets])
        )
        remaining_bits -= pass_bits
        histogram = _compute_histogram(
            candidates, F.shiftright(key_hash, remaining_bits)
        )
        targets = [
            _locate_rank(
                [
                    entry
                    for entry in histogram
                    if entry[0] >> pass_bits == target.prefix
                ],
                target.rank,
            )
            for target in targets
        ]
    return bucket_index(
        key_hash, [target.prefix << remaining_bits for target in targets], "bigint"
    )


def _compute_histogram(df: DataFrame, prefix: Column) -> list[tuple[int, int]]:
    return sorted(map(tuple, df.groupBy(prefix).count().collect()))


def _locate_rank(histogram: list[tuple[int, int]], rank: int) -> _RankTarget:
    for prefix, count in histogram:
        if rank < count:
            return _RankTarget(prefix, rank, count)
        rank -= count
    raise RuntimeError("The rows changed while they were being split.")
