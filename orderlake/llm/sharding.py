"""Uniform random shuffle into exactly sized shards, using a single exchange.

Under a uniform permutation, the row counts sent from each source partition to each target form a
matrix with a multivariate hypergeometric distribution, so that matrix is sampled first. Each source
permutes its rows and distributes them according to its row of the matrix, and each target permutes
the rows it receives. A shard spans several targets so that no task has to sort a whole shard.
"""

from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.arrays import find_runs
from orderlake.llm.frames import materialize
from orderlake.session import ship_library, get_shuffle_partitions

TARGETS_PER_TASK = 4

# monotonically_increasing_id() puts the row offset in these low bits and the partition id above.
_ROW_OFFSET_BITS = 33


def draw_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, n_draws: int
) -> np.ndarray:
    """Sample ``n_draws`` items from ``counts`` without replacement and return per-category counts.

    NumPy's built-in sampler is limited to a billion items. Instead, sample each item independently,
    then correct the small surplus or shortfall by removing or adding random items. All items are
    treated symmetrically, so the distribution is exact.
    """
    sampled = rng.binomial(counts, n_draws / max(counts.sum(), 1))
    shortfall = n_draws - sampled.sum()
    ends = np.cumsum(counts - sampled if shortfall > 0 else sampled)
    categories = np.searchsorted(
        ends, rng.choice(ends[-1], abs(shortfall), replace=False), "right"
    )
    return sampled + np.sign(shortfall) * np.bincount(categories, minlength=len(counts))


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each source to each target. Only the marginals are ever held in full."""

    source_sizes: tuple[int, ...]
    targets: int
    seed: int

    def row(self, source: int) -> np.ndarray:
        """Return the number of rows that ``source`` sends to each target.

        Repeatedly bisects the sources and samples how the two halves split the targets' capacity.
        Each sample is seeded by its source range, so all tasks compute the same split.
        """
        sizes = np.array(self.source_sizes)
        base_size, remainder = divmod(sizes.sum(), self.targets)
        capacity = base_size + (np.arange(self.targets) < remainder)
        low = 0
        high = len(sizes)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = draw_hypergeometric(rng, capacity, sizes[low:middle].sum())
            if source < middle:
                capacity, high = lower_counts, middle
            else:
                capacity, low = capacity - lower_counts, middle
        return capacity


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 42) -> DataFrame:
    """Shuffle ``df`` uniformly at random into shards whose row counts differ by at most one.

    Returns ``shard``, ``slot`` (zero-based and contiguous) and a ``row`` struct of all input
    columns. Values are never inspected, so nulls, duplicates and column names have no effect. With
    fewer rows than shards, the last shards are empty. The result is deterministic for the same
    seed and input partitions.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = df.sparkSession
    # Materialize so that the partition counts still match the rows if a lost task is retried.
    permuted = materialize(
        df.select(F.struct("*").alias("row"))
        .sortWithinPartitions(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
        .withColumn("number", F.monotonically_increasing_id()),
        "permuted-rows",
    )
    counts = dict(
        permuted.groupBy(F.shiftright("number", _ROW_OFFSET_BITS)).count().collect()
    )
    source_sizes = tuple(
        counts.get(source, 0) for source in range(max(counts, default=0) + 1)
    )
    n_targets = n_shards * ceil(
        TARGETS_PER_TASK * get_shuffle_partitions(spark) / n_shards
    )
    ship_library(spark)
    assigned = permuted.withColumn(
        "target", _assign_target(CommunicationMatrix(source_sizes, n_targets, seed))
    )

    # Target t is chunk t // n_shards of shard t % n_shards. The first `remainder` targets each
    # get one extra row.
    base_size, remainder = divmod(sum(source_sizes), n_targets)
    shard = F.col("target") % n_shards
    chunk = F.floor(F.col("target") / n_shards)
    chunk_start = chunk * base_size + F.least(
        chunk, F.ceil((remainder - shard) / n_shards)
    )
    target_window = Window.partitionBy("target").orderBy(
        F.xxhash64("number", F.lit(seed))
    )
    slot = chunk_start + F.row_number().over(target_window) - 1
    return assigned.select(shard.alias("shard"), slot.alias("slot"), "row")


def _assign_target(matrix: CommunicationMatrix) -> Column:
    @F.arrow_udf("int")
    def lookup_targets(row_ids: pa.Array) -> pa.Array:
        source, row_offsets = np.divmod(row_ids.to_numpy(), 1 << _ROW_OFFSET_BITS)
        targets = np.empty(len(row_ids), np.int32)
        for run in find_runs(source):
            ends = _cumulative_row_counts(matrix, int(source[run.start]))
            targets[run] = np.searchsorted(ends, row_offsets[run], "right")
        return pa.array(targets)

    return lookup_targets("number")


@lru_cache(maxsize=1)
def _cumulative_row_counts(matrix: CommunicationMatrix, source: int) -> np.ndarray:
    return np.cumsum(matrix.row(source))
