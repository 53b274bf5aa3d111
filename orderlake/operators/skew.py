"""Window aggregates and joins that stay exact and parallel under key skew.

Both detect hot keys from a bounded-size sample. The sample only affects how work is partitioned
across tasks, never the results.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from orderlake.functions.columns import bucket_index
from orderlake.session import materialize, get_shuffle_partitions

MIN_SLICES = 64
MAX_SLICES = 8_192
SAMPLES_PER_SLICE = 16

_SLICE = "_slice"
_SALT = "_salt"


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate and the function that combines two of its partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False

    def frame(self, window: WindowSpec) -> WindowSpec:
        """Apply this aggregate's row frame to ``window``."""
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return window.rowsBetween(Window.unboundedPreceding, frame_end)


def max_before(value: Column) -> WindowAggregate:
    """Return the maximum ``value`` over the group's preceding rows, or null if there are none."""
    return WindowAggregate(value, F.max, F.greatest)


def min_before(value: Column) -> WindowAggregate:
    """Return the minimum ``value`` over the group's preceding rows, or null if there are none."""
    return WindowAggregate(value, F.min, F.least)


def sum_before(value: Column) -> WindowAggregate:
    """Return the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
    return WindowAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def group_sum(value: Column) -> WindowAggregate:
    """Return the sum of ``value`` over the whole group."""
    return WindowAggregate(value, F.sum, F.coalesce, whole_group=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered within each group, for running aggregates.

    A standard window processes a whole group in one task. This class range-partitions large
    groups into slices by sort key. Each slice is aggregated independently, then joined to one
    summary row covering the other slices. Smaller groups use a standard window.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]
    is_in_large_group: Column | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> "OrderedGroups":
        """Group ``df``. It is scanned more than once, so materialize it if it is expensive.

        The ``order`` expressions must be non-null 64-bit integers whose combination is unique
        within a group. If ``keys`` is empty, all rows form one group.
        """
        group_hash = _group_hash(keys)
        large_groups = _sample_large_groups(df, group_hash, order)
        boundaries = sorted(
            [key, *sort_key]
            for key, sort_keys in large_groups.items()
            for sort_key in sorted(sort_keys)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
        )
        slice_index = bucket_index(
            F.array(group_hash, *order), boundaries, "array<bigint>"
        )
        is_large = group_hash.isin(list(large_groups))
        sliced = df.withColumn(_SLICE, F.when(is_large, slice_index))
        return cls(sliced, keys, order, is_large if large_groups else None)

    @property
    def has_large_groups(self) -> bool:
        """Whether any group was split into slices."""
        return self.is_in_large_group is not None

    @property
    def rows(self) -> DataFrame:
        """The input rows and any added aggregates, without the internal slice column."""
        return self.sliced.drop(_SLICE)

    def with_running(self, **columns: WindowAggregate) -> "OrderedGroups":
        """Add the named aggregates as columns. Chained calls reuse the same shuffle."""
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        df = self.sliced.withColumns(
            {
                name: agg.aggregate(agg.value).over(agg.frame(slice_window))
                for name, agg in columns.items()
            }
        )
        cross_slice = dict.fromkeys(columns, F.lit(None))
        if self.has_large_groups:
            # Safe to broadcast: one row per slice of a large group, about MAX_SLICES rows at most.
            summaries = F.broadcast(materialize(self._other_slices(columns)))
            df = df.join(
                summaries, F.struct(*self.keys, _SLICE) == F.col("_place"), "left"
            )
            cross_slice = {name: F.col("_outer")[name] for name in columns}
        combined = {
            name: agg.combine(cross_slice[name], F.col(name))
            for name, agg in columns.items()
        }
        return replace(self, sliced=df.withColumns(combined).drop("_place", "_outer"))

    def _other_slices(self, columns: dict[str, WindowAggregate]) -> DataFrame:
        slice_aggs = (
            self.sliced.filter(self.is_in_large_group)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *[agg.aggregate(agg.value).alias(name) for name, agg in columns.items()]
            )
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        cross_slice = [
            agg.aggregate(F.col(name)).over(agg.frame(group_window)).alias(name)
            for name, agg in columns.items()
        ]
        return slice_aggs.select(
            F.struct(*self.keys, _SLICE).alias("_place"),
            F.struct(*cross_slice).alias("_outer"),
        )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a stored or materialized ``lookup`` table with one row per ``key``.

    The lookup is broadcast if its estimated size is within the session's broadcast threshold.
    Otherwise a sort-merge join is used, with hot keys salted by the ``salt_by`` column of
    ``facts``. ``how`` must be ``inner`` or ``left``.
    """
    spark = facts.sparkSession
    if _estimate_size_in_bytes(lookup) <= _get_broadcast_threshold(spark):
        return facts.join(F.broadcast(lookup), key, how)

    group_hash = _group_hash([key])
    is_hot_key = group_hash.isin(list(_sample_large_groups(facts, group_hash, [])))
    num_salts = F.when(is_hot_key, _slice_count(spark)).otherwise(1)
    salted_facts = facts.withColumn(_SALT, F.pmod(F.hash(salt_by), num_salts))
    replicated_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [key, _SALT], how).drop(
        _SALT
    )


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _slice_count(spark: SparkSession) -> int:
    return min(max(4 * get_shuffle_partitions(spark), MIN_SLICES), MAX_SLICES)


def _sample_large_groups(
    df: DataFrame, group_hash: Column, order: Sequence[Column]
) -> dict[int, list[list[int]]]:
    """Return the sampled ``order`` values of each group that would fill at least two slices."""
    sample_size = _slice_count(df.sparkSession) * SAMPLES_PER_SLICE
    fraction = sample_size / max(df.count(), sample_size)
    samples = defaultdict(list)
    for key, *sort_key in (
        df.sample(fraction, seed=0).select(group_hash, *order).collect()
    ):
        samples[key].append(sort_key)
    return {
        key: values
        for key, values in samples.items()
        if len(values) >= 2 * SAMPLES_PER_SLICE
    }


def _estimate_size_in_bytes(df: DataFrame) -> int:
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    row_size = F.octet_length(F.concat_ws("", *string_columns)) + _fixed_size(df.schema)
    return df.agg(F.sum(row_size)).first()[0] or 0


def _fixed_size(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return 16 + sum(_fixed_size(field.dataType) for field in data_type)
    return 8


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
