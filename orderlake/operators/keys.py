"""Per-key deduplication and aggregation. Map-side partial aggregation keeps skewed keys cheap."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# More ranges than this would make the scan's generated code too long for the JIT compiler.
MAX_RANGES = 64
_MAX_CELLS = 20_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest."""
    values = F.struct(*[name for name in rows.columns if name not in keys])
    latest = rows.groupBy(*keys).agg(F.max_by(values, F.struct(*order)).alias("latest"))
    return latest.select(*keys, "latest.*").select(*rows.columns)


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key, preserving its data type."""
    measures = [
        (name, data_type) for name, data_type in rows.dtypes if name not in keys
    ]
    sums = [F.sum(name).cast(data_type).alias(name) for name, data_type in measures]
    return rows.groupBy(*keys).agg(*sums)


def build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that matches at least every ``key`` value in ``keys_df``.

    Integer keys are covered by up to `MAX_RANGES` ranges, split at the widest gaps. Other keys are
    matched by equality, or left unfiltered if there are too many distinct values.
    """
    key_col = F.col(key)
    if not isinstance(keys_df.schema[key].dataType, IntegralType):
        values = keys_df.select(key_col).distinct().take(MAX_RANGES + 1)
        exceeds_limit = F.lit(len(values) > MAX_RANGES)
        return reduce(or_, [key_col == value for (value,) in values], exceeds_limit)

    for shift in range(0, 64, 8):
        buckets = keys_df.filter(key_col.isNotNull()).groupBy(
            F.shiftright(key_col.cast("bigint"), shift)
        )
        buckets = sorted(buckets.agg(F.min(key), F.max(key)).take(_MAX_CELLS + 1))
        if len(buckets) <= _MAX_CELLS:
            break
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][2] - buckets[i][1]
    )
    boundaries = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(buckets)})
    ranges = [
        (buckets[start][1], buckets[end - 1][2]) for start, end in pairwise(boundaries)
    ]
    conditions = [f"`{key}` >= {low} AND `{key}` <= {high}" for low, high in ranges]
    return F.expr(" OR ".join(conditions) or "false")
