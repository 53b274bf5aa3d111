"""General-purpose helpers for column expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_LINEAR_SEARCH_SPLITS = 16


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Convert a nested Python value of any size to a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(column: Column) -> Column:
    """Wrap ``column`` in a generator so it is evaluated once. Use at the top level of a ``select``.

    Spark inlines a regular column's expression into every filter that references it. Generator
    output is not inlined, which avoids repeating expensive work such as parsing.
    """
    return F.explode(F.array(column))


def bucket_index(value: Column, splits: Sequence, data_type: str) -> Column:
    """Count the ascending ``splits`` that are less than or equal to the non-null ``value``.

    Short lists use a linear scan, which supports codegen. Longer lists use binary search.
    """
    bounds = nested_literal(list(splits), f"array<{data_type}>")
    if len(splits) <= _MAX_LINEAR_SEARCH_SPLITS:
        return sum(
            ((bounds[i] <= value).cast("int") for i in range(len(splits))), F.lit(0)
        )

    strides = [2**power for power in reversed(range(len(splits).bit_length()))]

    def search_step(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return F.when(F.get(bounds, candidate - 1) <= value, candidate).otherwise(index)

    return F.aggregate(nested_literal(strides, "array<int>"), F.lit(0), search_step)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or null if there are none."""
    names = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.nullif(names, F.lit(""))


def differing_fields(left: Column, right: Column, fields: Sequence[str]) -> Column:
    """List the fields that differ (null-safe) between two structs, via `concat_matching_names`."""
    return concat_matching_names(
        {name: ~left[name].eqNullSafe(right[name]) for name in fields}
    )


def is_not_positive(number: Column) -> Column:
    """Return true for null, NaN, zero and negative values. Spark orders NaN above all numbers."""
    return number.isNull() | F.isnan(number) | (number <= 0)


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values."""
    return F.coalesce(F.abs(number.cast("double")) < float("inf"), F.lit(False))


def clip(number: Column, low: float, high: float) -> Column:
    """Clamp ``number`` to the range ``[low, high]``."""
    return F.least(F.greatest(number, F.lit(low)), F.lit(high))
