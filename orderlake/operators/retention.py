"""Erase inactive customers' names from the raw stores while retaining their orders.

``active_customers`` is the materialized output of `find_active_customers`. Erasure is idempotent
and preserves all rows and columns. Unparseable text may contain a name, so it is set to null.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.json_text import replace_strings
from orderlake.functions.json_values import STRING, with_json_object
from orderlake.functions.times import is_before
from orderlake.operators import changes, landed
from orderlake.operators.skew import join_lookup
from orderlake.session import materialize, ship_library

ERASED_PLACEHOLDER = "[erased]"

_NAME_COLUMN = "customer_name"


def find_active_customers(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the exact names of customers with an undated order or one at or after ``cutoff``."""
    is_recent = F.col("order_date").isNull() | ~is_before(orders, "order_date", cutoff)
    return orders.filter(is_recent).select(_NAME_COLUMN).distinct()


def erase_from_snapshots(
    snapshots: DataFrame, active_customers: DataFrame
) -> DataFrame:
    """Replace inactive customers' names in snapshots with `ERASED_PLACEHOLDER`."""
    flagged = _flag_for_erasure(snapshots, active_customers, _NAME_COLUMN, "order_id")
    masked_name = F.when(F.col(f"erase_{_NAME_COLUMN}"), ERASED_PLACEHOLDER).otherwise(
        F.col(_NAME_COLUMN)
    )
    return flagged.withColumn(_NAME_COLUMN, masked_name).select(*snapshots.columns)


def erase_from_messages(messages: DataFrame, active_customers: DataFrame) -> DataFrame:
    """Erase inactive customers' names from the before and after images of change events.

    The payload of every other message is set to null.
    """
    payload = F.when(F.col("kind") == changes.CHANGE, changes.decode_message_value())
    parsed = changes.parse_messages(messages).withColumn("msg_value", payload)
    parsed = with_json_object(
        parsed, "old", F.col("msg_value"), {"before": {_NAME_COLUMN: STRING}}
    )
    name_cols = F.col(f"old.before.{_NAME_COLUMN}").alias("before"), F.col(
        _NAME_COLUMN
    ).alias("after")
    flagged = materialize(parsed.select(*messages.columns, *name_cols))
    for image in ("before", "after"):
        flagged = _flag_for_erasure(flagged, active_customers, image, "msg_offset")
    path_conditions = {
        (image, _NAME_COLUMN): F.col(f"erase_{image}") for image in ("before", "after")
    }
    erased = _erase_json_paths(flagged, "msg_value", path_conditions).select(
        *messages.columns
    )
    return erased.withColumn("msg_value", F.col("msg_value").cast("binary"))


def erase_from_lines(lines: DataFrame, active_customers: DataFrame) -> DataFrame:
    """Erase inactive customers' names from export lines and null out the text of corrupt lines."""
    typed = landed.keep_raw_text_where(landed.parse_lines(lines), ~F.col("is_corrupt"))
    flagged = _flag_for_erasure(
        materialize(typed.select(*lines.columns, _NAME_COLUMN)),
        active_customers,
        _NAME_COLUMN,
        "line_no",
    )
    path_conditions = {(_NAME_COLUMN,): F.col(f"erase_{_NAME_COLUMN}")}
    return _erase_json_paths(flagged, "json_line", path_conditions).select(
        *lines.columns
    )


def count_names_by_store(
    snapshots: DataFrame, messages: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count rows and sum quantity per store and customer name, grouping unnamed rows under null."""
    parsed = changes.parse_messages(messages)
    is_change = F.col("kind") == changes.CHANGE
    columns = [_NAME_COLUMN, "quantity"]
    stores = {
        "snapshots": snapshots.select(*columns),
        "changes": parsed.select(
            *[F.when(is_change, F.col(name)).alias(name) for name in columns]
        ),
        "exports": landed.parse_lines(lines).select(*columns),
    }
    labeled_dfs = [df.withColumn("store", F.lit(store)) for store, df in stores.items()]
    total_quantity = F.zeroifnull(F.sum("quantity")).alias("total_quantity")
    combined = reduce(DataFrame.unionByName, labeled_dfs)
    return combined.groupBy("store", _NAME_COLUMN).agg(
        F.count("*").alias("row_count"), total_quantity
    )


def _flag_for_erasure(
    df: DataFrame, active_customers: DataFrame, name_col: str, salt_col: str
) -> DataFrame:
    """Add an ``erase_<name_col>`` flag for non-null names absent from ``active_customers``."""
    lookup = active_customers.select(
        F.col(_NAME_COLUMN).alias(name_col), F.lit(True).alias("is_active")
    )
    should_erase = F.col(name_col).isNotNull() & F.col("is_active").isNull()
    joined = join_lookup(df, lookup, name_col, salt_col, "left")
    return joined.withColumn(f"erase_{name_col}", should_erase).drop("is_active")


def _erase_json_paths(
    df: DataFrame, json_col: str, path_conditions: Mapping[tuple[str, ...], Column]
) -> DataFrame:
    """Erase each JSON path whose condition holds. Only affected JSON is sent to the Python UDF."""
    ship_library(df.sparkSession)
    all_paths = list(path_conditions)

    @F.arrow_udf("string")
    def erase(texts: pa.Array, path_flags: pa.Array) -> pa.Array:
        paths_per_row = (
            list(compress(all_paths, flags)) for flags in path_flags.to_pylist()
        )
        pairs = zip(texts.to_pylist(), paths_per_row)
        return pa.array(
            [
                text and replace_strings(text, paths, ERASED_PLACEHOLDER)
                for text, paths in pairs
            ],
            texts.type,
        )

    flags = F.array(*path_conditions.values())
    erased = erase(F.when(F.array_contains(flags, True), F.col(json_col)), flags)
    return df.withColumn(json_col, F.coalesce(erased, json_col))
