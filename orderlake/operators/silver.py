"""Silver layer: orders cast to their final column types."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.times import to_utc_instant


def conform(orders: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select the six order columns cast to silver types, plus any ``extra_cols``.

    Values that cannot be cast become null; no rows are dropped.
    """
    return orders.select(
        F.col("order_id").try_cast("bigint").alias("order_id"),
        "customer_name",
        "product_name",
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("price").try_cast("double").alias("price"),
        to_utc_instant(orders, "order_date").alias("order_date"),
        *extra_cols,
    )


def preview(df: DataFrame, limit: int, order_by: Sequence[str | Column]) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, with a 1-based ``row_no``.

    Each task keeps at most ``limit`` rows.
    """
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def get_recent_orders(silver: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest silver orders, breaking ties deterministically by the other columns."""
    tie_breakers = ["order_id", "customer_name", "product_name", "quantity", "price"]
    return preview(silver, limit, [F.desc_nulls_last("order_date"), *tie_breakers])


def layer_aggregates(df: DataFrame) -> list[Column]:
    """Build row count and total quantity aggregates for a layer of orders or product statistics."""
    quantity_col = "quantity" if "quantity" in df.columns else "total_quantity"
    total_quantity = F.coalesce(F.sum(quantity_col), F.lit(0))
    return [F.count("*").alias("row_count"), total_quantity.alias("total_quantity")]


def compute_layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the `layer_aggregates` for each named layer."""
    counts = [
        df.agg(F.lit(name).alias("layer"), *layer_aggregates(df))
        for name, df in layers.items()
    ]
    return reduce(DataFrame.unionByName, counts)
