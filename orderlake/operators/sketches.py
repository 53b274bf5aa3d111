"""Approximate aggregations using Spark's mergeable sketches. Only bounded-size sketches are shuffled."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.times import to_utc_date
from orderlake.operators.changes import READ

# Both sizes give a standard error of 0.8%.
_THETA_LOG_ENTRIES = 14
_HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Pre-aggregate frequent-item sketches into this many groups so no single task merges them all.
_MERGE_GROUPS = 256


def estimate_customers_per_product(orders: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct customer count for each product.

    A theta sketch is small and exact for long-tail products, and its estimate depends only on
    the set of customer names. Names are hashed first because sketches ignore empty strings.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("customer_name"), _THETA_LOG_ENTRIES)
    return orders.groupBy("product_name").agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_estimate(sketch).alias("approx_customers"),
    )


def _approx_quantiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    estimates = F.percentile_approx(
        column, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_price_quantiles(orders: DataFrame) -> DataFrame:
    """Return the exact price range and approximate p50, p90 and p99 prices for each product."""
    return orders.groupBy("product_name").agg(
        F.count("*").alias("row_count"),
        F.min("price").alias("min_price"),
        *_approx_quantiles("price", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        F.max("price").alias("max_price"),
    )


def find_frequent_products(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every product that accounts for at least ``min_share`` of all rows.

    False positives are possible, but never below 80% of ``min_share``.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"The share must lie between 0.0001 and 1, not {min_share}.")
    # The count error is at most 3.5 / max_items_tracked of all rows, under a tenth of min_share.
    max_items_tracked = math.ceil(40 / min_share)
    threshold = 0.9 * min_share
    partial_sketches = orders.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    ).agg(
        F.expr(f"approx_top_k_accumulate(product_name, {max_items_tracked})").alias(
            "sketch"
        ),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty input, which has no sketches to combine, yields no row.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    counts = merged_sketch.select(
        F.inline(top_k).alias("product_name", "approx_rows"), "total_rows"
    )
    return counts.filter(F.col("approx_rows") >= threshold * F.col("total_rows"))


def build_daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a customer HLL sketch (at most 16 KiB) per UTC day with orders."""
    dated_orders = orders.filter(F.col("order_date").isNotNull())
    return dated_orders.groupBy(
        to_utc_date(dated_orders, "order_date").alias("order_day")
    ).agg(
        F.count("*").alias("total_orders"),
        F.hll_sketch_agg(F.xxhash64("customer_name"), _HLL_LOG_REGISTERS).alias(
            "customers"
        ),
    )


def estimate_rolling_customers(
    daily_sketches: DataFrame, window_days: int = 28
) -> DataFrame:
    """Estimate distinct customers for each day and for the ``window_days`` ending on that day.

    Expects the output of `build_daily_customer_sketches`.
    """
    is_current_day = F.col("age") == 0
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    windows = exploded.groupBy(
        F.date_add("order_day", F.col("age")).alias("order_day")
    ).agg(
        F.max(F.when(is_current_day, F.col("total_orders"))).alias("total_orders"),
        F.max(F.when(is_current_day, F.hll_sketch_estimate("customers"))).alias(
            "day_customers"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("rolling_customers"),
    )
    return windows.filter(F.col("total_orders").isNotNull())


def estimate_capture_lag(changes: DataFrame) -> DataFrame:
    """Estimate CDC lag percentiles per UTC commit day, from commit to earliest ``broker_at``.

    Initial snapshot reads are excluded because they do not reflect replication lag.
    """
    lag = F.unix_millis("broker_at") - F.unix_millis("committed_at")
    first_deliveries = (
        changes.filter(F.col("op") != READ)
        .groupBy(
            "order_id", "lsn", to_utc_date(changes, "committed_at").alias("commit_day")
        )
        .agg(F.min(lag).alias("lag"))
    )
    return first_deliveries.groupBy("commit_day").agg(
        F.count("*").alias("change_count"),
        *_approx_quantiles("lag", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}),
        F.max("lag").alias("max_lag_ms"),
    )
