"""Gold-layer order statistics. Inputs may use source, bronze or silver column types.

All operators pre-aggregate before shuffling, so a skewed product or customer key contributes only
one row per task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import mean_price, sum_revenue, to_cents
from orderlake.functions.text import name_key
from orderlake.functions.times import to_utc_date, to_utc_instant, truncate_to_week
from orderlake.operators.silver import preview

_CENTS_TYPE = "decimal(38,0)"
TOTALS_COLUMNS = ("total_quantity", "price_cents", "total_orders")
TOTALS_SCHEMA = f"product_name string, total_quantity bigint, price_cents {_CENTS_TYPE}, total_orders bigint"


def _product_stats_aggregates() -> list[Column]:
    return [
        F.sum("quantity").alias("total_quantity"),
        mean_price(F.col("price")).alias("avg_price"),
        F.count("order_id").alias("total_orders"),
    ]


def _demand_sort_order() -> list[Column]:
    return [F.desc("total_quantity"), F.asc("product_name")]


def product_stats(orders: DataFrame, *period_cols: str | Column) -> DataFrame:
    """Compute total quantity, unweighted mean price and order count per product.

    Rows are grouped by exact product name and any ``period_cols``. The order count includes every
    row with a non-null order ID, without deduplication.
    """
    return orders.groupBy("product_name", *period_cols).agg(
        *_product_stats_aggregates()
    )


def get_top_products(gold: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top products by total quantity as a deterministic preview of the gold table."""
    return preview(gold, limit, _demand_sort_order())


def compute_daily_demand(orders: DataFrame) -> DataFrame:
    """Compute product statistics and revenue per UTC day, grouping undated orders under null."""
    order_day = to_utc_date(orders, "order_date").alias("order_day")
    revenue = sum_revenue(F.col("quantity"), F.col("price")).alias("revenue")
    return orders.groupBy("product_name", order_day).agg(
        *_product_stats_aggregates(), revenue
    )


def compute_customer_stats(orders: DataFrame) -> DataFrame:
    """Compute totals, distinct products and first/last order times per exact customer name."""
    stats = orders.groupBy("customer_name").agg(
        F.count("*").alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        sum_revenue(F.col("quantity"), F.col("price")).alias("revenue"),
        F.count_distinct("product_name").alias("distinct_products"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
    )
    timestamp_cols = ("first_order_at", "last_order_at")
    return stats.withColumns(
        {name: to_utc_instant(stats, name) for name in timestamp_cols}
    )


def get_monthly_top_products(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products by total quantity for each UTC month.

    Spark pushes the ``row_number`` limit below the window's shuffle, so each month's partition
    receives only the top rows from each upstream task.
    """
    dated = orders.filter(F.col("order_date").isNotNull())
    month = F.trunc(to_utc_date(dated, "order_date"), "month").alias("order_month")
    rank = F.row_number().over(
        Window.partitionBy("order_month").orderBy(*_demand_sort_order())
    )
    ranked = product_stats(dated, month).select(
        "order_month",
        rank.alias("demand_rank"),
        "product_name",
        "total_quantity",
        "avg_price",
        "total_orders",
    )
    return ranked.filter(F.col("demand_rank") <= limit)


def weekly_features(orders: DataFrame) -> DataFrame:
    """Compute weekly demand per product, with lag features based only on earlier weeks.

    The window runs over each product's weekly aggregates rather than its individual orders.
    """
    dated = orders.filter(F.col("order_date").isNotNull())
    weekly = product_stats(
        dated, truncate_to_week(dated, "order_date").alias("week_start")
    )
    window = Window.partitionBy("product_name").orderBy(F.unix_date("week_start"))

    def sum_trailing_quantity(weeks: int) -> Column:
        return F.zeroifnull(
            F.sum("total_quantity").over(window.rangeBetween(-7 * weeks, -7))
        )

    return weekly.drop("total_orders").withColumns(
        {
            "prev_week_quantity": sum_trailing_quantity(1),
            "prev_4_weeks_quantity": sum_trailing_quantity(4),
            "last_avg_price": F.lag("avg_price").over(window),
        }
    )


def compute_normalized_product_stats(orders: DataFrame) -> DataFrame:
    """Compute product statistics, merging names that differ only in case or whitespace.

    The most frequent spelling becomes the display name. Names are normalized once per distinct
    spelling rather than once per order.
    """
    spelling_totals = compute_product_totals(orders)
    frequency_order = F.struct(-F.col("total_orders"), "product_name")
    products = spelling_totals.groupBy(
        name_key(F.col("product_name")).alias("product_key")
    ).agg(
        F.min_by("product_name", frequency_order).alias("display_name"),
        F.count("*").alias("spellings"),
        *[F.sum(name).alias(name) for name in TOTALS_COLUMNS],
    )
    return stats_from_totals(products)


def _totals_aggregates(weight: Column) -> list[Column]:
    return [
        F.sum(weight.cast("bigint") * F.col("quantity")).alias("total_quantity"),
        F.sum((weight * F.col("cents")).cast(_CENTS_TYPE)).alias("price_cents"),
        F.sum(weight).alias("total_orders"),
    ]


def compute_product_totals(
    added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Compute exact per-product totals of the ``added`` orders minus the ``removed`` orders.

    Unlike a mean, these totals can be updated incrementally without accumulating rounding error.
    """
    return (
        _union_with_sign(added, removed)
        .groupBy("product_name")
        .agg(*_totals_aggregates(F.col("sign")))
    )


def stats_from_totals(totals: DataFrame) -> DataFrame:
    """Derive product statistics from `compute_product_totals`, dropping products with no orders."""
    order_count = F.col("total_orders")
    return totals.filter(order_count > 0).select(
        *[name for name in totals.columns if name not in TOTALS_COLUMNS],
        "total_quantity",
        F.try_divide(F.col("price_cents").cast("double"), order_count * 100).alias(
            "avg_price"
        ),
        order_count,
    )


def compute_product_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two order snapshots and return each product's ``after`` totals and merge action.

    ``merge_action`` is ``inserted``, ``deleted``, ``updated`` or ``unchanged``. An order counts as
    changed if it was added or removed, or if its product, quantity or price differs.
    """
    is_after = F.col("is_after")
    is_before = F.col("is_before")
    order_versions = (
        _union_with_sign(after, before)
        .groupBy("order_id", "product_name", "quantity", "cents")
        .agg(
            (F.max("sign") > 0).alias("is_after"),
            (F.min("sign") < 0).alias("is_before"),
        )
    )
    merge_action = (
        F.when(~F.bool_or(is_before), "inserted")
        .when(~F.bool_or(is_after), "deleted")
        .when(F.bool_and(is_before & is_after), "unchanged")
        .otherwise("updated")
    )
    return order_versions.groupBy("product_name").agg(
        *_totals_aggregates(is_after.cast("int")), merge_action.alias("merge_action")
    )


def compute_totals_upserts(desired: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute the upserts from ``existing`` to ``desired`` totals, encoding deletions as zeros."""
    target = F.struct(*[F.zeroifnull(name).alias(name) for name in TOTALS_COLUMNS])
    current = existing.select(
        "product_name", F.struct(*TOTALS_COLUMNS).alias("current")
    )
    joined = desired.join(current, "product_name", "full").withColumn("target", target)
    changed = joined.filter(~F.col("target").eqNullSafe(F.col("current")))
    return changed.select("product_name", "target.*")


def _union_with_sign(added: DataFrame, removed: DataFrame | None) -> DataFrame:
    columns = [
        "order_id",
        "product_name",
        "quantity",
        to_cents(F.col("price")).alias("cents"),
    ]
    signed = added.select(*columns, F.lit(1).alias("sign"))
    if removed is None:
        return signed
    return signed.unionByName(removed.select(*columns, F.lit(-1).alias("sign")))
