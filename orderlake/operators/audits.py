"""Exact data quality audits of the order table, for issues the fixed checks cannot detect."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import to_cents
from orderlake.functions.times import to_utc_instant
from orderlake.operators.skew import (
    OrderedGroups,
    group_sum,
    join_lookup,
    max_before,
    sum_before,
)
from orderlake.schemas import ORDER_COLUMNS
from orderlake.session import materialize

_PURCHASE_COLUMNS = ("customer_name", "product_name", "quantity", "price")


def profile_columns(orders: DataFrame) -> DataFrame:
    """Compute the null count, distinct count and range of each order column in a single scan.

    Ranges use length in code points for names and Unix epoch seconds for the date.
    """
    measures = {
        "customer_name": F.length("customer_name"),
        "product_name": F.length("product_name"),
        "order_date": F.unix_seconds(to_utc_instant(orders, "order_date")),
    }

    def profile_column(name: str) -> Column:
        measure = measures.get(name, F.col(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
            F.min(measure).cast("double").alias("min_value"),
            F.max(measure).cast("double").alias("max_value"),
        )

    profiles = orders.agg(
        F.array(*map(profile_column, ORDER_COLUMNS)).alias("profiles")
    )
    return profiles.select(F.inline("profiles"))


def find_duplicate_submissions(
    orders: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find orders placed at most ``within_seconds`` after an identical purchase.

    Consecutive duplicates form a chain. Each is reported with its chain's previous and first order.
    """
    dated_orders = orders.filter(F.col("order_date").isNotNull()).select(
        *_PURCHASE_COLUMNS,
        "order_id",
        F.unix_micros(to_utc_instant(orders, "order_date")).alias("micros"),
    )
    sort_key = F.struct("micros", "order_id")
    gap_micros = F.col("micros") - F.col("previous.micros")
    is_duplicate = (gap_micros <= within_seconds * 1_000_000).eqNullSafe(True)
    chains = (
        OrderedGroups.of(
            dated_orders, _PURCHASE_COLUMNS, [F.col("micros"), F.col("order_id")]
        )
        .with_running(previous=max_before(sort_key))
        .with_running(chain_start=max_before(F.when(~is_duplicate, sort_key)))
    )
    return chains.rows.filter(is_duplicate).select(
        "order_id",
        F.col("previous.order_id").alias("previous_order_id"),
        F.col("chain_start.order_id").alias("first_order_id"),
        gap_micros.alias("gap_micros"),
    )


def find_id_gaps(orders: DataFrame, archive: DataFrame) -> DataFrame:
    """Find gaps in the order id sequence and count each gap's ids that appear in ``archive``.

    Ids from both inputs are sorted together, and each is paired with the preceding existing id.
    This avoids a range join and never enumerates the missing ids, regardless of gap size.
    """
    order_id = F.col("order_id")
    exists = F.col("exists")
    candidate_ids = materialize(_get_boundary_and_archived_ids(orders, archive))
    with_previous = OrderedGroups.of(candidate_ids, [], [order_id]).with_running(
        previous=max_before(F.when(exists, order_id))
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    gaps = (
        with_previous.rows.withColumn("gap_start", F.col("previous") + 1)
        .filter(~exists | (F.col("starts_run") & (order_id > start)))
        .groupBy(start)
        .agg(
            (F.max(F.when(exists, order_id)) - 1).alias("gap_end"),
            F.count_if(~exists).alias("seen_in_bronze"),
        )
        .filter(start <= end)
    )
    return gaps.select(
        start, end, (end - start + 1).alias("missing_ids"), "seen_in_bronze"
    )


def _get_boundary_and_archived_ids(orders: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the endpoints of each run of consecutive existing ids, plus archive-only ids.

    Ids are shuffled as 64-bit masks, so runs are split at mask boundaries.
    """
    block = F.shiftright("order_id", 6).alias("block")
    bit = F.expr("shiftleft(1L, int(order_id & 63))")
    masks = (
        orders.select(block, bit.alias("present"), F.lit(0).alias("archived"))
        .unionByName(
            archive.select(block, F.lit(0).alias("present"), bit.alias("archived"))
        )
        .groupBy("block")
        .agg(
            F.bit_or("present").alias("present"), F.bit_or("archived").alias("archived")
        )
    )
    present = F.col("present")
    position = F.col("position")
    run_starts = present.bitwiseAND(F.bitwise_not(F.shiftleft(present, 1)))
    run_ends = present.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(present, 1)))

    def is_set(mask: Column) -> Column:
        return F.bit_get(mask, position) == 1

    return (
        masks.withColumn("position", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(
            is_set(run_starts)
            | is_set(run_ends)
            | (is_set(F.col("archived")) & ~is_set(present))
        )
        .select(
            (F.shiftleft("block", 6) + position).alias("order_id"),
            is_set(present).alias("exists"),
            is_set(run_starts).alias("starts_run"),
        )
    )


def compute_price_quartiles(orders: DataFrame) -> DataFrame:
    """Compute each product's first and third price quartiles using the nearest-rank method."""
    price, count = F.col("price"), F.col("count")
    histogram = materialize(orders.groupBy("product_name", price).count())
    cumulative = OrderedGroups.of(
        histogram, ["product_name"], [to_cents(price)]
    ).with_running(cheaper=sum_before(count), total=group_sum(count))

    def quartile(n: int) -> Column:
        reaches_rank = 4 * (F.col("cheaper") + count) >= n * F.col("total")
        return F.min(F.when(reaches_rank, price)).alias(f"q{n}")

    return cumulative.rows.groupBy("product_name").agg(quartile(1), quartile(3))


def find_price_outliers(orders: DataFrame, factor: float = 3) -> DataFrame:
    """Find orders priced more than ``factor`` times the IQR outside their product's quartiles."""
    price = F.col("price")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = (q3 - q1) * F.lit(Decimal(str(factor)))
    side = F.when(price < q1 - margin, "low").when(price > q3 + margin, "high")
    prices = orders.select("order_id", "product_name", price)
    with_quartiles = join_lookup(
        prices, materialize(compute_price_quartiles(prices)), "product_name", "order_id"
    )
    outliers = with_quartiles.filter(side.isNotNull())
    return outliers.select(
        "order_id", "product_name", price, q1, q3, side.alias("side")
    )
