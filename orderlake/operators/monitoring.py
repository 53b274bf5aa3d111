"""Monitoring metrics for the CDC topic. Counts are additive across batches of messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import sum_revenue
from orderlake.functions.times import to_utc_date, hour_start
from orderlake.operators import changes, quality
from orderlake.operators.keys import sum_per_key

HOURLY_SCHEMA = "hour_start timestamp, total_orders bigint, total_quantity bigint, revenue decimal(38,2)"
DAILY_SCHEMA = (
    "arrival_day date, messages bigint, tombstones bigint, unusable bigint, "
    "checked_orders bigint, bad_prices bigint, bad_quantities bigint"
)


def extract_dated_creates(messages: DataFrame) -> DataFrame:
    """Extract create events with a non-null order date, without deduplicating them."""
    is_dated_create = (F.col("op") == changes.CREATE) & F.col("order_date").isNotNull()
    create_events = changes.extract_changes(messages).filter(is_dated_create)
    return create_events.select(*changes.CHANGE_KEY, "order_date", "quantity", "price")


def compute_hourly_demand(orders: DataFrame) -> DataFrame:
    """Compute order count, quantity and exact revenue per UTC order hour, in `HOURLY_SCHEMA`."""
    return orders.groupBy(hour_start(F.col("order_date")).alias("hour_start")).agg(
        F.count("*").alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        sum_revenue(F.col("quantity"), F.col("price")).alias("revenue"),
    )


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Classify each message and return its partition, offset and daily ``counts`` increments.

    The raw payload is kept only for unusable messages.
    """
    kind = F.col("kind")
    is_unusable = kind.isin(changes.CORRUPT, changes.OTHER)
    is_order = (kind == changes.CHANGE) & (F.col("op") != changes.DELETE)
    metric_flags = {
        "messages": F.lit(True),
        "tombstones": kind == changes.TOMBSTONE,
        "unusable": is_unusable,
        "checked_orders": is_order,
        "bad_prices": is_order & quality.check_positive("price").is_broken,
        "bad_quantities": is_order & quality.check_positive("quantity").is_broken,
    }
    counts = F.struct(
        *[flag.cast("bigint").alias(name) for name, flag in metric_flags.items()]
    )
    return changes.parse_messages(messages).select(
        "msg_partition",
        "msg_offset",
        to_utc_date(messages, "broker_at").alias("arrival_day"),
        kind,
        F.when(is_unusable, F.col("msg_value")).alias("msg_value"),
        counts.alias("counts"),
    )


def select_unusable_messages(inspected: DataFrame) -> DataFrame:
    """Return unusable messages from `inspect_messages` with their partition, offset and payload."""
    return inspected.filter(F.col("counts.unusable") > 0).drop("counts")


def compute_daily_counts(inspected: DataFrame) -> DataFrame:
    """Sum the counts from `inspect_messages` per UTC arrival day, in `DAILY_SCHEMA`."""
    return sum_per_key(inspected.select("arrival_day", "counts.*"), ["arrival_day"])


def with_day_status(days: DataFrame) -> DataFrame:
    """Add ``status``. A day passes if it has no unusable messages, bad prices or bad quantities."""
    violations = F.col("unusable") + F.col("bad_prices") + F.col("bad_quantities")
    return days.withColumn("status", quality.status_from_violations(violations))
