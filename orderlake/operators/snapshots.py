"""Transformations across bronze snapshots.

An order appears at most once per snapshot, so a window partitioned by order id has at most one
row per snapshot, regardless of product or customer skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import bucket_index, nested_literal, differing_fields
from orderlake.functions.money import mean_price
from orderlake.functions.times import (
    to_epoch_micros,
    from_epoch_micros,
    instant,
    to_utc_instant,
)
from orderlake.operators.silver import conform
from orderlake.schemas import ORDER_COLUMNS, ORDER_VALUE_COLUMNS

_SEEN_AT_COLUMNS = ("first_seen_at", "last_seen_at")


@dataclass(frozen=True)
class SnapshotCalendar:
    """Snapshot timestamps in epoch microseconds, oldest first, one per ingest run."""

    micros: list[int]

    @classmethod
    def of(cls, rows: DataFrame) -> "SnapshotCalendar":
        """Build a calendar from any table with a ``snapshot_at`` column."""
        timestamps = rows.select(F.unix_micros("snapshot_at")).distinct().collect()
        return cls(sorted(ts for (ts,) in timestamps))

    def up_to(self, as_of: datetime | None = None) -> list[datetime]:
        """Return the snapshot timestamps at or before ``as_of``, or all of them by default."""
        cutoff = to_epoch_micros(as_of or datetime.max)
        return [from_epoch_micros(ts) for ts in self.micros if ts <= cutoff]

    def number_of(self, snapshot_at: Column) -> Column:
        """Return a snapshot's 1-based index in the calendar."""
        return bucket_index(F.unix_micros(snapshot_at), self.micros, "bigint")

    def time_of(self, number: Column) -> Column:
        """Return the snapshot timestamp at a 1-based index, or null if it is out of range."""
        return F.timestamp_micros(
            F.get(nested_literal(self.micros, "array<bigint>"), number - 1)
        )


def newest_time(rows: DataFrame) -> datetime | None:
    """Return the latest ``snapshot_at``, or None if the table is empty."""
    (micros,) = rows.agg(F.unix_micros(F.max("snapshot_at"))).first()
    return None if micros is None else from_epoch_micros(micros)


def get_latest_order_states(snapshots: DataFrame, revision: int) -> DataFrame:
    """Return each order's latest values in silver types, with first and last seen timestamps."""
    seen_at_columns = [F.col("snapshot_at").alias(name) for name in _SEEN_AT_COLUMNS]
    states = snapshots.select(
        *ORDER_COLUMNS, *seen_at_columns, F.lit(revision).alias("revision")
    )
    return conform(merge_sightings(states), *_SEEN_AT_COLUMNS, "revision")


def merge_sightings(rows: DataFrame) -> DataFrame:
    """Merge outputs of `get_latest_order_states` into one row per order.

    Only rows with an order's highest ``revision`` are used. Input ordering and duplicates do not
    affect the result.
    """
    state = F.struct(*ORDER_VALUE_COLUMNS, "last_seen_at", "revision")
    first_seen_sort_key = F.struct(
        -F.col("revision"), F.isnull("first_seen_at"), "first_seen_at"
    )
    merged = rows.groupBy("order_id").agg(
        F.max_by(state, F.struct("revision", "last_seen_at")).alias("newest"),
        F.min(first_seen_sort_key)["first_seen_at"].alias("first_seen_at"),
    )
    return merged.select("order_id", "first_seen_at", "newest.*").select(*rows.columns)


def retract_snapshots(
    states: DataFrame, timestamps: Sequence[datetime], revision: int
) -> DataFrame:
    """Null out first and last seen timestamps of retracted snapshots and set the new revision."""
    retracted = list(map(instant, timestamps))
    updates = {
        name: F.when(~F.col(name).isin(*retracted), F.col(name))
        for name in _SEEN_AT_COLUMNS
    }
    return states.withColumns({**updates, "revision": F.lit(revision)})


def mark_deleted_orders(states: DataFrame, latest_at: datetime | None) -> DataFrame:
    """Add ``is_deleted`` to order states, flagging orders missing from the latest snapshot."""
    valid_states = states.filter(F.col("last_seen_at").isNotNull()).drop("revision")
    return valid_states.withColumn(
        "is_deleted", F.col("last_seen_at") < instant(latest_at or datetime.min)
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between consecutive snapshots in one shuffle."""
    calendar = SnapshotCalendar.of(snapshots)
    number, values = F.col("number"), F.col("values")
    order_window = Window.partitionBy("order_id").orderBy(number)
    windowed = snapshots.select(
        "order_id",
        calendar.number_of(F.col("snapshot_at")).alias("number"),
        F.struct(*ORDER_VALUE_COLUMNS).alias("values"),
    ).withColumns(
        {
            "in_previous": F.lag(number).over(order_window).eqNullSafe(number - 1),
            "in_next": F.lead(number).over(order_window).eqNullSafe(number + 1),
            "previous": F.lag(values).over(order_window),
        }
    )

    def build_event(
        snapshot_number: Column, change_type: str, columns: Column | None = None
    ) -> Column:
        return F.struct(
            calendar.time_of(snapshot_number).alias("snapshot_at"),
            "order_id",
            F.lit(change_type).alias("change_type"),
            F.lit(columns).cast("string").alias("changed_columns"),
        )

    changed_columns = differing_fields(F.col("previous"), values, ORDER_VALUE_COLUMNS)
    upsert_event = F.when(~F.col("in_previous"), build_event(number, "inserted")).when(
        F.col("previous") != values, build_event(number, "updated", changed_columns)
    )
    is_deleted = ~F.col("in_next") & (number < len(calendar.micros))
    delete_event = F.when(is_deleted, build_event(number + 1, "deleted"))
    events = windowed.select(
        F.explode(F.array(upsert_event, delete_event)).alias("change")
    )
    return events.filter(F.col("change").isNotNull()).select("change.*")


def compact_order_history(
    snapshots: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Return one row per interval of consecutive snapshots in which an order is unchanged."""
    order_window = Window.partitionBy("order_id").orderBy(
        *ORDER_VALUE_COLUMNS, "snapshot_at"
    )
    # Gaps and islands: for identical order values, this is constant until a snapshot is skipped.
    island_id = calendar.number_of(F.col("snapshot_at")) - F.row_number().over(
        order_window
    )
    intervals = (
        snapshots.withColumn("stretch", island_id)
        .groupBy(*ORDER_COLUMNS, "stretch")
        .agg(
            F.min("snapshot_at").alias("first_snapshot_at"),
            F.max("snapshot_at").alias("last_snapshot_at"),
            F.count("*").alias("snapshot_count"),
        )
    )
    return intervals.drop("stretch").withColumn(
        "order_date", to_utc_instant(intervals, "order_date")
    )


def restore(
    intervals: DataFrame, calendar: SnapshotCalendar, as_of: datetime
) -> DataFrame:
    """Reconstruct the latest snapshot at or before ``as_of``, in silver types.

    Expects the output of `compact_order_history`.
    """
    snapshot_at = instant(max(calendar.up_to(as_of), default=None))
    is_in_snapshot = snapshot_at.between(
        F.col("first_snapshot_at"), F.col("last_snapshot_at")
    )
    return conform(intervals.filter(is_in_snapshot))


def measure_snapshot_overcount(snapshots: DataFrame) -> DataFrame:
    """Compare each product's statistics across all snapshots with those of the latest snapshot."""
    is_latest = F.col("snapshot_at") == instant(newest_time(snapshots))
    quantity = F.col("quantity")
    price = F.col("price")
    product_stats = snapshots.groupBy("product_name").agg(
        F.count("*").alias("all_orders"),
        F.sum(quantity).alias("all_quantity"),
        mean_price(price).alias("all_avg_price"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_if(is_latest).alias("latest_orders"),
        F.zeroifnull(F.sum(F.when(is_latest, quantity))).alias("latest_quantity"),
        mean_price(F.when(is_latest, price)).alias("latest_avg_price"),
    )
    return product_stats.withColumn(
        "overcount_ratio", F.try_divide("all_orders", "latest_orders")
    )
