"""Parse and apply change data capture (CDC) messages for the order table.

There are four kinds of message. A *tombstone* has a null value. A *corrupt* message is not a JSON
object. A *change* is a complete envelope for a create (``c``), snapshot read (``r``), update
(``u``) or delete (``d``). Any remaining object is *other*. The log sequence number ``lsn`` sorts
each order's changes, and changes with the same order id and ``lsn`` are *duplicates*.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import differing_fields, evaluate_once
from orderlake.functions.json_values import (
    ANY,
    INTEGER,
    STRING,
    TEXT,
    as_integer,
    with_json_object,
)
from orderlake.functions.money import decode_price
from orderlake.functions.times import instant, try_timestamp_millis
from orderlake.operators.keys import latest_per_key
from orderlake.operators.silver import conform
from orderlake.operators.skew import OrderedGroups, max_before, min_before
from orderlake.schemas import ORDER_COLUMNS, ORDER_VALUE_COLUMNS
from orderlake.session import materialize

CREATE, READ, UPDATE, DELETE = "c", "r", "u", "d"
TOMBSTONE = "tombstone"
CORRUPT = "corrupt"
CHANGE = "change"
OTHER = "other"
CHANGE_KEY = ("lsn", "order_id")

ENVELOPE_FIELDS = {
    "op": TEXT,
    "before": {"order_id": INTEGER},
    "after": {
        "order_id": INTEGER,
        "customer_name": STRING,
        "product_name": STRING,
        "quantity": INTEGER,
        "price": STRING,
        "order_date": ANY,
    },
    "source": {"ts_ms": INTEGER, "lsn": INTEGER},
}
_FEED_FIELDS = {
    "op": TEXT,
    "after": {"order_id": INTEGER, "product_name": STRING, "price": STRING},
}


def decode_message_value() -> Column:
    """Decode ``msg_value`` as UTF-8, substituting the replacement character for invalid bytes."""
    return F.make_valid_utf8(F.col("msg_value").cast("string"))


def _with_envelope(messages: DataFrame, schema: dict) -> DataFrame:
    return with_json_object(
        messages, "envelope", F.col("msg_value").cast("string"), schema
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ``kind``, ``op``, ``lsn``, ``committed_at`` and decoded order columns.

    Only ``kind`` is meaningful for non-change messages. For deletes, all order columns except the
    id are null. Supports batch and streaming input, and never fails on a malformed message.
    """
    envelope = F.col("envelope")
    op = F.col("envelope.op")
    after = F.when(op != DELETE, envelope["after"])
    order_id = F.when(op == DELETE, envelope["before"]["order_id"]).otherwise(
        after["order_id"]
    )
    fields = {
        "op": op,
        "lsn": envelope["source"]["lsn"],
        "committed_at": try_timestamp_millis(envelope["source"]["ts_ms"]),
        "order_id": order_id,
        "customer_name": after["customer_name"],
        "product_name": after["product_name"],
        "quantity": after["quantity"].try_cast("int"),
        "price": decode_price(after["price"]),
        "order_date": F.timestamp_micros(as_integer(after["order_date"])),
    }
    decoded = _with_envelope(messages, ENVELOPE_FIELDS).withColumns(fields)

    not_null = {name: F.col(name).isNotNull() for name in fields}
    has_values = (
        not_null["customer_name"]
        & not_null["product_name"]
        & not_null["quantity"]
        & not_null["price"]
    )
    has_date_field = not_null["order_date"] | F.is_variant_null(after["order_date"])
    is_upsert = op.isin(CREATE, READ, UPDATE) & has_values & has_date_field
    is_change = (
        not_null["order_id"]
        & not_null["lsn"]
        & not_null["committed_at"]
        & (is_upsert | (op == DELETE))
    )
    kind = (
        F.when(F.col("msg_value").isNull(), TOMBSTONE)
        .when(envelope.isNull(), CORRUPT)
        .when(is_change, CHANGE)
        .otherwise(OTHER)
    )
    return decoded.withColumn("kind", evaluate_once(kind)).drop("envelope")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Return each message's kind, with header fields for changes and full text if corrupt."""
    kind = F.col("kind")
    header_columns = ("op", "order_id", "lsn", "committed_at")
    return parse_messages(messages).select(
        "msg_partition",
        "msg_offset",
        kind,
        *[F.when(kind == CHANGE, F.col(name)).alias(name) for name in header_columns],
        F.when(kind == CORRUPT, decode_message_value()).alias("corrupt_text"),
    )


def extract_insert_feed(messages: DataFrame) -> DataFrame:
    """Extract the id, product and encoded price of creates and snapshot reads with an order id."""
    feed = _with_envelope(messages, _FEED_FIELDS).select(
        "envelope.op",
        "envelope.after.order_id",
        "envelope.after.product_name",
        F.col("envelope.after.price").alias("price_encoded"),
    )
    return feed.filter(F.col("op").isin(CREATE, READ) & F.col("order_id").isNotNull())


def decode_inserts(messages: DataFrame) -> DataFrame:
    """Decode creates and snapshot reads with their exact price, partition and offset.

    Duplicates are retained.
    """
    is_insert = (F.col("kind") == CHANGE) & F.col("op").isin(CREATE, READ)
    inserts = parse_messages(messages).filter(is_insert)
    return inserts.select("msg_partition", "msg_offset", "op", *ORDER_COLUMNS)


def extract_changes(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract change events with the silver columns, op, LSN, commit time and ``extra_columns``.

    Duplicates are retained.
    """
    parsed = parse_messages(messages).filter(F.col("kind") == CHANGE)
    return conform(parsed, "op", "lsn", "committed_at", *extra_columns)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by LSN and order id."""
    return changes.dropDuplicates(list(CHANGE_KEY))


def last_changes(changes: DataFrame) -> DataFrame:
    """Return each order's latest change by LSN, including deletes."""
    return latest_per_key(
        changes.select(*ORDER_COLUMNS, "op", "lsn"), ["order_id"], ["lsn"]
    )


def as_initial_reads(orders: DataFrame) -> DataFrame:
    """Convert orders to snapshot reads with a null LSN, so any real change takes precedence."""
    return conform(
        orders, F.lit(READ).alias("op"), F.lit(None).cast("bigint").alias("lsn")
    )


def live_orders(last: DataFrame) -> DataFrame:
    """Filter deleted orders out of the result of `last_changes`."""
    return last.filter(F.col("op") != DELETE)


def orders_as_of(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the order table from changes committed at or before ``as_of``."""
    committed = changes.filter(F.col("committed_at") <= instant(as_of))
    return live_orders(last_changes(committed)).select(*ORDER_COLUMNS)


def history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, each version valid from its commit until the next change."""
    # With an order's changes sorted newest first, the lowest preceding LSN is the next change.
    lsn_descending = [F.bitwise_not("lsn")]
    versions = OrderedGroups.of(
        materialize(deduplicate_changes(changes)), ["order_id"], lsn_descending
    )
    with_next = versions.with_running(
        successor=min_before(F.struct("lsn", "committed_at"))
    ).rows
    return with_next.filter(F.col("op") != DELETE).select(
        *ORDER_COLUMNS,
        "op",
        "lsn",
        F.col("committed_at").alias("valid_from"),
        F.col("successor.committed_at").alias("valid_to"),
        F.col("successor").isNull().alias("is_current"),
    )


def find_sequence_errors(changes: DataFrame) -> DataFrame:
    """Find invalid transitions in each order's change sequence, which indicate a lost event.

    ``fault`` is ``never_created`` (the history starts with an update or delete),
    ``changed_after_delete`` or ``created_twice``. A snapshot read is valid at any point.
    """
    headers = materialize(
        changes.select("order_id", "lsn", "op", "committed_at").distinct()
    )
    with_previous = OrderedGroups.of(
        headers, ["order_id"], [F.col("lsn")]
    ).with_running(previous=max_before(F.struct("lsn", "op")))
    op = F.col("op")
    previous_op = F.col("previous.op")
    fault = (
        F.when(op.isin(UPDATE, DELETE) & previous_op.isNull(), "never_created")
        .when(op.isin(UPDATE, DELETE) & (previous_op == DELETE), "changed_after_delete")
        .when((op == CREATE) & (previous_op != DELETE), "created_twice")
    )
    return with_previous.rows.filter(fault.isNotNull()).select(
        *headers.columns,
        F.col("previous.lsn").alias("previous_lsn"),
        fault.alias("fault"),
    )


def reconcile(source: DataFrame, changes: DataFrame) -> DataFrame:
    """Return orders that differ between the source table and the latest CDC state."""
    values = F.struct(*ORDER_VALUE_COLUMNS)
    source_row = F.col("in_source")
    topic_row = F.col("in_topic")
    source_state = conform(source).select("order_id", values.alias("in_source"))
    topic_state = last_changes(changes).select(
        "order_id",
        F.when(F.col("op") != DELETE, values).alias("in_topic"),
        F.col("lsn").alias("last_lsn"),
    )
    issue = (
        F.when(topic_row.isNull(), "missing_in_topic")
        .when(source_row.isNull(), "missing_in_source")
        .otherwise("different")
    )
    diff_columns = F.when(
        issue == "different",
        differing_fields(source_row, topic_row, ORDER_VALUE_COLUMNS),
    )
    return (
        source_state.join(topic_state, "order_id", "full")
        .filter(~source_row.eqNullSafe(topic_row))
        .select(
            "order_id",
            issue.alias("issue"),
            diff_columns.alias("differing_columns"),
            "last_lsn",
        )
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Count missing offsets, message kinds, redeliveries and out-of-order changes per partition."""
    kind = F.col("kind")
    offset = F.col("msg_offset")
    lsn = F.col("lsn")
    headers = materialize(
        classify_messages(messages).select(
            "msg_partition", offset, kind, "order_id", lsn
        )
    )
    changes_by_order = OrderedGroups.of(
        headers.filter(kind == CHANGE), ["msg_partition", "order_id"], [offset]
    ).with_running(highest_so_far=max_before(lsn))
    all_messages = changes_by_order.rows.unionByName(
        headers.filter(kind != CHANGE), allowMissingColumns=True
    )
    return all_messages.groupBy("msg_partition").agg(
        F.count("*").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) - (F.count("*") - 1)).alias("missing_offsets"),
        F.count_if(kind == CHANGE).alias("change_messages"),
        F.count_if(kind == TOMBSTONE).alias("tombstones"),
        F.count_if(kind == CORRUPT).alias("corrupt_messages"),
        F.count_if(kind == OTHER).alias("other_messages"),
        (F.count(lsn) - F.count_distinct("order_id", lsn)).alias("redelivered"),
        F.count_if(F.col("highest_so_far") > lsn).alias("out_of_sequence"),
    )
