"""Streaming jobs that write the CDC topic to append-only logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas
from orderlake.errors import LocationError
from orderlake.operators import changes
from orderlake.sources.bronze import has_snapshots
from orderlake.sources.tables import append_idempotent
from orderlake.streaming.inputs import stream_topic
from orderlake.streaming.outputs import append_to_table, for_each_deduplicated_batch

INSERT_FEED_SCHEMA = (
    "op string, order_id bigint, product_name string, price_encoded string"
)
CHANGE_LOG_SCHEMA = (
    f"{schemas.SILVER_ORDERS}, op string, lsn bigint, committed_at timestamp"
)


def log_raw_messages(
    spark: SparkSession,
    source: str,
    bronze_log: str,
    checkpoint: str,
    *,
    every: str | None = None,
    source_options: Mapping[str, str] | None = None,
    log_format: str = "parquet",
) -> StreamingQuery:
    """Append the text of every message to the bronze log, unparsed and unfiltered."""
    if has_snapshots(spark, bronze_log):
        raise LocationError(
            f"{bronze_log} holds snapshots; the log needs a location of its own."
        )
    messages_df = stream_topic(spark, source, source_options)
    raw_json_df = messages_df.select(changes.decode_message_value().alias("json_value"))
    return append_to_table(raw_json_df, bronze_log, checkpoint, every, log_format)


def log_inserts(
    spark: SparkSession,
    source: str,
    feed: str,
    checkpoint: str,
    *,
    every: str | None = None,
    source_options: Mapping[str, str] | None = None,
    log_format: str = "parquet",
) -> StreamingQuery:
    """Append the order ID, product and encoded price of create and snapshot-read events to a feed.

    With the ``console`` format, rows are printed as they arrive.
    """
    inserts_df = changes.extract_insert_feed(
        stream_topic(spark, source, source_options)
    )
    return append_to_table(inserts_df, feed, checkpoint, every, log_format)


def log_changes(
    spark: SparkSession,
    source: str,
    change_log: str,
    checkpoint: str,
    *,
    every: str | None = None,
    source_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append each decoded change to the change log exactly once, however late duplicates arrive."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        append_idempotent(batch_df, change_log, label)

    changes_df = changes.extract_changes(stream_topic(spark, source, source_options))
    return for_each_deduplicated_batch(
        changes_df, changes.CHANGE_KEY, process_batch, checkpoint, every
    )
