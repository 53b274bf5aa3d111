"""Streaming sinks with exactly-once semantics."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.session import cached
from orderlake.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, str], None]


def append_to_table(
    stream_df: DataFrame,
    location: str,
    checkpoint: str,
    every: str | None = None,
    table_format: str = "parquet",
) -> StreamingQuery:
    """Append a stream to a table. The sink's metadata log hides files from uncommitted batches."""
    writer = stream_df.writeStream.format(table_format).option("path", location)
    return _start_query(writer, checkpoint, every)


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its label.

    Labels are unique across batches and streams, and a batch replayed after a failure has the same
    rows and label. ``handler`` must use the label to make its writes idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")
        log.info(
            "Applied batch %d of the stream with checkpoint %s.", batch_id, checkpoint
        )

    return _start_query(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint, every
    )


def for_each_deduplicated_batch(
    stream_df: DataFrame,
    keys: Sequence[str],
    handler: BatchHandler,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Like `for_each_batch`, but deduplicate rows by ``keys`` across all batches.

    Duplicates can arrive arbitrarily late, which rules out a watermark. Spark's streaming
    deduplication would then keep all keys in state indefinitely, and it shuffles every duplicate of
    a hot key to one task. Instead, each task deduplicates locally first, and seen keys are stored
    in a table under the checkpoint. The first key column should increase over time so that each
    batch scans only the recent part of that table.
    """
    key_schema = stream_df.select(*keys).schema.toNullable().toDDL()
    seen_keys = KeyedTable(
        stream_df.sparkSession, f"{checkpoint}/seen_keys", key_schema, keys
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if seen_keys.last_label() == label:
            return
        with cached(batch_df.dropDuplicates(list(keys))) as deduped_df:
            handler(
                deduped_df.join(seen_keys.lookup(deduped_df), list(keys), "left_anti"),
                label,
            )
            seen_keys.upsert(deduped_df, label)

    return for_each_batch(stream_df, process_batch, checkpoint, every)


def _start_query(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
