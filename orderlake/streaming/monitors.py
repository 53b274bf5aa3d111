"""Streaming jobs that maintain running aggregates over the CDC topic.

Each batch increments totals persisted in tables. Windows therefore never close, and a late message
always updates its hour or day.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators import monitoring
from orderlake.operators.changes import CHANGE_KEY
from orderlake.session import cached
from orderlake.sources.layers import daily_quality, hourly_demand
from orderlake.sources.tables import append_idempotent
from orderlake.streaming.inputs import stream_topic
from orderlake.streaming.outputs import for_each_batch, for_each_deduplicated_batch


def track_hourly_demand(
    spark: SparkSession,
    source: str,
    hourly: str,
    checkpoint: str,
    *,
    every: str | None = None,
    source_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Aggregate the count, units and revenue of new orders by UTC hour of order time."""
    table = hourly_demand(spark, hourly)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(monitoring.compute_hourly_demand(batch_df), label)

    creates_df = monitoring.extract_dated_creates(
        stream_topic(spark, source, source_options)
    )
    return for_each_deduplicated_batch(
        creates_df, CHANGE_KEY, process_batch, checkpoint, every
    )


def monitor_quality(
    spark: SparkSession,
    source: str,
    report: str,
    dead_letters: str,
    checkpoint: str,
    *,
    every: str | None = None,
    source_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Count unusable messages and invalid orders per arrival day, and dead-letter the former."""
    table = daily_quality(spark, report)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            append_idempotent(
                monitoring.select_unusable_messages(batch_df), dead_letters, label
            )
            table.upsert(monitoring.compute_daily_counts(batch_df), label)

    inspected_df = monitoring.inspect_messages(
        stream_topic(spark, source, source_options)
    )
    return for_each_batch(inspected_df, process_batch, checkpoint, every)
