"""Streaming jobs that incrementally update silver, gold and the demand model from the CDC topic."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.models.running_line import LineSums
from orderlake.operators.changes import extract_changes, last_changes
from orderlake.plans.gold import sync_gold_tables
from orderlake.sources.keyed_table import KeyedTable
from orderlake.sources.layers import demand_fits, gold_totals, silver_of_changes
from orderlake.sources.tables import create_small_dataframe
from orderlake.streaming.inputs import stream_topic
from orderlake.streaming.outputs import for_each_batch


def maintain_silver(
    spark: SparkSession,
    source: str,
    silver: str,
    checkpoint: str,
    *,
    every: str | None = None,
    source_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Merge inserts, updates and deletes into silver, keeping each order's highest-LSN change."""
    silver_table = silver_of_changes(spark, silver)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        silver_table.upsert(last_changes(batch_df), label)

    return for_each_batch(
        _stream_changes(spark, source, source_options), process_batch, checkpoint, every
    )


def maintain_gold(
    spark: SparkSession,
    source: str,
    silver: str,
    gold: str,
    checkpoint: str,
    *,
    every: str | None = None,
    source_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Update silver and gold incrementally, writing only the orders and products that changed."""
    silver_table = silver_of_changes(spark, silver)
    gold_table = gold_totals(spark, gold)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        silver_table.upsert(last_changes(batch_df), label)
        sync_gold_tables(silver_table, gold_table)

    return for_each_batch(
        _stream_changes(spark, source, source_options), process_batch, checkpoint, every
    )


def maintain_demand_line(
    spark: SparkSession,
    source: str,
    silver: str,
    gold: str,
    fits: str,
    checkpoint: str,
    *,
    every: str | None = None,
    source_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Update silver and gold, then refit and store the demand model after each batch.

    Each fit updates the previous fit's sufficient statistics, reading only the changed products.
    """
    silver_table = silver_of_changes(spark, silver)
    gold_table = gold_totals(spark, gold)
    fits_table = demand_fits(spark, fits)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        silver_table.upsert(last_changes(batch_df), label)
        sync_gold_tables(silver_table, gold_table)
        _update_demand_fit(gold_table, fits_table)

    return for_each_batch(
        _stream_changes(spark, source, source_options), process_batch, checkpoint, every
    )


def read_latest_fit(spark: SparkSession, fits: str) -> DataFrame:
    """Return the latest fit as one row, with zero products and null coefficients if none exists."""
    latest_df = demand_fits(spark, fits).read().agg(F.max(F.struct("*")).alias("fit"))
    return (
        latest_df.select("fit.*")
        .drop("gold_version", "sums")
        .fillna({"product_count": 0})
    )


def _stream_changes(
    spark: SparkSession, source: str, options: Mapping[str, str] | None
) -> DataFrame:
    return extract_changes(stream_topic(spark, source, options))


def _update_demand_fit(gold_table: KeyedTable, fits_table: KeyedTable) -> None:
    last_fit_label = fits_table.last_label()
    last_gold_label = gold_table.last_label()
    if last_fit_label == last_gold_label:
        return
    previous_fit = fits_table.read().orderBy(F.desc("gold_version")).first()
    sums = LineSums(*json.loads(previous_fit.sums)) if previous_fit else LineSums()
    sums = sums.moved(*gold_table.changes_between(last_fit_label, last_gold_label))
    fit = {"gold_version": gold_table.version(), **sums.fit(), "sums": json.dumps(sums)}
    fits_table.upsert(
        create_small_dataframe(fits_table.spark, [fit], fits_table.schema),
        last_gold_label,
    )
