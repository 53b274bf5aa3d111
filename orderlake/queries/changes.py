"""Batch queries over the change data capture (CDC) topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import changes
from orderlake.operators.gold import product_stats
from orderlake.plans.silver import build_history, catch_up, replay_topic
from orderlake.queries.dataset import AS_OF, Dataset
from orderlake.session import new_scratch_folder
from orderlake.streaming.logs import log_raw_messages


def change_envelope_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every message, returning the header for changes and the raw text if corrupt."""
    return changes.classify_messages(Dataset(spark, folder).messages())


def change_inserts_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders from create and snapshot read events, with price and date decoded."""
    return changes.decode_inserts(Dataset(spark, folder).messages())


def change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of every order, with a validity period for each version."""
    return build_history(
        spark, Dataset(spark, folder).topic_path, new_scratch_folder(spark, "history")
    )


def gold_as_of_time(
    spark: SparkSession, folder: str, moment: datetime = AS_OF
) -> DataFrame:
    """Compute gold as of ``moment`` to reproduce a model's training data."""
    return product_stats(changes.orders_as_of(Dataset(spark, folder).changes(), moment))


def snapshot_change_catchup(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from the latest snapshot and subsequent changes, with each row's origin."""
    dataset = Dataset(spark, folder)
    return catch_up(
        spark,
        dataset.snapshots_path,
        dataset.topic_path,
        new_scratch_folder(spark, "silver"),
    )


def source_change_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the source table with the CDC topic and return the mismatched orders."""
    dataset = Dataset(spark, folder)
    return changes.reconcile(dataset.orders(), dataset.changes())


def change_topic_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report offset gaps, corrupt messages, redeliveries and out-of-order changes per partition."""
    return changes.audit_partitions(Dataset(spark, folder).messages())


def change_sequence_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid transitions between consecutive changes, which indicate a missing event."""
    return changes.find_sequence_errors(Dataset(spark, folder).changes())


def bronze_log_replay(
    spark: SparkSession, folder: str, moment: datetime = AS_OF
) -> DataFrame:
    """Rebuild silver as of ``moment`` using only the topic's raw bronze log."""
    topic_path = Dataset(spark, folder).topic_path
    scratch_dir = new_scratch_folder(spark, "replay")
    log_raw_messages(
        spark, topic_path, f"{scratch_dir}/log", f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return replay_topic(
        spark, f"{scratch_dir}/log", f"{scratch_dir}/silver", until=moment
    )
