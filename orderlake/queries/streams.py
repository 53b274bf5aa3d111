"""Streaming queries. Each runs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.queries.dataset import Dataset
from orderlake.session import new_scratch_folder
from orderlake.sources.layers import (
    daily_quality,
    gold_totals,
    hourly_demand,
    silver_of_changes,
)
from orderlake.sources.tables import read_if_present
from orderlake.streaming import exports, layers, logs, monitors, scoring


def stream_changes_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw text of every CDC message into the bronze log."""
    topic_path = Dataset(spark, folder).topic_path
    log_path, checkpoint_path = _new_work_locations(spark, "log", "checkpoint")
    logs.log_raw_messages(
        spark, topic_path, log_path, checkpoint_path
    ).awaitTermination()
    return read_if_present(spark, log_path, schemas.BRONZE_LOG)


def stream_insert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order id, product and encoded price of each insert or snapshot read event."""
    topic_path = Dataset(spark, folder).topic_path
    feed_path, checkpoint_path = _new_work_locations(spark, "feed", "checkpoint")
    logs.log_inserts(spark, topic_path, feed_path, checkpoint_path).awaitTermination()
    return read_if_present(spark, feed_path, logs.INSERT_FEED_SCHEMA)


def stream_change_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decoded, deduplicated change log."""
    topic_path = Dataset(spark, folder).topic_path
    log_path, checkpoint_path = _new_work_locations(spark, "log", "checkpoint")
    logs.log_changes(spark, topic_path, log_path, checkpoint_path).awaitTermination()
    return read_if_present(spark, log_path, logs.CHANGE_LOG_SCHEMA)


def stream_changes_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all inserts, updates and deletes into silver and return the current orders."""
    topic_path = Dataset(spark, folder).topic_path
    silver_path, checkpoint_path = _new_work_locations(spark, "silver", "checkpoint")
    layers.maintain_silver(
        spark, topic_path, silver_path, checkpoint_path
    ).awaitTermination()
    return (
        silver_of_changes(spark, silver_path).current().select(*schemas.ORDER_COLUMNS)
    )


def stream_gold_product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the product statistics from the CDC topic."""
    topic_path = Dataset(spark, folder).topic_path
    silver_path, gold_path, checkpoint_path = _new_work_locations(
        spark, "silver", "gold", "checkpoint"
    )
    layers.maintain_gold(
        spark, topic_path, silver_path, gold_path, checkpoint_path
    ).awaitTermination()
    return gold_totals(spark, gold_path).current()


def stream_demand_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the linear demand model from the CDC topic and return the latest fit as one row."""
    topic_path = Dataset(spark, folder).topic_path
    silver_path, gold_path, fits_path, checkpoint_path = _new_work_locations(
        spark, "silver", "gold", "fits", "checkpoint"
    )
    layers.maintain_demand_line(
        spark, topic_path, silver_path, gold_path, fits_path, checkpoint_path
    ).awaitTermination()
    return layers.read_latest_fit(spark, fits_path)


def stream_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate new orders, units and revenue by hour of order time."""
    topic_path = Dataset(spark, folder).topic_path
    hourly_path, checkpoint_path = _new_work_locations(spark, "hourly", "checkpoint")
    monitors.track_hourly_demand(
        spark, topic_path, hourly_path, checkpoint_path
    ).awaitTermination()
    return hourly_demand(spark, hourly_path).current()


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Report malformed messages and invalid orders by arrival date."""
    topic_path = Dataset(spark, folder).topic_path
    report_path, dead_letter_path, checkpoint_path = _new_work_locations(
        spark, "report", "dead_letters", "checkpoint"
    )
    monitors.monitor_quality(
        spark, topic_path, report_path, dead_letter_path, checkpoint_path
    ).awaitTermination()
    return daily_quality(spark, report_path).current()


def stream_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines routed to silver and to quarantine for each export file."""
    lines_path = Dataset(spark, folder).lines_path
    silver_path, quarantine_path, checkpoint_path = _new_work_locations(
        spark, "silver", "quarantine", "checkpoint"
    )
    exports.route_exports(
        spark, lines_path, silver_path, quarantine_path, checkpoint_path
    ).awaitTermination()
    return exports.read_file_outcomes(spark, silver_path, quarantine_path)


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score logged requests with the Production model and return one response per request."""
    dataset = Dataset(spark, folder)
    responses_path, checkpoint_path = _new_work_locations(
        spark, "responses", "checkpoint"
    )
    scoring.answer_requests(
        spark,
        dataset.requests_path,
        dataset.versions_path,
        responses_path,
        checkpoint_path,
    ).awaitTermination()
    return scoring.read_responses(spark, responses_path)


def _new_work_locations(spark: SparkSession, *names: str) -> list[str]:
    work_dir = new_scratch_folder(spark, "stream")
    return [f"{work_dir}/{name}" for name in names]
