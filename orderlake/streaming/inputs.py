"""Streaming sources: a Kafka topic, or Parquet files as they arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import get_shuffle_partitions
from orderlake.sources import files, topic

# Cap batch size by session parallelism, so a failure during a backlog loses little progress.
_BYTES_PER_TASK = 128 * 2**20
_MESSAGES_PER_TASK = 1_000_000


def stream_files(
    spark: SparkSession,
    location: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Parquet directory or a single Parquet file, starting with the oldest file."""
    if files.is_file(spark, location):
        # The file source requires a directory or a glob, so build a glob matching only this file.
        parent_dir, separator, file_name = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{file_name}}}"
    # By default Spark ignores files more than a week older than the newest one.
    reader_options = {"maxFileAge": "36500d", **(options or {})}
    if "maxfilespertrigger" not in map(str.lower, reader_options):
        reader_options.setdefault(
            "maxBytesPerTrigger", get_shuffle_partitions(spark) * _BYTES_PER_TASK
        )
    return spark.readStream.schema(schema).options(**reader_options).parquet(location)


def stream_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream the CDC topic from its earliest message. See `orderlake.sources.topic`."""
    if address.startswith(topic.KAFKA_SCHEME):
        reader_options = topic.kafka_options(spark, address, options)
        reader_options.setdefault(
            "maxOffsetsPerTrigger", get_shuffle_partitions(spark) * _MESSAGES_PER_TASK
        )
        return topic.from_kafka_records(
            spark.readStream.load(format="kafka", **reader_options)
        )
    return topic.from_stored_rows(
        stream_files(spark, address, topic.STORED_SCHEMA, options)
    )
