"""Readers for the CDC topic, from Kafka or from storage.

A topic address is ``kafka://host:port,host:port/topic``, the location of a Parquet copy, or the
location of the raw bronze log. The bronze log stores only message values, so the partition, offset
and broker timestamp of its messages are null.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.errors import LocationError
from orderlake.session import get_shuffle_partitions
from orderlake.sources.tables import read_table

KAFKA_SCHEME = "kafka://"
STORED_SCHEMA = f"{schemas.TOPIC_MESSAGES}, {schemas.BRONZE_LOG}"


def read_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read all messages currently in the topic. ``options`` are passed to Spark's Kafka source."""
    if address.startswith(KAFKA_SCHEME):
        reader_options = kafka_options(spark, address, options)
        return from_kafka_records(spark.read.load(format="kafka", **reader_options))
    return from_stored_rows(read_table(spark, address, STORED_SCHEMA))


def kafka_options(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build the Kafka source options to read a ``kafka://`` address from the earliest offsets."""
    servers, _, topic = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise LocationError(f"Expected {KAFKA_SCHEME}host:port/topic, not {address}.")
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        # Without this, Spark reads each Kafka partition in one task regardless of its size.
        "minPartitions": str(get_shuffle_partitions(spark)),
        **(options or {}),
    }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return records_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_at"),
    )


def from_stored_rows(stored_df: DataFrame) -> DataFrame:
    """Convert `STORED_SCHEMA` rows from a Parquet copy or the bronze log to the message schema."""
    value = F.coalesce("msg_value", F.col("json_value").cast("binary"))
    return stored_df.withColumn("msg_value", value).drop("json_value")
