"""Jobs that initialize and read tables maintained by upserts."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.layers import open_keyed_table
from orderlake.sources.registry import ModelRegistry


def import_registry(spark: SparkSession, versions: str, registry: str) -> DataFrame:
    """Initialize a registry from a plain table of model versions, unless it already exists."""
    return ModelRegistry(spark, registry).start_from(versions).versions()


def read_keyed_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current rows of a keyed table, for display or export as plain Parquet."""
    return open_keyed_table(spark, location).current()
