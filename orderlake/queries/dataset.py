"""Table accessors for a data directory, and default timestamps for the queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.changes import extract_changes
from orderlake.operators.gold import product_stats
from orderlake.operators.landed import select_parsed_orders, parse_lines
from orderlake.sources import tables
from orderlake.sources.bronze import read_snapshots
from orderlake.sources.database import read_source
from orderlake.sources.registry import read_versions
from orderlake.sources.topic import read_topic

RUN_TIME = datetime(2025, 7, 7, tzinfo=UTC)
AS_OF = datetime(2025, 5, 1, tzinfo=UTC)
CUTOFF = datetime(2025, 6, 9, tzinfo=UTC)
ACTIVE_SINCE = datetime(2025, 4, 7, tzinfo=UTC)
ROLLBACK_TIME = datetime(2025, 6, 23, tzinfo=UTC)


class Dataset:
    """Provides table paths for jobs and DataFrames for operators."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.orders_path = f"{folder}/source_orders.parquet"
        self.snapshots_path = f"{folder}/order_snapshots.parquet"
        self.topic_path = f"{folder}/order_changes.parquet"
        self.lines_path = f"{folder}/landed_orders.parquet"
        self.requests_path = f"{folder}/score_requests.parquet"
        self.versions_path = f"{folder}/model_versions.parquet"

    def orders(self) -> DataFrame:
        """Read the current source orders table."""
        return read_source(self._spark, self.orders_path)

    def products(self) -> DataFrame:
        """Compute the total quantity and mean price per product from the source table."""
        return product_stats(self.orders()).drop("total_orders")

    def snapshots(self) -> DataFrame:
        """Read the historical full snapshots of the source table."""
        return read_snapshots(self._spark, self.snapshots_path)

    def messages(self) -> DataFrame:
        """Read the CDC topic, with one row per raw message."""
        return read_topic(self._spark, self.topic_path)

    def changes(self, *extra_columns: str) -> DataFrame:
        """Return the topic's decoded change events, including duplicates."""
        return extract_changes(self.messages(), *extra_columns)

    def lines(self) -> DataFrame:
        """Read the raw lines of the export files."""
        return tables.read_landed_lines(self._spark, self.lines_path)

    def exported_orders(self) -> DataFrame:
        """Parse the export lines into silver column types, dropping corrupt lines."""
        return select_parsed_orders(parse_lines(self.lines()))

    def requests(self) -> DataFrame:
        """Read the scoring request log."""
        return tables.read_requests(self._spark, self.requests_path)

    def versions(self) -> DataFrame:
        """Read the registered model versions."""
        return read_versions(self._spark, self.versions_path)
