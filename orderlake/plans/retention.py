"""The job that enforces a retention period on customer names."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import retention
from orderlake.session import materialize
from orderlake.sources.bronze import read_snapshots
from orderlake.sources.database import read_source
from orderlake.sources.files import require_disjoint_paths
from orderlake.sources.tables import read_landed_lines, replace_table
from orderlake.sources.topic import read_topic


def erase_inactive_customers(
    spark: SparkSession,
    source: str,
    bronze: str,
    topic: str,
    lines: str,
    erased: str,
    cutoff: datetime,
    *,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy the raw stores, redacting the names of customers with no orders since the cutoff.

    The copies are written to ``snapshots``, ``changes`` and ``exports`` under ``erased``. The
    caller is responsible for removing the originals. Returns row counts and total units per store
    and customer name, computed from the copies.
    """
    require_disjoint_paths(spark, erased, bronze, topic, lines)
    orders_df = read_source(spark, source, source_options)
    active_df = materialize(retention.find_active_customers(orders_df, cutoff))
    redacted_by_store = {
        "snapshots": retention.erase_from_snapshots(
            read_snapshots(spark, bronze), active_df
        ),
        "changes": retention.erase_from_messages(read_topic(spark, topic), active_df),
        "exports": retention.erase_from_lines(
            read_landed_lines(spark, lines), active_df
        ),
    }
    output_dfs = [
        replace_table(df, f"{erased}/{name}") for name, df in redacted_by_store.items()
    ]
    return retention.count_names_by_store(*output_dfs)
