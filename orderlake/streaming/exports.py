"""Streaming job that ingests export files as they land."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas
from orderlake.operators import landed
from orderlake.session import cached
from orderlake.sources.files import require_disjoint_paths
from orderlake.sources.tables import append_idempotent, read_if_present
from orderlake.streaming.inputs import stream_files
from orderlake.streaming.outputs import for_each_batch


def route_exports(
    spark: SparkSession,
    source: str,
    silver: str,
    quarantine: str,
    checkpoint: str,
    *,
    every: str | None = None,
    source_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append valid export lines to silver and invalid ones to quarantine, exactly once."""
    require_disjoint_paths(spark, silver, quarantine)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            append_idempotent(landed.select_accepted_orders(batch_df), silver, label)
            append_idempotent(
                landed.select_quarantined_lines(batch_df), quarantine, label
            )

    lines_df = stream_files(spark, source, schemas.LANDED_LINES, source_options)
    return for_each_batch(
        landed.validate_lines(landed.parse_lines(lines_df)),
        process_batch,
        checkpoint,
        every,
    )


def read_file_outcomes(spark: SparkSession, silver: str, quarantine: str) -> DataFrame:
    """Return per-file counts of the lines that `route_exports` has accepted and quarantined."""
    accepted_df = read_if_present(spark, silver, landed.ACCEPTED_SCHEMA)
    quarantined_df = read_if_present(spark, quarantine, landed.QUARANTINE_SCHEMA)
    return landed.count_outcomes_by_file(
        landed.get_line_outcomes(accepted_df, quarantined_df)
    )
