"""Jobs that load raw JSON exports into silver. Each parses a line once for all its outputs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import instant
from orderlake.operators import landed
from orderlake.operators.landed import LINE_KEY
from orderlake.operators.repairs import repair_lines
from orderlake.session import cached
from orderlake.sources import files, layers
from orderlake.sources.files import require_disjoint_paths
from orderlake.sources.tables import (
    read_landed_lines,
    read_table,
    replace_table,
    require_safe_overwrite,
)


def load_exports(
    spark: SparkSession, lines: str, silver: str, corrupt: str
) -> DataFrame:
    """Overwrite silver with lines that are JSON objects, and write corrupt lines to ``corrupt``."""
    require_disjoint_paths(spark, silver, lines, corrupt)
    require_disjoint_paths(spark, corrupt, lines)
    is_corrupt = F.col("is_corrupt")
    parsed_df = landed.parse_lines(read_landed_lines(spark, lines))
    with cached(landed.keep_raw_text_where(parsed_df, is_corrupt)) as cached_df:
        replace_table(
            cached_df.filter(is_corrupt).select(*LINE_KEY, "json_line"), corrupt
        )
        return replace_table(landed.select_parsed_orders(cached_df), silver)


def upsert_exports(
    spark: SparkSession,
    lines: str,
    silver: str,
    unkeyed: str,
    *,
    after: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Upsert export lines into silver by order id, and write lines without an id to ``unkeyed``.

    Only files with ``after < landed_at <= until`` are processed. Loads may overlap, run in any
    order, and be retried after a failure.
    """
    raw_df = read_landed_lines(spark, lines)
    if after:
        raw_df = raw_df.filter(F.col("landed_at") > instant(after))
    if until:
        raw_df = raw_df.filter(F.col("landed_at") <= instant(until))

    silver_table = layers.silver_of_exports(spark, silver)
    unkeyed_table = layers.lines_set_aside(spark, unkeyed)
    is_missing_id = F.col("order_id").isNull()
    with cached(
        landed.keep_raw_text_where(landed.parse_lines(raw_df), is_missing_id)
    ) as parsed_df:
        silver_table.upsert(landed.last_lines(parsed_df.filter(~is_missing_id)))
        unkeyed_table.upsert(parsed_df.filter(is_missing_id))
    return silver_table.read().drop("landed_at")


def quarantine_exports(
    spark: SparkSession, lines: str, silver: str, quarantine: str
) -> DataFrame:
    """Write valid orders to silver and quarantine all other lines with their rejection reasons."""
    require_disjoint_paths(spark, silver, lines, quarantine)
    require_disjoint_paths(spark, quarantine, lines)
    parsed_df = landed.parse_lines(read_landed_lines(spark, lines))
    with cached(landed.validate_lines(parsed_df)) as validated_df:
        accepted_df = replace_table(landed.select_accepted_orders(validated_df), silver)
        quarantined_df = replace_table(
            landed.select_quarantined_lines(validated_df), quarantine
        )
    return landed.get_line_outcomes(accepted_df, quarantined_df)


def reprocess_quarantine(
    spark: SparkSession, silver: str, quarantine: str, repairs: str
) -> DataFrame:
    """Repair quarantined lines and move those that now pass validation to silver.

    Each line's outcome and raw text are first written to ``repairs``. If a run fails while
    overwriting the quarantine table, the next run recovers from ``repairs``, so each line ends
    up in exactly one of silver and quarantine.
    """
    require_disjoint_paths(spark, repairs, silver, quarantine)
    require_disjoint_paths(spark, quarantine, silver)
    for path in (silver, quarantine):
        require_safe_overwrite(spark, path)
    is_committed = {
        path: files.exists(spark, f"{path}/_SUCCESS") for path in (quarantine, repairs)
    }
    if is_committed[quarantine] or not is_committed[repairs]:
        quarantined_df = read_table(spark, quarantine).select(*LINE_KEY, "json_line")
        outcomes_df = replace_table(repair_lines(quarantined_df), repairs)
    else:
        outcomes_df = read_table(spark, repairs)

    silver_df = read_table(spark, silver, landed.ACCEPTED_SCHEMA)
    inserts_df = landed.select_accepted_orders(outcomes_df).join(
        silver_df, list(LINE_KEY), "anti"
    )
    inserts_df.write.parquet(silver, mode="append")
    replace_table(landed.select_quarantined_lines(outcomes_df), quarantine)
    return outcomes_df.drop("reasons", "json_line")
