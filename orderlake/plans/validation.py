"""Data quality gates. Every check runs and the report is saved before a failure is raised."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import quality
from orderlake.operators.landed import parse_lines
from orderlake.sources.files import write_text
from orderlake.sources.layers import read_gold
from orderlake.sources.tables import read_landed_lines, create_small_dataframe

log = logging.getLogger(__name__)


def validate_gold(
    spark: SparkSession, gold: str, report: str, *, report_only: bool = False
) -> DataFrame:
    """Validate gold's columns, quantities and prices, save an HTML report, and raise on failure."""
    products_df = read_gold(spark, gold)
    results_df = quality.run_checks(products_df, quality.build_gold_checks(products_df))
    return _report_and_enforce(results_df, "Quality of gold", report, report_only)


def validate_orders(
    spark: SparkSession, lines: str, report: str, *, report_only: bool = False
) -> DataFrame:
    """Validate every exported order, save an HTML report, and raise on failure.

    Corrupt lines contain no order and are counted as skipped.
    """
    parsed_df = parse_lines(read_landed_lines(spark, lines))
    checks = list(quality.build_order_checks().values())
    results_df = quality.run_checks(parsed_df, checks, skip=F.col("is_corrupt"))
    return _report_and_enforce(
        results_df, "Quality of exported orders", report, report_only
    )


def _report_and_enforce(
    results_df: DataFrame, title: str, report: str, report_only: bool
) -> DataFrame:
    spark = results_df.sparkSession
    results = results_df.collect()
    write_text(spark, report, quality.render_report(title, results))
    for result in results:
        log.info("%s %s: %s", result.status, result.check_name, result.details)
    if not report_only:
        quality.enforce_quality_gate(results)
    return create_small_dataframe(
        spark, [result.asDict() for result in results], quality.REPORT_SCHEMA
    )
