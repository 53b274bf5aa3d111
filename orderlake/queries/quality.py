"""Data quality reports and audits. Violations are reported without failing the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import audits, landed, quality
from orderlake.operators.gold import product_stats
from orderlake.plans import validation
from orderlake.queries.dataset import Dataset
from orderlake.session import new_scratch_folder
from orderlake.sources.tables import replace_table


def validate_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three gold checks on gold tables built from snapshots and from export files."""
    dataset = Dataset(spark, folder)
    work_dir = new_scratch_folder(spark, "validation")

    def run_checks(name: str, orders: DataFrame) -> DataFrame:
        gold_path = f"{work_dir}/{name}"
        replace_table(product_stats(orders), gold_path)
        report = validation.validate_gold(
            spark, gold_path, f"{gold_path}.html", report_only=True
        )
        return report.select(F.lit(name).alias("dataset"), "*").drop(
            "rows_checked", "rows_skipped"
        )

    return run_checks("snapshots", dataset.snapshots()).unionByName(
        run_checks("landed", dataset.exported_orders())
    )


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the four row-level order expectations on the export files."""
    lines_path = Dataset(spark, folder).lines_path
    report_path = new_scratch_folder(spark, "validation") + ".html"
    return validation.validate_orders(
        spark, lines_path, report_path, report_only=True
    ).select(
        "check_name",
        "status",
        "violations",
        "rows_checked",
        F.col("rows_skipped").alias("corrupt_lines"),
        "gate_passed",
    )


def snapshot_gate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report invalid orders and the gold quality gate result for each stored snapshot."""
    return quality.compute_quality_gate_history(Dataset(spark, folder).snapshots())


def landed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the keys and JSON types observed in the export files, and when each first appeared."""
    return landed.profile_json_fields(Dataset(spark, folder).lines())


def landed_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find export files that were resent under a new name, duplicating their orders."""
    return landed.find_duplicate_files(Dataset(spark, folder).lines())


def order_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nulls, distinct values and range of each order column in the export files."""
    return audits.profile_columns(Dataset(spark, folder).exported_orders())


def double_submitted_orders(
    spark: SparkSession, folder: str, within_seconds: int = 60
) -> DataFrame:
    """Find orders resubmitted under a new order id at most ``within_seconds`` later."""
    return audits.find_duplicate_submissions(
        Dataset(spark, folder).orders(), within_seconds
    )


def order_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the order ids and count the missing orders that still exist in bronze."""
    dataset = Dataset(spark, folder)
    return audits.find_id_gaps(dataset.orders(), dataset.snapshots())


def order_price_outliers(
    spark: SparkSession, folder: str, factor: float = 3
) -> DataFrame:
    """Find orders priced far outside their product's interquartile range."""
    return audits.find_price_outliers(Dataset(spark, folder).orders(), factor)
