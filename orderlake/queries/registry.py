"""Training, promotion and full pipeline runs. Each query modifies only its own registry copy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import QualityGateError, TrainingError
from orderlake.models.evaluation import evaluate_model_versions
from orderlake.models.scoring import score
from orderlake.models.stages import get_production_version
from orderlake.operators.gold import product_stats
from orderlake.plans import refresh, training
from orderlake.plans.backfill import backfill_runs
from orderlake.plans.refresh import LakePaths, RefreshError
from orderlake.plans.rollback import roll_back
from orderlake.queries.dataset import ROLLBACK_TIME, RUN_TIME, Dataset
from orderlake.schemas import GOLD, GOLD_COLUMNS
from orderlake.session import new_scratch_folder
from orderlake.sources.registry import ModelRegistry
from orderlake.sources.tables import read_table, replace_table

_DATA_ERRORS = (QualityGateError, TrainingError)


def train_register_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Train and promote a linear demand model; return gold with split, predictions and metrics."""
    dataset = Dataset(spark, folder)
    gold_path = _write_temp_gold(
        product_stats(dataset.snapshots()).drop("total_orders")
    )
    return training.train_and_promote(
        spark, gold_path, _create_temp_registry(spark, dataset)
    )


def promote_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Promote each model's latest unstaged version; return every version's old and new stage."""
    return training.promote_all_newest(
        spark, _create_temp_registry(spark, Dataset(spark, folder))
    )


def model_version_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each registered version's error on current gold with the error logged in training."""
    dataset = Dataset(spark, folder)
    return evaluate_model_versions(dataset.versions(), dataset.products())


def promote_if_better(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each model's latest unstaged version beats Production on current gold."""
    dataset = Dataset(spark, folder)
    gold_path = _write_temp_gold(dataset.products())
    return training.promote_if_better(
        spark, gold_path, _create_temp_registry(spark, dataset)
    )


def full_refresh_run(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full pipeline and return gold, with forecasts if a new model was trained."""
    dataset = Dataset(spark, folder)
    lake_root = new_scratch_folder(spark, "lake")
    lake_paths = LakePaths(lake_root, run_time)
    registry = ModelRegistry(spark, lake_paths.registry).start_from(
        dataset.versions_path
    )
    try:
        refresh.full_refresh(
            spark,
            dataset.orders_path,
            lake_root,
            run_time,
            earlier_bronze=[dataset.snapshots_path],
        )
    except RefreshError as error:
        if not isinstance(error.__cause__, _DATA_ERRORS):
            raise
        return read_table(spark, lake_paths.gold, GOLD).select(
            *GOLD_COLUMNS,
            F.lit(not isinstance(error.__cause__, QualityGateError)).alias(
                "gate_passed"
            ),
            F.lit(None).cast("string").alias("split"),
            F.lit(None).cast("double").alias("forecast"),
            F.lit(None).cast("bigint").alias("model_version"),
        )
    products = read_table(
        spark, lake_paths.predictions, f"{GOLD}, split string"
    ).select(*GOLD_COLUMNS, F.lit(True).alias("gate_passed"), "split")
    return score(products, get_production_version(registry.versions()))


def landed_refresh_with_gate(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the pipeline on the export files and return step outcomes, including data failures."""
    dataset = Dataset(spark, folder)
    lake_root = new_scratch_folder(spark, "lake")
    ModelRegistry(spark, LakePaths(lake_root).registry).start_from(
        dataset.versions_path
    )
    try:
        return refresh.refresh_from_exports(
            spark, dataset.lines_path, lake_root, run_time
        )
    except RefreshError as error:
        if not isinstance(error.__cause__, _DATA_ERRORS):
            raise
        return refresh.outcomes_to_dataframe(spark, error.outcomes)


def refresh_backfill_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the pipeline for each past snapshot and report outputs, decisions and promotions."""
    dataset = Dataset(spark, folder)
    lake_root = new_scratch_folder(spark, "lake")
    ModelRegistry(spark, LakePaths(lake_root).registry).start_from(
        dataset.versions_path
    )
    return backfill_runs(spark, dataset.snapshots_path, lake_root)


def model_rollback(
    spark: SparkSession, folder: str, at: datetime = ROLLBACK_TIME
) -> DataFrame:
    """Roll back the served model's last promotion; return serving periods and mean forecasts."""
    dataset = Dataset(spark, folder)
    corrections_path = new_scratch_folder(spark, "corrections")
    return roll_back(
        spark,
        _create_temp_registry(spark, dataset),
        dataset.requests_path,
        corrections_path,
        at,
    )


def _write_temp_gold(products: DataFrame) -> str:
    location = new_scratch_folder(products.sparkSession, "gold")
    replace_table(products, location)
    return location


def _create_temp_registry(spark: SparkSession, data: Dataset) -> str:
    location = new_scratch_folder(spark, "registry")
    ModelRegistry(spark, location).start_from(data.versions_path)
    return location
