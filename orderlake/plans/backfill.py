"""Backfill the batch pipeline over historical snapshots, as of each snapshot's timestamp."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import QualityGateError, TrainingError
from orderlake.functions.times import to_epoch_micros
from orderlake.models.stages import (
    DEMAND_MODEL_NAME,
    PRODUCTION,
    get_latest_version_in_stage,
)
from orderlake.operators.quality import GOLD_PRICE_RANGE, check_range
from orderlake.plans.refresh import LakePaths, RefreshError, run_snapshot_pipeline
from orderlake.plans.silver import IncrementalSilverTable
from orderlake.sources.bronze import BronzeReader
from orderlake.sources.files import require_disjoint_paths
from orderlake.sources.layers import read_gold, run_history
from orderlake.sources.registry import ModelRegistry
from orderlake.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

_STATUS_BY_DATA_ERROR = {
    QualityGateError: "gate_failed",
    TrainingError: "training_failed",
}


def backfill_runs(spark: SparkSession, snapshots: str, root: str) -> DataFrame:
    """Run the pipeline once per snapshot, oldest first, and return the run history.

    Quality gate and training failures are recorded and the backfill continues. Any other failure
    aborts it, and a rerun resumes from the failed run.

    Silver contains all bronze data after every run, but only the first run needs a full write.
    """
    require_disjoint_paths(spark, root, snapshots)
    reader = BronzeReader(spark, snapshots)
    history = run_history(spark, LakePaths(root).history)
    recorded_runs = {
        micros for (micros,) in history.read().select(F.unix_micros("run_at")).collect()
    }
    silver = IncrementalSilverTable(spark, LakePaths(root).silver)
    for run_at in reader.writes():
        if to_epoch_micros(run_at) not in recorded_runs:
            record = _backfill_snapshot(spark, reader, silver, root, run_at)
            history.upsert(create_small_dataframe(spark, [record], history.schema))
            log.info("The run of %s ended as %s.", run_at, record["outcome"])
    return history.read()


def _backfill_snapshot(
    spark: SparkSession,
    reader: BronzeReader,
    silver: IncrementalSilverTable,
    root: str,
    run_at: datetime,
) -> dict:
    paths = LakePaths(root, run_at)
    outcome = "promoted"
    invalid_prices = 0
    try:
        steps = run_snapshot_pipeline(
            spark, lambda: reader.read([run_at]), paths, store_silver=silver.update
        )
    except RefreshError as error:
        if type(error.__cause__) not in _STATUS_BY_DATA_ERROR:
            raise
        steps, outcome = error.outcomes, _STATUS_BY_DATA_ERROR[type(error.__cause__)]
        is_invalid = check_range("avg_price", *GOLD_PRICE_RANGE).is_broken
        invalid_prices = read_gold(spark, paths.gold).filter(is_invalid).count()

    row_counts = {step.step_name: step.row_count for step in steps}
    versions = ModelRegistry(spark, paths.registry).versions()
    production_model = get_latest_version_in_stage(
        versions, DEMAND_MODEL_NAME, PRODUCTION
    )
    return {
        "run_at": run_at.isoformat(),
        "ingested_rows": row_counts["bronze"],
        "silver_rows": row_counts["silver"],
        "gold_rows": row_counts["gold"],
        "invalid_prices": invalid_prices,
        "outcome": outcome,
        "production_version": production_model and production_model.version,
    }
