"""Jobs that train the linear demand model and manage its stages in the model registry."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.models import evaluation, stages
from orderlake.models.evaluation import HoldoutFit
from orderlake.models.stages import DEMAND_MODEL_NAME
from orderlake.operators.sampling import DEFAULT_SEED
from orderlake.sources.layers import read_gold
from orderlake.sources.registry import ModelRegistry

log = logging.getLogger(__name__)


def train_and_register(
    gold: DataFrame,
    registry: ModelRegistry,
    *,
    model_name: str = DEMAND_MODEL_NAME,
    run_id: str | None = None,
    seed: int = DEFAULT_SEED,
) -> tuple[HoldoutFit, int]:
    """Fit and evaluate the demand model, register it unstaged, and return the fit and version."""
    fit = evaluation.fit_with_holdout(gold, seed=seed)
    version = registry.register(model_name, fit.line, fit.mse, fit.r2, run_id)
    log.info(
        "Registered %s version %d: mse %.4f, r2 %.4f.",
        model_name,
        version,
        fit.mse,
        fit.r2,
    )
    return fit, version


def train_and_promote(
    spark: SparkSession,
    gold: str,
    registry: str,
    *,
    model_name: str = DEMAND_MODEL_NAME,
    run_id: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a new demand model version and promote it to Production regardless of its metrics.

    Returns every product with its split and prediction, plus the model's coefficients, metrics,
    version and stage.
    """
    model_registry = ModelRegistry(spark, registry)
    fit, version = train_and_register(
        read_gold(spark, gold),
        model_registry,
        model_name=model_name,
        run_id=run_id,
        seed=seed,
    )
    model_registry.serve(model_name, version)
    run_metadata = {
        **fit.line._asdict(),
        "mse": fit.mse,
        "r2": fit.r2,
        "model_version": F.lit(version).cast("bigint"),
        "stage": stages.PRODUCTION,
    }
    return fit.products.withColumns(
        {name: F.lit(value) for name, value in run_metadata.items()}
    )


def promote_version(
    spark: SparkSession,
    registry: str,
    *,
    model_name: str = DEMAND_MODEL_NAME,
    version: int | None = None,
) -> int:
    """Promote a model version, by default the latest unstaged one; fail if there is none."""
    return ModelRegistry(spark, registry).promote(model_name, version)


def promote_all_newest(spark: SparkSession, registry: str) -> DataFrame:
    """Promote the latest unstaged version of every model that has one."""
    model_registry = ModelRegistry(spark, registry)
    before_df = model_registry.versions()
    model_registry.promote_all(stages.get_latest_unstaged_versions(before_df))
    return stages.get_stage_transitions(before_df, model_registry.versions())


def promote_if_better(spark: SparkSession, gold: str, registry: str) -> DataFrame:
    """Promote each model's latest unstaged version if it outperforms Production on gold data."""
    model_registry = ModelRegistry(spark, registry)
    metrics_df = evaluation.evaluate_model_versions(
        model_registry.versions(), read_gold(spark, gold)
    )
    decisions_df = stages.evaluate_promotions(metrics_df)
    approved_df = decisions_df.filter(F.col("decision") == "promote")
    model_registry.promote_all(
        approved_df.select(
            "model_name", F.col("candidate_version").alias(stages.CHOSEN_VERSION_COLUMN)
        )
    )
    return decisions_df
