"""Model registry stages: version lookup, promotion and rollback.

The registry has one row per training run, so its size is independent of order volume.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlake.errors import RegistryError
from orderlake.functions.times import instant
from orderlake.models.line import LinearModel

# Name of the served model, and the stage values stored in the registry.
DEMAND_MODEL_NAME = "ProductDemandModel"
UNSTAGED = "None"
PRODUCTION = "Production"
ARCHIVED = "Archived"

CHOSEN_VERSION_COLUMN = "chosen_version"


@dataclass(frozen=True)
class ModelVersion:
    """A registered linear model and the feature column it expects."""

    version: int
    feature: str
    line: LinearModel

    @classmethod
    def of(cls, row: Row) -> "ModelVersion":
        """Build a `ModelVersion` from a registry row."""
        return cls(
            row.model_version, row.feature, LinearModel(row.slope, row.intercept)
        )

    @property
    def version_column(self) -> Column:
        """The version number as a column named ``model_version``."""
        return F.lit(self.version).cast("bigint").alias("model_version")


class Promotion(NamedTuple):
    """A promoted version and its current stage. ``since`` is the promotion time in microseconds."""

    since: int
    model: ModelVersion
    stage: str


def get_model_versions(versions: DataFrame, model_name: str) -> DataFrame:
    """Return the versions whose model name matches exactly."""
    return versions.filter(F.col("model_name") == model_name)


def get_latest_version_in_stage(
    versions: DataFrame, model_name: str, stage: str
) -> ModelVersion | None:
    """Return the model's highest version in ``stage``, or None if there is none."""
    stage_versions = get_model_versions(versions, model_name).filter(
        F.col("stage") == stage
    )
    row = stage_versions.orderBy(F.desc("model_version")).first()
    return row and ModelVersion.of(row)


def get_production_version(
    versions: DataFrame, model_name: str = DEMAND_MODEL_NAME
) -> ModelVersion:
    """Return the serving version, which is the highest version in Production."""
    model = get_latest_version_in_stage(versions, model_name, PRODUCTION)
    if model is None:
        raise RegistryError(f"{model_name} has no version in {PRODUCTION}.")
    return model


def get_latest_unstaged_versions(versions: DataFrame) -> DataFrame:
    """Return each model's highest unstaged version in `CHOSEN_VERSION_COLUMN`.

    Models with no unstaged version are omitted.
    """
    unstaged = versions.filter(F.col("stage") == UNSTAGED)
    return unstaged.groupBy("model_name").agg(
        F.max("model_version").alias(CHOSEN_VERSION_COLUMN)
    )


def get_promotion_history(versions: DataFrame, model_name: str) -> list[Promotion]:
    """Return all promotions of a model, oldest first, breaking ties by ascending version."""
    timestamps = F.array("promoted_at")
    if "earlier_promotions" in versions.columns:
        timestamps = _promotion_timestamps()
    promotions = get_model_versions(versions, model_name).withColumn(
        "since", F.explode(F.array_compact(timestamps))
    )
    rows = promotions.withColumn("since", F.unix_micros("since")).collect()
    rows.sort(key=lambda row: (row.since, row.model_version))
    return [Promotion(row.since, ModelVersion.of(row), row.stage) for row in rows]


def compute_stage_changes(versions: DataFrame, chosen_version: Column) -> DataFrame:
    """Return the row updates that make ``chosen_version`` a model's only Production version."""
    is_chosen = F.col("model_version") == chosen_version
    affected_versions = versions.filter(is_chosen != (F.col("stage") == PRODUCTION))
    return _promote_or_archive(affected_versions, is_chosen, F.current_timestamp())


def compute_rollback_changes(
    versions: DataFrame, to_version: int, from_version: int, rollback_at: datetime
) -> DataFrame:
    """Return the row updates that roll one model back from ``from_version`` to ``to_version``."""
    version = F.col("model_version")
    affected_versions = versions.filter(
        version.isin(to_version, from_version) | (F.col("stage") == PRODUCTION)
    )
    return _promote_or_archive(
        affected_versions, version == to_version, instant(rollback_at)
    )


def _promote_or_archive(
    versions: DataFrame, is_chosen: Column, promoted_at: Column
) -> DataFrame:
    new_values = {
        "promoted_at": promoted_at,
        "earlier_promotions": F.array_compact(_promotion_timestamps()),
    }
    updates = {
        name: F.when(is_chosen, value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    stage = F.when(is_chosen, PRODUCTION).otherwise(ARCHIVED)
    return versions.withColumns({**updates, "stage": stage})


def _promotion_timestamps() -> Column:
    return F.concat(F.coalesce("earlier_promotions", F.array()), F.array("promoted_at"))


def get_stage_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each version's old and new stage, and whether its model had a promotion candidate."""
    join_keys = ["model_name", "model_version"]
    outcome = F.when(F.col(CHOSEN_VERSION_COLUMN).isNull(), "no_candidate").otherwise(
        "promoted"
    )
    return (
        before.select(*join_keys, F.col("stage").alias("old_stage"))
        .join(after.select(*join_keys, F.col("stage").alias("new_stage")), join_keys)
        .join(get_latest_unstaged_versions(before), "model_name", "left")
        .select(*join_keys, "old_stage", "new_stage", outcome.alias("outcome"))
    )


def evaluate_promotions(metrics: DataFrame) -> DataFrame:
    """Decide whether to promote each model's latest unstaged version.

    A candidate is promoted if there is no Production version or it has a lower ``mse`` than the
    current one.
    """
    version = F.col("model_version")
    production_version = F.when(F.col("stage") == PRODUCTION, version)
    unstaged_version = F.when(F.col("stage") == UNSTAGED, version)
    comparison = metrics.groupBy("model_name").agg(
        F.max(production_version).alias("current_version"),
        F.max(unstaged_version).alias("candidate_version"),
        F.max_by("mse", production_version).alias("current_mse"),
        F.max_by("mse", unstaged_version).alias("candidate_mse"),
    )
    current = F.col("current_version")
    candidate = F.col("candidate_version")
    decision = (
        F.when(candidate.isNull(), "no_candidate")
        .when(
            current.isNull() | (F.col("candidate_mse") < F.col("current_mse")),
            "promote",
        )
        .otherwise("keep")
    )
    chosen_version = F.when(decision == "promote", candidate).otherwise(current)
    return comparison.withColumns(
        {"decision": decision, "production_version": chosen_version}
    )
