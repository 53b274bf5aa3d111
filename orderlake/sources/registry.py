"""Model registry that stores each trained demand model with its metrics, signature and stage."""

import json
import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.errors import RegistryError
from orderlake.functions.times import to_epoch_micros
from orderlake.models import stages
from orderlake.models.line import FEATURE, MODEL_TYPE, SIGNATURE, LinearModel
from orderlake.sources.keyed_table import is_keyed_table
from orderlake.sources.layers import registered_versions
from orderlake.sources.tables import read_table

log = logging.getLogger(__name__)


class ModelRegistry:
    """A persistent model registry. Each change is a single commit, so promotions are atomic."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._table = registered_versions(spark, location)

    def start_from(self, export_location: str) -> "ModelRegistry":
        """Seed a new registry from a plain table of versions, leaving the source unchanged."""
        if self._table.version() == 0:
            self._table.upsert(
                read_table(self._spark, export_location, schemas.REGISTRY)
            )
        return self

    def versions(self) -> DataFrame:
        """Return the current state of all versions of all models."""
        return self._table.read()

    def version_of_run(self, model_name: str, run_id: str) -> int:
        """Return the version registered by a training run."""
        run_version, _ = self._version_numbers(model_name, run_id)
        if run_version is None:
            raise RegistryError(f"Run {run_id} registered no version of {model_name}.")
        return run_version

    def register(
        self,
        model_name: str,
        model: LinearModel,
        mse: float,
        r2: float,
        run_id: str | None = None,
    ) -> int:
        """Register a training run as the model's next version, unstaged, and return its number.

        Idempotent per ``run_id``: registering the same run again returns its existing version.
        """
        run_id = run_id or uuid.uuid4().hex
        run_version, latest_version = self._version_numbers(model_name, run_id)
        if run_version is not None:
            return run_version
        record = {
            "model_name": model_name,
            "model_version": (latest_version or 0) + 1,
            "stage": stages.UNSTAGED,
            "model_type": MODEL_TYPE,
            "feature": FEATURE,
            "slope": model.slope,
            "intercept": model.intercept,
            "mse": mse,
            "r2": r2,
            "created_at": F.current_timestamp(),
            "promoted_at": None,
            "run_id": run_id,
            "signature": json.dumps(SIGNATURE),
            "earlier_promotions": None,
        }
        columns = [F.lit(value).alias(column) for column, value in record.items()]
        self._table.upsert(self._spark.range(1, numPartitions=1).select(*columns))
        return record["model_version"]

    def promote(self, model_name: str, version: int | None = None) -> int:
        """Promote a model version to Production, defaulting to the latest unstaged version."""
        version_col = F.col("model_version")
        is_candidate = (
            F.col("stage") == stages.UNSTAGED
            if version is None
            else version_col == version
        )
        versions_df = stages.get_model_versions(self.versions(), model_name)
        (target_version,) = (
            versions_df.filter(is_candidate).agg(F.max(version_col)).first()
        )
        if target_version is None:
            raise RegistryError(f"{model_name} has no version to promote.")
        self.serve(model_name, target_version)
        return target_version

    def serve(self, model_name: str, version: int) -> None:
        """Like `promote`, but skip the lookup. The version must already be registered."""
        versions_df = stages.get_model_versions(self.versions(), model_name)
        self._table.upsert(stages.compute_stage_changes(versions_df, F.lit(version)))
        log.info("%s version %d is in %s.", model_name, version, stages.PRODUCTION)

    def promote_all(self, promotions_df: DataFrame) -> None:
        """Promote models in one commit, given their names and `stages.CHOSEN_VERSION_COLUMN`."""
        versions_df = self.versions().join(promotions_df, "model_name")
        self._table.upsert(
            stages.compute_stage_changes(
                versions_df, F.col(stages.CHOSEN_VERSION_COLUMN)
            )
        )

    def restore(
        self, model_name: str, to_version: int, from_version: int, rollback_at: datetime
    ) -> None:
        """Roll back to ``to_version`` at ``rollback_at``, unless that promotion already exists."""
        versions_df = stages.get_model_versions(self.versions(), model_name)
        promotions = {
            (entry.since, entry.model.version)
            for entry in stages.get_promotion_history(versions_df, model_name)
        }
        if (to_epoch_micros(rollback_at), to_version) not in promotions:
            self._table.upsert(
                stages.compute_rollback_changes(
                    versions_df, to_version, from_version, rollback_at
                )
            )

    def _version_numbers(
        self, model_name: str, run_id: str
    ) -> tuple[int | None, int | None]:
        """Return the version registered by ``run_id`` and the model's latest version."""
        version_col = F.col("model_version")
        run_version_col = F.when(F.col("run_id") == run_id, version_col)
        return (
            stages.get_model_versions(self.versions(), model_name)
            .agg(F.max(run_version_col), F.max(version_col))
            .first()
        )


def read_versions(spark: SparkSession, location: str) -> DataFrame:
    """Read the model versions from a registry or a plain table of versions."""
    if is_keyed_table(spark, location):
        return ModelRegistry(spark, location).versions()
    return read_table(spark, location, schemas.MODEL_VERSIONS)
