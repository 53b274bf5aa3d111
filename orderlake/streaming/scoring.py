"""Streaming job that scores requests with the Production model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas
from orderlake.models.scoring import score_requests
from orderlake.models.stages import (
    DEMAND_MODEL_NAME,
    ModelVersion,
    get_production_version,
)
from orderlake.operators.requests import validate_requests
from orderlake.sources.registry import read_versions
from orderlake.sources.tables import append_idempotent, read_if_present
from orderlake.streaming.inputs import stream_files
from orderlake.streaming.outputs import for_each_deduplicated_batch

_RESPONSE_SCHEMA = (
    "request_id bigint, status string, forecasts array<double>, model_version bigint"
)


def answer_requests(
    spark: SparkSession,
    source: str,
    registry: str,
    responses: str,
    checkpoint: str,
    *,
    model_name: str = DEMAND_MODEL_NAME,
    follow_promotions: bool = False,
    every: str | None = None,
    source_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Score each request once, using the model version in Production when the job starts.

    With ``follow_promotions``, the registry is read for every batch, so a newly promoted version is
    used without a restart. Stored responses are immutable: a replayed batch is not rescored, even
    if the Production version has since changed.
    """

    def load_production_model() -> ModelVersion:
        return get_production_version(read_versions(spark, registry), model_name)

    initial_model = load_production_model()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        model = load_production_model() if follow_promotions else initial_model
        append_idempotent(
            score_requests(validate_requests(batch_df, model.feature), model),
            responses,
            label,
        )

    requests_df = stream_files(spark, source, schemas.SCORE_REQUESTS, source_options)
    return for_each_deduplicated_batch(
        requests_df, ["request_id"], process_batch, checkpoint, every
    )


def read_responses(spark: SparkSession, responses: str) -> DataFrame:
    """Read the responses written so far by `answer_requests`."""
    return read_if_present(spark, responses, _RESPONSE_SCHEMA)
