"""The job that rolls back a model promotion and corrects the forecasts served under it."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import RegistryError
from orderlake.functions.times import to_epoch_micros, from_epoch_micros
from orderlake.models.line import FEATURE
from orderlake.models.scoring import score_as_of
from orderlake.models.stages import (
    DEMAND_MODEL_NAME,
    PRODUCTION,
    Promotion,
    get_promotion_history,
)
from orderlake.operators.requests import extract_requested_prices
from orderlake.session import cached
from orderlake.sources.files import require_disjoint_paths
from orderlake.sources.registry import ModelRegistry
from orderlake.sources.tables import (
    read_requests,
    replace_table,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

_SERVING_PERIODS_SCHEMA = (
    "period_no int, model_version bigint, served_from timestamp, served_to timestamp, "
    "stage string, scored_rows bigint, mean_forecast double, corrected_mean double"
)


def roll_back(
    spark: SparkSession,
    registry: str,
    requests: str,
    corrections: str,
    at: datetime | None = None,
    *,
    model_name: str = DEMAND_MODEL_NAME,
) -> DataFrame:
    """Roll back the last promotion before ``at`` and restore the previously promoted version.

    ``at`` defaults to now. Rerunning with the same timestamp is idempotent. ``corrections`` is
    overwritten with the withdrawn version's forecasts alongside those of the restored version.
    Returns the serving periods up to and including the new one, each with its mean forecast.
    """
    require_disjoint_paths(spark, corrections, registry, requests)
    at, model_registry = at or datetime.now(UTC), ModelRegistry(spark, registry)

    def get_prior_promotions() -> list[Promotion]:
        return [
            p
            for p in get_promotion_history(model_registry.versions(), model_name)
            if p.since < to_epoch_micros(at)
        ]

    if len(prior_promotions := get_prior_promotions()) < 2:
        raise RegistryError(f"{model_name} has no earlier promotion to go back to.")
    restored = prior_promotions[-2].model
    withdrawn = prior_promotions[-1].model
    model_registry.restore(model_name, restored.version, withdrawn.version, at)
    log.info(
        "Version %d serves again in the place of %d.",
        restored.version,
        withdrawn.version,
    )

    timeline = [
        *get_prior_promotions(),
        Promotion(to_epoch_micros(at), restored, PRODUCTION),
    ]
    is_withdrawn = F.col("period_no") == len(prior_promotions)
    scored_df = score_as_of(
        extract_requested_prices(read_requests(spark, requests)), timeline
    ).withColumn(
        "corrected_forecast", F.when(is_withdrawn, restored.line.at(F.col(FEATURE)))
    )
    with cached(scored_df):
        replace_table(scored_df.filter(is_withdrawn).drop("period_no"), corrections)
        period_stats_df = scored_df.groupBy("period_no").agg(
            F.count("*").alias("scored_rows"),
            F.avg("forecast").alias("mean_forecast"),
            F.avg("corrected_forecast").alias("corrected_mean"),
        )
        stats_by_period = {
            row.period_no: row.asDict() for row in period_stats_df.collect()
        }

    period_bounds = [*(from_epoch_micros(p.since).isoformat() for p in timeline), None]
    periods = [
        {
            "period_no": period_no,
            "model_version": promotion.model.version,
            "served_from": period_bounds[period_no - 1],
            "served_to": period_bounds[period_no],
            "stage": promotion.stage,
            **stats_by_period.get(period_no, {"scored_rows": 0}),
        }
        for period_no, promotion in enumerate(timeline, start=1)
    ]
    return create_small_dataframe(spark, periods, _SERVING_PERIODS_SCHEMA)
