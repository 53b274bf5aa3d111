"""Batch scoring jobs. Each resolves the Production model once and fails if there is none."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.models.line import FEATURE, LABEL
from orderlake.models.scoring import score
from orderlake.models.stages import DEMAND_MODEL_NAME, get_production_version
from orderlake.operators.requests import extract_requested_prices
from orderlake.sources.files import require_disjoint_paths
from orderlake.sources.layers import read_gold
from orderlake.sources.registry import read_versions
from orderlake.sources.tables import (
    read_requests,
    replace_table,
    create_small_dataframe,
)

# Prices used to smoke test a newly promoted model.
SAMPLE_PRICES = (50.0, 100.0, 500.0)


def score_prices(
    spark: SparkSession,
    registry: str,
    *,
    prices: Sequence[float] = SAMPLE_PRICES,
    model_name: str = DEMAND_MODEL_NAME,
) -> DataFrame:
    """Forecast demand for a small list of prices."""
    model = get_production_version(read_versions(spark, registry), model_name)
    prices_df = create_small_dataframe(
        spark, [{FEATURE: price} for price in prices], f"{FEATURE} double"
    )
    return score(prices_df, model)


def score_requests(
    spark: SparkSession,
    requests: str,
    registry: str,
    *,
    model_name: str = DEMAND_MODEL_NAME,
) -> DataFrame:
    """Score every price in the request log, skipping requests that violate the model signature."""
    model = get_production_version(read_versions(spark, registry), model_name)
    prices_df = extract_requested_prices(read_requests(spark, requests), model.feature)
    return score(prices_df.select("request_id", "row_no", model.feature), model)


def score_gold(
    spark: SparkSession,
    gold: str,
    registry: str,
    forecasts: str,
    *,
    model_name: str = DEMAND_MODEL_NAME,
) -> DataFrame:
    """Overwrite the forecasts table with the forecast and residual for every gold product."""
    require_disjoint_paths(spark, forecasts, gold, registry)
    model = get_production_version(read_versions(spark, registry), model_name)
    residual = (F.col(LABEL) - F.col("forecast")).alias("residual")
    scored_df = score(read_gold(spark, gold), model).select(
        "product_name", LABEL, FEATURE, "forecast", residual, "model_version"
    )
    return replace_table(scored_df, forecasts)
