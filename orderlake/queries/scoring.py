"""Batch scoring of gold and logged requests, plus request validation and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.models import scoring
from orderlake.models.stages import DEMAND_MODEL_NAME, get_promotion_history
from orderlake.operators import requests
from orderlake.plans.scoring import score_gold, score_requests
from orderlake.queries.dataset import Dataset
from orderlake.session import new_scratch_folder
from orderlake.sources.tables import replace_table


def score_gold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Production model's forecast and residual for each product in current gold."""
    dataset = Dataset(spark, folder)
    work_dir = new_scratch_folder(spark, "scoring")
    replace_table(dataset.products(), f"{work_dir}/gold")
    return score_gold(
        spark, f"{work_dir}/gold", dataset.versions_path, f"{work_dir}/forecasts"
    )


def score_request_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Score every price in the valid logged requests with the Production model."""
    dataset = Dataset(spark, folder)
    return score_requests(spark, dataset.requests_path, dataset.versions_path)


def request_signature_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each logged request and return its rejection reason or row count."""
    validated_requests = requests.validate_requests(
        requests.deduplicate_requests(Dataset(spark, folder).requests())
    )
    return validated_requests.select(
        "request_id", "caller", "status", F.array_size("prices").alias("row_count")
    )


def score_requests_as_of(
    spark: SparkSession, folder: str, model_name: str = DEMAND_MODEL_NAME
) -> DataFrame:
    """Score each logged request with the model version that was serving when it arrived."""
    dataset = Dataset(spark, folder)
    prices = requests.extract_requested_prices(dataset.requests())
    scored = scoring.score_as_of(
        prices, get_promotion_history(dataset.versions(), model_name)
    )
    return scored.drop("received_at", "caller", "period_no")


def shadow_score_comparison(
    spark: SparkSession, folder: str, model_name: str = DEMAND_MODEL_NAME
) -> DataFrame:
    """Compare forecasts from the latest unstaged version and the Production version per caller."""
    dataset = Dataset(spark, folder)
    prices = requests.extract_requested_prices(dataset.requests())
    return scoring.compare_shadow_model(prices, dataset.versions(), model_name)


def request_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure weekly drift between the prices in scoring requests and those in gold."""
    dataset = Dataset(spark, folder)
    return requests.compute_price_drift(
        requests.extract_requested_prices(dataset.requests()), dataset.products()
    )
