"""Score data with registered model versions. Coefficients are literals, so no join is needed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import bucket_index, nested_literal
from orderlake.models import stages
from orderlake.models.line import FEATURE, LinearModel, require_numeric
from orderlake.models.stages import ModelVersion, Promotion
from orderlake.operators.requests import STATUS_OK


def score(df: DataFrame, model: ModelVersion) -> DataFrame:
    """Add ``forecast`` and ``model_version`` to a batch or stream that has the model's feature."""
    require_numeric(df, model.feature)
    forecast = model.line.at(F.col(model.feature).cast("double"))
    return df.select("*", forecast.alias("forecast"), model.version_column)


def score_requests(validated_requests: DataFrame, model: ModelVersion) -> DataFrame:
    """Return one response per validated request: its forecasts in input order, or a rejection."""
    return validated_requests.select(
        "request_id",
        F.when(F.col("status") == STATUS_OK, STATUS_OK)
        .otherwise("rejected")
        .alias("status"),
        F.transform("prices", model.line.at).alias("forecasts"),
        model.version_column,
    )


def score_as_of(prices: DataFrame, promotions: Sequence[Promotion]) -> DataFrame:
    """Score each row with the most recently promoted version as of its ``received_at``.

    ``period_no`` is the number of promotions up to that time. Rows before the first promotion get
    a null version and forecast. Promotions are looked up by binary search to avoid a range join.
    """
    period_no = bucket_index(
        F.unix_micros("received_at"), [p.since for p in promotions], "bigint"
    )
    models = nested_literal(
        [
            {"model_version": model.version, **model.line._asdict()}
            for _, model, _ in promotions
        ],
        "array<struct<model_version bigint, slope double, intercept double>>",
    )
    serving_model = LinearModel(F.col("serving.slope"), F.col("serving.intercept"))
    with_period = prices.withColumn("period_no", period_no)
    return with_period.withColumn(
        "serving", F.get(models, F.col("period_no") - 1)
    ).select(
        *with_period.columns,
        "serving.model_version",
        serving_model.at(F.col(FEATURE)).alias("forecast")
    )


def compare_shadow_model(
    prices: DataFrame, versions: DataFrame, model_name: str
) -> DataFrame:
    """Compare forecasts from the Production and latest unstaged versions for each caller.

    The result is empty unless the model has both versions.
    """
    models = [
        stages.get_latest_version_in_stage(versions, model_name, stage)
        for stage in (stages.PRODUCTION, stages.UNSTAGED)
    ]
    current, candidate = (
        model.line.at(F.col(FEATURE)) if model else F.lit(None).cast("double")
        for model in models
    )
    abs_change = F.abs(candidate - current)
    return (
        prices.filter(abs_change.isNotNull())
        .groupBy("caller")
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg(current).alias("current_mean"),
            F.avg(candidate).alias("candidate_mean"),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
            F.count_if(current < 0).alias("current_negative"),
            F.count_if(candidate < 0).alias("candidate_negative"),
        )
    )
