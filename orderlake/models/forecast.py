"""Weekly demand forecasts per product, using exponential smoothing."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import clip
from orderlake.functions.times import (
    SECONDS_PER_DAY,
    as_utc,
    to_epoch_micros,
    to_utc_instant,
    is_before,
)
from orderlake.models.quantity import quantity_outlier_cap

_MICROS_PER_WEEK = 7 * SECONDS_PER_DAY * 1_000_000


def forecast_weekly_demand(
    orders: DataFrame, cutoff: datetime, weeks: int = 4, half_life_weeks: float = 2.0
) -> DataFrame:
    """Forecast ``weeks`` weeks of demand from ``cutoff`` for every product ordered before it.

    The forecast is the weighted mean of the product's past weeks, including weeks with no orders.
    Weights decay with a half-life of ``half_life_weeks``. This reduces smoothing to a sum, so no
    product's history needs to be sorted or collected. The output also includes the last week's
    quantity as a naive baseline, and the actual quantity ordered.
    """
    cutoff, week, quantity = as_utc(cutoff), F.col("week"), F.col("quantity")
    micros_since_cutoff = F.unix_micros(
        to_utc_instant(orders, "order_date")
    ) - to_epoch_micros(cutoff)
    orders_in_range = orders.filter(
        is_before(orders, "order_date", cutoff + timedelta(weeks=weeks))
    )
    orders_in_range = orders_in_range.withColumn(
        "week", F.floor(micros_since_cutoff / _MICROS_PER_WEEK)
    )

    decay = 0.5 ** (1 / half_life_weeks)
    first_week, quantity_cap = (
        orders_in_range.filter(week < 0)
        .agg(F.min(week), quantity_outlier_cap())
        .first()
    )
    total_weight = (1 - decay ** -(first_week or -1)) / (1 - decay)
    weight = F.when(week < 0, F.pow(decay, -week - 1) / total_weight)

    def sum_week_quantity(week_offset: int) -> Column:
        return F.zeroifnull(F.sum(F.when(week == week_offset, quantity)))

    weekly_actuals = [
        F.struct(
            F.lit(cutoff.date() + timedelta(weeks=week_offset)).alias("week_start"),
            sum_week_quantity(week_offset).alias("actual_quantity"),
        )
        for week_offset in range(weeks)
    ]
    forecasts = orders_in_range.groupBy("product_name").agg(
        F.sum(weight * clip(quantity, 0.0, quantity_cap or 0.0)).alias("forecast"),
        sum_week_quantity(-1).alias("naive_forecast"),
        F.array(*weekly_actuals).alias("coming"),
    )
    return (
        forecasts.filter(F.col("forecast").isNotNull())
        .select("*", F.inline("coming"))
        .select(
            "product_name",
            "week_start",
            "forecast",
            "naive_forecast",
            "actual_quantity",
        )
    )
