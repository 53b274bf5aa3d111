"""Anomaly scores for orders, measured against baselines computed from the same orders.

Baselines use medians and interquartile ranges, which are robust to outliers. Each score can be
read as a z-score:

* price: deviation from the product median or the global median, whichever is greater, on a log
  scale so that a misplaced decimal point scores the same in either direction;
* quantity: deviation from the product median;
* time: deviation from orders with neighbouring ids, which detects backdated orders, or the
  rarity of the hour of the week, whichever is greater.
"""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import nested_literal
from orderlake.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, to_utc_instant
from orderlake.operators.skew import join_lookup
from orderlake.session import materialize

ANOMALY_THRESHOLD = 6.0
# Score assigned to a zero or negative price or quantity.
IMPOSSIBLE_SCORE = 10.0

# Minimum spread per metric, so a product with zero variance does not flag every change.
_MIN_SPREADS = {"log_price": 0.1, "units": 1.0}
# Weight of the global prior, expressed as a number of the product's own orders.
_PRIOR_ORDERS = 5
_NEIGHBOURING_IDS = 128
_HOURS_PER_WEEK = 168
_IQR_PER_DEVIATION = 1.349
_QUANTILE_ACCURACY = 1_000


def score_anomalies(
    orders: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each order's three scores, their Euclidean norm, and the main reason if anomalous."""
    price = F.col("price")
    quantity = F.col("quantity")
    metrics = orders.select(
        "order_id",
        "product_name",
        F.log(F.when(price > 0, price)).alias("log_price"),
        F.when(quantity > 0, quantity).cast("double").alias("units"),
        F.unix_seconds(to_utc_instant(orders, "order_date")).alias("second"),
    )
    product_stats = materialize(
        metrics.groupBy("product_name").agg(
            *[_robust_stats(metric).alias(f"{metric}_norm") for metric in _MIN_SPREADS]
        )
    )
    global_stats = _compute_global_stats(product_stats)
    global_price_score = (
        F.abs(F.col("log_price") - global_stats.log_price.median)
        / global_stats.log_price.variety
    )
    scores = {
        "price": F.greatest(
            _robust_z_score("log_price", global_stats.log_price), global_price_score
        ),
        "quantity": _robust_z_score("units", global_stats.units, borrow_median=True),
        "time": F.greatest(_sequence_deviation(), _hour_rarity(metrics)),
    }
    score_columns = [
        F.coalesce(score, F.lit(IMPOSSIBLE_SCORE)).alias(f"{component}_score")
        for component, score in scores.items()
    ]
    joined = join_lookup(metrics, product_stats, "product_name", "order_id", "left")
    return _with_overall_score(
        joined.select("order_id", "product_name", *score_columns), scores, threshold
    )


def _with_overall_score(
    scored_orders: DataFrame, components: Iterable[str], threshold: float
) -> DataFrame:
    scores = {component: F.col(f"{component}_score") for component in components}
    overall_score = reduce(F.hypot, scores.values())
    named_scores = [
        F.struct(score.alias("score"), F.lit(component).alias("name"))
        for component, score in scores.items()
    ]
    return scored_orders.withColumns(
        {
            "anomaly_score": overall_score,
            "is_anomaly": overall_score > threshold,
            "main_reason": F.when(
                overall_score > threshold, F.greatest(*named_scores)["name"]
            ),
        }
    )


def _quartiles(value: Column) -> Column:
    return F.percentile_approx(value, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)


def _iqr_scale(quartiles: Column) -> Column:
    return (quartiles[2] - quartiles[0]) / _IQR_PER_DEVIATION


def _robust_stats(metric: str) -> Column:
    quartiles = _quartiles(F.col(metric))
    return F.struct(
        F.count(metric).alias("orders"),
        quartiles[1].alias("median"),
        # With fewer than four values, an outlier would itself be a quartile.
        F.when(F.count(metric) >= 4, _iqr_scale(quartiles)).alias("spread"),
    )


def _compute_global_stats(product_stats: DataFrame) -> Row:
    """Per metric, compute the median product median and spread, and the spread of the medians."""

    def aggregate_metric(metric: str) -> Column:
        median_quartiles = _quartiles(F.col(f"{metric}_norm.median"))
        return F.struct(
            F.zeroifnull(median_quartiles[1]).alias("median"),
            F.zeroifnull(_quartiles(F.col(f"{metric}_norm.spread"))[1]).alias("spread"),
            F.greatest(_iqr_scale(median_quartiles), F.lit(1.0)).alias("variety"),
        ).alias(metric)

    return product_stats.agg(*map(aggregate_metric, _MIN_SPREADS)).first()


def _robust_z_score(
    metric: str, global_stats: Row, borrow_median: bool = False
) -> Column:
    """Score deviation from the product median. Small samples shrink towards the global spread."""
    product_stats = F.col(f"{metric}_norm")
    median = product_stats["median"]
    if borrow_median:
        median = F.when(product_stats["orders"] >= _PRIOR_ORDERS, median).otherwise(
            global_stats.median
        )
    product_weight = product_stats["orders"] / (product_stats["orders"] + _PRIOR_ORDERS)
    spread = global_stats.spread + F.zeroifnull(
        product_weight * (product_stats["spread"] - global_stats.spread)
    )
    return F.abs(F.col(metric) - median) / F.greatest(
        spread, F.lit(_MIN_SPREADS[metric])
    )


def _sequence_deviation() -> Column:
    """Score each timestamp against its block of order ids. Unique ids bound the partition size."""
    id_block_window = Window.partitionBy(F.expr(f"order_id div {_NEIGHBOURING_IDS}"))
    quartiles = _quartiles(F.col("second")).over(id_block_window)
    spread = F.greatest(_iqr_scale(quartiles), F.lit(SECONDS_PER_DAY / 2))
    return F.abs(F.col("second") - quartiles[1]) / spread


def _hour_rarity(metrics: DataFrame) -> Column:
    """Return the z-score whose density-to-peak ratio matches the hour's count vs. the peak hour's.

    Orders are bucketed by hour of the week, with an extra bucket for null dates.
    """
    hour = F.pmod(F.floor(F.col("second") / SECONDS_PER_HOUR), F.lit(_HOURS_PER_WEEK))
    bucket = F.nvl(hour, F.lit(_HOURS_PER_WEEK)).cast("int")
    counts = dict(metrics.groupBy(bucket).count().collect())
    peak_count = max(counts.values(), default=0)
    rarity_scores = [
        math.sqrt(2 * math.log((peak_count + 1) / (counts.get(bucket_id, 0) + 1)))
        for bucket_id in range(_HOURS_PER_WEEK + 1)
    ]
    return F.get(nested_literal(rarity_scores, "array<double>"), bucket)
