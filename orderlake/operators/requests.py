"""Scoring requests: ``{"dataframe_split": {"columns": [...], "data": [[...], ...]}}``."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import bucket_index, evaluate_once
from orderlake.functions.json_values import NUMBER, TEXT, with_json_object
from orderlake.functions.times import truncate_to_week

STATUS_OK = "ok"
PRICE_BIN_EDGES = (50, 100, 200, 500, 1000)
DRIFT_THRESHOLD = 0.2

_REQUEST_BODY_FIELDS = {"dataframe_split": {"columns": [TEXT], "data": [[NUMBER]]}}


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests. Duplicates are identical rows, so no sort is needed."""
    return requests.distinct()


def validate_requests(requests: DataFrame, feature: str = "avg_price") -> DataFrame:
    """Validate each request against the signature of a model whose only input is ``feature``.

    ``status`` is ``ok`` or the first validation error: ``bad_body`` (not in ``dataframe_split``
    format), ``bad_columns`` (the feature does not appear exactly once), ``bad_shape`` (no rows, or
    a row length that differs from the column count) or ``bad_value`` (not an unquoted number).
    ``prices`` holds the feature values of valid requests. Supports batch and streaming input.
    """
    columns = F.col("body.dataframe_split.columns")
    data = F.col("body.dataframe_split.data")
    prices = F.col("prices")
    is_ragged = F.exists(
        data, lambda row: ~F.array_size(row).eqNullSafe(F.array_size(columns))
    )
    status = (
        F.when(columns.isNull() | data.isNull(), "bad_body")
        .when(
            F.array_size(F.filter(columns, lambda name: name == feature)) != 1,
            "bad_columns",
        )
        .when((F.array_size(data) == 0) | is_ragged, "bad_shape")
        .when(F.exists(prices, lambda price: price.isNull()), "bad_value")
        .otherwise(STATUS_OK)
    )
    validated = (
        with_json_object(requests, "body", F.col("request_body"), _REQUEST_BODY_FIELDS)
        .withColumn(
            "position",
            evaluate_once(F.array_position(columns, feature).cast("int") - 1),
        )
        .withColumn("prices", F.transform(data, lambda row: F.get(row, "position")))
        .withColumn("status", evaluate_once(status))
        .withColumn("prices", F.when(F.col("status") == STATUS_OK, prices))
    )
    return validated.drop("request_body", "body", "position")


def extract_requested_prices(
    requests: DataFrame, feature: str = "avg_price"
) -> DataFrame:
    """Explode distinct valid requests into one row per ``feature`` value, with a 1-based ``row_no``."""
    exploded_prices = F.posexplode("prices").alias("row_no", feature)
    validated = validate_requests(deduplicate_requests(requests), feature)
    prices = validated.select("request_id", "received_at", "caller", exploded_prices)
    return prices.withColumn("row_no", F.col("row_no") + 1)


def compute_price_drift(
    prices: DataFrame,
    gold: DataFrame,
    bin_edges: Sequence[float] = PRICE_BIN_EDGES,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute the population stability index (PSI) of requested prices per UTC week.

    Compares the output of `extract_requested_prices` against the gold prices. Add-one smoothing
    prevents empty bins from making the index infinite.
    """
    bins = range(len(bin_edges) + 1)
    price_bin = bucket_index(F.col("avg_price"), sorted(bin_edges), "double")
    bin_counts = [F.count_if(price_bin == bin_index) for bin_index in bins]
    baseline = gold.agg(*bin_counts).first()

    def compute_psi_term(bin_index: int) -> Column:
        expected = (baseline[bin_index] + 1) / (sum(baseline) + len(bins))
        observed = (bin_counts[bin_index] + 1) / (F.count("*") + len(bins))
        return (observed - expected) * (F.log(observed) - math.log(expected))

    weekly_psi = prices.groupBy(
        truncate_to_week(prices, "received_at").alias("week_start")
    ).agg(
        F.count("*").alias("scored_rows"), sum(map(compute_psi_term, bins)).alias("psi")
    )
    return weekly_psi.withColumn("drifted", F.col("psi") > threshold)
