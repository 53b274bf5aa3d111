"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pytest import approx

from orderlake.operators import sketches
from orderlake.queries import estimates
from orderlake.queries.dataset import Dataset
from tests.support import group_by_key, read_records, collect_sorted_rows


@pytest.fixture(params=["sample_shop", "awkward", "empty_shop"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def group_by_product(folder: str, column: str) -> dict[str, list]:
    rows = read_records(folder, "order_snapshots")
    return group_by_key((row.product_name, getattr(row, column)) for row in rows)


def collect_estimates(df) -> dict:
    return {key: values for key, *values in collect_sorted_rows(df)}


def assert_quantiles(
    sorted_values: list, probabilities: list[float], actual: list
) -> None:
    assert actual == sorted(actual)
    for probability, estimate in zip(probabilities, actual, strict=True):
        assert (
            bisect_left(sorted_values, estimate)
            <= (probability + 0.001) * len(sorted_values) + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (probability - 0.001) * len(sorted_values) - 1
        )


def test_distinct_customer_count_is_exact_at_low_cardinality(spark, folder):
    customers = group_by_product(folder, "customer_name")
    expected = {
        product: [len(names), len(set(names))] for product, names in customers.items()
    }
    assert (
        collect_estimates(estimates.approx_customers_per_product(spark, folder))
        == expected
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates_and_partitioning(
    spark,
):
    orders_df = spark.range(0, 150_000, 1, 1).select(
        F.lit("Lamp").alias("product_name"),
        F.col("id").cast("string").alias("customer_name"),
    )
    estimate, estimate_with_duplicates = (
        sketches.estimate_customers_per_product(df).first().approx_customers
        for df in (orders_df, orders_df.union(orders_df).repartition(7))
    )
    assert estimate == estimate_with_duplicates == approx(150_000, rel=0.03)


def test_price_quantiles(spark, folder):
    prices = group_by_product(folder, "price")
    actual = collect_estimates(estimates.approx_price_quantiles(spark, folder))
    assert actual.keys() == prices.keys()
    for product, (count, min_price, *quantiles, max_price) in actual.items():
        values = sorted(prices[product])
        assert (count, min_price, max_price) == (len(values), values[0], values[-1])
        assert_quantiles(values, [0.5, 0.9, 0.99], quantiles)


def test_best_sellers(spark, folder):
    counts = {
        name: len(ids) for name, ids in group_by_product(folder, "order_id").items()
    }
    total = sum(counts.values())
    actual = collect_estimates(estimates.approx_best_sellers(spark, folder))
    assert actual.keys() >= {
        name for name, count in counts.items() if count >= 0.005 * total
    }
    for name, values in actual.items():
        assert counts[name] >= 0.004 * total
        assert values == [approx(counts[name], abs=0.001 * total), total]


def test_finds_frequent_products_when_long_tail_exceeds_sketch_capacity(spark):
    name_expr = (
        "CASE WHEN id % 1000 < 5 THEN 'in' WHEN id % 1000 < 9 AND id > 999 THEN 'out' "
    )
    name_expr += "WHEN id % 1000 >= 667 THEN '' ELSE string(id) END"
    orders_df = spark.range(0, 600_000, 1, 5).select(
        F.expr(name_expr).alias("product_name")
    )
    assert collect_estimates(sketches.find_frequent_products(orders_df)) == {
        "": [approx(199_800, abs=600), 600_000],
        "in": [approx(3_000, abs=600), 600_000],
    }


def test_rolling_customers(spark, folder):
    dated_orders = [
        row for row in read_records(folder, "source_orders") if row.order_date
    ]
    names_by_day = group_by_key(
        (row.order_date.date(), row.customer_name) for row in dated_orders
    )

    def count_customers(end_date, window_days: int):
        window_names = [
            names
            for day, names in names_by_day.items()
            if 0 <= (end_date - day).days < window_days
        ]
        return approx(len(set().union(*window_names)), rel=0.03, abs=1)

    expected = {
        day: [len(names_by_day[day]), count_customers(day, 1), count_customers(day, 28)]
        for day in names_by_day
    }
    assert (
        collect_estimates(estimates.approx_rolling_customers(spark, folder)) == expected
    )


def test_capture_lag(spark, folder):
    changes_df = Dataset(spark, folder).changes("broker_at").filter("op <> 'r'")
    deliveries = collect_sorted_rows(
        changes_df, "committed_at", "order_id", "lsn", "broker_at"
    )
    lags_by_day = group_by_key(
        (
            committed_at.date(),
            (min(arrival_times) - committed_at) // timedelta(milliseconds=1),
        )
        for (committed_at, *_), arrival_times in group_by_key(
            (row[:3], row[3]) for row in deliveries
        ).items()
    )
    actual = collect_estimates(estimates.approx_capture_lag(spark, folder))
    assert actual.keys() == lags_by_day.keys()
    for commit_day, (count, *quantiles, max_lag) in actual.items():
        values = sorted(lags_by_day[commit_day])
        assert (count, max_lag) == (len(values), values[-1])
        assert_quantiles(values, [0.5, 0.95, 0.99], quantiles)
