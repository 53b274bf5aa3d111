"""Edge-case tests for column expressions."""

import base64
import bisect
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions import times
from orderlake.functions.columns import bucket_index
from orderlake.functions.money import decode_price, mean_price
from orderlake.functions.regression import ols_intercept, ols_slope
from orderlake.functions.text import name_key
from tests.support import encode_price, frame, collect_sorted_rows


def evaluate(spark, column_fn, data_type: str, values) -> list:
    df = frame(spark, f"position int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("position", column_fn(F.col("value")))
        )
    ]


def assert_maps(spark, column_fn, data_type: str, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate(spark, column_fn, data_type, expected))) == expected
    )


def test_decodes_known_prices(spark):
    expected = {
        "AA==": "0.00",
        "AIA=": "1.28",
        "gA==": "-1.28",
        "/w==": "-0.01",
        "+y4=": "-12.34",
    }
    expected["AlQL4/8="] = "99999999.99"
    assert_maps(
        spark,
        decode_price,
        "string",
        {text: Decimal(p) for text, p in expected.items()},
    )


def test_price_encoding_round_trips_at_any_byte_width(spark):
    rng = random.Random(1)
    cents = [
        rng.randrange(1 - 10**digits, 10**digits) for digits in [*range(1, 11)] * 30
    ]
    prices = [Decimal(amount) / 100 for amount in cents]
    padded = [
        base64.b64encode(c.to_bytes(rng.randint(5, 16), signed=True)) for c in cents
    ]
    encoded_prices = [*map(encode_price, prices), *map(bytes.decode, padded)]
    assert evaluate(spark, decode_price, "string", encoded_prices) == prices * 2


def test_undecodable_prices_are_null(spark):
    too_large = [
        encode_price(Decimal(amount) / 100) for amount in (10**10, -(2**63), 2**64 - 1)
    ]
    invalid_values = [None, "", "12.5", "not base64!", *too_large]
    assert_maps(spark, decode_price, "string", dict.fromkeys(invalid_values))


def test_mean_price_has_no_floating_point_drift_across_group_sizes(spark):
    rows = [(size, 19.99) for size in range(1, 40) for _ in range(size)]
    prices_df = frame(spark, "size int, price double", rows).repartition(5)
    means_df = prices_df.groupBy("size").agg(mean_price(F.col("price")).alias("mean"))
    assert set(collect_sorted_rows(means_df, "mean")) == {(19.99,)}


def test_mean_price_preserves_sub_cent_precision(spark):
    prices_df = frame(spark, "price double", [(0.001,), (0.004,), (None,)])
    assert prices_df.agg(mean_price(F.col("price"))).first()[0] == pytest.approx(
        0.0025, rel=1e-15
    )


def test_constant_feature_gives_zero_slope_across_partitions(spark):
    points_df = spark.range(0, 49, 1, 7).select(
        F.lit(0.1).alias("x"), F.col("id").alias("y")
    )
    x, y = F.col("x"), F.col("y")
    assert tuple(points_df.agg(ols_slope(x, y), ols_intercept(x, y)).first()) == (
        0.0,
        24.0,
    )


def test_parses_only_supported_timestamp_formats(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.5Z": datetime(2025, 3, 9, 2, 30, 0, 500_000),
        "2025-01-01 00:00:00.000001-03:30": datetime(2025, 1, 1, 3, 30, 0, 1),
        "2025-01-01T01:00:00+02:00": datetime(2024, 12, 31, 23),
        "1500-01-01": datetime(1500, 1, 1),
    }
    invalid = [
        "",
        "2025",
        "2025-1-2",
        "2025-02-29",
        "0000-01-01",
        "23.01.2025",
        "12:00:00",
    ]
    invalid += [" 2025-01-01", "2025-01-01\n", "2025-01-01Z", "2025-01-01 10:00", "now"]
    invalid += [
        f"2025-01-01 {time}" for time in ("24:00:00", "10:00:60", "10:00:00.1234567")
    ]
    assert_maps(spark, times.parse_instant, "string", valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("data_type", ["timestamp", "timestamp_ntz"])
def test_truncates_to_hour_day_and_week_in_utc(spark, data_type):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2025, 3, 10, 0, 10),
    ]
    df = frame(spark, f"at {data_type}", [(timestamp,) for timestamp in timestamps])
    instant = times.to_utc_instant(df, "at")
    truncated_df = df.select(
        instant,
        times.hour_start(instant),
        times.to_utc_date(df, "at"),
        times.truncate_to_week(df, "at"),
    )
    assert collect_sorted_rows(truncated_df) == [
        (
            timestamps[0],
            datetime(1969, 12, 31, 23),
            date(1969, 12, 31),
            date(1969, 12, 29),
        ),
        (timestamps[1], datetime(2025, 3, 10), date(2025, 3, 10), date(2025, 3, 10)),
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 16, 17, 31, 32, 300])
def test_bucket_index_matches_bisect_right(spark, count):
    bounds = sorted(random.Random(count).choices(range(-200, 200), k=count))
    values = range(-205, 205)
    actual = evaluate(
        spark, lambda value: bucket_index(value, bounds, "bigint"), "bigint", values
    )
    assert actual == [bisect.bisect_right(bounds, value) for value in values]


def test_name_key_normalizes_only_case_and_whitespace(spark):
    expected = {
        " Desk\t\r\n LAMP\N{NO-BREAK SPACE}": "desk lamp",
        "ÉCRAN Ø-27": "écran ø-27",
        "a\N{EM SPACE}b": "a\N{EM SPACE}b",
        " \n": "",
    }
    assert_maps(spark, name_key, "string", expected)
