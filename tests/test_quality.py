"""Test the data quality checks, the HTML report and the quality gate."""

import math
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Row

from orderlake.errors import QualityGateError
from orderlake.operators import quality
from orderlake.plans.validation import validate_gold, validate_orders
from tests.support import (
    GOLD_SCHEMA,
    export_lines,
    frame,
    get_physical_plan,
    collect_sorted_rows,
)


def test_range_check_is_inclusive_and_rejects_null_and_nan(spark):
    prices = [0.0, 100000.0, -0.01, 100000.01, None, math.nan, math.inf]
    gold_df = frame(spark, GOLD_SCHEMA, [(str(price), 1, price, 1) for price in prices])
    assert collect_sorted_rows(
        quality.run_checks(gold_df, quality.build_gold_checks(gold_df))
    ) == [
        (
            1,
            "Schema Check",
            "PASS",
            0,
            "All required columns are present.",
            7,
            0,
            False,
        ),
        (2, "Null Check", "PASS", 0, "No empty values (NULL).", 7, 0, False),
        (3, "Price Range Check", "FAIL", 5, "Found 5 invalid prices!", 7, 0, False),
    ]


def test_numeric_nan_fails_null_and_positive_checks_but_nan_string_is_valid(spark):
    df = frame(
        spark,
        "name string, amount double",
        [("NaN", math.nan), ("a", None), ("b", 0.0)],
    )
    checks = [
        *map(quality.check_not_null, df.columns),
        quality.check_positive("amount"),
    ]
    results_df = quality.run_checks(df, checks)
    assert collect_sorted_rows(results_df, "check_no", "violations") == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_skips_checks_on_missing_columns(spark):
    gold_df = frame(spark, GOLD_SCHEMA, [("Lamp", None, 5.0, 1)])
    assert collect_sorted_rows(
        quality.run_applicable_gold_checks(gold_df.drop("avg_price", "product_name"))
    ) == [
        ("Null Check", "FAIL", 1, None),
        ("Schema Check", "FAIL", 2, "product_name,avg_price"),
    ]
    without_optional_column_df = quality.run_applicable_gold_checks(
        gold_df.drop("total_orders")
    )
    assert ("Schema Check", "PASS", 0, None) in collect_sorted_rows(
        without_optional_column_df
    )


def test_all_checks_share_one_scan(spark, work):
    frame(spark, GOLD_SCHEMA, [("Lamp", 1, 5.0, 1)]).write.parquet(work / "gold")
    gold_df = spark.read.parquet(work / "gold")
    assert (
        get_physical_plan(
            quality.run_checks(gold_df, quality.build_gold_checks(gold_df))
        ).count("FileScan")
        == 1
    )


def test_report_is_saved_before_quality_gate_raises(spark, work):
    frame(spark, GOLD_SCHEMA, [("Lamp", None, -5.0, 1)]).drop(
        "product_name"
    ).write.parquet(work / "gold")
    with pytest.raises(
        QualityGateError, match="Schema Check.*Null Check.*Price Range Check"
    ):
        validate_gold(spark, work / "gold", work / "report.html")
    report_html = Path(work / "report.html").read_text()
    assert "0 of 3 checks passed" in report_html
    assert (
        "<td>Price Range Check</td><td>FAIL</td><td>1</td><td>Found 1 invalid prices!"
        in report_html
    )


def test_empty_gold_table_passes_and_missing_table_raises(spark, work):
    with pytest.raises(AnalysisException):
        validate_gold(spark, work / "gold", work / "report.html")
    frame(spark, GOLD_SCHEMA, []).write.parquet(work / "gold")
    report_df = validate_gold(spark, work / "gold", work / "report.html")
    assert collect_sorted_rows(report_df, "gate_passed") == [(True,)] * 3


@pytest.mark.parametrize(
    "fault, check",
    [
        ({"price": 0}, "price > 0"),
        ({"quantity": None}, "quantity > 0"),
        ({"order_id": "x"}, "order_id is not null"),
        ({"order_date": "soon"}, "timestamp format valid"),
    ],
)
def test_invalid_order_field_fails_only_matching_check(spark, work, fault, check):
    valid_order = {"order_id": 1, "quantity": 1, "price": 1}
    orders_path = work.table(
        "landed_orders", export_lines([valid_order, None, valid_order | fault])
    )
    with pytest.raises(QualityGateError, match=f"^{check}: Rows that break it: 1.$"):
        validate_orders(spark, orders_path, work / "report.html")
    assert "3 of 4 checks passed" in Path(work / "report.html").read_text()


def test_report_escapes_html():
    check_result = Row(
        check_name="a < b", status="FAIL", violations=1, details="<script>"
    )
    report_html = quality.render_report("R&D", [check_result])
    assert "<script>" not in report_html
    assert "R&amp;D" in report_html and "a &lt; b" in report_html
