"""Check query results against hand-calculated values for a small shop dataset.

The malformed messages, export lines and requests are synthetic test data.
"""

from datetime import date, datetime
from decimal import Decimal
from functools import partial
from math import log

import pytest

from orderlake.queries.catalog import QUERIES
from tests.support import (
    START,
    assert_rows_equal,
    day,
    make_cdc_envelope,
    export_lines,
    messages,
    order,
    request_body,
    make_snapshot_rows,
    started_together,
    version,
    write_dataset,
)

# Gold aggregates for the source orders: A has 6 units at a mean price of 20, B has 2 at 60.
A1 = order(1, "A", 1, 10, day(0))
A2 = order(2, "A", 2, 20, day(7), "Bo")
A3 = order(3, "A", 3, 30, day(28))
B4 = order(4, "B", 2, 60, None, "Bo")
OLD_A1 = order(1, "A", 5, 10, None)
GONE = order(9, "C", 0, -4, day(1))
AS_OF = datetime(2025, 5, 1)
LATER = datetime(2025, 5, 2)
LINES = [
    {"order_id": 1, "customer_name": "Zoë", "price": "2.5", "order_date": "1970-01-02"},
    "{",
]
MODEL = "ProductDemandModel"

TABLES = {
    "source_orders": [A1, A2, A3, B4],
    "order_snapshots": [
        *make_snapshot_rows(day(30), [OLD_A1, A2, GONE]),
        *make_snapshot_rows(day(31), [A1]),
        *make_snapshot_rows(day(32), [A1, A2, B4]),
    ],
    "order_changes": [
        *messages(
            [
                make_cdc_envelope("u", 20, A1, AS_OF),
                *[make_cdc_envelope("c", 10, OLD_A1)] * 2,
                None,
            ],
            5,
        ),
        *messages(
            [
                make_cdc_envelope("c", 11, GONE),
                make_cdc_envelope("r", 12, order(2, "A", 2, 21, day(7))),
            ],
            11,
        ),
        *messages(
            [
                make_cdc_envelope("c", 13, A3),
                make_cdc_envelope("d", 30, A3, LATER),
                "{",
                "{}",
            ],
            13,
        ),
    ],
    "landed_orders": [
        *export_lines(LINES, "b", day(1)),
        *export_lines(LINES, "a", day(2)),
        *export_lines(
            [{"order_id": 4, "customer_name": "", "quantity": "two"}], "c", day(3)
        ),
    ],
    "score_requests": [
        (1, day(0), "web", request_body(10)),
        *[(2, day(2), "web", request_body(50, 100))] * 2,
        (3, day(7), None, request_body(20)),
        (4, day(7), "web", request_body("20")),
    ],
    "model_versions": [
        version(1, "Archived", 0.0, 4.0, day(2)),
        version(2, "None", 0.0, 1.0),
        version(3, "Production", -0.1, 8.0, day(5)),
        version(1, "Staging", 0.0, 4.0, name="Other"),
    ],
}


def cast_price_to_float(row: tuple) -> tuple:
    return *row[:4], float(row[4]), row[5]


def compute_psi(proportions: list[float]) -> float:
    baseline = [2 / 8, 2 / 8, 1 / 8, 1 / 8, 1 / 8, 1 / 8]
    return sum(
        (actual - expected) * log(actual / expected)
        for actual, expected in zip(proportions, baseline)
    )


EXPECTED = {
    "snapshot_diff": [
        *[(day(30), order_id, "inserted", None) for order_id in (1, 2, 9)],
        (day(31), 1, "updated", "quantity,order_date"),
        *[(day(31), order_id, "deleted", None) for order_id in (2, 9)],
        *[(day(32), order_id, "inserted", None) for order_id in (2, 4)],
    ],
    "change_history": [
        (*cast_price_to_float(OLD_A1), "c", 10, START, AS_OF, False),
        (*cast_price_to_float(A1), "u", 20, AS_OF, None, True),
        (2, "Ada", "A", 2, 21.0, day(7), "r", 12, START, None, True),
        (*cast_price_to_float(A3), "c", 13, START, LATER, False),
        (*cast_price_to_float(GONE), "c", 11, START, None, True),
    ],
    "gold_as_of_time": [("A", 6, 61 / 3, 3), ("C", 0, -4.0, 1)],
    "bronze_log_replay": [
        cast_price_to_float(A1),
        (2, "Ada", "A", 2, 21.0, day(7)),
        cast_price_to_float(A3),
        cast_price_to_float(GONE),
    ],
    "source_change_reconcile": [
        (2, "different", "customer_name,price", 12),
        (3, "missing_in_topic", None, 30),
        (4, "missing_in_topic", None, None),
        (9, "missing_in_source", None, 11),
    ],
    "change_topic_audit": [(0, 10, 5, 16, 2, 7, 1, 1, 1, 1, 2)],
    "gold_overcount_audit": [
        ("A", 5, 11, 14.0, 2, 2, 3, 15.0, 2.5),
        ("B", 1, 2, 60.0, 1, 1, 2, 60.0, 1.0),
        ("C", 1, 0, -4.0, 1, 0, 0, None, None),
    ],
    "gold_customer_stats": [
        ("Ada", 2, 4, Decimal(100), 1, day(0), day(28)),
        ("Bo", 2, 4, Decimal(160), 2, day(7), day(7)),
    ],
    "gold_monthly_top_products": [
        (date(2025, 1, 1), 1, "A", 3, 15.0, 2),
        (date(2025, 2, 1), 1, "A", 3, 30.0, 1),
    ],
    "weekly_demand_features": [
        ("A", date(2025, 1, 6), 1, 10.0, 0, 0, None),
        ("A", date(2025, 1, 13), 2, 20.0, 1, 1, 10.0),
        ("A", date(2025, 2, 3), 3, 30.0, 0, 3, 20.0),
    ],
    "snapshot_gate_history": [
        (day(30), 3, 1, 1, 1, 2, 1, False),
        (day(31), 1, 0, 0, 0, 1, 0, True),
        (day(32), 3, 0, 0, 1, 2, 0, True),
    ],
    "order_column_profile": [
        ("order_id", 3, 0, 2, 1.0, 4.0),
        ("customer_name", 3, 0, 2, 0.0, 3.0),
        ("product_name", 3, 3, 0, None, None),
        ("quantity", 3, 3, 0, None, None),
        ("price", 3, 1, 1, 2.5, 2.5),
        ("order_date", 3, 1, 1, 86400.0, 86400.0),
    ],
    "model_version_metrics": [
        (MODEL, 1, "Archived", 2, 4.0, 0.0, 12.5),
        (MODEL, 2, "None", 2, 13.0, -2.25, 12.5),
        (MODEL, 3, "Production", 2, 0.0, 1.0, 12.5),
        ("Other", 1, "Staging", 2, 4.0, 0.0, 12.5),
    ],
    "promote_latest_version": [
        (MODEL, 1, "Archived", "Archived", "promoted"),
        (MODEL, 2, "None", "Production", "promoted"),
        (MODEL, 3, "Production", "Archived", "promoted"),
        ("Other", 1, "Staging", "Staging", "no_candidate"),
    ],
    "score_requests_as_of": [
        (1, 1, 10.0, None, None),
        (2, 1, 50.0, 1, 4.0),
        (2, 2, 100.0, 1, 4.0),
        (3, 1, 20.0, 3, 6.0),
    ],
    "shadow_score_comparison": [
        ("web", 3, (7 + 3 - 2) / 3, 1.0, (6 + 2 + 3) / 3, 6.0, 1, 0),
        (None, 1, 6.0, 1.0, 5.0, 5.0, 0, 0),
    ],
    "request_price_drift": [
        (date(2025, 1, 6), 3, compute_psi([2 / 9] * 3 + [1 / 9] * 3), False),
        (date(2025, 1, 13), 1, compute_psi([2 / 7] + [1 / 7] * 5), False),
    ],
    # The first fitted line passes through (15, 7) and (-4, 0), the last through (15, 3) and (60, 2).
    "retrain_per_snapshot": [
        (day(30), 2, 7 / 19, 28 / 19, 0.0, (98 / 19 - 1) ** 2),
        (day(31), 1, None, None, None, None),
        (day(32), 2, -1 / 45, 10 / 3, 0.0, None),
    ],
    "silver_preview": [
        (n, *cast_price_to_float(row))
        for n, row in enumerate([A2, A2, GONE, A1, A1], 1)
    ],
    "layer_row_counts": [
        ("source", 4, 8),
        ("bronze", 11, 21),
        ("silver", 11, 21),
        ("gold", 3, 21),
    ],
    "landed_resent_files": [("a", day(2), 2, "b")],
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    data_dir = write_dataset(tmp_path_factory.mktemp("tiny"), **TABLES)

    def check_query(name: str) -> None:
        assert_rows_equal(QUERIES[name](spark, data_dir), EXPECTED[name])

    with started_together(
        request, test_by_hand, lambda name: partial(check_query, name)
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_by_hand(request, comparisons, name):
    comparisons[request.node.name].result()
