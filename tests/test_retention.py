"""Test that erasure redacts only inactive customers. Names and malformed payloads are synthetic."""

import json

from orderlake.functions.json_text import replace_strings
from orderlake.plans.retention import erase_inactive_customers
from tests.support import (
    day,
    make_cdc_envelope,
    export_lines,
    messages,
    order,
    collect_sorted_rows,
    make_snapshot_rows,
)

STORES = ("snapshots", "changes", "exports")


def test_replaces_only_strings_at_given_json_paths():
    text = (
        r'{"a" : {"n": "X", "n":"X", "m": "n", "o": {"n": "1"}, "p": ["n", "{"], "n": 1.50},'
        r' "n": "\"a\": {", "b": [{"n": "2"}], "a": {"n": "X"}}'
    )
    assert replace_strings(text, [("a", "n"), ("b", "n")], "-") == text.replace(
        "X", "-"
    )


def test_erasure_redacts_inactive_customers_in_all_stores_and_is_idempotent(
    spark, work
):
    order_dates = {"Ada": day(10), "Bo": None, "ada": day(9.9), "Öz": day(1)}
    orders = [
        order(n, date=date, customer=name)
        for n, (name, date) in enumerate(order_dates.items())
    ]
    rename_event = json.loads(make_cdc_envelope("u", 9, orders[0])) | {
        "before": {"customer_name": "ada"}
    }
    changes = [
        *(make_cdc_envelope("c", 1, row) for row in orders),
        json.dumps(rename_event),
    ]
    changes += [make_cdc_envelope("d", 2, orders[3])]
    lines = [
        f'{{"customer_name":"{name}", "quantity": "2", "x": 1.10}}'
        for name in order_dates
    ] + ["{}"]
    malformed_payloads = ['{"payload": "Öz"}', '{"customer_name": "Öz', None]
    store_paths = [
        work.table("order_snapshots", make_snapshot_rows(day(20), orders)),
        work.table("order_changes", messages(changes + malformed_payloads)),
        work.table("landed_orders", export_lines(lines + malformed_payloads[1:])),
    ]
    source_path = work.table("source_orders", orders)

    def redact_names(texts: list[str]) -> list[str]:
        return [
            text.replace("ada", "[erased]").replace("Öz", "[erased]") for text in texts
        ]

    for run_name in ("once", "twice"):
        counts_df = erase_inactive_customers(
            spark, source_path, *store_paths, work / run_name, day(10)
        )
        assert collect_sorted_rows(
            counts_df.filter("customer_name IS NULL OR customer_name = '[erased]'")
        ) == [
            ("changes", "[erased]", 2, 2),
            ("changes", None, 4, 0),
            ("exports", "[erased]", 2, 4),
            ("exports", None, 3, 0),
            ("snapshots", "[erased]", 2, 2),
        ]
        input_paths, store_paths = store_paths, [
            work / f"{run_name}/{store}" for store in STORES
        ]
        snapshots_df, changes_df, exports_df = output_dfs = [
            spark.read.parquet(path) for path in store_paths
        ]
        assert [df.dtypes for df in output_dfs] == [
            spark.read.parquet(path).dtypes for path in input_paths
        ]
        assert [row[1] for row in collect_sorted_rows(snapshots_df)] == redact_names(
            list(order_dates)
        )
        payloads = [
            row[3] and row[3].decode() for row in collect_sorted_rows(changes_df)
        ]
        assert payloads == [*redact_names(changes), None, None, None]
        assert [row[3] for row in collect_sorted_rows(exports_df)] == [
            *redact_names(lines),
            None,
            None,
        ]
