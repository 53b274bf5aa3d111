"""Test the audits on small inputs whose results can be verified by hand."""

from datetime import timedelta
from decimal import Decimal

import pytest

from orderlake.operators import audits, changes
from orderlake.plans.bronze import compact_snapshots, restore_snapshot
from tests.support import (
    START,
    day,
    make_cdc_envelope,
    frame,
    messages,
    order,
    collect_sorted_rows,
    make_snapshot_rows,
)


@pytest.mark.parametrize(
    "ids, archived, expected",
    [
        ([5], [1, 9], []),
        (range(-200, 200), range(-300, 300), []),
        ([1, 2, 3, 7, 8, 10], [0, 2, 4, 4, 6, 11], [(4, 6, 3, 2), (9, 9, 1, 0)]),
        (
            [-65, -63, 62, 65],
            [-64, 63, 64],
            [(-64, -64, 1, 1), (-62, 61, 124, 0), (63, 64, 2, 2)],
        ),
        ([0, 2**63 - 1], [2**40], [(1, 2**63 - 2, 2**63 - 2, 1)]),
        ([-(2**63), 2 - 2**63], [2**63 - 1], [(1 - 2**63, 1 - 2**63, 1, 0)]),
    ],
)
def test_finds_id_gaps(spark, ids, archived, expected):
    input_dfs = [
        frame(spark, "order_id bigint", list(zip(order_ids)))
        for order_ids in (ids, archived)
    ]
    assert collect_sorted_rows(audits.find_id_gaps(*input_dfs)) == expected


def test_duplicate_submission_chain_resets_after_long_gap(spark):
    seconds_by_id = {4: 0, 1: 60, 2: 120, 3: 120, 5: 180.000001, 6: 181}
    orders = [
        order(order_id, date=START + timedelta(seconds=offset))
        for order_id, offset in seconds_by_id.items()
    ]
    orders += [order(7, date=None), order(8, date=None), order(9, price=10.01)]
    assert collect_sorted_rows(
        audits.find_duplicate_submissions(frame(spark, "source_orders", orders))
    ) == [
        (1, 4, 4, 60_000_000),
        (2, 1, 4, 60_000_000),
        (3, 2, 4, 0),
        (6, 5, 5, 999_999),
    ]


def test_duplicate_submission_chain_can_span_all_partitions(spark):
    orders_df = frame(
        spark, "source_orders", [order(order_id) for order_id in range(3000)]
    )
    expected = [(order_id, order_id - 1, 0, 0) for order_id in range(1, 3000)]
    assert collect_sorted_rows(audits.find_duplicate_submissions(orders_df)) == expected


def test_price_on_iqr_bound_is_not_an_outlier(spark):
    prices = [9.79, 9.8, *[10.1] * 4, *[10.2] * 4, 10.5, 10.51]
    orders_df = frame(
        spark,
        "source_orders",
        [order(order_id, price=price) for order_id, price in enumerate(prices)],
    )
    outliers = collect_sorted_rows(
        audits.find_price_outliers(orders_df), "price", "side"
    )
    assert outliers == [(Decimal("9.79"), "low"), (Decimal("10.51"), "high")]


def test_detects_invalid_cdc_event_sequences(spark):
    envelopes = [
        make_cdc_envelope(op, lsn, order(1)) for lsn, op in enumerate("urcddcdr")
    ]
    messages_df = frame(spark, "order_changes", messages(envelopes[::-1] + envelopes))
    assert collect_sorted_rows(
        changes.find_sequence_errors(changes.extract_changes(messages_df)),
        "lsn",
        "fault",
    ) == [
        (0, "never_created"),
        (2, "created_twice"),
        (4, "changed_after_delete"),
    ]


def test_restores_every_snapshot_from_compacted_table(spark, work):
    original = order(1)
    updated = order(1, date=None)
    other = order(2)
    snapshots = [
        [original],
        [original],
        [original],
        [updated, other],
        [other],
        [original, other],
    ]
    rows = [
        row
        for day_offset, snapshot in enumerate(snapshots)
        for row in make_snapshot_rows(day(day_offset), snapshot)
    ]
    compacted_df = compact_snapshots(
        spark, work.table("order_snapshots", rows), work / "compacted"
    )
    assert compacted_df.count() == 4
    for day_offset, snapshot in enumerate([[], *snapshots], start=-1):
        assert (
            collect_sorted_rows(
                restore_snapshot(spark, work / "compacted", day(day_offset + 0.5))
            )
            == snapshot
        )
