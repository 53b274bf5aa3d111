"""Synthetic shop dataset covering edge cases and data quality issues.

Every table is skewed, with a third of its rows sharing one key, and includes boundary values for
its types. Malformed messages, export lines and requests are intentional.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import (
    day,
    make_cdc_envelope,
    export_lines,
    order,
    request_body,
    make_snapshot_rows,
    version,
)

PRODUCTS = [
    "Lamp",
    "lamp",
    " LAMP\t",
    "Desk\N{NO-BREAK SPACE} Lamp",
    "desk\r\nlamp",
    "",
    "  ",
    "Café",
    "CAFÉ",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    '27" <b>Screen</b>',
    "\N{FULLWIDTH TILDE}",
    "\N{PACKAGE}",
    "x" * 255,
    *(f"Part {number}" for number in range(20)),
]
CUSTOMERS = [
    "Ada",
    "ada",
    "",
    "Bo ",
    "Ümit",
    *(f"Customer {number}" for number in range(30)),
]
# Day and week boundaries, plus times in the session time zone's DST gap and overlap.
EDGE_CASE_DATES = [
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 12, 23, 59, 59, 999_999),
    datetime(2025, 2, 1),
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    orders = _generate_orders(rng)
    return {
        "source_orders": [row for row in orders if rng.random() < 0.9],
        "order_snapshots": _generate_snapshots(rng, orders),
        "order_changes": _generate_messages(rng, orders),
        "landed_orders": _generate_export_lines(rng, orders),
        "score_requests": _generate_requests(rng),
        "model_versions": versions(),
    }


def versions() -> list[tuple]:
    """Return registry rows with gaps, multiple Production versions and out-of-order promotions."""
    return [
        version(1, "Archived", -0.2, 80.0, day(20)),
        version(2, "Production", -0.1, 90.0, day(90)),
        version(4, "Archived", 0.0, 70.0, day(50)),
        version(5, "Production", -0.05, 60.0, day(50)),
        version(6, "None", -1e-7, 50.0),
        version(9, "Staging"),
        version(50, "Production", promoted_at=day(1), name="productdemandmodel"),
        version(1, "None", name="Trial"),
        version(2, "None", name="Trial"),
        version(1, "Production", 0.0, 5.0, day(1), name="Steady"),
        version(2, "None", 0.0, 5.0, name="Steady"),
    ]


def _generate_order(rng: random.Random, order_id: int) -> tuple:
    def maybe_edge_case(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.1 else default

    return order(
        order_id,
        rng.choice(PRODUCTS),
        maybe_edge_case([0, -3, 40, 2**31 - 1, -(2**31)], rng.randint(1, 5)),
        maybe_edge_case([0, -12.34, 0.01, 99999999.99], rng.randint(1000, 9000) / 100),
        maybe_edge_case(EDGE_CASE_DATES, day(rng.uniform(0, 182))),
        rng.choice(CUSTOMERS),
    )


def _generate_orders(rng: random.Random) -> list[tuple]:
    ids = [-(2**40), -5, *rng.sample(range(1, 900), 595), 2**31, 5 * 10**9, 2**62]
    rng.shuffle(ids)
    orders = [_generate_order(rng, order_id) for order_id in ids[200:]]
    order_time = day(100)
    for order_id in ids[:200]:
        order_time += timedelta(
            seconds=rng.choices([0, 1, 60, 60.000001, 500], [20, 9, 9, 1, 1])[0]
        )
        orders.append(order(order_id, "Lamp", 2, 19.99, order_time))
    return orders


def _generate_snapshots(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    rows = []
    for taken_at in (
        day(30),
        day(60),
        day(60) + timedelta(seconds=1),
        day(120),
        day(150),
    ):
        snapshot = [list(row) for row in orders if rng.random() < 0.85]
        for row in rng.sample(snapshot, 25):
            for field_index in rng.sample(range(1, 6), rng.randint(1, 2)):
                row[field_index] = _generate_order(rng, 0)[field_index]
        rows += make_snapshot_rows(taken_at, [*snapshot, order(2**62 + 9, "Withdrawn")])
    return rows


def _generate_messages(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in orders[:150]]
    payloads = [make_cdc_envelope("r", 1000, row) for row in orders[:100]]
    for lsn in range(2**40, 2**40 + 600):
        row = _generate_order(rng, ids[0] if lsn % 2 else rng.choice(ids))
        payloads.append(
            make_cdc_envelope(
                rng.choice("ccuuud"), lsn, row, day((lsn - 2**40) // 2 * 0.5)
            )
        )
    payloads += rng.choices(payloads, k=40) + [payloads[200]] * 300
    valid_row = orders[0]
    payloads += [
        None,
        None,
        "",
        "[]",
        "null",
        "7",
        "{}",
        payloads[0][:-9],
        payloads[0] + " {}",
    ]
    payloads += [
        '{"op":"c","after":{}}',
        '{"op":"c","after":{"order_id":3}}',
        '{"after":[1]}',
    ]
    payloads += [
        f'{{"payload":{payloads[0]}}}',
        make_cdc_envelope("t", 5, valid_row),
        make_cdc_envelope("c", None, valid_row),
    ]
    payloads += [
        make_cdc_envelope("c", 6, valid_row, **{name: None})
        for name in ("product_name", "price")
    ]
    payloads += [
        make_cdc_envelope("u", 7, valid_row, quantity="2"),
        make_cdc_envelope("c", 8, valid_row, order_date="soon"),
    ]
    rng.shuffle(payloads)
    offsets = sorted(rng.sample(range(2**33, 2**33 + 2000), len(payloads)))
    return [
        (
            offset,
            rng.choice([0, 0, 0, 3]),
            None,
            payload and payload.encode(),
            day(rng.uniform(140, 150)),
        )
        for offset, payload in zip(offsets, payloads)
    ]


def _generate_export_lines(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    edge_cases = {
        "order_id": [None, "12", 12, " 12 ", "W-1", 1.0, 2**63, True],
        "customer_name": [None, 7, ["Ada"]],
        "product_name": [None, {"name": "Lamp"}],
        "quantity": [None, "3", 2.5, "two", 3_000_000_000, 2.0],
        "price": [None, "NaN", "19,99", "$5", " 4.5 ", "", "1e2", 1.2345, False],
        "order_date": [
            "",
            "2025-02-30",
            "2025-02-07",
            "2025-01-24T01:59:53.5+02:00",
            17361216,
        ],
        "Price": [1],
    }
    lines = [
        None,
        "",
        " ",
        "[]",
        "{}",
        "export interrupted",
        '{"order_id": 3, "cust',
        "{} {}",
    ]
    for row in rng.choices(orders, k=300) + [orders[0]] * 150:
        fields = dict(
            zip(edge_cases, (*row[:4], float(row[4]), row[5] and str(row[5])))
        )
        for name, values in edge_cases.items():
            if rng.random() < 0.1:
                fields[name] = rng.choice(values)
            elif rng.random() < 0.03:
                fields.pop(name, None)
        lines.append(fields)
    rng.shuffle(lines)
    return [
        *export_lines(lines[:250], "big.json", day(3)),
        *export_lines(lines[250:], "b.json", day(9)),
        *export_lines(lines[240:300], "B overlap.json", day(9)),
        *export_lines(lines[240:300], "A resent.json", day(10)),
        *export_lines(lines[240:300][::-1], "reversed.json", day(2)),
        *export_lines(
            [{"order_id": 1, "quantity": 1, "price": 1}], "clean.json", day(1)
        ),
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    def make_body(columns, data) -> str:
        return json.dumps({"dataframe_split": {"columns": columns, "data": data}})

    prices = [50, 100.0, 1000, 0, -3.5, 199.99, 5e6, 499.999]
    bodies = [
        request_body(*rng.choices(prices, k=rng.randint(1, 6))) for _ in range(60)
    ]
    bodies += [
        None,
        "",
        "[]",
        "{}",
        bodies[0][:-2],
        request_body(),
        request_body(*range(500)),
    ]
    bodies += [
        request_body(1, None),
        request_body("1"),
        request_body(True),
        request_body([1]),
    ]
    bodies += [
        make_body(["a", "avg_price", 3], [[None, 2, {}]]),
        make_body(["avg_price"] * 2, [[1, 2]]),
    ]
    bodies += [
        make_body(["Avg_Price"], [[1]]),
        make_body([], [[]]),
        make_body("avg_price", [[1]]),
    ]
    bodies += [
        make_body(["avg_price"], data)
        for data in ([[1], [1, 2]], [1], [None], None, {})
    ]
    timestamps = [
        day(20),
        day(50),
        day(7) - timedelta(microseconds=1),
        day(7),
        day(89.5),
        day(130),
    ]
    rows = [
        (2**33 + i, rng.choice(timestamps), rng.choice(["shop", "Shop", None]), body)
        for i, body in enumerate(bodies)
    ]
    return rows + [rows[1]] * 40 + rng.choices(rows, k=10)
