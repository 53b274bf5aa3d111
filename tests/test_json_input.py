"""Tests for parsing export lines, CDC messages and requests, checked against Python's JSON parser.

All payloads are synthetic, and many are intentionally malformed.
"""

import json
import random
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.functions import json_values
from orderlake.functions.json_text import parse_object
from orderlake.operators import changes, landed, requests
from orderlake.sources.tables import read_if_present
from orderlake.streaming import logs, scoring
from tests.support import (
    START,
    make_cdc_envelope,
    export_lines,
    frame,
    messages,
    order,
    request_body,
    collect_sorted_rows,
    version,
)

VALID_LINE = (
    '{"order_id": 7, "customer_name": "A\\u00e9\\"", "product_name": "Lamp", "quantity": 2, '
    '"tags": [1, {"a": null}, true], "price": -1.5e1, "order_date": "2025-01-06"}'
)
# Valid JSON entries that exceed the JVM parser's limits.
OVERSIZED_ENTRIES = [
    f'"x": {"9" * 1_200}',
    f'"x": {"[" * 1_200}{"]" * 1_200}',
    f'"{"k" * 60_000}": 1',
]
HUGE_NAME = "n" * 21_000_000


def prepend_json_entry(text: str, entry: str) -> str:
    return f"{{{entry}, {text[1:]}"


def is_strict_json_object(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def parse_json_lines(spark, lines: list, *columns: str) -> list:
    parsed_df = landed.parse_lines(frame(spark, "landed_orders", export_lines(lines)))
    rows = collect_sorted_rows(parsed_df, "line_no", *columns)
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def assert_parsed_field(spark, field_name: str, expected: dict) -> None:
    """Assert that each value parses as expected on the first pass and in both fallback passes."""
    for customer in ('"Ada"', "7", "7" * 1_200):
        lines = [
            f'{{"customer_name": {customer}, "{field_name}": {value}}}'
            for value in expected
        ]
        assert (
            dict(zip(expected, parse_json_lines(spark, lines, field_name))) == expected
        )


def test_corrupt_flag_matches_strict_json_parser(spark):
    rng = random.Random(3)
    lines = [VALID_LINE[:end] for end in range(len(VALID_LINE) + 1)]
    suffixes = [
        " \r\n",
        " x",
        "}",
        "]",
        "]}",
        ",",
        ",{}",
        ',{"_checksum": 1}]}',
        VALID_LINE,
    ]
    lines += [VALID_LINE + suffix for suffix in suffixes]
    lines += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        "{} // note",
    ]
    lines += ["null", "1", '"{}"', "[{}]", " {}", '{"a": {"b": 1, "b": 2}}']
    for _ in range(1500):
        position = rng.randrange(len(VALID_LINE))
        noise = rng.choice(["", *'{}[]",:\\ 0-.ex'])
        lines.append(
            VALID_LINE[:position] + noise + VALID_LINE[position + rng.randint(0, 2) :]
        )
    lines += [
        prepend_json_entry(line, OVERSIZED_ENTRIES[0])
        for line in lines
        if line.startswith("{")
    ]
    actual = parse_json_lines(spark, lines, "is_corrupt")
    assert [
        line
        for line, is_corrupt in zip(lines, actual)
        if is_corrupt == is_strict_json_object(line)
    ] == []


def test_integer_fields_require_in_range_integers(spark):
    valid = {"3": 3, '"3"': 3, '" -3 "': -3, "2147483647": 2**31 - 1, "-0": 0}
    invalid = ["2.5", "2.0", '"2.0"', "1e2", '"two"', '""', '"\\t3"', "2147483648"]
    invalid += ["true", "[3]"]
    assert_parsed_field(spark, "quantity", valid | dict.fromkeys(invalid))
    boundary_cases = {
        f"{2**63 - 1}": 2**63 - 1,
        f'"{-(2**63)}"': -(2**63),
        f"{2**63}": None,
    }
    assert_parsed_field(spark, "order_id", boundary_cases)


def test_prices_must_be_finite_numbers(spark):
    valid = {
        "19.99": 19.99,
        "5": 5.0,
        '" 1e3 "': 1000.0,
        "-0.001": -0.001,
        "1" + "0" * 50: 1e50,
    }
    invalid = [
        '"NaN"',
        '"Infinity"',
        "1e999",
        '"19,99"',
        '"$5"',
        '"5d"',
        '"0x10"',
        "true",
    ]
    assert_parsed_field(spark, "price", valid | dict.fromkeys(invalid))


def test_names_must_be_strings_and_are_preserved_verbatim(spark):
    long_name = "long " * 100_000
    valid = {
        '" a\\n\\u00e9\\ud83d\\udce6"': " a\né\N{PACKAGE}",
        '""': "",
        '"null"': "null",
    }
    valid[f'"{long_name}"'] = long_name
    non_strings = ["7", "-1.5E-9", "1e999", "false", "null", '["a"]', "{}"]
    valid |= {json.dumps(value): value for value in (*non_strings, '"Infinity"')}
    assert_parsed_field(spark, "product_name", valid | dict.fromkeys(non_strings))


def test_keys_are_case_sensitive_and_duplicates_keep_last_value(spark):
    lines = [
        '{"quantity": 1, "quantity": 2, "Quantity": 3}',
        '{"quantity": 1, "quantity": "many", "price": "x", "price": 4}',
        '{"Quantity": 1, "order": {"price": 2}}',
    ]
    assert parse_json_lines(spark, lines, "quantity", "price") == [
        (2, None),
        (None, 4.0),
        (None, None),
    ]
    profile_df = landed.profile_json_fields(
        frame(spark, "landed_orders", export_lines(lines))
    )
    assert collect_sorted_rows(
        profile_df, "field_name", "json_type", "line_count", "is_known"
    ) == [
        ("Quantity", "number", 2, False),
        ("order", "object", 1, False),
        ("price", "number", 1, True),
        ("quantity", "number", 1, True),
        ("quantity", "string", 1, True),
    ]


def test_classifies_cdc_messages(spark):
    row = order(7)
    create_event = make_cdc_envelope("c", 1, row)
    expected = [
        (None, "tombstone"),
        (b"", "corrupt"),
        (b"\xff\xfe{", "corrupt"),
        (create_event + create_event, "corrupt"),
        (create_event, "change"),
        (make_cdc_envelope("d", 1, row), "change"),
        (make_cdc_envelope("u", 1, row, order_date=None), "change"),
        (create_event.replace('"op": "c"', '"op": "x", "op": "c"'), "change"),
        (make_cdc_envelope("C", 1, row), "other"),
        (make_cdc_envelope("c", "1", row), "other"),
        (make_cdc_envelope("c", 1, row, order_id=7.0), "other"),
        (make_cdc_envelope("c", 1, row, quantity=2**31), "other"),
        (make_cdc_envelope("c", 1, row, price=10.0), "other"),
        (make_cdc_envelope("c", 1, row, price="!"), "other"),
        (make_cdc_envelope("c", 1, row, customer_name=5), "other"),
        (create_event.replace('"ts_ms": ', '"ts_ms": 99999'), "other"),
        (create_event.replace('"op": "c"', '"op": "d"'), "other"),
        (create_event[:-1] + ', "after": 5}', "other"),
    ]
    text_cases = [(text, kind) for text, kind in expected if isinstance(text, str)]
    expected += [
        (prepend_json_entry(text, entry), kind)
        for text, kind in text_cases
        for entry in OVERSIZED_ENTRIES
    ]
    messages_df = frame(
        spark, "order_changes", messages([value for value, _ in expected])
    )
    actual = collect_sorted_rows(
        changes.classify_messages(messages_df), "msg_offset", "kind"
    )
    assert actual == [(offset, kind) for offset, (_, kind) in enumerate(expected)]


def test_decodes_insert_losslessly(spark):
    order_date = datetime(2026, 1, 22, 16, 52, 3, 17)
    envelope = make_cdc_envelope(
        "r", 1, order(2**40, " Mäuse ", -2, -12.34, order_date)
    )
    inserts_df = changes.decode_inserts(
        frame(spark, "order_changes", messages([envelope]))
    )
    expected = (0, 0, "r", 2**40, "Ada", " Mäuse ", -2, Decimal("-12.34"), order_date)
    assert collect_sorted_rows(inserts_df) == [expected]


def test_request_status_reports_first_validation_error(spark):
    def make_body(text: str) -> str:
        return f'{{"dataframe_split": {{{text}}}}}'

    expected = {
        request_body(1, -2.5, 1e30): ("ok", [1.0, -2.5, 1e30]),
        make_body('"columns": [], "columns": [null, "avg_price"], "data": [[{}, 2]]'): (
            "ok",
            [2.0],
        ),
        request_body(1) + "x": ("bad_body", None),
        make_body('"columns": ["avg_price"], "data": "[[1]]"'): ("bad_body", None),
        make_body('"columns": [["avg_price"]], "data": []'): ("bad_columns", None),
        make_body('"columns": ["avg_price"], "data": [["x"], []]'): ("bad_shape", None),
        request_body(1, "2"): ("bad_value", None),
        request_body("NaN"): ("bad_value", None),
        request_body(""): ("bad_value", None),
    }
    expected |= {
        prepend_json_entry(body, entry): expected[body]
        for body in expected
        for entry in OVERSIZED_ENTRIES
    }
    requests_df = frame(
        spark,
        "score_requests",
        [(n, START, None, body) for n, body in enumerate(expected)],
    )
    actual = collect_sorted_rows(
        requests.validate_requests(requests_df), "request_id", "status", "prices"
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_filters_do_not_duplicate_json_parsing(spark, awkward):
    messages_df = spark.read.parquet(f"{awkward}/order_changes.parquet")
    lines_df = spark.read.parquet(f"{awkward}/landed_orders.parquet")
    requests_df = spark.read.parquet(f"{awkward}/score_requests.parquet")
    for result_df in (
        changes.extract_changes(messages_df).filter("quantity > 0 AND op = 'c'"),
        landed.select_accepted_orders(
            landed.validate_lines(landed.parse_lines(lines_df))
        ),
        requests.extract_requested_prices(requests_df),
    ):
        parser_calls = ["from_json(", "parseJson(concat(", "read_outsized("]
        # Unlike the physical plan, the optimized logical plan shows aggregate expressions in full.
        plan = result_df._jdf.queryExecution().optimizedPlan().toString()
        assert list(map(plan.count, parser_calls)) == [1, 1, 1]


def test_oversized_lines_are_parsed_and_profiled(spark):
    entries = [
        *OVERSIZED_ENTRIES,
        f'"x": "{HUGE_NAME}"',
        f'"x": {"[" * 990}{"]" * 990}',
    ]
    lines = [
        prepend_json_entry('{"quantity": 2, "product_name": "Lamp"}', entry)
        for entry in entries
    ]
    lines.append(json.dumps({"quantity": 3, "product_name": HUGE_NAME}))
    assert parse_json_lines(spark, lines, "quantity", "product_name") == [
        (2, "Lamp")
    ] * 5 + [(3, HUGE_NAME)]
    profile_df = landed.profile_json_fields(
        frame(spark, "landed_orders", export_lines(lines))
    )
    assert collect_sorted_rows(profile_df, "field_name", "json_type", "line_count") == [
        ("k" * 60_000, "number", 1),
        ("product_name", "string", 6),
        ("quantity", "number", 6),
        ("x", "array", 2),
        ("x", "number", 1),
        ("x", "string", 1),
    ]


def test_validates_nesting_beyond_python_recursion_limit():
    def make_nested_json(inner: str, closed_levels: int = 100_000) -> str:
        return (
            '{"deep": '
            + '{"]": [' * 100_000
            + inner
            + "]}" * closed_levels
            + ', "quantity": 2}'
        )

    assert parse_object(make_nested_json("1"))["quantity"] == "2"
    malformed = [
        make_nested_json("1,"),
        make_nested_json("[}"),
        make_nested_json('"'),
        make_nested_json("1", 99_999),
        make_nested_json("1", 100_001),
    ]
    assert not any(map(parse_object, malformed))


def test_streams_process_oversized_messages_and_requests(spark, work):
    create_events = [
        prepend_json_entry(make_cdc_envelope("c", 1, order(7)), entry)
        for entry in OVERSIZED_ENTRIES
    ]
    topic_path = work.table("order_changes", messages(create_events))
    logs.log_inserts(
        spark, topic_path, work / "feed", work / "check"
    ).awaitTermination()
    feed_df = read_if_present(spark, work / "feed", logs.INSERT_FEED_SCHEMA)
    assert collect_sorted_rows(feed_df, "order_id", "product_name") == [(7, "Lamp")] * 3

    request_rows = [
        (n, START, None, prepend_json_entry(request_body(10), e))
        for n, e in enumerate(OVERSIZED_ENTRIES)
    ]
    requests_path = work.table("score_requests", request_rows)
    registry_path = work.table("model_versions", [version(1, "Production")])
    scoring.answer_requests(
        spark, requests_path, registry_path, work / "out", work / "seen"
    ).awaitTermination()
    assert (
        collect_sorted_rows(scoring.read_responses(spark, work / "out"), "forecasts")
        == [([99.0],)] * 3
    )


def test_python_fallback_handles_only_oversized_json_rejected_by_jvm(spark):
    marker_type = json_values.STRING._replace(
        from_parsed=lambda value: "read in Python"
    )
    entries = [
        '"x": 1',
        f'"x": "{"long " * 9_000}"',
        f'"x": {"9" * 999}',
        *OVERSIZED_ENTRIES,
    ]
    rows = [
        (n, prepend_json_entry('{"a": "read in the JVM"}', entry))
        for n, entry in enumerate(entries)
    ]
    df = frame(spark, "n int, text string", rows)
    parsed_df = json_values.with_json_object(
        df, "fields", F.col("text"), {"a": marker_type}
    )
    actual = [row[1] for row in collect_sorted_rows(parsed_df, "n", "fields.a")]
    assert actual == ["read in the JVM"] * 3 + ["read in Python"] * 3
