"""Helpers for building test tables and comparing results. Timestamps are naive UTC datetimes."""

import base64
import itertools
import json
import math
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.functions.times import to_epoch_micros

START = datetime(2025, 1, 6)
GOLD_SCHEMA = (
    "product_name string, total_quantity bigint, avg_price double, total_orders bigint"
)

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_WALL_TIME = pa.timestamp("us")
_COMMON_ORDER_FIELDS = {
    "order_id": _LONG,
    "customer_name": _TEXT,
    "product_name": _TEXT,
}
TABLE_SCHEMAS = {
    "source_orders": {
        **_COMMON_ORDER_FIELDS,
        "quantity": pa.int32(),
        "price": pa.decimal128(10, 2),
        "order_date": _WALL_TIME,
    },
    "order_snapshots": {
        **_COMMON_ORDER_FIELDS,
        "quantity": _LONG,
        "price": _DOUBLE,
        "order_date": _WALL_TIME,
        "snapshot_at": _INSTANT,
    },
    "order_changes": {
        "msg_offset": _LONG,
        "msg_partition": pa.int32(),
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "broker_at": _INSTANT,
    },
    "landed_orders": {
        "file_name": _TEXT,
        "line_no": _LONG,
        "landed_at": _INSTANT,
        "json_line": _TEXT,
    },
    "score_requests": {
        "request_id": _LONG,
        "received_at": _INSTANT,
        "caller": _TEXT,
        "request_body": _TEXT,
    },
    "model_versions": {
        "model_name": _TEXT,
        "model_version": _LONG,
        **dict.fromkeys(("stage", "model_type", "feature"), _TEXT),
        **dict.fromkeys(("slope", "intercept", "mse", "r2"), _DOUBLE),
        **dict.fromkeys(("created_at", "promoted_at"), _INSTANT),
    },
}


def day(days: float) -> datetime:
    """Return the timestamp ``days`` days after `START`, which is a Monday."""
    return START + timedelta(days=days)


def order(
    order_id, product="Lamp", quantity=1, price=10, date=START, customer="Ada"
) -> tuple:
    """Build a ``source_orders`` row."""
    return order_id, customer, product, quantity, Decimal(f"{price:.2f}"), date


def make_snapshot_rows(snapshot_at: datetime, orders: list[tuple]) -> list[tuple]:
    """Convert source rows to ``order_snapshots`` rows for a single snapshot."""
    return [(*row[:4], float(row[4]), row[5], snapshot_at) for row in orders]


def encode_price(price: Decimal) -> str:
    """Encode a price in the CDC topic's format: base64 of the signed, big-endian cents."""
    cents = int(price * 100)
    return base64.b64encode(
        cents.to_bytes(cents.bit_length() // 8 + 1, signed=True)
    ).decode()


def make_cdc_envelope(
    op: str, lsn: int, row: tuple, committed_at: datetime = START, **after
) -> str:
    """Build a JSON CDC envelope for a source row. ``after`` overrides after-image fields."""
    order_id, customer, product, quantity, price, date = row
    row_image = {
        "order_id": order_id,
        "customer_name": customer,
        "product_name": product,
        "quantity": quantity,
        "price": encode_price(price),
        "order_date": date and to_epoch_micros(date),
    }
    envelope = {
        "before": {"order_id": order_id} if op == "d" else None,
        "after": None if op == "d" else row_image | after,
        "source": {"ts_ms": to_epoch_micros(committed_at) // 1000, "lsn": lsn},
        "op": op,
    }
    return json.dumps(envelope, ensure_ascii=False)


def messages(
    values: list, first_offset: int = 0, broker_at: datetime = START
) -> list[tuple]:
    """Build messages with consecutive offsets in partition 0 from str, bytes or None values."""
    return [
        (
            offset,
            0,
            None,
            value.encode() if isinstance(value, str) else value,
            broker_at,
        )
        for offset, value in enumerate(values, first_offset)
    ]


def export_lines(
    records: list, name: str = "orders.json", landed_at: datetime = START
) -> list:
    """Build the ``landed_orders`` rows for one export file from strings or dicts."""
    return [
        (
            name,
            line_no,
            landed_at,
            json.dumps(record) if isinstance(record, dict) else record,
        )
        for line_no, record in enumerate(records, 1)
    ]


def request_body(*prices) -> str:
    """Build a JSON scoring request body for the given prices."""
    data = [[price] for price in prices]
    return json.dumps({"dataframe_split": {"columns": ["avg_price"], "data": data}})


def version(
    model_version, stage, slope=-0.1, intercept=100.0, promoted_at=None, name=None
) -> tuple:
    """Build a model registry row. ``name`` defaults to the served model."""
    metadata = (
        name or "ProductDemandModel",
        model_version,
        stage,
        "LinearRegression",
        "avg_price",
    )
    return *metadata, slope, intercept, 12.5, None, START, promoted_at


def _to_arrow_table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a `TABLE_SCHEMAS` key."""
    if schema in TABLE_SCHEMAS:
        spark_schema = from_arrow_schema(
            pa.schema(TABLE_SCHEMAS[schema]), prefer_timestamp_ntz=True
        )
    else:
        spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(to_arrow_schema(spark_schema), rows), spark_schema
    )


def make_gold_df(spark: SparkSession, points: list[tuple]) -> DataFrame:
    """Create a gold DataFrame with one product per (average price, total quantity) pair."""
    rows = [
        (f"Part {i}", quantity, float(price), 1)
        for i, (price, quantity) in enumerate(points)
    ]
    return frame(spark, GOLD_SCHEMA, rows).coalesce(3)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> str:
    """Write rows for a table in `TABLE_SCHEMAS` to a Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(pa.schema(TABLE_SCHEMAS[table_name]), rows), path)
    return str(path)


def write_dataset(folder: Path, **tables: list[tuple]) -> str:
    """Write a dataset directory and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def read_records(folder: str, table_name: str) -> list[SimpleNamespace]:
    """Read a table's rows from a dataset directory without using Spark."""
    rows = pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    """Group (key, value) pairs into a list of values per key."""
    groups = {}
    for key, value in pairs:
        groups.setdefault(key, []).append(value)
    return groups


class Workspace:
    """A per-test working directory. ``workspace / name`` returns a path inside it."""

    def __init__(self, folder: Path):
        self._folder = folder
        self._deliveries = itertools.count()
        self.inbox = self / "inbox"

    def __truediv__(self, name: str) -> str:
        return str(self._folder / name)

    def table(self, table_name: str, rows: list[tuple]) -> str:
        """Create or overwrite a table defined in `TABLE_SCHEMAS` and return its path."""
        return write_table(self._folder / f"{table_name}.parquet", table_name, rows)

    def deliver(self, table_name: str, rows: list[tuple]) -> None:
        """Atomically add a new Parquet file for the table to the inbox directory."""
        file_name = f"{next(self._deliveries)}.parquet"
        temp_path = write_table(Path(self.inbox, f".{file_name}"), table_name, rows)
        Path(temp_path).rename(Path(self.inbox, file_name))


def run_duckdb_query(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a dataset directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, optionally selecting only ``columns``."""

    def normalize_timestamp(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return _sort_rows(
        [tuple(map(normalize_timestamp, record.values())) for record in records]
    )


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows by non-float scalars first, so floating-point error cannot change the order."""

    def sort_key(row: tuple) -> list:
        exact_keys = [
            (value is None, 0 if isinstance(value, float | list) else value)
            for value in row
        ]
        return exact_keys + [
            (False, value) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_rows_equal(
    df: DataFrame, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has exactly these rows, in any order, with floats within ``tolerance``."""

    def values_match(left, right) -> bool:
        if isinstance(left, tuple | list) and isinstance(right, tuple | list):
            return len(left) == len(right) and all(map(values_match, left, right))
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), (actual[:20], expected[:20])
    for actual_row, expected_row in zip(actual, expected):
        assert values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"


@contextmanager
def started_together(request: pytest.FixtureRequest, test: Callable, prepare: Callable):
    """Run the slow part of each selected case of a parametrized ``test`` in a thread pool.

    Small Spark jobs spend most of their time waiting, so running them concurrently is several
    times faster. ``prepare`` takes a case's parameters and returns the callable to run. Yields a
    dict of futures keyed by test case name.
    """
    cases = [item for item in request.session.items if item.function is test]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            case.name: pool.submit(prepare(**case.callspec.params)) for case in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows read by its Parquet scans."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    scanned_rows = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            scanned_rows += node.longMetric("numOutputRows").value()
        stack += map(node.children().apply, range(node.children().size()))
    return scanned_rows


@contextmanager
def counting_jobs(spark: SparkSession):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group_id)
