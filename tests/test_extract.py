"""Tests for range-partitioned reads of the source table, from files and over JDBC."""

import uuid
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError

from orderlake.plans.bronze import ingest_snapshot
from orderlake.queries.bronze import source_range_extract
from orderlake.queries.dataset import Dataset
from orderlake.sources.database import open_source, read_in_ranges
from tests.support import START, day, frame, order, collect_sorted_rows

IDS = [-(2**63), -7, *range(1, 400), *range(5 * 10**9, 5 * 10**9 + 400), 2**63 - 1]
ORDERS = [
    order(n, f"Pärt {n % 7}", n % 5, n % 1000 / 8, day(n % 50) if n % 9 else None)
    for n in IDS
]


def create_derby_database(spark, orders: list[tuple]) -> str:
    """Load orders into an in-memory Derby database and return its JDBC URL.

    The database is embedded in Spark's JVM, so it needs no server or port.
    """
    url = f"jdbc:derby:memory:shop{uuid.uuid4().hex};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().execute(
        "CREATE TABLE orders (order_id BIGINT PRIMARY KEY, customer_name VARCHAR(255), "
        "product_name VARCHAR(255), quantity INT, price DECIMAL(10, 2), order_date TIMESTAMP)"
    )
    connection.close()
    frame(spark, "source_orders", orders).coalesce(1).write.jdbc(
        url, "orders", mode="append"
    )
    return url


@pytest.fixture(scope="module", autouse=True)
def database_log(spark, tmp_path_factory):
    log_path = tmp_path_factory.mktemp("database") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))


def assert_balanced_ranges(rows: list[tuple], num_ranges: int) -> None:
    range_ids = [row[-1] for row in rows]
    assert range_ids == sorted(range_ids)
    assert set(range_ids) <= set(range(num_ranges))
    assert max(Counter(range_ids).values(), default=0) <= 2 * len(rows) / num_ranges


@pytest.mark.parametrize("shop", ["sample_shop", "awkward", "empty_shop"])
@pytest.mark.parametrize("ranges", [1, 16])
def test_file_ranges_contain_each_order_exactly_once(spark, request, shop, ranges):
    dataset_dir = request.getfixturevalue(shop)
    rows = collect_sorted_rows(source_range_extract(spark, dataset_dir, ranges))
    assert [row[:-1] for row in rows] == collect_sorted_rows(
        Dataset(spark, dataset_dir).orders()
    )
    assert_balanced_ranges(rows, ranges)


def test_jdbc_ranges_are_balanced_despite_key_gaps(spark):
    extract_df = read_in_ranges(spark, create_derby_database(spark, ORDERS), ranges=8)
    rows = collect_sorted_rows(extract_df)
    assert [row[:-1] for row in rows] == ORDERS
    assert extract_df.rdd.getNumPartitions() == 8
    assert_balanced_ranges(rows, 8)


@pytest.mark.parametrize("orders", [ORDERS, []])
def test_ingests_jdbc_table(spark, tmp_path, orders):
    url = create_derby_database(spark, orders)
    bronze_dir = tmp_path / "bronze"
    assert ingest_snapshot(spark, url, str(bronze_dir), START) == len(orders)
    assert bronze_dir.exists() == bool(orders)


def test_extract_propagates_database_error(spark):
    with pytest.raises(Py4JJavaError, match="does not exist"):
        read_in_ranges(spark, create_derby_database(spark, []), {"dbtable": "missing"})


def test_source_repr_omits_credentials(spark):
    # The URL and password are dummy values.
    source = open_source(
        spark, "jdbc:example://host?password=sesame", {"password": "sesame"}
    )
    assert "sesame" not in repr(source)
