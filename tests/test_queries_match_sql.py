"""Check each query's output schema and compare exact queries with their reference SQL."""

from configparser import ConfigParser
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from orderlake.queries import sql
from orderlake.queries.catalog import QUERIES
from tests.support import assert_rows_equal, run_duckdb_query, started_together

QUERY_CONTRACTS = ConfigParser()
QUERY_CONTRACTS.read(Path(__file__).with_name("result_columns.ini"), "utf-8")


def run_and_check_columns(spark, name: str, folder: str) -> DataFrame:
    result_df = QUERIES[name](spark, folder)
    assert ", ".join(map(" ".join, result_df.dtypes)) == QUERY_CONTRACTS["columns"][
        name
    ].replace("\n", " ")
    return result_df


def compare(spark, name: str, folder: str, may_be_empty: bool) -> None:
    expected_columns, expected_rows = run_duckdb_query(folder, sql.load_statement(name))
    result_df = run_and_check_columns(spark, name, folder)
    assert result_df.columns == expected_columns
    assert expected_rows or may_be_empty
    assert_rows_equal(result_df, expected_rows)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    def make_task(name: str, shop: str):
        return partial(
            compare, spark, name, request.getfixturevalue(shop), shop == "empty_shop"
        )

    with started_together(
        request, test_query_matches_its_statement, make_task
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", sql.list_sql_queries())
@pytest.mark.parametrize("shop", ["sample_shop", "awkward", "empty_shop"])
def test_query_matches_its_statement(request, comparisons, name, shop):
    comparisons[request.node.name].result()


@pytest.fixture(scope="module")
def inexact_runs(request, spark, awkward):
    def make_task(name: str):
        return partial(run_and_check_columns, spark, name, awkward)

    with started_together(
        request, test_any_other_query_has_its_columns, make_task
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - sql.list_sql_queries()))
def test_any_other_query_has_its_columns(request, inexact_runs, name):
    inexact_runs[request.node.name].result()


@pytest.mark.parametrize(
    "wrong", [[(0, 0.5)] * 2, [(1, 0.5)], [(0, 0.50001)], [(0, None)], []]
)
def test_assert_rows_equal_raises_on_mismatch(spark, wrong):
    with pytest.raises(AssertionError):
        assert_rows_equal(spark.range(1).selectExpr("id", "0.5d"), wrong)
