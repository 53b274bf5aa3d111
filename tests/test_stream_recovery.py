"""Check that streaming results match batch results despite micro-batch splits and failures."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from orderlake import schemas
from orderlake.queries import sql
from orderlake.sources import files
from orderlake.sources.layers import (
    daily_quality,
    gold_totals,
    hourly_demand,
    silver_of_changes,
)
from orderlake.sources.tables import read_if_present
from orderlake.streaming import exports, layers, logs, monitors, scoring
from tests import awkward_shop
from tests.support import (
    Workspace,
    assert_rows_equal,
    read_records,
    run_duckdb_query,
    started_together,
)

ONE_FILE_PER_BATCH = {"maxFilesPerTrigger": "1"}

# Query name -> (source table, streaming job, job paths, result reader).
STREAMS = {
    "stream_changes_to_bronze": (
        "order_changes",
        logs.log_raw_messages,
        ["result"],
        lambda spark, work: read_if_present(spark, work / "result", schemas.BRONZE_LOG),
    ),
    "stream_insert_feed": (
        "order_changes",
        logs.log_inserts,
        ["result"],
        lambda spark, work: read_if_present(
            spark, work / "result", logs.INSERT_FEED_SCHEMA
        ),
    ),
    "stream_change_dedup": (
        "order_changes",
        logs.log_changes,
        ["result"],
        lambda spark, work: read_if_present(
            spark, work / "result", logs.CHANGE_LOG_SCHEMA
        ),
    ),
    "stream_changes_to_silver": (
        "order_changes",
        layers.maintain_silver,
        ["result"],
        lambda spark, work: silver_of_changes(spark, work / "result")
        .current()
        .drop("op", "lsn"),
    ),
    "stream_gold_product_stats": (
        "order_changes",
        layers.maintain_gold,
        ["silver", "result"],
        lambda spark, work: gold_totals(spark, work / "result").current(),
    ),
    "stream_demand_refit": (
        "order_changes",
        layers.maintain_demand_line,
        ["silver", "gold", "result"],
        lambda spark, work: layers.read_latest_fit(spark, work / "result"),
    ),
    "stream_hourly_demand": (
        "order_changes",
        monitors.track_hourly_demand,
        ["result"],
        lambda spark, work: hourly_demand(spark, work / "result").current(),
    ),
    "stream_quality_monitor": (
        "order_changes",
        monitors.monitor_quality,
        ["result", "dead_letters"],
        lambda spark, work: daily_quality(spark, work / "result").current(),
    ),
    "stream_landed_files": (
        "landed_orders",
        exports.route_exports,
        ["silver", "refused"],
        lambda spark, work: exports.read_file_outcomes(
            spark, work / "silver", work / "refused"
        ),
    ),
    "stream_score_requests": (
        "score_requests",
        scoring.answer_requests,
        ["model_versions.parquet", "result"],
        lambda spark, work: scoring.read_responses(spark, work / "result"),
    ),
}


class FaultInjector:
    """Fail a job after its first write to each directory or commit marker under an `armed` path."""

    def __init__(self):
        self.armed = set()
        self.struck = set()

    def wrap(self, write_func):
        def write_then_fail(obj, path, *args, **kwargs):
            write_func(obj, path, *args, **kwargs)
            if path.startswith(tuple(self.armed)) and path not in self.struck:
                self.struck.add(path)
                raise ConnectionError("injected failure")

        return write_then_fail


def run_with_failures(
    spark, name: str, folder: str, work: Workspace, saboteur: FaultInjector
) -> int:
    """Stream the source table in five batches, verify the result, and return the failure count."""
    table, job, relative_paths, read_result = STREAMS[name]
    work.table("model_versions", awkward_shop.versions())
    rows = [tuple(vars(row).values()) for row in read_records(folder, table)]
    random.Random(4).shuffle(rows)

    def run_stream(*batches: list[tuple]) -> bool:
        for batch in batches:
            work.deliver(table, batch)
        paths = [
            work / relative_path for relative_path in (*relative_paths, "checkpoint")
        ]
        try:
            job(
                spark, work.inbox, *paths, source_options=ONE_FILE_PER_BATCH
            ).awaitTermination()
        except StreamingQueryException as error:
            assert "injected failure" in str(error)
            return False
        return True

    assert run_stream(rows[0::4])
    work.deliver(table, rows[1::4])
    saboteur.armed.add(work / "")
    failure_count = next(attempt for attempt in range(10) if run_stream())
    saboteur.armed.remove(work / "")
    assert run_stream(rows[2::4], [], rows[3::4])
    assert run_stream()
    assert_rows_equal(
        read_result(spark, work), run_duckdb_query(folder, sql.load_statement(name))[1]
    )
    return failure_count


@pytest.fixture(scope="module")
def trials(request, spark, awkward, tmp_path_factory):
    injector = FaultInjector()

    def make_task(name: str):
        work = Workspace(tmp_path_factory.mktemp(name))
        return partial(run_with_failures, spark, name, awkward, work, injector)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            DataFrameWriter, "parquet", injector.wrap(DataFrameWriter.parquet)
        )
        monkeypatch.setattr(files, "write_text", injector.wrap(files.write_text))
        with started_together(
            request, test_failures_leave_the_same_result, make_task
        ) as futures:
            yield futures


@pytest.mark.parametrize("name", STREAMS)
def test_failures_leave_the_same_result(request, trials, name):
    failure_count = trials[request.node.name].result()
    uses_builtin_sink = name in ("stream_changes_to_bronze", "stream_insert_feed")
    assert failure_count >= 2 or uses_builtin_sink
