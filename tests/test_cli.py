"""Tests for the CLI and the Spark session's shared checkpoint directory."""

from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from orderlake import cli
from orderlake.errors import LocationError
from orderlake.session import materialize, new_scratch_folder
from tests.support import messages, order, collect_sorted_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name, settings: spark)
    return lambda *args: cli.main(args)


def test_arguments_are_parsed_to_parameter_types(tmp_path):
    # The password is a dummy value.
    (tmp_path / "secrets").write_text("--source-options\npassword=a=b\n")
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        ["full-refresh", "jdbc:x", "lake", "2025-07-07T02:00:00+02:00", "--latest-only"]
        + ["--source-options", "user=shop", f"@{tmp_path / 'secrets'}"]
    )
    assert args.run_time == datetime(2025, 7, 7, tzinfo=UTC)
    assert args.latest_only is True
    assert args.source_options == {"user": "shop", "password": "a=b"}
    assert parse_args(["ingest-snapshot", "orders", "bronze"]).run_time is None
    args = parse_args(["build-daily-demand", "orders", "daily", "--days", "2025-01-06"])
    assert args.days == [date(2025, 1, 6)]
    assert (
        parse_args(["query", "train_test_split", "data", "--fraction", "0.5"]).fraction
        == 0.5
    )


@pytest.mark.parametrize("price, status", [(10, 0), (-10, 1)])
def test_jobs_run_end_to_end_and_failed_validation_exits_with_one(
    run, work, price, status
):
    source_path = work.table("source_orders", [order(1, price=price)])
    assert run("ingest-snapshot", source_path, work / "bronze", "2025-07-07") == 0
    assert run("build-silver", work / "bronze", work / "silver") == 0
    assert run("build-gold", work / "silver", work / "gold") == 0
    assert run("validate-gold", work / "gold", work / "report.html") == status
    assert Path(work / "report.html").exists()


def test_missing_input_exits_with_one(run, work, caplog):
    assert run("validate-gold", work / "nowhere", work / "report.html") == 1
    assert "nowhere" in caplog.text


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [
        job for job in cli.JOBS if f"`{job.__name__.replace('_', '-')}`" not in readme
    ] == []


def test_streaming_job_processes_all_available_input(spark, run, work):
    topic_path = work.table("order_changes", messages(["one", "two"]))
    assert run("log-raw-messages", topic_path, work / "log", work / "checkpoint") == 0
    assert collect_sorted_rows(spark.read.parquet(work / "log")) == [("one",), ("two",)]


def test_query_result_is_printed_or_written_to_output(
    spark, run, work, awkward, capsys
):
    assert run("query", "layer_row_counts", awkward) == 0
    assert "bronze" in capsys.readouterr().out
    assert run("query", "gold_preview", awkward, "--output", work / "top") == 0
    assert spark.read.parquet(work / "top").count() == 20


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_folder(spark, "trial").startswith(f"{checkpoint_dir}/trial-")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LocationError):
        new_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "trial"
        )
