"""Tests for training, the model registry, scoring, and the end-to-end pipeline."""

import json
import math
from datetime import datetime
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pytest import approx

from orderlake.errors import QualityGateError, RegistryError, SchemaError, TrainingError
from orderlake.models import evaluation
from orderlake.models.scoring import score_as_of
from orderlake.models.stages import DEMAND_MODEL_NAME, get_promotion_history
from orderlake.operators.silver import conform
from orderlake.plans import backfill, refresh, rollback, scoring, silver, training
from orderlake.plans.refresh import LakePaths, RefreshError
from orderlake.plans.upkeep import read_keyed_table
from orderlake.queries import registry as queries
from orderlake.sources import files
from orderlake.sources.bronze import BronzeReader, read_snapshots, write_snapshot
from orderlake.sources.registry import ModelRegistry
from tests.support import (
    GOLD_SCHEMA,
    START,
    assert_rows_equal,
    counting_jobs,
    day,
    export_lines,
    frame,
    make_gold_df,
    group_by_key,
    order,
    read_records,
    request_body,
    collect_sorted_rows,
    make_snapshot_rows,
    version,
    write_dataset,
)

LINEAR_POINTS = [(50, 95), (100, 90), (500, 50), (800, 20), (900, 10)]
ORDERS = [
    order(price, f"At {price}", quantity, price) for price, quantity in LINEAR_POINTS
]
CONSTANT_MODEL_VERSION = version(2, "Production", 0.0, 7.0, day(3))


def get_version_stages(spark, registry_path: str) -> list[tuple]:
    return collect_sorted_rows(
        ModelRegistry(spark, registry_path).versions(), "model_version", "stage"
    )


def assert_fitted_on_train_rows(products_pdf, prediction_col: str) -> None:
    train_pdf = products_pdf[products_pdf.split == "train"]
    assert (products_pdf.split == "test").sum() == math.ceil(len(products_pdf) / 5)
    coefficients = np.polyfit(train_pdf.avg_price, train_pdf.total_quantity, 1)
    assert products_pdf[prediction_col].tolist() == approx(
        np.polyval(coefficients, products_pdf.avg_price).tolist()
    )


@pytest.mark.parametrize("shop", ["sample_shop", "awkward"])
def test_regression_fit_and_metrics_match_numpy(spark, request, shop):
    dataset_dir = request.getfixturevalue(shop)
    products_pdf = queries.train_register_promote(spark, dataset_dir).toPandas()
    assert_fitted_on_train_rows(products_pdf, "prediction")
    test_pdf = products_pdf[products_pdf.split == "test"]
    mse = ((test_pdf.total_quantity - test_pdf.prediction) ** 2).mean()
    versions = read_records(dataset_dir, "model_versions")
    latest_version = max(
        row.model_version for row in versions if row.model_name == "ProductDemandModel"
    )
    model_metadata = (
        products_pdf[["mse", "r2", "model_version", "stage"]]
        .drop_duplicates()
        .values.tolist()
    )
    r2 = 1 - mse / test_pdf.total_quantity.var(ddof=0)
    assert model_metadata == [
        [approx(mse), approx(r2), latest_version + 1, "Production"]
    ]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(82, 80.0), (68, 70.0)], (4.0, 45 / 49)),
        ([(5, 5.0)], (0.0, 0.0)),
        ([(5, 5.0), (5, 5.0)], (0.0, 1.0)),
        ([(5, 4.0), (5, 6.0)], (1.0, 0.0)),
        ([], (None, None)),
    ],
)
def test_metrics_handle_small_samples_and_constant_labels(spark, pairs, expected):
    predictions_df = frame(spark, "total_quantity bigint, prediction double", pairs)
    assert_rows_equal(evaluation.compute_regression_metrics(predictions_df), [expected])


@pytest.mark.parametrize(
    "points", [[], [(1, 1)], [(1, 1), (2, None)], [(1, 1), (math.nan, 2)]]
)
def test_training_rejects_insufficient_or_incomplete_gold(spark, points):
    with pytest.raises(TrainingError):
        evaluation.fit_with_holdout(make_gold_df(spark, points))


def test_rejects_gold_with_missing_label_or_non_numeric_feature(spark, work):
    with pytest.raises(SchemaError):
        evaluation.fit_with_holdout(
            make_gold_df(spark, LINEAR_POINTS).drop("total_quantity")
        )
    frame(spark, GOLD_SCHEMA.replace("double", "string"), []).write.parquet(
        work / "gold"
    )
    registry_path = work.table("model_versions", [version(1, "Production")])
    with pytest.raises(SchemaError):
        scoring.score_gold(spark, work / "gold", registry_path, work / "forecasts")


def test_each_training_run_registers_one_version_and_archives_previous(spark, work):
    make_gold_df(spark, LINEAR_POINTS).write.parquet(work / "gold")
    for run_id in (None, "nightly", "nightly"):
        training.train_and_promote(
            spark, work / "gold", work / "registry", run_id=run_id
        )
    assert get_version_stages(spark, work / "registry") == [
        (1, "Archived"),
        (2, "Production"),
    ]

    record = (
        read_keyed_table(spark, work / "registry").where("model_version = 2").first()
    )
    assert (record.model_type, record.mse, record.r2) == (
        "LinearRegression",
        approx(0),
        0,
    )
    assert record.promoted_at >= record.created_at
    assert json.loads(record.signature)["inputs"] == [
        {"name": "avg_price", "type": "double"}
    ]
    forecasts_df = scoring.score_prices(spark, work / "registry", prices=[50, 2000])
    assert_rows_equal(forecasts_df, [(50.0, 95.0, 2), (2000.0, -100.0, 2)])


def test_promotion_requires_candidate_and_can_be_rolled_back(spark, work):
    export_path = work.table(
        "model_versions", [version(1, "None"), version(2, "Staging")]
    )
    ModelRegistry(spark, work / "registry").start_from(export_path)
    with pytest.raises(RegistryError):
        scoring.score_prices(spark, work / "registry")
    assert training.promote_version(spark, work / "registry") == 1
    for invalid_kwargs in (
        {},
        {"version": 3},
        {"model_name": "productdemandmodel", "version": 1},
    ):
        with pytest.raises(RegistryError):
            training.promote_version(spark, work / "registry", **invalid_kwargs)
    for model_version in (2, 1):
        training.promote_version(spark, work / "registry", version=model_version)
    assert get_version_stages(spark, work / "registry") == [
        (1, "Production"),
        (2, "Archived"),
    ]


def test_full_refresh_builds_gold_from_existing_and_new_snapshots(spark, sample_shop):
    result_df = queries.full_refresh_run(spark, sample_shop)
    bronze_rows = read_records(sample_shop, "order_snapshots") + read_records(
        sample_shop, "source_orders"
    )
    expected = [
        (
            name,
            sum(r.quantity for r in rows),
            fmean(r.price for r in rows),
            len(rows),
            True,
        )
        for name, rows in group_by_key(
            (row.product_name, row) for row in bronze_rows
        ).items()
    ]
    assert_rows_equal(result_df.select(result_df.columns[:5]), expected)
    assert_fitted_on_train_rows(result_df.toPandas(), "forecast")


@pytest.mark.parametrize("price, passed", [(100000.01, False), (100000, True)])
def test_returns_gold_with_null_model_columns_when_no_model_is_trained(
    spark, tmp_path, price, passed
):
    dataset_dir = write_dataset(tmp_path, source_orders=[order(1, price=price)])
    expected = [("Lamp", 1, price, 1, passed, None, None, None)]
    assert collect_sorted_rows(queries.full_refresh_run(spark, dataset_dir)) == expected


def test_quality_gate_failure_stops_pipeline_without_writing_registry(spark, work):
    source_path = work.table("source_orders", [*ORDERS, order(1, price=-1)])
    with pytest.raises(RefreshError) as exc_info:
        refresh.full_refresh(spark, source_path, work / "lake", START)
    lake = LakePaths(work / "lake", START)
    assert isinstance(exc_info.value.__cause__, QualityGateError)
    statuses = [outcome.status for outcome in exc_info.value.outcomes]
    assert statuses == ["done"] * 3 + ["failed"] + ["skipped"] * 3
    assert "Found 1 invalid prices!" in Path(lake.quality_report).read_text()
    assert not Path(lake.registry).exists()


def test_run_interrupted_after_each_step_writes_one_snapshot_and_version(
    spark, work, monkeypatch
):
    source_path = work.table("source_orders", ORDERS)
    lake = LakePaths(work / "lake", START)
    write_text = files.write_text
    interrupted_paths = set()

    def interrupt_before_completion_marker(session, location, text=""):
        if "/finished/" in location and location not in interrupted_paths:
            interrupted_paths.add(location)
            raise KeyboardInterrupt
        write_text(session, location, text)

    monkeypatch.setattr(files, "write_text", interrupt_before_completion_marker)
    for _ in range(7):
        with pytest.raises(KeyboardInterrupt):
            refresh.full_refresh(spark, source_path, work / "lake", START)
    steps_df = refresh.full_refresh(spark, source_path, work / "lake", START)
    monkeypatch.undo()

    expected_counts = (5, 5, 5, None, None, None, 3)
    assert [row[2:] for row in collect_sorted_rows(steps_df)] == [
        ("done", count) for count in expected_counts
    ]
    assert read_snapshots(spark, lake.snapshots).count() == len(ORDERS)
    assert get_version_stages(spark, lake.registry) == [(1, "Production")]
    expected_forecasts = [(50.0, 95.0, 1), (100.0, 90.0, 1), (500.0, 50.0, 1)]
    assert_rows_equal(spark.read.parquet(lake.trial_forecasts), expected_forecasts)

    next_steps_df = refresh.full_refresh(spark, source_path, work / "lake", day(1))
    assert [row[3] for row in collect_sorted_rows(next_steps_df)][:3] == [5, 10, 5]
    assert get_version_stages(spark, lake.registry) == [
        (1, "Archived"),
        (2, "Production"),
    ]


def test_refresh_from_valid_exports_promotes_model(spark, work):
    records = [
        {"product_name": str(p), "price": p, "quantity": q} for p, q in LINEAR_POINTS
    ]
    exports_path = work.table("landed_orders", export_lines([*records, None]))
    steps_df = refresh.refresh_from_exports(spark, exports_path, work / "lake", START)
    assert [row[2:] for row in collect_sorted_rows(steps_df)] == [
        ("done", n) for n in (6, 5, 5, None, None, None)
    ]
    assert get_version_stages(spark, LakePaths(work / "lake", START).registry) == [
        (1, "Production")
    ]


def die(*arguments, **options):
    raise KeyboardInterrupt


def test_resumed_run_does_not_train_on_gold_from_another_run(spark, work, monkeypatch):
    def run_refresh(orders: list[tuple], run_time, **options):
        source_path = work.table("source_orders", orders)
        return refresh.full_refresh(
            spark, source_path, work / "lake", run_time, **options
        )

    def run_until(step: str) -> None:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(refresh, step, die)
            run_refresh(ORDERS, START)

    run_until("train_and_register")
    with pytest.raises(RefreshError):
        run_refresh([*ORDERS, order(1, "Refund", price=-500)], day(1))
    run_until("product_stats")
    with pytest.raises(RefreshError) as exc_info:
        run_refresh([], START)
    assert isinstance(exc_info.value.__cause__, QualityGateError)
    assert [outcome.row_count for outcome in exc_info.value.outcomes[:3]] == [5, 11, 6]
    assert not Path(LakePaths(work / "lake").registry).exists()


def test_full_refresh_limits_job_count_and_shares_no_steps_with_export_refresh(
    spark, work, caplog
):
    with counting_jobs(spark) as jobs, caplog.at_level("INFO", "orderlake"):
        refresh.full_refresh(
            spark, work.table("source_orders", ORDERS), work / "lake", START
        )
    assert len(jobs) <= 30
    assert (
        caplog.text.count("Row(order_id=")
        == caplog.text.count("Row(product_name=")
        == 5
    )

    records = [
        {"product_name": str(p), "price": p, "quantity": q}
        for p, q in LINEAR_POINTS[:3]
    ]
    exports_path = work.table("landed_orders", export_lines(records))
    steps_df = refresh.refresh_from_exports(spark, exports_path, work / "lake", START)
    assert [row[3] for row in collect_sorted_rows(steps_df)][:3] == [3, 3, 3]
    assert get_version_stages(spark, LakePaths(work / "lake").registry) == [
        (1, "Archived"),
        (2, "Production"),
    ]


def test_backfill_records_failed_runs_and_resumes_idempotently(
    spark, work, monkeypatch
):
    snapshots = [ORDERS[:1], ORDERS[:2], [order(9, price=-30)], [order(9, price=50)]]
    rows = [
        row
        for day_offset, orders in enumerate(snapshots)
        for row in make_snapshot_rows(day(day_offset), orders)
    ]
    paths = work.table("order_snapshots", rows), work / "lake"
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh, "score_prices", die)
        backfill.backfill_runs(spark, *paths)
    for _ in range(2):
        assert collect_sorted_rows(backfill.backfill_runs(spark, *paths)) == [
            (day(0), 1, 1, 1, 0, "training_failed", None),
            (day(1), 2, 3, 2, 0, "promoted", 1),
            (day(2), 1, 4, 3, 1, "gate_failed", 1),
            (day(3), 1, 5, 3, 0, "promoted", 2),
        ]
    failed_run_paths = LakePaths(work / "lake", day(2))
    assert (
        "Found 1 invalid prices!" in Path(failed_run_paths.quality_report).read_text()
    )
    assert get_version_stages(spark, failed_run_paths.registry) == [
        (1, "Archived"),
        (2, "Production"),
    ]


def test_backfill_conforms_each_snapshot_once_and_preserves_edge_case_rows(
    spark, work, monkeypatch
):
    conformed_counts = []

    def count_and_conform(orders_df):
        conformed_counts.append(orders_df.count())
        return conform(orders_df)

    monkeypatch.setattr(silver, "conform", count_and_conform)
    rows = [
        *make_snapshot_rows(day(0), [order(1), order(1)]),
        *make_snapshot_rows(
            day(1), [order(1), order(2, "", quantity=2**40, date=None)]
        ),
        (None, None, None, None, None, None, day(1)),
        *make_snapshot_rows(day(2), [order(1)]),
    ]
    snapshots_path = work.table("order_snapshots", rows)
    lake = LakePaths(work / "lake")
    history_df = backfill.backfill_runs(spark, snapshots_path, work / "lake")
    counts = collect_sorted_rows(
        history_df, "run_at", "ingested_rows", "silver_rows", "gold_rows"
    )
    assert counts == [(day(0), 2, 2, 1), (day(1), 3, 5, 3), (day(2), 1, 6, 3)]
    assert_rows_equal(
        spark.read.parquet(lake.silver),
        collect_sorted_rows(conform(read_snapshots(spark, snapshots_path))),
    )
    assert conformed_counts == [2, 3, 1]


def test_incremental_silver_rebuilds_after_silver_or_snapshot_overwrite(spark, work):
    silver_table = silver.IncrementalSilverTable(spark, work / "silver")

    def ingest_and_get_ids(snapshot_time: datetime, *order_ids: int) -> list[int]:
        write_snapshot(
            frame(spark, "source_orders", [*map(order, order_ids)]),
            work / "bronze",
            snapshot_time,
        )
        row_count = silver_table.update(BronzeReader(spark, work / "bronze"))
        silver_rows = collect_sorted_rows(
            spark.read.parquet(work / "silver"), "order_id"
        )
        assert row_count == len(silver_rows)
        return [order_id for (order_id,) in silver_rows]

    assert ingest_and_get_ids(day(1), 1) == [1]
    assert ingest_and_get_ids(day(0), 1, 2) == [1, 1, 2]
    assert ingest_and_get_ids(day(2)) == [1, 1, 2]
    assert ingest_and_get_ids(day(0), 3) == [1, 3]
    silver.build_silver(spark, work / "bronze", work / "silver", latest_only=True)
    assert ingest_and_get_ids(day(3), 4) == [1, 3, 4]


def test_promotes_candidate_only_if_better_or_no_production_version(spark, work):
    make_gold_df(spark, LINEAR_POINTS).write.parquet(work / "gold")
    improved_versions = [
        version(1, "Production", 0.0),
        version(2, "Production", 0.0),
        version(3, "None"),
    ]
    degraded_versions = [
        version(11, "Production", name="Kept"),
        version(12, "None", 0.0, name="Kept"),
    ]
    export_path = work.table(
        "model_versions",
        [*improved_versions, *degraded_versions, version(21, "None", name="First")],
    )
    ModelRegistry(spark, work / "registry").start_from(export_path)
    training.promote_if_better(spark, work / "gold", work / "registry")
    expected_stages = [
        "Archived",
        "Archived",
        "Production",
        "Production",
        "None",
        "Production",
    ]
    assert get_version_stages(spark, work / "registry") == list(
        zip((1, 2, 3, 11, 12, 21), expected_stages)
    )


def test_repromoting_archived_version_preserves_historical_predictions(spark, work):
    deployed_versions = [
        version(1, "Archived", promoted_at=day(1)),
        CONSTANT_MODEL_VERSION,
    ]
    registry = ModelRegistry(spark, work / "registry")
    registry.start_from(work.table("model_versions", deployed_versions)).promote(
        DEMAND_MODEL_NAME, 1
    )
    request_times = [day(0), day(2), day(4), datetime(2999, 1, 1)]
    prices_df = frame(
        spark,
        "received_at timestamp, avg_price double",
        [(t, 10.0) for t in request_times],
    )
    scored_df = score_as_of(
        prices_df, get_promotion_history(registry.versions(), DEMAND_MODEL_NAME)
    )
    assert [row[-2:] for row in collect_sorted_rows(scored_df)] == [
        (None, None),
        (1, 99.0),
        (2, 7.0),
        (1, 99.0),
    ]


def test_rollback_corrects_forecasts_and_is_idempotent(spark, work):
    deployed_versions = [
        version(4, "Archived", promoted_at=day(1)),
        CONSTANT_MODEL_VERSION,
    ]
    registry = ModelRegistry(spark, work / "registry")
    registry.start_from(
        work.table("model_versions", [*deployed_versions, version(5, "Production")])
    )
    request_log = [(n, day(n), None, request_body(10 * n, 0)) for n in (0, 3, 3, 5)]
    paths = (
        work / "registry",
        work.table("score_requests", request_log),
        work / "corrections",
    )
    with pytest.raises(RegistryError):
        rollback.roll_back(spark, *paths, day(3))

    registry_states = []
    for _ in range(2):
        assert collect_sorted_rows(rollback.roll_back(spark, *paths, day(5))) == [
            (1, 4, day(1), day(3), "Production", 0, None, None),
            (2, 2, day(3), day(5), "Archived", 2, 7.0, 98.5),
            (3, 4, day(5), None, "Production", 2, 97.5, None),
        ]
        registry_states.append(collect_sorted_rows(registry.versions()))
    assert registry_states[0] == registry_states[1]
    assert get_version_stages(spark, paths[0]) == [
        (2, "Archived"),
        (4, "Production"),
        (5, "Archived"),
    ]
    corrections_df = spark.read.parquet(work / "corrections")
    actual = collect_sorted_rows(
        corrections_df, "request_id", "row_no", "forecast", "corrected_forecast"
    )
    assert actual == [(3, 1, 7.0, 97.0), (3, 2, 7.0, 100.0)]
