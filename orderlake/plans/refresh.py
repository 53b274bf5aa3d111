"""End-to-end batch pipeline, from raw orders to a promoted model, run as one application.

Steps exchange data only through storage, and a failed step stops all downstream steps. A run is
identified by its pipeline and run time. Restarting a run resumes after its last completed step.

All runs share one silver and one gold table, so a run claims them before writing. If another run
has claimed them in the meantime, a resumed run rebuilds them. The quality gate always runs before
training in the same attempt. Only one run may be active at a time.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.errors import OrderLakeError
from orderlake.functions.times import format_path_timestamp
from orderlake.models.stages import DEMAND_MODEL_NAME
from orderlake.operators.gold import product_stats
from orderlake.plans.exports import load_exports
from orderlake.plans.scoring import score_prices
from orderlake.plans.silver import silver_rows
from orderlake.plans.training import train_and_register
from orderlake.plans.validation import validate_gold
from orderlake.sources import files
from orderlake.sources.bronze import BronzeReader, write_snapshot
from orderlake.sources.database import read_source
from orderlake.sources.registry import ModelRegistry
from orderlake.sources.tables import (
    read_landed_lines,
    read_table,
    replace_and_count,
    replace_table,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

DONE, FAILED, SKIPPED = "done", "failed", "skipped"
SNAPSHOT_CHAIN, EXPORT_CHAIN = "snapshots", "exports"

_GATE, _TRAINING = "validate", "train"
_SHARED_TABLE_STEPS = ("silver", "gold", _GATE, _TRAINING)


class LakePaths:
    """Paths of the pipeline's tables and one run's artifacts under a root directory."""

    def __init__(
        self, root: str, run_time: datetime | None = None, chain: str = SNAPSHOT_CHAIN
    ):
        self.run_time = run_time or datetime.now(UTC)
        self.run_id = f"{format_path_timestamp(self.run_time)}-{chain}"
        self.snapshots = f"{root}/bronze/snapshots"
        self.export_lines = (
            f"{root}/bronze/export_lines/{format_path_timestamp(self.run_time)}"
        )
        self.silver = f"{root}/silver/orders"
        self.corrupt_lines = f"{root}/silver/corrupt_lines"
        self.gold = f"{root}/gold/product_stats"
        self.registry = f"{root}/registry"
        self.history = f"{root}/run_history"
        self.claims = f"{root}/claims"
        self.run = f"{root}/runs/{self.run_id}"
        self.finished = f"{self.run}/finished"
        self.quality_report = f"{self.run}/quality.html"
        self.predictions = f"{self.run}/predictions"
        self.trial_forecasts = f"{self.run}/trial_forecasts"


class Step(NamedTuple):
    """A pipeline step. ``run`` returns the number of rows stored, or None if not applicable."""

    name: str
    run: Callable[[], int | None]


@dataclass
class StepOutcome:
    """The status and row count of a pipeline step."""

    step_no: int
    step_name: str
    status: str = SKIPPED
    row_count: int | None = None


class RefreshError(OrderLakeError):
    """Raised from a failed step's exception. ``outcomes`` holds the status of every step."""

    def __init__(self, message: str, outcomes: Sequence[StepOutcome]):
        super().__init__(message)
        self.outcomes = outcomes


def full_refresh(
    spark: SparkSession,
    source: str,
    root: str,
    run_time: datetime | None = None,
    *,
    source_options: Mapping[str, str] | None = None,
    earlier_bronze: Sequence[str] = (),
    latest_only: bool = False,
    silver_format: str = "parquet",
) -> DataFrame:
    """Snapshot the source, rebuild silver and gold, validate, train, promote, and score samples.

    ``run_time`` defaults to now. Pass it explicitly to make the run resumable. ``earlier_bronze``
    lists additional snapshot locations, which are read in place.
    """
    outcomes = run_snapshot_pipeline(
        spark,
        lambda: read_source(spark, source, source_options),
        LakePaths(root, run_time),
        earlier_bronze=earlier_bronze,
        latest_only=latest_only,
        silver_format=silver_format,
    )
    return outcomes_to_dataframe(spark, outcomes)


def run_snapshot_pipeline(
    spark: SparkSession,
    read_orders: Callable[[], DataFrame],
    lake: LakePaths,
    *,
    earlier_bronze: Sequence[str] = (),
    latest_only: bool = False,
    silver_format: str = "parquet",
    store_silver: Callable[[BronzeReader], int] | None = None,
) -> list[StepOutcome]:
    """Run the `full_refresh` pipeline on orders from any source.

    Silver is overwritten, unless ``store_silver`` is provided to write it and return its row count.
    """

    def ingest_bronze() -> int:
        return write_snapshot(read_orders(), lake.snapshots, lake.run_time)

    def build_silver() -> int:
        locations = [*earlier_bronze]
        if not locations or files.exists(spark, lake.snapshots):
            locations.append(lake.snapshots)
        files.require_disjoint_paths(spark, lake.silver, *locations)
        bronze_reader = BronzeReader(spark, *locations)
        if store_silver:
            return store_silver(bronze_reader)
        return replace_and_count(
            silver_rows(bronze_reader, latest_only), lake.silver, silver_format
        )

    def score_sample_prices() -> int:
        forecasts_df = score_prices(spark, lake.registry)
        forecasts = replace_table(forecasts_df, lake.trial_forecasts).collect()
        for price, forecast, version in forecasts:
            log.info(
                "Version %d forecasts %.2f units at a price of %g.",
                version,
                forecast,
                price,
            )
        return len(forecasts)

    steps = [
        Step("bronze", ingest_bronze),
        Step("silver", build_silver),
        *_build_post_silver_steps(spark, lake, silver_format),
        Step("score", score_sample_prices),
    ]
    return _run_steps(spark, lake, steps)


def refresh_from_exports(
    spark: SparkSession, lines: str, root: str, run_time: datetime | None = None
) -> DataFrame:
    """Run the pipeline on raw JSON exports: bronze, silver, gold, validate, train and promote."""
    lake = LakePaths(root, run_time, EXPORT_CHAIN)

    def ingest_bronze() -> int:
        files.require_disjoint_paths(spark, lake.export_lines, lines)
        return replace_and_count(read_landed_lines(spark, lines), lake.export_lines)

    def build_silver() -> int:
        return load_exports(
            spark, lake.export_lines, lake.silver, lake.corrupt_lines
        ).count()

    steps = [
        Step("bronze", ingest_bronze),
        Step("silver", build_silver),
        *_build_post_silver_steps(spark, lake),
    ]
    return outcomes_to_dataframe(spark, _run_steps(spark, lake, steps))


def outcomes_to_dataframe(
    spark: SparkSession, outcomes: Sequence[StepOutcome]
) -> DataFrame:
    """Convert a run's outcomes to a DataFrame with one row per step."""
    schema = "step_no int, step_name string, status string, row_count bigint"
    return create_small_dataframe(
        spark, [asdict(outcome) for outcome in outcomes], schema
    )


def _build_post_silver_steps(
    spark: SparkSession, lake: LakePaths, silver_format: str = "parquet"
) -> list[Step]:
    registry, version = ModelRegistry(spark, lake.registry), None

    def build_gold() -> int:
        schema = schemas.SILVER_ORDERS if silver_format == "parquet" else None
        orders_df = read_table(spark, lake.silver, schema, silver_format)
        _log_preview("silver", orders_df, 5)
        row_count = replace_and_count(product_stats(orders_df), lake.gold)
        _log_preview("gold", read_table(spark, lake.gold, schemas.GOLD), 20)
        return row_count

    def validate() -> None:
        validate_gold(spark, lake.gold, lake.quality_report)

    def train() -> None:
        nonlocal version
        products_df = read_table(spark, lake.gold, schemas.GOLD)
        fit, version = train_and_register(products_df, registry, run_id=lake.run_id)
        replace_table(fit.products, lake.predictions)

    def promote() -> None:
        registry.serve(
            DEMAND_MODEL_NAME,
            version or registry.version_of_run(DEMAND_MODEL_NAME, lake.run_id),
        )

    return [
        Step("gold", build_gold),
        Step(_GATE, validate),
        Step(_TRAINING, train),
        Step("promote", promote),
    ]


def _log_preview(layer: str, df: DataFrame, count: int) -> None:
    log.info("The first rows of %s:\n%s", layer, "\n".join(map(str, df.take(count))))


def _run_steps(
    spark: SparkSession, lake: LakePaths, steps: Sequence[Step]
) -> list[StepOutcome]:
    outcomes = [
        StepOutcome(step_no, step.name) for step_no, step in enumerate(steps, start=1)
    ]
    claim_id, completed_steps = _claim_or_resume_run(spark, lake)
    for step, outcome in zip(steps, outcomes):
        if step.name in completed_steps:
            outcome.row_count = completed_steps[step.name]
            log.info("Step %s of run %s was finished earlier.", step.name, lake.run_id)
        else:
            try:
                outcome.row_count = step.run()
            except Exception as error:
                outcome.status = FAILED
                raise RefreshError(
                    f"Step {step.name} failed: {error}", outcomes
                ) from error
            marker = f"{claim_id}={step.name}={json.dumps(outcome.row_count)}"
            files.write_text(spark, f"{lake.finished}/{marker}")
            log.info("Step %s of run %s is done.", step.name, lake.run_id)
        outcome.status = DONE
    return outcomes


def _claim_or_resume_run(
    spark: SparkSession, lake: LakePaths
) -> tuple[str, dict[str, int | None]]:
    """Return the run's claim ID for silver and gold, and the row counts of the steps it can skip.

    Claims are empty marker files named NUMBER=RUN, and step completion markers are named
    CLAIM=STEP=ROWS. All state is in the file name, so neither can be partially written.
    """

    def read_markers(directory: str) -> list[list[str]]:
        return sorted(
            name.split("=") for name in files.list_names(spark, directory, "[0-9]*=*")
        )

    claim_id, owner_run_id = max(read_markers(lake.claims), default=["0", None])
    markers = read_markers(lake.finished)
    if not any(step == _TRAINING for _, step, _ in markers):
        if owner_run_id != lake.run_id:
            claim_id = f"{int(claim_id) + 1:09d}"
            files.write_text(spark, f"{lake.claims}/{claim_id}={lake.run_id}")
        markers = [
            (marker_claim_id, step, row_count)
            for marker_claim_id, step, row_count in markers
            if step not in _SHARED_TABLE_STEPS
            or (marker_claim_id == claim_id and step != _GATE)
        ]
    return claim_id, {step: json.loads(row_count) for _, step, row_count in markers}
