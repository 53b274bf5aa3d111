"""Command-line interface generated from job and query signatures. Exits with 1 on failure."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.errors import OrderLakeError
from orderlake.plans import (
    audit,
    backfill,
    bronze,
    exports,
    forecasting,
    gold,
    refresh,
    retention,
    rollback,
    scoring,
    silver,
    training,
    upkeep,
    validation,
)
from orderlake.queries.catalog import QUERIES
from orderlake.session import get_session
from orderlake.streaming import layers, logs, monitors
from orderlake.streaming.exports import route_exports
from orderlake.streaming.scoring import answer_requests

log = logging.getLogger("orderlake")

JOBS = (
    refresh.full_refresh,
    refresh.refresh_from_exports,
    backfill.backfill_runs,
    audit.count_layers,
    audit.rebuild_and_count,
    bronze.ingest_snapshot,
    bronze.take_over_bronze,
    bronze.compact_snapshots,
    bronze.restore_snapshot,
    retention.erase_inactive_customers,
    silver.build_silver,
    silver.preview_silver,
    silver.merge_snapshots,
    silver.catch_up,
    silver.replay_topic,
    silver.build_history,
    exports.load_exports,
    exports.upsert_exports,
    exports.quarantine_exports,
    exports.reprocess_quarantine,
    gold.build_gold,
    gold.preview_gold,
    gold.refresh_gold,
    gold.sync_gold,
    gold.build_daily_demand,
    gold.build_customer_stats,
    gold.build_weekly_features,
    gold.build_customer_sketches,
    validation.validate_gold,
    validation.validate_orders,
    training.train_and_promote,
    training.promote_version,
    training.promote_all_newest,
    training.promote_if_better,
    rollback.roll_back,
    scoring.score_prices,
    scoring.score_requests,
    scoring.score_gold,
    forecasting.select_polynomial,
    forecasting.fit_price_responses,
    forecasting.train_quantity_model,
    forecasting.forecast_weeks,
    logs.log_raw_messages,
    logs.log_inserts,
    logs.log_changes,
    layers.maintain_silver,
    layers.maintain_gold,
    layers.maintain_demand_line,
    monitors.track_hourly_demand,
    monitors.monitor_quality,
    route_exports,
    answer_requests,
    upkeep.import_registry,
    upkeep.read_keyed_table,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    function, output, spark_conf = (
        args.pop(name) for name in ("function", "output", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = get_session(f"orderlake {function.__name__}", spark_conf)
    try:
        _handle_result(function(spark, **args), output)
    except (OrderLakeError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for ``orderlake JOB ...`` and ``orderlake query NAME FOLDER ...``."""
    parser = argparse.ArgumentParser(
        prog="orderlake",
        epilog="@FILE reads further arguments from a file, one per line. Use it for passwords.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers.add_parser, job.__name__.replace("_", "-"), job)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in QUERIES.items():
        _add_command(query_subparsers.add_parser, name, function)
    return parser


class _StoreKeyValue(argparse.Action):
    """Collects repeated ``KEY=VALUE`` arguments into a dict."""

    def __call__(self, parser, namespace, text, option_string=None):
        key, separator, value = text.partition("=")
        if not separator:
            parser.error(f"{option_string} takes KEY=VALUE")
        setattr(
            namespace, self.dest, {**(getattr(namespace, self.dest) or {}), key: value}
        )


def _add_command(add_parser: Callable, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    command = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(function=function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        options = _get_argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, **options)
        elif function in JOBS and parameter.kind is not parameter.KEYWORD_ONLY:
            command.add_argument(
                parameter.name, nargs="?", default=parameter.default, **options
            )
        else:
            flag = "--" + parameter.name.replace("_", "-")
            help_text = "default: %(default)s" if parameter.default else None
            command.add_argument(
                flag, default=parameter.default, help=help_text, **options
            )
    command.add_argument(
        "--output", help="store the resulting rows in this new Parquet folder"
    )
    command.add_argument(
        "--conf", help="a Spark setting", **_get_argument_options(Mapping[str, str])
    )


def _get_argument_options(annotation: type) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is UnionType:
        return _get_argument_options(type_args[0])
    if origin is Mapping:
        return {"action": _StoreKeyValue, "metavar": "KEY=VALUE"}
    if origin is Sequence:
        return {"nargs": "+", **_get_argument_options(type_args[0])}
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def _handle_result(result: object, output: str | None) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
    else:
        print(result)
