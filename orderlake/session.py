"""Spark session setup and storage helpers for intermediate results."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from orderlake.errors import LocationError
from orderlake.sources import files

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE coalesce small cached batches to avoid writing one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column dominates the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_library_recipients = WeakSet()
_ship_library_lock = threading.Lock()


def get_session(
    app_name: str = "orderlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The caller supplies the master, resources and credentials."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise LocationError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="orderlake-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package once per SparkContext so executors do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_library_lock:
        # If the package is not a directory, it was already distributed as a --py-files archive.
        if sc in _library_recipients or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        archive_path = f"{new_scratch_folder(spark, 'library')}.zip"
        files.write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, archive_path))
        _library_recipients.add(sc)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
