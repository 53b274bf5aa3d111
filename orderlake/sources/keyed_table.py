"""Upserts on plain Parquet, which has no MERGE statement.

Each upsert writes its rows to the next numbered directory and then adds a commit marker. Its cost
is therefore proportional to the batch size, and a failure at any point leaves the table unchanged.
Rows are merged by key on read. To limit the number of directories scanned, every 16th upsert also
writes a compacted copy of the last 16 upserts, every 256th of the last 256, and so on. Concurrent
writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import LocationError
from orderlake.operators.keys import build_key_range_filter, latest_per_key
from orderlake.sources import files
from orderlake.sources.tables import read_table, create_small_dataframe

FAN_IN = 16
# Rows per Parquet page. Min/max statistics are kept per page, so lookups read whole pages.
BLOCK_ROWS = 256

_BATCH_COLUMN = "batch"
_COMMIT_MARKER_PREFIX = "_committed_"


@dataclass
class KeyedTable:
    """A merge-on-read Parquet table with one row per key.

    ``combine`` merges a key's rows from multiple upserts into one row. Its result must not depend
    on how the rows are grouped. By default the latest upsert wins. ``present`` transforms the
    stored rows into the user-facing view, for example by filtering out deleted keys. Set
    ``is_small`` for tables that do not grow with order volume to process them without shuffles.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None
    present: Callable[[DataFrame], DataFrame] | None = None
    is_small: bool = False
    _known_version: int = field(default=0, init=False)
    _has_written: bool = field(default=False, init=False)

    def version(self) -> int:
        """Return the latest committed version, or 0 for a new table.

        Uses exponential search from the last known version to avoid listing the table directory.
        """
        step = 1
        while step:
            if self._label_of(self._known_version + step):
                self._known_version += step
                step *= 2
            else:
                step //= 2
        return self._known_version

    def last_label(self) -> str | None:
        """Return the label of the last committed upsert."""
        return self._label_of(self.version())

    def read(self) -> DataFrame:
        """Return the stored row for each key, as a snapshot unaffected by later upserts."""
        parts = _get_parts_for_version(self.version())
        return self._one_per_key(self._scan(parts), len(parts))

    def current(self) -> DataFrame:
        """Return the user-facing view of the table, applying ``present`` if it is set."""
        return self.present(self.read()) if self.present else self.read()

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows for the keys in ``keys_df``, which is evaluated twice.

        Files are range-partitioned by key, so the scan reads only pages near the requested keys.
        """
        return self._lookup(keys_df, self.version())

    def changes_between(
        self, start: str | None, end: str | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the before and after rows for the keys written between two labelled upserts.

        A label of None refers to the empty table before the first upsert.
        """
        start_version = self._version_of(start)
        new_versions = range(start_version + 1, self._version_of(end) + 1)
        upserted_df = self._scan_upserts(new_versions)
        before_df = self._lookup(upserted_df, start_version)
        combined_df = upserted_df.unionByName(
            before_df.withColumn(_BATCH_COLUMN, F.lit(start_version))
        )
        return before_df, self._one_per_key(
            combined_df, len(new_versions) + (start_version > 0)
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Merge ``df``, which must have unique keys, into the table.

        This is a no-op if the last upsert had the same ``label``, so a batch can be replayed.
        """
        if not (self._has_written or self.fits_stored_files()):
            raise LocationError(
                f"{self.location} holds something other than this keyed table."
            )
        if label and label == self.last_label():
            return
        next_version = self.version() + 1
        declared_columns = self._declared_columns()
        df = df.select(
            *[F.col(name).cast(data_type) for name, data_type in declared_columns]
        )
        self._write(df, self._folder(next_version))
        if parts_to_compact := [
            part
            for part in _get_parts_for_version(next_version - 1)
            if part > next_version - _count_upserts_in_part(next_version)
        ]:
            combined_df = self._scan(parts_to_compact).unionByName(
                self._scan_upserts([next_version])
            )
            self._write(
                self._one_per_key(combined_df, 1 + len(parts_to_compact)),
                self._merged_folder(next_version),
            )
        files.write_text(
            self.spark,
            f"{self._folder(next_version)}/{_COMMIT_MARKER_PREFIX}{label or uuid.uuid4().hex}",
        )
        self._has_written = True

    def fits_stored_files(self) -> bool:
        """Return False if the location contains anything but a keyed table with this schema."""
        if version := self.version():
            stored_df = self.spark.read.parquet(self._folder(version))
            return stored_df.dtypes == self._declared_columns()
        return set(files.list_names(self.spark, self.location, "[!._]*")) <= {
            f"{_BATCH_COLUMN}=1"
        }

    def _declared_columns(self) -> list[tuple[str, str]]:
        return create_small_dataframe(self.spark, [], self.schema).dtypes

    def _label_of(self, version: int) -> str | None:
        markers = files.list_names(
            self.spark, self._folder(version), f"{_COMMIT_MARKER_PREFIX}*"
        )
        return markers[0].removeprefix(_COMMIT_MARKER_PREFIX) if markers else None

    def _version_of(self, label: str | None) -> int:
        if label is None:
            return 0
        for version in range(self.version(), 0, -1):
            if self._label_of(version) == label:
                return version
        raise LocationError(f"{self.location} has no upsert labelled {label}.")

    def _lookup(self, keys_df: DataFrame, version: int) -> DataFrame:
        parts = _get_parts_for_version(version)
        df = self._scan(parts)
        if parts:
            df = df.filter(build_key_range_filter(keys_df, self.keys[0]))
            df = df.join(keys_df.select(*self.keys), list(self.keys), "left_semi")
        return self._one_per_key(df, len(parts))

    def _write(self, df: DataFrame, folder: str) -> None:
        partitioned_df = (
            df.coalesce(1) if self.is_small else df.repartitionByRange(*self.keys)
        )
        writer = partitioned_df.sortWithinPartitions(*self.keys).write
        writer.option("parquet.page.row.count.limit", BLOCK_ROWS).parquet(
            folder, mode="overwrite"
        )

    def _folder(self, version: int) -> str:
        return f"{self.location}/{_BATCH_COLUMN}={version}"

    def _merged_folder(self, version: int) -> str:
        return f"{self._folder(version)}/_merged/rows"

    def _scan(self, parts: Sequence[int]) -> DataFrame:
        """Read the given parts, including compacted rows, tagged with each part's version."""
        compacted_dfs = [
            read_table(self.spark, self._merged_folder(part), self.schema).withColumn(
                _BATCH_COLUMN, F.lit(part)
            )
            for part in parts
            if _count_upserts_in_part(part) > 1
        ]
        uncompacted_df = self._scan_upserts(
            [part for part in parts if _count_upserts_in_part(part) == 1]
        )
        return reduce(DataFrame.unionByName, compacted_dfs, uncompacted_df)

    def _scan_upserts(self, versions: Sequence[int]) -> DataFrame:
        """Read only the rows upserted in the given versions, ignoring compacted copies."""
        schema = f"{self.schema}, {_BATCH_COLUMN} bigint"
        if not versions:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*map(self._folder, versions))

    def _one_per_key(self, df: DataFrame, parts: int) -> DataFrame:
        if self.is_small:
            df = df.coalesce(1)
        if parts > 1 and self.combine:
            return self.combine(df.drop(_BATCH_COLUMN))
        if parts > 1:
            df = latest_per_key(df, self.keys, [_BATCH_COLUMN])
        return df.drop(_BATCH_COLUMN)


def is_keyed_table(spark: SparkSession, location: str) -> bool:
    """Return True if ``location`` contains a keyed table rather than plain Parquet files."""
    return bool(files.list_names(spark, location, f"{_BATCH_COLUMN}=1"))


def _count_upserts_in_part(part: int) -> int:
    """Return the number of upserts in ``part``: its own plus those compacted into it."""
    upsert_count = 1
    while part % (upsert_count * FAN_IN) == 0:
        upsert_count *= FAN_IN
    return upsert_count


def _get_parts_for_version(version: int) -> list[int]:
    """Return the parts that together cover upserts 1 to ``version``, newest first."""
    parts = []
    while version:
        parts.append(version)
        version -= _count_upserts_in_part(version)
    return parts
