"""Read and write bronze snapshots, which are full copies of the order table.

A bronze folder may contain any mix of three layouts:

- partitioned: one ``snapshot_at=TIME`` folder per snapshot, as written by `write_snapshot`;
- flat: one ``orders_YYYYMMDDHHMMSS.parquet`` file or folder per snapshot, with the UTC timestamp
  only in its name;
- loose: any other Parquet files, which must have a ``snapshot_at`` column.

If the same snapshot time appears in multiple layouts, the layout listed first takes precedence.
"""

import re
from collections.abc import Collection, Sequence
from contextlib import suppress
from datetime import datetime
from functools import cached_property, reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.errors import LocationError
from orderlake.functions.times import as_utc, from_epoch_micros, instant
from orderlake.sources import files
from orderlake.sources.tables import replace_and_count, create_small_dataframe

_PARTITION_PREFIX = "snapshot_at="
_FLAT_FILE_PATTERN = r"orders_(\d{14})\.parquet"


def write_snapshot(orders: DataFrame, bronze_path: str, snapshot_at: datetime) -> int:
    """Write ``orders`` as a snapshot, timestamped to the second, and return the row count.

    Only that snapshot's partition is overwritten. Nothing is written if ``orders`` is empty.
    """
    casts = {
        "quantity": F.col("quantity").cast("bigint"),
        "price": F.col("price").cast("double"),
    }
    snapshot = orders.select(*schemas.ORDER_COLUMNS).withColumns(casts)
    if snapshot.isEmpty():
        return 0
    partition_value = quote(f"{as_utc(snapshot_at):%Y-%m-%dT%H:%M:%SZ}")
    return replace_and_count(
        snapshot, f"{bronze_path}/{_PARTITION_PREFIX}{partition_value}"
    )


class BronzeReader:
    """Reader for snapshots in one or more locations. Timestamps in paths require no data scan."""

    def __init__(self, spark: SparkSession, *locations: str):
        self._spark = spark
        self._places = [
            _LocationListing(spark, location.rstrip("/")) for location in locations
        ]

    def read(self, times: Collection[datetime] | None = None) -> DataFrame:
        """Read the snapshots at ``times``, or all by default. Orders repeat across snapshots."""
        dfs = [df for listing in self._places for df in listing.tables(times)]
        if not dfs:
            return create_small_dataframe(self._spark, [], schemas.SNAPSHOTS)
        return reduce(DataFrame.unionByName, dfs)

    def writes(self) -> dict[datetime, str]:
        """Map each snapshot time, oldest first, to a fingerprint that changes on rewrite."""
        return {
            time: fingerprint
            for time in self._times()
            if (fingerprint := self._write_of(time))
        }

    def newest_time(self) -> datetime | None:
        """Return the latest snapshot time, or None if there are no snapshots."""
        return next(filter(self._write_of, reversed(self._times())), None)

    def read_newest(self) -> DataFrame:
        """Read the latest full snapshot. Orders found only in older snapshots are excluded."""
        latest_time = self.newest_time()
        return self.read([latest_time] if latest_time else [])

    def _times(self) -> list[datetime]:
        return sorted({time for listing in self._places for time in listing.times()})

    def _write_of(self, time: datetime) -> str:
        return "".join(listing.write_of(time) for listing in self._places)


def read_snapshots(spark: SparkSession, *locations: str) -> DataFrame:
    """Read and union all snapshots in the given locations."""
    return BronzeReader(spark, *locations).read()


def snapshot_times_to_dataframe(
    spark: SparkSession, times: Sequence[datetime]
) -> DataFrame:
    """Convert snapshot times to a DataFrame so jobs can record which ones they have processed."""
    rows = [{"snapshot_at": as_utc(time).isoformat()} for time in times]
    return create_small_dataframe(spark, rows, schemas.SNAPSHOT_TIMES)


def has_snapshots(spark: SparkSession, location: str) -> bool:
    """Return True if ``location`` contains a snapshot with a timestamp in its name."""
    return any(
        _parse_snapshot_time(spark, name) for name in files.list_names(spark, location)
    )


class _LocationListing:
    """The files and folders in one bronze location, grouped by layout."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._folders = {}
        self._flat = {}
        self._loose = []
        paths = [
            f"{location}/{name}" for name in files.list_names(spark, location, "[!._]*")
        ]
        times_by_path = {path: _parse_snapshot_time(spark, path) for path in paths}
        if not any(times_by_path.values()):
            times_by_path = {location: _parse_snapshot_time(spark, location)}
        for path, time in times_by_path.items():
            if time:
                (self._flat if path.endswith(".parquet") else self._folders)[
                    time
                ] = path
            else:
                self._loose.append(path)
        for time in self._flat.keys() & self._folders.keys():
            del (self._flat if self._identity(self._folders[time]) else self._folders)[
                time
            ]

    def times(self) -> set[datetime]:
        return {*self._folders, *self._flat, *self._loose_writes}

    def write_of(self, time: datetime) -> str:
        """Return the snapshot's fingerprint; empty if missing or a failed ingest left no data."""
        path = self._folders.get(time) or self._flat.get(time)
        return (path and self._identity(path)) or self._loose_writes.get(time, "")

    def tables(self, times: Collection[datetime] | None) -> list[DataFrame]:
        partition_paths, flat_paths = (
            [
                path
                for time, path in paths_by_time.items()
                if times is None or time in times
            ]
            for paths_by_time in (self._folders, self._flat)
        )
        dfs = []
        if partition_paths:
            for partition_path in partition_paths:
                self._require_whole(partition_path)
            base_path = partition_paths[0].rpartition("/")[0] or "."
            dfs.append(
                self._reader().option("basePath", base_path).parquet(*partition_paths)
            )
        if flat_paths:
            timestamp_str = F.regexp_extract(
                "_metadata.file_path", rf"/{_FLAT_FILE_PATTERN}(/[^/]*)?$", 1
            )
            snapshot_at = F.to_timestamp(
                F.concat(timestamp_str, F.lit("Z")), "yyyyMMddHHmmssX"
            )
            dfs.append(
                self._reader()
                .parquet(*flat_paths)
                .withColumn("snapshot_at", snapshot_at)
            )
        if self._loose and (times is None or self._loose_writes.keys() & set(times)):
            dfs.append(self._read_loose(times))
        return dfs

    def _reader(self) -> DataFrameReader:
        return self._spark.read.schema(schemas.SNAPSHOTS)

    def _read_loose(self, times: Collection[datetime] | None) -> DataFrame:
        df = self._reader().parquet(*self._loose)
        snapshot_at = F.col("snapshot_at")
        if times is not None:
            df = df.filter(snapshot_at.isin(*map(instant, times)))
        paths_by_time = self._flat | self._folders
        if paths_by_time and (
            overlapping_times := paths_by_time.keys() & self._loose_writes.keys()
        ):
            superseded = [
                instant(time)
                for time in overlapping_times
                if self._identity(paths_by_time[time])
            ]
            df = df.filter(~snapshot_at.isin(*superseded))
        return df

    @cached_property
    def _loose_writes(self) -> dict[datetime, str]:
        """Map snapshot times in the loose files to fingerprints. Requires a single-column scan."""
        if not self._loose:
            return {}
        last_modified = F.unix_millis(F.max("_metadata.file_modification_time"))
        by_snapshot = (
            self._reader().parquet(*self._loose).groupBy(F.unix_micros("snapshot_at"))
        )
        fingerprints = dict(
            by_snapshot.agg(F.concat_ws(" ", last_modified, F.count("*"))).collect()
        )
        if None in fingerprints:
            raise LocationError(
                f"{self._location} holds orders whose snapshot time is unknown."
            )
        return {
            from_epoch_micros(micros): fingerprint
            for micros, fingerprint in fingerprints.items()
        }

    def _identity(self, path: str) -> str:
        if files.is_file(self._spark, path):
            return str(files.get_modification_time(self._spark, path))
        first_file = min(files.list_names(self._spark, path, "[!._]*"), default="")
        return (
            first_file
            and f"{first_file} {files.get_modification_time(self._spark, f'{path}/{first_file}')}"
        )

    def _require_whole(self, partition_path: str) -> None:
        """Raise on a partial commit: data files next to ``_temporary``, which Spark deletes last."""
        has_temp_dir = files.exists(self._spark, f"{partition_path}/_temporary")
        if has_temp_dir and self._identity(partition_path):
            raise LocationError(
                f"{partition_path} is written only in part. Run its ingest again."
            )


def _parse_snapshot_time(spark: SparkSession, path: str) -> datetime | None:
    name = path.rpartition("/")[2]
    with suppress(ValueError):
        if flat_match := re.fullmatch(_FLAT_FILE_PATTERN, name):
            return as_utc(datetime.strptime(flat_match[1], "%Y%m%d%H%M%S"))
        if name.startswith(_PARTITION_PREFIX):
            time = datetime.fromisoformat(unquote(name.removeprefix(_PARTITION_PREFIX)))
            if time.tzinfo:
                return as_utc(time)
            # Partition values written by Spark have no offset and use the session time zone.
            micros_df = spark.sql(f"VALUES (unix_micros(TIMESTAMP_LTZ '{time}'))")
            return from_epoch_micros(micros_df.first()[0])
    return None
