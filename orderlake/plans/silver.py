"""Jobs that build silver from bronze snapshots and from the CDC topic."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import (
    as_utc,
    from_epoch_micros,
    instant,
    format_path_timestamp,
)
from orderlake.operators import changes, snapshots
from orderlake.operators.silver import conform, get_recent_orders
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources import layers
from orderlake.sources.bronze import BronzeReader
from orderlake.sources.files import list_names, require_disjoint_paths
from orderlake.sources.tables import (
    append_and_count,
    replace_and_count,
    replace_table,
    create_small_dataframe,
)
from orderlake.sources.topic import read_topic

log = logging.getLogger(__name__)


def build_silver(
    spark: SparkSession,
    bronze: Sequence[str] | str,
    silver: str,
    *,
    latest_only: bool = False,
    silver_format: str = "parquet",
) -> DataFrame:
    """Overwrite silver with snapshots from one or more bronze locations, cast to the silver schema.

    By default all snapshots are included, so an order appears once per snapshot. With
    ``latest_only``, only the latest snapshot is used.
    """
    locations = [bronze] if isinstance(bronze, str) else bronze
    require_disjoint_paths(spark, silver, *locations)
    return replace_table(
        silver_rows(BronzeReader(spark, *locations), latest_only), silver, silver_format
    )


def silver_rows(
    bronze: BronzeReader,
    latest_only: bool = False,
    times: Collection[datetime] | None = None,
) -> DataFrame:
    """Read all snapshots, only the latest, or those at ``times``, cast to the silver schema."""
    return conform(bronze.read_newest() if latest_only else bronze.read(times))


class IncrementalSilverTable:
    """A Parquet silver table of all snapshots, loaded incrementally across a job's updates.

    The first update overwrites the table, and later ones append only new snapshots. If silver or an
    already loaded snapshot has been modified since the last update, the table is fully rebuilt.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._files: set[str] | None = None
        self._writes: dict[datetime, str] = {}
        self._row_count = 0

    def update(self, bronze: BronzeReader) -> int:
        """Sync silver with ``bronze`` and return the total row count."""
        write_ids = bronze.writes()
        can_append = (
            self._files == self._stored_files()
            and self._writes.items() <= write_ids.items()
        )
        if not can_append:
            self._row_count = replace_and_count(silver_rows(bronze), self._location)
        elif new_times := write_ids.keys() - self._writes.keys():
            self._row_count += append_and_count(
                silver_rows(bronze, times=new_times), self._location
            )
        self._files, self._writes = self._stored_files(), write_ids
        return self._row_count

    def _stored_files(self) -> set[str]:
        return set(list_names(self._spark, self._location))


def preview_silver(
    spark: SparkSession, silver: str, *, size: int = 5, silver_format: str = "parquet"
) -> DataFrame:
    """Return the most recent orders in a silver table."""
    return get_recent_orders(layers.read_orders(spark, silver, silver_format), size)


def merge_snapshots(
    spark: SparkSession, bronze: str, silver: str, *, until: datetime | None = None
) -> DataFrame:
    """Upsert unprocessed snapshots into silver and soft-delete orders that are no longer present.

    Snapshots after ``until`` are deferred to a later run. The merge log is written last. If a run
    fails before then, the retry merges the same snapshots again, which is idempotent.

    A snapshot that was overwritten after being merged may also have lost orders. In that case, its
    data is retracted from silver and all of bronze is merged again as a new revision.
    """
    bronze_reader = BronzeReader(spark, bronze)
    silver_table = layers.silver_of_snapshots(spark, silver)
    merge_log = layers.merged_snapshots(spark, silver)
    entries = (
        merge_log.read()
        .withColumn("snapshot_at", F.unix_micros("snapshot_at"))
        .collect()
    )
    merged_writes = {
        from_epoch_micros(entry.snapshot_at): entry.write for entry in entries
    }
    cutoff = as_utc(until or datetime.max)
    eligible_writes = {
        time: write_id
        for time, write_id in bronze_reader.writes().items()
        if time <= cutoff or time in merged_writes
    }
    pending_times = [
        time
        for time, write_id in eligible_writes.items()
        if merged_writes.get(time) != write_id
    ]

    revision = max((entry.revision for entry in entries), default=0)
    if rewritten_times := [time for time in pending_times if time in merged_writes]:
        revision = silver_table.version()
        existing_df = snapshots.retract_snapshots(
            silver_table.read(), rewritten_times, revision
        )
        recomputed_df = snapshots.get_latest_order_states(
            bronze_reader.read(eligible_writes), revision
        )
        silver_table.upsert(
            snapshots.merge_sightings(existing_df.unionByName(recomputed_df))
        )
    elif pending_times:
        silver_table.upsert(
            snapshots.get_latest_order_states(
                bronze_reader.read(pending_times), revision
            )
        )
    if pending_times:
        new_entries = [
            {
                "snapshot_at": time.isoformat(),
                "write": eligible_writes[time],
                "revision": revision,
            }
            for time in pending_times
        ]
        merge_log.upsert(create_small_dataframe(spark, new_entries, merge_log.schema))
    log.info("Merged %d new snapshots into %s.", len(pending_times), silver)
    return silver_table.current()


def catch_up(
    spark: SparkSession,
    bronze: str,
    topic: str,
    silver: str,
    *,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Bootstrap silver from the latest snapshot, then merge the changes committed since then.

    Each snapshot gets its own table under ``silver``, so a newer snapshot supersedes all earlier
    state. A rerun skips the initial load and merges the same changes.
    """
    bronze_reader = BronzeReader(spark, bronze)
    snapshot_time = bronze_reader.newest_time()
    silver_table = layers.silver_of_changes(
        spark,
        f"{silver}/since-{format_path_timestamp(snapshot_time) if snapshot_time else 'start'}",
    )
    changes_df = changes.extract_changes(read_topic(spark, topic, source_options))
    if snapshot_time:
        changes_df = changes_df.filter(F.col("committed_at") >= instant(snapshot_time))
        if silver_table.version() == 0:
            silver_table.upsert(
                changes.as_initial_reads(bronze_reader.read([snapshot_time]))
            )
    silver_table.upsert(changes.last_changes(changes_df))
    log.info("The current orders are in %s.", silver_table.location)

    origin = F.when(F.col("lsn").isNull(), "snapshot").otherwise("change")
    return silver_table.current().select(*ORDER_COLUMNS, origin.alias("origin"))


def replay_topic(
    spark: SparkSession,
    topic: str,
    silver: str,
    *,
    until: datetime | None = None,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite silver by replaying the CDC topic or its bronze log, optionally up to ``until``."""
    require_disjoint_paths(spark, silver, topic)
    changes_df = changes.extract_changes(read_topic(spark, topic, source_options))
    return replace_table(
        changes.orders_as_of(changes_df, until or datetime.max), silver
    )


def build_history(
    spark: SparkSession,
    topic: str,
    history: str,
    *,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the SCD Type 2 history table with every order version and its validity period."""
    require_disjoint_paths(spark, history, topic)
    changes_df = changes.extract_changes(read_topic(spark, topic, source_options))
    return replace_table(changes.history(changes_df), history)
