"""Read the source order table from a database or files, parallelized by key range."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.functions.columns import bucket_index
from orderlake.sources.tables import read_table

DEFAULT_RANGES = 16
_BUCKETS_PER_RANGE = 32


class KeyBucket(NamedTuple):
    """An inclusive range of order ids and its order count."""

    low: int
    high: int
    orders: int


@dataclass(frozen=True)
class FileSource:
    """A Parquet copy of the order table."""

    spark: SparkSession
    location: str

    def read(self, bounds: Sequence[int] = ()) -> DataFrame:
        """Read all orders in one scan. ``bounds`` is ignored because Spark splits files itself."""
        return read_table(self.spark, self.location, schemas.SOURCE_ORDERS)

    def key_cells(
        self, parent: KeyBucket | None = None, width: int = 1
    ) -> list[KeyBucket]:
        """Return non-empty buckets of ``width`` ids in ``parent``, or one for the whole table."""
        key = F.col("order_id")
        grouped = self.read().groupBy()
        if parent:
            orders_in_range = self.read().filter(key.between(parent.low, parent.high))
            grouped = orders_in_range.groupBy(F.expr(f"order_id div {width}"))
        bucket_rows = grouped.agg(F.min(key), F.max(key), F.count(key)).collect()
        return [KeyBucket(*row[-3:]) for row in bucket_rows if row[-1]]


@dataclass(frozen=True)
class DatabaseSource:
    """The order table, accessed over JDBC.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. ``dbtable`` names the
    table and defaults to ``orders``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(repr=False)

    def read(self, bounds: Sequence[int] = ()) -> DataFrame:
        """Read all orders, using one task and connection per key range defined by ``bounds``."""
        orders = self._select(self._table, build_range_predicates("order_id", bounds))
        schema = StructType.fromDDL(schemas.SOURCE_ORDERS)
        return orders.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]
        )

    def key_cells(
        self, parent: KeyBucket | None = None, width: int = 1
    ) -> list[KeyBucket]:
        """Like `FileSource.key_cells`, but push down the aggregation to avoid fetching all keys."""
        from_clause = self._table
        if parent:
            from_clause = (
                f"(SELECT order_id, FLOOR(order_id / {width}) AS key_cell FROM {self._table} "
                f"WHERE order_id BETWEEN {parent.low} AND {parent.high}) inside GROUP BY key_cell"
            )
        aggregates = "MIN(order_id) AS low_id, MAX(order_id) AS high_id, COUNT(order_id) AS id_count"
        bucket_rows = self._select(
            f"(SELECT {aggregates} FROM {from_clause}) key_cells"
        ).collect()
        return [KeyBucket(*map(int, row)) for row in bucket_rows if row[-1]]

    @property
    def _table(self) -> str:
        return self.options.get("dbtable", "orders")

    def _select(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.options,
        }
        properties.pop("dbtable", None)
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )


def open_source(
    spark: SparkSession, source: str, options: Mapping[str, str] | None = None
) -> FileSource | DatabaseSource:
    """Return a `DatabaseSource` for a ``jdbc:`` URL, otherwise a Parquet `FileSource`."""
    if source.startswith("jdbc:"):
        return DatabaseSource(spark, source, options or {})
    return FileSource(spark, source)


def build_range_predicates(key: str, bounds: Sequence[int]) -> list[str]:
    """Build SQL predicates that put each row in exactly one range. Outer ranges are unbounded."""
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{key} >= {low} AND {key} < {high}" for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"{key} < {bounds[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} >= {bounds[-1]}",
    ]


def compute_partition_bounds(
    source: FileSource | DatabaseSource, ranges: int
) -> list[int]:
    """Return order ids that split the table into at most ``ranges`` partitions of similar size.

    Equal-width ranges would be heavily skewed by a single large gap in the id sequence. Instead,
    this builds a histogram of the ids and repeatedly subdivides oversized buckets.
    """
    if ranges < 1:
        raise ValueError("At least one range is needed.")
    pending = source.key_cells()
    total_orders = sum(bucket.orders for bucket in pending)
    buckets = []
    while pending:
        bucket = pending.pop()
        if bucket.low == bucket.high or bucket.orders * ranges <= total_orders:
            buckets.append(bucket)
        else:
            width = (bucket.high - bucket.low) // (ranges * _BUCKETS_PER_RANGE) + 1
            pending += source.key_cells(bucket, width)

    buckets.sort()
    lower_bounds = {}
    for bucket, row_offset in zip(
        buckets, accumulate((bucket.orders for bucket in buckets), initial=0)
    ):
        lower_bounds.setdefault(row_offset * ranges // total_orders, bucket.low)
    return list(lower_bounds.values())[1:]


def read_source(
    spark: SparkSession,
    source: str,
    options: Mapping[str, str] | None = None,
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Read the full order table, using up to ``ranges`` connections for a database source."""
    table = open_source(spark, source, options)
    return table.read(
        compute_partition_bounds(table, ranges)
        if isinstance(table, DatabaseSource)
        else ()
    )


def read_in_ranges(
    spark: SparkSession,
    source: str,
    options: Mapping[str, str] | None = None,
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Read the full order table and add each order's key range index as ``range_no``."""
    table = open_source(spark, source, options)
    bounds = compute_partition_bounds(table, ranges)
    return table.read(bounds).withColumn(
        "range_no", bucket_index(F.col("order_id"), bounds, "bigint")
    )
