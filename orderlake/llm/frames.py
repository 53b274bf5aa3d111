"""DataFrame utilities shared by the text operators."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.arrays import release_memory, slice_by_bytes
from orderlake.session import new_scratch_folder, ship_library

FILTER_WORDS = 1 << 20


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it survives executor loss."""
    path = new_scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, name: str, *aggregates: Column) -> tuple:
    """Materialize ``df`` and return it, followed by the aggregates observed during the write."""
    observation = Observation()
    metrics = [aggregate.alias(f"value_{i}") for i, aggregate in enumerate(aggregates)]
    materialized = materialize(df.observe(observation, *metrics), name)
    return materialized, *(observation.get[f"value_{i}"] for i in range(len(metrics)))


def materialize_and_count(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    return materialize_with_metrics(df, name, F.count("*"))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], data_type: str, text: Column
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in chunks of a few megabytes."""
    ship_library(SparkSession.active())

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )
        release_memory()
        return results

    return F.arrow_udf(apply_in_chunks, data_type)(text)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Wrap `DataFrame.mapInArrow` to ship this library to executors and free memory afterwards."""
    ship_library(df.sparkSession)

    @wraps(func)
    def apply_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply_and_release, schema)


@dataclass(frozen=True)
class KeyFilter:
    """A single-hash Bloom filter that prunes most rows of a large table before a shuffle join.

    The bitmap has at most `FILTER_WORDS` rows regardless of key count, so it can always be
    broadcast. There are no false negatives; more keys only raise the false positive rate.
    """

    bitmap: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyFilter":
        """Build a filter from the values of the ``key`` column."""
        word_idx, bit_mask = cls._place(F.col(key))
        return cls(
            F.broadcast(
                df.groupBy(word_idx.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
            )
        )

    def possible(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return df.join(self.bitmap, self._is_set(key), "semi")

    def ruled_out(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is null or definitely not in the filter."""
        return df.join(self.bitmap, self._is_set(key), "anti")

    def _is_set(self, key: Column) -> Column:
        word_idx, bit_mask = self._place(key)
        is_set = self.bitmap["bits"].bitwiseAND(bit_mask) != 0
        return key.isNotNull() & (word_idx == self.bitmap["word"]) & is_set

    @staticmethod
    def _place(key: Column) -> tuple[Column, Column]:
        bit_idx = F.pmod(F.xxhash64(key), F.lit(64 * FILTER_WORDS)).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx % 64)
        return F.shiftright(bit_idx, 6), bit_mask
