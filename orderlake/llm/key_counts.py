"""Count words or byte n-grams in a corpus, and sum values derived from the counts per document.

The counts grow with the corpus, so they are never broadcast. A join with one row per word or byte
would be far larger than the corpus. Instead, documents are grouped into blocks. Each block looks
up each of its distinct keys once in the sharded counts and scores its documents with the results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.llm import arrays
from orderlake.llm.frames import map_batches, materialize_and_count

BLOCK_BYTES = 24 << 20
MIN_BLOCK_BYTES = 1 << 20
KEYS_PER_SHARD = 100_000
PENDING_KEYS = 2_000_000
# Each lookup task handles roughly the total number of keys requested by this many blocks.
BLOCKS_PER_LANE = 2

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
KeyEvaluator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TextBlocks:
    """Rows of ``doc_id`` and ``text`` partitioned by ``block``, so all sums reuse one shuffle."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> "TextBlocks":
        """Hash ``docs`` into blocks of about `BLOCK_BYTES`, or smaller ones to use all cores."""
        total_bytes = (
            docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 16)).first()[0] or 1
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            ceil(total_bytes / BLOCK_BYTES),
            min(parallelism, total_bytes // MIN_BLOCK_BYTES),
        )
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        return cls(
            docs.select("doc_id", "text", block_id.alias("block")).repartition("block"),
            num_blocks,
        )


@dataclass(frozen=True)
class KeyCounts:
    """A materialized table of ``key``, ``count`` and ``family`` (the hash of the key's group).

    Keys in the same group are always co-located in one shard.
    """

    table: DataFrame
    distinct: int
    keys_of: KeyExtractor
    family_bits: int

    @classmethod
    def of(
        cls, docs: DataFrame, extract_keys: KeyExtractor, group_mask: int = -1
    ) -> "KeyCounts":
        """Count keys across all texts. Keys that are equal under ``group_mask`` form one group.

        ``extract_keys`` returns one or more 64-bit keys per text, plus the per-text offsets.
        """

        def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, counts in _iter_partial_counts(
                (batch["text"] for batch in batches), extract_keys
            ):
                yield pa.record_batch({"key": keys, "count": counts})

        @F.arrow_udf("int")
        def hash_group(keys: pa.Array) -> pa.Array:
            return pa.array(_hash_key_group(keys.to_numpy(), group_mask))

        partial_counts = map_batches(
            docs.select("text"), count_keys, "key long, count long"
        )
        totals = partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
        table, num_distinct = materialize_and_count(
            totals.withColumn("family", hash_group("key")), "counts"
        )
        return cls(table, num_distinct, extract_keys, group_mask)

    @property
    def shards(self) -> int:
        """The number of shards, which grows with the table."""
        return max(ceil(self.distinct / KEYS_PER_SHARD), 1)

    def sharded(self) -> DataFrame:
        """Return each ``key`` and ``count`` with its assigned ``shard``."""
        return self.table.select(
            "key", "count", (F.col("family") % self.shards).alias("shard")
        )

    def sum_over(self, blocks: TextBlocks, evaluate: KeyEvaluator) -> DataFrame:
        """Sum the values that ``evaluate`` assigns to each document's keys.

        Returns ``doc_id``, ``n_keys``, ``total``, ``n_nonzero`` (the number of nonzero values) and
        a unique ``row_id`` for joining results over the same blocks, even with duplicate rows.
        ``evaluate`` takes a shard's keys, their counts and the requested keys, which may be
        missing from the shard.
        """
        extract_keys = self.keys_of

        def sum_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
            key_index = pd.Index(arrays.from_lists(responses["keys"])[0])
            values = arrays.from_lists(responses["values"])[0]
            docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            texts = docs["text"].combine_chunks()
            n_keys, n_nonzero = np.zeros((2, len(texts)), np.int64)
            total = np.zeros(len(texts))
            for row_slice in arrays.slice_by_bytes(texts, MIN_BLOCK_BYTES):
                keys, offsets = extract_keys(texts[row_slice])
                key_values = values[key_index.get_indexer(keys)]
                n_keys[row_slice] = np.diff(offsets)
                total[row_slice] = np.add.reduceat(key_values, offsets[:-1])
                n_nonzero[row_slice] = np.add.reduceat(key_values != 0, offsets[:-1])
            sums = {"n_keys": n_keys, "total": total, "n_nonzero": n_nonzero}
            row_ids = docs["block"].to_numpy() << 32 | np.arange(len(docs))
            return pa.table({"doc_id": docs["doc_id"], "row_id": row_ids, **sums})

        schema = StructType([blocks.rows.schema["doc_id"]]).add("row_id", "long")
        schema.add("n_keys", "long").add("total", "double").add("n_nonzero", "long")
        responses = self._answers(blocks, evaluate).groupBy("block")
        return (
            blocks.rows.groupBy("block")
            .cogroup(responses)
            .applyInArrow(sum_block, schema)
        )

    def _answers(self, blocks: TextBlocks, evaluate: KeyEvaluator) -> DataFrame:
        extract_keys = self.keys_of
        group_mask = self.family_bits
        num_shards = self.shards

        def build_requests(docs: pa.Table) -> pa.Table:
            key_chunks = [
                keys
                for keys, _ in _iter_partial_counts(docs["text"].chunks, extract_keys)
            ]
            keys = pd.unique(np.concatenate(key_chunks))
            shard_ids = _hash_key_group(keys, group_mask) % num_shards
            order = np.argsort(shard_ids, stable=True)
            starts = arrays.find_run_starts(shard_ids[order])
            return pa.table(
                {
                    "block": pa.repeat(docs["block"][0], len(starts)),
                    "shard": shard_ids[order[starts]],
                    "keys": arrays.as_lists(keys[order], np.append(starts, len(keys))),
                }
            )

        def resolve_requests(requests: pa.Table, counts: pa.Table) -> pa.Table:
            requested_keys, offsets = arrays.from_lists(requests["keys"])
            codes, unique_keys = pd.factorize(requested_keys, sort=True)
            values = evaluate(
                counts["key"].to_numpy(), counts["count"].to_numpy(), unique_keys
            )
            responses = requests.select(["block", "keys"])
            return responses.append_column(
                "values", arrays.as_lists(values[codes], offsets)
            )

        num_salts = ceil(blocks.count / (BLOCKS_PER_LANE * num_shards))
        requests = (
            blocks.rows.groupBy("block")
            .applyInArrow(build_requests, "block long, shard int, keys array<long>")
            .withColumn("lane", (F.col("block") % num_salts).cast("int"))
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        counts = self.sharded().withColumn("lane", all_salts)
        cogrouped = requests.groupBy("shard", "lane").cogroup(
            counts.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(
            resolve_requests, "block long, keys array<long>, values array<double>"
        )


def _hash_key_group(keys: np.ndarray, group_mask: int) -> np.ndarray:
    return (arrays.splitmix64_mix((keys & group_mask).view(np.uint64)) >> 33).astype(
        np.int32
    )


def _iter_partial_counts(
    batches: Iterator[pa.Array], extract_keys: KeyExtractor
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted keys and partial counts, flushing whenever the buffer reaches `PENDING_KEYS`."""
    keys = counts = np.zeros(0, np.int64)
    for texts in batches:
        for row_slice in arrays.slice_by_bytes(texts):
            new_keys, new_counts = np.unique(
                extract_keys(texts[row_slice])[0], return_counts=True
            )
            keys = np.append(keys, new_keys)
            counts = np.append(counts, new_counts)
            order = np.argsort(keys, stable=True)
            starts = arrays.find_run_starts(keys[order])
            keys = keys[order[starts]]
            counts = np.add.reduceat(counts[order], starts)
            if len(keys) >= PENDING_KEYS:
                yield keys, counts
                keys, counts = keys[:0], counts[:0]
    yield keys, counts
