"""Checksums computed from rendered conversation text, used to audit a formatting run."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.arrays import slice_by_bytes
from orderlake.llm.chat_templates import InstructTemplate
from orderlake.llm.frames import map_batches

_ROWS_PER_BATCH = 4_096
_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)


def digest_conversations(
    formatted_df: DataFrame, template: InstructTemplate
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's parsed turns and loss mask text.

    SHA-256 is sequential, so a long conversation's segments stream through a single task in
    order, in small batches. Single-segment conversations are not shuffled.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = chain.from_iterable(
            batch[rows].to_pylist()
            for batch in batches
            for rows in slice_by_bytes(batch["text"])
        )
        conversations = groupby(segments, itemgetter("conv_id"))
        digests = (
            _digest_conversation(conv_id, group, template)
            for conv_id, group in conversations
        )
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), _SCHEMA)

    formatted_df = formatted_df.drop("spans")
    multi_segment_df = formatted_df.where(F.col("n_segments") > 1).repartition(
        "conv_id"
    )
    single_segment_df = formatted_df.where(F.col("n_segments") == 1)
    sorted_df = single_segment_df.union(
        multi_segment_df.sortWithinPartitions("conv_id", "segment")
    )
    return map_batches(sorted_df, digest_partition, from_arrow_schema(_SCHEMA))


def _digest_conversation(
    conv_id: int | None, segments: Iterable[dict], template: InstructTemplate
) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for segment in segments:
        for role, text in template.parse(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in segment["loss_mask"]:
            text = template.unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(segment["text"])
        rewrites_history |= segment["rewrites_history"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )
