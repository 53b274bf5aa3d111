"""Store tokenized documents as flat binary files that a training job can memory-map.

A folder holds one part per range of document ids. Each part consists of three little-endian arrays:

- ``NAME.tokens``: the token ids of all its documents, as unsigned integers of ``token_bytes`` bytes;
- ``NAME.offsets``: each document's start offset, plus the final end offset, unsigned 64-bit;
- ``NAME.doc_ids``: the document ids, signed 64-bit.

The Parquet table ``manifest`` lists the parts in order. ``token_base`` and ``doc_base`` are running
totals over the preceding parts, which convert offsets within a part to global offsets. Each task
attempt writes under a unique name, and the manifest lists only successful attempts, so failed or
duplicate attempts cannot corrupt the output. A folder without a manifest is incomplete.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.errors import LocationError
from orderlake.llm import arrays
from orderlake.llm.frames import map_batches
from orderlake.llm.text_encoder import TextEncoder
from orderlake.session import get_shuffle_partitions
from orderlake.sources import files

TOKENS_PER_READ = 1 << 20

_MANIFEST_SCHEMA = "part int, name string, token_bytes int, n_docs long, n_without_id long, n_tokens long"
_get_encoder = lru_cache(maxsize=1)(TextEncoder)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), write them to a new ``folder``, and return the manifest.

    ``tokenizer_path`` points to a Hugging Face tokenizer file. The only special token added is
    ``end_id`` after each document, so null or empty text encodes to just that id. Documents are
    sorted by id, nulls first. Rows with duplicate ids are all written, ordered by text hash.
    """
    spark = docs.sparkSession
    if files.list_names(spark, folder):
        raise LocationError(f"{folder} is not empty.")
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    write_part = partial(
        _write_part, files.qualify_path(spark, folder), definition, end_id
    )
    parts = map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write_part,
        _MANIFEST_SCHEMA,
    )

    # An unpartitioned window is safe here because there is only one row per task.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base_offsets = {
        f"{unit}_base": F.zeroifnull(F.sum(f"n_{unit}s").over(preceding_window))
        for unit in ("doc", "token")
    }
    parts.withColumns(base_offsets).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, and ``token_ids``.

    If ``packed`` is set, the ids are binary (little-endian unsigned 32-bit) instead of an array.
    """
    parts = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    read_parts = partial(_read_parts, files.qualify_path(spark, folder), packed)
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        parts, read_parts, f"doc_id long, start long, token_ids {ids_type}"
    )


def load_array(location: str, dtype: str) -> np.ndarray:
    """Load a part file as an array. Local files are memory-mapped; remote files are read in full."""
    filesystem, path = _resolve_filesystem(location)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else filesystem.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        re.sub("^s3a:", "s3:", location.removeprefix("file:"))
    )


def _write_part(
    folder: str, definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = _get_encoder(definition)
    partition_id = TaskContext.get().partitionId()
    token_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
    name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)

    n_docs = n_without_id = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{path}/{name}.{extension}")
            )
            for extension in ("tokens", "offsets", "doc_ids")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            doc_ids_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_docs, n_without_id = (
                n_docs + len(batch),
                n_without_id + batch["doc_id"].null_count,
            )
            for chunk in arrays.slice_by_bytes(batch["text"]):
                ids, offsets = arrays.from_lists(encoder.encode(batch["text"][chunk]))
                ids = np.insert(ids, offsets[1:], end_id)
                tokens_file.write(ids.astype(f"<u{token_bytes}"))
                offsets_file.write(
                    (n_tokens + np.cumsum(np.diff(offsets) + 1)).astype("<u8")
                )
                n_tokens += len(ids)
    manifest_entry = {
        "part": np.int32(partition_id),
        "name": name,
        "token_bytes": np.int32(token_bytes),
        "n_docs": n_docs,
        "n_without_id": n_without_id,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([manifest_entry])


def _read_parts(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{folder}/{part['name']}"
        tokens = load_array(f"{stem}.tokens", f"<u{part['token_bytes']}")
        offsets = load_array(f"{stem}.offsets", "<u8").astype(np.int64)
        null_mask = np.arange(part["n_docs"]) < part["n_without_id"]
        doc_ids = pa.array(load_array(f"{stem}.doc_ids", "<i8"), mask=null_mask)
        for chunk in arrays.find_runs(offsets[:-1] // TOKENS_PER_READ):
            bounds = offsets[chunk.start : chunk.stop + 1]
            ids = tokens[bounds[0] : bounds[-1]].astype("<i4")
            chunk_offsets = bounds - bounds[0]
            if packed:
                token_ids = arrays.from_bytes(ids, 4 * chunk_offsets).cast(pa.binary())
            else:
                token_ids = arrays.as_lists(ids, chunk_offsets)
            start = part["token_base"] + bounds[:-1]
            yield pa.record_batch(
                {"doc_id": doc_ids[chunk], "start": start, "token_ids": token_ids}
            )
