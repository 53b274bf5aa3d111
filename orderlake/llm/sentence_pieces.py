"""Encode and decode text columns with a SentencePiece model compiled to a transducer."""

import codecs
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from orderlake.llm import arrays
from orderlake.llm.frames import map_batches, apply_text_udf
from orderlake.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from orderlake.llm.piece_transducer import Transducer
from orderlake.llm.words import encode_by_word, get_worker_cache
from orderlake.session import ship_library

DECODED_IDS = 1 << 20

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
codecs.register_error(
    "replace each byte", lambda error: (_REPLACEMENT_CHAR, error.start + 1)
)


@dataclass(frozen=True)
class SentencePieces:
    """A SentencePiece tokenizer. It is compiled once, and its size depends only on the vocabulary."""

    digest: bytes
    transducer: Transducer
    surfaces: pa.Array
    adds_prefix: bool
    squeezes_spaces: bool
    has_pieces_across_words: bool

    @classmethod
    def load(cls, path: str) -> "SentencePieces":
        """Load and compile a ``.model`` file, which only needs to exist on the driver."""
        return _compile_tokenizer(Path(path).read_bytes())

    def encode(self, text: Column) -> Column:
        """Encode the full ``text`` as piece ids. Null or empty text yields an empty array."""
        return apply_text_udf(self.encode_batch, "array<int>", text)

    def decode(self, ids: Column) -> Column:
        """Decode ``ids`` to text. Null ids are skipped, and a null array yields an empty string.

        Each out-of-vocabulary id and each invalid UTF-8 byte is replaced with U+FFFD.
        """
        ship_library(SparkSession.active())
        decode_batch = partial(_decode, self.surfaces, self.adds_prefix)

        def decode_in_chunks(lists: pa.Array) -> pa.Array:
            starts = lists.offsets.to_numpy()[:-1]
            chunks = arrays.find_runs(starts // DECODED_IDS)
            return pa.concat_arrays([decode_batch(lists[chunk]) for chunk in chunks])

        return F.arrow_udf(decode_in_chunks, "string")(ids)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow batch within a task, running the transducer once per distinct word."""
        if self.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), "  +", " ")
            texts = pc.utf8_rtrim(texts, " " + WORD_BOUNDARY_MARKER)
        if self.adds_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        word_cache = get_worker_cache(self.digest, self.transducer.transduce)
        return encode_by_word(texts, self._word_starts, word_cache)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_space = data == ord(" ")
        may_end_marker = is_space | (data == WORD_BOUNDARY_MARKER.encode()[-1])
        return (
            is_space & ~np.roll(may_end_marker, 1) & (not self.has_pieces_across_words)
        )


def encode_documents(docs: DataFrame, tokenizer: SentencePieces) -> DataFrame:
    """Tokenize ``docs``, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    Null text is treated as empty. ``round_trip`` is true if the ids decode to the original text,
    which holds unless normalization changed it: a word boundary marker (U+2581) decodes to a space.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_by_bytes(batch["text"]):
                texts = batch["text"][chunk].fill_null("")
                ids = tokenizer.encode_batch(texts)
                decoded = _decode(tokenizer.surfaces, tokenizer.adds_prefix, ids)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "token_ids": ids,
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "round_trip": pc.equal(decoded, texts),
                    }
                )

    doc_id_ddl = docs.select("doc_id").schema.toNullable().toDDL()
    schema = f"{doc_id_ddl}, token_ids array<int>, n_tokens long, round_trip boolean"
    return map_batches(docs.select("doc_id", "text"), encode_batches, schema)


@lru_cache(maxsize=1)
def _compile_tokenizer(content: bytes) -> SentencePieces:
    model = PieceModel.parse(content)
    surfaces = [piece.surface for piece in model.pieces] + [_REPLACEMENT_CHAR.encode()]
    return SentencePieces(
        xxh3_128_digest(content),
        Transducer.compile(model),
        pa.array(surfaces, pa.large_binary()),
        model.adds_prefix,
        model.squeezes_spaces,
        any(
            WORD_BOUNDARY_MARKER in piece.text.lstrip(WORD_BOUNDARY_MARKER)
            for piece in model.pieces
        ),
    )


def _decode(surfaces: pa.Array, has_prefix: bool, lists: pa.Array) -> pa.Array:
    ids, oov_id = lists.flatten(), len(surfaces) - 1
    ids = pc.if_else(pc.or_(pc.less(ids, 0), pc.greater(ids, oov_id)), oov_id, ids)
    data, byte_offsets = arrays.as_bytes(surfaces.take(ids))
    list_offsets = arrays.lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
    texts = arrays.from_bytes(data, byte_offsets[list_offsets]).to_pylist()
    texts = [text.removeprefix(b" " * has_prefix) for text in texts]
    return pa.array(
        [text.decode(errors="replace each byte") for text in texts], pa.string()
    )
