"""Test that the transducer's encoding and decoding match the SentencePiece library."""

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlake.llm import queries
from orderlake.llm.piece_model import WORD_BOUNDARY_MARKER
from orderlake.llm.sentence_pieces import SentencePieces, encode_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    with_sequential_ids,
    generate_words,
)
from tests.support import frame, get_physical_plan, read_records, collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer() -> SentencePieces:
    return SentencePieces.load(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )


def write_test_model(
    model_dir, scores: dict, model_type: int, normaliser_spec: bytes, fallback=True
) -> str:
    """Write a model protobuf with a synthetic vocabulary and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [("<unk>", 0, 2), *((text, score, 1) for text, score in scores.items())]
    pieces += [(f"<0x{byte:02X}>", 0, 6) for byte in range(256) if fallback]
    serialized_pieces = b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    trainer_spec = bytes([0x18, model_type, 0x98, 0x02, fallback])
    (model_dir / "small.model").write_bytes(
        serialized_pieces
        + encode_field(2, trainer_spec)
        + encode_field(3, normaliser_spec)
    )
    return str(model_dir / "small.model")


def test_encoding_matches_library_on_sample_data(spark, sample_shop, library):
    encoded_df = queries.sentence_piece_ids(spark, sample_shop)
    expected = {
        row.doc_id: library.encode(row.text)
        for row in read_records(sample_shop, "documents")
    }
    assert collect_sorted_rows(encoded_df) == sorted(
        (doc_id, ids, len(ids), True) for doc_id, ids in expected.items()
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_encodes_edge_case_and_long_documents(spark, tokenizer, library):
    long_texts = [
        " ".join(generate_words(random.Random(1), 200_000)),
        "ab" * 3_000,
        " " * 333,
        "语言" * 20_000,
    ]
    rows = with_sequential_ids(
        [*EDGE_CASE_TEXTS, *long_texts, f"a{WORD_BOUNDARY_MARKER} b"]
    )
    rows += [rows[-1], (None, "no id")]
    expected = [
        (
            doc_id,
            ids := library.encode(text or ""),
            len(ids),
            WORD_BOUNDARY_MARKER not in (text or ""),
        )
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(encode_documents(create_docs_df(spark, rows), tokenizer))
        == expected
    )


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text(f" {WORD_BOUNDARY_MARKER}\r\n=.-aeinrst\x81Á"), min_size=5
    )
)
def test_encoding_matches_library_on_arbitrary_text(tokenizer, library, texts):
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoding_matches_library_on_concatenated_pieces(tokenizer, library):
    rng = random.Random(2)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    texts = [piece + "".join(rng.choices(pieces[:3000], k=2)) for piece in pieces]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize(
    "normaliser", [b"", b"\x18\x00\x20\x00"], ids=["squeezing", "verbatim"]
)
def test_encoding_matches_library_with_tied_scores(tmp_path, model_type, normaliser):
    rng = random.Random(3)
    alphabet = f"abé{WORD_BOUNDARY_MARKER}"
    ngrams = [
        "".join(chars) for size in (2, 3, 4) for chars in product(alphabet, repeat=size)
    ]
    pieces = [*alphabet, *ngrams[:12], *rng.sample(ngrams, 90)]
    scores = {text: -rng.randint(1, 6) for text in pieces}
    path = write_test_model(tmp_path, scores, model_type, normaliser)
    texts = [
        "".join(rng.choices("aabbé  语", k=rng.randrange(30))) for _ in range(2_000)
    ]
    actual = SentencePieces.load(path).encode_batch(pa.array(texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_file=path).encode(texts)


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        SentencePieces.load(
            write_test_model(tmp_path, {"a": -1}, 1, b"", fallback=False)
        )


def test_decodes_arbitrary_token_ids(spark, tokenizer, library):
    rng = random.Random(4)
    sequences = [[1, 500, *rng.choices(range(3, 600), k=12), 0, 2] for _ in range(200)]
    rows = with_sequential_ids([*sequences, [], None, [None, -1, len(library)]])
    ids_df = frame(spark, "number long, ids array<int>", rows)
    decoded = collect_sorted_rows(
        ids_df.select("number", tokenizer.decode(F.col("ids")))
    )
    assert decoded == with_sequential_ids(
        [*library.decode(sequences), "", "", "\N{REPLACEMENT CHARACTER}" * 2]
    )
