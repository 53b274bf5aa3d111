"""Test that token files match whole-text tokenization, in order, even after a task failure."""

import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.errors import LocationError
from orderlake.llm import queries
from orderlake.llm.token_files import TextEncoder, read_token_files, write_token_files
from orderlake.llm.words import WordMemo
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, with_sequential_ids
from tests.support import read_records, collect_sorted_rows

FRAGMENTS = [*" \n\t\x1c\x85\xa0\u2003\u3000a1'.é", "  ", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path() -> str:
    return queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = Path(queries.resolve_tokenizer_path(request.param)).read_text(
        "utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode(tokenizer: Tokenizer, texts: list, *end_ids: int) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, *end_ids] for encoding in encodings]


@settings(max_examples=100, deadline=None, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=5)
)
def test_per_word_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.encode(pa.array(texts)).to_pylist() == encode(tokenizer, texts)


def test_word_cache_returns_correct_results_after_eviction():
    cache = WordMemo(pc.binary_length, limit=500_000)
    for start in range(0, 60, 7):
        words = pa.array(
            [b"w" * size for size in range(start, start + 20)] * 2, pa.large_binary()
        )
        assert cache(words) == pc.binary_length(words)


@pytest.mark.parametrize("end_id, token_bytes", [(2, 2), (70_000, 4)])
def test_token_files_are_flat_arrays_ordered_by_doc_id(
    spark, work, path, end_id, token_bytes
):
    rows = [
        (None, "no id"),
        (-(2**62), "first"),
        *with_sequential_ids([*EDGE_CASE_TEXTS, "long text " * 60_000]),
    ]
    rows += [(99, "repeated")] * 2
    output_dir = work / "token files"
    manifest_df = write_token_files(
        create_docs_df(spark, rows[::-1]), output_dir, path, end_id
    )
    # Simulate an orphan file left by a failed task.
    Path(output_dir, "tokens-000000-lost.tokens").write_bytes(b"\1\2\3")

    token_ids = encode(Tokenizer.from_file(path), [text for _, text in rows], end_id)
    expected = zip(
        [doc_id for doc_id, _ in rows],
        accumulate(map(len, token_ids), initial=0),
        token_ids,
    )
    assert sorted(
        collect_sorted_rows(read_token_files(spark, output_dir)), key=lambda row: row[1]
    ) == [*expected]

    parts = sorted(manifest_df.collect())
    token_arrays = [
        np.memmap(f"{output_dir}/{part.name}.tokens", f"<u{token_bytes}", "r")
        for part in parts
    ]
    assert np.concatenate(token_arrays).tolist() == list(chain.from_iterable(token_ids))
    assert [part.token_base for part in parts[1:]] == list(
        accumulate(map(len, token_arrays[:-1]))
    )
    with pytest.raises(LocationError):
        write_token_files(create_docs_df(spark, rows), output_dir, path, end_id)


def test_checksums_match_reference_on_sample_data(spark, sample_shop, path):
    docs = sorted(
        (row.doc_id, row.text) for row in read_records(sample_shop, "documents")
    )
    token_ids = encode(Tokenizer.from_file(path), [text for _, text in docs], 2)
    expected = [
        (doc_id, offset, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for (doc_id, _), offset, doc_tokens in zip(
            docs, accumulate(map(len, token_ids), initial=0), token_ids
        )
    ]
    assert (
        collect_sorted_rows(queries.token_file_checksums(spark, sample_shop))
        == expected
    )
