"""Test that both language models match reference implementations regardless of partitioning."""

import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from math import log10, prod

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import key_counts, queries
from orderlake.llm.context_tree import (
    Level,
    compute_code_lengths,
    extract_ngrams,
    high_bytes_mask,
)
from orderlake.llm.key_counts import TextBlocks
from orderlake.llm.language_models import ContextTreeModel, UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    with_sequential_ids,
    generate_words,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    read_records,
    collect_sorted_rows,
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def iter_bit_contexts(text: str | None, depth: int):
    padded = b"\xff" * depth + b" ".join(split_words(text)) + b"\xff"
    for pos in range(depth, len(padded)):
        bits = f"{padded[pos]:08b}"
        yield from (
            (bits[:n], padded[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


def reference_ctw_scores(train_texts: list, texts: list, depth: int) -> list[float]:
    """Return each text's log10 probability under context tree weighting (CTW).

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for tree, context, bit in (
        event for text in train_texts for event in iter_bit_contexts(text, depth)
    ):
        for length in range(depth + 1):
            counts[tree, context[:length]][bit] += 1
            children[tree, context[:length]].add(context[: length + 1])

    def weighted_prob(
        tree: str, node: bytes, context: bytes = b"", bit: int | None = None
    ) -> Fraction:
        bit_counts = [
            count + (value == bit) for value, count in enumerate(counts[tree, node])
        ]
        numerator = prod(prod(range(1, 2 * count, 2)) for count in bit_counts)
        kt_estimate = Fraction(numerator, prod(range(2, 2 * sum(bit_counts) + 1, 2)))
        if len(node) == depth:
            return kt_estimate
        on_path = {context[: len(node) + 1]} - {b""}
        off_path_prob = prod(
            baseline_prob(tree, child) for child in children[tree, node] - on_path
        )
        return (
            kt_estimate
            + off_path_prob
            * prod(weighted_prob(tree, child, context, bit) for child in on_path)
        ) / 2

    baseline_prob = cache(weighted_prob)
    log_prob = cache(
        lambda tree, *args: log10(
            weighted_prob(tree, b"", *args) / baseline_prob(tree, b"")
        )
    )
    return [
        sum(log_prob(*event) for event in iter_bit_contexts(text, depth))
        for text in texts
    ]


def reference_unigram_scores(train_texts: list, texts: list) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    counts_per_text = [
        [counts[token] for token in [*split_words(text), None]] for text in texts
    ]
    return [
        (len(cs), sum(map(bool, cs)), sum(log10((c + 1) / total) for c in cs))
        for cs in counts_per_text
    ]


@pytest.mark.parametrize("depth, n_training", [(3, 12), (7, 12), (5, 0)])
def test_scores_match_reference_implementations(spark, monkeypatch, depth, n_training):
    for name, value in {
        "BLOCK_BYTES": 100,
        "KEYS_PER_SHARD": 40,
        "PENDING_KEYS": 50,
    }.items():
        monkeypatch.setattr(key_counts, name, value)
    rng = random.Random(1)
    texts = [
        *(" ".join(generate_words(rng, 8)) for _ in range(6)),
        *EDGE_CASE_TEXTS,
        "ba ko " * 1_000,
    ]
    rows = [*with_sequential_ids(texts), (0, texts[0]), (None, texts[1])]
    train_df = create_docs_df(spark, rows[:n_training])
    blocks = TextBlocks.of(create_docs_df(spark, rows))
    ids, eval_texts = zip(*rows)

    ctw_scores_df = (
        ContextTreeModel.fit(train_df, depth)
        .score(blocks)
        .drop("row_id", "bits_per_byte")
    )
    assert_rows_equal(
        ctw_scores_df,
        list(zip(ids, reference_ctw_scores(texts[:n_training], eval_texts, depth))),
    )
    expected = [
        (doc_id, *row)
        for doc_id, row in zip(
            ids, reference_unigram_scores(texts[:n_training], eval_texts)
        )
    ]
    assert_rows_equal(UnigramModel.fit(train_df).score(blocks).drop("row_id"), expected)


def test_next_byte_probabilities_sum_to_one():
    ngrams, _ = extract_ngrams(pa.array(["abracadabra abraca", "cadabra é"]), 4)
    levels = Level.of_grams(*np.unique(ngrams, return_counts=True), 4).up_to(0)
    for context in extract_ngrams(pa.array(["abrxcada"]), 4)[0] & ~high_bytes_mask(1):
        lengths = compute_code_lengths(levels, np.arange(256) << 56 | context)
        assert (2**-lengths).sum() == pytest.approx(1)


def test_context_tree_is_comparable_to_unigram_on_held_out_documents(
    spark, sample_shop
):
    docs = sorted(
        (row.doc_id, row.text) for row in read_records(sample_shop, "documents")
    )
    held_out_mask = [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id, _ in docs]
    train_texts = [
        text for (_, text), is_held_out in zip(docs, held_out_mask) if not is_held_out
    ]
    baseline = reference_unigram_scores(train_texts, [text for _, text in docs])
    n_train_tokens = sum(
        row[0] for row, is_held_out in zip(baseline, held_out_mask) if not is_held_out
    )

    scores_df = queries.language_model_scores(spark, sample_shop)
    actual = collect_sorted_rows(scores_df)
    assert [row[:6] for row in actual] == [
        (doc_id, is_held_out, n_tokens, n_known, n_train_tokens, pytest.approx(score))
        for (doc_id, _), is_held_out, (n_tokens, n_known, score) in zip(
            docs, held_out_mask, baseline
        )
    ]
    # The unigram model has an advantage: it does not encode out-of-vocabulary words byte by byte.
    unigram_score, ctw_score = (
        sum(row[column] for row in actual if row[1]) for column in (5, 6)
    )
    assert ctw_score / unigram_score < 1.02
    final_plan = get_physical_plan(scores_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("documents.parquet") == 1
