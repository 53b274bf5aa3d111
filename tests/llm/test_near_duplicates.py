"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import near_duplicates, tiles
from orderlake.llm.components import connected_components
from orderlake.llm.minhash import MinHash
from orderlake.llm.near_duplicates import find_duplicate_groups, remove_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    with_sequential_ids,
    generate_words,
)
from tests.support import assert_rows_equal, frame, collect_sorted_rows


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def least_reachable(edges: list[tuple]) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_clusters(rows: list[tuple]) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    component_ids = least_reachable(
        [
            (m, n)
            for (m, a), (n, b) in combinations(candidates, 2)
            if 4 * len(a & b) >= 3 * len(a | b)
        ]
    )
    return [
        (doc_id, len(shingle_set), component_ids.get(doc_id, doc_id))
        for doc_id, shingle_set in doc_shingles
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


def test_groups_match_brute_force_with_skewed_buckets_chains_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 8)
    monkeypatch.setattr(tiles, "PAIRS_AT_ONCE", 20)
    rng = random.Random(1)
    original, shared_prefix, chain_words, long_doc = (
        generate_words(rng, size) for size in (150, 60, 700, 60_000)
    )
    texts = [replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(120)]
    texts += [
        shared_prefix + generate_words(rng, rng.randint(4, 40)) for _ in range(120)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 600, 12)]
    texts += [long_doc, replace_random_words(rng, long_doc, 900), long_doc[:40_000]]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    rows = [
        *with_sequential_ids(texts),
        (None, texts[0]),
        (None, None),
        (3, texts[3]),
        (-(2**62), "one"),
    ]
    assert_rows_equal(
        find_duplicate_groups(create_docs_df(spark, rows)),
        reference_duplicate_clusters(rows),
    )


def test_keeps_one_document_per_group_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [words[:44], words[:34], words[100:145], words[100:134]]
    rows = with_sequential_ids(map(" ".join, texts))
    rows += [rows[0], rows[1], (7, None), (8, None), (None, "same"), (None, "same")]
    docs_df = create_docs_df(spark, rows)
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        0,
        2,
        3,
        7,
        8,
        None,
        None,
    ]


@pytest.mark.parametrize("links_per_task", [25, 1_000])
def test_connected_components_on_chain_and_star_graphs(spark, links_per_task):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(40)] + [
        (500, -node) for node in range(1, 30)
    ]
    edges += [(rng.randrange(100, 150), rng.randrange(100, 150)) for _ in range(30)]
    components_df = connected_components(
        frame(spark, "left long, right long", edges), links_per_task
    )
    assert dict(collect_sorted_rows(components_df)) == least_reachable(edges)


@pytest.mark.parametrize("shared, survivors", [(60, 300), (20, 0)])
def test_bayesian_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    shared, survivors
):
    minhash, n_unique = MinHash(), (80 - shared) // 2
    word_lists = [[f"{pair}-{i}" for i in range(84)] for pair in range(300)]
    texts = [
        " ".join(part)
        for words in word_lists
        for part in (words[:-n_unique], words[n_unique:])
    ]
    signatures = minhash.as_matrix(minhash.sketch(pa.array(texts))["signature"])
    left = np.arange(0, len(texts), 2)
    match_rates = (signatures[left] == signatures[left + 1]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(shared / 80, abs=0.01)
    assert match_rates.std() == pytest.approx(
        (0.75 * 0.25 / minhash.hashes) ** 0.5, rel=0.2
    )
    assert len(minhash.surviving(signatures, left, left + 1)) == survivors


def test_minhash_bounds_match_posterior_and_miss_probability():
    minhash = MinHash(miss_probability=0.008)
    similarity = np.linspace(0, 1, 100_001)

    def mass_above_threshold(matches: int) -> float:
        density = similarity**matches * (1 - similarity) ** (32 - matches)
        return density[similarity >= 0.75].sum() / density.sum()

    min_matches = minhash.least_matches[0]
    assert (
        mass_above_threshold(min_matches - 1)
        < 0.001
        <= mass_above_threshold(min_matches)
    )
    assert (
        (1 - 0.75**4) ** minhash.bands <= 0.008 < (1 - 0.75**4) ** (minhash.bands - 1)
    )
    with pytest.raises(ValueError):
        MinHash(threshold=75)
