"""Test multi-index nearest neighbor search against a brute-force reference."""

import math
import random

import numpy as np
import pytest

from orderlake.llm import multi_index, queries
from orderlake.llm.multi_index import MultiIndex, Quantiser
from tests.llm.corpus import create_docs_df, with_sequential_ids
from tests.support import assert_rows_equal, read_records, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_nearest_neighbors(
    vectors: dict[int, list], query_id: int, k: int
) -> list[tuple]:
    scores = [
        (-math.sumprod(vectors[query_id], v), vec_id) for vec_id, v in vectors.items()
    ]
    top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
    return [
        (query_id, rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(top_k, 1)
    ]


def test_traverse_yields_all_cells_ordered_by_total_distance():
    points = np.random.default_rng(1).normal(size=(200, 7))
    quantiser = Quantiser.fit(points, 9)
    cell_distances = np.add.outer(*quantiser.distances(points[0])).ravel()
    assert list(quantiser.traverse(points[0])) == np.argsort(cell_distances).tolist()


def test_exhaustive_search_is_exact_with_ties_skewed_cells_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(multi_index, "ENTRIES_PER_SHARD", 25)
    monkeypatch.setattr(multi_index, "QUERIES_PER_BLOCK", 40)
    rng = random.Random(1)
    valid_vectors = [
        [rng.gauss(0, scale) for _ in range(5)] for scale in [1, 30] * 50
    ] + [[0.1] * 5] * 60
    vectors = dict(with_sequential_ids(rng.sample(valid_vectors, len(valid_vectors))))
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1.0, None],
        [math.nan] * 5,
        [1.0, math.inf],
    ]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, valid_vectors[0]),
        *enumerate(invalid_vectors, 500),
    ]
    vectors_df = create_docs_df(spark, [*rows, (-7, [2.0, 1.0])], VECTORS_SCHEMA)
    vectors[-7] = [2.0, 1.0, 0, 0, 0]

    actual_df = MultiIndex.build(vectors_df, sample_size=50).search(
        vectors_df, 7, len(vectors)
    )
    assert_rows_equal(
        actual_df,
        [
            row
            for query_id in vectors
            for row in reference_nearest_neighbors(vectors, query_id, 7)
        ],
    )


@pytest.mark.parametrize("count", [1, 4])
def test_returns_all_other_vectors_when_k_exceeds_index_size(spark, count):
    vectors = dict(with_sequential_ids([i - 1.5] for i in range(count)))
    vectors_df = create_docs_df(spark, list(vectors.items()), VECTORS_SCHEMA)
    index = MultiIndex.build(vectors_df)
    actual_df = index.search(vectors_df, 20, index.candidates_for(vectors_df, 20))
    assert_rows_equal(
        actual_df,
        [
            row
            for query_id in vectors
            for row in reference_nearest_neighbors(vectors, query_id, 20)
        ],
    )


def test_recall_on_sample_embeddings(spark, large_corpus):
    vectors = {
        row.vec_id: row.embedding for row in read_records(large_corpus, "embeddings")
    }
    ground_truth = {
        (q, vec_id)
        for q in vectors
        if q % 20 == 0
        for _, _, vec_id, _ in reference_nearest_neighbors(vectors, q, 20)
    }
    actual = collect_sorted_rows(queries.nearest_neighbours(spark, large_corpus))
    assert len(actual) == len(ground_truth)
    assert (
        0.9
        <= len(ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in actual})
        / len(ground_truth)
        < 1
    )
    exact_scores = [
        math.sumprod(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, abs=1e-14)
