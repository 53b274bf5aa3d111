"""Approximate maximum inner product search using an inverted multi-index.

Each vector is split into two subvectors that are quantised separately, and the pair of centroids
identifies its cell. A query ranks the centroids of each codebook by distance (the negated inner
product). A heap then yields cells in order of summed distance until they contain enough
candidates. Only those candidates are scored exactly.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import is_finite
from orderlake.llm import arrays
from orderlake.llm.frames import map_batches, materialize, materialize_and_count
from orderlake.session import ship_library

ENTRIES_PER_CELL = 16
MAX_CENTROIDS = 512
ENTRIES_PER_SHARD = 8_192
QUERIES_PER_BLOCK = 2_048
QUERIES_PER_BATCH = 256

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, cell int"


@dataclass(frozen=True)
class Quantiser:
    """A product quantiser with two equally sized codebooks, one per subvector."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, centroids: int, iterations: int = 12
    ) -> "Quantiser":
        """Train the codebooks by running k-means on each subspace of the sample."""
        return cls(
            tuple(
                _k_means(subvectors, centroids, iterations)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def centroids(self) -> int:
        """The number of centroids per codebook. The number of cells is its square."""
        return len(self.codebooks[0])

    def as_matrix(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert embeddings to a matrix, zero-padded or truncated to the index dimension."""
        return _as_matrix(
            embeddings, sum(codebook.shape[1] for codebook in self.codebooks)
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_codes, second_codes = map(
            _find_nearest_centroids, _split_subvectors(vectors), self.codebooks
        )
        return (first_codes * self.centroids + second_codes).astype(np.int32)

    def distances(self, query: np.ndarray) -> list[np.ndarray]:
        """Return the distances from each query subvector to the centroids of its codebook."""
        return [
            -(codebook @ subvector)
            for codebook, subvector in zip(self.codebooks, _split_subvectors(query))
        ]

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first, by best-first search over the grid of centroid ranks."""
        distances = self.distances(query)
        n_centroids = self.centroids
        rows, columns = (np.argsort(dists, stable=True).tolist() for dists in distances)
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * n_centroids + columns[column]
            if column + 1 < n_centroids:
                heapq.heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < n_centroids:
                heapq.heappush(
                    frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0)
                )


@dataclass(frozen=True)
class MultiIndex:
    """An index of materialized ``entries`` (vec_id, embedding, cell), its quantiser and cell sizes."""

    entries: DataFrame
    quantiser: Quantiser
    cell_sizes: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, sample_size: int = 16_384) -> "MultiIndex":
        """Index the rows that pass `filter_valid_vectors`, training on at most ``sample_size``."""
        entries, n_entries = materialize_and_count(
            filter_valid_vectors(vectors), "vectors"
        )
        dim = entries.agg(F.max(F.size("embedding"))).first()[0] or 1
        sample = _as_matrix(
            _sample_by_hash(entries, sample_size, n_entries)["embedding"], dim
        )
        n_centroids = min(isqrt(n_entries // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
        quantiser = Quantiser.fit(sample, n_centroids)

        @F.arrow_udf("int")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(quantiser.cells(quantiser.as_matrix(embeddings)))

        ship_library(vectors.sparkSession)
        entries = materialize(
            entries.withColumn("cell", assign_cell("embedding")), "multi-index"
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(n_centroids**2, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, quantiser, cell_sizes)

    def candidates_for(
        self, queries: DataFrame, k: int, recall: float = 0.95, sample_size: int = 256
    ) -> int:
        """Estimate the number of candidates per query needed to reach ``recall`` at ``k``.

        Ground truth is a brute-force scan of all entries for at most ``sample_size`` queries.
        """
        queries = filter_valid_vectors(queries)
        quantiser = self.quantiser
        sample = _sample_by_hash(queries, sample_size, queries.count())
        query_ids = sample["vec_id"].to_numpy()
        vectors = quantiser.as_matrix(sample["embedding"])

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = _Entries.of(batch, quantiser)
                yield entries.best(query_ids, vectors, vectors @ entries.vectors.T, k)

        ground_truth = _select_top_k(
            map_batches(self.entries, search_exact, _CANDIDATE_SCHEMA), k
        ).toArrow()
        required_counts = []
        for query_id, vector in zip(query_ids, vectors):
            order = np.argsort(
                np.add.outer(*quantiser.distances(vector)).ravel(), stable=True
            )
            scan_offsets = arrays.lengths_to_offsets(self.cell_sizes[order])[
                np.argsort(order)
            ]
            cells = ground_truth["cell"].to_numpy()[
                ground_truth["query_id"].to_numpy() == query_id
            ]
            required_counts.extend(scan_offsets[cells] + 1)
        return int(np.quantile(required_counts or [0], recall, method="higher"))

    def search(self, queries: DataFrame, k: int, min_candidates: int) -> DataFrame:
        """Return the top ``k`` of at least ``min_candidates`` scanned entries for each valid query.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact inner product as
        ``score``. Ties go to the smaller id, and the entry with the query's own id is excluded.
        Invalid queries are dropped by `filter_valid_vectors`.

        Entries are range-partitioned by cell into evenly sized shards, so a skewed cell spans
        several. Each task processes one shard and one block of the queries that probe it.
        """
        quantiser = self.quantiser
        cell_sizes = self.cell_sizes
        cell_offsets = arrays.lengths_to_offsets(cell_sizes)
        n_entries = max(cell_sizes.sum(), 1)
        shard_size = ceil(n_entries / ceil(n_entries / ENTRIES_PER_SHARD))
        queries, n_queries = materialize_and_count(
            filter_valid_vectors(queries), "queries"
        )
        n_blocks = max(ceil(n_queries / QUERIES_PER_BLOCK), 1)

        @F.arrow_udf("long")
        def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            cell = cells.to_numpy()
            return pa.array(
                (cell_offsets[cell] + hashes.to_numpy() % cell_sizes[cell])
                // shard_size
            )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _route_queries_to_shards(
                    batch, quantiser, cell_sizes, max(min_candidates, k + 1), shard_size
                )

        def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
            return _Entries.of(entries, quantiser).rerank(probes, quantiser, k)

        entries = self.entries.withColumns(
            {
                "shard": assign_shard("cell", F.xxhash64("vec_id")),
                "block": F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))),
            }
        )
        probes = map_batches(
            queries.repartition(max(ceil(n_queries / QUERIES_PER_BATCH), 1)),
            route_queries,
            f"{queries.schema.toDDL()}, shard long, cells array<int>",
        ).withColumn("block", F.pmod(F.hash("vec_id"), F.lit(n_blocks)))
        cogrouped = entries.groupBy("shard", "block").cogroup(
            probes.groupBy("shard", "block")
        )
        top_k = _select_top_k(cogrouped.applyInArrow(rerank, _CANDIDATE_SCHEMA), k)
        return top_k.select("query_id", "rank", "vec_id", "score")


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows of ``vectors`` (vec_id, embedding) that are valid for indexing or search.

    Drops null ids and vectors that are null, all zero, or contain a null or non-finite value.
    Deduplicates by id, keeping the lexicographically smallest vector. Short vectors are kept and
    zero-padded downstream.
    """
    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    return (
        vectors.filter(F.col("vec_id").isNotNull() & is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


@dataclass(frozen=True)
class _Entries:
    """The index entries held in memory by one task, sorted by cell."""

    ids: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, quantiser: Quantiser) -> "_Entries":
        rows = rows.sort_by("cell")
        vectors = quantiser.as_matrix(rows["embedding"])
        return cls(rows["vec_id"].to_numpy(), rows["cell"].to_numpy(), vectors)

    def rerank(self, probes: pa.Table, quantiser: Quantiser, k: int) -> pa.Table:
        """Score each cell against the queries that probe it, and keep the top ``k`` per query."""
        results = []
        for start in range(0, max(len(probes), 1), QUERIES_PER_BATCH):
            batch = probes.slice(start, QUERIES_PER_BATCH)
            queries = quantiser.as_matrix(batch["embedding"])
            cells, offsets = arrays.from_lists(batch["cells"])
            order = np.argsort(cells, stable=True)
            cells = cells[order]
            query_idx = arrays.offsets_to_parent_indices(offsets)[order]
            scores = np.full((len(queries), len(self.ids)), -np.inf)
            for run in arrays.find_runs(cells):
                cell_slice = slice(
                    *np.searchsorted(
                        self.cells, [cells[run.start], cells[run.start] + 1]
                    )
                )
                scores[query_idx[run], cell_slice] = (
                    queries[query_idx[run]] @ self.vectors[cell_slice].T
                )
            results.append(self.best(batch["vec_id"].to_numpy(), queries, scores, k))
        return pa.Table.from_batches(results)

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, scores: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return the top ``k`` entries for each query.

        Floating-point rounding in a matrix product varies by position, so the top candidates are
        rescored with a fixed summation order to give identical vectors identical scores.
        """
        tolerance = 1e-12 * np.linalg.norm(self.vectors, axis=1).max(initial=0)
        top_indices = [np.zeros(0, int)]
        top_scores = [np.zeros(0)]
        for query_id, query, query_scores in zip(query_ids, queries, scores):
            candidates = np.flatnonzero(
                (query_scores > -np.inf) & (self.ids != query_id)
            )
            if len(candidates) > k:
                cutoff = np.partition(query_scores[candidates], -k)[
                    -k
                ] - tolerance * np.linalg.norm(query)
                candidates = candidates[query_scores[candidates] >= cutoff]
            exact_scores = np.cumsum(self.vectors[candidates] * query, axis=1)[:, -1]
            order = np.lexsort([self.ids[candidates], -exact_scores])[:k]
            top_indices.append(candidates[order])
            top_scores.append(exact_scores[order])
        entry_idx = np.concatenate(top_indices)
        return pa.record_batch(
            {
                "query_id": np.repeat(
                    query_ids, [len(indices) for indices in top_indices[1:]]
                ),
                "vec_id": self.ids[entry_idx],
                "score": np.concatenate(top_scores),
                "cell": self.cells[entry_idx],
            }
        )


def _route_queries_to_shards(
    queries: pa.RecordBatch,
    quantiser: Quantiser,
    cell_sizes: np.ndarray,
    min_candidates: int,
    shard_size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed shard, listing the cells to probe in that shard."""
    cell_offsets = arrays.lengths_to_offsets(cell_sizes)
    size_by_cell = cell_sizes.tolist()
    first_shard = cell_offsets[:-1] // shard_size
    last_shard = (cell_offsets[1:] - 1) // shard_size
    for query_idx, query in enumerate(quantiser.as_matrix(queries["embedding"])):
        probed_cells, remaining = [], min_candidates
        for cell in filter(size_by_cell.__getitem__, quantiser.traverse(query)):
            probed_cells.append(cell)
            if (remaining := remaining - size_by_cell[cell]) <= 0:
                break
        cells = np.sort(np.array(probed_cells, np.int32))
        cells = np.repeat(cells, last_shard[cells] - first_shard[cells] + 1)
        shards = first_shard[cells] + arrays.get_positions_in_runs(cells)
        shard_starts = arrays.find_run_starts(shards)
        rows = queries.take(np.full(len(shard_starts), query_idx))
        rows = rows.append_column("shard", pa.array(shards[shard_starts]))
        yield rows.append_column(
            "cells", arrays.as_lists(cells, np.append(shard_starts, len(cells)))
        )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` per query. Spark also applies the limit per task, bounding the shuffle."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _sample_by_hash(vectors: DataFrame, size: int, count: int) -> pa.Table:
    """Sample ``size`` of ``count`` rows by lowest id hash, prefiltering to keep the sort small."""
    hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(max(count, 1)))
    return (
        vectors.filter(hash_bucket < 2 * size)
        .orderBy(hash_bucket, "vec_id")
        .limit(size)
        .toArrow()
    )


def _as_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values, offsets = arrays.from_lists(embeddings)
    lengths = np.diff(offsets)
    has_value = np.arange(lengths.max(initial=dim)) < lengths[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = values
    return matrix[:, :dim]


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def _k_means(points: np.ndarray, count: int, iterations: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first distinct points. Assumes random input order."""
    distinct = list({point.tobytes(): point for point in points}.values())
    centroids = np.resize(np.array(distinct[:count]), (count, points.shape[1]))
    for _ in range(iterations):
        membership = (
            _find_nearest_centroids(points, centroids) == np.arange(count)[:, None]
        )
        sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            sizes > 0, membership @ points / np.maximum(sizes, 1), centroids
        )
    return centroids
