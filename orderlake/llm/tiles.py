"""Compare near-duplicate candidates within a single task.

A *tile* covers the node pairs within one block of an LSH bucket, or those between two blocks. Each
row is a ``node`` from ``block``, assigned to the ``tile`` that compares it with block ``other``.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from orderlake.llm import arrays
from orderlake.llm.minhash import MinHash

COLUMNS = "tile band block other node component n_shingles reach signature".split()
PAIRS_AT_ONCE = 1 << 17

_SORT_KEYS = [("tile", "ascending"), ("block", "ascending")]


def filter_candidate_rows(table: pa.Table, minhash: MinHash) -> pa.Table:
    """Keep the rows that pass the Bayesian test against at least one row of another component."""
    table, is_candidate = table.sort_by(_SORT_KEYS), np.zeros(len(table), bool)
    for left, right in _iter_candidate_pairs(table, minhash):
        is_candidate[left] = is_candidate[right] = True
    arrays.release_memory()
    return table.select(COLUMNS).filter(is_candidate)


def find_spanning_edges(table: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify candidate pairs on their full ``shingles`` and return edges that merge components.

    Pairs that are already connected are skipped, so there are fewer edges than rows regardless of
    how many pairs are similar.
    """
    table, edges = table.sort_by(_SORT_KEYS), []
    node = table["node"].to_numpy()
    component = table["component"].to_numpy().copy()
    shingles, offsets = arrays.from_lists(table["shingles"])
    shingle_ids, unique_shingles = pd.factorize(shingles)
    shingle_sets = np.split(shingle_ids, offsets[1:-1])
    sizes = np.diff(offsets)
    shingle_mask = np.zeros(len(unique_shingles), bool)
    for left, right in _iter_candidate_pairs(table, minhash):
        for run in arrays.find_runs(left):
            row, candidates = left[run.start], right[run]
            candidates = candidates[component[candidates] != component[row]]
            shingle_mask[shingle_sets[row]] = True
            n_common = np.array(
                [
                    np.count_nonzero(shingle_mask[shingle_sets[other]])
                    for other in candidates
                ],
                int,
            )
            shingle_mask[shingle_sets[row]] = False
            for other in candidates[
                minhash.is_similar(n_common, sizes[row], sizes[candidates])
            ]:
                if component[other] != component[row]:
                    component[component == component[other]] = component[row]
                    edges.append((row, other))
    arrays.release_memory()
    left, right = node[np.array(edges, int).reshape(-1, 2)].T
    return pa.table({"left": left, "right": right})


def _iter_candidate_pairs(
    table: pa.Table, minhash: MinHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    component, size, max_overlap, band = (
        table[name].to_numpy() for name in ("component", "n_shingles", "reach", "band")
    )
    signatures = minhash.as_matrix(table["signature"].combine_chunks())
    band_keys = signatures.view("<u8")[:, : minhash.bands]
    for left, right in _iter_pair_batches(table):
        is_candidate = minhash.is_similar(
            np.minimum(max_overlap[left], max_overlap[right]), size[left], size[right]
        )
        is_candidate &= component[left] != component[right]
        left = left[is_candidate]
        right = right[is_candidate]
        unpruned = minhash.surviving(signatures, left, right)
        left, right = left[unpruned], right[unpruned]
        # Deduplicate pairs that collide in several bands by emitting them only for the first one.
        is_first_band = (band_keys[left] == band_keys[right]).argmax(axis=1) == band[
            left
        ]
        yield left[is_first_band], right[is_first_band]


def _iter_pair_batches(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's pairs in batches of about `PAIRS_AT_ONCE`."""
    tile, block, other_block = (
        table[name].to_numpy() for name in ("tile", "block", "other")
    )
    indices = np.arange(len(tile))
    tile_end = np.searchsorted(tile, tile, "right")
    block_keys = 2 * tile_end + (block > other_block)
    right_start = np.where(
        block == other_block,
        indices + 1,
        np.searchsorted(block_keys, block_keys, "right"),
    )
    n_pairs = tile_end - right_start
    for chunk in arrays.find_runs(
        arrays.lengths_to_offsets(n_pairs)[:-1] // PAIRS_AT_ONCE
    ):
        left = np.repeat(indices[chunk], n_pairs[chunk])
        yield left, right_start[left] + arrays.get_positions_in_runs(left)
