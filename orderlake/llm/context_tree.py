"""Byte-level context-tree weighting (CTW), computed on one part of the tree at a time.

Each byte is decomposed into eight binary decisions. Each decision, identified by the bits before
it, has its own context tree over the preceding bytes. A node counts the zeros and ones observed
after its context. Its weighted probability is the mean of its Krichevsky-Trofimov (KT) estimate
and the product of its children's weighted probabilities.

An *n-gram* packs a byte and its context into a 64-bit integer: the byte in the highest position,
then the preceding bytes, most recent first. A node key replaces that byte with the decision ID.
"""

from dataclasses import dataclass
from math import lgamma, log, pi

import numpy as np
import pandas as pd
import pyarrow as pa

from orderlake.llm import arrays

MAX_DEPTH = 7
# This byte never occurs in UTF-8. It terminates each text and pads its initial context.
BOUNDARY = 0xFF


def high_bytes_mask(num_bytes: int) -> int:
    """Return a mask for the ``num_bytes`` highest bytes of a signed 64-bit integer."""
    return -1 << 8 * (8 - num_bytes)


def extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram for each byte and end-of-text marker, plus each text's offset into them."""
    data, offsets = arrays.as_bytes(texts)
    padded = np.insert(data, np.repeat(offsets, 8), BOUNDARY)
    padding_idx = (offsets + 8 * np.arange(len(offsets)))[:, None] + np.arange(1, 8)
    is_coded = np.ones(len(padded), bool)
    is_coded[padding_idx] = False
    ngrams = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))[is_coded[7:]]
    return ngrams & high_bytes_mask(depth + 1), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class Level:
    """The nodes at one depth of the tree, sorted by key.

    ``own_share`` is the posterior probability that a longer context adds no information.
    """

    depth: int
    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def of_grams(cls, ngrams: np.ndarray, counts: np.ndarray, depth: int) -> "Level":
        """Build the leaf level from n-gram counts."""
        keys, bits = map(
            np.concatenate,
            zip(*(_get_node_keys_and_bits(ngrams, bit_idx) for bit_idx in range(8))),
        )
        order = np.argsort(keys)
        keys = keys[order]
        bits = bits[order]
        counts = np.tile(counts, 8)[order]
        keys, zeros, ones = _sum_by_key(keys, counts * ~bits, counts * bits)
        return cls(
            depth, keys, zeros, ones, _log_kt_estimate(zeros, ones), np.ones(len(keys))
        )

    @classmethod
    def of_children(cls, depth: int, keys: np.ndarray, *columns: np.ndarray) -> "Level":
        """Build the level at ``depth`` from its children's keys, zeros, ones and log_weighted."""
        keys, zeros, ones, log_children = _sum_by_key(
            keys & high_bytes_mask(depth + 1), *columns
        )
        log_kt = _log_kt_estimate(zeros, ones)
        log_total = np.logaddexp(log_kt, log_children)
        return cls(
            depth, keys, zeros, ones, log_total - log(2), np.exp(log_kt - log_total)
        )

    def up_to(self, depth: int) -> list["Level"]:
        """Return the levels from ``depth`` down to this one, building the ancestors bottom-up."""
        if depth == self.depth:
            return [self]
        columns = self.zeros, self.ones, self.log_weighted
        parent_level = self.of_children(self.depth - 1, self.keys, *columns)
        return [*parent_level.up_to(depth), self]


def compute_code_lengths(levels: list[Level], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's byte, given ``levels`` ordered root first."""
    lengths = np.zeros(len(ngrams))
    for bit_idx in range(8):
        keys, bits = _get_node_keys_and_bits(ngrams, bit_idx)
        probability = np.zeros(len(ngrams))
        remaining_weight = np.ones(len(ngrams))
        for level in (level for level in levels if len(level.keys)):
            lookup_keys = keys & high_bytes_mask(level.depth + 1)
            node_idx = np.searchsorted(level.keys, lookup_keys).clip(
                max=len(level.keys) - 1
            )
            zeros = level.zeros[node_idx]
            ones = level.ones[node_idx]
            weight = (
                remaining_weight
                * level.own_share[node_idx]
                * (level.keys[node_idx] == lookup_keys)
            )
            probability += (
                weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            )
            remaining_weight -= weight
        # Beyond the longest observed context, both bit values are equally likely.
        lengths -= np.log2(probability + remaining_weight / 2)
    return lengths


def _get_node_keys_and_bits(
    ngrams: np.ndarray, bit_idx: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf key and bit value for bit ``bit_idx`` of each n-gram's byte."""
    byte = ngrams >> 56 & 0xFF
    bit_prefix = (0x100 | byte) >> (8 - bit_idx)
    return bit_prefix << 56 | ngrams & ~high_bytes_mask(1), (
        byte >> (7 - bit_idx) & 1
    ).astype(bool)


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    starts = arrays.find_run_starts(keys)
    return [keys[starts], *(np.add.reduceat(column, starts) for column in columns)]


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    return (
        _log_gamma(zeros, 0.5)
        + _log_gamma(ones, 0.5)
        - _log_gamma(zeros + ones, 1)
        - log(pi)
    )


def _log_gamma(counts: np.ndarray, shift: float) -> np.ndarray:
    codes, unique_counts = pd.factorize(counts)
    return np.fromiter(map(lgamma, unique_counts + shift), float, len(unique_counts))[
        codes
    ]
