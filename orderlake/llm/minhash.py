"""Shingling, MinHash signatures, and sequential Bayesian pruning of candidate pairs."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from orderlake.llm import arrays
from orderlake.llm.words import hash_words, split_words

# Signatures store 16 bits per minimum, so the four values of a band form one 64-bit key.
BAND_ROWS = 4
BAND_BYTES = 8
BATCH_HASHES = 32
_CACHED_SHINGLES = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration and operations for near-duplicate detection.

    A pair at or above the Jaccard ``threshold`` shares no band with probability at most
    ``miss_probability``. Bayesian pruning adds a false negative rate of about the same size.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    miss_probability: float = 1e-6
    min_hashes: int = 256
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def bands(self) -> int:
        """The number of LSH bands required to meet ``miss_probability``."""
        return ceil(log(self.miss_probability) / log(1 - self.threshold**BAND_ROWS))

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return BATCH_HASHES * ceil(
            max(self.min_hashes, self.bands * BAND_ROWS) / BATCH_HASHES
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative match count a pair needs after each batch to remain a candidate.

        Under a uniform prior, m matches among n give the posterior Beta(m + 1, n - m + 1). Its
        mass above the threshold t is the probability that Binomial(n + 1, t) is at most m.
        """
        t = self.threshold
        sample_sizes = range(BATCH_HASHES, self.hashes + 1, BATCH_HASHES)
        alpha = self.miss_probability / len(sample_sizes)

        def binomial_pmf(n: int, m: int) -> float:
            return np.exp(log(comb(n, m)) + m * log(t) + (n - m) * log(1 - t))

        return [
            sum(
                cdf < alpha
                for cdf in accumulate(binomial_pmf(n + 1, m) for m in range(n))
            )
            for n in sample_sizes
        ]

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's distinct 64-bit ``shingles``, ``n_shingles``, ``fingerprint`` and
        ``signature``. Identical sets share a fingerprint, which is null for an empty set.
        """
        values, offsets = self._shingles(texts)
        shingle_sets = [np.sort(values[start:end]) for start, end in pairwise(offsets)]
        shingle_sets = [
            shingles[arrays.find_run_starts(shingles)] for shingles in shingle_sets
        ]
        sizes = np.fromiter(map(len, shingle_sets), np.int64, len(shingle_sets))
        fingerprints = [
            xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        return {
            "shingles": arrays.as_lists(
                np.concatenate(shingle_sets), arrays.lengths_to_offsets(sizes)
            ),
            "n_shingles": pa.array(sizes),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "signature": pa.array(
                map(bytes, self._signatures(values, offsets)), pa.binary()
            ),
        }

    def as_matrix(self, signatures: pa.Array) -> np.ndarray:
        """Convert binary signatures to a matrix with one row per signature."""
        return arrays.as_bytes(signatures)[0].view("<u2").reshape(-1, self.hashes)

    def surviving(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compare pairs of signature rows batch by batch, pruning those with too few matches.

        Returns the indices of the remaining pairs.
        """
        active = np.arange(len(left))
        matches = np.zeros(len(left), int)
        batches = np.split(signatures, len(self.least_matches), axis=1)
        for batch, min_matches in zip(batches, self.least_matches):
            matches += (batch[left[active]] == batch[right[active]]).sum(axis=1)
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return active

    def is_similar(self, intersection_size, left_size, right_size):
        """Return whether Jaccard similarity meets the threshold. Accepts arrays or columns."""
        union_size = left_size + right_size - intersection_size
        return (
            self.ratio.denominator * intersection_size
            >= self.ratio.numerator * union_size
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = split_words(pc.ascii_lower(texts))
        hashes = np.append(hash_words(words), np.zeros(self.shingle_words, np.uint64))
        lengths = np.diff(word_offsets)
        offsets = arrays.lengths_to_offsets(
            np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        )
        text_idx = arrays.offsets_to_parent_indices(offsets)
        starts = np.arange(len(text_idx)) + (word_offsets - offsets)[text_idx]
        n_words = lengths[text_idx]
        values = np.zeros(len(text_idx), np.uint64)
        for step in range(self.shingle_words):
            values = arrays.splitmix64_mix(
                values + hashes[starts + step] * (step < n_words)
            )
        return values.view(np.int64), offsets

    def _signatures(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute signatures. Odd multipliers suffice as permutations since shingles are hashed."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(1 << 32, size=self.hashes, dtype=np.uint32) | 1
        values = values.astype(np.uint32) | 1
        minima = np.zeros((self.hashes, len(offsets) - 1), np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        for chunk in arrays.find_runs(offsets[non_empty] // _CACHED_SHINGLES):
            text_idx = non_empty[chunk]
            shingles = values[offsets[text_idx[0]] : offsets[text_idx[-1] + 1]]
            starts, permuted = offsets[text_idx] - offsets[text_idx[0]], np.empty_like(
                shingles
            )
            minima[:, text_idx] = [
                np.minimum.reduceat(
                    np.multiply(shingles, multiplier, out=permuted), starts
                )
                for multiplier in multipliers
            ]
        return np.ascontiguousarray((minima ^ (minima >> 16)).T, "<u2")
