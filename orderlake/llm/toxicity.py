"""Toxicity classification based on compression distance.

Two Zstandard dictionaries are trained, one on toxic text and one on non-toxic text. Each one-word
window of a text is compressed with both, and its margin measures how much better the toxic
dictionary compresses it. Logistic regression maps a text's top margins to a probability. The
regression is calibrated on out-of-fold margins, so no text is scored by dictionaries trained on it.
"""

from collections import Counter
from dataclasses import dataclass
from math import comb, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm import arrays
from orderlake.llm.frames import apply_text_udf
from orderlake.llm.words import LETTER_OR_DIGIT, WordMemo, split_words, get_worker_cache

THRESHOLD = 0.3
BEST_WINDOWS = 3
CALIBRATION_FOLDS = 5
DICTIONARY_WINDOWS = 4_000
# A window qualifies for the toxic dictionary if it occurs at least MIN_RATIO times as often in
# toxic texts as in non-toxic ones. Selection stops when the coverage gain drops below MIN_GAIN.
MIN_RATIO, MIN_GAIN = 3, 0.1
# Maximum false discovery rate among windows with the same toxic and non-toxic counts.
MAX_CHANCE = 0.2
# Maximum frame size, in bytes, of a window that compresses to a single dictionary match.
ONE_MATCH_BYTES = 12


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the toxic and non-toxic Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def margins(self, windows: pa.Array) -> pa.Array:
        """Score each window from 0 (no toxic advantage) to 1 (only in the toxic dictionary)."""
        chunks = [
            self._margins(windows[batch])
            for batch in arrays.slice_by_bytes(windows, 1 << 18)
        ]
        return pa.chunked_array(chunks, pa.float32()).combine_chunks()

    def _margins(self, windows: pa.Array) -> pa.Array:
        encoded = _encode_windows(windows)
        toxic_sizes = _compressed_lengths(self.toxic, encoded)
        is_smaller = toxic_sizes < np.fromiter(map(len, encoded), int, len(encoded))
        non_toxic_sizes = _compressed_lengths(self.ordinary, encoded[is_smaller])
        toxic_sizes, non_toxic_sizes = np.maximum(
            np.stack([toxic_sizes[is_smaller], non_toxic_sizes]) - ONE_MATCH_BYTES, 0
        )
        margins = np.zeros(len(encoded), np.float32)
        margins[is_smaller] = np.maximum(non_toxic_sizes - toxic_sizes, 0) / np.maximum(
            non_toxic_sizes + toxic_sizes, 1
        )
        return pa.array(margins)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier, calibrated on texts of up to ``longest`` words."""

    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]
    longest: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 8_000,
        max_bytes: int = 48 << 20,
    ) -> "ToxicityModel":
        """Train on ``docs`` (doc_id, text) and their ``labels`` (doc_id, toxic as 0 or 1).

        Uses a deterministic sample of at most ``max_rows`` whole texts and ``max_bytes`` bytes.
        Null labels are ignored. Texts are deduplicated and treated as toxic if any label is toxic.
        If there are no toxic examples, every text scores below the threshold.
        """
        model = cls._of_sample(
            _Sample.of(_sample_labelled_docs(docs, labels, max_rows, max_bytes))
        )
        arrays.release_memory()
        return model

    @classmethod
    def _of_sample(cls, sample: "_Sample") -> "ToxicityModel":
        folds = np.arange(len(sample.is_toxic)) % CALIBRATION_FOLDS
        margins = np.zeros(len(sample.text), np.float32)
        for fold in range(CALIBRATION_FOLDS):
            arrays.release_memory()
            is_held_out = (folds == fold)[sample.text]
            compute_margins = WordMemo(sample.train(folds != fold).margins)
            margins[is_held_out] = compute_margins(
                sample.windows.take(sample.window[is_held_out])
            )
        features = _build_features(sample.text, sample.window, margins, sample.lengths)
        weights = _fit_logistic(features, sample.is_toxic)
        dictionaries = sample.train(np.ones(len(folds), bool))
        return cls(dictionaries, tuple(weights), int(sample.lengths.max(initial=1)))

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic, or 0 if it is null or has no words."""
        return apply_text_udf(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        windows, offsets = _extract_windows(texts)
        margins = get_worker_cache(self.dictionaries, self.dictionaries.margins)(
            windows
        ).to_numpy()
        has_margin = margins > 0
        window_ids = windows.filter(has_margin).dictionary_encode().indices.to_numpy()
        lengths = np.minimum(np.diff(offsets), self.longest)
        features = _build_features(
            arrays.offsets_to_parent_indices(offsets)[has_margin],
            window_ids,
            margins[has_margin],
            lengths,
        )
        return pa.array(_sigmoid((features * self.weights).sum(axis=1)) * (lengths > 0))


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, preserving all columns.

    Rows are scored independently, so duplicates get the same result. Null and empty texts are kept.
    """
    return docs.filter(model.score(F.col("text")) < threshold)


@dataclass(frozen=True)
class _Sample:
    """Labelled training texts, stored as distinct (``text``, ``window``) index pairs."""

    windows: pa.Array
    text: np.ndarray
    window: np.ndarray
    lengths: np.ndarray
    is_toxic: np.ndarray

    @classmethod
    def of(cls, labelled_docs: pa.Table) -> "_Sample":
        texts = labelled_docs["text"].combine_chunks()
        window_chunks = []
        text_id_chunks = [np.zeros(0, np.int32)]
        lengths = np.zeros(len(texts), int)
        for batch in arrays.slice_by_bytes(texts):
            batch_windows, offsets = _extract_windows(texts[batch])
            encoded = batch_windows.dictionary_encode()
            pairs = np.sort(
                arrays.offsets_to_parent_indices(offsets) << 32
                | encoded.indices.to_numpy()
            )
            batch_text_ids, batch_window_ids = np.array(
                np.divmod(pairs[arrays.find_run_starts(pairs)], 1 << 32), np.int32
            )
            window_chunks.append(
                pa.DictionaryArray.from_arrays(batch_window_ids, encoded.dictionary)
            )
            text_id_chunks.append(batch_text_ids + batch.start)
            lengths[batch] = np.diff(offsets)
        encoded = pa.concat_arrays(
            window_chunks or [pa.array([], pa.large_binary()).dictionary_encode()]
        )
        order = pc.sort_indices(encoded.dictionary)
        sorted_windows = encoded.dictionary.take(order)
        window_ids = np.argsort(order)[encoded.indices.to_numpy()]
        return cls(
            sorted_windows,
            np.concatenate(text_id_chunks),
            window_ids,
            lengths,
            labelled_docs["toxic"].to_numpy(),
        )

    def train(self, train_mask: np.ndarray) -> CompressionDictionaries:
        """Build both dictionaries from the texts selected by ``train_mask``.

        The non-toxic dictionary holds the most frequent benign windows, plus the lexicographic
        neighbours of each toxic one, so sharing a prefix with a toxic word does not raise a margin.
        """
        toxic_mask = (train_mask & self.is_toxic)[self.text]
        non_toxic_mask = (train_mask & ~self.is_toxic)[self.text]
        toxic_counts = np.bincount(self.window[toxic_mask], minlength=len(self.windows))
        non_toxic_counts = np.bincount(
            self.window[non_toxic_mask], minlength=len(self.windows)
        )

        text_weights = 1 / self._copies(toxic_mask, toxic_counts)
        pair_weights = text_weights[self.text[toxic_mask]]
        weighted_counts = np.bincount(
            self.window[toxic_mask], pair_weights, minlength=len(self.windows)
        )
        is_significant = _is_significantly_toxic(
            weighted_counts.round().astype(int), non_toxic_counts
        )
        toxic_ids = self._cover(
            toxic_mask & is_significant[self.window],
            text_weights,
            non_toxic_counts / MIN_RATIO,
        )

        benign_ids = np.flatnonzero(non_toxic_counts > toxic_counts)
        most_frequent = np.argsort(-non_toxic_counts[benign_ids], stable=True)[
            :DICTIONARY_WINDOWS
        ]
        non_toxic_ids = set(benign_ids[most_frequent])
        for position in np.searchsorted(benign_ids, toxic_ids):
            non_toxic_ids.update(benign_ids[max(position - 1, 0) : position + 1])
        return CompressionDictionaries(
            self._content(toxic_ids), self._content(sorted(non_toxic_ids))
        )

    def _copies(self, pair_mask: np.ndarray, doc_frequencies: np.ndarray) -> np.ndarray:
        """Estimate near-duplicates per text from its windows' lower-quartile document frequency."""
        text_ids = self.text[pair_mask]
        counts = doc_frequencies[self.window[pair_mask]]
        order = np.lexsort([counts, text_ids])
        starts = arrays.find_run_starts(text_ids[order])
        lower_quartile = order[starts + np.diff(starts, append=len(order)) // 4]
        duplicate_counts = np.ones(len(self.is_toxic))
        duplicate_counts[text_ids[lower_quartile]] = counts[lower_quartile]
        return duplicate_counts

    def _cover(
        self, is_eligible: np.ndarray, text_weights: np.ndarray, cost: np.ndarray
    ) -> list[int]:
        """Select windows that cover the toxic texts, using greedy weighted set cover.

        A text's weight halves for each selected window it contains, which suppresses its other words.
        """
        text_ids = self.text[is_eligible]
        candidates, candidate_indices = np.unique(
            self.window[is_eligible], return_inverse=True
        )
        cost = cost[candidates]
        remaining_weights = text_weights.copy()
        selected = []
        for _ in range(min(len(candidates), DICTIONARY_WINDOWS)):
            gains = np.bincount(candidate_indices, remaining_weights[text_ids]) - cost
            best = gains.argmax()
            if gains[best] < MIN_GAIN:
                break
            selected.append(candidates[best])
            remaining_weights[text_ids[candidate_indices == best]] /= 2
            cost[best] = np.inf
        return selected

    def _content(self, window_ids: list[int]) -> bytes:
        # Add padding because Zstandard does not index the last bytes of a dictionary.
        return b"".join(
            _encode_windows(self.windows.take(np.array(window_ids, int)))
        ) + bytes(16)


def _is_significantly_toxic(
    toxic_counts: np.ndarray, non_toxic_counts: np.ndarray
) -> np.ndarray:
    """Flag windows overrepresented in toxic texts, correcting for multiple comparisons."""
    total_counts = toxic_counts + non_toxic_counts
    base_rate = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    count_histogram = np.bincount(total_counts)
    candidates = np.flatnonzero(
        (toxic_counts > 0) & (toxic_counts >= MIN_RATIO * non_toxic_counts)
    )
    count_pairs = list(
        zip(toxic_counts[candidates].tolist(), total_counts[candidates].tolist())
    )

    def log_expected_count(toxic_count: int, total_count: int) -> float:
        log_combinations = log(
            int(count_histogram[total_count]) * comb(total_count, toxic_count)
        )
        return (
            log_combinations
            + toxic_count * log(base_rate)
            + (total_count - toxic_count) * log(1 - base_rate)
        )

    observed = Counter(count_pairs).items()
    significant_pairs = {
        pair
        for pair, count in observed
        if log_expected_count(*pair) <= log(MAX_CHANCE * count)
    }
    is_significant = np.zeros(len(total_counts), bool)
    is_significant[candidates] = [pair in significant_pairs for pair in count_pairs]
    return is_significant


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    sampled_labels = (
        labels.select("doc_id", (F.col("toxic") == 1).alias("toxic"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(max_rows)
    )
    # This unpartitioned window only sees one row per distinct text of the sampled labels.
    cumulative_window = Window.orderBy(F.xxhash64("text"), "text")
    running_rows = F.count("*").over(cumulative_window)
    running_bytes = F.sum(F.octet_length("text")).over(cumulative_window)
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.bool_or("toxic").alias("toxic"))
        .withColumn("fits", (running_rows <= max_rows) & (running_bytes <= max_bytes))
        .filter("fits")
        .toArrow()
    )


def _extract_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.utf8_lower(texts), LETTER_OR_DIGIT)


def _encode_windows(windows: pa.Array) -> np.ndarray:
    """Append a space to each window and encode every byte as a four-byte prefix hash.

    Compressed sizes are whole bytes and a match costs about three, so a short raw word would
    barely compress. With this encoding, each unmatched letter costs four bytes and matches must
    start at the beginning of the word.
    """
    space, separator = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    data, offsets = arrays.as_bytes(
        pc.binary_join_element_wise(windows, space, separator)
    )
    starts = offsets[arrays.offsets_to_parent_indices(offsets)]
    byte_hashes = arrays.splitmix64_mix(
        ((np.arange(len(data)) - starts + 1) << 8 | data).astype(np.uint64)
    )
    prefix_sums = np.cumsum(byte_hashes)
    encoded = (prefix_sums - prefix_sums[starts] + byte_hashes[starts]).astype("<u4")
    return arrays.from_bytes(encoded, 4 * offsets).to_numpy(zero_copy_only=False)


def _compressed_lengths(
    dictionary_content: bytes, encoded_windows: np.ndarray
) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=8,
        min_match=6,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(
        map(len, map(compress, encoded_windows)), int, len(encoded_windows)
    )


def _build_features(
    text_ids: np.ndarray,
    window_ids: np.ndarray,
    margins: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Build one row per text: top margins of its distinct windows, log length and a bias term."""
    indices = np.flatnonzero(margins > 0)
    pairs = text_ids[indices].astype(np.int64) << 32 | window_ids[indices]
    indices = indices[np.unique(pairs, return_index=True)[1]]
    indices = indices[np.lexsort([-margins[indices], text_ids[indices]])]
    rank = arrays.get_positions_in_runs(text_ids[indices])
    indices = indices[rank < BEST_WINDOWS]
    rank = rank[rank < BEST_WINDOWS]
    top_margins = np.zeros((len(lengths), BEST_WINDOWS))
    top_margins[text_ids[indices], rank] = margins[indices]
    return np.column_stack([top_margins, np.log1p(lengths), np.ones(len(lengths))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, l2_penalty: float = 0.05
) -> np.ndarray:
    """Fit logistic regression by Newton's method, regularized towards a non-toxic prior."""
    prior = np.zeros(features.shape[1])
    prior[-1] = -2
    weights = np.zeros_like(prior)
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (is_toxic - probs) - l2_penalty * (weights - prior)
        hessian = features.T * (probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(prior)
        )
        weights += np.linalg.solve(hessian, gradient)
    return weights
