"""Language models trained on full corpora: context-tree weighting and a unigram baseline.

Both split text on ASCII whitespace, lowercase A to Z and append an end-of-text marker, so they
model the same event and their probabilities are comparable. Null text is treated as empty, and
duplicate rows are counted each time. Scoring does not update a model.
"""

from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.context_tree import (
    MAX_DEPTH,
    Level,
    compute_code_lengths,
    extract_ngrams,
    high_bytes_mask,
)
from orderlake.llm.key_counts import KeyCounts, TextBlocks
from orderlake.llm.words import hash_words, split_words

# Subtrees rooted at this depth are distributed across shards. The levels above have fewer than
# 256 ** 3 nodes regardless of corpus size and are broadcast to every executor.
SUBTREE_DEPTH = 3

_END_TOKEN = 0
_NODE_COLUMNS = ("keys", "zeros", "ones", "log_weighted")


@dataclass(frozen=True)
class ContextTreeModel:
    """Predicts each bit using a mixture over all context lengths up to ``depth`` bytes."""

    grams: KeyCounts
    crown: Broadcast
    depth: int

    @classmethod
    def fit(cls, docs: DataFrame, depth: int = 5) -> "ContextTreeModel":
        """Train on every byte of the ``text`` column. An empty corpus gives eight bits per byte."""
        if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
            raise ValueError(
                f"The depth must lie between {SUBTREE_DEPTH} and {MAX_DEPTH}."
            )
        subtree_mask = high_bytes_mask(SUBTREE_DEPTH + 1) & ~high_bytes_mask(1)
        ngram_counts = KeyCounts.of(
            docs, partial(_extract_word_ngrams, depth), subtree_mask
        )

        def compute_subtree_roots(shard: pa.Table) -> pa.Table:
            roots = _build_subtrees(
                shard["key"].to_numpy(), shard["count"].to_numpy(), depth
            )[0]
            return pa.table({name: getattr(roots, name) for name in _NODE_COLUMNS})

        sums = (
            ngram_counts.sharded()
            .groupBy("shard")
            .applyInArrow(
                compute_subtree_roots,
                "keys long, zeros long, ones long, log_weighted double",
            )
            .groupBy(
                F.col("keys").bitwiseAND(high_bytes_mask(SUBTREE_DEPTH)).alias("keys")
            )
            .agg(*[F.sum(name).alias(name) for name in _NODE_COLUMNS[1:]])
            .toArrow()
            .sort_by("keys")
        )
        parent_level = Level.of_children(
            SUBTREE_DEPTH - 1, *(column.to_numpy() for column in sums)
        )
        return cls(
            ngram_counts,
            docs.sparkSession.sparkContext.broadcast(parent_level.up_to(0)),
            depth,
        )

    def score(self, blocks: TextBlocks) -> DataFrame:
        """Return each row's IDs, ``log10_probability`` and ``bits_per_byte``.

        The end-of-text marker counts as one byte.
        """
        top_levels, depth = self.crown, self.depth

        def score_ngrams(
            ngrams: np.ndarray, counts: np.ndarray, asked: np.ndarray
        ) -> np.ndarray:
            return compute_code_lengths(
                top_levels.value + _build_subtrees(ngrams, counts, depth), asked
            )

        return self.grams.sum_over(blocks, score_ngrams).select(
            "doc_id",
            "row_id",
            (F.col("total") * -log10(2)).alias("log10_probability"),
            (F.col("total") / F.col("n_keys")).alias("bits_per_byte"),
        )


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model with add-one (Laplace) smoothing and a single out-of-vocabulary token.

    Words are identified by a 64-bit hash.
    """

    tokens: KeyCounts
    n_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Count every word in the ``text`` column, plus one end-of-text token per row."""
        tokens = KeyCounts.of(docs, _tokenize)
        return cls(tokens, tokens.table.agg(F.sum("count")).first()[0] or 0)

    def score(self, blocks: TextBlocks) -> DataFrame:
        """Return each row's IDs, ``n_tokens``, ``n_known`` and ``log10_probability``.

        ``n_known`` is the number of in-vocabulary tokens.
        """
        log_denominator = log10(self.n_tokens + self.tokens.distinct + 1)
        return self.tokens.sum_over(blocks, _log_numerators).select(
            "doc_id",
            "row_id",
            F.col("n_keys").alias("n_tokens"),
            F.col("n_nonzero").alias("n_known"),
            (F.col("total") - F.col("n_keys") * log_denominator).alias(
                "log10_probability"
            ),
        )


def _extract_word_ngrams(depth: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    normalized = [b" ".join(text.lower().split()) for text in encoded]
    return extract_ngrams(pa.array(normalized, pa.large_binary()), depth)


def _build_subtrees(ngrams: np.ndarray, counts: np.ndarray, depth: int) -> list[Level]:
    return Level.of_grams(ngrams, counts, depth).up_to(SUBTREE_DEPTH)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    tokens = np.insert(hash_words(words).view(np.int64), offsets[1:], _END_TOKEN)
    return tokens, offsets + np.arange(len(offsets))


def _log_numerators(
    tokens: np.ndarray, counts: np.ndarray, asked: np.ndarray
) -> np.ndarray:
    return np.log10(np.append(counts, 0)[pd.Index(tokens).get_indexer(asked)] + 1)
