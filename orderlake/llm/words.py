"""Cutting Arrow batches of text into words inside a task, with no Python loop over the words."""

from collections.abc import Callable, Hashable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from orderlake.llm.arrays import as_bytes, as_lists, from_bytes

MAX_CACHE_BYTES = 48 << 20

_BYTE_VALUES = np.arange(256)
NON_WHITESPACE = ~np.isin(_BYTE_VALUES, list(b" \t\n\v\f\r"))
LETTER_OR_DIGIT = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# Counted for each part of a memo on top of its content, which keeps the parts few.
_PART_BYTES = 1 << 16
_worker_caches: dict[Hashable, "WordMemo"] = {}


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray = NON_WHITESPACE
) -> tuple[pa.Array, np.ndarray]:
    """The runs of word bytes of all texts, and the offsets of each text's words among them."""
    data, offsets = as_bytes(texts)
    inside = is_word_byte[data]
    letters = np.flatnonzero(inside)
    after_gap = np.concatenate([[True], ~inside])
    after_gap[offsets] = True
    firsts = np.flatnonzero(after_gap[letters])
    words = from_bytes(data[letters], np.append(firsts, len(letters)))
    return words, np.searchsorted(letters[firsts], offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[coded.indices.to_numpy()]


class WordMemo:
    """Applies a costly function of words to those that it has not met before.

    Once it holds ``limit`` bytes it forgets the half that came last. Frequent words come early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._limit = limit
        self._words: list[pa.Array] = []
        self._results: list[pa.Array] = []

    def __call__(self, words: pa.Array) -> pa.Array:
        coded = words.dictionary_encode()
        met = pc.index_in(pa.chunked_array(self._words, words.type), coded.dictionary)
        old = met.drop_null().to_numpy()
        new = np.delete(np.arange(len(coded.dictionary)), old)
        new_words = coded.dictionary.take(new)
        computed = self._compute(new_words)
        recalled = pa.chunked_array(self._results, computed.type).filter(met.is_valid())
        self._remember(new_words, computed)

        places = np.empty(len(coded.dictionary), np.int32)
        places[np.append(old, new)] = np.arange(len(places))
        return pa.concat_arrays([*recalled.chunks, computed]).take(
            places[coded.indices.to_numpy()]
        )

    def _remember(self, words: pa.Array, results: pa.Array) -> None:
        self._words.append(words)
        self._results.append(results)
        size = sum(part.nbytes + _PART_BYTES for part in (*self._words, *self._results))
        if size > self._limit:
            del (
                self._words[len(self._words) // 2 :],
                self._results[len(self._results) // 2 :],
            )
        # Around parts that live this long, the allocator would keep much freed memory too.
        pa.default_memory_pool().release_unused()


def get_worker_cache(
    owner: Hashable, compute: Callable[[pa.Array], pa.Array]
) -> WordMemo:
    """The memo of ``owner``, which lasts from task to task. A process holds one memo at a time."""
    if owner not in _worker_caches:
        _worker_caches.clear()
        _worker_caches[owner] = WordMemo(compute)
    return _worker_caches[owner]


def encode_by_word(
    texts: pa.Array,
    may_cut_before: Callable[[np.ndarray], np.ndarray],
    encode: WordMemo,
) -> pa.ListArray:
    """The token ids of each text, put together from those of its words.

    ``may_cut_before`` marks the bytes at which a cut does not change the tokenizer's result.
    """
    data, offsets = as_bytes(texts)
    is_cut = np.append(may_cut_before(data), True)
    # A text's last byte may have been judged by the first of the next text.
    is_cut[offsets - 1] = False
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    ids = encode(from_bytes(data, cuts))
    return as_lists(ids.values, ids.offsets.to_numpy()[np.searchsorted(cuts, offsets)])
