"""A caching wrapper around a Hugging Face tokenizer that encodes each distinct word only once."""

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderlake.llm import arrays
from orderlake.llm.words import WordMemo, encode_by_word

WORDS_PER_CALL = 128

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class TextEncoder:
    """Produces exactly the same ids as tokenizing the full text, without adding special tokens.

    The byte-level pre-tokenizer always splits before a space that precedes a word. Texts can
    therefore be split there, and uncached words can be concatenated into one tokenizer call. Any
    other kind of tokenizer falls back to encoding the full text.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())

        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.largest_id + 1, int)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._begins_word = np.arange(256) > ord(" ")
        self._begins_word[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
        for token in config["added_tokens"]:
            content = token["content"].encode()
            self._token_bytes[token["id"]], self._begins_word[content[0]] = (
                len(content),
                False,
            )
        self._memo = (
            WordMemo(self._encode_words) if _is_plain_byte_level_bpe(config) else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null yields an empty list."""
        if self._memo:
            return encode_by_word(texts, self._word_starts, self._memo)
        return self._encode_each(texts.fill_null(""))

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        return (data == ord(" ")) & self._begins_word[np.roll(data, -1)]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = arrays.as_bytes(words)
        has_space_prefix = self._word_starts(data)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        can_concat = np.append(has_space_prefix, False)
        can_concat[::WORDS_PER_CALL] = False
        concatenated = arrays.from_bytes(data, offsets[~can_concat]).cast(
            pa.large_string()
        )
        ids, _ = arrays.from_lists(self._encode_each(concatenated))
        token_starts = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.as_lists(ids, np.searchsorted(token_starts, offsets))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([text], add_special_tokens=False)[0] for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(enc.ids, np.int32) for enc in encodings], pa.list_(pa.int32())
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return True for a plain byte-level BPE, whose tokens reproduce the input bytes exactly."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer.get("add_prefix_space")
            or model.get("dropout")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    )
