"""Batch-encode texts to token IDs using a vocabulary file from the ``tokenizers`` library."""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelflake.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    flatten_binary_column,
    iter_chunk_slices,
)

_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 64

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-text offsets for UTF-8 texts, without adding special tokens."""
        encoded = [
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets([len(ids) for ids in encoded])
        return np.fromiter(chain.from_iterable(encoded), "<u4", offsets[-1]), offsets


class WordCachingEncoder(Encoder):
    """Produces the same IDs as ``Encoder`` several times faster by caching each word's encoding.

    Byte-level BPE always starts a new token at a space followed by non-whitespace, so texts can be
    split there and the resulting words concatenated in any order without changing their tokens.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-text offsets. The texts must be valid UTF-8."""
        data, offsets = flatten_binary_column(texts)
        is_boundary = _word_starts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_column(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_binary_column(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(word_offsets, offsets)] // 4

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            older_half = slice(
                len(self._words) // 2
            )  # Frequent words tend to be cached first.
            self._words, self._ids = self._words[older_half], self._ids[older_half]
        word_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        uncached = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached))
        encoded = [
            self._encode_words(uncached[chunk])
            for chunk in iter_chunk_slices(uncached, 1 << 18)
        ]
        self._words = pa.concat_arrays([self._words, uncached])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches, then split the IDs per word by token byte length."""
        data, offsets = flatten_binary_column(words)
        joins_previous = _word_starts(data)[offsets] & (np.diff(offsets, append=0) > 1)
        joins_previous[::_WORDS_PER_CALL] = False
        ids, _ = super().encode(to_binary_column(data, offsets[~joins_previous]))
        return to_binary_column(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the fastest exact encoder for a tokenizer's JSON, cached per worker across tasks."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    can_cache_words = (
        config["model"].get("type") == "BPE"
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(_is_within_word(token) for token in config.get("added_tokens", []))
    )
    return WordCachingEncoder(definition) if can_cache_words else Encoder(definition)


def _is_within_word(token: dict) -> bool:
    content = token["content"]
    return content.isascii() and not (
        " " in content or token["lstrip"] or token["rstrip"]
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    starts = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    starts[spaces] = ~_MAY_BE_SPACE[data[spaces + 1]]
    return starts
