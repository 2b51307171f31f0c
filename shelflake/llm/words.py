"""Vectorized tokenization and hashing for batches of text."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from shelflake.llm.arrays import GOLDEN, lengths_to_offsets, mix64

CHUNK_BYTES = 1 << 18

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_UNSEGMENTED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@cache
def character_class(pattern: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for a regex character class."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    mask = np.zeros(len(codes), bool)
    for match in regex.finditer(
        f"{pattern}+", codes.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        mask[match.start() : match.end()] = True
    return mask


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 texts into a flat array of code points and per-text offsets.

    Each text is NFKC-normalized, case-folded and padded with a space on both sides.
    """
    normalized = [
        f" {unicodedata.normalize('NFKC', text.decode(errors='replace')).casefold()} "
        for text in texts.to_pylist()
    ]
    codes = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets([len(text) for text in normalized])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize UTF-8 texts into a flat array of 32-bit word hashes and per-text offsets.

    A word is a run of letters and digits, or a single character in a script written without spaces.
    """
    codes, offsets = code_points(texts)
    is_word_char = character_class(_WORD_CHARACTER).take(codes)
    is_word_start = is_word_char[1:] & ~is_word_char[:-1]
    is_unsegmented = character_class(_UNSEGMENTED_SCRIPTS).take(codes)
    is_word_start |= is_word_char[1:] & (is_unsegmented[1:] | is_unsegmented[:-1])
    word_chars = codes[is_word_char]
    starts = np.flatnonzero(is_word_start[is_word_char[1:]])
    lengths = np.diff(starts, append=len(word_chars))
    multipliers = mix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
    terms = multipliers.take(np.arange(len(word_chars)) - np.repeat(starts, lengths))
    terms *= word_chars
    hashes = mix64(np.add.reduceat(terms, starts)).astype(np.uint32)
    return hashes, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``size`` word hashes."""
    count = max(len(hashes) - size + 1, 0)
    combined = np.ones(count, np.uint64)
    for offset in range(size):
        combined *= GOLDEN
        combined += hashes[offset : offset + count]
    return mix64(combined)
