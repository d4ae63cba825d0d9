"""Vectorized word and n-gram hashing for batches of texts, with no Python object per word.

A word is a sequence of letters, digits and combining marks in any script, compared in lowercase.
"""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_POWER_CACHE_SIZE = 1 << 19


class Runs(NamedTuple):
    """A ragged array of per-text values. Text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def split(self) -> list[np.ndarray]:
        """Split the values into one array per text."""
        return np.split(self.values[: self.bounds[-1]], self.bounds[1:-1])


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def all_characters() -> np.ndarray:
    """Return every code point as a single-character string, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def folding(digits: bool = True) -> np.ndarray:
    """Build a code point lookup table that lowercases word characters and maps the rest to 0."""
    chars = all_characters()
    in_word = np.strings.isalnum(chars) if digits else np.strings.isalpha(chars)
    in_word[:0x20000] |= [
        unicodedata.category(chr(cp))[0] == "M" for cp in range(0x20000)
    ]
    table = chars.view(np.uint32) * in_word
    for cp in np.flatnonzero(in_word & np.strings.istitle(chars)):
        table[cp] = ord(chr(cp).lower()[0])
    return table


def translate_code_points(texts: list[str], table: np.ndarray) -> Runs:
    """Map code points through ``table``, after adding a space before each text and at the end."""
    code_points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    return Runs(
        table.take(code_points), sizes_to_offsets([len(text) + 1 for text in texts])
    )


def split_words(text: str) -> list[str]:
    """Split a single text into lowercase words."""
    folded = (
        translate_code_points([text], folding())
        .values.astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    return [word for word in folded.split("\0") if word]


def word_hashes(texts: list[str]) -> Runs:
    """Return a 64-bit hash of each word in each text, in order."""
    code_points, offsets = translate_code_points(texts, folding())
    in_word = code_points != 0
    before_idx, last_idx = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    # A word's polynomial hash is the difference of two prefix sums, shifted back to position 0.
    prefix_sums = np.cumsum(code_points * _compute_powers(_HASH_BASE, len(code_points)))
    inverse_powers = _compute_powers(pow(_HASH_BASE, -1, 1 << 64), len(code_points))[
        before_idx
    ]
    hashes = mix64((prefix_sums[last_idx] - prefix_sums[before_idx]) * inverse_powers)
    return Runs(hashes, np.searchsorted(before_idx, offsets))


def ngram_hashes(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram in ``values``, indexed by start position."""
    num_ngrams = max(len(values) - ngram_size + 1, 0)
    hashes = np.full(num_ngrams, ngram_size << 32, np.uint64)
    for offset in range(ngram_size):
        hashes += values[offset : offset + num_ngrams]
        hashes *= np.uint64(_HASH_BASE)
    return hashes


def _compute_powers(base: int, count: int) -> np.ndarray:
    if count <= _POWER_CACHE_SIZE:
        return _get_cached_powers(base)[:count]
    return np.cumprod(np.full(count, base, np.uint64))


@cache
def _get_cached_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_POWER_CACHE_SIZE, base, np.uint64))
