"""Words of whole texts as 64-bit hashes, computed a block of texts at a time with numpy.

A word is a run of bytes other than the space and the control characters 9 to 13. Letters A to Z
count as a to z. Texts are read straight from the Arrow buffers, without Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _random_words(count: int, seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**64, count, dtype=np.uint64)


def _byte_values() -> np.ndarray:
    values = _random_words(256, 1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SPACE] = 0
    return values


_VALUES = _byte_values()
_PLACES = _random_words(1 << 12, 2) | np.uint64(1)


def _places(longest: int) -> np.ndarray:
    """Odd random multipliers for the positions within a word, the same for every task."""
    return _PLACES if longest < len(_PLACES) else _random_words(longest + 1, 2) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * _MULTIPLIER
    return values ^ (values >> np.uint64(32))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``block_bytes`` of text, each with its first row number.

    Nulls become empty texts. A text longer than a block is a slice of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    ends = offsets[1:] - offsets[:1]
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + block_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of the texts in order, and each text's first word (one entry more)."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    space = _SPACE[data]
    begins = np.empty(len(data), dtype=bool)
    begins[0] = True
    begins[1:] = space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins &= ~space
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    place[space] = 0
    values = _VALUES[data]
    values *= _places(int(place.max()))[place]
    return mix(np.add.reduceat(values, starts)), bounds


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` words, in order."""
    count = max(0, len(words) - n + 1)
    runs = words[:count].copy()
    for k in range(1, n):
        runs = mix(runs * _MULTIPLIER + words[k:k + count])
    return runs
