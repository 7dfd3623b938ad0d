"""Word shingles of whole texts, hashed straight from Arrow's text buffers.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  A
shingle is `n` words in a row; a text with fewer words has its whole sequence
as its only shingle, and one without words has none.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values."""
    x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(29)
    return x


@cache
def _bytes() -> np.ndarray:
    """A random value for each byte; capitals have that of their small letter, white space 0."""
    values = np.random.default_rng(3).integers(1, 1 << 64, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    values[_SPACE] = 0
    return values


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the bytes of each text begin (and the last's end), and the bytes."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], data


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A hash of the bytes of each string."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    offsets, data = _buffers(strings)
    values = np.random.default_rng(5).integers(1, 1 << 64, 256, dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(values[data] * _powers(_BASE, len(data)), dtype=np.uint64))
    own = (sums[offsets[1:]] - sums[offsets[:-1]]) * _powers(_UNBASE, len(data) + 1)[offsets[:-1]]
    return mixed(own + np.diff(offsets).astype(np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (and the last's end)."""
    offsets, data = _buffers(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    word = ~_SPACE[data]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[edges] = word[edges]
    starts = np.flatnonzero(starts)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    # a polynomial over the bytes of each word, shifted to start at power 0
    sums = np.add.reduceat(_bytes()[data] * _powers(_BASE, len(data)), starts)
    return mixed(sums * _powers(_UNBASE, int(starts[-1]) + 1)[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in order, repeats included, and where each text's begin."""
    words, at = word_hashes(texts)
    counts = np.diff(at)
    total = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    ends = np.append(0, np.cumsum(total))
    first = np.repeat(at[:-1] - ends[:-1], total) + np.arange(ends[-1])
    size = np.repeat(np.minimum(counts, n), total)
    padded = np.append(words, np.zeros(n, np.uint64))
    hashes = size.astype(np.uint64)
    for k in range(n):
        hashes = mixed(hashes + np.where(k < size, padded[first + k], np.uint64(0)))
    return hashes, ends


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    hashes, ends = shingle_hashes(texts, n)
    return [np.unique(hashes[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
