"""Sets of word shingles for batches of texts, as 64-bit numbers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WIDTH = 5  # words of a shingle, at most
_RANDOM = np.random.default_rng(20240229)
# A random number for every byte; A-Z count as a-z, and white space ends a word.
_BYTE = _RANDOM.integers(1, 2**63, 256).astype(np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _RANDOM.integers(1, 2**63, WIDTH).astype(np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full((1 << bits) - 1, base, np.uint64)]), dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One number per word of a text given as UTF-8 bytes, equal for equal words."""
    space = _SPACE[data]
    edges = np.diff(np.concatenate([[True], space, [True]]).view(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    bits = max(16, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(int(_BASE), bits)[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(int(_BASE_INVERSE), bits)[starts])


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """The distinct shingles of ``width`` words of a text, sorted.

    A text with fewer words is one shingle as a whole; without words the set is empty.
    """
    words = word_hashes(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8))
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k : len(words) - width + 1 + k] * _PLACE[k]
    return np.unique(mixed(total))
