"""Sort the suffixes of a block of text with a difference cover.

A difference cover holds, for any two positions, one common distance at which
both land on a sampled position.  The samples are ranked first.  Suffixes are
then sorted by their first bytes, and longer ties are settled by comparing the
ranks of two samples, so no comparison reads further text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

PERIOD = 32


@lru_cache(maxsize=1)
def difference_cover() -> tuple[np.ndarray, np.ndarray]:
    """Which residues are sampled, and for each two residues the distance at which both are."""
    cover = {0, 1}
    missing = lambda c: PERIOD - len({(a - b) % PERIOD for a in c for b in c})
    while missing(cover):
        cover.add(min(range(PERIOD), key=lambda r: missing(cover | {r})))
    sampled = np.isin(np.arange(PERIOD), list(cover))
    distance = np.array(
        [[next(d for d in range(PERIOD) if sampled[(a + d) % PERIOD] and sampled[(b + d) % PERIOD]) for b in range(PERIOD)]
         for a in range(PERIOD)]
    )
    return sampled, distance


def _ranks(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order by ``keys`` (most significant first), and for each item the number of distinct smaller ones."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return order, ranks


class SuffixBlock:
    def __init__(self, text: np.ndarray, depth: int):
        """``text``: bytes; suffixes are told apart within their first ``depth`` bytes at least."""
        padded = np.concatenate([text, np.zeros(depth + 3 * PERIOD, np.uint8)])
        # The eight bytes at every position as one number that sorts like them.
        self.words = np.lib.stride_tricks.sliding_window_view(padded, 8)
        self.words = np.ascontiguousarray(self.words).view(">u8").ravel().astype(np.uint64)
        self.depth, self.distance = depth, difference_cover()[1]
        size = len(text) + PERIOD
        places = np.flatnonzero(difference_cover()[0][np.arange(size) % PERIOD])
        self.sample = np.zeros(size + 2 * depth + 2 * PERIOD, np.int64)
        self.sample[places] = _ranks(self.first_bytes(places))[1] + 1
        reach = PERIOD
        while reach < depth:  # a sample's successor at a multiple of the period is a sample too
            self.sample[places] = _ranks([self.sample[places], self.sample[places + reach]])[1] + 1
            reach *= 2

    def first_bytes(self, at: np.ndarray) -> list[np.ndarray]:
        return [self.words[at + k] for k in range(0, PERIOD, 8)]

    def sort(self, at: np.ndarray) -> np.ndarray:
        """The positions ``at`` in the order of their suffixes."""
        order, ranks = _ranks(self.first_bytes(at))
        at, ranks = at[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        sizes = np.diff(np.append(starts, len(at)))
        tied = np.flatnonzero(np.repeat(sizes, sizes) > 1)
        if len(tied):
            place = tied - np.repeat(starts, sizes)[tied]
            self._settle(at, tied, place, np.repeat(sizes, sizes)[tied])
        return at

    def _settle(self, at: np.ndarray, tied: np.ndarray, place: np.ndarray, size: np.ndarray) -> None:
        """Sort every run of ties at once, by the exchanges of Batcher's merge sort."""
        top = 1 << (int(size.max()) - 1).bit_length() - 1
        p = top
        while p:
            q, r, d = top, 0, p
            while True:
                left = tied[((place & p) == r) & (place + d < size)]
                right = left + d
                a, b = at[left], at[right]
                shift = self.distance[a % PERIOD, b % PERIOD]
                swap = self.sample[a + shift] > self.sample[b + shift]
                at[left[swap]], at[right[swap]] = b[swap], a[swap]
                if q == p:
                    break
                q, r, d = q // 2, p, q - p
            p //= 2

    def same_as_previous(self, at: np.ndarray) -> np.ndarray:
        """For sorted positions: whether ``depth`` bytes equal those of the suffix before."""
        same = np.ones(len(at), bool)
        same[:1] = False
        for k in [*range(0, self.depth - 7, 8), self.depth - 8]:
            word = self.words[at + k]
            same[1:] &= word[1:] == word[:-1]
        return same
