"""Hashed character n-grams of one text, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_STEP = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


def hashed_ngrams(text: str | None, orders: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """For each length in ``orders`` (ascending), the feature number below ``2**bits`` at every position.

    Letters are lower-cased and control characters count as spaces.  One space
    is added at both ends, so that n-grams see where the first and last words
    begin and end.  NULL counts as an empty text.
    """
    padded = f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass")
    codes = np.maximum(np.frombuffer(padded, np.uint32), np.uint32(32))
    h = codes
    for n in range(2, max(orders) + 1):
        if len(codes) < n:
            return
        h = h[:-1] * _STEP + codes[n - 1 :]
        if n in orders:
            yield (h * _SPREAD + np.uint32(n) * _STEP) >> np.uint32(32 - bits)
