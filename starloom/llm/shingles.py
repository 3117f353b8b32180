"""Sets of word runs, by which texts are compared."""

from __future__ import annotations

import numpy as np
import pandas as pd

LONGEST = 8
_PLACES = np.random.default_rng(21).integers(1, 2**63, LONGEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Numbers spread evenly over 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct runs of ``size`` words.

    ASCII letters are lower-cased. A text with fewer words has one element, all its words, and
    one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        words = [b" ".join(words)]
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    if len(words) == 1:
        return mixed(hashes)
    last = len(words) - size + 1
    return np.unique(mixed(sum(hashes[k:k + last] * place for k, place in enumerate(_PLACES[:size]))))
