"""Words of whole texts as 64-bit hashes, for numpy work inside tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None, separators: str = "") -> np.ndarray:
    """Hashes of the text's words, with A-Z in lower case; null has none.

    On UTF-8 bytes, ``lower`` changes A-Z only and ``split`` cuts at ASCII white space only.
    ASCII characters in ``separators`` also end a word.
    """
    data = (text or "").encode("utf-8").lower()
    if separators:
        data = data.translate(bytes.maketrans(separators.encode(), b" " * len(separators)))
    words = data.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and products of them behave like new hashes."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair."""
    return mix(first * np.uint64(3) + mix(second))


class HashTable:
    """Sorted hashes with one row of values each; unknown hashes get ``default``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float | int = 0):
        order = np.argsort(keys)
        self.keys, self.values, self.default = keys[order], values[order], default

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of the hashes, and whether each is known."""
        if not len(self.keys):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return at, self.keys[at] == wanted

    def get(self, wanted: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(wanted), self.default, self.values.dtype)
        at, known = self.find(wanted)
        return np.where(known, self.values[at], self.default)
