"""Hashes of all words of a text at once.

A polynomial hash of every prefix of the text is one running sum. The hash of any stretch is then a
difference of two of them, scaled back by its start, so words, word beginnings and runs of words are
hashed with a few array operations a text and no loop over words.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_EMPTY = np.empty(0, np.uint64)

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[32, 9, 10, 11, 12, 13]] = True
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER_TABLE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different inputs stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextHasher:
    """Hashes stretches of UTF-8 texts. Keeps the powers of the base for the longest text so far."""

    def __init__(self, separators: np.ndarray = ASCII_SPACE):
        self.inside = ~separators
        self._grow(1 << 14)

    def _grow(self, size: int) -> None:
        self.powers, self.inverses = (np.full(size, np.uint64(b)) for b in (_BASE, _INVERSE))
        self.powers[0] = self.inverses[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        np.multiply.accumulate(self.inverses, out=self.inverses)

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Take up a text; return the first and the end byte of each word."""
        data = np.frombuffer(text, np.uint8)
        if len(data) >= len(self.powers):
            self._grow(2 * len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=self.sums[1:])
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = self.inside[data]
        edges = np.flatnonzero(np.diff(inside))
        return edges[::2], edges[1::2]

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start to each end; equal stretches give equal hashes."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def shingles(hasher: TextHasher, text: bytes, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of `width` words; of the whole sequence if it is shorter;
    none without words."""
    starts, ends = hasher.read(text)
    if not len(starts):
        return _EMPTY
    words = hasher.stretches(starts, ends)
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        runs = runs * np.uint64(_BASE) + words[i:i + len(runs)]
    runs = mix(runs)
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
