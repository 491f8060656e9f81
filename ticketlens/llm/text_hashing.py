"""64-bit hashes of words and word runs, computed on a text's bytes with NumPy."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Space and the control characters tab to carriage return separate words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
LOWER[ord("A"):ord("Z") + 1] += np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {base: np.ones(1, dtype=np.uint64) for base in (BASE, BASE_INVERSE)}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        known = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 1 << 22:
            _powers[base] = known
    return known[:n]


def word_spans(data: np.ndarray, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, byte after the last) of each run of bytes that ``separators`` doesn't mark."""
    inside = np.concatenate([[False], ~separators[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


class Sums:
    """Hashes of any spans of one row of values, from its running sums."""

    def __init__(self, values: np.ndarray) -> None:
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _powers_of(BASE, n), out=self.sums[1:])
        self.shift = _powers_of(BASE_INVERSE, n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts])


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)


def words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first byte, byte after the last) of each word of ``text``, A-Z lower-cased."""
    data = text_bytes(text)
    starts, ends = word_spans(data)
    return Sums(LOWER[data]).of(starts, ends), starts, ends


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive entries, in order."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + hashes[i:i + n]
    return mixed(total)


def shingles(text: str | None, length: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles; a shorter text is one shingle."""
    hashes = words(text)[0]
    return np.unique(runs(hashes, min(length, len(hashes)))) if len(hashes) else hashes
