"""Word shingles and MinHash signatures of whole texts, as vectorised helpers for executors.

Words are maximal runs of bytes other than space and the control characters 0x09-0x0D,
with A-Z lowered. A text's set holds one 64-bit hash for each distinct run of ``size``
words; a text with fewer words has its whole word sequence as the only member.
"""

from __future__ import annotations

import numpy as np

_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CHUNK = 1 << 16  # bytes hashed at once; the powers below reach this far
_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, np.uint64))])


_UP, _DOWN = _powers(_BASE, _CHUNK), _powers(_INVERSE, _CHUNK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that sums and products of them hash well."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, in order: a polynomial in the word's bytes."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    gap = _GAP[raw]
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    total, at = np.zeros(len(starts), np.uint64), 0
    while at < len(raw):
        stop = min(at + _CHUNK, len(raw))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LOWER[raw[at:stop]] * _UP[: stop - at])])
        first, last = np.searchsorted(ends, at, "right"), np.searchsorted(starts, stop, "left")
        a, b = np.clip(starts[first:last], at, stop) - at, np.clip(ends[first:last], at, stop) - at
        part = (sums[b] - sums[a]) * _DOWN[a]
        over = starts[first:last] < at  # words that began in an earlier chunk: their bytes so far change the rest
        part[over] = mix(total[first:last][over]) + part[over] * np.uint64(3)
        total[first:last] = part
        at = stop
    return mix(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; empty if it has no words."""
    words = word_hashes(text) if text else np.zeros(0, np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * _BASE + words[i : len(words) - size + 1 + i]
    return np.unique(mix(total + np.uint64(size)))


def universal_hashes(count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of ``count`` universal hash functions."""
    rng = np.random.default_rng(seed)
    a, b = (rng.integers(0, 1 << 63, size=(count, 1), dtype=np.uint64) for _ in range(2))
    return a * np.uint64(2) + np.uint64(1), b


def signature(shingles: np.ndarray, hashes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The least value of every hash function over a set that is not empty."""
    a, b = hashes
    least = np.full(len(a), np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[None, i : i + 4096] * a + b).min(1), out=least)
    return least
