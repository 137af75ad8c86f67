"""Word positions and word hashes of a UTF-8 text, in numpy.

A word is a maximal run of bytes other than the six ASCII white-space
characters.  Hashes are 64 bits wide and depend on the word's bytes alone, so
they agree between executors and runs.  Two different words share a hash with
a chance of about 2^-64.
"""

from __future__ import annotations

import numpy as np

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at once, which bounds the memory that a very long text takes.
_BLOCK = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 1 << 14), _powers(_UNBASE, 1 << 14)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's bytes and where each word starts and ends in them."""
    raw = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[raw], prepend=True, append=True))
    return raw, edges[::2], edges[1::2]


def hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each stretch of ``raw``; stretches are in order and don't overlap."""
    global _UP, _DOWN
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK)))
        low, high = int(starts[first]), int(ends[last - 1])
        if high - low >= len(_UP):
            _UP, _DOWN = _powers(_BASE, 2 * (high - low)), _powers(_UNBASE, 2 * (high - low))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum((raw[low:high].astype(np.uint64) + np.uint64(1)) * _UP[: high - low], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[end] - sums[begin]) * _DOWN[begin]
        first = last
    return mix(out)


def lowered_word_hashes(data: bytes) -> np.ndarray:
    """Hashes of the text's words with A-Z lower-cased, in order."""
    return hashes(*spans(data.lower()))


def window_hashes(words: np.ndarray, lengths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """For each length, the rolling hash of every window of so many words."""
    out, rolled = {}, np.zeros(len(words) + 1, dtype=np.uint64)
    for n in range(1, max(lengths) + 1):
        rolled = rolled[:-1] * np.uint64(_BASE) + words[n - 1 :] if n <= len(words) else words[:0]
        if n in lengths:
            out[n] = rolled
    return out


def repeated(values: np.ndarray) -> np.ndarray:
    """True where a value occurs more than once, its first place included."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(values, twice) if len(twice) else np.zeros(len(values), dtype=bool)
