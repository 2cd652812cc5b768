"""Words of a text as arrays: their bounds and hashes without a Python object per word."""

from __future__ import annotations

import numpy as np

BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2 ** 64."""
    return _powers(n, int(BASE)), _powers(n, pow(int(BASE), -1, 1 << 64))


_UP, _DOWN = _tables(1 << 16)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a text and where its words, separated by ASCII white space, start and end."""
    a = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[a], [True]]).astype(np.int8)))
    return a, edges[::2], edges[1::2]


def word_hashes(a: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, from running sums over the text."""
    global _UP, _DOWN
    if len(a) > len(_UP):
        _UP, _DOWN = _tables(2 * len(a))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((a + np.uint64(1)) * _UP[: len(a)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * _DOWN[starts])
