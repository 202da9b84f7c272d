"""Vectorised 64-bit hashes of words and word n-grams over the UTF-8 bytes of a text.

A word is a run of bytes other than blanks (0x20 and 0x09 to 0x0D); A to Z count as a to z.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A fixed random 64-bit value per byte, the same for both cases of a letter.
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Texts are hashed in pieces of about this many bytes, so memory doesn't grow with them.
_PIECE = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _PIECE + 1), _powers(_INVERSE, _PIECE + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """The hash of each word of a text, in order."""
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) <= _PIECE:
        return _hash_piece(data)
    parts, start = [], 0
    while start < len(data):
        end = start + _PIECE
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        parts.append(_hash_piece(data[start:end]))
        start = end
    return np.concatenate(parts)


def _hash_piece(data: np.ndarray) -> np.ndarray:
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    up, down = (_UP, _DOWN) if len(data) <= _PIECE else (
        _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1))
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` words; of a shorter text, the whole sequence as one."""
    size = min(n, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i:len(words) - size + 1 + i]
    return mix(out + np.uint64(size))
