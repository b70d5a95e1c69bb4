"""64-bit hashes of the words of a text and of runs of words, as arrays.

Words are what lies between spaces, tabs and line breaks, with A-Z in lower case.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A fixed random value per byte; the same for a capital A-Z and its small letter."""
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=1)
def _is_blank() -> np.ndarray:
    blank = np.zeros(256, bool)
    blank[[32, 9, 10, 11, 12, 13]] = True
    return blank


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.concatenate((np.ones(1, _U), np.full(size, b, _U))), dtype=_U) for b in (_BASE, inverse))


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in UTF-8 bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_is_blank()[data]
    turns = np.flatnonzero(np.diff(inside))
    return turns[::2], turns[1::2]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word of the non-empty UTF-8 bytes ``data``."""
    powers, inverses = _powers(1 << (len(data) - 1).bit_length())
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_byte_values()[data] * powers[: len(data)], dtype=_U, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(text: str) -> np.ndarray:
    """The hash of each word of ``text``, in order."""
    data = np.frombuffer(text.encode(), np.uint8)
    return hash_words(data, *word_edges(data)) if len(data) else np.zeros(0, _U)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words; one for all words if there are fewer; none without words."""
    n = len(words)
    size = min(size, n)
    if not n:
        return words
    runs = np.full(n - size + 1, _U(size))
    for k in range(size):
        runs = (runs ^ words[k : n - size + 1 + k]) * _U(0xC2B2AE3D27D4EB4F)
        runs ^= runs >> _U(29)
    return mix(runs)
