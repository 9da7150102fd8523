"""Hashes of words and of runs of words, as arrays."""

from __future__ import annotations

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 1 << 64)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
LETTERS = hash_words([bytes([i]) for i in range(256)])


def hash_text_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every blank-separated word of some texts, and the number of words of each text.

    Faster than ``hash_words`` on many short words; its hashes are others.
    """
    joined = np.frombuffer(b"".join(text + b" " for text in texts), np.uint8)
    at = np.flatnonzero(~BLANK[joined])
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    place = at - np.repeat(at[first], np.diff(first, append=len(at)))
    words = np.add.reduceat(LETTERS[joined[at]] * powers(BASE, place.max() + 1)[place], first)
    words ^= words >> np.uint64(31)
    words *= np.uint64(0xBF58476D1CE4E5B9)
    upto = np.searchsorted(at[first], np.cumsum([len(text) + 1 for text in texts]))
    return words ^ (words >> np.uint64(29)), np.diff(upto, prepend=0)


def powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, dtype=np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words; equal runs have equal hashes wherever they stand."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(BASE, len(words)), dtype=np.uint64)))
    runs = (upto[length:] - upto[:n]) * powers(INVERSE, n)
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    return runs ^ (runs >> np.uint64(29))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values
