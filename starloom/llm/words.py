"""Hashes of the words of a text, and of runs of words, computed for all words at once."""

from __future__ import annotations

import numpy as np

#: Letters, digits and all bytes of non-ASCII characters make words.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _STEP), _powers(pow(_BASE, -1, 1 << 64), _STEP)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str) -> np.ndarray:
    """An unsigned 64-bit hash for each word, lower-cased and without punctuation, in order of the text."""
    b = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    if len(b) > _STEP:  # in parts that end between words
        parts, start = [], 0
        while start < len(b):
            end = min(start + _STEP, len(b))
            gaps = np.flatnonzero(~_IN_WORD[b[start:end]])
            end = start + int(gaps[-1]) + 1 if end < len(b) and len(gaps) else end
            parts.append(_hash_words(b[start:end]))
            start = end
        return np.concatenate(parts)
    return _hash_words(b)


def _hash_words(b: np.ndarray) -> np.ndarray:
    inside = np.concatenate(([False], _IN_WORD[b], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((b + np.uint64(1)) * _UP[: len(b)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * _DOWN[starts]) if len(starts) else np.zeros(0, dtype=np.uint64)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` successive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:n].copy()
    for j in range(1, length):
        out = mix(out) + words[j : j + n]
    return mix(out)
