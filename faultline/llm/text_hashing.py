"""Hashes of words and byte runs of many texts at once, straight from Arrow's text buffers."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# A byte's value at its place in a word: powers of an odd number, so that order matters.
_POWERS = np.cumprod(np.full(1 << 16, 0x100000001B3, np.uint64), dtype=np.uint64)
_BYTE_VALUES = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ^ np.uint64(0x2545F4914F6CDD1D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all of their bits are usable."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _LOWER[data]


def run_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte runs that follow one another in ``data``, with or without gaps between them."""
    if not len(starts):
        return np.empty(0, np.uint64)
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = _BYTE_VALUES[data[np.repeat(starts, lengths) + inside]] * _POWERS[inside & 0xFFFF]
    # Beyond 65,536 bytes the powers repeat; the distance keeps such places apart.
    far = np.flatnonzero(inside > 0xFFFF)
    values[far] = mix(values[far] + (inside[far] >> 16).astype(np.uint64))
    sums = np.add.reduceat(values, np.cumsum(lengths) - lengths)
    return mix(sums + lengths.astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of all words (runs without ASCII white space), and the n + 1 places where texts begin.

    ``offsets`` are the n + 1 places where texts begin and end in ``data``; a
    word never crosses them.
    """
    inside = ~_SPACES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1 - starts, np.searchsorted(starts, offsets)
