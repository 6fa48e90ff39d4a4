"""Splitting many texts into runs of letters, digits and symbols at once, with numpy on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_GAP, _LETTER, _DIGIT, _SYMBOL = range(4)
_KINDS = np.full(256, _SYMBOL, np.uint8)
_KINDS[[0, 9, 10, 11, 12, 13, 32]] = _GAP
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_KINDS[48:58] = _DIGIT
_PAD = b"\x00" * 8
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _hash_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A polynomial hash of each run's bytes: the difference of two prefix sums, shifted back to the run's start."""

    def powers(base: int) -> np.ndarray:
        factors = np.full(len(data), base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE))])
    hashed = (sums[starts + lengths] - sums[starts]) * powers(_INVERSE)[starts]
    return (hashed ^ (hashed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def runs(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every run of one kind of character: a hash of the whole run, its text's index, its length, its first 8 bytes as a number.

    Bytes above 127 count as letters. Texts never share a run; a run's numbers depend on its bytes alone.
    """
    joined = _PAD.join([*texts, b""]) + _PAD
    joined = joined.lower() if lower else joined
    data = np.frombuffer(joined, np.uint8)
    kinds = _KINDS[data]
    edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    edges = np.concatenate([[0], edges, [len(data)]])
    lengths = np.diff(edges)
    inside = kinds[edges[:-1]] != _GAP
    starts, lengths = edges[:-1][inside], lengths[inside]
    words = np.lib.stride_tricks.as_strided(data, (max(len(data) - 7, 0), 8), (1, 1))[starts]
    first = np.ascontiguousarray(words).view("<u8").ravel()
    used = np.minimum(lengths, 8).astype(np.uint64)
    first = first & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * used))
    ends = np.cumsum([len(t) + len(_PAD) for t in texts])
    return _hash_runs(data, starts, lengths), np.searchsorted(ends, starts, side="right"), lengths, first
