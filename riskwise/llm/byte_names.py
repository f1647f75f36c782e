"""Names of byte strings: equal strings share a 64-bit name, others practically never do.

Prefix sums over a slice of text give the name of any of its substrings from
two array reads, so millions of overlapping strings are named at once.
"""

from __future__ import annotations

import numpy as np

#: Longest slice of text that can be named at once.
SLICE = 1 << 19
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int) -> np.ndarray:
    powers = np.full(SLICE, base & (1 << 64) - 1, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Names:
    """Names the substrings of ``data``, at most :data:`SLICE` bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * _POWERS[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Names of the strings of ``length`` (more than 0) bytes from ``start`` on."""
        return mix((self.sums[start + length] - self.sums[start]) * _INVERSE[start] + np.asarray(length, np.uint64))

    def of_all(self, length: int) -> np.ndarray:
        """Names of all strings of ``length`` bytes, in order of their start."""
        return mix((self.sums[length:] - self.sums[:-length]) * _INVERSE[:len(self.sums) - length] + np.uint64(length))
