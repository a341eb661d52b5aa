"""64-bit hashes of byte ranges, for all ranges of a text at once.

A text's hash prefix sums weight byte ``i`` with the ``i``-th power of an odd number,
modulo 2**64.  The sum over any range, times the inverse of the first power,
depends on the bytes in the range only.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)


class Powers:
    """Powers of the base and of its inverse, extended as longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            self.up, self.down = (np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, b, dtype=np.uint64))])
                                  for b in (BASE, pow(BASE, -1, 1 << 64)))
        return self.up[:n], self.down[:n]


POWERS = Powers()


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread the bits, so that order and low bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    up, _ = POWERS.upto(len(codes))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[codes] * up, out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to each end, lengths included."""
    _, down = POWERS.upto(len(sums))
    return scrambled((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
