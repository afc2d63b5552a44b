"""Hashes of byte strings at many places of a text at once, with NumPy.

A text's bytes are summed up as one polynomial modulo 2**64. The hash of any
part is then a difference of two sums, so a part costs the same at any length
and equal parts have equal hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np

WORD = np.uint64
SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> WORD(30))) * WORD(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> WORD(27))) * WORD(0x94D049BB133111EB)
    return x ^ (x >> WORD(31))


class Polynomial:
    """Powers of an odd base and of its inverse, grown as longer texts come."""

    def __init__(self, seed: int):
        self.base = seed | 1
        self.inverse = pow(self.base, -1, 2**64)
        self.values = mix(np.arange(256, dtype=WORD) + WORD(seed))
        self.powers = self.inverses = np.ones(1, WORD)

    def grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, 1 << 16)
            self.powers = np.cumprod(np.r_[WORD(1), np.full(n, self.base, WORD)], dtype=WORD)
            self.inverses = np.cumprod(np.r_[WORD(1), np.full(n, self.inverse, WORD)], dtype=WORD)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Sums before each byte of ``data`` and after the last."""
        self.grow(len(data) + 1)
        out = np.zeros(len(data) + 1, WORD)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=out[1:])
        return out

    def parts(self, sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the parts from ``first`` up to, not including, ``last``."""
        return mix((sums[last] - sums[first]) * self.inverses[first] + (last - first).astype(WORD))


POLYNOMIALS = tuple(map(Polynomial, SEEDS))
