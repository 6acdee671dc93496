"""Keys from the binary Golay code, under which close bit strings meet.

The code has 4,096 words of 23 bits, and every string of 23 bits lies within 3
bits of exactly one of them: its codeword. Strings at distance 1 need not share
a codeword, but the codeword of one is always among the codewords of the
other's 24 nearest strings (itself and each single flipped bit), of which
there are 6 at most.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

BITS = 23
GENERATOR = 0b101011100011
"""x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code."""


def _remainders(values: np.ndarray) -> np.ndarray:
    """Remainders of polynomials over two elements, by the generator."""
    out = values.copy()
    for bit in range(BITS - 1, 10, -1):
        out = np.where(out >> bit & 1, out ^ (GENERATOR << (bit - 11)), out)
    return out


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flips of no or one bit, their remainders, and the error pattern (3 bits at most) behind each remainder."""
    flips = np.concatenate(([0], 1 << np.arange(BITS)))
    near = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(BITS), n)])
    errors = np.zeros(1 << 11, dtype=np.int64)
    errors[_remainders(near)] = near
    return flips, _remainders(flips), errors


def keys(segments: np.ndarray) -> np.ndarray:
    """Codeword indices (0 to 4095) of each string and of its 23 neighbours: n rows of 24, the string's own first."""
    flips, remainders, errors = _tables()
    # The remainder of a sum is the sum of the remainders, so each string is divided only once.
    found = errors[_remainders(segments)[:, None] ^ remainders]
    return (segments[:, None] ^ flips ^ found) >> 11
