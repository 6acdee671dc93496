"""Elias-Fano lists: rising whole numbers in near-minimal space, with access to any of them.

Of each of n numbers up to u, the low log2(u / n) bits are stored as they are.
The high parts are stored in unary: number i with high part h sets bit h + i.
Finding the i-th set bit (select) therefore gives back the high part. Every
256th set bit's place is kept, so that select scans a few bytes only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLED = 256


@dataclass(frozen=True)
class EliasFano:
    """`high` and `low` are packed bits, `samples` the places of set bits 0, 256, 512..."""

    n: int
    low_bits: int
    high: bytes
    low: bytes
    samples: bytes

    @classmethod
    def encode(cls, numbers: np.ndarray) -> EliasFano:
        """`numbers` must not fall and not be negative."""
        values = np.asarray(numbers, dtype=np.uint64)
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1, dtype=np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        return cls(n, low_bits, np.packbits(high, bitorder="little").tobytes(),
                   np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   places[::SAMPLED].astype("<u4").tobytes())

    def _low(self, start: int, stop: int) -> np.ndarray:
        first, last = start * self.low_bits, stop * self.low_bits
        packed = np.frombuffer(self.low, np.uint8, (last + 7) // 8 - first // 8, first // 8) if last > first else []
        bits = np.unpackbits(np.asarray(packed, np.uint8), bitorder="little")[first % 8:first % 8 + last - first]
        return bits.reshape(stop - start, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """Number i."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(np.frombuffer(self.samples, "<u4", 1, i // SAMPLED * 4)[0])
        wanted, byte = i % SAMPLED, at // 8
        rest = self.high[byte] >> at % 8 << at % 8
        while wanted >= rest.bit_count():
            wanted -= rest.bit_count()
            byte += 1
            rest = self.high[byte]
        for _ in range(wanted):
            rest &= rest - 1
        place = byte * 8 + (rest & -rest).bit_length() - 1
        return (place - i << self.low_bits) + int(self._low(i, i + 1)[0])

    def decode(self) -> np.ndarray:
        """All numbers."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return (places - np.arange(self.n) << self.low_bits) + self._low(0, self.n)
