"""Wavelet matrix: a sequence of small integers as bit planes that answer queries in place.

Plane ``k`` holds one bit of every value, the highest first; below each plane the
values with a 0 there come first, then those with a 1, each in their order.
Counts of ones before every block let any position be followed down the
planes, so one value, the number of times it occurs before a position, and the
place of its n-th occurrence are all found without unpacking the sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes of a plane for which one count is kept.
BLOCK = 64


@dataclass
class WaveletMatrix:
    """``size`` values in ``planes`` (packed bits); ``zeros`` and ``ones`` (before each block) by plane."""

    size: int
    planes: list[np.ndarray]
    zeros: list[int]
    ones: list[np.ndarray]

    @classmethod
    def build(cls, values: np.ndarray, width: int) -> WaveletMatrix:
        """The matrix of non-negative ``values`` under ``2 ** width``."""
        planes, zeros = [], []
        for bit in range(width - 1, -1, -1):
            set_here = values & values.dtype.type(1 << bit) != 0
            planes.append(np.packbits(set_here, bitorder="little"))
            zeros.append(len(values) - int(np.count_nonzero(set_here)))
            below = np.empty_like(values)
            np.take(values, np.flatnonzero(~set_here), out=below[:zeros[-1]], mode="clip")
            np.take(values, np.flatnonzero(set_here), out=below[zeros[-1]:], mode="clip")
            values = below
        ones = []
        for plane in planes:
            blocks = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK), dtype=np.int64) \
                if len(plane) else np.zeros(0, np.int64)
            ones.append(np.concatenate([[0], np.cumsum(blocks)]))
        return cls(len(values), planes, zeros, ones)

    @classmethod
    def load(cls, size: int, planes: list[bytes], zeros: list[int], ones: list[bytes]) -> WaveletMatrix:
        """The matrix from what was stored of it; nothing is read or counted before it is asked for."""
        return cls(size, [np.frombuffer(p, np.uint8) for p in planes], list(zeros), [np.frombuffer(o, np.int64) for o in ones])

    def values(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.size, np.uint32 if len(self.planes) > 16 else np.uint16)
        for level in range(len(self.planes) - 1, -1, -1):
            set_here = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~set_here)] = values[:self.zeros[level]]
            above[np.flatnonzero(set_here)] = values[self.zeros[level]:] | (1 << (len(self.planes) - 1 - level))
            values = above
        return values

    def _ones_before(self, level: int, position: int) -> int:
        byte, bit = divmod(position, 8)
        block = byte // BLOCK
        count = int(self.ones[level][block]) + int(np.bitwise_count(self.planes[level][block * BLOCK:byte]).sum())
        return count + (int(self.planes[level][byte] & ((1 << bit) - 1)).bit_count() if bit else 0)

    def _bits(self, value: int) -> list[int]:
        return [value >> bit & 1 for bit in range(len(self.planes) - 1, -1, -1)]

    def _down(self, level: int, position: int, bit: int) -> int:
        ones = self._ones_before(level, position)
        return self.zeros[level] + ones if bit else position - ones

    def access(self, position: int) -> int:
        """The value at ``position``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[position // 8] >> (position % 8) & 1)
            value = value << 1 | bit
            position = self._down(level, position, bit)
        return value

    def rank(self, value: int, position: int) -> int:
        """How often ``value`` occurs before ``position``."""
        if value >> len(self.planes):
            return 0
        start, end = 0, position
        for level, bit in enumerate(self._bits(value)):
            start, end = self._down(level, start, bit), self._down(level, end, bit)
        return end - start

    def select(self, value: int, nth: int) -> int:
        """The position of occurrence ``nth`` (from 0) of ``value``; -1 if there are fewer."""
        if nth >= self.rank(value, self.size):
            return -1
        bits, position = self._bits(value), 0
        for level, bit in enumerate(bits):
            position = self._down(level, position, bit)
        position += nth
        for level in range(len(bits) - 1, -1, -1):
            position = self._up(level, position - bits[level] * self.zeros[level], bits[level])
        return position

    def _up(self, level: int, nth: int, bit: int) -> int:
        """Where bit number ``nth`` (from 0) of this kind stands in a plane."""
        ones = self.ones[level]
        before = ones if bit else np.minimum(np.arange(len(ones)) * BLOCK * 8, self.size) - ones
        block = int(np.searchsorted(before, nth, "right")) - 1
        first = block * BLOCK * 8
        bits = np.unpackbits(self.planes[level][block * BLOCK:(block + 1) * BLOCK], bitorder="little",
                             count=min(BLOCK * 8, self.size - first))
        return first + int(np.flatnonzero(bits == bit)[nth - int(before[block])])
