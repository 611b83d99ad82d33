"""A minimal perfect hash over 128-bit keys held as two unsigned 64-bit arrays."""

from __future__ import annotations

import numpy as np

SPACE = 1.6  # bits per key in each level


def _slots(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = high ^ (low + np.uint64(0x9E3779B97F4A7C15) * np.uint64(2 * level + 1))
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) + low
        x ^= x >> np.uint64(32)
    return (x % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps each of n distinct keys to its own number in 0..n-1.

    Keys that share a slot of one level move on to the next, so each key ends
    as the only owner of one bit; its number is the rank of that bit. A key
    from outside the set gets -1 or some key's number, so callers compare a
    fingerprint.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.ranks = np.cumsum(bits, dtype=np.int64) - 1

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        sizes, levels = [], []
        while len(high):
            size = int(len(high) * SPACE) + 1
            slots = _slots(high, low, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = ~alone[slots]
            high, low = high[left], low[left]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, bool))

    @classmethod
    def from_bytes(cls, sizes: bytes, bits: bytes) -> "PerfectHash":
        lengths = np.frombuffer(sizes, np.int64)
        return cls(lengths, np.unpackbits(np.frombuffer(bits, np.uint8), count=int(lengths.sum())).astype(bool))

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self.sizes.tobytes(), np.packbits(self.bits).tobytes()

    def lookup(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        out = np.full(len(high), -1, np.int64)
        todo, start = np.arange(len(high)), 0
        for level, size in enumerate(self.sizes):
            at = start + _slots(high[todo], low[todo], level, int(size))
            hit = self.bits[at]
            out[todo[hit]] = self.ranks[at[hit]]
            todo, start = todo[~hit], start + int(size)
        return out
