"""A minimal perfect hash over 128-bit digests: n distinct digests get the slots 0 to n - 1."""

from __future__ import annotations

import numpy as np


def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    """A position below ``size`` for each digest, drawn anew at every level."""
    x = (high ^ np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15) + low
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class SlotTable:
    """Slots of distinct digests, given as two arrays of unsigned 64-bit halves.

    Digests alone at their position of a bit array take it; the others try the next, smaller one. A slot is the
    rank of its bit. The digest stored at a slot tells members from strangers.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        left, taken = np.arange(len(high)), 0
        while len(left):
            size = 2 * len(left) + 1
            at = _place(high[left], low[left], len(self.levels), size)
            alone = np.bincount(at, minlength=size)[at] == 1
            slots = np.full(size, -1, dtype=np.int64)
            slots[np.sort(at[alone])] = np.arange(taken, taken + alone.sum())
            self.high[slots[at[alone]]], self.low[slots[at[alone]]] = high[left[alone]], low[left[alone]]
            self.levels.append(slots)
            taken += int(alone.sum())
            left = left[~alone]

    def __len__(self) -> int:
        return len(self.high)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Slot of each digest, or -1 for one that is not in the table."""
        found = np.full(len(high), -1, dtype=np.int64)
        open_ = np.arange(len(high))
        for level, slots in enumerate(self.levels):
            got = slots[_place(high[open_], low[open_], level, len(slots))]
            found[open_] = got
            open_ = open_[got < 0]
        known = found >= 0
        known[known] = (self.high[found[known]] == high[known]) & (self.low[found[known]] == low[known])
        return np.where(known, found, -1)
