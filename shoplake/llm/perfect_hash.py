"""A minimal perfect hash over a set of 64-bit keys: n keys get the slots 0 to n - 1."""

from __future__ import annotations

import numpy as np

from shoplake.llm.arrow_text import mix

BITS_PER_KEY = 2


class PerfectHash:
    """Levels of bits; a key owns the first bit that no other key left over from earlier levels hashes to.

    A key's slot is the number of set bits before its own. Keys outside the set
    get some slot or -1, so callers compare the key stored at the slot.
    """

    def __init__(self, keys: np.ndarray):
        """``keys`` must be distinct."""
        levels, self.sizes = [np.empty(0, np.uint64)], []
        left = keys.astype(np.uint64)
        while len(left):
            size = -(-len(left) * BITS_PER_KEY // 64) * 64
            place = self._places(left, len(self.sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            self.sizes.append(size)
            left = left[~alone[place]]
        self.words = np.concatenate(levels)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key."""
        out = np.full(len(keys), -1, np.int64)
        left, keys, start = np.arange(len(keys)), keys.astype(np.uint64), 0
        for level, size in enumerate(self.sizes):
            place = self._places(keys, level, size) + start
            word, bit = self.words[place >> 6], (place & 63).astype(np.uint64)
            mine = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[mine]] = self.before[place[mine] >> 6] + below[mine]
            left, keys, start = left[~mine], keys[~mine], start + size
            if not len(left):
                break
        return out
