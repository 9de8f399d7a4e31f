"""Minimal perfect hashing: n known keys get the numbers 0 to n - 1, for about four bits a key."""

from __future__ import annotations

import numpy as np

from reelrank.llm.shingles import mix

#: Places in a level for each key that is still without one.
PLACES_PER_KEY = 2.5
_WORD = 64
_WORD_SHIFT = 6


class PerfectHash:
    """Numbers distinct 64-bit keys.

    In each level every key left hashes to a place.  Those alone in theirs
    stay, and the others go on to the next level.  A key's number is the count
    of taken places before its own, which a directory of counts and one word
    of the bitmap give.  ``keys`` holds the keys by number, so that a key that
    was not among them is told apart.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, np.uint64)
        levels, left = [], keys
        self._sizes: list[int] = []
        while len(left):
            size = (int(len(left) * PLACES_PER_KEY) // _WORD + 1) * _WORD
            at = self._hash(left, len(self._sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            self._sizes.append(size)
            left = left[~alone[at]]
        taken = np.packbits(np.concatenate(levels), bitorder="little") if levels else np.zeros(0, np.uint8)
        self._words = taken.view(np.uint64)
        self._before = np.cumsum(np.bitwise_count(self._words), dtype=np.int64) - np.bitwise_count(self._words)
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._number(keys)[0]] = keys

    @staticmethod
    def _hash(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        shift = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        # The upper half as a share of the places, which is quicker than a remainder.
        return ((mix(keys + shift) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)

    def _number(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        numbers, found = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        waiting, begin = np.arange(len(keys)), 0
        for level, size in enumerate(self._sizes):
            at = self._hash(keys[waiting], level, size) + begin
            word, bit = self._words[at >> _WORD_SHIFT], (at & (_WORD - 1)).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = word[here] & ((np.uint64(1) << bit[here]) - np.uint64(1))
            numbers[waiting[here]] = self._before[at[here] >> _WORD_SHIFT] + np.bitwise_count(below)
            found[waiting[here]] = True
            waiting, begin = waiting[~here], begin + size
        return numbers, found

    def __len__(self) -> int:
        return len(self.keys)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for one that is not known."""
        if not len(self):
            return np.full(len(keys), -1)
        numbers, found = self._number(keys)
        return np.where(found & (self.keys[numbers] == keys), numbers, -1)
