"""Minimal perfect hashing: numbers a fixed set of keys from 0 on without gaps, in a few bits a key."""

from __future__ import annotations

import numpy as np

from countyflow.llm.texts import mix


def _slots(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """A slot among ``2 ** bits`` for each key, by the high bits of its product with the level's odd number."""
    factor = mix(np.array([level + 1], np.uint64)) | np.uint64(1)
    return (keys * factor >> np.uint64(64 - bits)).astype(np.int64)


class PerfectHash:
    """Each key has the first level in which no other key chose its slot; its number is the rank of that slot.

    ``levels`` holds the taken slots of each level as bits in 64-bit words.
    A key outside the set gets any number or -1, so callers that may meet such
    keys compare the key stored under the number.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, total = [], 0
        for words in levels:
            taken = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.ranks.append(total + np.append(0, taken[:-1]))
            total += int(taken[-1])
        self.size = total

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        rest, levels = np.unique(keys).astype(np.uint64), []
        while len(rest):
            bits = max(6, len(rest).bit_length())
            chosen = _slots(rest, len(levels), bits)
            alone = np.bincount(chosen, minlength=1 << bits) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            rest = rest[~alone[chosen]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key."""
        keys = keys.astype(np.uint64)
        found, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (words, ranks) in enumerate(zip(self.levels, self.ranks)):
            slot = _slots(keys[rest], level, len(words).bit_length() + 5)
            word, bit = slot >> 6, (slot & 63).astype(np.uint64)
            taken = (words[word] >> bit & np.uint64(1)).astype(bool)
            word, bit = word[taken], bit[taken]
            below = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[rest[taken]] = ranks[word] + below
            rest = rest[~taken]
            if not len(rest):
                break
        return found
