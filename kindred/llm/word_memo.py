"""Results for words seen before, kept by each Python worker in bounded memory."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class WordMemo:
    """Maps word hashes to entries; an entry has a length and that many values.

    The table has ``2**bits`` places with one word each, so memory stays bounded
    and a forgotten word is simply worked out again.
    """

    def __init__(self, bits: int = 20, max_values: int = 8_000_000):
        self.bits, self.max_values = bits, max_values
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(1 << self.bits, dtype=np.uint64)
        self.entry = np.full(1 << self.bits, -1, dtype=np.int64)
        self.starts, self.lengths = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.values = np.zeros(0, dtype=np.uint32)

    def find(self, hashes: np.ndarray, work_out: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The entry of each word.

        ``work_out`` gets the places of new words in ``hashes`` and returns their
        lengths and all their values. Entries hold until the next call.
        """
        if len(self.values) + len(self.lengths) > self.max_values:
            self.clear()
        slots = (hashes & np.uint64((1 << self.bits) - 1)).astype(np.int64)
        found = self.entry[slots]
        new = np.flatnonzero((self.keys[slots] != hashes) | (found < 0))
        if len(new):
            _, first, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            lengths, values = work_out(new[first])
            entries = len(self.lengths) + np.arange(len(first))
            self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.values = np.concatenate([self.values, values.astype(np.uint32)])
            slot = slots[new[first]]
            self.entry[slot] = entries
            self.keys[slot] = hashes[new[first]]
            # Where two new words share a place, the key must be that of the entry.
            self.keys[slot] = hashes[new[first]][self.entry[slot] - entries[0]]
            found[new] = entries[same]
        return found
