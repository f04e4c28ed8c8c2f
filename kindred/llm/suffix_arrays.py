"""Suffix arrays over word sequences of many texts, built by prefix doubling in numpy."""

from __future__ import annotations

import numpy as np

SYMBOL_BITS = 40


def symbols(hashes: np.ndarray) -> np.ndarray:
    """Word hashes as symbols of ``SYMBOL_BITS`` bits.

    Two different passages of the same length would have to differ only in
    words whose symbols collide to be taken for one another.
    """
    return hashes >> np.uint64(64 - SYMBOL_BITS)


def _sorted_order(keys: np.ndarray, bits: int) -> np.ndarray:
    """Order that sorts unsigned ``keys`` of ``bits`` bits; equal keys stay in place."""
    places = max(len(keys) - 1, 0).bit_length()
    if bits + places > 64:
        return np.argsort(keys, kind="stable")
    # Sorting key and place as one number is several times faster than an indirect sort.
    both = np.sort(keys << np.uint64(places) | np.arange(len(keys), dtype=np.uint64))
    return (both & np.uint64((1 << places) - 1)).astype(np.int64)


class SuffixArray:
    """Sorted suffixes of a sequence of ``symbols``.

    The symbols' numeric order stands in for an alphabet's. ``ends[i]`` is the end of the text that holds position ``i``:
    a suffix stops there. Suffixes are sorted by their first ``depth`` symbols
    at least, or in full when ``depth`` is None. ``ranks[k][i]`` is equal for
    two positions exactly when their suffixes agree on the first ``2**k``
    symbols (or are equal and shorter).

    Only suffixes that still tie are sorted again in each doubling, so text
    with little repetition costs about one sort.
    """

    def __init__(self, symbols: np.ndarray, ends: np.ndarray, depth: int | None = None):
        n = len(symbols)
        self.symbols, self.ends = symbols, ends
        self.order = _sorted_order(symbols, SYMBOL_BITS)
        self.ranks = [self._rank(symbols[self.order], self.order, np.zeros(n, dtype=np.int32), np.arange(n))]
        reach = 1
        while n and (depth is None or reach < depth):
            rank = self.ranks[-1]
            sorted_ranks = rank[self.order]
            tied = np.zeros(n, dtype=bool)
            tied[1:] = sorted_ranks[1:] == sorted_ranks[:-1]
            tied[:-1] |= tied[1:]
            slots = np.flatnonzero(tied)
            if not len(slots):
                break
            members = self.order[slots]
            after = members + reach
            inside = after < ends[members]
            following = np.where(inside, rank[np.minimum(after, n - 1)].astype(np.int64) + 1, 0)
            keys = (rank[members].astype(np.int64) * (n + 1) + following).astype(np.uint64)
            by_key = _sorted_order(keys, (n * (n + 1)).bit_length())
            members = members[by_key]
            self.order[slots] = members
            self.ranks.append(self._rank(keys[by_key], members, rank.copy(), slots))
            reach *= 2

    @staticmethod
    def _rank(keys: np.ndarray, members: np.ndarray, rank: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Rank of a suffix: the first slot of the suffixes that tie with it."""
        if len(keys):
            fresh = np.ones(len(keys), dtype=bool)
            fresh[1:] = keys[1:] != keys[:-1]
            rank[members] = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))]
        return rank

    def common_prefixes(self) -> np.ndarray:
        """Length of the longest common prefix of each sorted suffix and the one before it.

        Symbols must differ between texts, as suffixes of one text never end alike.
        """
        n = len(self.order)
        common = np.zeros(n, dtype=np.int64)
        slots = np.arange(1, n)
        left, right = self.order[:-1].copy(), self.order[1:].copy()
        for level in reversed(range(len(self.ranks))):
            rank, step = self.ranks[level], 1 << level
            same = (left < n) & (right < n)
            same[same] = rank[left[same]] == rank[right[same]]
            common[slots[same]] += step
            left[same] += step
            right[same] += step
        return common

    def longest_repeats(self) -> np.ndarray:
        """For each position, the longest prefix of its suffix that starts elsewhere too.

        This is the string depth of the deepest common-prefix interval that
        holds the suffix, which is bounded by its two neighbours in the array.
        """
        common = self.common_prefixes()
        longest = common.copy()
        longest[:-1] = np.maximum(longest[:-1], common[1:])
        found = np.zeros(len(common), dtype=np.int64)
        found[self.order] = longest
        return found

    def narrow(self, low: np.ndarray, high: np.ndarray, at: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each slot range for suffixes whose symbol ``at`` is ``wanted``.

        All suffixes in one range ``[low, high)`` must agree on the symbols before ``at``.
        """
        return self._bisect(low, high, at, wanted, False), self._bisect(low, high, at, wanted, True)

    def _bisect(self, low, high, at, wanted, past):
        low, high = low.copy(), high.copy()
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                return low
            middle = (low[open_] + high[open_]) // 2
            position = self.order[middle] + at
            ended = position >= self.ends[self.order[middle]]
            found = self.symbols[np.minimum(position, len(self.symbols) - 1)]
            target = wanted[open_]
            go_right = ended | (found < target) | ((found == target) & past)
            low[open_[go_right]] = middle[go_right] + 1
            high[open_[~go_right]] = middle[~go_right]
