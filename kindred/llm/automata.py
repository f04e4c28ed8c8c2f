"""Probabilistic automata learned from example strings by merging prefix-tree states."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np


class _State:
    """Examples that arrive here, that end here, and that go on with each byte."""

    __slots__ = ("arrived", "ended", "went", "next")

    def __init__(self):
        self.arrived, self.ended, self.went, self.next = 0, 0, {}, {}


def _prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in examples:
        state = root
        state.arrived += 1
        for symbol in example:
            state.went[symbol] = state.went.get(symbol, 0) + 1
            state = state.next.setdefault(symbol, _State())
            state.arrived += 1
        state.ended += 1
    return root


def _similar(a: _State, b: _State, slack: float) -> bool:
    """Whether two states, and those that follow them, have the same frequencies by Hoeffding's bound."""
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        bound = slack * (1 / math.sqrt(a.arrived) + 1 / math.sqrt(b.arrived))
        if bound < 1:
            if abs(a.ended / a.arrived - b.ended / b.arrived) > bound:
                return False
            for symbol in a.went.keys() | b.went.keys():
                if abs(a.went.get(symbol, 0) / a.arrived - b.went.get(symbol, 0) / b.arrived) > bound:
                    return False
        waiting += [(a.next[s], b.next[s]) for s in b.next if s in a.next]
    return True


def _fold(into: _State, tree: _State) -> None:
    """Add a subtree's counts to a state and the states that follow it."""
    waiting = [(into, tree)]
    while waiting:
        into, tree = waiting.pop()
        into.arrived += tree.arrived
        into.ended += tree.ended
        for symbol, n in tree.went.items():
            into.went[symbol] = into.went.get(symbol, 0) + n
        for symbol, child in tree.next.items():
            if symbol in into.next:
                waiting.append((into.next[symbol], child))
            else:
                into.next[symbol] = child


class Automaton:
    """Likelihood of strings under a format learned from ``examples``.

    States of the examples' prefix tree merge when Hoeffding's test at level
    ``alpha`` does not tell them apart. ``smoothing`` spreads that many unseen
    examples evenly over all bytes in each state.
    """

    def __init__(self, examples: Iterable[bytes], alpha: float = 0.05, smoothing: float = 0.5):
        root = _prefix_tree(examples)
        slack = math.sqrt(0.5 * math.log(2 / alpha))
        kept = [root]
        while True:
            known = set(map(id, kept))
            open_ = [(s.next[c].arrived, i, c) for i, s in enumerate(kept) for c in s.next if id(s.next[c]) not in known]
            if not open_:
                break
            _, i, symbol = max(open_)
            parent = kept[i]
            new = parent.next[symbol]
            for state in kept:
                if _similar(state, new, slack):
                    parent.next[symbol] = state
                    _fold(state, new)
                    break
            else:
                kept.append(new)
        number = {id(s): i for i, s in enumerate(kept)}
        # The last state is where strings go that leave the format: every byte is equally unlikely there.
        self.next = np.full((len(kept) + 1, 256), len(kept), dtype=np.int32)
        self.step = np.full((len(kept) + 1, 256), -math.log(256))
        self.end = np.full(len(kept) + 1, -math.log(256))
        for i, state in enumerate(kept):
            total = math.log(state.arrived + smoothing)
            self.step[i] = math.log(smoothing / 257) - total
            self.end[i] = math.log(state.ended + smoothing / 257) - total
            for symbol, n in state.went.items():
                self.next[i, symbol] = number[id(state.next[symbol])]
                self.step[i, symbol] = math.log(n + smoothing / 257) - total

    def score(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-likelihood of each string ``data[start:end]``."""
        state, total = np.zeros(len(starts), dtype=np.int32), np.zeros(len(starts))
        active, at = np.arange(len(starts)), starts.copy()
        while True:
            active = active[at[active] < ends[active]]
            if not len(active):
                return total + self.end[state]
            symbol = data[at[active]]
            total[active] += self.step[state[active], symbol]
            state[active] = self.next[state[active], symbol]
            at[active] += 1
