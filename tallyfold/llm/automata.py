"""Probabilistic automata of string formats, learned by merging states of a prefix tree.

Two states are merged if the strings that pass them go on alike, as far as a Hoeffding bound can tell.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field


@dataclass
class State:
    """How many strings pass a state, how many end there, and where each symbol leads (and how often)."""

    passed: int = 0
    ended: int = 0
    next: dict[str, int] = field(default_factory=dict)
    taken: dict[str, int] = field(default_factory=dict)


class FormatAutomaton:
    """Likelihood of strings under the format of the strings it has learned from."""

    def __init__(self, strings: Iterable[str], doubt: float = 0.05):
        self.margin = math.sqrt(0.5 * math.log(2 / doubt))
        self.states = [State()]
        for string in strings:
            self._add(string)
        self._merge_all()

    def _add(self, string: str) -> None:
        at = 0
        for symbol in string:
            state = self.states[at]
            state.passed += 1
            state.taken[symbol] = state.taken.get(symbol, 0) + 1
            if symbol not in state.next:
                self.states.append(State())
                state.next[symbol] = len(self.states) - 1
            at = state.next[symbol]
        self.states[at].passed += 1
        self.states[at].ended += 1

    def _merge_all(self) -> None:
        """Settle states outwards from the first: each new one joins an alike settled one or is settled too."""
        settled = [0]
        while True:
            edges = [(self.states[n].passed, -n, s, symbol) for s in settled
                     for symbol, n in self.states[s].next.items() if n not in settled]
            if not edges:
                return
            _, number, parent, symbol = max(edges)
            alike = next((s for s in settled if self._alike(s, -number)), None)
            if alike is None:
                settled.append(-number)
            else:
                self.states[parent].next[symbol] = alike
                self._fold(alike, -number)

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            x, y = (self.states[n] for n in pairs.pop())
            bound = self.margin * (x.passed ** -0.5 + y.passed ** -0.5)
            if abs(x.ended / x.passed - y.ended / y.passed) > bound:
                return False
            for symbol in x.taken.keys() | y.taken.keys():
                if abs(x.taken.get(symbol, 0) / x.passed - y.taken.get(symbol, 0) / y.passed) > bound:
                    return False
            pairs += [(x.next[symbol], n) for symbol, n in y.next.items() if symbol in x.next]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a part of the prefix tree to the states that it coincides with."""
        pairs = [(into, tree)]
        while pairs:
            x, y = (self.states[n] for n in pairs.pop())
            x.passed += y.passed
            x.ended += y.ended
            for symbol, n in y.next.items():
                x.taken[symbol] = x.taken.get(symbol, 0) + y.taken[symbol]
                if symbol in x.next:
                    pairs.append((x.next[symbol], n))
                else:
                    x.next[symbol] = n

    def log_likelihood(self, string: str, symbols: int) -> float:
        """Log probability of ``string`` over an alphabet of so many ``symbols``; an unseen step costs as much as half
        a string among those that passed, and stays in its state."""
        total, at = 0.0, 0
        for symbol in string:
            state = self.states[at]
            total += math.log((state.taken.get(symbol, 0) + 0.5) / (state.passed + 0.5 * (symbols + 1)))
            at = state.next.get(symbol, at)
        state = self.states[at]
        return total + math.log((state.ended + 0.5) / (state.passed + 0.5 * (symbols + 1)))
