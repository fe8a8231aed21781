"""Finds many patterns in one pass over a sequence (Aho and Corasick, 1975)."""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable, Iterable, Iterator, Sequence


class PatternAutomaton:
    """Recognises patterns of any hashable symbols: characters of a string, or the
    words of a text. Patterns may overlap and contain each other; an empty one is
    never found."""

    def __init__(self, patterns: Iterable[Sequence[Hashable]]) -> None:
        self._steps: list[dict[Hashable, int]] = [{}]
        self._ends: list[list[Sequence[Hashable]]] = [[]]
        for pattern in patterns:
            state = 0
            for symbol in pattern:
                if symbol not in self._steps[state]:
                    self._steps[state][symbol] = len(self._steps)
                    self._steps.append({})
                    self._ends.append([])
                state = self._steps[state][symbol]
            if state and pattern not in self._ends[state]:
                self._ends[state].append(pattern)
        # Where a state has no step, reading goes on from the longest proper suffix
        # of what has been read that also begins a pattern.
        self._suffix = [0] * len(self._steps)
        waiting = deque(self._steps[0].values())
        while waiting:
            state = waiting.popleft()
            self._ends[state] += self._ends[self._suffix[state]]
            for symbol, after in self._steps[state].items():
                self._suffix[after] = self._step(self._suffix[state], symbol)
                waiting.append(after)

    def _step(self, state: int, symbol: Hashable) -> int:
        while state and symbol not in self._steps[state]:
            state = self._suffix[state]
        return self._steps[state].get(symbol, 0)

    def find(self, symbols: Iterable[Hashable]) -> Iterator[tuple[int, Sequence[Hashable]]]:
        """Start and pattern of every occurrence, by the place where it ends."""
        first, ends, state = self._steps[0], self._ends, 0
        for at, symbol in enumerate(symbols, 1):
            state = self._step(state, symbol) if state else first.get(symbol, 0)
            if state:
                for pattern in ends[state]:
                    yield at - len(pattern), pattern
