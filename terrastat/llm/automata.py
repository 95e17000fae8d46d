"""Suffix automata over sequences of small integers."""

from __future__ import annotations


class SuffixAutomaton:
    """All substrings of some strings, each a sequence of small integers.

    ``strings`` maps each string to a value of 0 or more. Reading from state 0,
    ``moves`` follows any substring; ``link`` leads to its longest suffix that
    occurs elsewhere; ``value`` marks the states that are whole strings."""

    def __init__(self, strings: dict):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        ends = {}
        for string, value in strings.items():
            state = 0
            for byte in string:
                state = self._extend(state, byte)
            ends[string] = value
        self.value = [-1] * len(self.size)
        for string, value in ends.items():
            state = 0
            for byte in string:
                state = self.moves[state][byte]
            self.value[state] = value
        # The nearest state on the way of suffix links that is a whole string.
        self.whole = [0] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            self.whole[state] = state if self.value[state] >= 0 else self.whole[self.link[state]]

    def _add(self, size: int, moves: dict[int, int], link: int) -> int:
        self.size.append(size)
        self.moves.append(moves)
        self.link.append(link)
        return len(self.size) - 1

    def _split(self, state: int, byte: int) -> int:
        """The target of a move, cut off from longer strings that share it."""
        target = self.moves[state][byte]
        if self.size[target] == self.size[state] + 1:
            return target
        copy = self._add(self.size[state] + 1, dict(self.moves[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.moves[state].get(byte) == target:
            self.moves[state][byte] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, byte: int) -> int:
        if byte in self.moves[state]:
            return self._split(state, byte)
        new = self._add(self.size[state] + 1, {}, 0)
        while state >= 0 and byte not in self.moves[state]:
            self.moves[state][byte] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, byte)
        return new
