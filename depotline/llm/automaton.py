"""One deterministic automaton for many patterns.

The patterns are read backwards, so that a single pass from the end of a text
to its beginning finds every position where some match of some pattern starts.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser as parser

import numpy as np


class _Nfa:
    """States with moves on byte sets and free moves, built from parsed patterns."""

    def __init__(self):
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append(None)
        self.free.append([])
        return len(self.free) - 1

    def bytes_of(self, items: list, either_case: bool) -> frozenset[int]:
        found, negated = set(), False
        for kind, value in items:
            if kind is op.LITERAL:
                found.add(value)
            elif kind is op.RANGE:
                found.update(range(value[0], value[1] + 1))
            elif kind is op.NEGATE:
                negated = True
            else:
                raise ValueError(f"unsupported in a character class: {kind}")
        if either_case:
            found |= {ord(chr(b).swapcase()) for b in found if b < 128}
        return frozenset(set(range(256)) - found if negated else found)

    def add(self, parsed: list, start: int, either_case: bool) -> int:
        """Add the reverse of a parsed pattern after ``start``; returns its last state."""
        for kind, value in reversed(list(parsed)):
            if kind in (op.LITERAL, op.IN):
                end = self.state()
                self.moves[start] = (self.bytes_of([(kind, value)] if kind is op.LITERAL else value, either_case), end)
                start = end
            elif kind is op.SUBPATTERN:
                start = self.add(value[-1], start, either_case)
            elif kind is op.BRANCH:
                end = self.state()
                for choice in value[1]:
                    self.free[start].append(first := self.state())
                    self.free[self.add(choice, first, either_case)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, self._after(start), either_case)
                if most is op.MAXREPEAT:
                    loop, end = self._after(start), self.state()
                    self.free[loop].append(end)
                    self.free[loop].append(first := self.state())
                    self.free[self.add(inner, first, either_case)].append(loop)
                    start = end
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[start].append(end)
                        start = self.add(inner, self._after(start), either_case)
                    self.free[start].append(end)
                    start = end
            else:
                raise ValueError(f"unsupported in a pattern: {kind}")
        return self._after(start)

    def _after(self, state: int) -> int:
        self.free[state].append(new := self.state())
        return new

    def closure(self, states: set[int]) -> frozenset[int]:
        reached, waiting = set(states), list(states)
        while waiting:
            for state in self.free[waiting.pop()]:
                if state not in reached:
                    reached.add(state)
                    waiting.append(state)
        return frozenset(s for s in reached if self.moves[s] or not self.free[s])


class StartFinder:
    """Finds where matches start.

    Patterns use literals, classes, groups, alternatives and greedy repeats;
    ``either_case`` names the patterns whose letters match in either case.
    """

    def __init__(self, patterns: dict[str, str], either_case: frozenset[str] = frozenset()):
        nfa = _Nfa()
        first, ends = nfa.state(), {}
        for name, pattern in patterns.items():
            nfa.free[first].append(start := nfa.state())
            ends[nfa.add(parser.parse(pattern.encode()), start, name in either_case)] = name
        classes, kinds = self._byte_classes(nfa)
        table, accepted = self._subsets(nfa, first, ends, kinds)
        self.states_before = len(table)
        self._minimise(table, accepted, classes)

    @staticmethod
    def _byte_classes(nfa: _Nfa) -> tuple[np.ndarray, list[int]]:
        """A class for each byte such that no pattern tells bytes of one class apart, and a byte of each."""
        sets = list({move[0] for move in nfa.moves if move})
        seen: dict[tuple, int] = {}
        classes = np.array([seen.setdefault(tuple(b in s for s in sets), len(seen)) for b in range(256)])
        return classes, [int(np.flatnonzero(classes == c)[0]) for c in range(len(seen))]

    @staticmethod
    def _subsets(nfa: _Nfa, first: int, ends: dict[int, str], kinds: list[int]) -> tuple[np.ndarray, list[frozenset[str]]]:
        """Subset construction; a new match may begin at every byte."""
        start = nfa.closure({first})
        numbers, waiting, rows = {start: 0}, [start], []
        for subset in waiting:
            row = []
            for byte in kinds:
                after = start | nfa.closure({nfa.moves[s][1] for s in subset if nfa.moves[s] and byte in nfa.moves[s][0]})
                if after not in numbers:
                    numbers[after] = len(waiting)
                    waiting.append(after)
                row.append(numbers[after])
            rows.append(row)
        return np.array(rows), [frozenset(ends[s] for s in subset if s in ends) for subset in waiting]

    def _minimise(self, table: np.ndarray, accepted: list[frozenset[str]], classes: np.ndarray) -> None:
        """Merge states that no text tells apart, and lay the rest out as one array of moves.

        States that accept come last, so that one comparison finds them.
        """
        kinds: dict[frozenset[str], int] = {frozenset(): 0}
        group = np.array([kinds.setdefault(names, len(kinds)) for names in accepted])
        while True:
            _, example, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
            finer = finer.ravel()
            if finer.max() == group.max():
                break
            group = finer
        order = np.argsort([bool(accepted[e]) for e in example], kind="stable")
        place = np.argsort(order)
        width = table.shape[1]
        self.moves: list[int] = (place[finer[table[example[order]]]] * width).ravel().tolist()
        self.start = int(place[finer[0]]) * width
        names = [accepted[e] for e in example[order]]
        self.names = {at * width: found for at, found in enumerate(names) if found}
        self.accepting = min(self.names)
        self.classes = bytes(classes.tolist())

    def starts(self, text: bytes) -> list[tuple[int, frozenset[str]]]:
        """Positions in ascending order where a match starts, with the names of the patterns."""
        moves, state, accepting = self.moves, self.start, self.accepting
        found = []
        for back, kind in enumerate(text.translate(self.classes)[::-1], 1):
            state = moves[state + kind]
            if state >= accepting:
                found.append((back, state))
        return [(len(text) - back, self.names[state]) for back, state in reversed(found)]
