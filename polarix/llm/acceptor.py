"""A minimal acceptor of a set of words, composed with a one-edit transducer and itself.

The composition accepts the pairs of words that differ by one inserted, deleted or replaced character.
Before the edit both words are in the same state; after it, what follows must be accepted from both
states reached.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations


class Acceptor:
    """Built from words in ascending order; equal endings share their states."""

    def __init__(self, words: Iterable[str]) -> None:
        self.moves: list[tuple[tuple[str, int], ...]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        self._edits: dict[int, list[tuple[str, str]]] = {}
        path: list[tuple[str, bool, list]] = [("", False, [])]  # character, final, moves of each open state
        last = ""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
            self._close(path, shared)
            path += [(c, False, []) for c in word[shared:]]
            path[-1] = (path[-1][0], True, path[-1][2])
            last = word
        self._close(path, 0)
        self.start = self._state(path[0])

    def _state(self, node: tuple[str, bool, list]) -> int:
        key = (node[1], tuple(node[2]))
        if key not in self._known:
            self._known[key] = len(self.moves)
            self.final.append(key[0])
            self.moves.append(key[1])
        return self._known[key]

    def _close(self, path: list, depth: int) -> None:
        while len(path) > depth + 1:
            node = path.pop()
            path[-1][2].append((node[0], self._state(node)))

    def _endings(self, one: int, other: int) -> Iterator[str]:
        """What is accepted from both states."""
        open_ = [("", one, other)]
        while open_:
            read, p, q = open_.pop()
            if self.final[p] and self.final[q]:
                yield read
            after = dict(self.moves[q])
            open_ += [(read + c, to, after[c]) for c, to in self.moves[p] if c in after]

    def _edited(self, state: int) -> list[tuple[str, str]]:
        """Pairs of endings from this state that differ in their first place."""
        if state not in self._edits:
            moves = self.moves[state]
            found = [(a + end, b + end) for (a, p), (b, q) in combinations(moves, 2) for end in self._endings(p, q)]
            # A character inserted into a run of equal ones counts as inserted at its end.
            found += [(c + end, end) for c, p in moves for end in self._endings(p, state) if not end.startswith(c)]
            self._edits[state] = found
        return self._edits[state]

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """Every two accepted words one edit apart, once."""
        open_ = [("", self.start)]
        while open_:
            read, state = open_.pop()
            for a, b in self._edited(state):
                yield read + a, read + b
            open_ += [(read + c, to) for c, to in self.moves[state]]
