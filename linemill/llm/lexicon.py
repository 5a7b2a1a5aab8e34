"""Fuzzy matching of words against a list of terms.

Terms are stored in a trie. Each state of the Levenshtein automaton over that trie maps the nodes
reachable from the input so far to their edit distances (Schulz and Mihov, "Fast string correction
with Levenshtein automata", 2002). States are computed lazily and cached, so matching a word costs
one lookup per character regardless of the number of terms, and most words are rejected after a few
characters.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

_MAX_CACHED_TRANSITIONS = 200_000


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 below 5 characters, 1 for 5 to 8, and 2 for 9 or more.

    Short terms must match exactly because a single edit too often produces a different word.
    """
    return (len(term) >= 5) + (len(term) >= 9)


@dataclass(eq=False)
class _TrieNode:
    """A term prefix. `budget` is the maximum `allowed_edits` of the terms with this prefix."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    budget: int = 0
    term: str | None = None


@dataclass(eq=False)
class _AutomatonState:
    edits: dict[_TrieNode, int]
    match: tuple[int, str] | None
    steps: dict[str, _AutomatonState] = field(default_factory=dict)


class Lexicon:
    """A set of terms that can be searched by edit distance."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.budget = max(node.budget, allowed_edits(term))
        self._forget()

    def closest(self, word: str) -> tuple[int, str] | None:
        """Return `(edits, term)` for the nearest term within its `allowed_edits`, or None.

        Ties are broken lexicographically.
        """
        state = self._start
        for char in word:
            state = state.steps.get(char) or self._step(state, char)
            if not state.edits:
                return None
        return state.match

    def _forget(self) -> None:
        self._states: dict[frozenset[tuple[_TrieNode, int]], _AutomatonState] = {}
        self._steps = 0
        self._start = self._state([(self._root, 0)])

    def _step(self, state: _AutomatonState, char: str) -> _AutomatonState:
        """Compute and cache the transition on `char`, as an insertion, match or substitution."""
        self._steps += 1
        if self._steps > _MAX_CACHED_TRANSITIONS:
            self._forget()
        frontier = []
        for node, edits in state.edits.items():
            frontier.append((node, edits + 1))
            frontier += [
                (child, edits + (edge_char != char))
                for edge_char, child in node.children.items()
            ]
        state.steps[char] = self._state(frontier)
        return state.steps[char]

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Get or create the state for `frontier` and the nodes reachable from it by deletions."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(min_edits.items())
        if key not in self._states:
            candidates = [
                (edits, node.term) for node, edits in min_edits.items() if node.term
            ]
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= allowed_edits(term)
            ]
            self._states[key] = _AutomatonState(min_edits, min(matches, default=None))
        return self._states[key]
