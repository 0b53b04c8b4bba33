"""Fuzzy matching of words against a lexicon, using one transition table lookup per character."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WILDCARD = "*"
NO_TERM = -1

_DEAD, _START, _NOT_BUILT = 0, 1, -1
_OTHER_LETTER = ""
# The transition table is cleared and rebuilt once it exceeds this many states, to bound memory use.
_MAX_STATES = 200_000

State = tuple[tuple[int, int], ...]


def max_edit_distance(term: str) -> int:
    """Return the maximum edit distance allowed for a term.

    Short terms and wildcard prefixes must match exactly, since allowing one edit causes too many false positives.
    """
    return 0 if term.endswith(WILDCARD) or len(term) < 5 else 1 if len(term) < 9 else 2


class LexiconAutomaton:
    """The intersection of a Levenshtein automaton with a lexicon trie. A term ending in ``*`` matches as a prefix.

    A state is the set of trie nodes reachable from the input so far, each with the minimum number of insertions,
    deletions and substitutions needed to reach it. States and transitions are built lazily. Most words reach the
    dead (empty) state after a few characters.
    """

    def __init__(self, terms: Sequence[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [0]
        self._endings: dict[int, tuple[int, int]] = {}
        self._open_ended: set[int] = set()
        for term_id, term in enumerate(terms):
            self._add(term_id, term)
        self._letters = [
            _OTHER_LETTER,
            *sorted({letter for term in terms for letter in term} - {WILDCARD}),
        ]
        self._codes = np.zeros(
            max(map(ord, self._letters[1:]), default=0) + 2, np.int32
        )
        self._codes[list(map(ord, self._letters[1:]))] = range(1, len(self._letters))
        self._forget()

    def _add(self, number: int, term: str) -> None:
        node, max_edits = 0, max_edit_distance(term)
        self._budgets[0] = max(self._budgets[0], max_edits)
        for letter in term:
            node = self._children[node].setdefault(letter, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budgets.append(0)
            self._budgets[node] = max(self._budgets[node], max_edits)
        self._endings.setdefault(node, (number, max_edits))
        if term.endswith(WILDCARD):
            self._open_ended.add(node)

    def _forget(self) -> None:
        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._matches: list[tuple[int, int]] = []
        self._table = np.empty((0, len(self._letters)), np.int32)
        self._number_of([])
        self._number_of([(0, 0)])

    def _number_of(self, frontier: list[tuple[int, int]]) -> int:
        """Return the state id for the epsilon closure of ``frontier``, creating the state if needed."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits <= self._budgets[node] and edits < min_edits.get(node, edits + 1):
                min_edits[node] = edits
                frontier += (
                    (child, edits + (child not in self._open_ended))
                    for child in self._children[node].values()
                )
        state = tuple(sorted(min_edits.items()))
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._matches.append(self._best_match(state))
            if len(self._states) > len(self._table):
                new_rows = np.full(
                    (len(self._states), len(self._letters)), _NOT_BUILT, np.int32
                )
                self._table = np.concatenate((self._table, new_rows))
        return self._numbers[state]

    def _best_match(self, state: State) -> tuple[int, int]:
        """Return the distance and id of the closest term. Ties go to the lower id; a prefix match counts as one edit."""
        terminals = (
            (edits, node, *self._endings[node])
            for node, edits in state
            if node in self._endings
        )
        matches = (
            (edits + (node in self._open_ended), term_id)
            for edits, node, term_id, limit in terminals
            if edits <= limit
        )
        return min(matches, default=(0, NO_TERM))

    def _follow(self, state_id: int, letter: str) -> int:
        frontier = []
        for node, edits in self._states[state_id]:
            frontier.append((node, edits + (node not in self._open_ended)))
            if edits < self._budgets[node]:
                frontier += (
                    (child, edits + 1) for child in self._children[node].values()
                )
            if letter in self._children[node]:
                frontier.append((self._children[node][letter], edits))
        return self._number_of(frontier)

    def match(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching term id (or ``NO_TERM``) and edit distance for each word in a flat code point array."""
        if len(self._states) > _MAX_STATES:
            self._forget()
        codes = self._codes.take(code_points, mode="clip")
        states = np.full(len(offsets) - 1, _START)
        active_words = np.flatnonzero(np.diff(offsets))
        positions = offsets[active_words]
        while len(active_words):
            cells = states[active_words] * len(self._letters) + codes[positions]
            for cell in np.unique(
                cells[self._table.take(cells) == _NOT_BUILT]
            ).tolist():
                state_id, code = divmod(cell, len(self._letters))
                next_state_id = self._follow(state_id, self._letters[code])
                self._table[state_id, code] = next_state_id
            states[active_words] = self._table.take(cells)
            still_active = (states[active_words] != _DEAD) & (
                positions + 1 < offsets[active_words + 1]
            )
            active_words = active_words[still_active]
            positions = positions[still_active] + 1
        distances, term_ids = np.array(self._matches)[states].T
        return term_ids, distances
