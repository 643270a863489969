"""Fuzzy matching of words against a lexicon within a bounded edit distance.

A single Levenshtein automaton is built over the trie of all terms: a state is the set of trie nodes reachable from the
characters read so far, each with its minimum edit count. States are built lazily and cached, so after a short warm-up
a batch is matched using only transition table lookups, advancing all words one character at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NO_TERM = -1

_DEAD, _START, _UNKNOWN = 0, 1, -1
_MAX_TABLE_CELLS = 1 << 22


class Term(NamedTuple):
    """A lexicon entry. A stem matches as a prefix of longer words, since the stem alone may be harmless."""

    text: str
    is_stem: bool = False
    max_edits: int = 0


class _TrieNode:
    def __init__(self) -> None:
        self.children: dict[int, _TrieNode] = {}
        self.slack = 0
        self.term = NO_TERM
        self.any_ending: _TrieNode | None = None


class LexiconAutomaton:
    """Matches each word to the term with the smallest edit distance, breaking ties by lexicon order."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self._terms = terms
        alphabet = sorted({ord(char) for term in terms for char in term.text})
        self._symbols = np.zeros(sys.maxunicode + 1, np.int32)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width = len(alphabet) + 1
        self._decided_after = max(
            (len(term.text) + term.max_edits + 1 for term in terms), default=1
        )
        self._root = _TrieNode()
        for term_id, term in enumerate(terms):
            self._add(term_id, term)
        self._forget()

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Match the words at the given code point ranges. Return the matches' indices, term ids and edit distances."""
        if len(self._states) * self._width > _MAX_TABLE_CELLS:
            self._forget()
        final_states = np.full(len(starts), _DEAD, np.int32)
        word_ids = np.arange(len(starts))
        states = np.full(len(starts), _START, np.int32)
        pos = starts
        for _ in range(self._decided_after):
            final_states[word_ids] = states = self._advance(
                states * self._width + self._symbols.take(code_points[pos])
            )
            active = np.flatnonzero((states != _DEAD) & (pos + 1 < ends))
            word_ids = word_ids[active]
            states = states[active]
            pos = pos[active] + 1
            ends = ends[active]
        word_ids = np.flatnonzero(self._accepted[final_states, 1] != NO_TERM)
        edits, term_ids = self._accepted[final_states[word_ids]].T
        return word_ids, term_ids, edits

    def _add(self, term_id: int, term: Term) -> None:
        path = [self._root]
        for char in term.text:
            path.append(
                path[-1].children.setdefault(int(self._symbols[ord(char)]), _TrieNode())
            )
        if term.is_stem:
            wildcard = path[-1].any_ending = path[-1].any_ending or _TrieNode()
            wildcard.any_ending = wildcard
            path.append(wildcard)
        for node in path:
            node.slack = max(node.slack, term.max_edits)
        if path[-1].term == NO_TERM:
            path[-1].term = term_id

    def _forget(self) -> None:
        self._states: list[frozenset] = []
        self._numbers: dict[frozenset, int] = {}
        self._moves = np.full(64 * self._width, _UNKNOWN, np.int32)
        self._accepted = np.full((64, 2), NO_TERM, np.int32)
        self._number([])
        self._number([(self._root, 0)])

    def _advance(self, transitions: np.ndarray) -> np.ndarray:
        states = self._moves.take(transitions)
        uncached = np.flatnonzero(states == _UNKNOWN)
        for transition in np.unique(transitions[uncached]).tolist():
            state, symbol = divmod(transition, self._width)
            reachable = []
            for node, edits in self._states[state]:
                reachable.append((node, edits + 1))
                if node.any_ending:
                    reachable.append((node.any_ending, edits))
                reachable.extend(
                    (child, edits + (label != symbol))
                    for label, child in node.children.items()
                )
            next_state = self._number(reachable)
            self._moves[transition] = next_state
        states[uncached] = self._moves[transitions[uncached]]
        return states

    def _number(self, reachable: list[tuple[_TrieNode, int]]) -> int:
        """Return the state id for these nodes' epsilon closure (skipped term characters), adding the state if new."""
        min_edits: dict[_TrieNode, int] = {}
        while reachable:
            node, edits = reachable.pop()
            if edits < min_edits.get(node, node.slack + 1):
                min_edits[node] = edits
                reachable.extend(
                    (child, edits + 1)
                    for child in node.children.values()
                    if edits < child.slack
                )
                if node.any_ending:
                    reachable.append((node.any_ending, edits + 1))
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            if len(self._states) == len(self._accepted):
                self._moves = np.append(
                    self._moves, np.full_like(self._moves, _UNKNOWN)
                )
                self._accepted = np.vstack([self._accepted, self._accepted])
            candidates = [
                (edits, node.term) for node, edits in state if node.term != NO_TERM
            ]
            matches = [
                (edits, term_id)
                for edits, term_id in candidates
                if edits <= self._terms[term_id].max_edits
            ]
            self._accepted[len(self._states)] = min(matches, default=(0, NO_TERM))
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]
