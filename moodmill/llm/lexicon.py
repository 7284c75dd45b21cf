"""Fuzzy matching of words against a lexicon, within a bounded edit distance.

The Levenshtein automaton is intersected with the lexicon's trie, and the product is compiled to a DFA once. Matching
then costs one table lookup per character regardless of lexicon size, and most words fail within three characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

_DEAD, _START = 0, 1

# A partial match (NFA state): the trie node, the character pending to complete a transposition, and the edit count.
FuzzyMatch = tuple[int, str, int]


class FuzzyLexicon:
    """Lexicon with per-term edit limits. An edit is an insertion, deletion, substitution or adjacent transposition."""

    def __init__(self, terms: Sequence[str], edit_limits: Sequence[int]):
        trie = _Trie(terms, edit_limits)
        alphabet = sorted(set("".join(terms)))
        self._symbols = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int32)
        self._symbols[list(map(ord, alphabet))] = np.arange(1, len(alphabet) + 1)

        states = [frozenset(), trie.settle([(0, "", 0)])]
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        transitions = []

        def get_or_add_next_state(
            state: frozenset[FuzzyMatch], char: str | None
        ) -> int:
            next_state = trie.advance(state, char)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            return state_ids[next_state]

        for state in states:
            transitions.append(
                np.full(len(alphabet) + 1, get_or_add_next_state(state, None), np.int32)
            )
            for char in sorted(trie.expected(state)):
                transitions[-1][self._symbols[ord(char)]] = get_or_add_next_state(
                    state, char
                )
        self._moves = np.array(transitions)
        self._edits, self._terms = np.array(
            [trie.closest(state) for state in states], np.int32
        ).T

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-empty word's closest term index (lowest on a tie, -1 if none) and its edit distance."""
        transitions = self._moves.ravel()
        width = self._moves.shape[1]
        final_states = np.full(len(starts), _DEAD, np.int32)
        word_idx = np.arange(len(starts))
        states = np.full(len(starts), _START, np.int32)
        positions = starts
        while len(word_idx):
            states = transitions.take(
                states * width
                + self._symbols.take(code_points.take(positions), mode="clip")
            )
            finished = positions + 1 == ends.take(word_idx)
            final_states[word_idx[finished]] = states[finished]
            active = np.flatnonzero(~finished & (states != _DEAD))
            word_idx = word_idx.take(active)
            states = states.take(active)
            positions = positions.take(active) + 1
        return self._terms[final_states], self._edits[final_states]


class _Trie:
    """Trie of the lexicon's terms, with Levenshtein automaton transitions over its nodes."""

    def __init__(self, terms: Sequence[str], edit_limits: Sequence[int]):
        self.allowances = edit_limits
        self.children: list[dict[str, int]] = [{}]
        self.most_edits = [max(edit_limits, default=0)]
        self.term_at: dict[int, int] = {}
        for index, (term, edit_limit) in enumerate(
            zip(terms, edit_limits, strict=True)
        ):
            node = 0
            for char in term:
                node = self.children[node].setdefault(char, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.most_edits.append(0)
                self.most_edits[node] = max(self.most_edits[node], edit_limit)
            self.term_at.setdefault(node, index)

    def expected(self, state: frozenset[FuzzyMatch]) -> set[str]:
        """Return the characters whose transition from ``state`` may differ from the default transition."""
        chars = set()
        for node, pending, edits in state:
            chars.update(pending or self.children[node])
            if not pending and edits < self.most_edits[node]:
                chars.update(
                    *(self.children[child] for child in self.children[node].values())
                )
        return chars

    def advance(
        self, state: frozenset[FuzzyMatch], char: str | None
    ) -> frozenset[FuzzyMatch]:
        candidates = []
        for node, pending, edits in state:
            exact_node = (
                node
                if pending and pending == char
                else None if pending else self.children[node].get(char)
            )
            if exact_node is not None:
                candidates.append((exact_node, "", edits))
            if not pending and edits < self.most_edits[node]:
                candidates.append((node, "", edits + 1))
                for expected_char, child in self.children[node].items():
                    candidates.append((child, "", edits + 1))
                    if char in self.children[child]:
                        candidates.append(
                            (self.children[child][char], expected_char, edits + 1)
                        )
        return self.settle(candidates)

    def settle(self, candidates: Iterable[FuzzyMatch]) -> frozenset[FuzzyMatch]:
        """Return the epsilon closure over deletions, keeping the lowest-cost partial matches within the edit limit."""
        min_edits, stack = {}, list(candidates)
        while stack:
            node, pending, edits = stack.pop()
            if edits < min_edits.get((node, pending), self.most_edits[node] + 1):
                min_edits[node, pending] = edits
                if not pending and edits < self.most_edits[node]:
                    stack += [
                        (child, "", edits + 1) for child in self.children[node].values()
                    ]
        return frozenset(
            (node, pending, edits) for (node, pending), edits in min_edits.items()
        )

    def closest(self, state: frozenset[FuzzyMatch]) -> tuple[int, int]:
        """Return the edit distance and index of the closest term accepted in ``state``, or ``(0, -1)`` if none."""
        candidates = [
            (edits, self.term_at[node])
            for node, pending, edits in state
            if not pending and node in self.term_at
        ]
        return min(
            (
                (edits, term)
                for edits, term in candidates
                if edits <= self.allowances[term]
            ),
            default=(0, -1),
        )
