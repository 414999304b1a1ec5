"""Vectorised fuzzy matching of words against a lexicon.

The Levenshtein automata of all terms are intersected with the lexicon's trie. Each product state
lists the trie nodes reachable from the input prefix, with the minimum edit distance to each. The
DFA is built lazily as words reach new states. Once transitions are cached, matching costs one table
lookup per character, regardless of lexicon size. Most words hit the dead state in a few characters.
"""

from collections.abc import Sequence

import numpy as np

_UNKNOWN, _DEAD, _START = -1, 0, 1

State = tuple[tuple[int, int], ...]


def max_edit_distance(term: str) -> int:
    """Return a term's maximum edit distance. Short terms match exactly to avoid false positives."""
    return 0 if len(term) < 4 else 1 if len(term) < 9 else 2


class LexiconAutomaton:
    """Accepts words within :func:`max_edit_distance` insertions, deletions or substitutions of a term."""

    def __init__(self, terms: Sequence[str]) -> None:
        alphabet = sorted({ord(char) for term in terms for char in term})
        self._classes = np.zeros(max(alphabet, default=0) + 2, np.int64)
        self._classes[alphabet] = np.arange(1, len(alphabet) + 1)
        self._children: list[dict[int, int]] = [{}]
        self._tolerance = [0]
        self._endings: dict[int, tuple[int, int]] = {}
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._moves = np.full((64, len(alphabet) + 1), _UNKNOWN, np.int32)
        self._accepts = np.full((64, 2), -1, np.int32)
        self._number({})
        self._number({0: 0})

    def _insert(self, term_id: int, term: str) -> None:
        node, max_edits = 0, max_edit_distance(term)
        self._tolerance[0] = max(self._tolerance[0], max_edits)
        for symbol in self._classes[[ord(char) for char in term]].tolist():
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._tolerance.append(0)
            self._tolerance[node] = max(self._tolerance[node], max_edits)
        self._endings.setdefault(node, (term_id, max_edits))

    def _number(self, edits_by_node: dict[int, int]) -> int:
        """Get or create the state id for these nodes and their epsilon closure (deletions)."""
        min_edits, stack = {}, list(edits_by_node.items())
        while stack:
            node, edits = stack.pop()
            if edits <= self._tolerance[node] and edits < min_edits.get(
                node, edits + 1
            ):
                min_edits[node] = edits
                if edits < self._tolerance[node]:
                    stack += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = tuple(sorted(min_edits.items()))
        if state not in self._numbers:
            if len(self._states) == len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, _UNKNOWN)]
                )
                self._accepts = np.vstack(
                    [self._accepts, np.full_like(self._accepts, -1)]
                )
            candidates = (
                (edits, *self._endings[node])
                for node, edits in state
                if node in self._endings
            )
            matches = (
                (edits, term_id)
                for edits, term_id, max_edits in candidates
                if edits <= max_edits
            )
            self._accepts[len(self._states)] = min(matches, default=-1)
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]

    def _follow(self, state: int, symbol: int) -> int:
        edits_by_node = {node: edits + 1 for node, edits in self._states[state]}
        for node, edits in self._states[state]:
            for edge_symbol, child in self._children[node].items():
                cost = edits + (edge_symbol != symbol)
                edits_by_node[child] = min(cost, edits_by_node.get(child, cost))
        return self._number(edits_by_node)

    def match(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index and edit distance, or -1 for both if unmatched.

        Ties are broken by the lowest term index.
        """
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = np.cumsum(lengths) - lengths
        states = np.full(len(words), _START)
        active, position = np.flatnonzero(lengths), 0
        while len(active):
            current_states = states[active]
            symbols = self._classes.take(
                code_points[offsets[active] + position], mode="clip"
            )
            uncached = self._moves[current_states, symbols] == _UNKNOWN
            for state, symbol in set(
                zip(
                    current_states[uncached].tolist(),
                    symbols[uncached].tolist(),
                    strict=True,
                )
            ):
                next_state = self._follow(state, symbol)
                self._moves[state, symbol] = next_state
            states[active], position = (
                self._moves[current_states, symbols],
                position + 1,
            )
            active = active[(states[active] != _DEAD) & (lengths[active] > position)]
        edits, term_ids = self._accepts[states].T
        return term_ids, edits
