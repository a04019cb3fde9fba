"""A deterministic finite automaton (DFA) accepting exactly the token sequences BPE merges produce.

Construction starts from a single state with a self-loop for each symbol. Each merge ``u v -> uv``
then adds a gadget (Berglund, Martens and van der Merwe, 2024): every state with a ``u`` arc gains a
``uv`` arc to the target of ``v``, and the ``u`` arcs are redirected to a copy of their target with
no ``v`` arc. A word is encoded by finding the unique accepting path whose labels concatenate to it.

Two properties keep the transition tables small. First, all arcs with the same label share a target
state. Second, each token maps to a column range from which its extensions take subranges, so a new
``uv`` arc exists wherever ``u`` does without updating any state. A state therefore only stores the
sorted bounds of the column ranges for which it has no arc.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pandas as pd

from opslake.llm.arrays import lengths_to_offsets

# Below this many unfinished words, a scalar loop is faster than a vectorised step.
_MIN_VECTORISED_WORDS = 24


class TokenAutomaton:
    """A BPE automaton over token ids less than ``size``.

    ``merges`` holds ``(left, right, merged)`` tuples, earliest first. As in any trained vocabulary,
    each merge must create a new token from previously defined tokens.
    """

    def __init__(
        self, size: int, alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ):
        targets, columns, token_symbols = _apply_gadgets(size, alphabet, merges)
        # Sentinel label that separates words and transitions to the start state.
        self._gap = size
        states = {b"": 0}
        self._row, self._column, self._length = np.zeros((3, size + 1), np.int64)
        for token, target in targets.items():
            self._row[token] = states.setdefault(target.tobytes(), len(states)) * (
                size + 1
            )
            self._column[token], self._length[token] = columns[token], len(
                token_symbols[token]
            )
        self._without_arc = np.concatenate(
            [
                np.frombuffer(bounds, np.int64) + row * (size + 1)
                for bounds, row in states.items()
            ]
        )
        self.state_count = len(states)
        self._index_labels(token_symbols)

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the canonical BPE encoding of its underlying symbols."""
        path = np.array([self._gap, *tokens])
        return bool(
            self._length[path[1:]].all()
            and not self._lacks_arc(path[:-1], path[1:]).any()
        )

    def encode(
        self, symbols: np.ndarray, word_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words, returning their tokens and the token count per word.

        Every prefix of a word has exactly one accepting path. Its last label is the longest token
        that ends the prefix and has an arc from the state reached by the preceding symbols.
        """
        text = np.insert(
            symbols.astype(np.int64), lengths_to_offsets(word_lengths), self._gap
        )
        separator_positions = lengths_to_offsets(word_lengths + 1)
        labels = self._longest_labels(text)
        self._advance(labels, separator_positions[:-1] + 1)
        on_path = self._trace_back(labels, separator_positions[1:] - 1)
        return labels[on_path], np.diff(np.cumsum(on_path)[separator_positions])

    def _index_labels(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build a trie of reversed labels and link each to its longest proper suffix label."""
        edges, node_labels = {}, {}
        self._shorter = np.full(self._gap + 1, self._gap)
        for token in sorted(token_symbols, key=lambda token: len(token_symbols[token])):
            node, suffix_label = 0, self._gap
            for symbol in reversed(token_symbols[token]):
                suffix_label = node_labels.get(node, suffix_label)
                node = edges.setdefault(node * (self._gap + 1) + symbol, len(edges) + 1)
            node_labels[node], self._shorter[token] = token, suffix_label
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._label_at = np.full(len(edges) + 1, self._gap)
        self._label_at[list(node_labels)] = list(node_labels.values())

    def _lacks_arc(self, prev_label: np.ndarray, label: np.ndarray) -> np.ndarray:
        cells = self._row[prev_label] + self._column[label]
        return np.searchsorted(self._without_arc, cells, "right") % 2 == 1

    def _longest_labels(self, text: np.ndarray) -> np.ndarray:
        labels = np.full(len(text), self._gap)
        ends = np.arange(len(text))
        nodes = 0
        for depth in range(self._length.max()):
            nodes = (
                self._edges.get_indexer(nodes * (self._gap + 1) + text[ends - depth])
                + 1
            )
            ends, nodes = ends[nodes > 0], nodes[nodes > 0]
            matches = self._label_at[nodes]
            labels[ends[matches != self._gap]] = matches[matches != self._gap]
        return labels

    def _advance(self, labels: np.ndarray, positions: np.ndarray) -> None:
        """Scan from ``positions`` to the word ends, shortening each label until it has an arc."""
        while (
            len(positions := positions[labels[positions] != self._gap])
            >= _MIN_VECTORISED_WORDS
        ):
            pending_positions = positions
            while len(pending_positions):
                label = labels[pending_positions]
                is_invalid = self._lacks_arc(
                    labels[pending_positions - self._length[label]], label
                )
                pending_positions = pending_positions[is_invalid]
                labels[pending_positions] = self._shorter[label[is_invalid]]
            positions = positions + 1

        tables = (
            labels,
            self._row,
            self._column,
            self._length,
            self._shorter,
            self._without_arc,
        )
        labels, row, column, length, suffix_links, missing_arc_bounds = map(
            memoryview, tables
        )
        for position in positions.tolist():
            while (label := labels[position]) != self._gap:
                cell = row[labels[position - length[label]]] + column[label]
                if bisect_right(missing_arc_bounds, cell) % 2:
                    labels[position] = suffix_links[label]
                else:
                    position += 1

    def _trace_back(self, labels: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Backtrack from ``positions`` and return a mask of the token ends along each path."""
        on_path = np.zeros(len(labels), bool)
        lengths = self._length[labels]
        while (
            len(positions := positions[lengths[positions] > 0]) >= _MIN_VECTORISED_WORDS
        ):
            on_path[positions] = True
            positions = positions - lengths[positions]
        for position in positions.tolist():
            while length := lengths.item(position):
                on_path[position] = True
                position -= length
        return on_path


def _apply_gadgets(
    size: int, alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> tuple[dict[int, array], dict[int, int], dict[int, tuple[int, ...]]]:
    """Return the target state, column and symbols of every token that can appear in an encoding."""
    known_tokens, widths = set(alphabet), [1] * size
    for left, right, merged in merges:
        if (
            merged in known_tokens
            or left not in known_tokens
            or right not in known_tokens
        ):
            raise ValueError(
                f"the merge into {merged} does not make a new token from known ones"
            )
        known_tokens.add(merged)
    for left, _right, merged in reversed(merges):
        widths[left] += widths[merged]

    bounds = lengths_to_offsets([widths[symbol] for symbol in alphabet]).tolist()
    starts = dict(zip(alphabet, bounds))
    ends = dict(zip(alphabet, bounds[1:]))
    targets = dict.fromkeys(alphabet, array("q"))
    token_symbols = {symbol: (symbol,) for symbol in alphabet}
    for left, right, merged in merges:
        # Earlier merges may prevent this pair from ever being adjacent.
        if not (
            left in targets
            and right in targets
            and _has_arc(targets[left], ends[right] - 1)
        ):
            continue
        targets[merged] = targets[right]
        targets[left] = _remove_arcs(targets[left], starts[right], ends[right])
        starts[merged] = starts[left]
        starts[left] = ends[merged] = starts[left] + widths[merged]
        token_symbols[merged] = token_symbols[left] + token_symbols[right]
    return targets, {token: ends[token] - 1 for token in targets}, token_symbols


def _has_arc(state: array, column: int) -> bool:
    return bisect_right(state, column) % 2 == 0


def _remove_arcs(state: array, start: int, end: int) -> array:
    """Return a copy of ``state`` with no arcs in the column range ``[start, end)``."""
    lo = bisect_left(state, start)
    hi = bisect_right(state, end)
    new_bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return state[:lo] + array("q", new_bounds) + state[hi:]
