"""A generalized suffix automaton over word id sequences, for matching n-gram windows of the indexed items."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np


class SuffixAutomaton:
    """Recognizes every contiguous word sequence of any item.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. ``window_lengths`` and
    ``window_items`` map each window id to its length and the indices of the items that contain it.
    """

    def __init__(self, items: Sequence[list[int]], alphabet_size: int, window: int):
        builder = _AutomatonBuilder()
        for words in items:
            state = 0
            for word in words:
                state = builder.extend(state, word)

        self._alphabet = alphabet_size
        self._links = np.array(builder.links, np.int32)
        self._lengths = np.array(builder.lengths, np.int32)
        transitions = [
            (state * alphabet_size + word, target)
            for state, edges in enumerate(builder.moves)
            for word, target in edges.items()
        ]
        # A sentinel key larger than every real key keeps binary search results in bounds.
        transitions.append((len(builder.moves) * alphabet_size + 1, 0))
        self._move_keys, self._move_targets = np.array(sorted(transitions)).T.copy()

        items_by_window = defaultdict(lambda: defaultdict(set))
        for item_index, words in enumerate(items):
            length = min(window, len(words))
            for state in builder.window_states(words, length):
                items_by_window[state][length].add(item_index)
        # Windows that end at the same word are chained along the suffix links, from longest to shortest.
        longest_window = [-1] * len(builder.links)
        shorter_window = []
        lengths = []
        self.window_items = []
        for state in np.argsort(self._lengths)[1:].tolist():
            longest_window[state] = longest_window[builder.links[state]]
            for length, item_indices in sorted(items_by_window.get(state, {}).items()):
                shorter_window.append(longest_window[state])
                longest_window[state] = len(lengths)
                lengths.append(length)
                self.window_items.append(tuple(item_indices))
        self._longest_window = np.array(longest_window, np.int32)
        self._shorter_window = np.array(shorter_window, np.int32)
        self.window_lengths = np.array(lengths, np.int32)

    def occurrences(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word position and the id of each window that occurs within a slice ``words[start:end]``."""
        positions = [np.empty(0, np.int64)]
        windows = [np.empty(0, np.int32)]
        for position, state, match_lengths in self._stream(words, starts, ends):
            window = self._longest_window[state]
            while (has_window := window >= 0).any():
                position = position[has_window]
                match_lengths = match_lengths[has_window]
                window = window[has_window]
                is_full_match = self.window_lengths[window] <= match_lengths
                positions.append(position[is_full_match])
                windows.append(window[is_full_match])
                window = self._shorter_window[window]
        return np.concatenate(positions), np.concatenate(windows)

    def _stream(
        self, words: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Scan slices in lockstep, yielding the position, state and length of the longest match ending at each word."""
        states = np.zeros_like(positions)
        match_lengths = np.zeros_like(positions)
        while len(positions):
            keys = states * self._alphabet + words[positions]
            transition_indices = np.searchsorted(self._move_keys, keys)
            has_transition = self._move_keys[transition_indices] == keys
            should_advance = has_transition | (states == 0)
            states = np.where(
                has_transition,
                self._move_targets[transition_indices],
                np.maximum(self._links[states], 0),
            )
            match_lengths = np.where(
                has_transition, match_lengths + 1, self._lengths[states]
            )
            yield positions[has_transition], states[has_transition], match_lengths[
                has_transition
            ]
            positions = positions + should_advance
            is_active = positions < ends
            positions = positions[is_active]
            ends = ends[is_active]
            states = states[is_active]
            match_lengths = match_lengths[is_active]


class _AutomatonBuilder:
    """The online construction of Blumer et al. (1985), restarted at the root for each item."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]

    def extend(self, state: int, word: int) -> int:
        """Append a word to the current item's prefix and return the state of the extended prefix."""
        if word in self.moves[state]:
            return self._solid_target(state, word)
        new_state = self._add_state({}, 0, self.lengths[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._solid_target(state, word)
        return new_state

    def window_states(self, words: list[int], length: int) -> Iterator[int]:
        """Yield the state of every window of ``length`` words in an item."""
        state = 0
        for words_read, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= length:
                state = self.links[state]
            if words_read >= length:
                yield state

    def _solid_target(self, state: int, word: int) -> int:
        """Return the transition target for ``word`` from ``state``, cloning it if longer sequences also reach it."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.links) - 1
