"""A generalised suffix automaton over sequences of word ids, stored in flat arrays.

The construction is that of Blumer et al., "The smallest automaton recognizing the subwords of a
text" (1985), restarted at the root for every sequence. It has at most two states per word.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

_ROOT, _NONE = 0, -1


class _Builder:
    """Builds the automaton incrementally, tracking each state's edges, suffix link and longest phrase length."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.links = [_NONE]
        self.lengths = [0]

    def _new_state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest phrase is that of `state` plus `word`, cloning the target if needed."""
        target = self.edges[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            self.lengths[state] + 1, self.links[target], dict(self.edges[target])
        )
        self.links[target] = clone
        while state != _NONE and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def extend(self, state: int, word: int) -> int:
        """Append a word to the phrase that ends in `state` and return the resulting state."""
        if word in self.edges[state]:
            return self._exact_successor(state, word)
        new_state = self._new_state(self.lengths[state] + 1, _ROOT, {})
        while state != _NONE and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.links[state]
        if state != _NONE:
            self.links[new_state] = self._exact_successor(state, word)
        return new_state


class SuffixAutomaton:
    """Matches any contiguous phrase of the input sequences and maps each window to the sequences containing it.

    A window is `window` consecutive words of a sequence, or the entire sequence if it is shorter.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], window: int) -> None:
        builder = _Builder()
        for sequence in sequences:
            state = _ROOT
            for word in sequence:
                state = builder.extend(state, word)
        self._links = array("i", builder.links)
        self._lengths = array("i", builder.lengths)
        self._first_edge = array("i", accumulate(map(len, builder.edges), initial=0))
        self._edge_words = array(
            "i", (word for edges in builder.edges for word in sorted(edges))
        )
        self._edge_targets = array(
            "i", (edges[word] for edges in builder.edges for word in sorted(edges))
        )
        del builder
        self._mark_windows(sequences, window)

    def _mark_windows(self, sequences: Sequence[Sequence[int]], window: int) -> None:
        owners: dict[tuple[int, int], list[int]] = {}
        for sequence_index, sequence in enumerate(sequences):
            size, state = min(window, len(sequence)), _ROOT
            for words_read, word in enumerate(sequence, 1):
                state = self._follow(state, word)
                while self._lengths[self._links[state]] >= size:
                    state = self._links[state]
                if words_read >= size:
                    owners.setdefault((state, size), []).append(sequence_index)

        # Assign window ids from shortest to longest, and link each window to its longest proper suffix window.
        window_keys = sorted(owners, key=lambda key: (self._lengths[key[0]], key))
        self._window_sizes = array("i", (size for _, size in window_keys))
        self._first_owner = array(
            "i", accumulate((len(owners[key]) for key in window_keys), initial=0)
        )
        self._owners = array(
            "i",
            (sequence_index for key in window_keys for sequence_index in owners[key]),
        )
        self._longest_window, self._shorter_window = array("i", [_NONE]) * len(
            self._links
        ), array("i")
        for state in sorted(range(1, len(self._links)), key=self._lengths.__getitem__):
            longest_id = self._longest_window[self._links[state]]
            while (next_id := len(self._shorter_window)) < len(
                window_keys
            ) and window_keys[next_id][0] == state:
                self._shorter_window.append(longest_id)
                longest_id = next_id
            self._longest_window[state] = longest_id

    def _follow(self, state: int, word: int) -> int:
        stop = self._first_edge[state + 1]
        edge = bisect_left(self._edge_words, word, self._first_edge[state], stop)
        return (
            self._edge_targets[edge]
            if edge < stop and self._edge_words[edge] == word
            else _NONE
        )

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        state, length = _ROOT, 0
        for word in words:
            while (target := self._follow(state, word)) == _NONE and state != _ROOT:
                state = self._links[state]
                length = self._lengths[state]
            state, length = (_ROOT, 0) if target == _NONE else (target, length + 1)
            yield state, length

    def windows_ending(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the id and size of each window that is a suffix of the given match, longest first."""
        window_id = self._longest_window[state]
        while window_id != _NONE:
            if self._window_sizes[window_id] <= length:
                yield window_id, self._window_sizes[window_id]
            window_id = self._shorter_window[window_id]

    def owners(self, window_id: int) -> Sequence[int]:
        """Return the indices of the input sequences that contain the given window."""
        return self._owners[
            self._first_owner[window_id] : self._first_owner[window_id + 1]
        ]
