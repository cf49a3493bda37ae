"""A generalised suffix automaton over word sequences (Blumer et al., "The Smallest Automaton Recognizing the Subwords
of a Text", 1985).

It accepts every contiguous word sequence of any item, and has fewer than two states per word. Scanning a text gives,
at each word, the length of the longest sequence that ends there and occurs in an item.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Matches item windows: spans of ``window_size`` words, or the whole item if it is shorter."""

    def __init__(self, items: Sequence[Sequence[bytes]], window_size: int):
        self._moves: list[dict[bytes, int]] = [{}]
        self._links = [ROOT]
        self._lengths = [0]
        for words in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)

        items_by_window = defaultdict(set)
        for item_index, words in enumerate(items):
            length = min(window_size, len(words))
            for state in self._window_states(words, length):
                items_by_window[state, length].add(item_index)
        self.items_of_window = [
            tuple(item_indices) for item_indices in items_by_window.values()
        ]
        self._endings = self._windows_by_state(items_by_window)

    def matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, window_id)`` for every window match. Offsets are in words, and ``end`` is exclusive."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        outputs = self._endings
        vocabulary = transitions[ROOT]
        state = match_length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state][word]
            match_length += 1
            for length, window_id in outputs[state]:
                if length <= match_length:
                    yield end - length, end, window_id

    def _extend(self, last: int, word: bytes) -> int:
        """Append a word to the sequence of state ``last`` and return the state of the extended sequence."""
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, ROOT, self._lengths[last] + 1)
        state = last
        while word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if self._moves[state][word] != new_state:
            self._links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self._moves[state][word]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while self._moves[state][word] == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _window_states(self, words: Sequence[bytes], length: int) -> Iterator[int]:
        """Yield the state for each window of ``length`` words in an item."""
        state = ROOT
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._lengths[self._links[state]] >= length:
                state = self._links[state]
            if end >= length:
                yield state

    def _windows_by_state(
        self, windows: Iterable[tuple[int, int]]
    ) -> list[tuple[tuple[int, int], ...]]:
        """Return, for each state, the length and id of every window that is a suffix of its longest sequence."""
        outputs = [()] * len(self._moves)
        for window_id, (state, length) in enumerate(windows):
            outputs[state] += ((length, window_id),)
        for state in sorted(range(1, len(outputs)), key=self._lengths.__getitem__):
            outputs[state] += outputs[self._links[state]]
        return outputs
