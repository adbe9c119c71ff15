"""Finding, in a stream of words, the passages that reference documents hold too."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class SuffixAutomaton:
    """All word sequences of some reference passages, each with the first document it is in.

    Passages must be added in ascending order of document.
    """

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [0]

    def add(self, words: Iterable[int], document: int) -> None:
        """Append a passage; no sequence runs on from the passage before."""
        nexts, link, length, first = self.next, self.link, self.length, self.first
        last = 0
        for word in words:
            after = nexts[last].get(word)
            if after is not None and length[after] == length[last] + 1:
                last = after
                continue
            if after is None:
                new = len(nexts)
                nexts.append({})
                link.append(0)
                length.append(length[last] + 1)
                first.append(document)
                at = last
                while at >= 0 and word not in nexts[at]:
                    nexts[at][word] = new
                    at = link[at]
                if at >= 0:
                    link[new] = self._ending_at(at, word)
                last = new
            else:
                last = self._ending_at(last, word)

    def _ending_at(self, state: int, word: int) -> int:
        """The state of just the sequences that ``word`` makes of ``state``'s, split if need be."""
        nexts, link, length = self.next, self.link, self.length
        after = nexts[state][word]
        if length[after] == length[state] + 1:
            return after
        copy = len(nexts)
        nexts.append(dict(nexts[after]))
        link.append(link[after])
        length.append(length[state] + 1)
        self.first.append(self.first[after])
        link[after] = copy
        while state >= 0 and nexts[state].get(word) == after:
            nexts[state][word] = copy
            state = link[state]
        return copy

    def earlier(self, words: Iterable[int], document: int, window: int) -> list[int]:
        """Where each run of ``window`` words ends that a document before ``document`` has.

        Keeps the longest match that ends at each word, which need not exceed the window.
        """
        nexts, link, length, first = self.next, self.link, self.length, self.first
        state, matched, ends = 0, 0, []
        for place, word in enumerate(words):
            after = nexts[state].get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = nexts[state].get(word)
            if after is None:
                continue
            state, matched = after, min(matched + 1, window)
            while length[link[state]] >= matched and state:
                state = link[state]
            if matched == window and first[state] < document:
                ends.append(place)
        return ends


def within_runs(known: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Start and end of each run of true values that is at least that long."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype("int8")))
    return [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= least]
