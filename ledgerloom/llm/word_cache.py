"""Ids of the words that a worker process has already encoded."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from ledgerloom.llm.words import ranges

CAPACITY = 1_000_000


class WordCache:
    """Ids per word hash. At ``CAPACITY`` words it starts afresh, so its memory is bounded."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.begins = self.counts = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def _missing(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.arange(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.flatnonzero(self.keys[at] != keys)

    def encode(
        self, words: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another and the number of ids per word.

        ``encode`` gives the same for the words whose first positions in ``words`` it gets.
        """
        keys, first, word = np.unique(words, return_index=True, return_inverse=True)
        missing = self._missing(keys)
        if len(self.keys) and len(self.keys) + len(missing) > CAPACITY:
            self.clear()
            missing = np.arange(len(keys))
        if len(missing):
            ids, counts = encode(first[missing])
            begins = len(self.ids) + np.cumsum(counts) - counts
            merged = np.concatenate([self.keys, keys[missing]])
            order = np.argsort(merged, kind="stable")
            self.keys = merged[order]
            self.begins = np.concatenate([self.begins, begins])[order]
            self.counts = np.concatenate([self.counts, counts])[order]
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        at = np.searchsorted(self.keys, keys)[word]
        return self.ids[ranges(self.begins[at], self.counts[at])], self.counts[at]
