"""Distinct word shingles of whole texts, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerloom.llm.words import LOWER, hash_spans, scramble, split_words, text_slices

_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of ``width`` words of every text, in row order.

    A-Z count as a-z. A text with fewer words has its whole sequence as one shingle; a null,
    empty or blank text has none.
    """
    for _, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, bounds = split_words(data, offsets)
        words = hash_spans(data, starts, ends)
        shingles = words.copy()
        for shift in range(1, width):
            shingles[: len(words) - shift] = scramble(
                shingles[: len(words) - shift] * _STEP + words[shift:]
            )
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if high - low >= width:
                yield np.unique(shingles[low : high - width + 1])
            elif high > low:
                whole = np.array([high - low], dtype=np.uint64)
                for at in range(low, high):
                    whole = scramble(whole * _STEP + words[at : at + 1])
                yield whole
            else:
                yield np.zeros(0, dtype=np.uint64)


def set_key(shingles: np.ndarray) -> tuple[int, int]:
    """Two signed 64-bit numbers that equal sets share."""
    with np.errstate(over="ignore"):
        sums = scramble(shingles).sum(dtype=np.uint64), scramble(shingles ^ _STEP).sum(dtype=np.uint64)
    return tuple(int(np.int64(x.astype(np.int64))) for x in sums)
