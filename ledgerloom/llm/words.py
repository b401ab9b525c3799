"""Word splitting and hashing over whole Arrow text columns.

Texts are handled as one byte array per batch: words are found and hashed for all rows at
once, so a task spends no Python step per word. Separators are the ASCII white space
characters, which never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_SPACE = ~WHITE_SPACE
#: Letters, digits and every byte of a non-ASCII character.
WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 18


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def text_slices(
    column: pa.Array, max_bytes: int = 1 << 20
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows of a text column in runs of about ``max_bytes``: first row, bytes, offsets.

    A null counts as an empty text. A text longer than ``max_bytes`` is a run of its own.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def lower_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """:func:`text_slices` of the texts in lower case, of which few are held at a time."""
    for begin in range(0, len(column), 500):
        for first, data, offsets in text_slices(pc.utf8_lower(column.slice(begin, 500))):
            yield begin + first, data, offsets


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from every word on."""
    count = max(0, len(words) - length + 1)
    out = np.full(count, length, dtype=np.uint64)
    for shift in range(length):
        out = scramble(out * np.uint64(_BASE) + words[shift : shift + count])
    return out


def split_words(
    data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the range of words of each text.

    Words ``bounds[i]`` to ``bounds[i + 1]`` belong to text ``i``.
    """
    if not data.size:
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    inside = word_bytes[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < data.size]] = False
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[offsets[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _compute_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.full(length, _BASE, dtype=np.uint64)
    inverses = np.full(length, _INVERSE, dtype=np.uint64)
    powers[0] = inverses[0] = 1
    return np.multiply.accumulate(powers), np.multiply.accumulate(inverses)


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_BLOCK + 1)


def power(exponents: np.ndarray) -> np.ndarray:
    """The polynomial's base to each of the given powers."""
    out, square = np.ones(len(exponents), dtype=np.uint64), _BASE
    left = exponents.astype(np.int64)
    while left.any():
        out[left & 1 == 1] *= np.uint64(square)
        square, left = square * square % (1 << 64), left >> 1
    return out


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; equal bytes give equal hashes."""
    return scramble(polynomials(data, starts, ends))


def polynomials(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial of the bytes of every span: code of byte ``i`` times base ``** i``.

    ``polynomial(a + b) == polynomial(a) + power(len(a)) * polynomial(b)``. Spans are ordered
    and do not overlap. The polynomial over each block of bytes is summed once; a span's is
    the difference of two sums, shifted back to its own start.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, low + _BLOCK, side="right")))
        high = int(ends[last - 1])
        powers, inverses = _block_powers() if high - low <= _BLOCK else _compute_powers(high - low + 1)
        sums = np.empty(high - low + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(_CODES[data[low:high]] * powers[: high - low], out=sums[1:])
        at = starts[first:last] - low
        out[first:last] = (sums[ends[first:last] - low] - sums[at]) * inverses[at]
        first = last
    return out


def gather_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given spans one after another, and the offsets of each."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return data[ranges(starts, lengths)], offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + length - 1`` of every range, one after another."""
    stop = np.cumsum(lengths)
    return np.arange(stop[-1] if len(stop) else 0) + np.repeat(starts - stop + lengths, lengths)
