"""Training documents in which the middle of a text is asked for after its two ends.

Finding the cuts needs the number of words before every point of a text. A rolling hash of the
content splits texts into chunks, so that a passage that many documents share yields the same
chunks wherever it stands. A worker describes each distinct chunk once. The descriptions add up
to the counts of a whole text, and only the two chunks that hold a cut are searched.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import WHITE_SPACE, scramble, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

#: The rolling hash covers this many bytes, and a chunk has about 2 ** 10 of them.
HASHED_BYTES = 16
CHUNK_BITS = 10
#: Bytes of chunks that a worker process remembers before it starts afresh.
CACHE_BYTES = 32 << 20

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_CODES = (scramble(np.arange(256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts begin, in ascending order.

    A chunk ends behind every run of ``HASHED_BYTES`` bytes whose hash starts with zeros, so its
    place depends on these bytes alone. Each text that is not empty begins a chunk.
    """
    marks = _CODES[data]
    step = 1
    while step < HASHED_BYTES:
        marks[step:] = marks[step:] + (marks[:-step] << np.uint32(2 * step))
        step *= 2
    begins = np.append(False, marks >> np.uint32(32 - CHUNK_BITS) == 0)[:-1]
    texts = offsets[:-1][np.diff(offsets) > 0]
    for place in range(1, HASHED_BYTES):  # the hash would cover the end of another text
        begins[texts[texts + place < len(data)] + place] = False
    begins[texts] = True
    return np.flatnonzero(begins)


class ChunkCache:
    """What a worker knows of the chunks it has met. Contents are the keys, not their hashes."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, bool, bool]] = {}
        self.held = 0

    def describe(self, chunk: bytes) -> tuple[int, bool, bool]:
        """The number of words, and whether the first and the last byte belong to one."""
        found = self.known.get(chunk)
        if found is None:
            found = len(chunk.split()), not WHITE_SPACE[chunk[0]], not WHITE_SPACE[chunk[-1]]
            if self.held + len(chunk) > CACHE_BYTES:
                self.known, self.held = {}, 0
            if len(chunk) <= CACHE_BYTES:
                self.known[chunk] = found
                self.held += len(chunk)
        return found


@lru_cache(maxsize=1)
def _cache() -> ChunkCache:
    return ChunkCache()


class TokenEnds:
    """Where the tokens of a text end. A token is a word with the white space before it.

    White space at the end of the text is a token of its own.
    """

    def __init__(self, text: bytes, starts: list[int], cache: ChunkCache):
        self.text, self.starts = text, starts
        found = [cache.describe(text[a:b]) for a, b in pairwise([*starts, len(text)])]
        # A word that goes on in the next chunk is counted there.
        goes_on = [a[2] and b[1] for a, b in pairwise(found)] + [False]
        self.before = [0, *accumulate(words - more for (words, _, _), more in zip(found, goes_on, strict=False))]
        self.count = self.before[-1] + bool(found and not found[-1][2])

    def __getitem__(self, tokens: int) -> int:
        """The number of bytes in the first ``tokens`` tokens."""
        if tokens == 0:
            return 0
        if tokens > self.before[-1]:
            return len(self.text)
        chunk = bisect_left(self.before, tokens) - 1
        words = _WORD.finditer(self.text, self.starts[chunk])
        return next(islice(words, tokens - self.before[chunk] - 1, None)).end()


def _drawn(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(
    documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80
) -> DataFrame:
    """Rearrange ``percent`` of all documents so that a model learns to fill in their middle.

    Returns ``doc_id``, ``n_tokens``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. Of
    the rearranged texts, ``suffix_first_percent`` have the suffix first (``spm``), the others
    the prefix (``psm``). All draws follow from the seed and the doc_id, so rows with equal ids
    are cut alike when their texts are equal. A text that is null, empty or already holds one of
    the markers stays as it is (``plain``, with null lengths). Null ids are drawn like any one id.
    """
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    before_prefix, before_suffix, before_middle = markers

    def arrange(doc_id: int | None, text: bytes, starts: list[int]) -> tuple:
        ends = TokenEnds(text, starts, _cache())
        one, two, chosen, order = _drawn(seed, doc_id)
        if not text or chosen % 100 >= percent or any(m in text for m in markers):
            return ends.count, PLAIN, None, None, text
        low, high = sorted((ends[one % (ends.count + 1)], ends[two % (ends.count + 1)]))
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        lengths = len(prefix.decode()), len(middle.decode())
        if order % 100 < suffix_first_percent:
            parts = before_suffix, suffix, before_prefix, prefix, before_middle, middle
            return ends.count, SUFFIX_FIRST, *lengths, b"".join(parts)
        parts = before_prefix, prefix, before_suffix, suffix, before_middle, middle
        return ends.count, PREFIX_FIRST, *lengths, b"".join(parts)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                doc_ids = batch["doc_id"].slice(first, len(offsets) - 1)
                starts = chunk_starts(data, offsets)
                groups = np.searchsorted(starts, offsets).tolist()
                raw, at = data.tobytes(), offsets.tolist()
                rows = [
                    arrange(doc_id, raw[low:high], (starts[a:b] - low).tolist())
                    for doc_id, (low, high), (a, b) in zip(doc_ids.to_pylist(), pairwise(at), pairwise(groups), strict=True)
                ]
                counts, forms, prefixes, middles, outputs = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids,
                        pa.array(counts, pa.int64()),
                        pa.array(forms, pa.string()),
                        pa.array(prefixes, pa.int64()),
                        pa.array(middles, pa.int64()),
                        pa.array(outputs, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_tokens", "form", "prefix_chars", "middle_chars", "output"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        rearrange, "doc_id long, n_tokens long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == PREFIX_FIRST, F.concat(first, middle, second))
        .when(form == SUFFIX_FIRST, F.concat(second, middle, first))
        .otherwise(output)
    )
