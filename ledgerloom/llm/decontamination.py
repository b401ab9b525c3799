"""Benchmark items that occur in documents, also where they were reworded.

Passages and items are TF-IDF vectors over the benchmark's words, projected onto the leading
directions of a randomised singular value decomposition. Word frequencies come from all distinct
texts; the directions are fitted on all items, because only likeness to items matters. Then every passage
of every document is compared with every item in that latent space, items longer than a passage in
overlapping pieces. Pairs that are close are checked word by word: the longest common subsequence
must cover most of the item, or less of it if the item's answer (its last sentence) is there in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.totals import total
from ledgerloom.llm.words import WORD_BYTES, hash_spans, lower_slices, sequence_hashes, split_words

#: Passages have twice as many words and start after every ``STEP`` words.
STEP = 32
DIRECTIONS = 128
ITEMS_AT_ONCE = 5000
PIECES_AT_ONCE = 5000
LEAST_COSINE = 0.35
LEAST_COMMON = 0.7
LEAST_COMMON_WITH_ANSWER = 0.5
#: Shorter items are too easily met by chance where words are missing or changed.
SHORTEST_ITEM = 5


def common_words(one: list[int], other: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of ``one``."""
    places: dict[int, int] = {}
    for at, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << at
    full = (1 << len(one)) - 1
    row = full
    for word in other:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(one) - row.bit_count()


class LatentIndex:
    """Items in the latent space, with the terms that lead there."""

    def __init__(self, items: list[np.ndarray], answers: list[int]):
        self.items, self.answers = items, answers
        #: Item and first word of every piece; the last piece of an item ends with it.
        self.pieces = np.array([
            (number, min(start, max(0, len(item) - 2 * STEP)))
            for number, item in enumerate(items) for start in range(0, max(1, len(item) - STEP), STEP)
        ])
        self.terms = np.unique(np.concatenate(items))
        self.idf = np.ones(len(self.terms))
        self.project = np.zeros((len(self.terms), 0))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the benchmark's words, and their terms."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == words)
        return hit, at[hit]

    def passages(self, words: np.ndarray, bounds: np.ndarray, table: np.ndarray):
        """Sum of ``table`` rows over the benchmark's words in each passage, and its text and start."""
        hit, term = self.find(words)
        if not len(hit):
            return np.zeros((0, table.shape[1])), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        text = np.searchsorted(bounds, hit, side="right") - 1
        step = (hit - bounds[text]) // STEP
        edge = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(step) != 0)))
        sums = np.add.reduceat(table[term], edge, axis=0)
        text, step = text[edge], step[edge]
        joined = np.flatnonzero((np.diff(text) == 0) & (np.diff(step) == 1))
        out = sums.copy()
        out[joined] += sums[joined + 1]
        return out, text, bounds[text] + step * STEP

    def close_pairs(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Text, item and likely first word of the item there, for all passages close to a piece of it."""
        vectors, text, start = self.passages(words, bounds, self.project)
        length = np.linalg.norm(vectors, axis=1)
        vectors, text, start = (x[length > 1e-6] for x in (vectors, text, start))
        length = length[length > 1e-6, None]
        vectors, found = vectors.astype(np.float32), []
        for first in range(0, len(self.pieces), PIECES_AT_ONCE):
            some = slice(first, first + PIECES_AT_ONCE)
            reach = vectors @ self.vectors[some].T
            # Close in direction, and with enough of the words to be a good part of the piece.
            passage, piece = np.nonzero((reach >= LEAST_COSINE * length) & (reach >= self.least_reach[some]))
            item, offset = self.pieces[some][piece].T
            found.append(np.column_stack([text[passage], item, start[passage] - offset]))
        return np.unique(np.concatenate(found), axis=0)

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[float, bool]]:
        """The best share of common words, and whether the answer is there, per text and item."""
        found: dict[tuple[int, int], tuple[float, bool]] = {}
        last = (-1, -1, 0)
        for text, number, start in self.close_pairs(words, bounds).tolist():
            size = len(self.items[number])
            # What starts within a quarter of the item's length lies in the words compared last.
            if found.get((text, number), (0, False))[0] == 1 or (last[:2] == (text, number) and start - last[2] < size // 4):
                continue
            last, item = (text, number, start), self.items[number].tolist()
            low, high = max(bounds[text], start - size), min(bounds[text + 1], start + size + max(size, 2 * STEP))
            near = words[low:high]
            places = np.flatnonzero(np.isin(near, self.items[number]))
            if common_words(item, near[places].tolist()) < LEAST_COMMON_WITH_ANSWER * len(item):
                continue
            # Common words far apart are chance, so they must lie in a stretch of the item's length.
            share, middle = 0.0, len(item) // 2
            for centre in range(middle, max(middle + 1, len(near)), max(4, middle // 2)):
                stretch = near[max(0, centre - len(item)) : centre + len(item)].tolist()
                share = max(share, common_words(item, stretch) / len(item))
            answer = item[len(item) - self.answers[number] :]
            answered = bool(self.answers[number]) and common_words(answer, near.tolist()) == len(answer)
            if share >= LEAST_COMMON or (answered and share >= LEAST_COMMON_WITH_ANSWER):
                found[text, number] = max(found.get((text, number), (0, False)), (share, answered))
        return found


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = split_words(data, offsets, WORD_BYTES)
    return hash_spans(data, starts, ends), bounds


class ShortItems:
    """Items of few words, which are found only as they stand."""

    def __init__(self) -> None:
        self.numbers: dict[int, dict[int, list[int]]] = {}

    def add(self, number: int, words: np.ndarray) -> None:
        mark = int(sequence_hashes(words, len(words))[0])
        self.numbers.setdefault(len(words), {}).setdefault(mark, []).append(number)

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[float, bool]]:
        """Like :meth:`LatentIndex.matches`; all words are there, and no part of them is an answer."""
        found = {}
        for length, items in self.numbers.items():
            marks = sequence_hashes(words, length)
            places = np.flatnonzero(np.isin(marks, np.array(list(items), dtype=np.uint64)))
            text = np.searchsorted(bounds, places, side="right") - 1
            inside = places + length <= bounds[text + 1]
            for at, mark in zip(text[inside].tolist(), marks[places[inside]].tolist(), strict=True):
                found |= {(at, number): (1.0, False) for number in items[mark]}
        return found


def read_items(rows: list) -> tuple[list[int], LatentIndex | None, ShortItems]:
    """Ids of the items that have words, an index of the longer ones, and the short ones.

    The longer items come first, in the order of the index.
    """
    long, short = [], []
    for row in rows:
        last = row.text.rstrip(" \n\t.!?")
        last = last[max(last.rfind(mark) for mark in ".!?\n") + 1 :]
        words, answer = (
            next((_words(data, offsets)[0] for _, data, offsets in lower_slices(pa.array([text])) if data.size), [])
            for text in (row.text, last)
        )
        if len(words) >= SHORTEST_ITEM:
            long.append((row.item_id, words, len(answer) if len(answer) < len(words) else 0))
        elif len(words):
            short.append((row.item_id, words))
    others = ShortItems()
    for place, (_, words) in enumerate(short):
        others.add(len(long) + place, words)
    index = LatentIndex([words for _, words, _ in long], [answer for *_, answer in long]) if long else None
    return [item_id for item_id, *_ in long + short], index, others


def fit(index: LatentIndex, texts: DataFrame) -> None:
    """Inverse passage frequencies from all texts, and the latent directions from all items."""
    count = len(index.terms)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros(count + 1)
        for batch in batches:
            for _, data, offsets in lower_slices(batch["text"]):
                words, bounds = _words(data, offsets)
                hit, term = index.find(words)
                table[:-1] += np.bincount(np.unique(hit // STEP * count + term) % count, minlength=count)
                table[-1] += len(words) / STEP
        return table

    seen = total(texts, frequencies, np.int64)
    seen = np.zeros(count + 1) if seen is None else seen.astype(float)
    share = (seen[:-1] + 1) / (seen[-1] + count ** 0.5 + 1)
    # Never 0, so that an item is also found when copies of it made its own words frequent.
    index.idf = np.log(1 / np.minimum(share, 0.95))
    width = min(DIRECTIONS, count)
    probe = np.random.default_rng(5).normal(size=(count, width)) * index.idf[:, None]

    out = np.zeros((count, width))
    pieces = [index.find(index.items[number][start : start + 2 * STEP])[1] for number, start in index.pieces]
    for term in pieces:
        out[term] += probe[term].sum(axis=0)
    directions, _ = np.linalg.qr(out * index.idf[:, None])
    index.project = (index.idf[:, None] * directions).astype(np.float32)
    vectors = np.array([index.project[term].sum(axis=0) for term in pieces])
    length = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)
    index.vectors = (vectors / length[:, None]).astype(np.float32)
    index.least_reach = (LEAST_COSINE * length).astype(np.float32)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    Returns ``doc_id``, ``item_id``, ``common`` (share of the item's words that the document has in
    order) and ``answered``. Items with fewer than ``SHORTEST_ITEM`` words are found only as they stand,
    apart from case and what is between the words. Null texts and items hold nothing. Items are searched ``ITEMS_AT_ONCE`` at a time, each time
    in all passages of all documents. A repeated row is reported again.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    texts = documents.select("text").distinct()
    results = spark.createDataFrame([], "doc_id long, item_id long, common double, answered boolean")
    waiting = []

    def search(rows: list) -> DataFrame | None:
        ids, index, short = read_items(rows)
        if not ids:
            return None
        if index:
            fit(index, texts)
        shared = spark.sparkContext.broadcast((ids, index, short))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, index, short = shared.value
            for batch in batches:
                for first, data, offsets in lower_slices(batch["text"]):
                    words, bounds = _words(data, offsets)
                    found = index.matches(words, bounds) if index and len(words) else {}
                    found |= short.matches(words, bounds)
                    if found:
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch["doc_id"].take(pa.array([first + text for text, _ in found])),
                                pa.array([ids[item] for _, item in found], pa.int64()),
                                pa.array([share for share, _ in found.values()]),
                                pa.array([answered for _, answered in found.values()]),
                            ],
                            names=["doc_id", "item_id", "common", "answered"],
                        )

        return documents.mapInArrow(compare, results.schema)

    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        waiting.append(row)
        if len(waiting) == ITEMS_AT_ONCE:
            part, waiting = search(waiting), []
            results = results.union(part) if part else results
    part = search(waiting) if waiting else None
    return results.union(part) if part else results
