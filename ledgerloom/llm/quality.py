"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector. Its context vector is the sum of the index
vectors of its neighbours over the whole corpus. Words share a table of fixed size by hash;
a second part of it does the same for word shapes (runs of lower-case letters, capitals,
digits, and punctuation as it stands), so rare words carry meaning too. The mean vectors of a
text's words and shapes go through two layers, and a temperature fitted on texts that the
network did not see turns its output into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.samples import labelled_texts
from ledgerloom.llm.totals import total
from ledgerloom.llm.words import hash_spans, split_words, text_slices

WORD_ROWS, SHAPE_ROWS, WIDTH = 4096, 1024, 32
TRAINING_TEXTS = 8000
HIDDEN = 24
SLICE_BYTES = 1 << 20
_SHAPE = np.array(
    [ord("a") if chr(b).islower() or b > 127 else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b
     for b in range(256)],
    dtype=np.uint8,
)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of their shapes, and each text's range of words."""
    starts, ends, bounds = split_words(data, offsets)
    words = hash_spans(data, starts, ends)
    shape = _SHAPE[data]
    kept = np.ones(len(data), dtype=bool)
    kept[1:] = shape[1:] != shape[:-1]
    kept[starts] = True
    before = np.append(0, np.cumsum(kept))
    return words, hash_spans(shape[kept], before[starts], before[ends]), bounds


def _rows(words: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = (words % np.uint64(WORD_ROWS)).astype(np.int64), (shapes % np.uint64(SHAPE_ROWS)).astype(np.int64)
    return rows[0], rows[1] + WORD_ROWS


def add_contexts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Context vectors of all words and shapes of some texts, as one flat table."""
    words, shapes, bounds = _tokens(data, offsets)
    size = (WORD_ROWS + SHAPE_ROWS) * WIDTH
    table = np.zeros(size)
    left = np.ones(len(words), dtype=bool)
    left[bounds[1:][bounds[1:] > 0] - 1] = False  # the last word of a text has no right neighbour
    left = np.flatnonzero(left)
    rows = _rows(words, shapes)
    for hashes in (words, shapes):
        for shift in (20, 40):
            place = (hashes >> np.uint64(shift)) % np.uint64(WIDTH)
            sign = 1.0 - 2.0 * ((hashes >> np.uint64(shift + 10)) & np.uint64(1))
            for row in rows:
                for one, other in ((left, left + 1), (left + 1, left)):
                    table += np.bincount(row[one] * WIDTH + place[other].astype(np.int64), weights=sign[other], minlength=size)
    return table


def text_vectors(data: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, mean shape vector and their squared lengths for every text."""
    words, shapes, bounds = _tokens(data, offsets)
    count = np.diff(bounds)
    filled = count > 0
    means = []
    for row in _rows(words, shapes):
        mean = np.zeros((len(count), WIDTH), dtype=np.float32)
        if filled.any():
            mean[filled] = np.add.reduceat(vectors[row], bounds[:-1][filled], axis=0) / count[filled, None]
        means += [mean, (mean**2).sum(axis=1, keepdims=True)]
    return np.hstack([*means, np.log1p(count)[:, None]]).astype(np.float32)


class Network:
    """Two layers on standardised inputs."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 1500):
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        draw = np.random.default_rng(11)
        fitted = np.arange(len(x)) % 5 != 0
        inputs, target = ((x - self.mean) / self.scale)[fitted], y[fitted]
        self.layers = [
            draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
            draw.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
        ]
        first, second = [np.zeros_like(w) for w in self.layers], [np.zeros_like(w) for w in self.layers]
        for step in range(1, steps + 1):
            some = draw.integers(0, len(inputs), 256)
            hidden = np.tanh(inputs[some] @ self.layers[0] + self.layers[1])
            out = hidden @ self.layers[2] + self.layers[3]
            pull = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - target[some]) / len(some)
            back = np.outer(pull, self.layers[2]) * (1 - hidden**2)
            slopes = [inputs[some].T @ back, back.sum(axis=0), hidden.T @ pull, pull.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                slope = slope + 1e-4 * self.layers[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.99 * second[i] + 0.01 * slope**2
                self.layers[i] -= 0.01 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
        temperatures, out = np.geomspace(0.25, 8, 41), self.output(x[~fitted])
        loss = [np.logaddexp(0, np.where(y[~fitted] > 0, -out, out) / t).mean() for t in temperatures]
        self.temperature = temperatures[int(np.argmin(loss))]

    def output(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.mean) / self.scale @ self.layers[0] + self.layers[1])
        return hidden @ self.layers[2] + self.layers[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(x) / self.temperature, -30, 30)))


def score_quality(documents: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every document, from its whole text.

    Word vectors come from all documents; the network learns from at most ``TRAINING_TEXTS``
    rows of ``labels`` (``doc_id``, ``label``) whose texts are in ``labelled``. A null text scores
    like an empty one. With fewer than ten labelled texts every score is 1: nothing is known
    against a text.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros((WORD_ROWS + SHAPE_ROWS) * WIDTH)
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                if data.size:
                    table += add_contexts(data, offsets)
        return table

    table = total(documents.select("text"), contexts, np.int64)
    table = np.zeros((WORD_ROWS + SHAPE_ROWS, WIDTH)) if table is None else table.reshape(-1, WIDTH).astype(float)
    table = (table / (np.linalg.norm(table, axis=1, keepdims=True) + 1)).astype(np.float32)
    context = documents.sparkSession.sparkContext
    vectors = context.broadcast(table)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                rows = text_vectors(data, offsets, vectors.value)
                yield pa.RecordBatch.from_arrays(
                    [batch["label"].slice(first, len(rows)), pa.array([r.tobytes() for r in rows], pa.binary())],
                    names=["label", "vector"],
                )

    sample = labelled_texts(labelled, labels, TRAINING_TEXTS).mapInArrow(describe, "label int, vector binary").collect()
    sample.sort(key=lambda r: (zlib.crc32(r.vector), r.vector, r.label))  # the rows' own order depends on the files
    network = None
    if len(sample) >= 10:
        x = np.frombuffer(b"".join(r.vector for r in sample), dtype=np.float32).reshape(len(sample), -1)
        network = Network(x.astype(float), np.array([r.label for r in sample], dtype=float))
    model = context.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                rows = text_vectors(data, offsets, vectors.value)
                values = model.value.score(rows) if model.value else np.ones(len(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(rows)), pa.array(values.astype(float))], names=["doc_id", "score"]
                )

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
