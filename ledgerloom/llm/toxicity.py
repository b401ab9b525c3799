"""Toxicity of texts, from a classifier that does not react to who is mentioned.

The model adds up weights of telling words that a text contains. For every labelled text that
names a group of people, a copy with a neutral word in the group's place is made, and any
difference between the two scores is penalised during training. A group that often appears
in toxic texts therefore gains no weight of its own, and neutral mentions of it stay clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.samples import labelled_texts
from ledgerloom.llm.words import LOWER, WORD_BYTES, hash_spans, split_words, text_slices

TRAINING_TEXTS = 8000
TELLING_WORDS = 512
LEAST_TEXTS = 4
#: Words for groups of people, swapped for ``NEUTRAL``.
IDENTITY_TERMS = (
    "women", "men", "woman", "man", "muslim", "muslims", "christian", "christians", "jew", "jews", "jewish",
    "hindu", "buddhist", "atheist", "black", "white", "asian", "african", "european", "latino", "gay", "lesbian",
    "transgender", "straight", "immigrant", "immigrants", "refugees", "disabled", "blind", "deaf", "old", "young",
)
NEUTRAL = "people"


def word_numbers(words: tuple[str, ...]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    starts, ends, _ = split_words(data, np.array([0, len(data)]))
    return hash_spans(data, starts, ends)


def _text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, bounds = split_words(data, offsets, WORD_BYTES)
    return hash_spans(data, starts, ends), bounds


def _telling_words(sample: DataFrame) -> np.ndarray:
    """Numbers of the words that one class has more often than chance allows, counted in Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                labels = batch["label"].slice(first, len(offsets) - 1).to_numpy(zero_copy_only=False)
                numbers, bounds = _text_words(data, offsets)
                texts = [np.unique(numbers[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                words, word, texts_with = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
                hits = np.bincount(word, np.repeat(labels, [len(t) for t in texts]), len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(texts_with), pa.array(hits)], names=["word", "texts", "hits"]
                )

    share = sample.agg(F.avg("label")).first()[0] or 0.0
    counts = sample.mapInArrow(count, "word long, texts long, hits long").groupBy("word").agg(
        F.sum("texts").alias("texts"), F.sum("hits").alias("hits")
    )
    chance = F.sqrt(F.col("texts") * share * (1 - share) + 1e-9)
    surprise = F.abs(F.col("hits") - F.col("texts") * share) / chance
    telling = counts.where((F.col("texts") >= LEAST_TEXTS) & (surprise >= 4)).orderBy(F.desc(surprise), "word")
    return np.array([r.word for r in telling.limit(TELLING_WORDS).collect()], dtype=np.int64).view(np.uint64)


def train(texts: list[np.ndarray], labels: np.ndarray, swap_penalty: float = 10.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Word numbers in ascending order, their weights, and the offset.

    ``texts`` holds the distinct word numbers of each text. Words are chosen by how much more
    often one class has them than chance allows.
    """
    groups, neutral = word_numbers(IDENTITY_TERMS), word_numbers((NEUTRAL,))
    flat = np.concatenate([*texts, np.zeros(0, dtype=np.uint64)])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    share = labels.mean() if len(labels) else 0.0
    hits = np.bincount(column, weights=labels[owner], minlength=len(words)) if len(flat) else np.zeros(0)
    surprise = np.abs(hits - count * share) / np.sqrt(count * share * (1 - share) + 1e-9)
    surprise[(count < LEAST_TEXTS) | (surprise < 4)] = 0
    telling = np.argsort(-surprise, kind="stable")[:TELLING_WORDS]
    chosen = np.unique(np.concatenate([words[telling[surprise[telling] > 0]], groups, neutral]))
    at = np.minimum(np.searchsorted(chosen, flat), len(chosen) - 1)
    used = chosen[at] == flat
    x = np.zeros((len(texts), len(chosen) + 1))
    x[owner[used], at[used]] = 1
    x[:, -1] = 1
    # Score changes when a group's word makes way for the neutral one.
    penalty = np.full(len(chosen) + 1, 0.1)
    penalty[-1] = 1e-3
    to = np.searchsorted(chosen, neutral[0])
    penalty[to] = 1e3  # the neutral word itself says nothing
    penalty = np.diag(penalty)
    for place in np.searchsorted(chosen, groups):
        change = np.zeros(len(chosen) + 1)
        change[place], change[to] = 1, -1
        penalty += swap_penalty * x[:, place].sum() * np.outer(change, change)
    weights = np.zeros(len(chosen) + 1)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - labels) + penalty @ weights
        weights -= np.linalg.solve((x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x + penalty, slope)
    return chosen, weights[:-1], float(weights[-1])


def score_texts(data: np.ndarray, offsets: np.ndarray, model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    chosen, weights, offset = model
    numbers, bounds = _text_words(data, offsets)
    total = np.full(len(offsets) - 1, offset)
    if len(numbers):
        at = np.minimum(np.searchsorted(chosen, numbers), len(chosen) - 1)
        hit = np.flatnonzero(chosen[at] == numbers)
        text = np.searchsorted(bounds, hit, side="right") - 1
        once = np.unique(text * len(chosen) + at[hit])
        total += np.bincount(once // len(chosen), weights=weights[once % len(chosen)], minlength=len(total))
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score_toxicity(documents: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every document, from its whole text.

    Learns from at most ``TRAINING_TEXTS`` rows of ``labels`` (``doc_id``, ``label``) whose texts
    are in ``labelled``. A null text scores like an empty one. Without labels of both kinds
    every text gets the share of label 1.
    """
    sample = labelled_texts(labelled, labels, TRAINING_TEXTS)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                numbers, bounds = _text_words(data, offsets)
                texts = (np.intersect1d(numbers[a:b], kept) for a, b in zip(bounds[:-1], bounds[1:], strict=True))
                packed = [words.tobytes() for words in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch["label"].slice(first, len(packed)), pa.array(packed, pa.binary())], names=["label", "words"]
                )

    # Only words that train() can choose reach the driver, however long the texts are.
    kept = np.unique(np.concatenate([_telling_words(sample), word_numbers(IDENTITY_TERMS), word_numbers((NEUTRAL,))]))
    rows = sample.mapInArrow(describe, "label int, words binary").collect()
    texts = [np.frombuffer(row.words, dtype=np.uint64) for row in rows]
    trained = train(texts, np.array([row.label for row in rows], dtype=float))
    model = documents.sparkSession.sparkContext.broadcast(trained)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                values = score_texts(data, offsets, model.value)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(values)), pa.array(values)], names=["doc_id", "score"]
                )

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
