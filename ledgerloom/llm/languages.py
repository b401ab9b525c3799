"""Language identification by error-correcting output codes.

Every language has a codeword of bits that differs from all others in several places. One
binary classifier per bit reads the letter sequences (of one to four bytes) in a text's
words. The language whose codeword costs least, summed over the classifiers' losses, wins,
so a few classifiers that err do not change the answer. A text whose two best codewords cost
nearly the same is marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.samples import labelled_texts
from ledgerloom.llm.words import LOWER, WORD_BYTES, hash_spans, ranges, scramble, split_words, text_slices

FEATURES = 4096
TRAINING_TEXTS = 2000
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.6


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language; all splits of few languages, drawn ones of many."""
    if languages <= 5:
        columns = np.arange(1, 1 << max(languages - 1, 0), dtype=np.int64)
        return np.where(np.arange(languages)[:, None] == 0, 1, 1 - 2 * (columns >> (np.arange(languages)[:, None] - 1).clip(0) & 1))
    bits = 8 * int(np.ceil(np.log2(languages)))
    drawn = scramble(np.arange(languages * bits, dtype=np.uint64)).reshape(languages, bits)
    return np.where(drawn >> np.uint64(63), 1, -1)


def _letter_sequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of the letter sequences of each word, and how many each word has."""
    lengths = ends - starts + 2
    first = np.cumsum(lengths) - lengths
    padded = np.full(lengths.sum(), 32, dtype=np.uint64)
    padded[ranges(first + 1, lengths - 2)] = data[ranges(starts, lengths - 2)]
    code = np.zeros(len(padded), dtype=np.uint64)
    for size in range(1, 5):
        code = code << np.uint64(8)
        code[: len(padded) - size + 1] |= padded[size - 1 :]
        count = np.maximum(0, lengths - size + 1)
        mixed = scramble(code[ranges(first, count)] + (np.uint64(size) << np.uint64(40)))
        yield (mixed % np.uint64(FEATURES)).astype(np.int64), count


def _word_table(data: np.ndarray, offsets: np.ndarray):
    data = LOWER[data]
    starts, ends, bounds = split_words(data, offsets, WORD_BYTES)
    _, first, word = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    return data, starts[first], ends[first], word, bounds


def _sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each letter sequence in each text."""
    out = np.zeros((len(offsets) - 1, FEATURES), dtype=np.float32)
    data, starts, ends, word, bounds = _word_table(data, offsets)
    tables = [(f, np.cumsum(n) - n, n) for f, n in _letter_sequences(data, starts, ends)] if len(starts) else []
    for row in range(len(out)):
        words = word[bounds[row] : bounds[row + 1]]
        for features, begin, count in tables:
            out[row] += np.bincount(features[ranges(begin[words], count[words])], minlength=FEATURES)
        out[row] /= max(1.0, out[row].sum())
    return out


def train(features: np.ndarray, bits: np.ndarray, share: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights and offsets of one logistic classifier per column of ``bits``.

    ``share`` says how much each row counts; the sum is 1.
    """
    bits = bits.astype(np.float32)
    scale = np.sqrt((features**2).mean(axis=0)) + 1e-4
    x = features / scale
    weights, offset = np.zeros((FEATURES, bits.shape[1]), dtype=np.float32), np.zeros(bits.shape[1], dtype=np.float32)
    speed, rate = np.zeros_like(weights), np.float32(1 / max(1.0, float((x[:500] ** 2).sum(axis=1).mean())))
    for _ in range(steps):
        pull = -bits / (1 + np.exp(np.clip(bits * (x @ weights + offset), -30, 30))) * share[:, None].astype(np.float32)
        speed = np.float32(0.9) * speed - rate * (x.T @ pull + np.float32(1e-4) * weights)
        weights += speed
        offset -= rate * pull.sum(axis=0)
    return (weights / scale[:, None]).astype(np.float32), offset


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` for every document.

    Learns from at most ``TRAINING_TEXTS`` rows of ``labelled`` (``doc_id``, ``text``, ``lang``),
    drawn by hashed id from all languages in turn. Only the whole text decides. A null text, or one without a letter, is
    ``und`` with score 0, as is every text when there is nothing to learn from.
    """
    sample = labelled_texts(labelled, labelled.select("doc_id", F.col("lang").alias("label")), TRAINING_TEXTS, evenly=True)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"], 1 << 20):
                rows = text_features(data, offsets).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [batch["label"].slice(first, len(rows)), pa.array([r.tobytes() for r in rows], pa.binary())],
                    names=["label", "features"],
                )

    learned = sample.mapInArrow(describe, "label string, features binary").collect()
    names = sorted({row.label for row in learned})
    code = codewords(len(names))
    if learned and code.shape[1]:
        x = np.frombuffer(b"".join(row.features for row in learned), dtype=np.float16).reshape(-1, FEATURES)
        language = np.array([names.index(row.label) for row in learned])
        # Every language counts alike, however few texts it has.
        share = 1 / (len(names) * np.bincount(language)[language])
        weights, offset = train(x.astype(np.float32), code[language], share)
    else:
        weights, offset = np.zeros((FEATURES, code.shape[1]), dtype=np.float32), np.zeros(code.shape[1])
    model = documents.sparkSession.sparkContext.broadcast((names, code, weights, offset))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, code, weights, offset = model.value
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                texts = batch["text"].slice(first, len(offsets) - 1)
                readable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                readable = readable & bool(names)
                found, value = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
                if names and data.size:
                    data, starts, ends, word, bounds = _word_table(data, offsets)
                    votes = np.zeros((len(starts), code.shape[1] + 1))
                    for features, count in _letter_sequences(data, starts, ends) if len(starts) else []:
                        owner = np.append(0, np.cumsum(count))
                        votes[:, :-1] += _sum_by_text(weights[features], owner)
                        votes[:, -1] += count
                    total = _sum_by_text(votes[word], bounds)
                    margin = total[:, :-1] / np.maximum(1, total[:, -1:]) + offset
                    cost = np.logaddexp(0, -margin[:, None, :] * code[None]).sum(axis=2)
                    share = np.exp(cost.min(axis=1, keepdims=True) - cost)
                    found = np.where(readable, np.array(names, dtype=object)[cost.argmin(axis=1)], UNKNOWN)
                    value = np.where(readable, share.max(axis=1) / share.sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(texts)),
                        pa.array(found, pa.string()),
                        pa.array(value, pa.float64()),
                        pa.array(value < AMBIGUOUS_BELOW),
                    ],
                    names=["doc_id", "lang_pred", "score", "ambiguous"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, lang_pred string, score double, ambiguous boolean"
    )
