"""Log-probabilities of texts under a deleted-interpolation language model.

A word's probability mixes three maximum-likelihood estimates: from the word before it, from its
own share of all words, and a uniform one that also covers unknown words. How far the word before
can be trusted depends on how often it was seen, so each doubling of its count has mixture weights
of its own. They are learned by expectation-maximisation on deleted counts: every occurrence is
predicted from all the others.

Counts of words and word pairs grow with the corpus, so no task holds them all. Texts are cut into
chunks of bounded size; each chunk sends its distinct words and pairs, packed by hash range, to the
task that adds up that range, and gets their totals back.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.totals import total
from ledgerloom.llm.words import LOWER, hash_spans, scramble, split_words, text_slices
from ledgerloom.session import new_work_dir

SLICE_BYTES = 8 << 20
#: Counts are grouped by half doublings to learn the weights; group 0 is for a count of 0.
GROUPS = 96
#: Stands for the end of a text, and before its first word.
_END = np.uint64(0x9D5C7E3A11F0462B)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_CHUNK = "chunk long, doc_ids array<long>, lengths binary, learn binary, words binary, tokens binary"


def _group(counts: np.ndarray) -> np.ndarray:
    return np.where(counts > 0, np.minimum(GROUPS - 1, 1 + 2 * np.log2(np.maximum(counts, 1))), 0).astype(np.int64)


def _trust(before: np.ndarray) -> np.ndarray:
    """Which mixture weights hold after a word of the given count."""
    return (_group(before) + 1) // 2


class MixtureModel:
    """Mixes the estimates from the word before, from the word alone and the uniform one.

    ``cells`` has the number of training words, and the sums of their deleted estimates from the word
    before and of their deleted counts, by the weights that hold and by the groups of the pair's and
    the word's count.
    """

    def __init__(self, cells: np.ndarray, kinds: int, rounds: int = 60):
        cells = cells.reshape(3, -1)
        self.seen, self.kinds = float(cells[0].sum()), kinds
        filled = np.flatnonzero(cells[0])
        times, trust = cells[0, filled], filled // GROUPS**2
        after, left = cells[1:, filled] / times
        estimates = np.column_stack([after, left / max(1, self.seen - 1), np.full(len(filled), 1 / (kinds + 1))])
        # After an unknown word only the other two estimates are left; all words tell their weights.
        times, trust = np.tile(times, 2), np.append(trust, np.zeros_like(trust))
        estimates = np.concatenate([estimates, estimates * [0, 1, 1]])
        self.weights = np.full((GROUPS, 3), 1 / 3)
        for _ in range(rounds):
            part = self.weights[trust] * estimates
            part *= (times / part.sum(axis=1))[:, None]
            gained = np.column_stack([np.bincount(trust, weights=p, minlength=GROUPS) for p in part.T]) + 1e-3
            gained[0, 0] = 0
            self.weights = gained / gained.sum(axis=1, keepdims=True)

    def log10(self, count: np.ndarray, before: np.ndarray, pair: np.ndarray) -> np.ndarray:
        weights = self.weights[_trust(before)]
        after, alone = pair / np.maximum(1, before), count / max(1, self.seen)
        return np.log10(weights[:, 0] * after + weights[:, 1] * alone + weights[:, 2] / (self.kinds + 1))


def _pack(numbers: np.ndarray, dtype: type) -> bytes:
    """Compressed with the first bytes of all numbers together, then the second ones, and so on."""
    numbers = np.ascontiguousarray(numbers, dtype=dtype)
    return zlib.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), 1)


def _read(packed: bytes, dtype: type) -> np.ndarray:
    data = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
    return np.ascontiguousarray(data.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _pack_hashes(ordered: np.ndarray) -> bytes:
    return _pack(np.diff(ordered, prepend=np.uint64(0)), np.uint64)


def _read_hashes(packed: bytes) -> np.ndarray:
    return np.cumsum(_read(packed, np.uint64), dtype=np.uint64)


def _tokens_and_pairs(chunk: dict) -> tuple[np.ndarray, ...]:
    """Lengths of the texts, words, place of each token's word and of the one before, pairs, places of these."""
    lengths, words, token = _read(chunk["lengths"], np.int32), _read_hashes(chunk["words"]), _read(chunk["tokens"], np.int32)
    before = np.append(0, token[:-1])
    before[np.cumsum(lengths) - lengths] = np.searchsorted(words, _END)
    pairs, pair = np.unique(scramble(words[before] * _PAIR + words[token]), return_inverse=True)
    return lengths, words, token, before, pairs, pair


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """The model's log10 probability of every text, and that of smoothed word counts alone.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``. Tokens are lower-cased words and one end per text. Only rows
    where ``learn`` holds are counted. A null text is empty and has just its end.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    work = new_work_dir(spark, "language-model")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["learn"].to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                data = LOWER[data]
                starts, ends, bounds = split_words(data, offsets)
                words, token = np.unique(hash_spans(data, starts, ends), return_inverse=True)
                lengths = np.diff(bounds) + 1
                token = np.insert(token, bounds[1:], len(words))
                words = np.append(words, _END)
                order = np.argsort(words)
                place = np.empty(len(order), dtype=np.int64)
                place[order] = np.arange(len(order))
                packed = [
                    _pack(lengths, np.int32), _pack(wanted[first : first + len(lengths)], bool),
                    _pack_hashes(words[order]), _pack(place[token], np.int32),
                ]
                ids = batch["doc_id"].slice(first, len(lengths))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([random.SystemRandom().getrandbits(63)], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                        *(pa.array([p], pa.binary()) for p in packed),
                    ],
                    names=[c.split()[0] for c in _CHUNK.split(", ")],
                )

    documents.mapInArrow(cut, _CHUNK).write.option("parquet.block.size", 32 << 20).parquet(f"{work}/chunks")
    chunks = spark.read.parquet(f"{work}/chunks")
    parts = max(64, documents.rdd.getNumPartitions())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (np.arange(1, parts, dtype=object) * (1 << 64) // parts).astype(np.uint64)
        for batch in batches:
            for row in range(len(batch)):
                chunk = {c: batch[c][row].as_py() for c in batch.schema.names}
                lengths, words, token, _, pairs, pair = _tokens_and_pairs(chunk)
                learned = np.repeat(_read(chunk["learn"], bool), lengths)
                rows = []
                for kind, (hashes, where) in enumerate([(words, token), (pairs, pair)]):
                    cuts = np.searchsorted(hashes, edges)
                    counts = np.bincount(where[learned], minlength=len(hashes))
                    pieces = zip(np.split(hashes, cuts), np.split(counts, cuts), strict=True)
                    rows += [
                        (kind * parts + p, chunk["chunk"], _pack_hashes(h), _pack(c, np.int32))
                        for p, (h, c) in enumerate(pieces) if len(h)
                    ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c)) for c in zip(*rows, strict=True)], names=["part", "chunk", "hashes", "counts"]
                )

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = [_read_hashes(h) for h in rows["hashes"]]
        _, where = np.unique(np.concatenate(hashes), return_inverse=True)
        sums = np.bincount(where, weights=np.concatenate([_read(c, np.int32) for c in rows["counts"]]))
        answers = np.split(sums[where], np.cumsum([len(h) for h in hashes])[:-1])
        out = rows[["part", "chunk"]].copy()
        out["totals"] = [_pack(a, np.int64) for a in answers]
        out["kinds"] = 0
        out.loc[out.index[0], "kinds"] = np.count_nonzero(sums)
        return out

    chunks.select("chunk", "lengths", "learn", "words", "tokens").mapInArrow(
        deal, "part long, chunk long, hashes binary, counts binary"
    ).groupBy("part").applyInPandas(
        add_up, "part long, chunk long, totals binary, kinds long"
    ).write.parquet(f"{work}/totals")
    totals = spark.read.parquet(f"{work}/totals")
    kinds = totals.where(F.col("part") < parts).agg(F.sum("kinds")).first()[0] or 0
    answers = totals.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("part", "totals"))).alias("totals"))
    chunks.join(answers, "chunk").select(
        "doc_ids", "lengths", "learn", "words", "tokens", F.col("totals.totals").alias("totals")
    ).write.option("parquet.block.size", 32 << 20).parquet(f"{work}/counted")
    counted = spark.read.parquet(f"{work}/counted")

    def open_chunks(batches: Iterator[pa.RecordBatch]):
        """Each chunk with its lengths, and the totals of every token, of the one before and of the pair."""
        for batch in batches:
            for row in range(len(batch)):
                at = {c: batch[c][row].as_py() for c in batch.schema.names if c != "doc_ids"}
                lengths, words, token, before, _, pair = _tokens_and_pairs(at)
                sums = np.concatenate([_read(t, np.int64) for t in at["totals"]]).astype(float)
                learned = np.repeat(_read(at["learn"], bool), lengths)
                yield batch["doc_ids"][row].values, lengths, learned, sums[token], sums[before], sums[len(words) + pair]

    def deleted_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        cells = np.zeros((3, GROUPS // 2 + 1, GROUPS, GROUPS))
        for _, _, learned, *counts in open_chunks(batches):
            count, before, pair = (c[learned] for c in counts)
            cell = np.ravel_multi_index((_trust(before), _group(pair), _group(count)), cells.shape[1:])
            for sums, weights in zip(cells, (None, (pair - 1) / np.maximum(1, before - 1), count - 1), strict=True):
                sums += np.bincount(cell, weights, minlength=sums.size).reshape(sums.shape)
        return cells.ravel()

    cells = total(counted, deleted_counts, np.float64)
    model = spark.sparkContext.broadcast(MixtureModel(np.zeros(3) if cells is None else cells, kinds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture = model.value
        for doc_ids, lengths, _, count, before, pair in open_chunks(batches):
            first = np.cumsum(lengths) - lengths
            base = np.log10((count + 0.1) / (mixture.seen + 0.1 * (mixture.kinds + 1)))
            yield pa.RecordBatch.from_arrays(
                [
                    doc_ids,
                    pa.array(lengths, pa.int64()),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), first)),
                    pa.array(np.full(len(lengths), int(mixture.seen))),
                    pa.array(np.add.reduceat(base, first)),
                    pa.array(np.add.reduceat(mixture.log10(count, before, pair), first)),
                ],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return counted.mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
