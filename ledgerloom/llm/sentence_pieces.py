"""Encoding texts into the pieces of a SentencePiece BPE model, and back, in numpy.

A piece never reaches across the start of a run of spaces, so a text falls into words that
encode on their own, and each distinct word of a batch is encoded once. Words of equal
length advance together through a Viterbi search: at every position the hashes of all
substrings that end there probe the sorted keys of the model's pieces, the best candidate
wins, and a backpointer to its start is kept. What makes a candidate best is the model's
merge order: exactly one piece can follow the prefix's last piece without merging with it.
Whether two pieces may stand side by side is worked out once per pair and kept in a table
of fixed size. The ids are therefore those of the SentencePiece library.

Texts without spaces are one long word. Long words are cut between characters that are
neighbours in no piece: nothing merges across such a place, so the parts encode on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ledgerloom.llm.word_cache import WordCache
from ledgerloom.llm.words import hash_spans, ranges, scramble, text_slices

#: Longer words are cut before the search. No piece is longer.
LONGEST_WORD = 64
#: ``normalizer_spec { add_dummy_prefix: false }``; protocol buffers merge what is appended.
NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
#: Text encoded at a time; the working arrays take many times its size.
SLICE_BYTES = 1 << 20
_SPACE = 32
_PAIR_SLOTS = 1 << 21
_CODE = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
_BASE = 0x9FB21C651E98DF25


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _neighbours(text: str) -> np.ndarray:
    """Every two characters that follow each other in ``text``, as one number."""
    letters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    return letters[:-1] << np.uint64(32) | letters[1:]


class PieceModel:
    """The pieces of one model, ready for searching."""

    def __init__(self, model: bytes):
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bare = sentencepiece.SentencePieceProcessor(model_proto=model + NO_LEADING_SPACE)
        count = self.whole.get_piece_size()
        special = [self._is_special(i) for i in range(count)]
        texts = [self.whole.id_to_piece(i).replace("▁", " ") for i in range(count)]
        self.texts = ["" if s else t for s, t in zip(special, texts, strict=True)]
        self.byte_ids = np.array([self.whole.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        plain = [t.encode() for t in self.texts]
        for value, number in enumerate(self.byte_ids.tolist()):
            plain[number] = bytes([value])
        self.lengths = np.array([len(p) for p in plain], dtype=np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(plain), dtype=np.uint8)
        usable = np.array([i for i, t in enumerate(self.texts) if 0 < len(t.encode()) <= LONGEST_WORD])
        powers = _powers(_BASE, LONGEST_WORD)
        keys = np.array(
            [(_CODE[np.frombuffer(plain[i], np.uint8)] * powers[: len(plain[i])]).sum(dtype=np.uint64) for i in usable],
            dtype=np.uint64,
        )
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], usable[order].astype(np.int32)
        # Lengths to try, the usual ones first: a position is settled by the first that fits.
        self.sizes = [3, 2, 4, 5, 1, *range(6, int(self.lengths[usable].max()) + 1)]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.keys >> np.uint64(44)] = True
        self.neighbours = np.unique(np.concatenate([_neighbours(self.texts[i]) for i in usable]))
        self.unknown = count  # a character that no piece has; also the start of a word
        self.pair_keys = np.full(_PAIR_SLOTS, -1, dtype=np.int64)
        self.pair_valid = np.zeros(_PAIR_SLOTS, dtype=bool)
        self.texts.append("")
        self.cache = WordCache()

    def _is_special(self, number: int) -> bool:
        m = self.whole
        return m.is_control(number) or m.is_unknown(number) or m.is_byte(number) or m.is_unused(number)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece with each key, or -1."""
        out = np.full(len(keys), -1, dtype=np.int32)
        likely = np.flatnonzero(self.maybe[keys >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, keys[likely]), len(self.keys) - 1)
        hit = self.keys[at] == keys[likely]
        out[likely[hit]] = self.ids[at[hit]]
        return out

    def can_follow(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether the merges leave both pieces as they are, side by side."""
        pairs = last.astype(np.int64) * (self.unknown + 1) + piece
        slots = scramble(pairs.astype(np.uint64)) % np.uint64(_PAIR_SLOTS)
        valid, missing = self.pair_valid[slots], np.flatnonzero(self.pair_keys[slots] != pairs)
        if len(missing):
            new, where = np.unique(pairs[missing], return_inverse=True)
            left, right = new // (self.unknown + 1), new % (self.unknown + 1)
            merged = self.bare.encode(
                [self.texts[a] + self.texts[b] for a, b in zip(left.tolist(), right.tolist(), strict=True)], num_threads=1
            )
            wanted = zip(left.tolist(), right.tolist(), merged, strict=True)
            found = np.array([m == ([b] if a == self.unknown else [a, b]) for a, b, m in wanted])
            at = scramble(new.astype(np.uint64)) % np.uint64(_PAIR_SLOTS)
            self.pair_keys[at] = new
            self.pair_valid[at] = found
            # Two new pairs may share a slot; the slot then holds the verdict of the last one.
            self.pair_valid[at] = np.where(self.pair_keys[at] == new, found, self.pair_valid[at])
            valid[missing] = found[where]
        return valid

    def encode_equal_length(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and number of ids of words given as a matrix with one row of bytes each."""
        count, length = words.shape
        sums = np.zeros((length + 1, count), dtype=np.uint64)
        np.cumsum((_CODE[words] * _powers(_BASE, length)).T, axis=0, out=sums[1:])
        inverses = _powers(pow(_BASE, -1, 1 << 64), length)
        inner = np.vstack([((words & 0xC0) == 0x80).T, np.zeros((1, count), dtype=bool)])  # inside a character
        last = np.full((length + 1, count), -1, dtype=np.int32)
        back = np.zeros((length + 1, count), dtype=np.int16)  # how far the last piece's start lies back
        last[0] = self.unknown
        for end in range(1, length + 1):
            for size in self.sizes:
                start = end - size
                if start < 0:
                    continue
                rows = np.flatnonzero((last[start] >= 0) & (last[end] < 0) & ~inner[end])
                if not len(rows):
                    continue
                piece = self.find((sums[end, rows] - sums[start, rows]) * inverses[start])
                known = piece >= 0
                hit = rows[known]
                if len(hit):
                    hit_piece = piece[known]
                    good = self.can_follow(last[start, hit], hit_piece)
                    last[end, hit[good]] = hit_piece[good]
                    back[end, hit[good]] = size
                if size <= 4:
                    alone = rows[~known]
                    alone = alone[~inner[start, alone] & inner[start + 1 : end, alone].all(axis=0)]
                    last[end, alone] = self.unknown
                    back[end, alone] = size
        out = np.full((count, length), -1, dtype=np.int32)
        at = np.full(count, length)
        open_rows = np.arange(count)
        while len(open_rows):
            ends = at[open_rows]
            piece, start = last[ends, open_rows], ends - back[ends, open_rows]
            out[open_rows, start] = piece
            strange = piece == self.unknown
            for row, a, b in zip(open_rows[strange], start[strange], ends[strange], strict=True):
                out[row, a:b] = self.byte_ids[words[row, a:b]]
            at[open_rows] = start
            open_rows = open_rows[start > 0]
        used = out >= 0
        return out[used], used.sum(axis=1)

    def cut_long(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and word of every part; only words over ``LONGEST_WORD`` have several."""
        begins, owners = [starts], [np.arange(len(starts))]
        for word in np.flatnonzero(ends - starts > LONGEST_WORD):
            letters = data[starts[word] : ends[word]]
            pairs = _neighbours(letters.tobytes().decode())
            at = np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)
            cuts = np.flatnonzero((letters & 0xC0) != 0x80)[1:][self.neighbours[at] != pairs]
            begins.append(starts[word] + cuts)
            owners.append(np.full(len(cuts), word))
        begin, owner = np.concatenate(begins), np.concatenate(owners)
        order = np.lexsort((begin, owner))
        begin, owner = begin[order], owner[order]
        end = ends[owner]
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        end[inner] = begin[inner + 1]
        return begin, end, owner

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each text."""
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], _SPACE)
        bounds = offsets + np.append(0, np.cumsum(filled))
        if not data.size:
            return np.zeros(0, dtype=np.int32), np.zeros(len(filled), dtype=np.int64)
        space = data == _SPACE
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[bounds[:-1][filled]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], data.size)

        def encode_words(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            begins, stops, owner = self.cut_long(data, starts[which], ends[which])
            sizes = stops - begins
            order = np.argsort(sizes, kind="stable")
            ids, counts = [], []
            for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
                found, number = self.encode_equal_length(data[begins[group][:, None] + np.arange(sizes[group[0]])])
                ids.append(found)
                counts.append(number)
            ids, counts = np.concatenate(ids), np.concatenate(counts)
            place = np.empty(len(order), dtype=np.int64)
            place[order] = np.arange(len(order))
            before = np.cumsum(counts) - counts
            of_word = np.bincount(owner, weights=counts[place], minlength=len(which)).astype(np.int64)
            return ids[ranges(before[place], counts[place])], of_word

        ids, counts = self.cache.encode(hash_spans(data, starts, ends), encode_words)
        before = np.append(0, np.cumsum(counts))
        return ids, np.diff(before[np.searchsorted(starts, bounds)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts one after another, and the number of bytes of each text."""
        lengths = self.lengths[ids]
        data = self.bytes[ranges(self.begins[ids], lengths)]
        before = np.append(0, np.cumsum(lengths))
        bounds = before[np.append(0, np.cumsum(counts))]
        kept = np.ones(len(data), dtype=bool)
        kept[bounds[:-1][np.diff(bounds) > 0]] = False  # the space that the encoder put there
        return data[kept], np.diff(bounds) - (np.diff(bounds) > 0)


@lru_cache(maxsize=1)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode_texts(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``pieces`` (array of ids), ``n_pieces`` and ``restored`` for every row.

    The whole text is encoded; ``restored`` tells whether decoding the ids gave back exactly
    its bytes. A null or empty text has no pieces. The model file is read where the job is
    started and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model.value)
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                ids, counts = pieces.encode(data, offsets)
                plain, sizes = pieces.decode(ids, counts)
                bounds = np.append(0, np.cumsum(sizes))
                same = sizes == np.diff(offsets)
                if not (same.all() and np.array_equal(plain, data)):
                    pairs = zip(bounds[:-1], bounds[1:], offsets[:-1], offsets[1:], strict=True)
                    same = np.array([np.array_equal(plain[a:b], data[c:d]) for a, b, c, d in pairs])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(counts)),
                        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids)),
                        pa.array(counts, pa.int64()),
                        pa.array(same),
                    ],
                    names=["doc_id", "pieces", "n_pieces", "restored"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, pieces array<int>, n_pieces long, restored boolean"
    )
