"""Token ids of a corpus in Arrow stream files with sequences of equal length.

The ids of all documents, in ascending doc_id order, form one stream that is cut into
sequences. A file holds the part of one task as record batches with two fixed-size-list
columns: ``tokens`` and ``mask`` (false where the file's last sequence is padded). Every batch
but the last has the same number of sequences and no compression, so a reader that maps the
file into memory reaches any sequence by its number without copying. A second stream next to
it, ``.documents``, lists the documents and their lengths.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.word_cache import WordCache
from ledgerloom.llm.words import hash_spans, split_words, text_slices
from ledgerloom.session import new_work_dir

SEQUENCE = 1024
BATCH_SEQUENCES = 1024
SLICE_BYTES = 8 << 20
_FILES = "first_id long, path string, n_tokens long"


class WordTokenizer:
    """Encodes texts for a tokenizer that drops white space before it splits further.

    Each word is then encoded on its own, and once per worker process.
    """

    def __init__(self, model: str):
        self.whole = Tokenizer.from_str(model)
        self.cache = WordCache()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another and the number of ids per text."""
        starts, ends, bounds = split_words(data, offsets)
        if not len(starts):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets) - 1, dtype=np.int64)
        raw = data.tobytes()

        def encode_words(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ids, counts = [], []
            for low in range(0, len(which), 10_000):
                some = which[low : low + 10_000]
                texts = [raw[a:b].decode() for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True)]
                found = [e.ids for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]
                counts.append(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
                ids.append(np.fromiter(chain.from_iterable(found), dtype=np.int32))
            return np.concatenate(ids), np.concatenate(counts)

        ids, counts = self.cache.encode(hash_spans(data, starts, ends), encode_words)
        before = np.append(0, np.cumsum(counts))
        return ids, np.diff(before[bounds])


@lru_cache(maxsize=1)
def _tokenizer(model: str) -> WordTokenizer:
    return WordTokenizer(model)


class SequenceWriter:
    """Writes a stream of ids as sequences of equal length, holding back less than a batch."""

    def __init__(self, path: str, dtype: type, length: int = SEQUENCE):
        self.files, at = fs.FileSystem.from_uri(path)
        self.length, self.dtype = length, dtype
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("tokens", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.listed = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
        self.files.create_dir(at.rpartition("/")[0], recursive=True)
        self.sinks = [self.files.open_output_stream(at), self.files.open_output_stream(f"{at}.documents")]
        self.tokens = pa.ipc.new_stream(self.sinks[0], self.schema)
        self.documents = pa.ipc.new_stream(self.sinks[1], self.listed)
        self.waiting, self.held, self.total = [], 0, 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        self.documents.write_batch(pa.RecordBatch.from_arrays([doc_ids, pa.array(counts, pa.int64())], schema=self.listed))
        self.waiting.append(ids.astype(self.dtype))
        self.held += len(ids)
        self.total += len(ids)
        self._flush(BATCH_SEQUENCES * self.length)

    def _flush(self, step: int) -> None:
        if self.held < step:
            return
        ids = np.concatenate(self.waiting)
        whole = len(ids) // step * step
        for low in range(0, whole, step):
            self._write(ids[low : low + step], np.ones(step, dtype=bool))
        self.waiting, self.held = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, mask: np.ndarray) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.tokens.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.held:
            ids = np.concatenate(self.waiting)
            padded = -(-len(ids) // self.length) * self.length
            self._write(np.pad(ids, (0, padded - len(ids))), np.arange(padded) < len(ids))
        for stream in (self.tokens, self.documents, *self.sinks):
            stream.close()


def read_sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """One sequence of a local file and its mask; the ids are a view into the mapped file."""
    with pa.memory_map(path) as file:
        stream = pa.ipc.open_stream(file)
        for _ in range(number // BATCH_SEQUENCES):
            stream.read_next_batch()
        batch = stream.read_next_batch()
    row = number % BATCH_SEQUENCES
    return batch["tokens"][row].values.to_numpy(), batch["mask"][row].values.to_numpy(zero_copy_only=False)


def write_tokens(documents: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and write them in ascending doc_id order.

    Returns one row per file: ``path``, ``n_tokens`` and ``start``, the number of ids in all
    files before it. A null text is empty and has only its end id; null ids come first, and rows
    that share a doc_id stand next to each other. A task that runs twice writes two files, and
    only the one that its finished attempt reported is listed.
    """
    spark = documents.sparkSession
    with open(tokenizer_path) as file:
        text = file.read()
    model = spark.sparkContext.broadcast(text)
    dtype = np.uint16 if Tokenizer.from_str(text).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else np.uint32

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, lowest, path = None, None, f"{folder}/{uuid.uuid4().hex}.arrows"
        tokenizer = _tokenizer(model.value)
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                if writer is None:
                    writer, lowest = SequenceWriter(path, dtype), batch["doc_id"][0].as_py()
                ids, counts = tokenizer.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                writer.add(batch["doc_id"].slice(first, len(counts)), ids, counts + 1)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"first_id": lowest, "path": path, "n_tokens": writer.total}],
                schema=pa.schema([("first_id", pa.int64()), ("path", pa.string()), ("n_tokens", pa.int64())]),
            )

    ordered = (
        documents.select("doc_id", "text", F.xxhash64("text").alias("mark"))
        .repartitionByRange("doc_id", "mark")
        .sortWithinPartitions("doc_id", "mark")
        .select("doc_id", "text")
    )
    written = ordered.mapInArrow(write, _FILES).withColumn("number", F.monotonically_increasing_id())
    written.write.parquet(f"{folder}/files")
    in_order = Window.orderBy("number")
    return spark.read.parquet(f"{folder}/files").select(
        "path", "n_tokens", (F.sum("n_tokens").over(in_order) - F.col("n_tokens")).alias("start")
    )


def read_documents(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, read from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                store, at = fs.FileSystem.from_uri(file["path"])
                with store.open_input_stream(f"{at}.documents") as source:
                    listed = pa.ipc.open_stream(source).read_all()
                counts = listed["n_tokens"].to_numpy()
                ends = np.cumsum(counts)
                sums, done, held = [], 0, np.zeros(0, dtype="<u4")
                with store.open_input_stream(at) as source:
                    for part in pa.ipc.open_stream(source):
                        mask = part["mask"].flatten().to_numpy(zero_copy_only=False)
                        held = np.append(held, part["tokens"].flatten().to_numpy()[mask].astype("<u4"))
                        used = 0
                        while len(sums) < len(ends) and ends[len(sums)] - done <= len(held):
                            stop = int(ends[len(sums)] - done)
                            sums.append(zlib.crc32(held[used:stop]))
                            used = stop
                        held, done = held[used:], done + used
                yield pa.RecordBatch.from_arrays(
                    [
                        listed["doc_id"].combine_chunks(),
                        pa.array(file["start"] + ends - counts),
                        pa.array(counts),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    tasks = max(1, files.count())
    return files.repartition(tasks, "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def tokenize_corpus(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write the corpus into the work folder and describe each document as read back from it."""
    folder = new_work_dir(documents.sparkSession, "tokens")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    return read_documents(write_tokens(documents, tokenizer_path, end_id, folder))
