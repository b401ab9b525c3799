"""Groups of documents whose texts are equal but for ASCII white space.

Every text is hashed in chunks, and the chunks' polynomial fingerprints combine into that
of the text by arithmetic alone, so its length costs no memory. Texts with equal
fingerprints and lengths are then compared chunk by chunk. That comparison is a smallest
and a largest chunk per place, which Spark combines before the shuffle: a text with
millions of copies moves a few times, not millions of times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import WHITE_SPACE, polynomials, power, text_slices
from ledgerloom.session import new_work_dir

CHUNK_BYTES = 1 << 16


def _without_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    kept = ~WHITE_SPACE[data]
    before = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(kept, out=before[1:])
    return data[kept], before[offsets]


def text_fingerprints(data: np.ndarray, offsets: np.ndarray, chunk: int = CHUNK_BYTES) -> np.ndarray:
    """One fingerprint per text, combined from those of its chunks."""
    lengths = np.diff(offsets)
    chunks = np.maximum(1, -(-lengths // chunk))
    first = np.cumsum(chunks) - chunks
    place = np.arange(chunks.sum()) - np.repeat(first, chunks)
    starts = np.repeat(offsets[:-1], chunks) + place * chunk
    ends = np.minimum(starts + chunk, np.repeat(offsets[1:], chunks))
    parts = np.zeros(len(starts), dtype=np.uint64)
    full = ends > starts
    parts[full] = polynomials(data, starts[full], ends[full])
    return np.add.reduceat(parts * power(place * chunk), first) if len(first) else parts


def equal_text_groups(documents: DataFrame, number: str | None = None, fingerprint_bits: int = 64) -> DataFrame:
    """One row per document with the document of its group that stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space). Of equal texts the one with most characters stays, then the one
    with the smallest doc_id (null last), then any one of rows that are repeated. A null text
    counts as empty, and all empty texts are equal. Fewer ``fingerprint_bits`` only cause more
    comparisons that find a difference. ``number`` names a long column that is passed on, for
    callers whose doc_ids repeat.
    """
    spark = documents.sparkSession
    passed = [number] if number else []
    documents = documents.select("doc_id", "text", *passed)
    work = new_work_dir(spark, "exact-copies")
    mask = np.uint64((1 << fingerprint_bits) - 1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                letters = np.zeros(len(data) + 1, dtype=np.int64)
                np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
                plain, at = _without_space(data, offsets)
                digests = [
                    hashlib.sha256(plain[a:b]).hexdigest() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch[c].slice(first, len(digests)) for c in ["doc_id", *passed]),
                        pa.array((text_fingerprints(plain, at) & mask).astype(np.int64)),
                        pa.array(np.diff(at)),
                        pa.array(np.diff(letters[offsets])),
                        pa.array(digests, pa.string()),
                    ],
                    names=["doc_id", *passed, "fingerprint", "n_bytes", "n_chars", "text_sha256"],
                )

    described = documents.mapInArrow(
        describe, "".join(f"`{c}` long, " for c in ["doc_id", *passed]) + "fingerprint long, n_bytes long, n_chars long, text_sha256 string"
    )
    described.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")

    key = ["fingerprint", "n_bytes"]
    repeated = texts.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)
    suspects = texts.join(repeated, key, "left_semi").select(F.col("doc_id").alias("id")).distinct()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                plain, at = _without_space(data, offsets)
                prints = (text_fingerprints(plain, at) & mask).astype(np.int64)
                rows = [
                    (mark, high - low, place, plain[start : min(start + CHUNK_BYTES, high)].tobytes())
                    for mark, low, high in zip(prints.tolist(), at[:-1].tolist(), at[1:].tolist(), strict=True)
                    for place, start in enumerate(range(low, high, CHUNK_BYTES))
                ]
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)],
                    names=["fingerprint", "n_bytes", "place", "chunk"],
                )

    compared = (
        documents.join(suspects, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
        .select("text")
        .mapInArrow(chunks, "fingerprint long, n_bytes long, place long, chunk binary")
        .groupBy(*key, "place")
        .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    )
    mixed = compared.where("low != high").select(*key, F.lit(True).alias("mixed")).distinct()
    mixed.write.parquet(f"{work}/mixed")
    texts = texts.join(spark.read.parquet(f"{work}/mixed"), key, "left").withColumn(
        "part", F.when(F.col("mixed"), F.col("text_sha256")).otherwise("")
    )
    order = F.struct((-F.col("n_chars")).alias("c"), F.col("doc_id").isNull().alias("n"), "doc_id", "row")
    groups = texts.groupBy(*key, "part").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    return texts.join(groups, [*key, "part"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        *passed,
    )
