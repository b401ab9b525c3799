"""Document fingerprints by winnowing.

Every run of ``GRAM`` bytes is hashed, and of every ``WINDOW`` runs that begin side by side the
smallest hash is kept with its place. Two texts that share a passage of at least
``GRAM + WINDOW - 1`` bytes therefore share a hash, wherever the passage stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ledgerloom.llm.words import hash_spans, power, ranges, scramble, text_slices

GRAM = 12
WINDOW = 32
#: Documents that one task brings into order at a time, and the most groups of them.
GROUP_ROWS = 2_000
GROUPS = 1 << 16

FINGERPRINT = StructType(
    [StructField("hashes", ArrayType(IntegerType())), StructField("positions", ArrayType(IntegerType()))]
)
_CODES = scramble(np.arange(1, 257, dtype=np.uint64))
_BASE = power(np.ones(1, dtype=np.int64))[0]
_PLACE = np.uint64(0xFFFFFFFF)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
        powers = np.full(length, base, dtype=np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def gram_hashes(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A 32-bit hash of the ``gram`` bytes from every byte on, rolled along the data."""
    if len(data) < gram:
        return np.zeros(0, dtype=np.uint64)
    powers, inverses = _powers(1 << max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * powers[: len(data)], out=sums[1:])
    return scramble((sums[gram:] - sums[:-gram]) * inverses[: len(data) - gram + 1]) >> np.uint64(32)


def winnow(
    data: np.ndarray, offsets: np.ndarray, gram: int = GRAM, window: int = WINDOW
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kept hashes of all texts, their byte positions, and the range of them of each text.

    Of equal hashes in a window the rightmost counts. A text with fewer runs than a window keeps
    its smallest one; one shorter than a run keeps the hash of the whole text; an empty one none.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)
    grams = lengths - gram + 1
    # One number per run: its hash, then its place counted down, so that a minimum is rightmost.
    marks = np.full(len(data) + 1, ~np.uint64(0))
    marks[: max(0, len(data) - gram + 1)] = gram_hashes(data, gram) << np.uint64(32)
    marks[:-1] |= _PLACE - np.arange(len(data), dtype=np.uint64)

    long = grams >= window
    lowest, width = marks, 1
    while width < window:
        step = min(width, window - width)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        width += step
    kept = [lowest[ranges(starts[long], grams[long] - window + 1)]]
    short = (grams > 0) & ~long
    if short.any():
        edges = np.stack([starts[short], starts[short] + grams[short]], axis=1).ravel()
        kept.append(np.minimum.reduceat(marks, edges)[::2])
    tiny = (grams <= 0) & (lengths > 0)
    whole = hash_spans(data, starts[tiny], offsets[1:][tiny]) >> np.uint64(32)
    kept.append((whole << np.uint64(32)) | (_PLACE - starts[tiny].astype(np.uint64)))

    kept = np.concatenate(kept)
    places = (_PLACE - (kept & _PLACE)).astype(np.int64)
    # Neighbouring windows mostly keep the same run.
    places, first = np.unique(places, return_index=True)
    bounds = np.searchsorted(places, offsets)
    hashes = (kept[first] >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return hashes, (places - np.repeat(starts, np.diff(bounds))).astype(np.int32), bounds


def _fingerprints(texts: pa.Array) -> pa.Array:
    """A fingerprint per text of a column."""
    parts = []
    for _, data, offsets in text_slices(texts, 1 << 20):
        hashes, places, bounds = winnow(data, offsets)
        lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x)) for x in (hashes, places)]
        parts.append(pa.StructArray.from_arrays(lists, names=["hashes", "positions"]))
    return pa.concat_arrays(parts)


def fingerprint_texts(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace the text in each of ``columns`` by its fingerprint, ``hashes`` and ``positions``.

    The positions are bytes of the text in UTF-8. Other columns pass through. Equal texts have
    equal fingerprints; a null text counts as empty and has no hashes.
    """
    schema = StructType([StructField(f.name, FINGERPRINT) if f.name in columns else f for f in rows.schema])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                names = batch.schema.names
                arrays = [_fingerprints(batch[c]) if c in columns else batch[c] for c in names]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return rows.mapInArrow(replace, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have; 1 for two empty ones."""
    both = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    either = F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.when(either == 0, 1.0).otherwise(both / either)


def fingerprint_text(fingerprint: Column) -> Column:
    """The hashes of a fingerprint as text, in the order of the document."""
    return F.array_join(fingerprint["hashes"].cast("array<string>"), " ")


def _cuts_below(cuts: np.ndarray, doc_id: Column, side: str) -> Column:
    """The number of cuts below an id; ``right`` also counts one that is equal to it."""

    @F.pandas_udf("int")
    def count(doc_ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, doc_ids, side=side))

    return count(doc_id)


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the next document by ascending doc_id.

    After the last document comes the first. Null texts become empty. Null ids come first, and
    rows that share an id follow each other in the order of their texts.

    The ids are cut into ranges of similar size, each ordered by itself. The rows that begin a
    range are given to the range before it as well, so that its last row finds its successor.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = F.coalesce("doc_id", F.lit(-(1 << 63)))
    n, lowest = rows.agg(F.count("*"), F.min(known)).first()
    groups = min(-(-n // GROUP_ROWS), GROUPS)
    cuts = []
    if groups > 1:
        shares = [i / groups for i in range(1, groups)]
        cuts = rows.agg(F.percentile_approx(known, shares, 100 * groups)).first()[0]
    cuts = np.unique(np.array(cuts, dtype=np.int64))

    def place(copy: bool, range_: Column) -> Column:
        return F.struct(F.lit(copy).alias("copy"), range_.alias("range"))

    own, before = F.col("own"), F.col("before")
    counted = {"own": _cuts_below(cuts, known, "right"), "before": _cuts_below(cuts, known, "left")}
    at_cut = F.when(before < own, place(True, before))
    at_start = F.when(known == lowest, place(True, F.lit(len(cuts))))
    places = rows.withColumns(counted).withColumn(
        "place", F.explode(F.array_compact(F.array(place(False, own), at_cut, at_start)))
    )
    in_order = Window.partitionBy("place.range").orderBy("place.copy", "doc_id", "text")
    following = places.withColumn("next_text", F.lead("text").over(in_order))
    return following.where("not place.copy").select("doc_id", "text", "next_text")
