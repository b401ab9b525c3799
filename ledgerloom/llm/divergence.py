"""How much the sources of each language differ in their words.

Words repeat far more than texts do. Every task counts the pieces between white space in its
documents, and only these counts are shuffled. Each distinct piece is then split into terms
once, and its terms take over the piece's counts.

Terms count only if at least three documents hold them. So with each count go its first and its
last document, as witnesses. These are all of its documents unless it has more than two; then
:data:`MANY` stands in their place, and the decision is exact however counts are merged.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import NOT_SPACE, ranges, split_words, text_slices
from ledgerloom.session import new_work_dir

#: ASCII letters and everything beyond ASCII.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
MANY = -1
#: Rows of counts that a task merges at a time.
MERGED_ROWS = 500_000
#: Rows that a task hands over at a time.
SENT_ROWS = 50_000
#: Text that a task counts at a time, and gets at a time.
COUNTED_BYTES = 8 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_GROUP = ["lang", "source"]
#: ``span`` is the distance from the first witness to the last. It is 0 for most rows, so they pack well.
_COUNTS = "lang string, source string, {} string, first long, span long, times long"


def _merge(keys: np.ndarray, times: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """One row per key: the key, the sum of ``times``, and the witnesses of all its rows."""
    if not len(keys):
        return keys, times, first, last
    order = np.argsort(keys, kind="stable")
    keys, times, first, last = (x[order] for x in (keys, times, first, last))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    lowest, highest = np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts)
    low, high = (np.repeat(x, np.diff(np.append(starts, len(keys)))) for x in (lowest, highest))
    third = ((first != low) & (first != high)) | ((last != low) & (last != high))
    many = np.logical_or.reduceat(third, starts) | (lowest == MANY)
    return keys[starts], np.add.reduceat(times, starts), np.where(many, MANY, lowest), np.where(many, MANY, highest)


def _groups(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, pa.RecordBatch]:
    """The number of each row's language and source, and what the numbers stand for."""
    codes, kinds = np.zeros(batch.num_rows, dtype=np.int64), []
    for name in _GROUP:
        column = batch[name].combine_chunks() if isinstance(batch, pa.Table) else batch[name]
        column = column.dictionary_encode()
        kinds.append(column.dictionary)
        codes = codes * len(column.dictionary) + column.indices.to_numpy()
    return codes, kinds


def _counted(kinds: list[pa.Array], words: pa.Array, name: str, merged: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    """The merged counts with their words, few rows at a time."""
    for at in range(0, len(merged[0]), SENT_ROWS):
        yield _named(kinds, words, name, tuple(x[at : at + SENT_ROWS] for x in merged))


def _named(kinds: list[pa.Array], words: pa.Array, name: str, merged: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    keys, times, first, last = merged
    group, word = np.divmod(keys, max(1, len(words)))
    lang, source = np.divmod(group, max(1, len(kinds[1])))
    columns = [kinds[0].take(pa.array(lang)), kinds[1].take(pa.array(source)), words.take(pa.array(word)).cast(pa.string())]
    names = [*_GROUP, name, "first", "span", "times"]
    return pa.RecordBatch.from_arrays([*columns, *map(pa.array, (first, last - first, times))], names=names)


def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pieces between white space per document, then per language and source."""
    for batch in batches:
        groups, kinds = _groups(batch)
        rows = batch["row"].to_numpy()
        for at, data, offsets in text_slices(batch["text"], COUNTED_BYTES):
            starts, ends, bounds = split_words(data, offsets)
            letters, edges = data[NOT_SPACE[data]], np.append(0, np.cumsum(ends - starts))
            buffers = [None, pa.py_buffer(edges), pa.py_buffer(letters)]
            pieces = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
            kept = len(pieces.dictionary)
            texts = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
            per_text, times = np.unique(texts * kept + pieces.indices.to_numpy(), return_counts=True)
            text, piece = np.divmod(per_text, max(1, kept))
            row = rows[at + text]
            # Millions of words: what is no longer needed goes before the counts are merged.
            del data, starts, ends, letters, edges, buffers, texts, per_text
            merged = _merge(groups[at + text] * kept + piece, times, row, row)
            yield from _counted(kinds, pieces.dictionary, "piece", merged)


def _split_pieces(counts: pa.Table) -> Iterator[pa.RecordBatch]:
    groups, kinds = _groups(counts)
    pieces = counts["piece"].combine_chunks().dictionary_encode()
    found = [TERM.findall(piece.translate(_LOWER)) for piece in pieces.dictionary.to_pylist()]
    terms = pa.array([t for some in found for t in some], pa.string()).dictionary_encode()
    lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    begins = np.cumsum(lengths) - lengths
    piece = pieces.indices.to_numpy()
    of = np.repeat(np.arange(len(piece)), lengths[piece])
    term = terms.indices.to_numpy()[ranges(begins[piece], lengths[piece])]
    times, first, span = (counts[c].to_numpy()[of] for c in ("times", "first", "span"))
    merged = _merge(groups[of] * len(terms.dictionary) + term, times, first, first + span)
    return _counted(kinds, terms.dictionary, "term", merged)


def split_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give the counts of pieces to their terms, splitting each distinct piece once."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= MERGED_ROWS:
            yield from _split_pieces(pa.Table.from_batches(held))
            held, rows = [], 0
    if held:
        yield from _split_pieces(pa.Table.from_batches(held))


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``times`` of the terms that at least three documents hold.

    Terms are runs of letters with only A-Z lower-cased, and each language has its own. Also
    returns ``lang_times``, the term's count in its language, and ``leads``, which is true in one
    row of each term.
    """
    pieces = documents.withColumn("row", F.monotonically_increasing_id()).mapInArrow(count_pieces, _COUNTS.format("piece"))
    terms = pieces.repartition("piece").mapInArrow(split_pieces, _COUNTS.format("term")).repartition("lang", "term")
    low, high, last = F.col("low"), F.col("high"), F.col("first") + F.col("span")

    def is_third(witness: Column) -> Column:
        return (witness != low) & (witness != high)

    kept = (
        terms.groupBy("lang", "term")
        .agg(
            F.min("first").alias("low"),
            F.max(last).alias("high"),
            F.sum("times").alias("lang_times"),
            F.collect_list(F.struct("source", "times", "first", last.alias("last"))).alias("counts"),
        )
        .where((low == MANY) | F.exists("counts", lambda c: is_third(c["first"]) | is_third(c["last"])))
        .select("lang", "term", "lang_times", F.posexplode("counts").alias("place", "count"))
        .groupBy("lang", "term", "count.source")
        .agg(
            F.sum("count.times").alias("times"),
            F.first("lang_times").alias("lang_times"),
            (F.min("place") == 0).alias("leads"),
        )
    )
    spark = documents.sparkSession
    work, before = new_work_dir(spark, "terms"), spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, COUNTED_BYTES)
    try:
        kept.write.parquet(work)
    finally:
        spark.conf.set(_BATCH_BYTES, before)
    return spark.read.parquet(work)


def _share(times: Column, total: Column, terms: Column) -> Column:
    """One plus the smoothed share of a term in billionths, rounded down.

    The division is done in two steps, so that no number in between outgrows 64 bits.
    """
    first, second = F.lit(31_250).cast("long"), F.lit(32_000).cast("long")  # a billion is their product
    whole, part = total + terms, (times + 1) * first
    return F.call_function("div", part, whole) * second + F.call_function("div", part % whole * second, whole) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(documents: DataFrame, top_terms: int = 200) -> DataFrame:
    """Per source of a language: its distance to each other source, and the terms it overuses.

    Returns ``lang, source, part, item, value, rank``. For part ``pair`` the item is another
    source and the value the sum over all kept terms of ``(p - q)^2 / q``, where p and q are the
    terms' shares in the source and in the other one. For part ``term`` the item is a term more
    common in the source than in its language, with its part of that sum; the ``top_terms``
    largest are listed. Ranks go by value, then item. Shares are whole billionths, so the result
    doesn't depend on the order of the rows. Null texts, languages and sources count as empty.
    """
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", *_GROUP)])
    groups, counts = documents.select(*_GROUP).distinct(), count_terms(documents)
    sizes = counts.groupBy("lang").agg(F.count_if("leads").alias("terms"), F.sum("times").alias("lang_total"))
    totals = counts.groupBy(*_GROUP).agg(F.sum("times").alias("total"), F.count("*").alias("used"))
    groups = (
        groups.join(totals, _GROUP, "left")
        .join(sizes, "lang", "left")
        .na.fill(0, ["total", "used", "terms", "lang_total"])
        .withColumn("p0", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))))
    )
    shares = counts.join(groups, _GROUP).withColumn("p", _share(F.col("times"), F.col("total"), F.col("terms")))
    return _pairs(groups, shares).unionByName(_overused(shares, top_terms))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    return rows.select(*_GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _overused(shares: DataFrame, top_terms: int) -> DataFrame:
    q = _share(F.col("lang_times"), F.col("lang_total"), F.col("terms"))
    found = shares.withColumn("q", q).where("p > q")
    found = found.select(*_GROUP, F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    return _ranked(found, "term").where(F.col("rank") <= top_terms)


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The distance of every two sources of a language.

    What a term adds depends only on its counts, so most terms need not be met pair by pair.
    First each term counts as if at most one of the two sources used it; these parts follow from
    the number of terms per share. The terms that both use are then put right one by one.
    """
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "p0", "q0"))
    key = [*_GROUP, "item"]
    other = groups.select("lang", F.col("source").alias("item"), F.col("used").alias("other_used"), p0.alias("q0"))
    pairs = groups.join(other, "lang").where("source != item")
    neither = F.col("terms") - F.col("used") - F.col("other_used")
    alike = shares.groupBy(*_GROUP, "p").agg(F.count("*").alias("n"))
    users = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "p0")).alias("users"))
    both = (
        users.select("lang", "users", F.explode("users").alias("a"))
        .select("lang", "a", F.explode("users").alias("b"))
        .where("a.source != b.source")
        .select("lang", "a.*", F.col("b.source").alias("item"), F.col("b.p").alias("q"), F.col("b.p0").alias("q0"))
    )
    parts = [
        pairs.select(*key, F.coalesce(neither * _distance(p0, q0), F.lit(0)).alias("value")),
        pairs.join(alike, _GROUP).select(*key, (F.col("n") * _distance(p, q0)).alias("value")),
        pairs.join(alike.select("lang", F.col("source").alias("item"), p.alias("q"), "n"), ["lang", "item"])
        .select(*key, (F.col("n") * _distance(p0, q)).alias("value")),
        both.select(
            *key, (_distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0)).alias("value")
        ),
    ]
    summed = reduce(DataFrame.unionByName, parts).groupBy(*key).agg(F.sum("value").alias("value"))
    return _ranked(summed, "pair")
