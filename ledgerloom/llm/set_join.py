"""Exact Jaccard self-join of documents by their word shingles.

1. Equal sets are joined as one, however many documents share them.
2. Every set is ordered from rare to frequent shingles. Sets that are similar enough share
   a shingle in the first few of that order. Any order is correct, so frequencies are
   counted exactly for the part of all shingles with the smallest hashes, just large enough
   to fill those first places, and the others come last. Most sets fill them with shingles
   that no other set has, and are done. The rest fall into clusters that no link leaves.
3. Within a cluster, the lists of sets per shingle are ordered by position, and the part of
   a list that comes too late to reach the threshold is skipped. Once a set's overlaps are
   known, those of all sets that differ little from it follow from the difference alone.

The more texts there are, the more of them are chained into one cluster by single passages.
A cluster above ``CLUSTER_SHINGLES`` is therefore divided by :func:`part_marks`, which only sets
with much in common share. What is still above it is cut into blocks, and each pair of blocks is
one task, so that no task holds more than two blocks and no link is lost.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.graph import connected_components
from ledgerloom.llm.shingles import set_key, shingle_sets
from ledgerloom.llm.words import ranges, scramble
from ledgerloom.session import new_work_dir

CLUSTER_SHINGLES = 1_000_000
#: How often a large cluster is divided before it is cut into blocks.
DEALS = 3
#: One part in so many is added when a set is dealt into parts; fewer make chance matches likelier.
SPARE = 6


def _needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least overlap that a set of this size has with any set linked to it."""
    return -(-percent * size // 100)


def link_sets(
    sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray, percent: int, two_sided: bool
) -> tuple[np.ndarray, np.ndarray]:
    """The smallest reachable set and the number of linked documents of every set.

    Two sets link when ``100 * intersection >= percent * union``. ``two_sided`` counts only links
    between sets with different values of ``side``.
    """
    count = len(sets)
    size = np.array([len(s) for s in sets])
    begin = np.zeros(count + 1, dtype=np.int64)
    np.cumsum(size, out=begin[1:])
    owner = np.repeat(np.arange(count), size)
    _, token, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(frequency), dtype=np.int64)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))
    token, frequency = rank[token], np.sort(frequency)
    order = np.lexsort((token, owner))
    token = token[order]
    # One list of sets per shingle; first the sets with most shingles left from there on.
    left = np.repeat(begin[1:], size) - np.arange(begin[-1])
    by_token = np.lexsort((-left, token))
    list_set, list_left = owner[by_token], left[by_token]
    list_begin = np.zeros(len(frequency) + 1, dtype=np.int64)
    np.cumsum(frequency, out=list_begin[1:])

    label, links = np.arange(count), np.zeros(count, dtype=np.int64)
    done, mark = np.zeros(count, dtype=bool), np.zeros(len(frequency), dtype=bool)

    def hits(tokens: np.ndarray) -> np.ndarray:
        return np.bincount(list_set[ranges(list_begin[tokens], frequency[tokens])], minlength=count)

    def settle(one: int, others: np.ndarray, overlap: np.ndarray) -> None:
        linked = others[100 * overlap >= percent * (size[one] + size[others] - overlap)]
        linked = linked[(side[linked] != side[one]) if two_sided else (linked != one)]
        links[one] = copies[linked].sum()
        roots = np.unique(np.append(label[linked], label[one]))
        if len(roots) > 1:
            label[np.isin(label, roots)] = roots[0]
        done[one] = True

    for one in range(count):
        if done[one]:
            continue
        own = token[begin[one] : begin[one + 1]]
        slack = len(own) // 10
        least = max(1, _needed(len(own), percent) - slack)
        found = [np.array([one])]
        for t in own[: len(own) - least + 1]:
            low, high = list_begin[t], list_begin[t + 1]
            if high - low > 1:
                found.append(list_set[low : low + np.searchsorted(-list_left[low:high], -least, side="right")])
        near = np.unique(np.concatenate(found))
        mark[own] = True
        shared = np.add.reduceat(
            mark[token[ranges(begin[near], size[near])]].astype(np.int64),
            np.append(0, np.cumsum(size[near])[:-1]),
        )
        near, shared = near[shared >= least], shared[shared >= least]
        settle(one, near, shared)
        for other, overlap in zip(near.tolist(), shared.tolist(), strict=True):
            extra = size[other] - overlap
            if done[other] or _needed(size[other], percent) - extra < least:
                continue
            theirs = token[begin[other] : begin[other + 1]]
            added = theirs[~mark[theirs]]
            mark[theirs] = False
            removed = own[mark[own]]
            mark[own] = True
            mark[added] = False
            settle(other, near, shared + (hits(added) - hits(removed))[near])
        mark[own] = False
    return label, links


@lru_cache(maxsize=4)
def _size_classes(percent: int) -> list[int]:
    """Sizes at which classes begin; linked sets are of one class or of two next to each other."""
    begins = [1, 2]
    while begins[-1] < 1 << 40:
        begins.append(max(begins[-1], 100 * (begins[-1] - 1) // percent) + 1)
    return begins


def part_marks(shingles: np.ndarray, percent: int, deal: int = 0) -> np.ndarray:
    """Numbers of which any two different sets that link share at least one.

    Linked sets differ in few shingles. With the shingles dealt by their value into ``spare`` more
    parts than that, ``spare`` parts are equal in both sets, and each part's content gives one number.
    The smallest parts say little. All but one of ``spare`` can be left out, because the largest of
    the equal parts is never among them. A set is dealt once for its own class of sizes and once
    for the one below.
    Every ``deal`` puts other shingles together.
    """
    begins, marks = _size_classes(percent), []
    own = bisect_right(begins, len(shingles)) - 1
    mixed = np.sort(scramble(shingles + np.uint64(deal)))
    high = mixed >> np.uint64(32)
    for size_class in range(max(0, own - 1), own + 1):
        differing = 2 * (100 - percent) * (begins[size_class + 2] - 1) // (100 + percent)
        if not differing:
            continue  # only equal sets link
        spare = differing // SPARE + 1
        count = differing + spare
        part = (high * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        held = np.bincount(part, minlength=count)
        sums = np.append(np.uint64(0), np.cumsum(scramble(mixed)))
        ends = np.cumsum(held)
        kept = np.argsort(held, kind="stable")[spare - 1 :]
        content = sums[ends[kept]] - sums[ends[kept] - held[kept]]
        marks.append(scramble(content ^ scramble((kept + (size_class << 40) + 1).astype(np.uint64))))
    return np.concatenate(marks).view(np.int64) if marks else np.zeros(0, dtype=np.int64)


def _counted(percent: int) -> int:
    """Shingles below this number have their frequency counted."""
    return (1 << 63) * (100 - percent) * 4 // 300


def shingle_table(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: number of shingles, the key of its set, and the shingles to look up."""
    counted = _counted(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, keys, lowest = [], [], []
            for shingles in shingle_sets(batch["text"], width):
                n.append(len(shingles))
                keys.append(set_key(shingles))
                numbers = (shingles >> np.uint64(1)).astype(np.int64)
                first = len(shingles) - _needed(len(shingles), percent) + 1
                lowest.append(numbers[: max(first, int(np.searchsorted(numbers, counted)))])
            offsets = np.append(0, np.cumsum([len(x) for x in lowest])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(n, pa.int64()),
                    pa.array([k[0] for k in keys], pa.int64()),
                    pa.array([k[1] for k in keys], pa.int64()),
                    pa.ListArray.from_arrays(offsets, np.concatenate(lowest) if lowest else np.zeros(0, np.int64)),
                ],
                names=["doc_id", "n_shingles", "key", "key2", "lowest"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, key long, key2 long, lowest array<long>"
    )


def candidate_lists(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle`` and ``key`` of the sets that share a shingle among the first of both."""
    lists = sets.select(F.explode("lowest").alias("shingle"), "key").repartition("shingle")
    common = lists.groupBy("shingle").agg(F.count("*").alias("frequency")).where("frequency > 1")
    first = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    sizes = sets.select("key", first.alias("first"), F.size("lowest").alias("looked_up"))
    per_set = Window.partitionBy("key")
    late = F.col("shingle") >= _counted(percent)
    place = F.row_number().over(per_set.orderBy(late, F.when(late, 0).otherwise(F.col("frequency")), "shingle"))
    alone = F.col("looked_up") - F.count("*").over(per_set)
    return (
        lists.join(common, "shingle")
        .join(sizes, "key")
        .withColumns({"place": place, "alone": alone})
        .where("place + alone <= first")
        .select("shingle", "key")
    )


def divide_clusters(sets: DataFrame, percent: int, deal: int) -> DataFrame:
    """``key`` and ``part``, its new cluster, of all ``sets`` that share a mark within their ``cluster``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [part_marks(np.frombuffer(s, dtype=np.uint64), percent, deal) for s in batch["shingles"].to_pylist()]
            rows = np.repeat(np.arange(batch.num_rows), [len(m) for m in found])
            marks = np.concatenate(found) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks), batch["key"].take(pa.array(rows)), batch["cluster"].take(pa.array(rows))],
                names=["mark", "key", "cluster"],
            )

    marks = sets.select("key", "cluster", "shingles").mapInArrow(mark, "mark long, key long, cluster long")
    heads = marks.groupBy("cluster", "mark").agg(F.min("key").alias("b"), F.max("key").alias("tail")).where("b < tail")
    edges = marks.join(heads, ["cluster", "mark"]).select(F.col("key").alias("a"), "b")
    # Sets with equal keys are one node here, and stay together.
    return connected_components(edges).select(F.col("node").alias("key"), F.col("root").alias("part"))


def jaccard_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Documents grouped by chains of links between similar shingle sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable by
    links) and ``n_links`` (how many other documents it links with), one row per input row.
    Two documents link when ``100 * intersection >= percent * union`` of their sets of
    distinct ``width``-word shingles. Documents without words link with nothing. Repeated
    doc_ids are separate documents; a null doc_id counts only where no other is reachable.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    work = new_work_dir(spark, "set-join")
    shingle_table(documents, width, percent).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")

    nodes = (
        sets.where("n_shingles > 0")
        .groupBy("key", "key2")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("lowest").alias("lowest"),
             F.first("n_shingles").alias("size"))
    )
    candidate_lists(nodes, percent).write.parquet(f"{work}/candidates")
    lists = spark.read.parquet(f"{work}/candidates")
    heads = lists.groupBy("shingle").agg(F.min("key").alias("head"), F.max("key").alias("tail")).where("head < tail")
    near = connected_components(
        lists.join(heads, "shingle").select(F.col("key").alias("a"), F.col("head").alias("b"))
    )
    near.write.parquet(f"{work}/clusters")
    clusters = spark.read.parquet(f"{work}/clusters")
    members = (
        nodes.drop("lowest")
        .join(clusters.select(F.col("node").alias("key"), F.col("root").alias("cluster")), "key")
    )
    members.write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, packed = [], []
            wanted = zip(batch["key"].to_pylist(), batch["key2"].to_pylist(), strict=True)
            for row, (key, shingles) in enumerate(zip(wanted, shingle_sets(batch["text"], width), strict=True)):
                if set_key(shingles) == key:
                    keep.append(row)
                    packed.append(shingles.tobytes())
            rest = batch.drop_columns(["text"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(packed, pa.binary())], names=[*rest.schema.names, "shingles"]
            )

    def full_sets(chosen: DataFrame) -> DataFrame:
        texts = chosen.join(documents.withColumnRenamed("doc_id", "id"), F.col("first_id").eqNullSafe(F.col("id")))
        return texts.select("key", "key2", "copies", "cluster", "text").mapInArrow(
            collect_sets, "key long, key2 long, copies long, cluster long, shingles binary"
        )

    def weights() -> DataFrame:
        blocks = F.ceil(F.sum("size") / CLUSTER_SHINGLES).cast("int")
        return members.groupBy("cluster").agg(blocks.alias("blocks"))

    for deal in range(DEALS):
        large = weights().where("blocks > 1").select("cluster", F.lit(True).alias("large"))
        if large.isEmpty():
            break
        if not deal:
            full_sets(members.join(large, "cluster", "left_semi")).write.parquet(f"{work}/large")
        inside = members.join(large, "cluster").select("key", "key2", "cluster")
        inside = spark.read.parquet(f"{work}/large").drop("cluster").join(inside, ["key", "key2"])
        parts = divide_clusters(inside, percent, deal)
        # Sets of a large cluster that are in no part link with none.
        divided = members.join(large, "cluster", "left").join(parts, "key", "left").where("large is null or part is not null")
        divided = divided.withColumn("cluster", F.coalesce("part", "cluster")).select(*members.columns)
        divided.write.parquet(f"{work}/members-{deal}")
        members = spark.read.parquet(f"{work}/members-{deal}")

    full = full_sets(members).join(weights(), "cluster")
    block = F.pmod("key2", "blocks").cast("int")
    paired = full.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def join_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["key", "key2"])
        rows = rows.iloc[np.argsort(rows["shingles"].map(len).to_numpy(), kind="stable")]
        label, links = link_sets(
            [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]],
            rows["copies"].to_numpy(),
            rows["block"].to_numpy(),
            percent,
            two_sided=bool((rows["low"] != rows["high"]).any()),
        )
        out = rows[["key", "key2", "cluster", "blocks"]].copy()
        out["head"] = rows["key"].to_numpy()[label]
        out["links"] = links
        return out

    paired.groupBy("cluster", "low", "high").applyInPandas(
        join_block, "key long, key2 long, cluster long, blocks int, head long, links long"
    ).write.parquet(f"{work}/linked")
    linked = spark.read.parquet(f"{work}/linked")
    split = linked.where("blocks > 1")
    if not split.isEmpty():
        merged = connected_components(split.select(F.col("key").alias("a"), F.col("head").alias("b")))
        linked = linked.join(merged, F.when(F.col("blocks") > 1, F.col("key")) == F.col("node"), "left").withColumn(
            "head", F.when(F.col("blocks") > 1, F.coalesce("root", "key")).otherwise(F.col("head"))
        )
    linked = linked.groupBy("key", "key2", "cluster").agg(F.min("head").alias("head"), F.sum("links").alias("links"))
    linked = linked.join(members.select("key", "key2", "first_id"), ["key", "key2"])
    smallest = linked.groupBy("cluster", "head").agg(F.min("first_id").alias("component"))
    linked = linked.join(smallest, ["cluster", "head"]).select("key", "key2", "component", "links")
    per_set = nodes.select("key", "key2", "first_id", "copies").join(linked, ["key", "key2"], "left")
    return (
        sets.drop("lowest")
        .join(per_set, ["key", "key2"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") == 0, F.col("doc_id"))
            .otherwise(F.coalesce("component", "first_id"))
            .alias("component_id"),
            F.when(F.col("n_shingles") == 0, F.lit(0))
            .otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
            .alias("n_links"),
        )
    )
