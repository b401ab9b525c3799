"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that its edges reach, for every node of ``a, b``.

    Each round hangs the larger neighbours of every node, then the smaller ones, on the
    smallest neighbour. Only node numbers move, a hot node is met by a partial minimum and
    by joins that Spark can split, and the number of rounds grows with the logarithm of
    the longest path. Every round is kept in the shared checkpoint folder.
    """
    a, b = F.col("a"), F.col("b")
    current = reliable_checkpoint(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    state = None
    while True:
        both = current.union(current.select(b.alias("a"), a.alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(lowest, "a")
            .select(b.alias("a"), F.col("m").alias("b"))
            .union(lowest.select("a", F.col("m").alias("b")))
            .where(a != b)
            .distinct()
        )
        current = reliable_checkpoint(small)
        row = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    roots = current.select(b.alias("node"), b.alias("root")).distinct()
    return current.select(a.alias("node"), b.alias("root")).union(roots)
