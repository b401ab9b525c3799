"""Which documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(parts: int) -> Column:
    """The part of ``parts`` that a document falls into, from its id written as text (null: 0)."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)), F.lit(0))


def labelled_texts(documents: DataFrame, labels: DataFrame, bound: int, evenly: bool = False) -> DataFrame:
    """``text`` and ``label`` of at most ``bound`` labelled documents, drawn by hashed id.

    ``labels`` has ``doc_id`` and ``label``; null labels and ids are left out, and of several
    labels of one document the largest counts. Whole texts are kept. ``evenly`` draws from all
    labels in turn, so that rare ones are not missed.
    """
    one = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    drawn = [F.xxhash64("doc_id"), F.col("doc_id")]
    if evenly:
        # Labels are few. Of a frequent one, only about twice the bound with the lowest hashes is put in order.
        texts = one.groupBy("label").agg(F.count("*").alias("texts"))
        place = drawn[0] / 2.0**64 + 0.5
        one = one.join(F.broadcast(texts), "label").where(place * F.col("texts") < 2 * bound)
        turn = F.row_number().over(Window.partitionBy("label").orderBy(*drawn))
        one, drawn = one.withColumn("turn", turn).where(F.col("turn") <= bound), [F.col("turn"), *drawn]
    chosen = one.orderBy(*drawn).limit(bound).select("doc_id", "label")
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
