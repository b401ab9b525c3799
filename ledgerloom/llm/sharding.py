"""Shards of near-equal size through a fixed number of virtual slots.

Every record hashes into one of a few thousand slots, which never change. A small, versioned
table maps slots to shards; only that table is edited when shards are added or have grown
apart, so a record moves only if its slot does. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import new_work_dir

SLOTS = 4096
RECORD_OVERHEAD = 16


def measure_records(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes and a fixed overhead), ``text_crc32`` and virtual slot.

    A null text has no bytes and the checksum of an empty text.
    """
    checksum = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long")
    return documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_OVERHEAD).cast("long").alias("size"),
        checksum.alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(slots)).cast("int"))


def map_slots(loads: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """``virtual_slot`` and ``shard`` for slots with the given ``bytes``.

    Slots are dealt largest first, each to the shard with the fewest bytes. With a
    ``previous`` map, a slot stays where it is as long as the slots of its shard that are at
    least as large fill no more than an equal share; only the others are dealt again. The
    table has one row per slot, whatever the number of records.
    """
    if previous is None:
        old = loads.withColumn("shard", F.lit(None).cast("int"))
    else:
        old = loads.join(previous.where(F.col("shard") < shards).select("virtual_slot", "shard"), "virtual_slot", "left")
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
    share = loads.agg((F.sum("bytes") / shards).alias("share"))
    old = old.withColumn("filled", filled).join(F.broadcast(share))
    stays = F.col("shard").isNotNull() & (F.col("filled") <= F.col("share"))
    slot = F.struct((-F.col("bytes")).alias("minus"), "virtual_slot")
    dealt = old.agg(
        F.array_sort(F.collect_list(F.when(~stays, slot))).alias("open"),
        F.collect_list(F.when(stays, F.struct("virtual_slot", "shard"))).alias("kept"),
        F.array(*[F.coalesce(F.sum(F.when(stays & (F.col("shard") == s), F.col("bytes"))), F.lit(0)) for s in range(shards)])
        .cast("array<long>").alias("loads"),
    )
    least = "cast(array_position(s.loads, array_min(s.loads)) as int) - 1"
    chosen = F.expr(
        f"""aggregate(open, struct(loads, cast(array() as array<int>) as shards, -1 as last),
              (s, x) -> transform(array({least}), k -> struct(
                  transform(s.loads, (y, i) -> if(i = k, y - x.minus, y)) as loads,
                  concat(s.shards, array(k)) as shards, k as last))[0],
              s -> s.shards)"""
    )
    placed = F.transform(
        F.arrays_zip(F.col("open"), chosen.alias("to")),
        lambda x: F.struct(x["open"]["virtual_slot"].alias("virtual_slot"), x["to"].alias("shard")),
    )
    return dealt.select(F.inline(F.concat("kept", placed)))


def write_slot_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Store one version of the map; earlier versions stay readable."""
    slot_map.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={version}")


def read_slot_map(spark, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/version={version}")


def shard_by_bytes(documents: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """Every record with its shard and its place in it.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` (the record's place in its
    shard, gapless from 0) and ``virtual_slot``. Repeated rows and null ids are records of their
    own. The map that was used is stored as the next version in the work folder.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "shards")
    measure_records(documents).write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    loads = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    write_slot_map(map_slots(loads.drop("rows"), shards, previous), f"{work}/slot-map", 1)
    in_shard = Window.partitionBy("shard").orderBy("virtual_slot")
    starts = (
        read_slot_map(spark, f"{work}/slot-map", 1)
        .join(loads, "virtual_slot")
        .select("virtual_slot", "shard", (F.sum("rows").over(in_shard) - F.col("rows")).alias("start"))
    )
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("number", F.row_number().over(in_slot))
        .join(F.broadcast(starts), "virtual_slot")
        .select(
            "doc_id", "size", "text_crc32", "shard",
            (F.col("start") + F.col("number") - 1).alias("slot"), "virtual_slot",
        )
    )
