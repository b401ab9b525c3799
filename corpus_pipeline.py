"""Cleans a document table for language-model training and encodes what is left.

Each stage gets the documents that the stage before it kept. Rows are told apart by a number
of their own, so repeated and null doc_ids are judged one by one. A null text is an empty
text throughout; an empty table passes through every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_leaks
from ledgerloom.llm.exact_copies import equal_text_groups
from ledgerloom.llm.quality import score_quality
from ledgerloom.llm.queries import GOOD_QUALITY, quality_labels, tokenizer_file
from ledgerloom.llm.sentence_pieces import encode_texts
from ledgerloom.llm.set_join import jaccard_components
from ledgerloom.session import new_work_dir, temporary_work

#: More rows than any one file holds; row numbers of different files lie this far apart.
ROWS_PER_FILE = 1 << 40
#: What a Python worker gets at a time; set for the session by every stage.
BATCH_BYTES = "4m"


def _bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers few megabytes at a time, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _numbered(documents: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number each, and the name of its column, which begins no other name.

    A row is known by its file and its place there, so every later scan numbers it alike,
    however it is split. Rows that don't come from Parquet files are stored first.
    """
    number = "row_number"
    while any(c.startswith(number) for c in documents.columns):
        number += "_"
    spark = documents.sparkSession
    file, before = f"{number}_file", f"{number}_before"
    try:
        placed = documents.withColumns({file: F.col("_metadata.file_path"), number: F.col("_metadata.row_index")})
    except AnalysisException:
        work = new_work_dir(spark, "documents")
        documents.write.parquet(work)
        return _numbered(spark.read.parquet(work))
    files = placed.select(file).distinct()
    files = files.withColumn(before, F.row_number().over(Window.orderBy(file)) * F.lit(ROWS_PER_FILE))
    rows = placed.join(F.broadcast(files), file).withColumn(number, F.col(before) + F.col(number))
    return rows.select(*documents.columns, number), number


def _without(documents: DataFrame, find: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Leave out the rows whose numbers ``find`` returns, given all rows and the number's column.

    Only these numbers are stored; while they are few, Spark broadcasts them and no text moves.
    """
    spark = documents.sparkSession
    _bound_batches(spark)
    rows, number = _numbered(documents)
    dropped = new_work_dir(spark, "dropped")
    with temporary_work(spark):
        find(rows, number).toDF(number).distinct().write.parquet(dropped)
    return rows.join(spark.read.parquet(dropped), number, "left_anti").drop(number)


def _texts(rows: DataFrame, number: str) -> DataFrame:
    return rows.select(F.col(number).alias("doc_id"), "text")


def keep_good_quality(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""

    def rejected(rows: DataFrame, number: str) -> DataFrame:
        scored = score_quality(_texts(rows, number), documents, quality_labels(spark, root))
        return scored.where(F.col("score") < GOOD_QUALITY).select("doc_id")

    return _without(documents, rejected)


def keep_one_of_equal(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep the longest of all documents with the same text but for white space."""
    return _without(documents, lambda rows, number: equal_text_groups(rows, number).where("not kept").select(number))


def keep_one_of_similar(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep one of all documents chained by 80% shared five-word shingles.

    The one with most characters stays, then the one with the smallest doc_id (null last).
    """

    def others(rows: DataFrame, number: str) -> DataFrame:
        groups = jaccard_components(_texts(rows, number), width=5, percent=80)
        groups = groups.select(F.col("doc_id").alias(number), "component_id")
        shared = groups.groupBy("component_id").count().where("count > 1").select("component_id")
        order = F.struct(
            (-F.coalesce(F.char_length("text"), F.lit(0))).alias("length"),
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("mark"), number,
        )
        members = rows.select(number, order.alias("order")).join(groups.join(shared, "component_id"), number)
        kept = members.groupBy("component_id").agg(F.min("order").alias("best"))
        return members.join(kept, "component_id").where(F.col("order") != F.col("best")).select(number)

    return _without(documents, others)


def drop_leaks(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Leave out the documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return _without(documents, lambda rows, number: find_leaks(_texts(rows, number), benchmark).select("doc_id"))


def encode(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The SentencePiece ids of every document that is left."""
    _bound_batches(spark)
    return encode_texts(documents, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", keep_one_of_equal),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_leaks),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``; each result is stored."""
    work = new_work_dir(spark, "corpus")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, documents, root).write.parquet(f"{work}/{place}")
        documents = spark.read.parquet(f"{work}/{place}")
    return documents
