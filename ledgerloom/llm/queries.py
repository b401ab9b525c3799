"""Ready-made runs of the text operators over the tables of a dataset root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_leaks
from ledgerloom.llm.divergence import source_divergence
from ledgerloom.llm.exact_copies import equal_text_groups
from ledgerloom.llm.language_model import score_texts
from ledgerloom.llm.languages import identify_languages
from ledgerloom.llm.middle_filling import fill_in_middle, restored_text
from ledgerloom.llm.quality import score_quality
from ledgerloom.llm.samples import remainder
from ledgerloom.llm.sentence_pieces import encode_texts
from ledgerloom.llm.set_join import jaccard_components
from ledgerloom.llm.sharding import shard_by_bytes
from ledgerloom.llm.token_files import tokenize_corpus
from ledgerloom.llm.toxicity import score_toxicity
from ledgerloom.llm.winnowing import fingerprint_text, fingerprint_texts, likeness, with_next_text

GOOD_QUALITY = 0.3


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near-equal size."""
    placed = shard_by_bytes(_documents(spark, root), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents chained by links of at least 85% shared four-word shingles."""
    return jaccard_components(_documents(spark, root), width=4, percent=85)


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with equal texts but for white space, and which of each group stays."""
    return equal_text_groups(_documents(spark, root))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document, with proof of the round trip."""
    return encode_texts(_documents(spark, root), tokenizer_file("piece_bpe_32k.model"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document as stored in Arrow token files, in ascending doc_id order."""
    return tokenize_corpus(_documents(spark, root), tokenizer_file("word_bpe_49k.json"), end_id=2)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = _documents(spark, root)
    labelled = documents.where(remainder(3) != 1).select("doc_id", "text", "lang")
    found = identify_languages(documents, labelled)
    return found.select("doc_id", (remainder(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def _labels(spark: SparkSession, root: str, column: str) -> DataFrame:
    labels = spark.read.parquet(f"{root}/labels.parquet").where(remainder(5) != 0)
    return labels.select("doc_id", F.col(column).cast("int").alias("label"))


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    """The quality labels to learn from."""
    return _labels(spark, root, "quality")


def _decided(scored: DataFrame, limit: float) -> DataFrame:
    return scored.select(
        "doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted")
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels."""
    documents = _documents(spark, root)
    return _decided(score_toxicity(documents, documents, _labels(spark, root, "toxic")), 0.5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labels."""
    documents = _documents(spark, root)
    return _decided(score_quality(documents, documents, quality_labels(spark, root)), GOOD_QUALITY)


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How likely every text is under a language model of nine tenths of them."""
    scored = score_texts(_documents(spark, root), remainder(10) != 0)
    return scored.select("doc_id", (remainder(10) == 0).alias("held_out"), *scored.columns[1:])


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, word for word or reworded."""
    return find_leaks(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def middle_filling_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with proof of the round trip."""
    rearranged = fill_in_middle(_documents(spark, root))
    return rearranged.select(
        "doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, and how much of it outlives an edit of the last quarter.

    The edit puts the beginning of the next document in the place of the last quarter.
    """
    rows = with_next_text(_documents(spark, root)).withColumn("n_chars", F.char_length("text").cast("long"))
    kept, lost = F.expr("left(text, n_chars - n_chars div 4)"), F.expr("left(next_text, n_chars div 4)")
    rows = rows.withColumn("edited", F.concat(kept, lost)).withColumn("edited_sha256", F.sha2("edited", 256))
    found = fingerprint_texts(rows, "text", "edited", "next_text")
    own, edited, following = (F.col(c) for c in ("text", "edited", "next_text"))
    return found.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint_text(own).alias("fingerprint"), fingerprint_text(edited).alias("edited_fingerprint"),
        likeness(own, edited).alias("near_edited"), likeness(own, following).alias("near_next"),
    )


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How much the sources of each language differ in their words, and by which terms."""
    return source_divergence(_documents(spark, root))
