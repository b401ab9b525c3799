"""Readers for the statement tables of a dataset root.

A dataset root holds one Parquet table per name: ``card_statement_lines``,
``bank_statement_lines``, ``bank_accounts``, ``standing_orders`` and
``category_rules``. Readers select only the columns the ledger needs so the Parquet
scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a dataset root, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def source_state(spark: SparkSession, root: str) -> tuple:
    """Name, size and time of change of every table under ``root``; differs once one is replaced."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return tuple(
        sorted(
            (s.getPath().getName(), files.getContentSummary(s.getPath()).getLength(), s.getModificationTime())
            for s in files.listStatus(folder)
        )
    )


def read_card_lines(spark: SparkSession, root: str) -> DataFrame:
    """Signed-amount card statement lines, all text fields as delivered."""
    return read_table(spark, root, "card_statement_lines").select(
        "export_file", "line_no", "account_id", "exported_at", "date", "amount", "description"
    )


def read_bank_lines(spark: SparkSession, root: str) -> DataFrame:
    """Debit/credit bank statement lines, all text fields as delivered."""
    return read_table(spark, root, "bank_statement_lines")


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with their household, feed name and layout."""
    return read_table(spark, root, "bank_accounts")


def read_rules(spark: SparkSession, root: str) -> DataFrame:
    """The ordered category rule list (``rule_no``, ``pattern``, ``category``)."""
    return read_table(spark, root, "category_rules").select("rule_no", "pattern", "category")


def read_standing_orders(spark: SparkSession, root: str) -> DataFrame:
    """Standing orders of bank accounts."""
    return read_table(spark, root, "standing_orders")
