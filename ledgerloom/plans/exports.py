"""Writing ledger rows back out as bank statements.

A ledger exported here and read back with the ingest jobs returns the same rows: dates
as ``dd/MM/yyyy``, amounts as plain two-decimal text, newest lines first. The numbered lines
are checkpointed, so the rows returned are those written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import format_day_first
from ledgerloom.operators.ids import assign_dense_ids
from ledgerloom.sources.statements_csv import SIGNED_FILE_COLUMNS, write_statement_files

DEBIT_CREDIT_FILE_COLUMNS = [
    "bsb_number",
    "account_number",
    "transaction_date",
    "narration",
    "debit",
    "credit",
]


def _numbered(ledger: DataFrame) -> DataFrame:
    """Line numbers from 1 per account; an account with very many lines is sorted by many tasks."""
    order = [F.asc("account_id"), F.desc("date"), F.asc_nulls_first("description"), F.asc("amount")]
    placed = assign_dense_ids(ledger, order, "place")
    first = placed.groupBy("account_id").agg(F.min("place").alias("first_place"))
    return placed.join(first, "account_id").withColumn("line_no", F.col("place") - F.col("first_place") + 1)


def _money(c: str):
    return F.col(c).cast("decimal(18,2)").cast("string")


def signed_statement_lines(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lines of the signed layout for every ``signed`` account, numbered per account."""
    rows = ledger.join(
        accounts.where(F.col("layout") == "signed").select("account_id"), "account_id", "left_semi"
    )
    return _numbered(rows).select(
        "account_id",
        "line_no",
        format_day_first("date").alias("date"),
        _money("amount").alias("amount"),
        "description",
    )


def debit_credit_statement_lines(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lines of the debit/credit layout for every ``debit_credit`` account.

    Zero and negative amounts go to ``debit``, positive ones to ``credit``.
    """
    bank_accounts = accounts.where(F.col("layout") == "debit_credit").select(
        "account_id", "bsb_number", "account_number"
    )
    rows = ledger.join(bank_accounts, "account_id", "inner")
    return _numbered(rows).select(
        "account_id",
        "line_no",
        "bsb_number",
        "account_number",
        format_day_first("date").alias("transaction_date"),
        F.col("description").alias("narration"),
        F.when(F.col("amount") <= 0, _money("amount")).alias("debit"),
        F.when(F.col("amount") > 0, _money("amount")).alias("credit"),
    )


def export_signed_statement(ledger: DataFrame, accounts: DataFrame, path: str) -> DataFrame:
    """Write one headerless signed statement per card account under ``path``."""
    lines = signed_statement_lines(ledger, accounts)
    write_statement_files(lines, path, SIGNED_FILE_COLUMNS, header=False)
    return lines


def export_debit_credit_statement(ledger: DataFrame, accounts: DataFrame, path: str) -> DataFrame:
    """Write one headered debit/credit statement per bank account under ``path``."""
    lines = debit_credit_statement_lines(ledger, accounts)
    write_statement_files(lines, path, DEBIT_CREDIT_FILE_COLUMNS, header=True)
    return lines
