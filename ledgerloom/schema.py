"""Schemas and names shared across the ledger operators."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(18, 2)

# Column order of every clean ledger: ingest outputs and the combined ledger.
LEDGER_COLUMNS = [
    "account_id",
    "household_id",
    "date",
    "amount",
    "description",
    "transaction_type",
    "source",
]

LEDGER_SCHEMA = StructType(
    [
        StructField("account_id", LongType()),
        StructField("household_id", LongType()),
        StructField("date", DateType()),
        StructField("amount", AMOUNT),
        StructField("description", StringType()),
        StructField("transaction_type", StringType()),
        StructField("source", StringType()),
    ]
)

CATEGORISED_COLUMNS = LEDGER_COLUMNS + ["category"]

TRANSACTIONS_COLUMNS = ["id"] + CATEGORISED_COLUMNS + ["month"]

# A transaction is identified by these columns within one account ...
ACCOUNT_KEY = ["account_id", "date", "amount", "description"]
# ... and across all feeds of one household.
HOUSEHOLD_KEY = ["household_id", "date", "amount", "description"]

# Raw statement lines, all text, as the two export layouts deliver them.
SIGNED_LINE_SCHEMA = StructType(
    [
        StructField("export_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("account_id", LongType()),
        StructField("exported_at", TimestampType()),
        StructField("date", StringType()),
        StructField("amount", StringType()),
        StructField("description", StringType()),
    ]
)

DEBIT_CREDIT_LINE_SCHEMA = StructType(
    [
        StructField("export_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("account_id", LongType()),
        StructField("exported_at", TimestampType()),
        StructField("bsb_number", StringType()),
        StructField("account_number", StringType()),
        StructField("transaction_date", StringType()),
        StructField("narration", StringType()),
        StructField("cheque_number", StringType()),
        StructField("debit", StringType()),
        StructField("credit", StringType()),
        StructField("balance", StringType()),
        StructField("transaction_type", StringType()),
    ]
)

# Default labels for rows no rule matches, and the labels the reports treat specially.
INCOME = "Income"
UNCATEGORIZED = "Uncategorized"
TRANSFER = "Transfer"

# The reporting window the ingest jobs keep, inclusive on both ends.
DEFAULT_WINDOW = ("2024-01-01", "2025-12-31")
