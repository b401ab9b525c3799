"""The batch stages over one dataset root, as lazy DataFrames.

``root`` is the folder holding the statement tables (see :mod:`ledgerloom.sources.tables`).
Nothing here writes; the jobs in :mod:`ledgerloom.plans.publish` decide what to stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import combine as combine_ops
from ledgerloom.operators import ingest as ingest_ops
from ledgerloom.operators import rules as rule_ops
from ledgerloom.schema import DEFAULT_WINDOW
from ledgerloom.sources import read_accounts, read_bank_lines, read_card_lines, read_rules


def card_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Every card statement line, parsed, with its rejection reason."""
    return ingest_ops.parse_signed_lines(read_card_lines(spark, root))


def bank_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Every bank statement line, parsed, with its rejection reason."""
    return ingest_ops.parse_debit_credit_lines(read_bank_lines(spark, root))


def card_ledger(spark: SparkSession, root: str, window=DEFAULT_WINDOW) -> DataFrame:
    """The clean card ledger: one row per account transaction inside the window."""
    return ingest_ops.ledger_from_lines(
        ingest_ops.clean_lines(card_parsed(spark, root)), read_accounts(spark, root), window
    )


def bank_ledger(spark: SparkSession, root: str, window=DEFAULT_WINDOW) -> DataFrame:
    """The clean bank ledger: one row per account transaction inside the window."""
    return ingest_ops.ledger_from_lines(
        ingest_ops.clean_lines(bank_parsed(spark, root)), read_accounts(spark, root), window
    )


def combined_ledger(spark: SparkSession, root: str, window=DEFAULT_WINDOW) -> DataFrame:
    """Card and bank ledgers merged per household; the card feed's copy wins."""
    return combine_ops.combine_ledgers(
        card_ledger(spark, root, window), bank_ledger(spark, root, window)
    )


def validated_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rule list with priority, match text and validity."""
    return rule_ops.validated_rules(read_rules(spark, root))


def rule_list(spark: SparkSession, root: str) -> list[rule_ops.Rule]:
    """The usable rules of a dataset root, in priority order."""
    return rule_ops.valid_rule_list(validated_rules(spark, root))


def categorised_ledger(spark: SparkSession, root: str, window=DEFAULT_WINDOW) -> DataFrame:
    """The combined ledger with each row's category."""
    return rule_ops.categorize(combined_ledger(spark, root, window), rule_list(spark, root))


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of both feeds: unparseable lines with their reason."""
    accounts = read_accounts(spark, root)
    return ingest_ops.rejected_lines(card_parsed(spark, root), accounts).unionByName(
        ingest_ops.rejected_lines(bank_parsed(spark, root), accounts)
    )
