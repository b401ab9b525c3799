"""Merge of the per-feed ledgers into one ledger per household.

A card purchase often appears twice: on the card statement and echoed on the bank
statement with the same date, amount and text. Rows equal in
``(household_id, date, amount, description)`` are one transaction; the row of the feed
listed first survives, and within one feed the smaller ``account_id``.

The merge is one aggregate on the household key. The survivor is picked with ``min``
over a struct whose first fields are the feed position and the account id; a struct
buffer makes Spark run the aggregate sort-based rather than hash-based, but it keeps the
partial aggregate, so a hot key never sends more than one row per map task through the
single shuffle. Any hash-only form needs the survivor's feed name from a second pass
over the rows or a join to the accounts, which costs another shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.schema import HOUSEHOLD_KEY, LEDGER_COLUMNS


def _tagged_union(ledgers: tuple[DataFrame, ...]) -> DataFrame:
    if not ledgers:
        raise ValueError("combine needs at least one ledger")
    tagged = [
        ledger.select(*LEDGER_COLUMNS, F.lit(position).alias("feed_position"))
        for position, ledger in enumerate(ledgers)
    ]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def _survivors(ledgers: tuple[DataFrame, ...]) -> DataFrame:
    union = _tagged_union(ledgers)
    return union.groupBy(*HOUSEHOLD_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(
            F.struct(
                F.col("feed_position"),
                F.col("account_id"),
                F.col("source"),
                F.col("transaction_type"),
            )
        ).alias("kept"),
    )


def combine_ledgers(*ledgers: DataFrame) -> DataFrame:
    """Union clean ledgers and keep one row per household transaction key.

    Pass the ledgers in order of preference: the first feed's row wins a key both
    report. The survivor keeps its own ``account_id``, ``source`` and
    ``transaction_type``. Transfers between a household's accounts have opposite signs,
    so both legs stay.
    """
    survivors = _survivors(ledgers)
    return survivors.select(
        F.col("kept.account_id").alias("account_id"),
        "household_id",
        "date",
        "amount",
        "description",
        F.col("kept.transaction_type").alias("transaction_type"),
        F.col("kept.source").alias("source"),
    )


def cross_source_duplicates(*ledgers: DataFrame) -> DataFrame:
    """Keys reported by more than one row of the ledgers, with the surviving copy."""
    survivors = _survivors(ledgers)
    return survivors.where(F.col("rows") > 1).select(
        *HOUSEHOLD_KEY,
        F.col("rows").cast("bigint").alias("rows"),
        F.col("kept.source").alias("kept_source"),
        F.col("kept.account_id").alias("kept_account_id"),
        (F.col("rows") - 1).cast("bigint").alias("dropped"),
    )
