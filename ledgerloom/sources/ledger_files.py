"""Ledger and rule files: staged ledgers as CSV, feeds that may be missing, rule lists.

Staged ledgers are written with a header and ISO dates and read back with the ledger
schema, so nothing is re-inferred between stages. A rule list kept as CSV is read in file
order, which is its priority.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.schema import LEDGER_COLUMNS, LEDGER_SCHEMA

log = logging.getLogger(__name__)

_CSV_OPTIONS = {"escape": '"', "quote": '"', "header": "true", "dateFormat": "yyyy-MM-dd"}


def write_ledger_csv(ledger: DataFrame, path: str) -> None:
    """Replace the staged ledger at ``path``: header, ISO dates, the ledger's columns."""
    ledger.select(*LEDGER_COLUMNS).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def scan_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """A staged ledger, typed with the ledger schema (dates and amounts re-parsed)."""
    return spark.read.schema(LEDGER_SCHEMA).options(**_CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def load_optional_ledgers(spark: SparkSession, paths: list[str], reader=None) -> list[DataFrame]:
    """Each staged ledger, or an empty ledger with a warning where a feed is missing.

    Zero rows across all feeds is an error: there is nothing to combine.
    """
    reader = reader or (lambda p: spark.read.schema(LEDGER_SCHEMA).parquet(p))
    ledgers = []
    for path in paths:
        try:
            ledgers.append(reader(path).select(*LEDGER_COLUMNS))
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
                raise
            log.warning("feed %s is missing; treating it as an empty ledger", path)
            ledgers.append(spark.createDataFrame([], LEDGER_SCHEMA))
    if all(ledger.isEmpty() for ledger in ledgers):
        raise ValueError(f"no ledger rows in any of {paths}")
    return ledgers


def scan_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """A rule list kept as CSV (``pattern, category`` and optionally ``rule_no``).

    Without a ``rule_no`` column the file's row order is the priority: the file is read
    unsplit (``multiLine``), so one task reads it top to bottom and
    ``monotonically_increasing_id`` follows that order.
    """
    rules = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").csv(path)
    if "rule_no" in rules.columns:
        return rules.select(F.col("rule_no").cast("int").alias("rule_no"), "pattern", "category")
    ordered = rules.withColumn("_order", F.monotonically_increasing_id())
    # One row per rule of a configuration file: numbering them in one window is cheap.
    rule_no = F.row_number().over(Window.orderBy("_order")).cast("int")
    return ordered.select(rule_no.alias("rule_no"), "pattern", "category")
