"""Continuous ingest of statement exports into the categorised ledger.

Statement lines land as Parquet files in two folders, one per layout. A Structured
Streaming query reads both, parses every micro-batch like the batch ingest and adds its
clean rows to the sink as a folder of their own. Readers merge the folders with the batch
rule: the card row first, then the smaller account.

Why the stream can be stopped anywhere:

* a batch never changes what earlier batches wrote, so its cost follows its own size, and a
  line exported months late is just one more row;
* a batch's folder appears in one step when it is complete. Spark runs an unfinished batch
  again with the same lines, and a finished folder is left as it is;
* a line repeated in a later batch merges away when the ledger or the quarantine is read.

With ``cash_flow_path`` each batch also writes the new income and expenses of the household months
it touched, and of no others. Transactions are only ever added, so of several figures for one
household month those over most transactions are the latest.

:func:`compact_ledger_sink` merges a sink with many batches into a new one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ledgerloom.functions import month_key
from ledgerloom.operators import analytics
from ledgerloom.operators import ingest as ingest_ops
from ledgerloom.operators import rules as rule_ops
from ledgerloom.schema import (
    CATEGORISED_COLUMNS,
    DEBIT_CREDIT_LINE_SCHEMA,
    DEFAULT_WINDOW,
    HOUSEHOLD_KEY,
    LEDGER_SCHEMA,
    SIGNED_LINE_SCHEMA,
)
from ledgerloom.session import write_once

SINK_SCHEMA = StructType(
    [
        *LEDGER_SCHEMA.fields,
        StructField("feed_position", IntegerType()),
        StructField("stream", StringType()),
        StructField("batch_id", LongType()),
        StructField("month", StringType()),
    ]
)


CASH_FLOW_SCHEMA = "household_id long, month string, transactions long, income decimal(38,2), expenses decimal(38,2)"


class LedgerAppend:
    """The per-batch work of the stream: store the rejected lines, the clean rows, then the cash flow."""

    def __init__(
        self,
        accounts: DataFrame,
        sink_path: str,
        quarantine_path: str,
        checkpoint_path: str,
        window=DEFAULT_WINDOW,
        cash_flow_path: str | None = None,
        rules: DataFrame | None = None,
    ):
        self.accounts = accounts
        self.sink_path = sink_path
        self.quarantine_path = quarantine_path
        self.checkpoint_path = checkpoint_path
        self.window = window
        self.cash_flow_path = cash_flow_path
        self.rules = rules

    def _folder(self, spark: SparkSession, batch_id: int) -> str:
        """Batch numbers start again with a new checkpoint, whose id tells them apart."""
        stream = json.loads(spark.read.text(f"{self.checkpoint_path}/metadata").first()[0])["id"]
        return f"stream={stream}/batch_id={batch_id}"

    def __call__(self, parsed: DataFrame, batch_id: int) -> None:
        folder = self._folder(parsed.sparkSession, batch_id)
        parsed = parsed.persist()
        try:
            write_once(ingest_ops.rejected_lines(parsed, self.accounts), f"{self.quarantine_path}/{folder}")
            rows = ingest_ops.ledger_from_lines(ingest_ops.clean_lines(parsed), self.accounts, self.window)
            positions = self.accounts.select(
                "account_id", F.when(F.col("layout") == "signed", 0).otherwise(1).alias("feed_position")
            )
            rows = rows.join(positions, "account_id", "left").withColumn("month", month_key("date"))
            write_once(rows, f"{self.sink_path}/{folder}", "month")
            if self.cash_flow_path:
                added = parsed.sparkSession.read.schema(SINK_SCHEMA).parquet(f"{self.sink_path}/{folder}")
                write_once(self._changed_months(added), f"{self.cash_flow_path}/{folder}")
        finally:
            parsed.unpersist()


    def _changed_months(self, added: DataFrame) -> DataFrame:
        """Income, expenses and transactions of every household month that got rows in this batch."""
        touched = added.select("household_id", "month").distinct()
        months = [row.month for row in touched.select("month").distinct().collect()]
        rows = added.sparkSession.read.schema(SINK_SCHEMA).parquet(self.sink_path).where(F.col("month").isin(months))
        # Which account's copy of a transaction is kept makes no difference to its month, amount or category.
        ledger = rows.join(touched, ["household_id", "month"], "left_semi").select("month", *HOUSEHOLD_KEY).distinct()
        ledger = ledger.withColumn("transaction_type", ingest_ops.transaction_type(F.col("amount")))
        labelled = rule_ops.categorize(ledger, rule_ops.valid_rule_list(rule_ops.validated_rules(self.rules)))
        flow = analytics.monthly_cash_flow(labelled, ["household_id"], (F.count("*").alias("transactions"),))
        return flow.select("household_id", "month", "transactions", "income", "expenses")


def start_ledger_stream(
    spark: SparkSession,
    card_source: str,
    bank_source: str,
    accounts: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    quarantine_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    window=DEFAULT_WINDOW,
    cash_flow_path: str | None = None,
    rules: DataFrame | None = None,
) -> StreamingQuery:
    """Start the stream over two landing folders of statement-line Parquet files.

    ``cash_flow_path`` takes the changed household months of every batch, with categories by
    ``rules``. Use a new folder when the rules change.

    ``available_now`` processes everything present and stops (a scheduled run);
    otherwise the query keeps running and picks up new files as they land.
    """
    card = spark.readStream.schema(SIGNED_LINE_SCHEMA)
    bank = spark.readStream.schema(DEBIT_CREDIT_LINE_SCHEMA)
    if max_files_per_trigger:
        card = card.option("maxFilesPerTrigger", max_files_per_trigger)
        bank = bank.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = ingest_ops.parse_signed_lines(card.parquet(card_source)).unionByName(
        ingest_ops.parse_debit_credit_lines(bank.parquet(bank_source))
    )
    append = LedgerAppend(accounts, sink_path, quarantine_path, checkpoint_path, window, cash_flow_path, rules)
    writer = parsed.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _merged(spark: SparkSession, sink_path: str) -> DataFrame:
    """One row per household transaction over all batches, with its feed position."""
    kept = F.min(F.struct("feed_position", "account_id", "source", "transaction_type")).alias("kept")
    rows = spark.read.schema(SINK_SCHEMA).parquet(sink_path).groupBy("month", *HOUSEHOLD_KEY).agg(kept)
    return rows.select("month", *HOUSEHOLD_KEY, "kept.*")


def read_ledger_sink(spark: SparkSession, sink_path: str, rules: DataFrame) -> DataFrame:
    """The streamed ledger as it stands, labelled with the given rule list."""
    rule_list = rule_ops.valid_rule_list(rule_ops.validated_rules(rules))
    return rule_ops.categorize(_merged(spark, sink_path), rule_list).select(*CATEGORISED_COLUMNS)


def read_cash_flow(spark: SparkSession, cash_flow_path: str) -> DataFrame:
    """Each household's latest income and expenses per month, from the months that batches changed."""
    latest = F.max_by(F.struct("income", "expenses"), "transactions").alias("latest")
    updates = spark.read.schema(CASH_FLOW_SCHEMA).parquet(cash_flow_path)
    found = updates.groupBy("household_id", "month").agg(latest).select("household_id", "month", "latest.*")
    return found.where("income is not null")  # a month with nothing but transfers has no cash flow


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Every rejected line once, however many batches delivered it."""
    return spark.read.parquet(quarantine_path).drop("stream", "batch_id").dropDuplicates(["export_file", "line_no"])


def compact_ledger_sink(spark: SparkSession, sink_path: str, new_sink_path: str) -> None:
    """Merge all batches of a stopped stream into one, in a new sink.

    Start the stream again with the same checkpoint and the new sink. The old sink stays.
    """
    write_once(_merged(spark, sink_path), f"{new_sink_path}/stream=merged/batch_id=0", "month")
