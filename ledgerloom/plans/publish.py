"""Publishing the ``transactions`` table and the whole batch job.

Publishing is validate, write, reconcile:

1. number the rows densely in ledger order (date, source, description with nulls first,
   amount, account);
2. refuse to go on if a required column is null - the previous table is untouched;
3. write all months anew, next to the live ones (:mod:`ledgerloom.sources.month_table`);
4. read them back and require the same row count and the exact same amount sum;
5. switch to them in one step. :func:`load_report` then tells what was loaded per category.
"""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerloom.functions import month_key, to_money_sum
from ledgerloom.operators.ids import assign_dense_ids
from ledgerloom.operators import combine as combine_ops
from ledgerloom.operators import ingest as ingest_ops
from ledgerloom.operators import quality
from ledgerloom.operators import rules as rule_ops
from ledgerloom.sources import month_table, read_accounts, read_bank_lines, read_card_lines, read_rules
from ledgerloom.schema import DEFAULT_WINDOW, LEDGER_SCHEMA, TRANSACTIONS_COLUMNS
from ledgerloom.session import new_work_dir, temporary_work
from ledgerloom.sources.statements_csv import scan_debit_credit_csv, scan_signed_csv

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ["date", "amount", "transaction_type", "source"]

TRANSACTIONS_SCHEMA = StructType(
    [StructField("id", LongType())]
    + list(LEDGER_SCHEMA.fields)
    + [StructField("category", StringType()), StructField("month", StringType())]
)


class PublishError(RuntimeError):
    """A load was refused before writing or failed its reconciliation."""


def ledger_order():
    """The order ids follow: date, source, description (nulls first), amount, account."""
    return [
        F.asc("date"),
        F.asc("source"),
        F.asc_nulls_first("description"),
        F.asc("amount"),
        F.asc("account_id"),
    ]


def with_ids(ledger: DataFrame) -> DataFrame:
    """The ledger with its dense ``id`` in ledger order and the ``month`` key."""
    return assign_dense_ids(ledger, ledger_order()).withColumn("month", month_key("date"))


def open_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The published table at ``table_path``; an error if there is none."""
    version = month_table.latest_version(spark, table_path)
    if not version.number:
        raise month_table.TableError(f"no table was published at {table_path}")
    return month_table.read_version(spark, table_path, version, TRANSACTIONS_SCHEMA).select(*TRANSACTIONS_COLUMNS)


def load_report(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows and amount per category of the live table, as counted when its months were written."""
    months = month_table.latest_version(spark, table_path).months.values()
    rows = [(c, n, Decimal(amount)) for month in months for c, (n, amount) in month["categories"].items()]
    listed = spark.createDataFrame(rows, "category string, rows long, amount decimal(38,2)")
    return listed.groupBy("category").agg(
        F.sum("rows").alias("transactions"), to_money_sum(F.sum("amount")).alias("total_amount")
    )


def publish_transactions(ledger: DataFrame, table_path: str, rules: list[rule_ops.Rule] | None = None) -> DataFrame:
    """Replace the table at ``table_path`` with ``ledger`` plus ids and month.

    With ``rules`` the rows get their category here, after they are numbered: the sort
    behind the ids reads its input twice, and rules need matching only once.

    Returns the published table as read back. Raises :class:`PublishError` - leaving
    the previous table in place - when a required column is null, and after the write
    when the table does not reconcile with its input.
    """
    rows = with_ids(ledger)  # checkpointed: the checks and the write see one result
    if rules is not None:
        rows = rule_ops.categorize(rows, rules)
    return replace_table(rows, table_path, checked_totals(rows))


def checked_totals(rows: DataFrame) -> tuple:
    """Row count and amount sum of what is to be published; an error on a required null."""
    checks = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        to_money_sum(F.sum("amount")).alias("amount_sum"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in REQUIRED_COLUMNS],
    ).first()
    bad = {c: checks[f"null_{c}"] for c in REQUIRED_COLUMNS if checks[f"null_{c}"]}
    if bad:
        raise PublishError(f"refusing to publish: null values in required columns {bad}")
    return checks["rows"], checks["amount_sum"] or 0


def replace_table(
    rows: DataFrame, table_path: str, expected: tuple, months: list[str] | None = None
) -> DataFrame:
    """Write new months of the table, reconcile them with ``expected`` and switch to them.

    With ``months`` only these are replaced, and ``rows`` holds nothing else; otherwise the whole
    table is. ``rows`` may read the live table: it stays as it is.
    """
    spark = rows.sparkSession
    before = month_table.latest_version(spark, table_path)
    added = month_table.add_months(rows.select(*TRANSACTIONS_COLUMNS), table_path)
    counts = [count for month in added.values() for count in month["categories"].values()]
    written = sum(n for n, _ in counts), sum(Decimal(amount) for _, amount in counts)
    if written != expected:
        raise PublishError(f"reconciliation failed: wrote (rows, sum) {written}, expected {expected}")
    kept = {} if months is None else {m: entry for m, entry in before.months.items() if m not in months}
    month_table.make_live(spark, table_path, before, kept | added)
    log.info("published %s rows in %s months to %s", written[0], len(added), table_path)
    return open_table(spark, table_path)


def build_ledger_from_frames(
    card_lines: DataFrame,
    bank_lines: DataFrame,
    accounts: DataFrame,
    rules: DataFrame,
    table_path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    window=DEFAULT_WINDOW,
    files_path: str | None = None,
) -> DataFrame:
    """Raw statement lines to the published table at ``table_path``.

    Stages run in order and the first failure stops the job with the previous table in
    place: quarantine (or, in strict mode, failure on any rejected line), ingest of both
    feeds, combine, categorise, publish with validation and reconciliation. Each line is
    parsed once. ``files_path`` takes the number of lines read per export file.
    """
    spark = card_lines.sparkSession
    with temporary_work(spark):
        work = new_work_dir(spark, "parsed-lines")
        card = ingest_ops.store_lines(ingest_ops.parse_signed_lines(card_lines), f"{work}/card")
        bank = ingest_ops.store_lines(ingest_ops.parse_debit_credit_lines(bank_lines), f"{work}/bank")
        if files_path:
            per_file = ingest_ops.lines_per_file(card).unionByName(ingest_ops.lines_per_file(bank))
            per_file.write.mode("overwrite").parquet(files_path)
        return _build_from_parsed(card, bank, accounts, rules, table_path, quarantine_path, strict, window)


def _build_from_parsed(
    card_parsed: DataFrame,
    bank_parsed: DataFrame,
    accounts: DataFrame,
    rules: DataFrame,
    table_path: str,
    quarantine_path: str | None,
    strict: bool,
    window,
) -> DataFrame:
    if strict:
        rejected = ingest_ops.count_rejections(card_parsed) + ingest_ops.count_rejections(bank_parsed)
        if rejected:
            raise PublishError(f"strict mode: {rejected} statement lines could not be parsed")
    elif quarantine_path:
        quarantine = ingest_ops.rejected_lines(card_parsed, accounts).unionByName(
            ingest_ops.rejected_lines(bank_parsed, accounts)
        )
        quarantine.write.mode("overwrite").parquet(quarantine_path)

    card = ingest_ops.ledger_from_lines(ingest_ops.clean_lines(card_parsed), accounts, window)
    bank = ingest_ops.ledger_from_lines(ingest_ops.clean_lines(bank_parsed), accounts, window)
    combined = combine_ops.combine_ledgers(card, bank)
    rule_list = rule_ops.valid_rule_list(rule_ops.validated_rules(rules))
    return publish_transactions(combined, table_path, rule_list)


def build_ledger(
    spark: SparkSession,
    root: str,
    table_path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    window=DEFAULT_WINDOW,
) -> DataFrame:
    """:func:`build_ledger_from_frames` over the statement tables of a dataset root."""
    return build_ledger_from_frames(
        read_card_lines(spark, root),
        read_bank_lines(spark, root),
        read_accounts(spark, root),
        read_rules(spark, root),
        table_path,
        quarantine_path=quarantine_path,
        strict=strict,
        window=window,
    )


def build_ledger_from_files(
    spark: SparkSession,
    card_files: str,
    bank_files: str,
    accounts: DataFrame,
    rules: DataFrame,
    table_path: str,
    quarantine_path: str | None = None,
    files_path: str | None = None,
    strict: bool = False,
    window=DEFAULT_WINDOW,
) -> DataFrame:
    """:func:`build_ledger_from_frames` over the banks' own CSV files.

    Files lie in ``account_id=<id>`` folders under ``card_files`` (headerless) and ``bank_files``
    (with a header). Their order and names don't matter, nor the column order of a bank file,
    and a file that was delivered twice changes nothing.
    """
    return build_ledger_from_frames(
        scan_signed_csv(spark, card_files),
        scan_debit_credit_csv(spark, bank_files),
        accounts,
        rules,
        table_path,
        quarantine_path,
        strict,
        window,
        files_path,
    )


def reconcile_load(input_ledger: DataFrame, table: DataFrame) -> DataFrame:
    """Row count and amount sum of a load's input against the published table."""
    return quality.reconcile(input_ledger, table)
