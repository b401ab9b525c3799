"""Ingest of raw statement lines into clean, per-account de-duplicated ledgers.

Both export layouts are first brought to one *parsed line* shape:

``export_file, line_no, account_id, exported_at, raw_date, raw_amount, raw_credit,
date, amount, description, blank_date, reason``

``reason`` is ``bad_date`` or ``bad_amount`` for a line that cannot be parsed and
null otherwise. From there the same three steps serve every feed:

* :func:`rejected_lines` - the quarantine of unparseable lines;
* :func:`clean_lines` - lines with a parsed date and amount;
* :func:`ledger_from_lines` - the reporting window, one row per
  ``(account_id, date, amount, description)`` and the account's household and feed.

Everything is narrow column work except the de-duplication, a single hash aggregate
whose map-side combine collapses repeated deliveries of a line before the shuffle, so
even a file delivered thousands of times moves once per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import (
    is_blank,
    normalize_description,
    parse_amount,
    parse_day_first_date,
)
from ledgerloom.operators.ids import assign_dense_ids
from ledgerloom.schema import ACCOUNT_KEY, AMOUNT, DEFAULT_WINDOW, LEDGER_COLUMNS

BAD_DATE = "bad_date"
BAD_AMOUNT = "bad_amount"

PARSED_COLUMNS = [
    "export_file",
    "line_no",
    "account_id",
    "exported_at",
    "raw_date",
    "raw_amount",
    "raw_credit",
    "date",
    "amount",
    "description",
    "blank_date",
    "reason",
]


def _with_reason(parsed: DataFrame) -> DataFrame:
    """Add ``blank_date`` and ``reason``. They read the parsed columns, so no text is parsed twice."""
    flagged = parsed.withColumn("blank_date", F.col("date").isNull() & is_blank(F.col("raw_date")))
    bad_date = F.col("date").isNull() & ~F.col("blank_date")
    return flagged.withColumn("reason", F.when(bad_date, F.lit(BAD_DATE)).when(F.col("amount").isNull(), F.lit(BAD_AMOUNT)))


def parse_signed_lines(lines: DataFrame) -> DataFrame:
    """Parse lines of the signed-amount layout (``date, amount, description``).

    A line is rejected for a non-blank date that is not a real ``d/m/yyyy`` date, or
    else for an amount that is null, empty or malformed. Other lines with a blank date
    are flagged ``blank_date`` and later dropped.
    """
    parsed = lines.select(
        "export_file",
        "line_no",
        "account_id",
        "exported_at",
        F.col("date").alias("raw_date"),
        F.col("amount").alias("raw_amount"),
        F.lit(None).cast("string").alias("raw_credit"),
        parse_day_first_date("date").alias("date"),
        parse_amount("amount").alias("amount"),
        normalize_description("description").alias("description"),
    )
    return _with_reason(parsed).select(*PARSED_COLUMNS)


def parse_debit_credit_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse lines of the debit/credit layout; ``keep`` names raw columns to carry along.

    The amount is the credit when one is present, else the debit (already negative),
    else 0; a credit wins even over a debit on the same line. A present but malformed
    debit or credit rejects the line, whichever of the two would have been used.
    """
    parsed = lines.select(
        "export_file",
        "line_no",
        "account_id",
        "exported_at",
        F.col("transaction_date").alias("raw_date"),
        F.col("debit").alias("raw_amount"),
        F.col("credit").alias("raw_credit"),
        parse_day_first_date("transaction_date").alias("date"),
        parse_amount("debit").alias("parsed_debit"),
        parse_amount("credit").alias("parsed_credit"),
        normalize_description("narration").alias("description"),
        *keep,
    )
    debit_ok = F.col("parsed_debit").isNotNull() | is_blank(F.col("raw_amount"))
    credit_ok = F.col("parsed_credit").isNotNull() | is_blank(F.col("raw_credit"))
    amount = F.coalesce("parsed_credit", "parsed_debit", F.lit(0).cast(AMOUNT))
    parsed = parsed.withColumn("amount", F.when(debit_ok & credit_ok, amount))
    return _with_reason(parsed).select(*PARSED_COLUMNS, *keep)


def without_raw_text(parsed: DataFrame) -> DataFrame:
    """Parsed lines to be stored: only rejected ones keep their raw text."""
    rejected = F.col("reason").isNotNull()
    return parsed.withColumns({c: F.when(rejected, F.col(c)) for c in ("raw_date", "raw_amount", "raw_credit")})


def store_lines(parsed: DataFrame, path: str) -> DataFrame:
    """Write parsed lines to ``path`` and read them back, so that text is parsed once.

    Ledger, quarantine, audit and file report all start from these lines.
    """
    without_raw_text(parsed).write.parquet(path)
    return parsed.sparkSession.read.parquet(path)


def lines_per_file(parsed: DataFrame) -> DataFrame:
    """Lines read and lines rejected of every export file, repeated deliveries included."""
    return parsed.groupBy("account_id", "export_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    )


def rejected_lines(parsed: DataFrame, accounts: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected ``(export_file, line_no)`` with its reason.

    Repeated deliveries of a line are copies, so they collapse to one row. A line without a
    number is a row of its own. The ``source`` is the
    feed name of the line's account.
    """
    rejected = parsed.where(F.col("reason").isNotNull())
    numbered = rejected.where(F.col("line_no").isNotNull()).dropDuplicates(["export_file", "line_no"])
    rejected = numbered.unionByName(rejected.where(F.col("line_no").isNull()))
    return rejected.join(accounts.select("account_id", "source"), "account_id", "left").select(
        "source",
        "export_file",
        "line_no",
        "account_id",
        "raw_date",
        "raw_amount",
        "raw_credit",
        "reason",
    )


def clean_lines(parsed: DataFrame) -> DataFrame:
    """Lines that parsed and carry a date: the candidates for the ledger.

    A line is kept exactly when its parsed date and amount are both present: a rejected
    line lacks one of them and a blank-dated line lacks the date. Testing the parsed
    values keeps the filter Catalyst pushes towards the scan free of the rejection logic.
    """
    return parsed.where(F.col("date").isNotNull() & F.col("amount").isNotNull())


def _equal_together(lines: DataFrame) -> DataFrame:
    """The transaction of every line, equal ones in the same task."""
    return lines.select(*ACCOUNT_KEY).repartition(*ACCOUNT_KEY)


def in_window(date: Column, window: tuple[str, str]) -> Column:
    start, end = window
    return date.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def transaction_type(amount: Column) -> Column:
    """``income`` for amounts above zero, else ``expense``; zero is an expense."""
    return F.when(amount > 0, F.lit("income")).otherwise(F.lit("expense"))


def ledger_from_lines(
    clean: DataFrame,
    accounts: DataFrame,
    window: tuple[str, str] | None = DEFAULT_WINDOW,
) -> DataFrame:
    """One ledger row per distinct ``(account_id, date, amount, description)``.

    Nulls compare equal, so overlapping exports, repeated deliveries and re-issued
    history all collapse. Identical real purchases on one day collapse too; that is
    the ledger's definition of a transaction. ``window`` keeps dates inside an
    inclusive range; ``None`` keeps every date.
    """
    rows = clean if window is None else clean.where(in_window(F.col("date"), window))
    distinct = _equal_together(rows).distinct()
    return distinct.join(
        accounts.select("account_id", "household_id", "source"), "account_id", "left"
    ).select(
        *[
            transaction_type(F.col("amount")).alias(c) if c == "transaction_type" else F.col(c)
            for c in LEDGER_COLUMNS
        ]
    )


def ingest_signed(
    lines: DataFrame, accounts: DataFrame, window: tuple[str, str] | None = DEFAULT_WINDOW
) -> DataFrame:
    """Clean card ledger from signed-amount statement lines."""
    return ledger_from_lines(clean_lines(parse_signed_lines(lines)), accounts, window)


def ingest_debit_credit(
    lines: DataFrame, accounts: DataFrame, window: tuple[str, str] | None = DEFAULT_WINDOW
) -> DataFrame:
    """Clean bank ledger from debit/credit statement lines."""
    return ledger_from_lines(clean_lines(parse_debit_credit_lines(lines)), accounts, window)


def ingest_audit(
    parsed: DataFrame,
    accounts: DataFrame,
    window: tuple[str, str] = DEFAULT_WINDOW,
) -> DataFrame:
    """Account for every line read, per feed name.

    ``lines_read = rejected + blank_date + duplicates_removed + outside_window + loaded``.
    Duplicates are counted before the window. Line counts are pre-aggregated per
    ``(account_id, export_file)`` and key counts per account before the small join to
    the accounts, so nothing line-sized meets the account table.
    """
    per_file = parsed.groupBy("account_id", "export_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason").isNull() & F.col("blank_date")).alias("blank_date"),
    )
    keys = (
        _equal_together(clean_lines(parsed))
        .groupBy(*ACCOUNT_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("inside", in_window(F.col("date"), window))
    )
    per_account_keys = keys.groupBy("account_id").agg(
        F.sum(F.col("copies") - 1).alias("duplicates_removed"),
        F.count_if(~F.col("inside")).alias("outside_window"),
        F.count_if(F.col("inside")).alias("loaded"),
    )
    source_of = accounts.select("account_id", "source")
    line_side = (
        per_file.join(source_of, "account_id", "left")
        .groupBy("source")
        .agg(
            F.countDistinct("export_file").alias("files_read"),
            F.sum("lines").alias("lines_read"),
            F.sum("rejected").alias("rejected"),
            F.sum("blank_date").alias("blank_date"),
        )
    )
    key_side = (
        per_account_keys.join(source_of, "account_id", "left")
        .groupBy("source")
        .agg(
            F.sum("duplicates_removed").alias("duplicates_removed"),
            F.sum("outside_window").alias("outside_window"),
            F.sum("loaded").alias("loaded"),
        )
    )
    joined = line_side.join(key_side, "source", "left")
    return joined.select(
        "source",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in (
                "files_read",
                "lines_read",
                "rejected",
                "blank_date",
                "duplicates_removed",
                "outside_window",
                "loaded",
            )
        ],
    )


def collapsed_transactions(
    parsed: DataFrame, accounts: DataFrame, window: tuple[str, str] = DEFAULT_WINDOW
) -> DataFrame:
    """Real, identical transactions of one day that the ledger keeps only once.

    A bank lists each transaction once per export file, so equal lines within one file are
    separate transactions, while equal lines of different files are overlap. Copies of a
    numbered line count once; lines without a number are left out, as their copies cannot
    be told apart. Only lines that follow an equal one in their file are counted; they are few.
    """
    lines = clean_lines(parsed).where(in_window(F.col("date"), window))
    within = Window.partitionBy(*ACCOUNT_KEY, "export_file").orderBy("line_no")
    numbered = lines.select(*ACCOUNT_KEY, "export_file", "line_no").withColumn("before", F.lag("line_no").over(within))
    per_file = numbered.where(F.col("line_no") != F.col("before")).groupBy(*ACCOUNT_KEY, "export_file").count()
    repeated = per_file.groupBy(*ACCOUNT_KEY).agg((F.max("count") + 1).alias("occurrences"))
    dropped = F.col("occurrences") - 1
    return repeated.join(accounts.select("account_id", "household_id", "source"), "account_id", "left").select(
        *ACCOUNT_KEY,
        "household_id",
        "source",
        "occurrences",
        dropped.alias("dropped"),
        (F.col("amount") * dropped).cast("decimal(38,2)").alias("dropped_amount"),
    )


def export_file_report(parsed: DataFrame, source: str) -> DataFrame:
    """What each export file of one feed delivered, to spot empty, damaged or superfluous files.

    A transaction is new in the file that was exported first (ties: by name) of those that
    hold it, so a file without new transactions only repeats others.
    """
    good = F.col("date").isNotNull() & F.col("amount").isNotNull()
    # 64 line numbers share one bit set, so a file's numbers are counted without moving its lines.
    blocks = parsed.groupBy("export_file", F.shiftright("line_no", 6).alias("block")).agg(
        F.min("exported_at").alias("exported"),
        F.count(F.lit(1)).alias("lines_read"),
        F.bit_or(F.expr("shiftleft(1L, line_no & 63)")).alias("numbers"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason").isNull() & F.col("blank_date")).alias("blank_date"),
        F.min(F.when(good, F.col("date"))).alias("first_date"),
        F.max(F.when(good, F.col("date"))).alias("last_date"),
    )
    files = blocks.groupBy("export_file").agg(
        F.min("exported").alias("exported"),
        F.coalesce(F.sum(F.bit_count("numbers")), F.lit(0)).alias("numbers"),
        *[F.sum(c).alias(c) for c in ("lines_read", "rejected", "blank_date")],
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    # The files' places in the order of export stand for their names while lines are compared.
    files = assign_dense_ids(files, [F.asc("exported"), F.asc("export_file")], "place")
    new = (
        clean_lines(parsed)
        .select(*ACCOUNT_KEY, "export_file")
        .join(files.select("export_file", "place"), "export_file")
        .groupBy(*ACCOUNT_KEY)
        .agg(F.min("place").alias("place"))
        .groupBy("place")
        .agg(F.count(F.lit(1)).alias("new_transactions"))
    )
    return files.join(new, "place", "left").select(
        F.lit(source).alias("source"),
        "export_file",
        F.to_date("exported").alias("exported_on"),
        "lines_read",
        (F.col("lines_read") - F.col("numbers")).alias("repeated_lines"),
        "rejected",
        "blank_date",
        "first_date",
        "last_date",
        F.coalesce("new_transactions", F.lit(0)).cast("bigint").alias("new_transactions"),
    )


def count_rejections(parsed: DataFrame) -> int:
    """Number of rejected lines; an action, used by strict mode before anything is written."""
    return parsed.where(F.col("reason").isNotNull()).count()
