"""The batch stages as standalone jobs that write their outputs and report on them.

Each job reads its inputs, writes its result replacing the previous one and returns the
figures a data team checks after a run. Together they are the staged form of
:func:`ledgerloom.plans.publish.build_ledger`, for teams that keep each stage's output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import combine as combine_ops
from ledgerloom.operators import ingest as ingest_ops
from ledgerloom.operators import quality
from ledgerloom.operators import rules as rule_ops
from ledgerloom.plans.publish import PublishError
from ledgerloom.schema import DEFAULT_WINDOW, LEDGER_COLUMNS
from ledgerloom.session import new_work_dir, stored_copy
from ledgerloom.sources.ledger_files import load_optional_ledgers


@dataclass
class StageReport:
    """What a stage wrote, as small DataFrames ready to show or store."""

    output: DataFrame
    figures: dict[str, DataFrame]


def ingest_job(
    lines: DataFrame,
    accounts: DataFrame,
    layout: str,
    out_path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    window=DEFAULT_WINDOW,
) -> StageReport:
    """Parse one feed (``signed`` or ``debit_credit``), write its clean ledger and report.

    Rejected lines go to ``quarantine_path``; in strict mode any rejected line fails the
    job before anything is written there. The report holds the ingest audit, the lines read
    per file and the ledger profile of what was written. The lines are parsed once, into a
    work folder from which all of these are read.
    """
    parse = ingest_ops.parse_signed_lines if layout == "signed" else ingest_ops.parse_debit_credit_lines
    parsed = ingest_ops.store_lines(parse(lines), new_work_dir(lines.sparkSession, "parsed-lines"))
    if strict:
        rejected = ingest_ops.count_rejections(parsed)
        if rejected:
            raise PublishError(f"strict mode: {rejected} {layout} lines could not be parsed")
    elif quarantine_path:
        ingest_ops.rejected_lines(parsed, accounts).write.mode("overwrite").parquet(quarantine_path)
    ledger = ingest_ops.ledger_from_lines(ingest_ops.clean_lines(parsed), accounts, window)
    ledger.write.mode("overwrite").parquet(out_path)
    written = ledger.sparkSession.read.parquet(out_path)
    return StageReport(
        written,
        {
            "audit": ingest_ops.ingest_audit(parsed, accounts, window),
            "files": ingest_ops.lines_per_file(parsed),
            "profile": quality.ledger_profile(written),
        },
    )


def combine_job(spark: SparkSession, ledger_paths: list[str], out_path: str) -> StageReport:
    """Merge the feed ledgers found at ``ledger_paths`` (in preference order) and write it.

    A missing feed counts as empty, with a warning; no rows at all is an error. The
    combined ledger is written oldest date first, and the report gives rows and net
    amount per source and the rows the merge removed.
    """
    ledgers = load_optional_ledgers(spark, ledger_paths)
    combined = stored_copy(combine_ops.combine_ledgers(*ledgers))
    combined.orderBy("date", "household_id", "account_id", "amount", "description").write.mode(
        "overwrite"
    ).parquet(out_path)
    written = spark.read.parquet(out_path)
    input_rows = sum(ledger.count() for ledger in ledgers)
    removed = spark.range(1).select(
        F.lit(input_rows).alias("input_rows"),
        F.lit(written.count()).alias("combined_rows"),
        (F.lit(input_rows) - F.lit(written.count())).alias("duplicates_removed"),
    )
    return StageReport(
        written,
        {
            "sources": quality.source_breakdown(written),
            "profile": quality.ledger_profile(written),
            "duplicates": removed,
        },
    )


def categorize_job(combined: DataFrame, rules: DataFrame, out_path: str) -> StageReport:
    """Label the combined ledger with the rule list, write it and report coverage.

    The rule list is validated first; invalid rules are reported and ignored.
    """
    validated = rule_ops.validated_rules(rules)
    rule_list = rule_ops.valid_rule_list(validated)
    categorised = rule_ops.categorize(combined.select(*LEDGER_COLUMNS), rule_list)
    categorised.write.mode("overwrite").parquet(out_path)
    written = combined.sparkSession.read.parquet(out_path)
    return StageReport(
        written,
        {
            "invalid_rules": validated.where(~F.col("valid")),
            "coverage": quality.category_coverage(written),
            "coverage_by_source": quality.coverage_by_source(written),
            "category_counts": quality.category_counts(written),
            "totals_excluding_transfers": quality.totals_excluding_transfers(written),
            "top_uncategorized": quality.top_uncategorized(written),
        },
    )
