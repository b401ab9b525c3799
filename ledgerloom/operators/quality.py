"""Profiles, coverage and reconciliation figures of the ledger stages.

Each report is a single aggregate (sometimes over a tiny pre-aggregate), so it reads
its input once and shuffles at most one row per group per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import to_money_sum
from ledgerloom.schema import TRANSFER, UNCATEGORIZED


def _zero():
    return F.lit(0).cast("decimal(38,2)")


def _profile_aggregates():
    income = F.col("transaction_type") == "income"
    expense = F.col("transaction_type") == "expense"
    return [
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("total_count"),
        F.count_if(income).cast("bigint").alias("income_count"),
        F.count_if(expense).cast("bigint").alias("expense_count"),
        F.coalesce(to_money_sum(F.sum(F.when(income, F.col("amount")))), _zero()).alias("income_sum"),
        F.coalesce(to_money_sum(F.sum(F.when(expense, F.col("amount")))), _zero()).alias("expense_sum"),
        F.coalesce(to_money_sum(F.sum("amount")), _zero()).alias("net_amount"),
    ]


def ledger_profile(ledger: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Date range, income and expense counts and sums, and net amount; transfers included."""
    if by:
        return ledger.groupBy(*by).agg(*_profile_aggregates())
    return ledger.agg(*_profile_aggregates())


def stage_profiles(stages: dict[str, DataFrame]) -> DataFrame:
    """One :func:`ledger_profile` row per named stage."""
    rows = [ledger_profile(df).select(F.lit(name).alias("stage"), "*") for name, df in stages.items()]
    return reduce(lambda a, b: a.unionByName(b), rows)


def source_breakdown(ledger: DataFrame) -> DataFrame:
    """Rows and net amount per source, plus a total row whose source is null."""
    rolled = ledger.rollup("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        F.coalesce(to_money_sum(F.sum("amount")), _zero()).alias("net_amount"),
        F.grouping_id().alias("_total"),
    )
    return rolled.select(
        F.when(F.col("_total") == 0, F.col("source")).alias("source"),
        "transaction_count",
        "net_amount",
    )


def category_coverage(categorised: DataFrame) -> DataFrame:
    """How many rows got a real category; ``Income`` defaults count as categorised."""
    uncategorised = F.col("category") == UNCATEGORIZED
    totals = categorised.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(F.coalesce(~uncategorised, F.lit(True))).cast("bigint").alias("categorized"),
        F.count_if(F.coalesce(uncategorised, F.lit(False))).cast("bigint").alias("uncategorized"),
    )
    share = lambda c: F.when(F.col("total") > 0, F.col(c).cast("double") * 100.0 / F.col("total"))
    return totals.select(
        "total",
        "categorized",
        "uncategorized",
        share("categorized").alias("categorized_pct"),
        share("uncategorized").alias("uncategorized_pct"),
    )


def coverage_by_source(categorised: DataFrame) -> DataFrame:
    """Categorisation coverage per source feed."""
    uncategorised = F.col("category") == UNCATEGORIZED
    per_source = categorised.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(F.coalesce(~uncategorised, F.lit(True))).cast("bigint").alias("categorized"),
    )
    return per_source.select(
        "source",
        "total",
        "categorized",
        (F.col("categorized").cast("double") * 100.0 / F.col("total")).alias("categorized_pct"),
    )


def uncategorized_by_source(transactions: DataFrame) -> DataFrame:
    """Per feed and month: all rows, uncategorised rows and what was spent on them.

    Shows which bank's text needs new rules. Months without uncategorised rows show zeros.
    """
    uncategorised = F.col("category") == UNCATEGORIZED
    spent = F.when(uncategorised & (F.col("transaction_type") == "expense"), F.abs("amount"))
    return transactions.groupBy("source", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_if(uncategorised).cast("bigint").alias("uncategorized_rows"),
        F.coalesce(to_money_sum(F.sum(spent)), _zero()).alias("uncategorized_spend"),
    )


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Rejected lines per feed, export file and reason, with the file's first rejected line.

    The first line is that with the lowest number, whatever its reason, so all rows of a
    file show the same one.
    """
    first_columns = ["line_no", "reason", "raw_date", "raw_amount", "raw_credit"]
    per_reason = rejected.groupBy("source", "export_file", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rejected_lines"), F.min(F.struct(*first_columns)).alias("first")
    )
    of_file = F.min("first").over(Window.partitionBy("source", "export_file"))
    return per_reason.withColumn("first", of_file).select(
        "source",
        "export_file",
        "reason",
        "rejected_lines",
        *[F.col(f"first.{c}").alias(f"first_{c}") for c in first_columns],
    )


def _category_measures(df: DataFrame) -> DataFrame:
    return df.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        to_money_sum(F.sum("amount")).alias("total_amount"),
    )


def _numbered(df: DataFrame, *order) -> DataFrame:
    # Per-category results are bounded by the number of categories, so one ordered
    # window over them is cheap.
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), *df.columns)


def category_counts(categorised: DataFrame) -> DataFrame:
    """Rows and signed sum per category, most frequent first, transfers included."""
    measures = _category_measures(categorised)
    return _numbered(measures, F.desc("transaction_count"), F.asc("category"))


def category_totals(transactions: DataFrame) -> DataFrame:
    """Rows and signed sum per category, most negative total first, transfers included."""
    measures = _category_measures(transactions)
    return _numbered(measures, F.asc("total_amount"), F.asc("category"))


def totals_excluding_transfers(categorised: DataFrame) -> DataFrame:
    """Income, expense (zero or negative) and net, without ``Transfer`` rows."""
    kept = categorised.where(F.coalesce(F.col("category") != TRANSFER, F.lit(True)))
    income = F.coalesce(
        to_money_sum(F.sum(F.when(F.col("transaction_type") == "income", F.col("amount")))), _zero()
    )
    expense = F.coalesce(
        to_money_sum(F.sum(F.when(F.col("transaction_type") == "expense", F.col("amount")))), _zero()
    )
    sums = kept.agg(income.alias("income"), expense.alias("expense"))
    return sums.select("income", "expense", to_money_sum(F.col("income") + F.col("expense")).alias("net"))


def top_uncategorized(categorised: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent uncategorised descriptions, ties by description.

    The per-description aggregate combines map-side; the top ``n`` is then taken per
    task and merged, never sorting all descriptions in one place.
    """
    rows = categorised.where((F.col("category") == UNCATEGORIZED) & F.col("description").isNotNull())
    per_description = rows.groupBy("description").agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        to_money_sum(F.sum("amount")).alias("total_amount"),
    )
    top = per_description.orderBy(F.desc("transaction_count"), F.asc("description")).limit(n)
    return _numbered(top, F.desc("transaction_count"), F.asc("description")).withColumnRenamed(
        "position", "rank"
    ).select("rank", "description", "transaction_count", "total_amount")


def reconcile(input_ledger: DataFrame, table: DataFrame) -> DataFrame:
    """Row counts and amount sums of a load's input and the written table, and a verdict."""
    sides = input_ledger.select(F.lit(True).alias("_input"), "amount").unionByName(
        table.select(F.lit(False).alias("_input"), "amount")
    )
    is_input = F.col("_input")
    both = sides.agg(
        F.count_if(is_input).cast("bigint").alias("input_count"),
        F.count_if(~is_input).cast("bigint").alias("table_count"),
        F.coalesce(to_money_sum(F.sum(F.when(is_input, F.col("amount")))), _zero()).alias("input_sum"),
        F.coalesce(to_money_sum(F.sum(F.when(~is_input, F.col("amount")))), _zero()).alias("table_sum"),
    )
    passed = (F.col("input_count") == F.col("table_count")) & (
        F.abs(F.col("input_sum") - F.col("table_sum")) < F.lit(0.01)
    )
    return both.select("input_count", "table_count", "input_sum", "table_sum", passed.alias("passed"))
