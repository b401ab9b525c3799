"""Reports over a few made-up transactions, with the results worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from ledgerloom.operators import analytics, ingest, quality
from ledgerloom.plans import publish, report
from ledgerloom.schema import DEBIT_CREDIT_LINE_SCHEMA

D = datetime.date


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        ("2025-01-05", "-40.00", "GROCER", "Groceries"),
        ("2025-01-09", "-60.00", "BISTRO", "Dining"),
        ("2025-01-31", "900.00", "PAY", "Income"),
        ("2025-02-03", "-30.00", "GROCER", "Groceries"),
        ("2025-02-04", "-20.00", "GROCER", "Groceries"),
        ("2025-02-05", "-5.50", "KIOSK", "Uncategorized"),
        ("2025-02-06", "-300.00", "SAVINGS", "Transfer"),
        ("2025-02-28", "100.00", "PAY", "Income"),
    ]
    full = [
        (i, 1, 7, D.fromisoformat(d), Decimal(a), text, "income" if a[0] != "-" else "expense", "CARD", category, d[:7])
        for i, (d, a, text, category) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(full, publish.TRANSACTIONS_SCHEMA)


def plain(df, *columns):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.select(*(columns or df.columns)).collect()]


def test_pivot_has_every_month_and_zero_where_nothing_was_spent(table):
    pivot = analytics.spend_pivot(analytics.monthly_spend_by_category(table), ["Dining", "Groceries", "Travel", "Uncategorized"])
    assert pivot.columns == ["month", "Dining", "Groceries", "Travel", "Uncategorized"]
    assert sorted(plain(pivot)) == [("2025-01", 60.0, 40.0, 0.0, 0.0), ("2025-02", 0.0, 50.0, 0.0, 5.5)]


def test_preview_shows_rows_of_the_table_as_they_are(table):
    everything = {tuple(r) for r in table.collect()}
    for n, expected in ((3, 3), (100, 8)):
        rows = analytics.preview(table, n).collect()
        assert len(rows) == expected and {tuple(r) for r in rows} <= everything


def test_overview_and_latest_months(table):
    trends = analytics.month_over_month_trends(table)
    assert plain(analytics.overview_kpis(trends)) == [(2, 77.75, 500.0, 422.25)]
    assert [r.month for r in analytics.latest_months(trends, 1).collect()] == ["2025-02"]
    shares = analytics.latest_months_breakdown(analytics.monthly_spend_by_category(table), 1)
    assert sorted(plain(shares, "position", "month", "category", "category_total")) == [
        (1, "2025-02", "Groceries", -50.0), (2, "2025-02", "Uncategorized", -5.5)
    ]


def test_category_counts_and_coverage(table):
    counts = quality.category_counts(table)
    assert sorted(plain(counts, "position", "category", "transaction_count", "total_amount")) == [
        (1, "Groceries", 3, -90.0), (2, "Income", 2, 1000.0), (3, "Dining", 1, -60.0),
        (4, "Transfer", 1, -300.0), (5, "Uncategorized", 1, -5.5),
    ]
    assert plain(quality.category_coverage(table), "total", "categorized", "uncategorized", "categorized_pct") == [(8, 7, 1, 87.5)]


def test_report_reads_the_table_once(spark, table, scratch):
    table.write.parquet(f"{scratch}/table")
    facts = report.report_facts(spark.read.parquet(f"{scratch}/table"))
    assert facts._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    facts.write.parquet(f"{scratch}/facts")
    sections = report.report_sections(spark.read.parquet(f"{scratch}/facts"))
    direct = {
        "top_merchants": analytics.top_merchants_by_category(table, 3),
        "category_summary": analytics.category_summary(table),
        "recent_trends": analytics.month_over_month_trends(table),
        "recent_category_shares": analytics.monthly_spend_by_category(table),
    }
    for name, expected in direct.items():
        assert sorted(sections[name].collect()) == sorted(expected.collect()), name


@pytest.fixture(scope="module")
def bank(spark):
    """Made-up bank lines: two days, an overlap of two files, and a misprinted balance."""
    accounts = spark.createDataFrame(
        [(3, 7, "BANK", "debit_credit", Decimal("100.00"))],
        "account_id long, household_id long, source string, layout string, opening_balance decimal(18,2)",
    )
    early, late = datetime.datetime(2025, 3, 3), datetime.datetime(2025, 4, 3)
    rows = [
        ("a.csv", 1, 3, early, "2/3/2025", "TOLL", "-10.0", None, "90.00"),
        ("a.csv", 2, 3, early, "2/3/2025", "TOLL", "-10.0", None, "80.00"),
        ("b.csv", 1, 3, late, "1/4/2025", "PAY", None, "50", "131.00"),
        ("b.csv", 2, 3, late, "2/3/2025", "TOLL", "-10.0", None, "90.00"),
        ("b.csv", 3, 3, late, "x", "BAD", "-1.0", None, "0.00"),
        ("b.csv", 4, 3, late, "y", "BAD", "-1.0", None, "0.00"),
    ]
    lines = spark.createDataFrame([(*r[:4], None, None, r[4], r[5], None, *r[6:], "POS") for r in rows], DEBIT_CREDIT_LINE_SCHEMA)
    return ingest.parse_debit_credit_lines(lines, keep=("balance",)), accounts


def test_audits_of_the_same_lines(bank):
    parsed, accounts = bank
    collapsed = ingest.collapsed_transactions(parsed, accounts)
    assert plain(collapsed, "date", "occurrences", "dropped", "dropped_amount") == [(D(2025, 3, 2), 2, 1, -10.0)]
    summary = quality.quarantine_summary(ingest.rejected_lines(parsed, accounts))
    assert plain(summary, "export_file", "reason", "rejected_lines", "first_line_no") == [("b.csv", "bad_date", 2, 3)]
    files = {r.export_file: (r.lines, r.rejected) for r in ingest.lines_per_file(parsed).collect()}
    assert files == {"a.csv": (2, 0), "b.csv": (4, 2)}
    audit = ingest.ingest_audit(parsed, accounts).first()
    assert (audit.lines_read, audit.rejected, audit.duplicates_removed, audit.loaded) == (6, 2, 2, 2)
