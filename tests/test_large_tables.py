"""How the plans treat large tables: what they move, and what a task holds in memory."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from ledgerloom.operators import ingest
from ledgerloom.operators import rules as rule_ops
from ledgerloom.schema import SIGNED_LINE_SCHEMA


def plan(rows) -> str:
    """The optimised plan, its last step first."""
    return rows._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def lines(spark):
    """Made-up card lines of one account: numbers on both sides of 64, one line delivered twice."""
    exported = datetime.datetime(2025, 3, 3)
    numbers = [("a.csv", 1), ("a.csv", 63), ("a.csv", 64), ("a.csv", 64), ("a.csv", 200), ("b.csv", 1)]
    rows = [(file, number, 1, exported, "2/3/2025", "-4.00", "TEA") for file, number in numbers]
    found = [dict(zip(("export_file", "line_no", "account_id", "exported_at", "date", "amount", "description"), r)) for r in rows]
    return ingest.parse_signed_lines(spark.createDataFrame(found, SIGNED_LINE_SCHEMA))


@pytest.fixture
def accounts(spark):
    return spark.createDataFrame([(1, 7, "CARD")], "account_id long, household_id long, source string")


def test_file_report_counts_line_numbers_without_moving_lines(lines):
    report = ingest.export_file_report(lines, "CARD")
    found = {r.export_file: (r.lines_read, r.repeated_lines, r.new_transactions) for r in report.collect()}
    assert found == {"a.csv": (5, 1, 1), "b.csv": (1, 0, 0)}
    # The numbers are stored with the files; only the comparison of transactions is left in the plan.
    assert "count(distinct" not in plan(report) and "min(struct" not in plan(report)


def test_equal_lines_are_brought_together_before_they_are_compared(lines, accounts):
    ledger = ingest.ledger_from_lines(ingest.clean_lines(lines), accounts)
    assert ledger.count() == 1
    # Comparing them before the shuffle would keep all lines of a file split in memory.
    assert "RepartitionByExpression" in plan(ledger).split("Aggregate", 1)[1]


def test_only_repeated_lines_are_counted(lines, accounts):
    collapsed = ingest.collapsed_transactions(lines, accounts)
    assert [(r.occurrences, r.dropped) for r in collapsed.collect()] == [(4, 3)]
    assert "count(distinct" not in plan(collapsed)


def test_rules_are_matched_once_per_distinct_text(spark):
    ledger = spark.createDataFrame([("TEA SHOP",)] * 3 + [("SHOP",), (None,)], "description string")
    rules = [rule_ops.Rule(1, "TEA", "Dining", "TEA"), rule_ops.Rule(2, "SHOP", "Retail", "SHOP")]
    counts = rule_ops.rule_hit_counts(ledger, rules)
    assert sorted((r.rule_no, r.matched, r.won, r.shadowed) for r in counts.collect()) == [(1, 3, 3, 0), (2, 4, 1, 3)]
    assert "Aggregate [description" in plan(counts).split("Generate", 1)[1]


def test_audit_compares_lines_after_the_shuffle(lines, accounts):
    audit = ingest.ingest_audit(lines, accounts)
    assert [(r.lines_read, r.duplicates_removed, r.loaded) for r in audit.collect()] == [(6, 5, 1)]
    assert "RepartitionByExpression" in plan(audit)
