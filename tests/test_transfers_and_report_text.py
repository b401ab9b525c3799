"""Transfer legs against a brute-force pairing; the report's text against written-out lines."""

from __future__ import annotations

import datetime
from decimal import Decimal

from ledgerloom.functions import percent_text
from ledgerloom.operators.transfers import match_transfers, transfer_follow_up
from ledgerloom.plans import jobs, publish, report

# Made-up legs: (id, household, account, day of January, amount).
LEGS = [
    (1, 1, 10, 1, "-50.00"),
    (2, 1, 10, 1, "50.00"),  # same account as the out leg
    (3, 1, 11, 4, "50.00"),  # last day in reach of 1
    (4, 1, 11, 5, "50.00"),
    (5, 1, 10, 8, "-50.00"),  # takes 4, three days earlier
    (6, 1, 12, 12, "-50.00"),  # nothing left in reach
    (7, 2, 20, 1, "50.00"),  # another household
    (8, 1, 11, 1, "50.01"),  # another amount
    (9, 1, 11, 2, "0.00"),
    (10, None, 30, 3, "-7.00"),
    (11, None, 31, 3, "7.00"),
]


def _table(spark, legs):
    rows = [
        (number, account, household, datetime.date(2025, 1, day), Decimal(amount), "MOVED", "expense", "bank",
         "Transfer", "2025-01")
        for number, household, account, day, amount in legs
    ]
    return spark.createDataFrame(rows, publish.TRANSACTIONS_SCHEMA)


def test_transfer_legs_pair_in_order(spark):
    found = {(r["out_id"], r["in_id"], r["status"]) for r in match_transfers(_table(spark, LEGS)).collect()}
    assert found == {
        (1, 3, "paired"), (5, 4, "paired"), (6, None, "out_only"), (10, 11, "paired"),
        (None, 2, "in_only"), (None, 7, "in_only"), (None, 8, "in_only"),
    }


def test_follow_up_sums_legs_without_a_partner(spark):
    found = {tuple(r) for r in transfer_follow_up(match_transfers(_table(spark, LEGS))).collect()}
    assert found == {
        (1, "2025-01", 1, Decimal("50.00"), 2, Decimal("100.01"), Decimal("-50.01")),
        (2, "2025-01", 0, Decimal("0.00"), 1, Decimal("50.00"), Decimal("-50.00")),
    }


def test_transfer_legs_match_brute_force(spark, small):
    table = jobs.published_table(spark, small)
    legs = [r for r in table.where("category = 'Transfer' and amount != 0").collect()]
    want, taken = set(), set()
    for out in sorted((r for r in legs if r["amount"] < 0), key=lambda r: (r["date"], r["id"])):
        partners = [
            r for r in legs
            if r["amount"] == -out["amount"] and r["household_id"] == out["household_id"] and r["id"] not in taken
            and r["account_id"] != out["account_id"] and abs((r["date"] - out["date"]).days) <= 3
        ]
        partner = min(partners, key=lambda r: (r["date"], r["id"]), default=None)
        taken.add(partner and partner["id"])
        want.add((out["id"], partner and partner["id"]))
    want |= {(None, r["id"]) for r in legs if r["amount"] > 0 and r["id"] not in taken}
    got = [(r["out_id"], r["in_id"]) for r in match_transfers(table).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_percentages_read_as_text(spark):
    values = spark.createDataFrame([(3.0,), (-1.45,), (-0.04,), (None,)], "pct double")
    rows = values.select(percent_text("pct"), percent_text("pct", signed=True)).collect()
    assert [tuple(r) for r in rows] == [("3.0%", "+3.0%"), ("-1.5%", "-1.5%"), ("0.0%", "+0.0%"), ("N/A", "N/A")]


def test_report_reads_as_text(spark):
    # Made-up bookings of two months.
    rows = [
        (1, 1, 1, datetime.date(2025, 1, 2), Decimal("-1200.00"), "A SHOP WITH A NAME OF OVER 35 CHARACTERS", "expense",
         "bank", "Groceries", "2025-01"),
        (2, 1, 1, datetime.date(2025, 2, 2), Decimal("-600.00"), None, "expense", "bank", "Groceries", "2025-02"),
        (3, 1, 1, datetime.date(2025, 2, 3), Decimal("2400.00"), "PAY", "income", "bank", "Income", "2025-02"),
    ]
    table = spark.createDataFrame(rows, publish.TRANSACTIONS_SCHEMA)
    lines = report.report_lines(report.report_sections(report.report_facts(table))).collect()
    assert {(r["section"], r["position"]): r["cells"] for r in lines} == {
        ("spend", 1): ["2025-02", "Groceries", "$-600.00", "100.0%"],
        ("spend", 2): ["2025-01", "Groceries", "$-1,200.00", "100.0%"],
        ("trends", 1): ["2025-02", "$600.00", "$2,400.00", "-50.0%", "$1,800.00"],
        ("trends", 2): ["2025-01", "$1,200.00", "$0.00", "N/A", "$-1,200.00"],
        ("average", 1): ["75.0%"],
        ("savings", 1): ["2025-02", "$2,400.00", "$600.00", "$1,800.00", "75.0%"],
        ("merchants", 1): ["Groceries", "A SHOP WITH A NAME OF OVER 35 CHARA", "1x", "$-1,200.00"],
        ("merchants", 2): ["Groceries", None, "1x", "$-600.00"],
        ("summary", 1): ["Groceries", "2", "$-1,800.00", "$-900.00"],
        ("summary", 2): ["Income", "1", "$2,400.00", "$2,400.00"],
    }
