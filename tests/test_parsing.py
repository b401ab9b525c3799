"""Parsing and normalisation of statement text, on small hand-written lines."""

from __future__ import annotations

import datetime
import time
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import normalize_description, parse_amount, parse_day_first_date
from ledgerloom.operators import ingest
from ledgerloom.schema import DEBIT_CREDIT_LINE_SCHEMA, SIGNED_LINE_SCHEMA

EXPORTED = datetime.datetime(2025, 3, 1, 9, 0)


def _values(spark, expr, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_day_first_dates(spark):
    got = _values(
        spark,
        parse_day_first_date,
        ["1/2/2025", "01/02/2025", "30/02/2025", "2025-03-07", "12-MAR-2025", "06/01/24", "", None, "1/1/02025"],
    )
    assert got == [
        datetime.date(2025, 2, 1),
        datetime.date(2025, 2, 1),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_amounts(spark):
    got = _values(
        spark,
        parse_amount,
        ["-1,234.50", "-1,250.00", "0.00", "12", "-12.3", "-12.34.5", "", None, "1e3", "-.5", "12.345"],
    )
    assert got == [
        Decimal("-1234.50"),
        Decimal("-1250.00"),
        Decimal("0.00"),
        Decimal("12.00"),
        Decimal("-12.30"),
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_descriptions_keep_inner_spacing_and_map_sharp_s(spark):
    texts = ["\tcorner  grocer  ", "straße café", "\n", None]
    got = _values(spark, normalize_description, texts)
    assert got == ["CORNER  GROCER", "STRASSE CAFÉ", "", None]


def _signed_lines(spark, rows):
    data = [("f1.csv", i + 1, 1, EXPORTED, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, SIGNED_LINE_SCHEMA)


def test_signed_lines_reject_and_drop(spark):
    lines = _signed_lines(
        spark,
        [
            ("3/7/2025", "-5.00", "a"),  # loaded
            ("30/02/2025", "-5.00", "b"),  # bad date
            ("", "oops", "c"),  # blank date but bad amount: rejected for the amount
            ("", "-5.00", "d"),  # blank date: dropped
            ("3/7/2025", None, "e"),  # missing amount
            ("3/7/2025", "0.00", "f"),  # zero is an expense
        ],
    )
    parsed = ingest.parse_signed_lines(lines)
    by_line = {r["line_no"]: (r["reason"], r["blank_date"]) for r in parsed.collect()}
    assert by_line == {
        1: (None, False),
        2: ("bad_date", False),
        3: ("bad_amount", True),
        4: (None, True),
        5: ("bad_amount", False),
        6: (None, False),
    }
    accounts = spark.createDataFrame([(1, 10, "CARD", "signed")], "account_id long, household_id long, source string, layout string")
    ledger = ingest.ledger_from_lines(ingest.clean_lines(parsed), accounts).collect()
    assert sorted((r["description"], r["transaction_type"]) for r in ledger) == [("A", "expense"), ("F", "expense")]


def test_debit_credit_amounts(spark):
    rows = [
        ("1/3/2025", "x", "-5", "7"),  # credit wins over a debit
        ("1/3/2025", "y", "-5", "0"),  # a zero credit still wins
        ("1/3/2025", "z", None, " "),  # neither: amount 0
        ("1/3/2025", "w", "-1,234.50", None),  # commas removed
        ("1/3/2025", "v", "-5.x", "7"),  # a present but bad debit rejects the line
    ]
    data = [
        ("b.csv", i + 1, 2, EXPORTED, "111-111", "001", d, n, None, debit, credit, None, "POS")
        for i, (d, n, debit, credit) in enumerate(rows)
    ]
    parsed = ingest.parse_debit_credit_lines(spark.createDataFrame(data, DEBIT_CREDIT_LINE_SCHEMA))
    got = {r["description"]: (r["amount"], r["reason"]) for r in parsed.collect()}
    assert got == {
        "X": (Decimal("7.00"), None),
        "Y": (Decimal("0.00"), None),
        "Z": (Decimal("0.00"), None),
        "W": (Decimal("-1234.50"), None),
        "V": (None, "bad_amount"),
    }


def test_window_is_inclusive(spark):
    lines = _signed_lines(
        spark,
        [(d, "-1.00", "x") for d in ["31/12/2023", "1/1/2024", "31/12/2025", "1/1/2026"]],
    )
    accounts = spark.createDataFrame([(1, 10, "CARD", "signed")], "account_id long, household_id long, source string, layout string")
    ledger = ingest.ingest_signed(lines, accounts).collect()
    assert sorted(r["date"] for r in ledger) == [datetime.date(2024, 1, 1), datetime.date(2025, 12, 31)]


def test_repeated_lines_collapse_but_opposite_signs_stay(spark):
    lines = _signed_lines(
        spark,
        [
            ("1/3/2025", "-100.00", "Shop"),
            ("1/3/2025", "-100.00", " SHOP "),  # same line in an overlapping export
            ("1/3/2025", "100.00", "SHOP"),  # the refund stays
        ],
    )
    accounts = spark.createDataFrame([(1, 10, "CARD", "signed")], "account_id long, household_id long, source string, layout string")
    ledger = ingest.ingest_signed(lines, accounts).collect()
    assert sorted(r["amount"] for r in ledger) == [Decimal("-100.00"), Decimal("100.00")]


def test_long_gaps_inside_a_description_do_not_slow_trimming(spark):
    gap = " " * 1_000_000
    row = spark.range(1).select(F.concat(F.lit("\u3000\ta"), F.lit(gap), F.lit("b\u00a0")).alias("text"))
    started = time.monotonic()
    assert row.select(normalize_description("text")).first()[0] == f"A{gap}B"
    assert time.monotonic() - started < 30
