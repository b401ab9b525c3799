"""Combine, publish, maintenance and export jobs on small hand-written ledgers."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import combine
from ledgerloom.plans import publish
from ledgerloom.plans.publish import PublishError
from ledgerloom.operators.ids import assign_dense_ids

LEDGER = "account_id long, household_id long, date date, amount decimal(18,2), description string, transaction_type string, source string"
ACCOUNTS = (
    "account_id long, household_id long, source string, layout string, bsb_number string, "
    "account_number string, opened_on date, opening_balance decimal(18,2)"
)
D = datetime.date


def _rows(rows):
    return [
        (acct, hh, d, Decimal(a), desc, "income" if Decimal(a) > 0 else "expense", src)
        for acct, hh, d, a, desc, src in rows
    ]


def test_card_copy_wins_and_transfer_legs_stay(spark):
    card = spark.createDataFrame(
        _rows([(20, 1, D(2025, 1, 2), "-9.99", "SHOP", "CARD"), (21, 1, D(2025, 1, 2), "-9.99", "SHOP", "CARD")]), LEDGER
    )
    bank = spark.createDataFrame(
        _rows(
            [
                (10, 1, D(2025, 1, 2), "-9.99", "SHOP", "BANK"),  # echo of the card purchase
                (10, 1, D(2025, 1, 3), "-50.00", "XFER", "BANK"),
                (11, 1, D(2025, 1, 3), "50.00", "XFER", "BANK"),  # the other leg
                (12, 2, D(2025, 1, 2), "-9.99", "SHOP", "BANK"),  # another household
            ]
        ),
        LEDGER,
    )
    merged = {(r["household_id"], r["description"], r["amount"]): (r["account_id"], r["source"]) for r in combine.combine_ledgers(card, bank).collect()}
    assert merged == {
        (1, "SHOP", Decimal("-9.99")): (20, "CARD"),
        (1, "XFER", Decimal("-50.00")): (10, "BANK"),
        (1, "XFER", Decimal("50.00")): (11, "BANK"),
        (2, "SHOP", Decimal("-9.99")): (12, "BANK"),
    }
    dups = combine.cross_source_duplicates(card, bank).collect()
    assert [(r["rows"], r["kept_account_id"], r["dropped"]) for r in dups] == [(3, 20, 2)]


def _categorised(spark, rows):
    return spark.createDataFrame(
        [(*r, "Misc") for r in _rows(rows)], LEDGER + ", category string"
    )


def test_publish_numbers_densely_and_refuses_nulls(spark, scratch):
    path = f"{scratch}/transactions"
    rows = [
        (1, 1, D(2025, 2, 1), "-1.00", "B", "CARD"),
        (1, 1, D(2025, 1, 1), "-1.00", None, "CARD"),
        (2, 1, D(2025, 1, 1), "-1.00", "A", "BANK"),
        (1, 1, D(2025, 1, 1), "-2.00", "A", "CARD"),
    ]
    table = publish.publish_transactions(_categorised(spark, rows), path)
    got = [(r["id"], r["source"], r["description"], r["amount"], r["month"]) for r in table.orderBy("id").collect()]
    assert got == [
        (1, "BANK", "A", Decimal("-1.00"), "2025-01"),
        (2, "CARD", None, Decimal("-1.00"), "2025-01"),
        (3, "CARD", "A", Decimal("-2.00"), "2025-01"),
        (4, "CARD", "B", Decimal("-1.00"), "2025-02"),
    ]
    bad = _categorised(spark, rows).withColumn("amount", F.when(F.col("description") == "B", None).otherwise(F.col("amount")))
    with pytest.raises(PublishError):
        publish.publish_transactions(bad, path)
    assert publish.open_table(spark, path).count() == 4  # the previous table survives


def test_numbered_rows_are_stored_as_parquet(spark):
    rows = spark.createDataFrame([(3,), (1,), (2,)], "key int")
    numbered = assign_dense_ids(rows, [F.asc("key")])
    assert all(name.endswith(".parquet") for name in numbered.inputFiles()) and numbered.inputFiles()
    assert sorted(map(tuple, numbered.collect())) == [(1, 1), (2, 2), (3, 3)]


def test_rebuild_gives_identical_table(spark, small, scratch):
    first = publish.build_ledger(spark, small, f"{scratch}/a").collect()
    second = publish.build_ledger(spark, small, f"{scratch}/b").collect()
    assert sorted(first) == sorted(second)
    ids = sorted(r["id"] for r in first)
    assert ids == list(range(1, len(first) + 1))


def test_ledger_from_files_ignores_order_and_repeats(spark, scratch):
    """Made-up statement files: other column orders, a repeated file, bad and quoted fields."""
    import os

    accounts = spark.createDataFrame(
        [(1, 7, "CARD", "signed", None, "k1", None, None), (2, 7, "BANK", "debit_credit", "1", "2", None, None)], ACCOUNTS
    )
    rules = spark.createDataFrame([(1, "RENT", "Housing")], "rule_no int, pattern string, category string")
    card = '14/03/2025,"-1,234.50","SAY ""HI"", OK"\n30/02/2025,-1.00,BAD DATE\n15/03/2025,-5.00,\n15/03/2025,-5.00,""\n'
    header = ["BSB Number", "Account Number", "Transaction Date", "Narration", "Cheque Number", "Debit", "Credit", "Balance", "Transaction Type"]
    lines = [["1", "2", "14/03/2025", "weekly rent", "", "-400.0", "", "5.00", "DDB"], ["1", "2", "15/03/2025", "wages", "", "", "x", "", "SAL"]]

    def write(root, files):
        for path, text in files.items():
            os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
            with open(f"{root}/{path}", "w", encoding="utf-8") as handle:
                handle.write(text)

    def bank(order):
        return "".join(",".join(row[i] for i in order) + "\n" for row in [header, *lines])

    usual, other = list(range(9)), [6, 3, 8, 2, 0, 5, 1, 7, 4]
    write(f"{scratch}/a", {"card/account_id=1/a.csv": card, "bank/account_id=2/a.csv": bank(usual)})
    write(
        f"{scratch}/b",
        {"card/account_id=1/z.csv": card, "card/account_id=1/again.csv": card,
         "bank/account_id=2/y.csv": bank(other), "bank/account_id=2/x.csv": bank(usual)},
    )
    tables = []
    for root in (f"{scratch}/a", f"{scratch}/b"):
        paths = [f"{root}/{name}" for name in ("table", "quarantine", "files")]
        table = publish.build_ledger_from_files(spark, f"{root}/card", f"{root}/bank", accounts, rules, *paths)
        tables.append(sorted(tuple(r) for r in table.select("id", "date", "amount", F.coalesce("description", F.lit("none")), "category").collect()))
        rejected = {(r.export_file.rsplit("/", 1)[1], r.line_no, r.reason) for r in spark.read.parquet(paths[1]).collect()}
        counts = {r.export_file.rsplit("/", 1)[1]: (r.lines, r.rejected) for r in spark.read.parquet(paths[2]).where("account_id = 2").collect()}
        if root.endswith("b"):
            assert rejected == {("z.csv", 2, "bad_date"), ("again.csv", 2, "bad_date"), ("x.csv", 2, "bad_amount"), ("y.csv", 2, "bad_amount")}
            assert counts == {"x.csv": (2, 1), "y.csv": (2, 1)}
    assert tables[0] == tables[1]
    assert [row[2:] for row in tables[0]] == [
        (Decimal("-400.00"), "WEEKLY RENT", "Housing"),
        (Decimal("-1234.50"), 'SAY "HI", OK', "Uncategorized"),
        (Decimal("-5.00"), "none", "Uncategorized"),
        (Decimal("-5.00"), "", "Uncategorized"),
    ]
