"""What is left behind when something goes wrong."""

from __future__ import annotations

import datetime
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans import adhoc, publish, report
from ledgerloom.sources import month_table

LEDGER = (
    "date date, amount decimal(18,2), description string, source string, category string, "
    "household_id long, account_id long, transaction_type string"
)


def ledger(spark, amounts):
    day = datetime.date(2025, 3, 1)
    return spark.createDataFrame(
        [(day, Decimal(a), f"SHOP {i}", "KESTREL", "Food", 1, 1, "expense") for i, a in enumerate(amounts)], LEDGER
    )


def test_a_failed_write_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/transactions"
    publish.publish_transactions(ledger(spark, ["-1.00", "-2.00"]), path)
    before = sorted(publish.open_table(spark, path).collect())
    broken = ledger(spark, ["-5.00"]).withColumn("category", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        publish.publish_transactions(broken, path)
    assert sorted(publish.open_table(spark, path).collect()) == before


def test_a_table_that_does_not_reconcile_never_goes_live(spark, scratch, monkeypatch):
    path = f"{scratch}/transactions"
    publish.publish_transactions(ledger(spark, ["-1.00", "-2.00"]), path)
    real = month_table.add_months
    monkeypatch.setattr(month_table, "add_months", lambda rows, path: real(rows.limit(0), path))
    with pytest.raises(publish.PublishError, match="reconciliation"):
        publish.publish_transactions(ledger(spark, ["-5.00"]), path)
    assert sorted(r.amount for r in publish.open_table(spark, path).collect()) == [Decimal("-2.00"), Decimal("-1.00")]


def test_readers_always_find_a_complete_table(spark, scratch, monkeypatch):
    """A job is stopped at each of its steps; the old table stays, also for a reader that has it open."""
    path = f"{scratch}/transactions"
    with pytest.raises(month_table.TableError):
        publish.open_table(spark, path)
    opened = publish.publish_transactions(ledger(spark, ["-1.00", "-2.00"]), path)
    before = sorted(opened.collect())

    def stop(*_):
        raise RuntimeError("stopped")

    class NoRename:
        """The file system of the table, which fails when the version file is to get its name."""

        def __init__(self, files):
            self.files = files

        def __getattr__(self, name):
            return stop if name == "rename" else getattr(self.files, name)

    real = month_table._file_system
    steps = [
        (publish, "checked_totals", stop),
        (month_table, "add_months", stop),
        (month_table, "make_live", stop),
        (month_table, "_file_system", lambda s, p: (real(s, p)[0], NoRename(real(s, p)[1]))),
    ]
    for module, name, broken in steps:
        with monkeypatch.context() as patch:
            patch.setattr(module, name, broken)
            with pytest.raises(RuntimeError, match="stopped"):
                publish.publish_transactions(ledger(spark, ["-7.00"]), path)
        assert sorted(publish.open_table(spark, path).collect()) == before
    publish.publish_transactions(ledger(spark, ["-7.00"]), path)
    assert [r.amount for r in publish.open_table(spark, path).collect()] == [Decimal("-7.00")]
    assert sorted(opened.collect()) == before


def test_two_jobs_cannot_replace_the_same_version(spark, scratch):
    path = f"{scratch}/transactions"
    publish.publish_transactions(ledger(spark, ["-1.00"]), path)
    version = month_table.latest_version(spark, path)
    month_table.make_live(spark, path, version, version.months)
    with pytest.raises(month_table.TableError):
        month_table.make_live(spark, path, version, {})
    assert publish.open_table(spark, path).count() == 1


def test_load_report_adds_up_to_the_table(spark, scratch):
    path = f"{scratch}/transactions"
    rows = ledger(spark, ["-1.00", "-2.50", "4.00"])
    later = rows.withColumns({"date": F.lit("2025-06-01").cast("date"), "category": F.lit("Other")})
    publish.publish_transactions(rows.unionByName(rows.withColumn("date", F.add_months("date", 1))).unionByName(later), path)
    found = {r.category: (r.transactions, r.total_amount) for r in publish.load_report(spark, path).collect()}
    assert found == {"Food": (6, Decimal("1.00")), "Other": (3, Decimal("0.50"))}


def test_errors_of_a_running_query_are_returned(spark):
    table = ledger(spark, ["-1.00"])
    found = adhoc.run_sql(table, "SELECT CAST(description AS INT) FROM transactions")
    assert found.columns == ["error"] and found.count() == 1
    assert adhoc.run_sql(table, "SELECT amount FROM transactions").first().amount == Decimal("-1.00")


def test_report_rows_keep_null_fields(spark):
    rows = report.report_as_rows({"one": spark.createDataFrame([(1, None)], "month int, change double")}).collect()
    assert json.loads(rows[0].row) == {"month": 1, "change": None}
