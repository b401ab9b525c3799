"""Report semantics on small hand-written tables, plus sketches against exact answers."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import analytics, approx
from ledgerloom.plans import adhoc, jobs

TXN = (
    "id long, account_id long, household_id long, date date, amount decimal(18,2), description string, "
    "transaction_type string, source string, category string, month string"
)


def _table(spark, rows):
    out = []
    for i, (hh, d, a, desc, cat) in enumerate(rows):
        amount = Decimal(a)
        out.append(
            (i + 1, hh, hh, d, amount, desc, "income" if amount > 0 else "expense", "CARD", cat, d.strftime("%Y-%m"))
        )
    return spark.createDataFrame(out, TXN)


D = datetime.date


def test_refunds_transfers_and_gaps(spark):
    table = _table(
        spark,
        [
            (1, D(2025, 1, 5), "-100.00", "GROCER", "Groceries"),
            (1, D(2025, 1, 6), "20.00", "GROCER", "Groceries"),  # refund: income, not less spend
            (1, D(2025, 1, 7), "1000.00", "PAY", "Income"),
            (1, D(2025, 2, 1), "-500.00", "XFER", "Transfer"),  # a transfer-only month
            (1, D(2025, 4, 1), "-50.00", "GROCER", "Groceries"),
            (1, D(2025, 4, 2), "-0.00", "FREE", "Groceries"),
        ],
    )
    spend = {(r["month"], r["category"]): (r["category_total"], r["pct_of_monthly_spend"]) for r in analytics.monthly_spend_by_category(table).collect()}
    assert spend[("2025-01", "Groceries")] == (Decimal("-100.00"), 100.0)
    flow = {r["month"]: (r["income"], r["expenses"]) for r in analytics.monthly_cash_flow(table).collect()}
    assert flow == {
        "2025-01": (Decimal("1020.00"), Decimal("100.00")),
        "2025-02": (Decimal("0.00"), Decimal("0.00")),
        "2025-04": (Decimal("0.00"), Decimal("50.00")),
    }
    trends = {r["month"]: (r["prev_month_expenses"], r["expense_change_pct"]) for r in analytics.month_over_month_trends(table).collect()}
    assert trends["2025-01"] == (None, None)
    assert trends["2025-02"] == (Decimal("100.00"), -100.0)
    assert trends["2025-04"] == (Decimal("0.00"), None)  # previous present month had no spend
    rates = [r["month"] for r in analytics.savings_rate(analytics.monthly_cash_flow(table)).collect()]
    assert rates == ["2025-01"]
    summary = {r["category"]: r for r in analytics.category_summary(table).collect()}
    assert summary["Groceries"]["total_amount"] == Decimal("-130.00")  # refunds are netted
    assert "Transfer" not in summary


def test_magnitude_ties_take_the_negative(spark):
    table = _table(
        spark,
        [
            (1, D(2025, 1, 1), "-5.00", "A", "Misc"),
            (1, D(2025, 1, 2), "5.00", "B", "Misc"),
            (1, D(2025, 1, 3), "-1.00", "C", "Misc"),
            (1, D(2025, 1, 4), "1.00", "D", "Misc"),
        ],
    )
    row = analytics.category_summary(table).first()
    assert (row["min_amount"], row["max_amount"]) == (Decimal("-1.00"), Decimal("-5.00"))


def test_top_merchants_never_exceed_n(spark):
    table = _table(
        spark,
        [(1, D(2025, 1, 1), "-10.00", f"SHOP {c}", "Retail") for c in "EDCBA"]
        + [(1, D(2025, 1, 1), "-99.00", "BIG", "Retail"), (1, D(2025, 1, 1), "-1.00", "X", "Uncategorized")],
    )
    top = [(r["merchant"], r["rank"]) for r in analytics.top_merchants_by_category(table, 3).orderBy("rank").collect()]
    assert top == [("BIG", 1), ("SHOP A", 2), ("SHOP B", 3)]


def test_households_never_see_each_other(spark):
    table = _table(
        spark,
        [
            (1, D(2025, 1, 1), "-10.00", "A", "Misc"),
            (2, D(2025, 2, 1), "-30.00", "A", "Misc"),
            (1, D(2025, 3, 1), "-20.00", "A", "Misc"),
        ],
    )
    trend = {(r["household_id"], r["month"]): r["prev_month_expenses"] for r in analytics.month_over_month_trends(table, ["household_id"]).collect()}
    assert trend == {(1, "2025-01"): None, (1, "2025-03"): Decimal("10.00"), (2, "2025-02"): None}


def test_money_text(spark):
    from ledgerloom.functions import money_text

    df = spark.createDataFrame([(-1234.5,), (74588.83,), (-0.004,), (0.005,)], "x double")
    assert [r[0] for r in df.select(money_text("x", from_double=True)).collect()] == [
        "$-1,234.50",
        "$74,588.83",
        "$0.00",
        "$0.01",
    ]
    big = spark.createDataFrame([(Decimal("-123456789012345678.91"),), (Decimal("0.00"),)], "x decimal(38,2)")
    assert [r[0] for r in big.select(money_text("x")).collect()] == ["$-123,456,789,012,345,678.91", "$0.00"]


def test_sketches_are_close_to_exact(spark, small):
    table = jobs.published_table(spark, small)
    expenses = table.where((F.col("transaction_type") == "expense") & F.col("description").isNotNull())
    exact = {r["month"]: r["n"] for r in expenses.groupBy("month").agg(F.countDistinct("description").alias("n")).collect()}
    for r in approx.approx_distinct_merchants_by_month(table).collect():
        assert abs(r["estimated_merchants"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]
    households = {r["month"]: r["n"] for r in table.groupBy("month").agg(F.countDistinct("household_id").alias("n")).collect()}
    for r in approx.approx_active_households_by_month(table).collect():
        assert abs(r["estimated_households"] - households[r["month"]]) <= 0.05 * households[r["month"]]
    spends = {}
    for r in analytics.spend_scope(table).select("category", F.abs("amount").cast("double").alias("s")).collect():
        spends.setdefault(r["category"], []).append(r["s"])
    for r in approx.approx_spend_quantiles_by_category(table).collect():
        values = sorted(spends[r["category"]])
        assert r["n"] == len(values)
        for f, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(f * len(values))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, "a quantile must be one of the category's spends"
            assert min(abs(p - target) for p in positions) <= 0.01 * len(values) + 1e-9


def test_adhoc_sql_returns_rows_or_error(spark, small):
    table = jobs.published_table(spark, small)
    ok = adhoc.run_sql(table, "SELECT count(*) AS n FROM transactions WHERE amount < :limit", {"limit": 0})
    assert ok.first()["n"] > 0
    bad = adhoc.run_sql(table, "SELECT nope FROM transactions")
    assert bad.columns == ["error"] and bad.count() == 1


def test_suggestions_are_learned_from_examples_stored_once(spark, small):
    accuracy = jobs.suggestion_holdout_accuracy(spark, small)
    assert accuracy.inputFiles() and not set(accuracy.inputFiles()) & set(jobs.published_table(spark, small).inputFiles())


def test_suggestions_pass_holdout(spark, small):
    suggestions = jobs.suggest_categories(spark, small)
    holdout = jobs.suggestion_holdout_accuracy(spark, small).first()
    assert holdout["held_out"] > 0 and holdout["accuracy"] >= 0.8
    rows = suggestions.collect()
    assert rows and all(0.0 <= r["confidence"] <= 1.0 for r in rows)
    uncategorised = (
        jobs.categorize_ledger(spark, small)
        .where((F.col("category") == "Uncategorized") & F.col("description").isNotNull())
        .select("description")
        .distinct()
        .count()
    )
    assert len(rows) == uncategorised


def test_a_month_of_zero_spend_has_no_share(spark):
    table = _table(
        spark,
        [
            (1, D(2025, 5, 1), "0.00", "FREE SAMPLE", "Groceries"),
            (1, D(2025, 6, 1), "-10.00", "GROCER", "Groceries"),
        ],
    )
    shares = {r["month"]: r["pct_of_monthly_spend"] for r in analytics.monthly_spend_by_category(table).collect()}
    assert shares == {"2025-05": None, "2025-06": 100.0}
