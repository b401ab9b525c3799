"""Streaming ingest on small landing folders, and checks on the physical plans."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import combine, ingest
from ledgerloom.operators import rules as rule_ops
from ledgerloom.plans import jobs, stages
from ledgerloom.schema import DEBIT_CREDIT_LINE_SCHEMA, SIGNED_LINE_SCHEMA
from ledgerloom.session import write_once
from ledgerloom.streaming import ledger_stream
from ledgerloom.streaming.ledger_stream import (
    compact_ledger_sink,
    read_cash_flow,
    read_ledger_sink,
    read_quarantine,
    start_ledger_stream,
)

ACCOUNTS = "account_id long, household_id long, source string, layout string"
RULES = "rule_no int, pattern string, category string"
T1 = datetime.datetime(2025, 3, 1)
T2 = datetime.datetime(2025, 9, 1)


def _card(spark, rows):
    return spark.createDataFrame(
        [(f, n, 1, t, d, a, desc) for f, n, t, d, a, desc in rows], SIGNED_LINE_SCHEMA
    )


def _bank(spark, rows):
    return spark.createDataFrame(
        [(f, n, 2, t, "111-111", "9", d, desc, None, debit, credit, "1.00", "POS") for f, n, t, d, desc, debit, credit in rows],
        DEBIT_CREDIT_LINE_SCHEMA,
    )


def test_stream_restarts_and_merges_late_lines(spark, scratch):
    accounts = spark.createDataFrame([(1, 7, "CARD", "signed"), (2, 7, "BANK", "debit_credit")], ACCOUNTS)
    rules = spark.createDataFrame([(1, "GROCER", "Groceries"), (2, "PAY", "Income")], RULES)
    first_card = _card(spark, [("c1", 1, T1, "2/2/2025", "-10.00", "grocer"), ("c1", 2, T1, "bad", "-1.00", "x")])
    first_bank = _bank(spark, [("b1", 1, T1, "2/2/2025", "GROCER", "-10.0", None), ("b1", 2, T1, "3/2/2025", "PAY", None, "100")])
    # The second delivery repeats a line, echoes a card purchase late and adds an old month.
    # A bad line comes again as well.
    second_card = _card(spark, [("c1", 2, T1, "bad", "-1.00", "x"), ("c2", 1, T2, "2/2/2025", "-10.00", "GROCER"), ("c2", 2, T2, "5/1/2025", "-3.00", "GROCER")])
    second_bank = _bank(spark, [("b2", 1, T2, "5/1/2025", "GROCER", "-3", None)])
    landing = {"card": f"{scratch}/card", "bank": f"{scratch}/bank"}
    out = {k: f"{scratch}/{k}" for k in ("sink", "checkpoint", "quarantine", "compacted", "flow")}
    for card, bank in ((first_card, first_bank), (second_card, second_bank)):
        card.write.mode("append").parquet(landing["card"])
        bank.write.mode("append").parquet(landing["bank"])
        start_ledger_stream(
            spark, landing["card"], landing["bank"], accounts,
            out["sink"], out["checkpoint"], out["quarantine"], max_files_per_trigger=1,
            cash_flow_path=out["flow"], rules=rules,
        ).awaitTermination()

    all_card = first_card.unionByName(second_card)
    all_bank = first_bank.unionByName(second_bank)
    batch = rule_ops.categorize(
        combine.combine_ledgers(ingest.ingest_signed(all_card, accounts), ingest.ingest_debit_credit(all_bank, accounts)),
        rule_ops.valid_rule_list(rule_ops.validated_rules(rules)),
    )
    assert sorted(read_ledger_sink(spark, out["sink"], rules).collect()) == sorted(batch.collect())
    compact_ledger_sink(spark, out["sink"], out["compacted"])
    assert sorted(read_ledger_sink(spark, out["compacted"], rules).collect()) == sorted(batch.collect())
    flow = {(r["month"]): (r["income"], r["expenses"]) for r in read_cash_flow(spark, out["flow"]).collect()}
    assert {m: (float(i), float(e)) for m, (i, e) in flow.items()} == {"2025-01": (0.0, 3.0), "2025-02": (100.0, 10.0)}
    assert [(r["export_file"], r["line_no"]) for r in read_quarantine(spark, out["quarantine"]).collect()] == [("c1", 2)]


def test_a_late_line_updates_its_own_month_only(spark, scratch):
    accounts = spark.createDataFrame([(1, 7, "CARD", "signed")], ACCOUNTS)
    rules = spark.createDataFrame([(1, "GROCER", "Groceries")], RULES)
    _bank(spark, []).write.parquet(f"{scratch}/bank")
    updates = []
    for lines in ([("c1", 1, T1, "2/1/2025", "-10.00", "A"), ("c1", 2, T1, "2/2/2025", "-20.00", "A")], [("c2", 1, T2, "9/1/2025", "-5.00", "B")]):
        _card(spark, lines).write.mode("append").parquet(f"{scratch}/card")
        start_ledger_stream(
            spark, f"{scratch}/card", f"{scratch}/bank", accounts, f"{scratch}/sink", f"{scratch}/checkpoint",
            f"{scratch}/quarantine", cash_flow_path=f"{scratch}/flow", rules=rules,
        ).awaitTermination()
        rows = spark.read.parquet(f"{scratch}/flow").collect()
        updates.append(sorted((r.month, float(r.expenses)) for r in rows))
    assert updates == [[("2025-01", 10.0), ("2025-02", 20.0)], [("2025-01", 10.0), ("2025-01", 15.0), ("2025-02", 20.0)]]
    assert {(r.month, float(r.expenses)) for r in read_cash_flow(spark, f"{scratch}/flow").collect()} == {("2025-01", 15.0), ("2025-02", 20.0)}


def test_a_batch_stopped_between_its_writes_runs_again(spark, scratch, monkeypatch):
    accounts = spark.createDataFrame([(1, 7, "CARD", "signed")], ACCOUNTS)
    rules = spark.createDataFrame([(1, "GROCER", "Groceries")], RULES)
    lines = _card(spark, [("c1", 1, T1, "2/2/2025", "-10.00", "GROCER"), ("c1", 2, T1, "bad", "-1.00", "X")])
    lines.write.parquet(f"{scratch}/card")
    _bank(spark, []).write.parquet(f"{scratch}/bank")

    def run():
        start_ledger_stream(
            spark, f"{scratch}/card", f"{scratch}/bank", accounts,
            f"{scratch}/sink", f"{scratch}/checkpoint", f"{scratch}/quarantine",
        ).awaitTermination()

    def stopped(rows, path, *partitions):
        if "/sink/" in path:
            raise RuntimeError("stopped")
        write_once(rows, path, *partitions)

    with monkeypatch.context() as patch:
        patch.setattr(ledger_stream, "write_once", stopped)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    assert [r["description"] for r in read_ledger_sink(spark, f"{scratch}/sink", rules).collect()] == ["GROCER"]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_changed_months_are_summed_without_sorting_the_ledger(spark, scratch):
    accounts = spark.createDataFrame([(1, 7, "CARD", "signed"), (2, 7, "BANK", "debit_credit")], ACCOUNTS)
    rules = spark.createDataFrame([(1, "GROCER", "Groceries")], RULES)
    _card(spark, [("c1", 1, T1, "2/2/2025", "-10.00", "GROCER")]).write.parquet(f"{scratch}/card")
    # The bank repeats the card's purchase.
    _bank(spark, [("b1", 1, T1, "2/2/2025", "GROCER", "-10.00", None)]).write.parquet(f"{scratch}/bank")
    paths = f"{scratch}/sink", f"{scratch}/checkpoint", f"{scratch}/quarantine"
    start_ledger_stream(spark, f"{scratch}/card", f"{scratch}/bank", accounts, *paths).awaitTermination()
    append = ledger_stream.LedgerAppend(accounts, paths[0], paths[2], paths[1], rules=rules)
    changed = append._changed_months(spark.read.schema(ledger_stream.SINK_SCHEMA).parquet(paths[0]))
    assert "SortAggregate" not in _plan(changed)
    assert [(r.month, r.transactions, float(r.expenses)) for r in changed.collect()] == [("2025-02", 1, 10.0)]


def test_categorising_stays_in_the_jvm(spark, small):
    plan = _plan(stages.categorised_ledger(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_single_partition_exchanges_only_carry_partial_aggregates(spark, small):
    # A global fold may gather into one partition, but only rows already combined per task.
    for name in ("combine_ledgers", "categorize_ledger", "running_balance", "rule_hit_counts", "ingest_audit"):
        lines = _plan(getattr(jobs, name)(spark, small)).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                child = lines[i + 1]
                assert "Aggregate" in child and "partial_" in child, (name, child)


def test_results_do_not_depend_on_partitioning(spark, small):
    before = sorted(jobs.categorize_ledger(spark, small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(jobs.categorize_ledger(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_dedupe_is_idempotent(spark, small):
    ledger = stages.card_ledger(spark, small)
    again = ledger.select("account_id", "date", "amount", "description").distinct()
    assert ledger.count() == again.count()


def test_category_totals_add_up_to_month_totals(spark, small):
    spend = jobs.monthly_spend_by_category(spark, small)
    sums = spend.groupBy("month").agg(F.sum("category_total").alias("s"), F.first("month_total").alias("t"))
    assert sums.where(F.col("s") != F.col("t")).count() == 0


def test_audit_law(spark, odd):
    for r in jobs.ingest_audit(spark, odd).collect():
        assert r["lines_read"] == r["rejected"] + r["blank_date"] + r["duplicates_removed"] + r["outside_window"] + r["loaded"]


def test_a_hot_group_of_copies_collapses_before_the_shuffle(spark):
    # One line delivered 30,000 times next to 100 ordinary lines.
    hot = [("hot.csv", 1, 1, T1, "2/2/2025", "-10.00", "GROCER")] * 30_000
    cold = [(f"f{i}.csv", i, 1, T1, "3/2/2025", f"-{i}.00", "SHOP") for i in range(1, 101)]
    lines = spark.createDataFrame(hot + cold, SIGNED_LINE_SCHEMA).repartition(8)
    accounts = spark.createDataFrame([(1, 7, "CARD", "signed")], ACCOUNTS)
    ledger = ingest.ingest_signed(lines, accounts)
    assert ledger.count() == 101
    lines_of_plan = _plan(ledger).splitlines()
    for i, line in enumerate(lines_of_plan):
        if "Exchange hashpartitioning(account_id" in line:
            assert "HashAggregate" in lines_of_plan[i + 1], "copies must be combined map-side"
            break
    else:
        raise AssertionError("expected a hash exchange on the account key")


def test_reports_prune_partitions_and_columns(spark, small):
    breakdown = _plan(jobs.month_breakdown(spark, small, "2025-12"))
    assert "PartitionFilters: [isnotnull(month" in breakdown and "2025-12" in breakdown
    flow_scan = [line for line in _plan(jobs.monthly_cash_flow(spark, small)).splitlines() if "FileScan" in line]
    assert flow_scan and all("description" not in line for line in flow_scan)
