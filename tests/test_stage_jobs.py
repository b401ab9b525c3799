"""Standalone stage jobs and the ledger and rule files they read and write."""

from __future__ import annotations

import os

import pytest

from ledgerloom.plans import jobs, stage_jobs, stages
from ledgerloom.sources import read_accounts, read_bank_lines, read_card_lines, read_rules
from ledgerloom.sources.ledger_files import (
    load_optional_ledgers,
    scan_ledger_csv,
    scan_rules_csv,
    write_ledger_csv,
)


def test_stage_jobs_chain_to_the_categorised_ledger(spark, small, scratch):
    accounts = read_accounts(spark, small)
    card = stage_jobs.ingest_job(read_card_lines(spark, small), accounts, "signed", f"{scratch}/card", f"{scratch}/q1")
    bank = stage_jobs.ingest_job(read_bank_lines(spark, small), accounts, "debit_credit", f"{scratch}/bank", f"{scratch}/q2")
    audit = card.figures["audit"].first()
    assert audit["loaded"] == card.output.count()
    combined = stage_jobs.combine_job(spark, [f"{scratch}/card", f"{scratch}/bank"], f"{scratch}/combined")
    removed = combined.figures["duplicates"].first()
    assert removed["combined_rows"] == combined.output.count() == stages.combined_ledger(spark, small).count()
    assert removed["duplicates_removed"] == card.output.count() + bank.output.count() - removed["combined_rows"]
    dates = [r["date"] for r in combined.output.select("date").collect()]
    assert dates == sorted(dates)  # written oldest first
    categorised = stage_jobs.categorize_job(combined.output, read_rules(spark, small), f"{scratch}/categorised")
    assert sorted(categorised.output.collect()) == sorted(stages.categorised_ledger(spark, small).collect())
    assert categorised.figures["invalid_rules"].count() == 3


def test_missing_feed_is_empty_but_no_rows_is_an_error(spark, small, scratch):
    stages.card_ledger(spark, small).write.parquet(f"{scratch}/card")
    ledgers = load_optional_ledgers(spark, [f"{scratch}/card", f"{scratch}/absent"])
    assert ledgers[1].count() == 0 and ledgers[0].count() > 0
    with pytest.raises(ValueError):
        load_optional_ledgers(spark, [f"{scratch}/absent", f"{scratch}/also-absent"])


def test_ledger_csv_round_trip(spark, small, scratch):
    ledger = stages.bank_ledger(spark, small)
    write_ledger_csv(ledger, f"{scratch}/ledger")
    assert sorted(scan_ledger_csv(spark, f"{scratch}/ledger").collect()) == sorted(ledger.collect())


def test_rules_csv_keeps_file_order(spark, scratch):
    os.makedirs(f"{scratch}/rules")
    # A made-up rule file: the order of lines is the priority.
    with open(f"{scratch}/rules/rules.csv", "w", encoding="utf-8") as handle:
        handle.write('pattern,category\nZEBRA,Zoo\nAPPLE,Fruit\n"COMMA, INSIDE",Odd\nMANGO,Fruit\n')
    rules = [(r["rule_no"], r["pattern"]) for r in scan_rules_csv(spark, f"{scratch}/rules").orderBy("rule_no").collect()]
    assert rules == [(1, "ZEBRA"), (2, "APPLE"), (3, "COMMA, INSIDE"), (4, "MANGO")]


def test_strict_mode_fails_before_writing(spark, small, scratch):
    from ledgerloom.plans.publish import PublishError

    accounts = read_accounts(spark, small)
    with pytest.raises(PublishError):
        stage_jobs.ingest_job(read_card_lines(spark, small), accounts, "signed", f"{scratch}/card", strict=True)
    assert not os.path.exists(f"{scratch}/card")


def test_report_has_every_section_in_reading_order(spark, small):
    import json

    from ledgerloom.plans import jobs

    rows = jobs.analysis_report(spark, small).collect()
    sections = {r["section"] for r in rows}
    assert sections == {
        "recent_category_shares",
        "recent_trends",
        "recent_savings",
        "average_savings_rate",
        "top_merchants",
        "category_summary",
    }
    trends = sorted((r["row_no"], json.loads(r["row"])["month"]) for r in rows if r["section"] == "recent_trends")
    assert [m for _, m in trends] == sorted((m for _, m in trends), reverse=True)
    merchants = [json.loads(r["row"]) for r in rows if r["section"] == "top_merchants"]
    assert max(m["rank"] for m in merchants) <= 3


def test_staged_copies_follow_the_source_tables(spark, small, scratch):
    card, accounts = read_card_lines(spark, small), read_accounts(spark, small)
    accounts.write.parquet(f"{scratch}/bank_accounts.parquet")
    card.limit(50).write.parquet(f"{scratch}/card_statement_lines.parquet")
    before = jobs.staged_card_ledger(spark, scratch).count()
    card.write.mode("overwrite").parquet(f"{scratch}/card_statement_lines.parquet")
    assert jobs.staged_card_ledger(spark, scratch).count() == stages.card_ledger(spark, small).count() > before


def test_stage_queries_store_their_figures(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "new_work_dir", lambda spark, purpose: f"{scratch}/{purpose}")
    ledger = jobs.ingest_signed_statements(spark, small)
    stored = f"{scratch}/card-ingest"
    audit = spark.read.parquet(f"{stored}/audit").first()
    assert audit["loaded"] == ledger.count()
    assert spark.read.parquet(f"{stored}/rejected").count() == audit["rejected"]
    assert spark.read.parquet(f"{stored}/profile").count() == 1
