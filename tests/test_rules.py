"""Ordered rule matching and the rule-order audit."""

from __future__ import annotations

import random
import re
from decimal import Decimal

import pytest

from ledgerloom.operators import rules as rule_ops

RULE_SCHEMA = "rule_no int, pattern string, category string"
LEDGER_SCHEMA = "account_id long, household_id long, date date, amount decimal(18,2), description string, transaction_type string, source string"


@pytest.fixture
def rules(spark):
    rows = [
        (1, "pho", "Utilities"),  # lower case, and earlier than the general rule
        (2, "TRANSFER", "Transfer"),
        (3, "A.C", "Odd"),  # the dot is literal
        (4, "", "Groceries"),  # blank pattern
        (5, "GYM", None),  # null category
        (6, " BAO ", "Eating Out"),  # outer spaces are part of the pattern
        (7, "HOT PLATE", "Groceries"),
        (8, "PLATE", "Dining"),
        (9, "PHO", "Repeat"),  # repeated pattern, can never win
    ]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def _ledger(spark, descriptions_and_amounts):
    import datetime

    rows = [
        (1, 1, datetime.date(2025, 1, 1), Decimal(a), d, "income" if Decimal(a) > 0 else "expense", "CARD")
        for d, a in descriptions_and_amounts
    ]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_validation_flags_blank_rules(spark, rules):
    validated = {r["priority"]: (r["valid"], r["reason"], r["match_text"]) for r in rule_ops.validated_rules(rules).collect()}
    assert validated[1] == (True, None, "PHO")
    assert validated[4] == (False, "blank_pattern", "")
    assert validated[5] == (False, "blank_category", "GYM")
    assert validated[6] == (True, None, " BAO ")


@pytest.mark.parametrize("more", [0, 5000])
def test_earliest_rule_wins(spark, rules, more):
    rule_list = rule_ops.valid_rule_list(rule_ops.validated_rules(rules))
    rule_list += [rule_ops.Rule(100 + i, f"NOWHERE {i}", "Other") for i in range(more)]
    ledger = _ledger(
        spark,
        [
            ("TRANSFER TO PHONE", "-10.00"),  # PHO (1) beats TRANSFER (2)
            ("INCOMING TRANSFER", "50.00"),  # a positive transfer is still Transfer
            ("ABC STORE", "-1.00"),  # no wildcard
            ("A.C STORE", "-1.00"),
            ("THE HOT PLATE", "-1.00"),  # HOT PLATE is longer but later than nothing; it is rule 7 < 8
            ("NOODLE BAO SHOP", "-1.00"),
            ("BAO", "-1.00"),  # no surrounding spaces
            (None, "-1.00"),  # null description takes the default
            (None, "2.00"),
            ("GYM", "-1.00"),  # the rule with a null category is ignored
        ],
    )
    got = [(r["description"], r["category"]) for r in rule_ops.categorize(ledger, rule_list).collect()]
    assert got == [
        ("TRANSFER TO PHONE", "Utilities"),
        ("INCOMING TRANSFER", "Transfer"),
        ("ABC STORE", "Uncategorized"),
        ("A.C STORE", "Odd"),
        ("THE HOT PLATE", "Groceries"),
        ("NOODLE BAO SHOP", "Eating Out"),
        ("BAO", "Uncategorized"),
        (None, "Uncategorized"),
        (None, "Income"),
        ("GYM", "Uncategorized"),
    ]


def test_index_finds_every_rule_that_a_text_contains(spark):
    drawn = random.Random(7)
    texts = ["".join(drawn.choice("AB É😀") for _ in range(drawn.randint(1, 6))) for _ in range(400)]
    rule_list = [rule_ops.Rule(i, text, f"C{i}") for i, text in enumerate(texts)]
    descriptions = ["", *("".join(drawn.choice("AB É😀") for _ in range(drawn.randint(1, 12))) for _ in range(200))]
    ledger = spark.createDataFrame([(d,) for d in descriptions], "description string")
    found = ledger.select("description", rule_ops.matching_rules(ledger["description"], rule_list).alias("places"))
    for row in found.collect():
        assert row["places"] == [i for i, text in enumerate(texts) if text in row["description"]]


def test_conflicts_name_winner_and_losers_of_other_categories(spark, rules):
    rule_list = rule_ops.valid_rule_list(rule_ops.validated_rules(rules))
    ledger = _ledger(
        spark, [("TRANSFER TO PHONE", "-10.00"), ("TRANSFER TO PHONE", "4.00"), ("PHO TRANSFER", "-1.00"), ("PLATE", "-1.00")]
    )
    found = {tuple(r)[:2]: tuple(r)[2:] for r in rule_ops.rule_conflicts(ledger, rule_list).collect()}
    assert found == {
        (1, 2): ("pho", "Utilities", "TRANSFER", "Transfer", 3, Decimal("15.00"), 2, "PHO TRANSFER"),
        (1, 9): ("pho", "Utilities", "PHO", "Repeat", 3, Decimal("15.00"), 2, "PHO TRANSFER"),
    }


def test_rule_hit_counts_law(spark, rules):
    rule_list = rule_ops.valid_rule_list(rule_ops.validated_rules(rules))
    ledger = _ledger(
        spark,
        [("TRANSFER TO PHONE", "-1.00"), ("PHO KING", "-1.00"), ("HOT PLATE", "-1.00"), ("X", "-1.00")],
    )
    hits = {r["rule_no"]: (r["matched"], r["won"], r["shadowed"]) for r in rule_ops.rule_hit_counts(ledger, rule_list).collect()}
    assert hits[1] == (2, 2, 0)
    assert hits[2] == (1, 0, 1)
    assert hits[7] == (1, 1, 0)
    assert hits[8] == (1, 0, 1)
    assert hits[9] == (2, 0, 2)
    assert set(hits) == {1, 2, 3, 6, 7, 8, 9}
    categorised = rule_ops.categorize(ledger, rule_list).collect()
    defaults = sum(1 for r in categorised if r["category"] in ("Uncategorized", "Income"))
    assert sum(w for _, w, _ in hits.values()) == len(categorised) - defaults


def test_short_lists_are_tested_in_turn_with_the_same_result(spark, rules, monkeypatch):
    listed = rule_ops.valid_rule_list(rule_ops.validated_rules(rules))
    texts = spark.createDataFrame([(t,) for t in ("PHO HOT PLATE", "A.C TRANSFER", "ABC", "", None)], "description string")

    def found():
        text = texts.description
        category, places = rule_ops.matched_category(text, listed), rule_ops.matching_rules(text, listed)
        return texts.select("description", category.alias("category"), places.alias("places")).collect()

    in_turn = found()
    monkeypatch.setattr(rule_ops, "SHORT_LIST", 0)
    assert in_turn == found()


def test_the_code_of_ninety_rules_can_be_compiled(spark):
    # The JVM only interprets methods of more than 8,000 bytes, which takes several times as long.
    rules = [rule_ops.Rule(i, f"SHOP {i}", "Groceries") for i in range(90)]
    ledger = spark.range(5).selectExpr("concat('SHOP ', id) as description", "-1.00 as amount", "nullif(id, 3) as account_id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = rule_ops.categorize(ledger.repartition(2), rules)._jdf.queryExecution().executedPlan()
        code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(plan)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:\s*(\d+)", code)]
    assert sizes and max(sizes) < 8000
