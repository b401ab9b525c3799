"""Ordered substring rules: validation, categorisation and the rule-order audit.

The rule list is configuration, not data: it does not grow with the ledger. Its valid
rules are read once on the driver and become constants of one column expression. It runs in
the JVM and never shuffles the ledger. The rules of a short list are tested one after another.
In a longer one, each rule is listed under a short sequence of its characters, and a description
is compared only with the rules listed under its own sequences, so the work per row does not
grow with the list.

Patterns are literal and upper-cased but not trimmed; there are no wildcards and no word
boundaries. A null description matches nothing.
"""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import is_blank
from ledgerloom.schema import INCOME, UNCATEGORIZED

#: Length of the character sequences that lead from a description to its rules.
SEQUENCE = 3

#: Up to this many rules are tested in turn, which is faster than looking them up.
SHORT_LIST = 200


@dataclass(frozen=True)
class Rule:
    priority: int
    match_text: str
    category: str
    pattern: str | None = None


def validated_rules(rules: DataFrame) -> DataFrame:
    """Every rule with its priority, match text and whether it can be used.

    ``match_text`` is the pattern upper-cased with full Unicode mapping and not trimmed.
    A rule whose pattern or category is null, empty or only white space is invalid,
    with ``reason`` ``blank_pattern`` (checked first) or ``blank_category``.
    """
    pattern_blank = is_blank(F.col("pattern"))
    category_blank = is_blank(F.col("category"))
    return rules.select(
        F.col("rule_no").cast("int").alias("priority"),
        F.col("pattern"),
        F.upper(F.col("pattern")).alias("match_text"),
        F.col("category"),
        (~pattern_blank & ~category_blank).alias("valid"),
        F.when(pattern_blank, F.lit("blank_pattern"))
        .when(category_blank, F.lit("blank_category"))
        .alias("reason"),
    )


def valid_rule_list(validated: DataFrame) -> list[Rule]:
    """The usable rules in priority order, read onto the driver."""
    usable = validated.where(F.col("valid")).select("priority", "match_text", "category", "pattern")
    rules = [Rule(int(r["priority"]), r["match_text"], r["category"], r["pattern"]) for r in usable.collect()]
    return sorted(rules, key=lambda r: r.priority)


def _constant(values: list, kind: str) -> Column:
    """A constant of many elements, read once from one text when the query is planned."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def _index(texts: list[str], slots: int) -> list[list[int]]:
    """The places of ``texts`` by the hash slot of one sequence of characters in each.

    Of its sequences, a text is listed under the one that the fewest texts share, so that
    texts with a common beginning do not crowd one slot.
    """
    sequences = [{t[i : i + SEQUENCE] for i in range(max(1, len(t) - SEQUENCE + 1))} for t in texts]
    shared = Counter(s for found in sequences for s in found)
    listed: list[list[int]] = [[] for _ in range(slots)]
    for place, found in enumerate(sequences):
        rarest = min(found, key=lambda s: (shared[s], s))
        listed[crc32(rarest.encode()) % slots].append(place)
    return listed


def _candidates(description: Column, texts: list[str]) -> Column:
    """Places of the rules that share their listed sequence with ``description``; some repeat."""
    slots = 4 * len(texts)
    index = _constant(_index(texts, slots), "array<array<int>>")

    def met(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(description) - size + 1)
        found = F.transform(starts, lambda i: F.get(index, (F.crc32(F.substring(description, i, size)) % slots).cast("int")))
        return F.when(F.length(description) >= size, F.flatten(found)).otherwise(F.array().cast("array<int>"))

    return F.concat(*[met(size) for size in sorted({min(len(t), SEQUENCE) for t in texts})])


def _matches(description: Column, rules: list[Rule]) -> Column:
    texts = [r.match_text for r in rules]
    known = _constant(texts, "array<string>")
    return F.filter(_candidates(description, texts), lambda place: description.contains(F.get(known, place)))


def matching_rules(description: Column, rules: list[Rule]) -> Column:
    """Places in ``rules`` of all whose match text occurs in ``description``, earliest first."""
    if not rules:
        return F.array().cast("array<int>")
    if len(rules) <= SHORT_LIST:
        tests = [F.when(description.contains(r.match_text), F.lit(place)) for place, r in enumerate(rules)]
        return F.array_compact(F.array(*tests))
    return F.array_sort(F.array_distinct(_matches(description, rules)))


def matched_category(description: Column, rules: list[Rule]) -> Column:
    """Category of the earliest rule whose match text occurs in ``description``, else null."""
    if not rules:
        return F.lit(None).cast("string")
    if len(rules) <= SHORT_LIST:
        tests = F
        for r in rules:
            tests = tests.when(description.contains(r.match_text), F.lit(r.category))
        return tests
    return F.get(_constant([r.category for r in rules], "array<string>"), F.array_min(_matches(description, rules)))


def default_category(amount: Column) -> Column:
    """Label for rows no rule matches: ``Income`` above zero, else ``Uncategorized``."""
    return F.when(amount > 0, F.lit(INCOME)).otherwise(F.lit(UNCATEGORIZED))


def _never_null() -> Column:
    """Text to test rules on: an empty one matches nothing, as null does.

    Without tests for null, the code of a usual rule list stays small enough for the JVM to compile.
    """
    return F.coalesce("description", F.lit(""))


def categorize(ledger: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``category``: the earliest matching rule's label, or the default label.

    Rules apply whatever the amount's sign, so an incoming transfer is ``Transfer`` and
    not income. One output row per input row, other columns unchanged.
    """
    category = F.coalesce(matched_category(F.col("rule_text"), rules), default_category(F.col("amount")))
    return ledger.withColumn("rule_text", _never_null()).withColumn("category", category).drop("rule_text")


def rule_hit_counts(ledger: DataFrame, rules: list[Rule]) -> DataFrame:
    """For each valid rule: rows it matches, rows it categorises, and the difference.

    Rows are counted per description first, so rules are matched once per distinct text.
    """
    texts = ledger.groupBy("description").agg(F.count(F.lit(1)).alias("rows"))
    hits = texts.select("rows", F.posexplode(matching_rules(F.col("description"), rules)).alias("nth", "place"))
    counts = hits.groupBy("place").agg(
        F.sum("rows").alias("matched"), F.sum(F.when(F.col("nth") == 0, F.col("rows"))).alias("won")
    )
    listed = ledger.sparkSession.createDataFrame(
        [(i, r.priority, r.pattern, r.category) for i, r in enumerate(rules)],
        "place int, rule_no int, pattern string, category string",
    )
    matched, won = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("matched", "won"))
    return listed.join(counts, "place", "left").select(
        "rule_no", "pattern", "category", matched.alias("matched"), won.alias("won"), (matched - won).alias("shadowed")
    )


def rule_conflicts(ledger: DataFrame, rules: list[Rule]) -> DataFrame:
    """Which rule takes rows from which later rule of another category, and how much that moves.

    Finds general rules placed before specific ones. Rows are summed per description first, so
    rules are matched once per distinct text. A text that several later rules match counts for
    each of them.
    """
    place, loser = F.col("places")[0], F.col("loser")

    def of(value, at: Column, kind: str) -> Column:
        return F.get(_constant([value(r) for r in rules], f"array<{kind}>"), at)

    def category(at: Column) -> Column:
        return of(lambda r: r.category, at, "string")

    texts = ledger.groupBy("description").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.abs("amount")).alias("spent"))
    met = texts.withColumn("places", matching_rules(F.col("description"), rules)).where(F.size("places") > 1)
    pairs = met.select("description", "rows", "spent", place.alias("winner"), F.explode("places").alias("loser"))
    winner = F.col("winner")
    totals = (
        pairs.where(category(winner) != category(loser))
        .groupBy("winner", "loser")
        .agg(
            F.sum("rows").cast("bigint").alias("ledger_rows"),
            F.sum("spent").cast("decimal(38,2)").alias("amount"),
            F.count(F.lit(1)).alias("descriptions"),
            F.min("description").alias("example"),
        )
    )
    return totals.select(
        of(lambda r: r.priority, winner, "int").alias("winner_rule_no"),
        of(lambda r: r.priority, loser, "int").alias("loser_rule_no"),
        of(lambda r: r.pattern, winner, "string").alias("winner_pattern"),
        category(winner).alias("winner_category"),
        of(lambda r: r.pattern, loser, "string").alias("loser_pattern"),
        category(loser).alias("loser_category"),
        "ledger_rows",
        "amount",
        "descriptions",
        "example",
    )
