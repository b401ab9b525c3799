"""The fixed analysis report over the published table.

:func:`report_facts` reads the table once and adds it up at three levels. The report is a set
of small DataFrames, one per section, all built on these sums:

* ``recent_category_shares`` - category shares of the three latest months with spend;
* ``recent_trends`` - the six latest months of the month-over-month series;
* ``recent_savings`` - the six latest months of the savings-rate series;
* ``average_savings_rate`` - the mean of the rounded monthly rates;
* ``top_merchants`` - the three biggest-spend merchants per category;
* ``category_summary`` - all-time figures per category.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import money_text, percent_text, to_money_sum
from ledgerloom.operators import analytics


# The order in which each section reads, as (column, descending); every section is small
# (months, categories), so numbering it in one window is cheap.
SECTION_ORDER = {
    "recent_category_shares": [("position", False)],
    "recent_trends": [("month", True)],
    "recent_savings": [("month", True)],
    "average_savings_rate": [("months", False)],
    "top_merchants": [("category", False), ("rank", False)],
    "category_summary": [("position", False)],
}


MERCHANT_CHARACTERS = 35


def _line_number(section: str, rows: DataFrame) -> Column:
    keys = SECTION_ORDER.get(section, [(rows.columns[0], False)])
    order = [F.desc(c) if descending else F.asc(c) for c, descending in keys]
    return F.row_number().over(Window.orderBy(*order)).cast("bigint")


_MONTHS, _MERCHANTS, _CATEGORIES = 0b0001, 0b1000, 0b1011


def report_facts(transactions: DataFrame) -> DataFrame:
    """Sums of the table by month, by merchant and by category, from one pass over it.

    ``level`` tells them apart. Store the result before building the sections from it.
    """
    month, merchant = ["month", "category", "transaction_type"], ["category", "transaction_type", "description"]
    amount = F.col("amount")
    return transactions.groupingSets(
        [month, merchant, ["category"]], "month", "category", "transaction_type", "description"
    ).agg(
        F.grouping_id().alias("level"),
        F.count(F.lit(1)).alias("rows"),
        to_money_sum(F.sum(amount)).alias("amount"),
        *analytics.smallest_and_largest(amount, amount),
    )


def report_sections(facts: DataFrame, top_merchants: int = 3) -> dict[str, DataFrame]:
    """Each report section as its own DataFrame, from :func:`report_facts`."""
    months, merchants, categories = (facts.where(F.col("level") == n) for n in (_MONTHS, _MERCHANTS, _CATEGORIES))
    cash_flow = analytics.monthly_cash_flow(months)
    trends = analytics.month_over_month(cash_flow)
    rates = analytics.savings_rate(cash_flow)
    return {
        "recent_category_shares": analytics.latest_months_breakdown(analytics.monthly_spend_by_category(months), 3),
        "recent_trends": analytics.latest_months(trends, 6),
        "recent_savings": analytics.latest_months(rates, 6),
        "average_savings_rate": analytics.average_savings_rate(rates),
        "top_merchants": analytics.top_merchants_by_category(merchants, top_merchants, summed=True),
        "category_summary": analytics.category_summary(categories, summed=True),
    }


def report_lines(sections: dict[str, DataFrame]) -> DataFrame:
    """The report as readable text: one row per line, with the text of its cells."""
    text = {
        "spend": (
            "recent_category_shares",
            ["month", "category", money_text("category_total"), percent_text("pct_of_monthly_spend")],
        ),
        "trends": (
            "recent_trends",
            [
                "month",
                money_text("total_expenses"),
                money_text("total_income"),
                percent_text("expense_change_pct", signed=True),
                money_text("net_savings"),
            ],
        ),
        "average": ("average_savings_rate", [percent_text("avg_savings_rate_pct")]),
        "savings": (
            "recent_savings",
            [
                "month",
                money_text("income"),
                money_text("expenses"),
                money_text("savings"),
                percent_text("savings_rate_pct"),
            ],
        ),
        "merchants": (
            "top_merchants",
            [
                "category",
                F.substring("merchant", 1, MERCHANT_CHARACTERS),
                F.concat(F.col("transaction_count").cast("string"), F.lit("x")),
                money_text("total_amount"),
            ],
        ),
        "summary": (
            "category_summary",
            [
                "category",
                F.col("transaction_count").cast("string"),
                money_text("total_amount"),
                money_text("avg_amount", from_double=True),
            ],
        ),
    }
    frames = []
    for section, (name, cells) in text.items():
        rows = sections[name]
        if section == "average":
            rows = rows.where(F.col("months") > 0)
        frames.append(
            rows.select(
                F.lit(section).alias("section"),
                _line_number(name, rows).alias("position"),
                F.array(*cells).alias("cells"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def report_as_rows(sections: dict[str, DataFrame]) -> DataFrame:
    """All sections in one frame: section name, line number in reading order, row as JSON."""
    frames = []
    for name, df in sections.items():
        frames.append(
            df.select(
                F.lit(name).alias("section"),
                _line_number(name, df).alias("row_no"),
                F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)
