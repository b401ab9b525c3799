"""Reports over the published ``transactions`` table.

Every report takes optional ``by`` columns (for example ``["household_id"]``): with
them each figure is computed from that group's rows alone, so one function answers for
a single household or for millions. Reports aggregate first and only then rank or
window; every window runs over aggregated rows (months, categories, merchants), never
over raw transactions, and is partitioned by ``by`` when it is given.

Scopes differ on purpose:

* spend by category and merchants: ``expense`` rows without ``Transfer`` and ``Income``
  (merchants also without ``Uncategorized``), signed negative, refunds ignored;
* cash flow, trends and savings: both directions summed apart, transfers left out,
  refunds counted as income;
* category summary: both directions netted, transfers left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import money_text, percent, to_money_sum
from ledgerloom.schema import INCOME, TRANSFER, UNCATEGORIZED


def _zero():
    return F.lit(0).cast("decimal(38,2)")


def _by(by) -> list[str]:
    return list(by or [])


def _window(by: list[str]) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy()


def _not_in(column: str, values: list[str]) -> Column:
    # SQL semantics: a null category is in no scope that excludes categories.
    return ~F.col(column).isin(*values)


def spend_scope(transactions: DataFrame) -> DataFrame:
    """Expense rows whose category is neither ``Transfer`` nor ``Income``."""
    return transactions.where(
        (F.col("transaction_type") == "expense") & _not_in("category", [TRANSFER, INCOME])
    )


def monthly_spend_by_category(transactions: DataFrame, by=None) -> DataFrame:
    """Signed spend per month and category, the month's total and the category's share.

    ``position`` numbers rows by month descending, ``category_total`` ascending, then
    category. The month total is a window sum over the aggregated rows, so the table is
    scanned once.
    """
    by = _by(by)
    per_category = spend_scope(transactions).groupBy(*by, "month", "category").agg(
        to_money_sum(F.sum("amount")).alias("category_total")
    )
    ranked = per_category.withColumn(
        "position",
        F.row_number()
        .over(_window(by).orderBy(F.desc("month"), F.asc("category_total"), F.asc("category")))
        .cast("bigint"),
    )
    with_total = ranked.withColumn(
        "month_total",
        to_money_sum(F.sum("category_total").over(Window.partitionBy(*by, "month"))),
    )
    return with_total.select(
        *by,
        "position",
        "month",
        "category",
        "category_total",
        "month_total",
        percent("category_total", "month_total").alias("pct_of_monthly_spend"),
    )


def category_share_rank(spend: DataFrame) -> DataFrame:
    """Each household's categories of a month, ranked by their share of its spend.

    Takes :func:`monthly_spend_by_category` by household. The exact totals decide, not the
    rounded shares; equal totals share a rank.
    """
    rank = F.rank().over(Window.partitionBy("household_id", "month").orderBy("category_total"))
    return spend.select(
        "household_id", "month", "category", "pct_of_monthly_spend", rank.cast("bigint").alias("share_rank")
    )


def monthly_cash_flow(transactions: DataFrame, by=None, more: tuple[Column, ...] = ()) -> DataFrame:
    """Income and expenses per month as positive figures, transfers left out.

    The transfer test sits inside the sums, so a month holding only transfers still
    appears, with zeros. ``more`` are further figures to take from the same rows.
    """
    by = _by(by)
    not_transfer = F.col("category") != TRANSFER
    income = F.when((F.col("transaction_type") == "income") & not_transfer, F.col("amount"))
    expenses = F.when((F.col("transaction_type") == "expense") & not_transfer, F.abs(F.col("amount")))
    return transactions.groupBy(*by, "month").agg(
        F.coalesce(to_money_sum(F.sum(income)), _zero()).alias("income"),
        F.coalesce(to_money_sum(F.sum(expenses)), _zero()).alias("expenses"),
        *more,
    )


def month_over_month(cash_flow: DataFrame, by=None) -> DataFrame:
    """Expenses and income with the previous present month's expenses and the change.

    Gaps are not filled: the previous month is the previous row of the series.
    """
    by = _by(by)
    previous = F.lag("expenses").over(_window(by).orderBy("month"))
    with_previous = cash_flow.withColumn("prev_month_expenses", previous)
    change = percent(F.col("expenses") - F.col("prev_month_expenses"), F.col("prev_month_expenses"))
    return with_previous.select(
        *by,
        "month",
        F.col("expenses").alias("total_expenses"),
        F.col("income").alias("total_income"),
        "prev_month_expenses",
        change.alias("expense_change_pct"),
        to_money_sum(F.col("income") - F.col("expenses")).alias("net_savings"),
    )


def month_over_month_trends(transactions: DataFrame, by=None) -> DataFrame:
    """:func:`month_over_month` of :func:`monthly_cash_flow`, newest month first without ``by``."""
    by = _by(by)
    trends = month_over_month(monthly_cash_flow(transactions, by), by)
    return trends if by else trends.orderBy(F.desc("month"))


def savings_rate(cash_flow: DataFrame, by=None) -> DataFrame:
    """Per month with income: savings and savings as a share of income, newest first without ``by``."""
    by = _by(by)
    kept = cash_flow.where(F.col("income") > 0)
    savings = to_money_sum(F.col("income") - F.col("expenses"))
    rates = kept.select(
        *by,
        "month",
        "income",
        "expenses",
        savings.alias("savings"),
        percent(savings, F.col("income")).alias("savings_rate_pct"),
    )
    return rates if by else rates.orderBy(F.desc("month"))


def _transaction_count(summed: bool) -> Column:
    return (F.sum("rows") if summed else F.count(F.lit(1))).cast("bigint").alias("transaction_count")


def top_merchants_by_category(transactions: DataFrame, n: int = 5, by=None, summed: bool = False) -> DataFrame:
    """The ``n`` biggest-spend merchants per category, never more even on ties.

    ``summed`` rows stand for several transactions each, as many as their ``rows`` says. The merchant is the whole description. Spark plans the ``rank <= n`` filter as a
    group limit before the shuffle, so a category with millions of merchants sends only
    ``n`` rows per task to the final ranking.
    """
    by = _by(by)
    scope = transactions.where(
        (F.col("transaction_type") == "expense")
        & _not_in("category", [TRANSFER, INCOME, UNCATEGORIZED])
    )
    per_merchant = scope.groupBy(*by, "category", F.col("description").alias("merchant")).agg(
        _transaction_count(summed),
        to_money_sum(F.sum("amount")).alias("total_amount"),
    )
    rank = F.row_number().over(
        Window.partitionBy(*by, "category").orderBy(F.asc("total_amount"), F.asc_nulls_first("merchant"))
    )
    ranked = per_merchant.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= n)
    return ranked.select(*by, "category", "merchant", "transaction_count", "total_amount", "rank")


def _magnitude_key(amount: Column, prefer_negative_when_larger: bool) -> Column:
    """A bigint that orders amounts by magnitude with the negative one first on a tie.

    Amounts are ``decimal(18,2)``, so the magnitude in cents fits in 60 bits and one
    spare bit carries the sign preference. A plain bigint keeps the aggregate hash-based.
    """
    cents = (F.abs(amount) * 100).cast("bigint")
    if prefer_negative_when_larger:
        return cents * 2 + F.when(amount < 0, 1).otherwise(0)
    return cents * 2 + F.when(amount > 0, 1).otherwise(0)


def smallest_and_largest(smallest: Column, largest: Column) -> list[Column]:
    """``min_amount`` and ``max_amount`` by magnitude, from the candidates in two columns."""
    return [
        F.min_by(smallest, _magnitude_key(smallest, False)).alias("min_amount"),
        F.max_by(largest, _magnitude_key(largest, True)).alias("max_amount"),
    ]


def category_summary(transactions: DataFrame, by=None, numbered: bool = True, summed: bool = False) -> DataFrame:
    """All-time count, total, mean and magnitude extremes per category, transfers left out.

    ``min_amount`` has the smallest absolute value and ``max_amount`` the largest, both
    keeping their sign; the negative amount wins a tie between ``+x`` and ``-x``. ``summed`` rows
    stand for several transactions each and carry ``rows``, ``min_amount`` and ``max_amount``.
    """
    by = _by(by)
    kept = transactions.where(F.col("category") != TRANSFER)
    candidates = ("min_amount", "max_amount") if summed else ("amount", "amount")
    summary = kept.groupBy(*by, "category").agg(
        _transaction_count(summed),
        to_money_sum(F.sum("amount")).alias("total_amount"),
        *smallest_and_largest(*map(F.col, candidates)),
    )
    summary = summary.withColumn(
        "avg_amount", F.col("total_amount").cast("double") / F.col("transaction_count")
    )
    columns = [*by, "category", "transaction_count", "total_amount", "avg_amount", "min_amount", "max_amount"]
    if not numbered:
        return summary.select(*columns)
    position = F.row_number().over(_window(by).orderBy(F.asc("total_amount"), F.asc("category")))
    return summary.select(*by, position.cast("bigint").alias("position"), *columns[len(by):])


def formatted_category_summary(summary: DataFrame) -> DataFrame:
    """The category summary with money as dashboard text such as ``$-1,234.50``."""
    return summary.select(
        "position",
        "category",
        "transaction_count",
        money_text("total_amount").alias("total_amount"),
        money_text("avg_amount", from_double=True).alias("avg_amount"),
        money_text("min_amount").alias("min_amount"),
        money_text("max_amount").alias("max_amount"),
    )


def latest_months_breakdown(spend: DataFrame, months: int = 3) -> DataFrame:
    """Rows of the spend report for its ``months`` latest distinct months, renumbered."""
    latest = spend.select("month").distinct().orderBy(F.desc("month")).limit(months)
    kept = spend.join(latest, "month", "left_semi")
    position = F.row_number().over(
        Window.orderBy(F.desc("month"), F.asc("category_total"), F.asc("category"))
    )
    return kept.select(
        position.cast("bigint").alias("position"),
        "month",
        "category",
        "category_total",
        "month_total",
        "pct_of_monthly_spend",
    )


def latest_months(series: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` latest rows of a monthly series, unchanged."""
    return series.orderBy(F.desc("month")).limit(n)


def average_savings_rate(rates: DataFrame, by=None) -> DataFrame:
    """Plain mean of the rounded monthly savings rates, and how many months it covers."""
    by = _by(by)
    # The rates carry one decimal, so they are summed exactly as whole tenths; the mean
    # then does not depend on the order in which partitions are added up.
    tenths = F.sum(F.round(F.col("savings_rate_pct") * 10.0, 0).cast("bigint"))
    aggregates = [
        F.count(F.lit(1)).cast("bigint").alias("months"),
        (tenths.cast("double") / (F.count(F.lit(1)) * 10.0)).alias("avg_savings_rate_pct"),
    ]
    return rates.groupBy(*by).agg(*aggregates) if by else rates.agg(*aggregates)


def overview_kpis(trends: DataFrame, by=None) -> DataFrame:
    """Mean monthly expenses, income and net savings over every month present."""
    by = _by(by)
    mean = lambda c: F.sum(c).cast("double") / F.count(F.lit(1))
    aggregates = [
        F.count(F.lit(1)).cast("bigint").alias("months"),
        mean("total_expenses").alias("avg_monthly_expenses"),
        mean("total_income").alias("avg_monthly_income"),
        mean("net_savings").alias("avg_monthly_net_savings"),
    ]
    return trends.groupBy(*by).agg(*aggregates) if by else trends.agg(*aggregates)


def household_overview_kpis(trends: DataFrame, rates: DataFrame) -> DataFrame:
    """Per household: the overview means plus the mean of its monthly savings rates."""
    kpis = overview_kpis(trends, ["household_id"])
    rate = average_savings_rate(rates, ["household_id"]).withColumnRenamed("months", "income_months")
    joined = kpis.join(rate, "household_id", "left")
    return joined.select(
        "household_id",
        "months",
        "avg_monthly_expenses",
        "avg_monthly_income",
        "avg_monthly_net_savings",
        F.coalesce(F.col("income_months"), F.lit(0)).cast("bigint").alias("income_months"),
        "avg_savings_rate_pct",
    )


def distinct_dimensions(transactions: DataFrame) -> DataFrame:
    """Distinct months, categories and sources, for filters and menus, in one pass."""
    pairs = F.array(
        F.struct(F.lit("month").alias("dimension"), F.col("month").alias("value")),
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
        F.struct(F.lit("source").alias("dimension"), F.col("source").alias("value")),
    )
    exploded = transactions.select(F.explode(pairs).alias("p")).select("p.dimension", "p.value")
    return exploded.where(F.col("value").isNotNull()).distinct()


def month_breakdown(spend: DataFrame, month: str) -> DataFrame:
    """One month's spend per category as positive values, with its share."""
    return spend.where(F.col("month") == month).select(
        "category",
        to_money_sum(F.abs(F.col("category_total"))).alias("spend"),
        "pct_of_monthly_spend",
    )


def category_merchants(top_merchants: DataFrame, category: str) -> DataFrame:
    """The top-merchant rows of one category, compared exactly."""
    return top_merchants.where(F.col("category") == category)


def savings_chart_series(rates: DataFrame, excluded_months: list[str]) -> DataFrame:
    """The savings-rate series without the given (partial) months."""
    if not excluded_months:
        return rates
    return rates.where(~F.col("month").isin(*excluded_months))


def spend_pivot(spend: DataFrame, categories: list[str]) -> DataFrame:
    """Month by category matrix of positive spend, 0 in empty cells.

    The category list is passed in, so the pivot needs no extra job to find columns.
    """
    pivoted = (
        spend.groupBy("month")
        .pivot("category", categories)
        .agg(F.abs(F.sum("category_total")))
    )
    return pivoted.fillna(0)


def preview(transactions: DataFrame, n: int = 10) -> DataFrame:
    """``n`` rows of the table, for a quick look; which rows is left open."""
    return transactions.limit(n)
