"""What made a household's expensive months expensive."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.schema import TRANSFER

MONEY = "decimal(38,2)"


def _median(spends: Column, months: Column) -> Column:
    """The lower median of ``months`` figures of which ``spends`` holds all but zeros."""
    zeros = months - F.size(spends)
    place = F.floor((months + 1) / 2).cast("int") - zeros
    return F.when(place < 1, F.lit(0)).otherwise(F.get(F.sort_array(spends), place - 1)).cast(MONEY)


def explain_expensive_months(transactions: DataFrame, factor: Decimal = Decimal("1.5")) -> DataFrame:
    """Each category's spend in expensive months against its usual level, largest excess first.

    A month is expensive when its spend exceeds ``factor`` times the household's median over all
    months in which it has any transaction. Everything after the first sum works on one row
    per household, month and category, whatever the number of transactions.
    """
    household, month = Window.partitionBy("household_id"), Window.partitionBy("household_id", "month")
    category = Window.partitionBy("household_id", "category")
    spent = (F.col("transaction_type") == "expense") & (F.col("category") != TRANSFER)
    spends = transactions.groupBy("household_id", "month", "category").agg(
        F.sum(F.when(spent, F.abs("amount"))).cast(MONEY).alias("category_spend")
    )
    months = F.collect_set(F.struct("month", "month_spend")).over(household)
    levels = (
        spends.withColumn("month_spend", F.coalesce(F.sum("category_spend").over(month), F.lit(0)).cast(MONEY))
        .withColumn("months", months)
        .withColumn("usual_month_spend", _median(F.col("months.month_spend"), F.size("months")))
        .withColumn("usual_category_spend", _median(F.collect_list("category_spend").over(category), F.size("months")))
    )
    causes = levels.where(
        F.col("category_spend").isNotNull() & (F.col("month_spend") > F.col("usual_month_spend") * F.lit(factor))
    ).withColumn("excess", (F.col("category_spend") - F.col("usual_category_spend")).cast(MONEY))
    rank = F.row_number().over(month.orderBy(F.desc("excess"), "category")).cast("bigint")
    return causes.select(
        "household_id",
        "month",
        "category",
        "month_spend",
        "usual_month_spend",
        "category_spend",
        "usual_category_spend",
        "excess",
        rank.alias("cause_rank"),
    )
