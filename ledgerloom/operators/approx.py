"""Sketch-based figures for very large ledgers.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles merge partial sketches
map-side, so their cost does not depend on how rows spread over the groups: a month or
category holding a third of all rows is no harder than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.analytics import spend_scope

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_merchants_by_month(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: exact expense rows and the estimated number of distinct merchants."""
    rows = transactions.where(
        (F.col("transaction_type") == "expense") & F.col("description").isNotNull()
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("exact_rows"),
        F.approx_count_distinct("description", rsd).cast("double").alias("estimated_merchants"),
    )


def approx_active_households_by_month(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: the estimated number of households with any transaction."""
    return transactions.groupBy("month").agg(
        F.approx_count_distinct("household_id", rsd).cast("double").alias("estimated_households")
    )


def approx_spend_quantiles_by_category(
    transactions: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per spending category: row count and the 50th, 90th and 99th percentile spend."""
    spend = F.abs(F.col("amount")).cast("double")
    quantiles = F.percentile_approx(spend, [0.5, 0.9, 0.99], accuracy)
    per_category = spend_scope(transactions).groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), quantiles.alias("q")
    )
    return per_category.select(
        "category",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
