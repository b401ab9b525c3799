"""Regular bookings of a household - rent, bills, subscriptions, wages - and their next date.

One aggregate per series: its distinct dates fit in an array (a series has at most one
entry per calendar day), and its amounts reduce to a count per distinct amount in each task,
so a series holding a third of all rows is small before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.schema import AMOUNT

SERIES_KEY = ["household_id", "description", "transaction_type"]
MIN_BOOKINGS = 4
MIN_INTERVAL_DAYS = 7
TOLERANCE_DAYS = 2
REGULAR_PERCENT = 75


def _lower_median(values: Column) -> Column:
    """The middle value of an array, the lower one of two."""
    return F.element_at(F.array_sort(values), F.floor((F.size(values) + 1) / 2).cast("int"))


def recurring_bookings(transactions: DataFrame) -> DataFrame:
    """Series of equal household, description and direction that repeat at an even interval.

    A series recurs when it has at least four distinct dates, the median gap between them is
    a week or more, and three quarters of the gaps lie within two days of the median. Medians
    are values that occur, the lower one of two. Rows without a description belong to no series.
    """
    series = transactions.where(F.col("description").isNotNull()).groupBy(*SERIES_KEY).agg(
        F.min("category").alias("category"),
        F.array_sort(F.collect_set("date")).alias("dates"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY amount)").cast(AMOUNT).alias("typical_amount"),
    ).where(F.size("dates") >= MIN_BOOKINGS)
    later = F.slice("dates", F.lit(2), F.size("dates") - 1)
    gaps = F.transform(later, lambda day, place: F.datediff(day, F.get("dates", place)))
    timed = series.withColumn("gaps", gaps).withColumn("interval_days", _lower_median(F.col("gaps")))
    regular = F.size(F.filter("gaps", lambda gap: F.abs(gap - F.col("interval_days")) <= TOLERANCE_DAYS))
    recurring = timed.where(
        (F.col("interval_days") >= MIN_INTERVAL_DAYS) & (regular * 100 >= F.size("gaps") * REGULAR_PERCENT)
    )
    last_date = F.element_at("dates", -1)
    return recurring.select(
        *SERIES_KEY,
        "category",
        F.size("dates").cast("bigint").alias("bookings"),
        "interval_days",
        "typical_amount",
        F.element_at("dates", 1).alias("first_date"),
        last_date.alias("last_date"),
        F.date_add(last_date, F.col("interval_days")).alias("next_due"),
    )
