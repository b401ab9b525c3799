"""Forecasts of each household's spend per category, as a starting point for its budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months that a forecast looks back.
MONTHS_BACK = 12


def _number(month: Column) -> Column:
    """Months since year 0, from ``yyyy-MM``."""
    return (F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")) - 1


def forecast_category_spend(spend: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Expected spend of every household and category in each month from first to last.

    ``spend`` has ``household_id``, ``category``, ``month`` and the signed ``category_total``. A
    forecast is the median over the category's last twelve months, those without spend included,
    counted from its first one. The median ignores single large purchases, which the month before
    would repeat. Only earlier months are used. ``actual`` is null for months after the last with data.
    """
    number = _number(F.col("month"))
    last = spend.agg(F.max(number).alias("last_known"))  # one row
    series = spend.groupBy("household_id", "category").agg(
        F.map_from_entries(F.collect_list(F.struct(number, F.abs("category_total")))).alias("spent"),
        F.min(number).alias("first"),
    )
    months = F.sequence(_number(F.lit(first_month)), _number(F.lit(last_month)))
    due = series.join(F.broadcast(last)).withColumn("number", F.explode(months)).where("number > first")

    def spent(at: Column) -> Column:
        return F.coalesce(F.try_element_at("spent", at), F.lit(0)).cast("decimal(38,2)")

    back = F.sequence(F.greatest(F.col("first"), F.col("number") - MONTHS_BACK), F.col("number") - 1)
    past = F.sort_array(F.transform(back, lambda at: spent(at).cast("double")))
    size = F.size("past")
    middle = (F.get("past", F.floor((size - 1) / 2).cast("int")) + F.get("past", F.floor(size / 2).cast("int"))) / 2
    return due.withColumn("past", past).select(
        "household_id",
        "category",
        F.format_string("%04d-%02d", F.floor(F.col("number") / 12), F.col("number") % 12 + 1).alias("month"),
        middle.alias("forecast"),
        F.when(F.col("number") <= F.col("last_known"), spent(F.col("number"))).alias("actual"),
        F.when(F.col("number") <= F.col("last_known"), spent(F.col("number") - 1)).alias("month_before"),
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Summed differences from the actual spend: of the forecasts, and of simply repeating the month before."""
    known = forecasts.where("actual is not null")
    return known.agg(
        F.count("*").alias("forecasts"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("error"),
        F.sum(F.abs(F.col("month_before") - F.col("actual"))).cast("double").alias("month_before_error"),
    )
