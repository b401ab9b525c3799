"""Spend forecasts and refunds over made-up transactions, and the forecasts' error over a table."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

from ledgerloom.operators.forecasts import forecast_category_spend, forecast_error
from ledgerloom.plans import jobs


def test_forecasts_use_earlier_months_only(spark):
    rows = [(1, "Food", "2024-11", -10), (1, "Food", "2024-12", -30), (1, "Food", "2025-02", -500), (2, "Fun", "2025-02", -7)]
    spend = spark.createDataFrame(
        [(h, c, m, Decimal(a)) for h, c, m, a in rows], "household_id long, category string, month string, category_total decimal(38,2)"
    )
    found = {tuple(r)[:3]: tuple(r)[3:5] for r in forecast_category_spend(spend, "2024-12", "2025-03").collect()}
    assert found == {
        (1, "Food", "2024-12"): (10.0, Decimal(30)),
        (1, "Food", "2025-01"): (20.0, Decimal(0)),
        (1, "Food", "2025-02"): (10.0, Decimal(500)),
        (1, "Food", "2025-03"): (20.0, None),
        (2, "Fun", "2025-03"): (7.0, None),
    }


def test_forecasts_beat_the_month_before(spark, data_root):
    spend = jobs.household_monthly_spend_by_category(spark, os.path.join(data_root, "sf0.01"))
    error = forecast_error(forecast_category_spend(spend, *jobs.BUDGET_MONTHS)).first()
    assert error["forecasts"] > 1000 and error["error"] <= 0.9 * error["month_before_error"]
