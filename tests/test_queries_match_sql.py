"""Every query with a fully determined result equals its DuckDB statement.

The statements are written straight from the definitions (window functions, DISTINCT,
joins on ``contains``) and share no code with the Spark jobs beyond the whitespace
class and the regular expressions both engines must agree on.
"""

from __future__ import annotations

import pytest

from ledgerloom.plans import duckdb_sql, jobs
from tests.conftest import assert_same_rows, duck

BATCH_QUERIES = [
    "ingest_signed_statements",
    "ingest_debit_credit_statements",
    "rejected_statement_rows",
    "ingest_audit",
    "combine_ledgers",
    "cross_source_duplicates",
    "validated_rules",
    "categorize_ledger",
    "rule_hit_counts",
    "publish_transactions",
    "build_ledger",
    "reconcile_load",
    "ledger_profile",
    "source_breakdown",
    "category_coverage",
    "coverage_by_source",
    "category_counts",
    "category_totals",
    "totals_excluding_transfers",
    "top_uncategorized",
    "monthly_spend_by_category",
    "monthly_cash_flow",
    "month_over_month_trends",
    "savings_rate",
    "top_merchants_by_category",
    "category_summary",
    "latest_months_breakdown",
    "latest_trend_months",
    "latest_savings_months",
    "average_savings_rate",
    "overview_kpis",
    "distinct_dimensions",
    "month_breakdown",
    "category_merchants",
    "savings_chart_series",
    "formatted_category_summary",
    "account_ledger_profile",
    "household_monthly_spend_by_category",
    "household_monthly_cash_flow",
    "household_month_over_month",
    "household_savings_rate",
    "household_top_merchants",
    "household_category_summary",
    "household_overview_kpis",
    "running_balance",
    "balance_check",
    "month_end_balances",
    "expand_schedules",
    "export_signed_statement",
    "export_debit_credit_statement",
    "quarantine_summary",
    "collapsed_transactions",
    "uncategorized_by_source",
    "household_category_share_rank",
    "recurring_bookings",
    "forecast_balances",
    "rule_conflicts",
    "export_file_report",
    "explain_expensive_months",
    "match_refunds",
]

# Tables with nulls, repeated deliveries and repeated keys, for the stages that parse,
# de-duplicate and merge.
DIRTY_QUERIES = [
    "ingest_signed_statements",
    "ingest_debit_credit_statements",
    "rejected_statement_rows",
    "ingest_audit",
    "cross_source_duplicates",
    "categorize_ledger",
    "rule_hit_counts",
    "category_summary",
    "household_overview_kpis",
    "balance_check",
    "expand_schedules",
    "combine_ledgers",
    "publish_transactions",
    "household_top_merchants",
    "running_balance",
    "month_end_balances",
    "export_signed_statement",
    "export_debit_credit_statement",
    "top_uncategorized",
    "formatted_category_summary",
    "quarantine_summary",
    "collapsed_transactions",
    "uncategorized_by_source",
    "household_category_share_rank",
    "recurring_bookings",
    "forecast_balances",
    "rule_conflicts",
    "export_file_report",
    "explain_expensive_months",
    "match_refunds",
]


def _check(spark, root, name):
    con = duck(root)
    result = con.execute(getattr(duckdb_sql, f"{name.upper()}_SQL"))
    columns = [d[0] for d in result.description]
    assert_same_rows(getattr(jobs, name)(spark, root), result.fetchall(), columns)


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_matches_sql(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", DIRTY_QUERIES)
def test_query_matches_sql_on_dirty_tables(spark, odd, name):
    _check(spark, odd, name)
