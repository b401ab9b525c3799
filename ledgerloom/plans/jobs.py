"""Entry points over a dataset root: one function per report or job, ``(spark, root)``.

``root`` holds the statement tables. Like the batch flow itself, the entry points stage
their intermediate results: the parsed lines, the clean card and bank ledgers, the combined ledger and the
published table are each written once per session and dataset root into a fresh folder
under the shared checkpoint folder, and every later query reads that Parquet copy - the
way a team ingests and publishes once and then queries many times. The stage queries
(ingest, combine, categorise), ``build_ledger`` and ``publish_transactions`` always run in
full into their own new folders.

The staged copies belong to the session and to the state of the source files: once a table
is replaced, new copies are built.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import analytics, approx, balances, combine, ingest, quality
from ledgerloom.operators import rules as rule_ops
from ledgerloom.operators import expensive_months, forecasts, recurring, refunds, standing_orders, suggest, transfers
from ledgerloom.operators.schedules import expand_schedules as expand_schedule_rows
from ledgerloom.plans import adhoc, exports, publish, report, stage_jobs, stages
from ledgerloom.schema import DEFAULT_WINDOW, INCOME, TRANSFER, UNCATEGORIZED
from ledgerloom.session import new_work_dir, temporary_work
from ledgerloom.sources import read_accounts, read_bank_lines, read_card_lines, read_rules, read_standing_orders
from ledgerloom.sources.tables import source_state

log = logging.getLogger(__name__)

_lock = threading.RLock()
_written: dict[tuple, str] = {}

HOUSEHOLD = ["household_id"]

# Names of the two feeds, for reports on files that need no account.
CARD_FEED = "KESTREL"
BANK_FEED = "TAMARIND"

# The months that spend is forecast for; the last one has not begun.
BUDGET_MONTHS = ("2025-07", "2026-01")

# The 90 days that balances are projected over.
FORECAST_PERIOD = ("2026-01-25", "2026-04-24")


def _session_key(spark: SparkSession, root: str, stage: str) -> tuple:
    return (spark.sparkContext.applicationId, root.rstrip("/"), stage, source_state(spark, root))


def _stored(report: stage_jobs.StageReport, folder: str) -> DataFrame:
    """Store a stage's figures next to its output; returns the output as written."""
    for name, figures in report.figures.items():
        figures.write.parquet(f"{folder}/{name}")
    return report.output


def _staged(spark: SparkSession, root: str, stage: str, build) -> DataFrame:
    """A stage of ``root`` written once per session as Parquet and read back after."""
    return spark.read.parquet(_staged_path(spark, root, stage, build))


def _staged_path(spark: SparkSession, root: str, stage: str, build) -> str:
    key = _session_key(spark, root, stage)
    with _lock:
        path = _written.get(key)
        if path is None:
            path = new_work_dir(spark, stage)
            build().write.mode("overwrite").parquet(path)
            _written[key] = path
    return path


def _table_path(spark: SparkSession, root: str) -> str:
    """Where this session publishes the table of ``root``; each new load replaces the one before."""
    with _lock:
        key = (spark.sparkContext.applicationId, root.rstrip("/"), "table")
        return _written.setdefault(key, new_work_dir(spark, "transactions"))


def staged_card_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every card statement line of ``root``, parsed once per session."""
    return _staged(spark, root, "card-lines", lambda: ingest.without_raw_text(stages.card_parsed(spark, root)))


def staged_bank_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every bank statement line of ``root`` with its printed balance, parsed once per session."""
    parsed = ingest.parse_debit_credit_lines(read_bank_lines(spark, root), keep=("balance",))
    return _staged(spark, root, "bank-lines", lambda: ingest.without_raw_text(parsed))


def _ledger(spark: SparkSession, root: str, lines: DataFrame, window=DEFAULT_WINDOW) -> DataFrame:
    return ingest.ledger_from_lines(ingest.clean_lines(lines), read_accounts(spark, root), window)


def _card_ledger_path(spark: SparkSession, root: str) -> str:
    return _staged_path(spark, root, "card-ledger", lambda: _ledger(spark, root, staged_card_lines(spark, root)))


def _bank_ledger_path(spark: SparkSession, root: str) -> str:
    return _staged_path(spark, root, "bank-ledger", lambda: _ledger(spark, root, staged_bank_lines(spark, root)))


def staged_card_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The clean card ledger of ``root``, written once per session."""
    return spark.read.parquet(_card_ledger_path(spark, root))


def staged_bank_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The clean bank ledger of ``root``, written once per session."""
    return spark.read.parquet(_bank_ledger_path(spark, root))


def staged_combined_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The combined ledger of ``root``, written once per session from the staged feeds."""
    return _staged(
        spark,
        root,
        "combined-ledger",
        lambda: combine.combine_ledgers(staged_card_ledger(spark, root), staged_bank_ledger(spark, root)),
    )


def published_table(spark: SparkSession, root: str) -> DataFrame:
    """The transactions table of ``root``, published once per session from the staged ledger."""
    key = _session_key(spark, root, "transactions")
    with _lock:
        path = _written.get(key)
        if path is None:
            path = new_work_dir(spark, "transactions")
            publish.publish_transactions(staged_combined_ledger(spark, root), path, stages.rule_list(spark, root))
            _written[key] = path
    return publish.open_table(spark, path)


def _categorised_from_table(spark: SparkSession, root: str) -> DataFrame:
    # The published table holds exactly the categorised ledger's rows plus id and month.
    return published_table(spark, root).drop("id", "month")


# --- ingest, combine, categorise -------------------------------------------------


def _ingest(spark: SparkSession, root: str, lines: DataFrame, layout: str, folder: str) -> DataFrame:
    accounts = read_accounts(spark, root)
    with temporary_work(spark):
        return _stored(stage_jobs.ingest_job(lines, accounts, layout, f"{folder}/ledger", f"{folder}/rejected"), folder)


def ingest_signed_statements(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean card ledger, its rejected lines, audit and profile; returns the ledger."""
    return _ingest(spark, root, read_card_lines(spark, root), "signed", new_work_dir(spark, "card-ingest"))


def ingest_debit_credit_statements(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean bank ledger, its rejected lines, audit and profile; returns the ledger."""
    return _ingest(spark, root, read_bank_lines(spark, root), "debit_credit", new_work_dir(spark, "bank-ingest"))


def rejected_statement_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of both feeds: every unparseable line once, with its reason."""
    accounts = read_accounts(spark, root)
    return ingest.rejected_lines(staged_card_lines(spark, root), accounts).unionByName(
        ingest.rejected_lines(staged_bank_lines(spark, root), accounts)
    )


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per feed, export file and reason, with each file's first rejected line."""
    return quality.quarantine_summary(rejected_statement_rows(spark, root))


def collapsed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Identical transactions of one day that the ledger keeps once, and the money that hides."""
    columns = ["account_id", "export_file", "line_no", "date", "amount", "description"]
    lines = staged_card_lines(spark, root).select(*columns).unionByName(
        staged_bank_lines(spark, root).select(*columns)
    )
    return ingest.collapsed_transactions(lines, read_accounts(spark, root))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: lines read, rejected, blank-dated, duplicate, outside the window, loaded."""
    accounts = read_accounts(spark, root)
    return ingest.ingest_audit(staged_card_lines(spark, root), accounts).unionByName(
        ingest.ingest_audit(staged_bank_lines(spark, root), accounts)
    )


def export_file_report(spark: SparkSession, root: str) -> DataFrame:
    """What each export file delivered: lines, rejected lines, dates and new transactions."""
    return ingest.export_file_report(staged_card_lines(spark, root), CARD_FEED).unionByName(
        ingest.export_file_report(staged_bank_lines(spark, root), BANK_FEED)
    )


def combine_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Write one ledger per household, oldest date first, with its figures; returns the ledger.

    A transaction that both feeds report is kept once.
    """
    folder = new_work_dir(spark, "combine")
    feeds = [_card_ledger_path(spark, root), _bank_ledger_path(spark, root)]
    return _stored(stage_jobs.combine_job(spark, feeds, f"{folder}/ledger"), folder)


def cross_source_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Keys both feeds reported, which copy survived and how many rows were dropped."""
    return combine.cross_source_duplicates(staged_card_ledger(spark, root), staged_bank_ledger(spark, root))


def validated_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rule list with priority, match text and whether each rule is usable."""
    return stages.validated_rules(spark, root)


def categorize_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Write the labelled ledger with its invalid rules and coverage; returns the ledger."""
    folder = new_work_dir(spark, "categorize")
    combined, rules = staged_combined_ledger(spark, root), read_rules(spark, root)
    return _stored(stage_jobs.categorize_job(combined, rules, f"{folder}/ledger"), folder)


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per valid rule: rows matched, rows categorised, rows shadowed by earlier rules."""
    return rule_ops.rule_hit_counts(staged_combined_ledger(spark, root), stages.rule_list(spark, root))


def rule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Which rule takes rows from which later rule of another category."""
    return rule_ops.rule_conflicts(staged_combined_ledger(spark, root), stages.rule_list(spark, root))


# --- publishing ------------------------------------------------------------------


def publish_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Publish the categorised ledger with dense ids, and log what was loaded per category."""
    path = _table_path(spark, root)
    table = publish.publish_transactions(staged_combined_ledger(spark, root), path, stages.rule_list(spark, root))
    for row in publish.load_report(spark, path).orderBy("total_amount").collect():
        log.info("%s: %s transactions, %s", row.category, row.transactions, row.total_amount)
    return table


def build_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch flow, raw lines to published table, with its quarantine."""
    quarantine_path = new_work_dir(spark, "quarantine")
    return publish.build_ledger(spark, root, _table_path(spark, root), quarantine_path=quarantine_path)


def reconcile_load(spark: SparkSession, root: str) -> DataFrame:
    """Row count and amount sum of the categorised ledger against the published table."""
    return publish.reconcile_load(categorize_ledger(spark, root), published_table(spark, root))


# --- stage quality -----------------------------------------------------------------


def ledger_profile(spark: SparkSession, root: str) -> DataFrame:
    """Date range, counts and sums of the card, bank and combined ledgers."""
    return quality.stage_profiles(
        {
            "card": staged_card_ledger(spark, root),
            "bank": staged_bank_ledger(spark, root),
            "combined": staged_combined_ledger(spark, root),
        }
    )


def source_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Rows and net amount of the combined ledger per source, plus a total row."""
    return quality.source_breakdown(staged_combined_ledger(spark, root))


def category_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows that received a real category."""
    return quality.category_coverage(_categorised_from_table(spark, root))


def coverage_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Categorisation coverage per source feed."""
    return quality.coverage_by_source(_categorised_from_table(spark, root))


def uncategorized_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Uncategorised rows and spend per feed and month."""
    return quality.uncategorized_by_source(published_table(spark, root))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and sum per category, most frequent first."""
    return quality.category_counts(_categorised_from_table(spark, root))


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and sum per category of the published table, most negative first."""
    return quality.category_totals(published_table(spark, root))


def totals_excluding_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Income, expense and net without transfers."""
    return quality.totals_excluding_transfers(_categorised_from_table(spark, root))


def top_uncategorized(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent uncategorised descriptions, to guide new rules."""
    return quality.top_uncategorized(_categorised_from_table(spark, root))


# --- reports over the published table ------------------------------------------------


def monthly_spend_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Signed spend per month and category, month total and share."""
    return analytics.monthly_spend_by_category(published_table(spark, root))


def monthly_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Income and expenses per month, transfers left out."""
    return analytics.monthly_cash_flow(published_table(spark, root))


def month_over_month_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly expenses and income with the previous month's expenses and the change."""
    return analytics.month_over_month_trends(published_table(spark, root))


def _savings(spark: SparkSession, root: str, by=None) -> DataFrame:
    return analytics.savings_rate(analytics.monthly_cash_flow(published_table(spark, root), by), by)


def savings_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per month with income: savings and savings rate."""
    return _savings(spark, root)


def top_merchants_by_category(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` biggest-spend merchants per spending category."""
    return analytics.top_merchants_by_category(published_table(spark, root), n)


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """All-time count, total, mean and magnitude extremes per category."""
    return analytics.category_summary(published_table(spark, root))


def latest_months_breakdown(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Category shares of the three latest months with spend."""
    return analytics.latest_months_breakdown(monthly_spend_by_category(spark, root), months)


def latest_trend_months(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The six latest months of the trend series, changes from the full series."""
    return analytics.latest_months(month_over_month_trends(spark, root), n)


def latest_savings_months(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The six latest months of the savings-rate series."""
    return analytics.latest_months(savings_rate(spark, root), n)


def average_savings_rate(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean of the rounded monthly savings rates."""
    return analytics.average_savings_rate(savings_rate(spark, root))


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly expenses, income and net savings over every month present."""
    return analytics.overview_kpis(month_over_month_trends(spark, root))


def distinct_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct months, categories and sources of the published table."""
    return analytics.distinct_dimensions(published_table(spark, root))


def month_breakdown(spark: SparkSession, root: str, month: str = "2025-12") -> DataFrame:
    """One month's spend per category as positive values, for a pie chart."""
    return analytics.month_breakdown(monthly_spend_by_category(spark, root), month)


def category_merchants(spark: SparkSession, root: str, category: str = "Groceries") -> DataFrame:
    """Top merchants of one category."""
    return analytics.category_merchants(top_merchants_by_category(spark, root, 5), category)


def savings_chart_series(
    spark: SparkSession, root: str, excluded_months: tuple[str, ...] = ("2026-01",)
) -> DataFrame:
    """Savings-rate series with a known partial month hidden."""
    return analytics.savings_chart_series(savings_rate(spark, root), list(excluded_months))


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Ten rows of the published table."""
    return analytics.preview(published_table(spark, root), n)


def formatted_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Category summary with money as dollar text."""
    return analytics.formatted_category_summary(category_summary(spark, root))


def account_ledger_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per account: date range, income and expense counts and sums, net amount."""
    return quality.ledger_profile(published_table(spark, root), ["account_id", "household_id"])


# --- per household ---------------------------------------------------------------------


def household_monthly_spend_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Each household's spend per month and category with its shares."""
    return analytics.monthly_spend_by_category(published_table(spark, root), HOUSEHOLD)


def household_category_share_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each household's categories of a month, ranked by their share of its spend."""
    return analytics.category_share_rank(household_monthly_spend_by_category(spark, root))


def recurring_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Each household's regular bookings and when they are next due."""
    return recurring.recurring_bookings(published_table(spark, root))


def match_transfers(spark: SparkSession, root: str) -> DataFrame:
    """The legs of transfers within a household, paired, and those without a partner."""
    return transfers.match_transfers(published_table(spark, root))


def transfer_follow_up(spark: SparkSession, root: str) -> DataFrame:
    """Transfer legs without a partner per household and month, with their sums."""
    return transfers.transfer_follow_up(match_transfers(spark, root))


def explain_expensive_months(spark: SparkSession, root: str) -> DataFrame:
    """How far each category lies above its usual level in a household's expensive months."""
    return expensive_months.explain_expensive_months(published_table(spark, root))


def match_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Each refund with the purchase it repays."""
    return refunds.match_refunds(published_table(spark, root))


def forecast_category_spend(spark: SparkSession, root: str) -> DataFrame:
    """Each household's expected spend per category and month.

    The forecasts' error is stored next to them, with that of repeating the month before.
    """
    folder = new_work_dir(spark, "spend-forecasts")
    found = forecasts.forecast_category_spend(household_monthly_spend_by_category(spark, root), *BUDGET_MONTHS)
    found.write.parquet(f"{folder}/forecasts")
    stored = spark.read.parquet(f"{folder}/forecasts")
    forecasts.forecast_error(stored).write.parquet(f"{folder}/error")
    return stored.drop("month_before")


def household_monthly_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Each household's income and expenses per month."""
    return analytics.monthly_cash_flow(published_table(spark, root), HOUSEHOLD)


def household_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Each household's monthly trend against its own previous month."""
    return analytics.month_over_month_trends(published_table(spark, root), HOUSEHOLD)


def household_savings_rate(spark: SparkSession, root: str) -> DataFrame:
    """Each household's savings rate per month with income."""
    return _savings(spark, root, HOUSEHOLD)


def household_top_merchants(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Each household's five biggest-spend merchants per category."""
    return analytics.top_merchants_by_category(published_table(spark, root), n, HOUSEHOLD)


def household_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each household's all-time category summary."""
    return analytics.category_summary(published_table(spark, root), HOUSEHOLD, numbered=False)


def household_overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Each household's monthly means and mean savings rate."""
    table = published_table(spark, root)
    cash_flow = analytics.monthly_cash_flow(table, HOUSEHOLD)
    trends = analytics.month_over_month(cash_flow, HOUSEHOLD)
    rates = analytics.savings_rate(cash_flow, HOUSEHOLD)
    return analytics.household_overview_kpis(trends, rates)


# --- sketches --------------------------------------------------------------------------


def approx_distinct_merchants_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct merchants with spend per month."""
    return approx.approx_distinct_merchants_by_month(published_table(spark, root))


def approx_active_households_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated households with any transaction per month."""
    return approx.approx_active_households_by_month(published_table(spark, root))


def approx_spend_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile spend per category."""
    return approx.approx_spend_quantiles_by_category(published_table(spark, root))


# --- accounts ----------------------------------------------------------------------------


def _daily(spark: SparkSession, root: str) -> DataFrame:
    """Sums per bank account and day over all dates, written once per session."""
    return _staged(
        spark,
        root,
        "bank-days",
        lambda: balances.daily_movements(
            _ledger(spark, root, staged_bank_lines(spark, root), None), read_accounts(spark, root)
        ),
    )


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Closing balance of every bank account at the end of each day with transactions."""
    return balances.running_balance(_daily(spark, root)).drop("transactions")


def balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Computed end-of-day balances against the balance printed on the day's last line."""
    computed = balances.running_balance(_daily(spark, root))
    reported = balances.last_line_balances(staged_bank_lines(spark, root))
    return balances.balance_check(computed, reported)


def month_end_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each bank account's closing balance at the end of every month with transactions."""
    return balances.month_end_balances(balances.running_balance(_daily(spark, root)))


def expand_schedules(spark: SparkSession, root: str, period=DEFAULT_WINDOW) -> DataFrame:
    """Dated bookings that standing orders produce within the reporting period."""
    return expand_schedule_rows(read_standing_orders(spark, root), period)


def standing_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Every due standing-order booking: booked, booked with another amount, or missing."""
    ledger = _ledger(spark, root, staged_bank_lines(spark, root), None)
    return standing_orders.check_standing_orders(expand_schedules(spark, root), ledger, read_accounts(spark, root))


def forecast_balances(spark: SparkSession, root: str, period=FORECAST_PERIOD) -> DataFrame:
    """Each bank account's balance over the coming 90 days, projected from its standing orders."""
    bookings = expand_schedules(spark, root, period)
    return balances.forecast_balances(bookings, _daily(spark, root), read_accounts(spark, root), period[0])

# --- statements, SQL, report, maintenance, suggestions ----------------------------------


def export_signed_statement(spark: SparkSession, root: str) -> DataFrame:
    """Write each card account's combined-ledger rows as a headerless signed statement."""
    return exports.export_signed_statement(
        staged_combined_ledger(spark, root), read_accounts(spark, root), new_work_dir(spark, "signed-statements")
    )


def export_debit_credit_statement(spark: SparkSession, root: str) -> DataFrame:
    """Write each bank account's combined-ledger rows in the debit/credit layout."""
    return exports.export_debit_credit_statement(
        staged_combined_ledger(spark, root), read_accounts(spark, root), new_work_dir(spark, "bank-statements")
    )


DEFAULT_ADHOC_SQL = (
    "SELECT category, COUNT(*) AS transactions, SUM(amount) AS total_amount "
    "FROM transactions GROUP BY category ORDER BY total_amount"
)


def adhoc_sql(spark: SparkSession, root: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """A user's SQL over the published table, or its error as one row."""
    return adhoc.run_sql(published_table(spark, root), sql)


def _report_sections(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    facts = _staged(spark, root, "report-facts", lambda: report.report_facts(published_table(spark, root)))
    return report.report_sections(facts)


def analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """The fixed report, one row per report line: section, row number, row as JSON."""
    return report.report_as_rows(_report_sections(spark, root))


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The fixed analysis report as readable text."""
    return report.report_lines(_report_sections(spark, root))


def _suggestions(spark: SparkSession, root: str):
    return suggest.suggest_categories(_categorised_from_table(spark, root), stages.rule_list(spark, root))


def suggest_categories(spark: SparkSession, root: str) -> DataFrame:
    """A learned category suggestion for every description no rule matches.

    The accuracy on held-out descriptions is stored next to the suggestions.
    """
    folder = new_work_dir(spark, "suggestions")
    suggestions, accuracy = _suggestions(spark, root)
    accuracy.write.parquet(f"{folder}/accuracy")
    suggestions.write.parquet(f"{folder}/suggestions")
    return spark.read.parquet(f"{folder}/suggestions")


def suggestion_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the suggestion model on the held-out 20% of rule-labelled descriptions."""
    return _suggestions(spark, root)[1]


def spend_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Month by category matrix of positive spend, one column per spending category.

    The columns are the rule list's categories that count as spend plus the
    ``Uncategorized`` default, so the pivot needs no extra pass to find them; a category
    without spend in a month shows 0.
    """
    categories = sorted(
        {r.category for r in stages.rule_list(spark, root)} - {TRANSFER, INCOME} | {UNCATEGORIZED}
    )
    spend = analytics.monthly_spend_by_category(published_table(spark, root))
    return analytics.spend_pivot(spend, categories)
