"""DuckDB statements that state what each query returns, for testing the Spark jobs.

Each constant is a full statement over the statement tables registered as views under
their own names (``card_statement_lines``, ``bank_statement_lines``, ``bank_accounts``,
``standing_orders``, ``category_rules``). They are written straight from the
definitions - window functions, ``DISTINCT`` and correlated joins instead of the Spark
jobs' partial aggregates and rule chains - so a test comparing the two checks the
design, not a transcription of it.

DuckDB differs from Spark in two places that matter here: its ``upper`` keeps ``ß``
(Java maps it to ``SS``), and its ``\\s`` misses the no-break space. The statements
spell both out.
"""

from __future__ import annotations

from ledgerloom.functions.text import WHITESPACE_CLASS as _WS

_DATE_SHAPE = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
_AMOUNT_SHAPE = r"-?[0-9]+(\.[0-9]{1,2})?"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '{_WS}*'))"


def _norm(c: str) -> str:
    stripped = f"regexp_replace({c}, '^{_WS}+|{_WS}+\\z', '', 'g')"
    return f"upper(replace({stripped}, 'ß', 'SS'))"


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_DATE_SHAPE}') "
        f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
    )


def _amount(c: str) -> str:
    cleaned = f"replace({c}, ',', '')"
    return (
        f"CASE WHEN regexp_full_match({cleaned}, '{_AMOUNT_SHAPE}') "
        f"THEN TRY_CAST({cleaned} AS DECIMAL(18,2)) END"
    )


def _pct(num: str, den: str) -> str:
    """100 * num / den in double, one decimal, halves away from zero; null for 0."""
    return (
        f"CASE WHEN ({den}) <> 0 THEN "
        f"round(CAST({num} AS DOUBLE) * 100.0 / CAST({den} AS DOUBLE) * 10.0) / 10.0 + 0.0 END"
    )


def ledger_ctes(card_filter: str = "TRUE", bank_filter: str = "TRUE") -> str:
    """The batch flow as CTEs: parsed lines, feed ledgers, combined, categorised, ``txn``."""
    return f"""
card_parsed AS (
  SELECT export_file, line_no, account_id, exported_at,
         date AS raw_date, amount AS raw_amount, CAST(NULL AS VARCHAR) AS raw_credit,
         {_date('date')} AS d, {_amount('amount')} AS amt, {_norm('description')} AS descr,
         {_blank('date')} AS blank_date
  FROM card_statement_lines WHERE {card_filter}),
card_lines AS (
  SELECT *, CASE WHEN NOT blank_date AND d IS NULL THEN 'bad_date'
                 WHEN amt IS NULL THEN 'bad_amount' END AS reason
  FROM card_parsed),
bank_parsed AS (
  SELECT export_file, line_no, account_id, exported_at, balance,
         transaction_date AS raw_date, debit AS raw_amount, credit AS raw_credit,
         {_date('transaction_date')} AS d,
         NOT {_blank('debit')} AS debit_present, NOT {_blank('credit')} AS credit_present,
         {_amount('debit')} AS debit_value, {_amount('credit')} AS credit_value,
         {_norm('narration')} AS descr, {_blank('transaction_date')} AS blank_date
  FROM bank_statement_lines WHERE {bank_filter}),
bank_lines AS (
  SELECT *,
    CASE WHEN credit_present THEN credit_value WHEN debit_present THEN debit_value
         ELSE CAST(0 AS DECIMAL(18,2)) END AS amt,
    CASE WHEN NOT blank_date AND d IS NULL THEN 'bad_date'
         WHEN (debit_present AND debit_value IS NULL) OR (credit_present AND credit_value IS NULL)
         THEN 'bad_amount' END AS reason
  FROM bank_parsed),
card_keys AS (SELECT DISTINCT account_id, d, amt, descr FROM card_lines WHERE reason IS NULL AND NOT blank_date),
bank_keys AS (SELECT DISTINCT account_id, d, amt, descr FROM bank_lines WHERE reason IS NULL AND NOT blank_date),
card_ledger AS (
  SELECT k.account_id, a.household_id, k.d AS date, k.amt AS amount, k.descr AS description,
         CASE WHEN k.amt > 0 THEN 'income' ELSE 'expense' END AS transaction_type, a.source
  FROM card_keys k LEFT JOIN bank_accounts a ON a.account_id = k.account_id
  WHERE k.d BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'),
bank_ledger AS (
  SELECT k.account_id, a.household_id, k.d AS date, k.amt AS amount, k.descr AS description,
         CASE WHEN k.amt > 0 THEN 'income' ELSE 'expense' END AS transaction_type, a.source
  FROM bank_keys k LEFT JOIN bank_accounts a ON a.account_id = k.account_id
  WHERE k.d BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'),
merged AS (
  SELECT *,
    row_number() OVER (PARTITION BY household_id, date, amount, description ORDER BY feed, account_id) AS pick,
    count(*) OVER (PARTITION BY household_id, date, amount, description) AS copies
  FROM (SELECT *, 0 AS feed FROM card_ledger UNION ALL SELECT *, 1 AS feed FROM bank_ledger)),
combined AS (
  SELECT account_id, household_id, date, amount, description, transaction_type, source
  FROM merged WHERE pick = 1),
rules_checked AS (
  SELECT rule_no AS priority, pattern, upper(replace(pattern, 'ß', 'SS')) AS match_text, category,
         NOT {_blank('pattern')} AND NOT {_blank('category')} AS valid,
         CASE WHEN {_blank('pattern')} THEN 'blank_pattern'
              WHEN {_blank('category')} THEN 'blank_category' END AS reason
  FROM category_rules),
rule_matches AS (
  SELECT c.household_id, c.date, c.amount, c.description, min(r.priority) AS winner
  FROM combined c JOIN rules_checked r ON r.valid AND contains(c.description, r.match_text)
  GROUP BY c.household_id, c.date, c.amount, c.description),
categorised AS (
  SELECT c.*, COALESCE(r.category, CASE WHEN c.amount > 0 THEN 'Income' ELSE 'Uncategorized' END) AS category
  FROM combined c
  LEFT JOIN rule_matches m
    ON m.household_id = c.household_id AND m.date = c.date AND m.amount = c.amount
   AND m.description = c.description
  LEFT JOIN rules_checked r ON r.priority = m.winner),
txn AS (
  SELECT CAST(row_number() OVER (ORDER BY date, source, description NULLS FIRST, amount, account_id) AS BIGINT) AS id,
         account_id, household_id, date, amount, description, transaction_type, source, category,
         strftime(date, '%Y-%m') AS month
  FROM categorised)"""


_LEDGER = ledger_ctes()


def _with(*extra: str) -> str:
    ctes = [_LEDGER] + list(extra)
    return "WITH " + ",\n".join(ctes) + "\n"


# --- ingest, combine, categorise --------------------------------------------------------

INGEST_SIGNED_STATEMENTS_SQL = _with() + "SELECT * FROM card_ledger"

INGEST_DEBIT_CREDIT_STATEMENTS_SQL = _with() + "SELECT * FROM bank_ledger"

REJECTED_STATEMENT_ROWS_SQL = _with() + """
SELECT DISTINCT a.source, l.export_file, l.line_no, l.account_id, l.raw_date, l.raw_amount,
       l.raw_credit, l.reason
FROM (SELECT export_file, line_no, account_id, raw_date, raw_amount, raw_credit, reason FROM card_lines
      UNION ALL
      SELECT export_file, line_no, account_id, raw_date, raw_amount, raw_credit, reason FROM bank_lines) l
LEFT JOIN bank_accounts a ON a.account_id = l.account_id
WHERE l.reason IS NOT NULL"""

QUARANTINE_SUMMARY_SQL = f"""
WITH rejected AS ({REJECTED_STATEMENT_ROWS_SQL}),
firsts AS (
  SELECT * FROM rejected
  QUALIFY row_number() OVER (PARTITION BY source, export_file ORDER BY line_no) = 1)
SELECT r.source, r.export_file, r.reason, count(*) AS rejected_lines, f.line_no AS first_line_no,
       f.reason AS first_reason, f.raw_date AS first_raw_date, f.raw_amount AS first_raw_amount,
       f.raw_credit AS first_raw_credit
FROM rejected r JOIN firsts f ON f.export_file = r.export_file AND f.source IS NOT DISTINCT FROM r.source
GROUP BY ALL"""

COLLAPSED_TRANSACTIONS_SQL = _with() + """
SELECT l.account_id, l.d AS date, l.amt AS amount, l.descr AS description, a.household_id, a.source,
       max(l.lines) AS occurrences, max(l.lines) - 1 AS dropped,
       CAST(l.amt * (max(l.lines) - 1) AS DECIMAL(38,2)) AS dropped_amount
FROM (SELECT account_id, d, amt, descr, export_file, count(*) AS lines
      FROM (SELECT DISTINCT account_id, d, amt, descr, export_file, line_no FROM card_lines
            WHERE reason IS NULL AND NOT blank_date
            UNION ALL
            SELECT DISTINCT account_id, d, amt, descr, export_file, line_no FROM bank_lines
            WHERE reason IS NULL AND NOT blank_date)
      WHERE d BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
      GROUP BY ALL HAVING count(*) > 1) l
LEFT JOIN bank_accounts a ON a.account_id = l.account_id
GROUP BY l.account_id, l.d, l.amt, l.descr, a.household_id, a.source"""

_AUDIT_FEED = """
{feed}_line_counts AS (
  SELECT a.source, count(DISTINCT l.export_file) AS files_read, count(*) AS lines_read,
         count(*) FILTER (WHERE l.reason IS NOT NULL) AS rejected,
         count(*) FILTER (WHERE l.reason IS NULL AND l.blank_date) AS blank_date
  FROM {feed}_lines l LEFT JOIN bank_accounts a ON a.account_id = l.account_id
  GROUP BY a.source),
{feed}_key_counts AS (
  SELECT a.source, sum(k.copies - 1) AS duplicates_removed,
         count(*) FILTER (WHERE NOT k.inside) AS outside_window,
         count(*) FILTER (WHERE k.inside) AS loaded
  FROM (SELECT account_id, d, amt, descr, count(*) AS copies,
               d BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' AS inside
        FROM {feed}_lines WHERE reason IS NULL AND NOT blank_date
        GROUP BY account_id, d, amt, descr) k
  LEFT JOIN bank_accounts a ON a.account_id = k.account_id
  GROUP BY a.source)"""

_AUDIT_SELECT = """
SELECT l.source, CAST(l.files_read AS BIGINT) AS files_read, CAST(l.lines_read AS BIGINT) AS lines_read,
       CAST(l.rejected AS BIGINT) AS rejected, CAST(l.blank_date AS BIGINT) AS blank_date,
       CAST(coalesce(k.duplicates_removed, 0) AS BIGINT) AS duplicates_removed,
       CAST(coalesce(k.outside_window, 0) AS BIGINT) AS outside_window,
       CAST(coalesce(k.loaded, 0) AS BIGINT) AS loaded
FROM {feed}_line_counts l LEFT JOIN {feed}_key_counts k ON k.source IS NOT DISTINCT FROM l.source"""

INGEST_AUDIT_SQL = (
    _with(_AUDIT_FEED.format(feed="card"), _AUDIT_FEED.format(feed="bank"))
    + _AUDIT_SELECT.format(feed="card")
    + "\nUNION ALL"
    + _AUDIT_SELECT.format(feed="bank")
)

COMBINE_LEDGERS_SQL = _with() + "SELECT * FROM combined"

CROSS_SOURCE_DUPLICATES_SQL = _with() + """
SELECT household_id, date, amount, description, CAST(copies AS BIGINT) AS rows,
       source AS kept_source, account_id AS kept_account_id, CAST(copies - 1 AS BIGINT) AS dropped
FROM merged WHERE pick = 1 AND copies > 1"""

VALIDATED_RULES_SQL = _with() + """
SELECT CAST(priority AS INTEGER) AS priority, pattern, match_text, category, valid, reason
FROM rules_checked"""

CATEGORIZE_LEDGER_SQL = _with() + "SELECT * FROM categorised"

RULE_HIT_COUNTS_SQL = _with(
    """pairs AS (
  SELECT r.priority, c.household_id, c.date, c.amount, c.description
  FROM rules_checked r JOIN combined c ON r.valid AND contains(c.description, r.match_text))""",
    """hit_counts AS (
  SELECT p.priority, count(*) AS matched, count(*) FILTER (WHERE m.winner = p.priority) AS won
  FROM pairs p JOIN rule_matches m
    ON m.household_id = p.household_id AND m.date = p.date AND m.amount = p.amount
   AND m.description = p.description
  GROUP BY p.priority)""",
) + """
SELECT CAST(r.priority AS INTEGER) AS rule_no, r.pattern, r.category,
       CAST(coalesce(h.matched, 0) AS BIGINT) AS matched,
       CAST(coalesce(h.won, 0) AS BIGINT) AS won,
       CAST(coalesce(h.matched, 0) - coalesce(h.won, 0) AS BIGINT) AS shadowed
FROM rules_checked r LEFT JOIN hit_counts h ON h.priority = r.priority
WHERE r.valid"""

RULE_CONFLICTS_SQL = _with() + """
SELECT CAST(w.priority AS INTEGER) AS winner_rule_no, CAST(l.priority AS INTEGER) AS loser_rule_no,
       w.pattern AS winner_pattern, w.category AS winner_category,
       l.pattern AS loser_pattern, l.category AS loser_category,
       count(*) AS ledger_rows, CAST(sum(abs(c.amount)) AS DECIMAL(38,2)) AS amount,
       count(DISTINCT c.description) AS descriptions, min(c.description) AS example
FROM combined c
JOIN (SELECT DISTINCT description, winner FROM rule_matches) m ON m.description = c.description
JOIN rules_checked w ON w.priority = m.winner
JOIN rules_checked l ON l.valid AND l.category <> w.category AND contains(c.description, l.match_text)
GROUP BY ALL"""

_FILE_REPORT = """
{feed}_files AS (
  SELECT export_file, min(exported_at) AS exported, count(*) AS lines_read,
         count(*) - count(DISTINCT line_no) AS repeated_lines,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
         count(*) FILTER (WHERE reason IS NULL AND blank_date) AS blank_date,
         min(d) FILTER (WHERE reason IS NULL) AS first_date, max(d) FILTER (WHERE reason IS NULL) AS last_date
  FROM {feed}_lines GROUP BY export_file),
{feed}_firsts AS (
  SELECT l.export_file FROM {feed}_lines l JOIN {feed}_files f ON f.export_file = l.export_file
  WHERE l.reason IS NULL AND NOT l.blank_date
  QUALIFY row_number() OVER (PARTITION BY l.account_id, l.d, l.amt, l.descr ORDER BY f.exported, f.export_file) = 1)"""

_FILE_REPORT_SELECT = """
SELECT '{source}' AS source, export_file, CAST(exported AS DATE) AS exported_on, lines_read, repeated_lines,
       rejected, blank_date, first_date, last_date,
       (SELECT count(*) FROM {feed}_firsts n WHERE n.export_file = f.export_file) AS new_transactions
FROM {feed}_files f"""

EXPORT_FILE_REPORT_SQL = _with(_FILE_REPORT.format(feed="card"), _FILE_REPORT.format(feed="bank")) + "\nUNION ALL".join(
    [_FILE_REPORT_SELECT.format(feed="card", source="KESTREL"), _FILE_REPORT_SELECT.format(feed="bank", source="TAMARIND")]
)

PUBLISH_TRANSACTIONS_SQL = _with() + "SELECT * FROM txn"

BUILD_LEDGER_SQL = PUBLISH_TRANSACTIONS_SQL

RECONCILE_LOAD_SQL = _with() + """
SELECT CAST(count(*) AS BIGINT) AS input_count, CAST(count(*) AS BIGINT) AS table_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS input_sum,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS table_sum,
       TRUE AS passed
FROM categorised"""

# --- stage quality ------------------------------------------------------------------------

_PROFILE = """
SELECT {label}
       min(date) AS first_date, max(date) AS last_date,
       CAST(count(*) AS BIGINT) AS total_count,
       CAST(count(*) FILTER (WHERE transaction_type = 'income') AS BIGINT) AS income_count,
       CAST(count(*) FILTER (WHERE transaction_type = 'expense') AS BIGINT) AS expense_count,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'income'), 0) AS DECIMAL(38,2)) AS income_sum,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'expense'), 0) AS DECIMAL(38,2)) AS expense_sum,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS net_amount
FROM {table}"""

LEDGER_PROFILE_SQL = _with() + "\nUNION ALL".join(
    _PROFILE.format(label=f"'{stage}' AS stage,", table=table)
    for stage, table in (("card", "card_ledger"), ("bank", "bank_ledger"), ("combined", "combined"))
)

ACCOUNT_LEDGER_PROFILE_SQL = _with() + _PROFILE.format(
    label="account_id, household_id,", table="txn"
) + "\nGROUP BY account_id, household_id"

SOURCE_BREAKDOWN_SQL = _with() + """
SELECT source, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS net_amount
FROM combined GROUP BY ROLLUP (source)"""

CATEGORY_COVERAGE_SQL = _with() + """
SELECT total, categorized, uncategorized,
       CASE WHEN total > 0 THEN CAST(categorized AS DOUBLE) * 100.0 / total END AS categorized_pct,
       CASE WHEN total > 0 THEN CAST(uncategorized AS DOUBLE) * 100.0 / total END AS uncategorized_pct
FROM (SELECT CAST(count(*) AS BIGINT) AS total,
             CAST(count(*) FILTER (WHERE category IS DISTINCT FROM 'Uncategorized') AS BIGINT) AS categorized,
             CAST(count(*) FILTER (WHERE category = 'Uncategorized') AS BIGINT) AS uncategorized
      FROM categorised)"""

COVERAGE_BY_SOURCE_SQL = _with() + """
SELECT source, total, categorized, CAST(categorized AS DOUBLE) * 100.0 / total AS categorized_pct
FROM (SELECT source, CAST(count(*) AS BIGINT) AS total,
             CAST(count(*) FILTER (WHERE category IS DISTINCT FROM 'Uncategorized') AS BIGINT) AS categorized
      FROM categorised GROUP BY source)"""

UNCATEGORIZED_BY_SOURCE_SQL = _with() + """
SELECT source, month, count(*) AS total_rows,
       count(*) FILTER (WHERE category = 'Uncategorized') AS uncategorized_rows,
       CAST(coalesce(sum(-amount) FILTER (WHERE category = 'Uncategorized' AND amount < 0), 0)
            AS DECIMAL(38,2)) AS uncategorized_spend
FROM txn GROUP BY source, month"""

CATEGORY_COUNTS_SQL = _with() + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category NULLS FIRST) AS BIGINT) AS position,
       category, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM categorised GROUP BY category"""

CATEGORY_TOTALS_SQL = _with() + """
SELECT CAST(row_number() OVER (ORDER BY sum(amount), category NULLS FIRST) AS BIGINT) AS position,
       category, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM txn GROUP BY category"""

TOTALS_EXCLUDING_TRANSFERS_SQL = _with() + """
SELECT income, expense, CAST(income + expense AS DECIMAL(38,2)) AS net
FROM (SELECT CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'income'), 0) AS DECIMAL(38,2)) AS income,
             CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'expense'), 0) AS DECIMAL(38,2)) AS expense
      FROM categorised WHERE category IS DISTINCT FROM 'Transfer')"""

TOP_UNCATEGORIZED_SQL = _with() + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, description) AS BIGINT) AS rank,
       description, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM categorised WHERE category = 'Uncategorized' AND description IS NOT NULL
GROUP BY description
QUALIFY row_number() OVER (ORDER BY count(*) DESC, description) <= 10"""

# --- reports over the published table ----------------------------------------------------------


def _spend(by: str = "") -> str:
    part = f"PARTITION BY {by}" if by else ""
    key = f"{by}, " if by else ""
    return f"""spend AS (
  SELECT {key}month, category, CAST(sum(amount) AS DECIMAL(38,2)) AS category_total
  FROM txn WHERE transaction_type = 'expense' AND category NOT IN ('Transfer', 'Income')
  GROUP BY {key}month, category),
spend_report AS (
  SELECT {key}CAST(row_number() OVER ({part} ORDER BY month DESC, category_total, category NULLS FIRST) AS BIGINT) AS position,
         month, category, category_total, month_total,
         {_pct('category_total', 'month_total')} AS pct_of_monthly_spend
  FROM (SELECT *, CAST(sum(category_total) OVER (PARTITION BY {key}month) AS DECIMAL(38,2)) AS month_total FROM spend))"""


def _cash_flow(by: str = "") -> str:
    key = f"{by}, " if by else ""
    part = f"PARTITION BY {by}" if by else ""
    return f"""cash_flow AS (
  SELECT {key}month,
    CAST(coalesce(sum(CASE WHEN transaction_type = 'income' AND category <> 'Transfer' THEN amount END), 0) AS DECIMAL(38,2)) AS income,
    CAST(coalesce(sum(CASE WHEN transaction_type = 'expense' AND category <> 'Transfer' THEN abs(amount) END), 0) AS DECIMAL(38,2)) AS expenses
  FROM txn GROUP BY {key}month),
trends AS (
  SELECT {key}month, expenses AS total_expenses, income AS total_income, prev_month_expenses,
         {_pct('expenses - prev_month_expenses', 'prev_month_expenses')} AS expense_change_pct,
         CAST(income - expenses AS DECIMAL(38,2)) AS net_savings
  FROM (SELECT *, lag(expenses) OVER ({part} ORDER BY month) AS prev_month_expenses FROM cash_flow)),
rates AS (
  SELECT {key}month, income, expenses, CAST(income - expenses AS DECIMAL(38,2)) AS savings,
         {_pct('income - expenses', 'income')} AS savings_rate_pct
  FROM cash_flow WHERE income > 0)"""


def _merchants(by: str = "") -> str:
    key = f"{by}, " if by else ""
    return f"""merchants AS (
  SELECT {key}category, description AS merchant, CAST(count(*) AS BIGINT) AS transaction_count,
         CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
         CAST(row_number() OVER (PARTITION BY {key}category ORDER BY sum(amount), description NULLS FIRST) AS BIGINT) AS rank
  FROM txn
  WHERE transaction_type = 'expense' AND category NOT IN ('Transfer', 'Income', 'Uncategorized')
  GROUP BY {key}category, description
  QUALIFY row_number() OVER (PARTITION BY {key}category ORDER BY sum(amount), description NULLS FIRST) <= 5)"""


def _summary(by: str = "") -> str:
    key = f"{by}, " if by else ""
    part = f"PARTITION BY {by}" if by else ""
    return f"""kept AS (SELECT * FROM txn WHERE category <> 'Transfer'),
smallest AS (
  SELECT {key}category, amount AS min_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}category ORDER BY abs(amount), amount) AS rn FROM kept)
  WHERE rn = 1),
largest AS (
  SELECT {key}category, amount AS max_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}category ORDER BY abs(amount) DESC, amount) AS rn FROM kept)
  WHERE rn = 1),
measures AS (
  SELECT {key}category, CAST(count(*) AS BIGINT) AS transaction_count,
         CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
         CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
  FROM kept GROUP BY {key}category),
summary AS (
  SELECT CAST(row_number() OVER ({'PARTITION BY m.' + by if by else ''} ORDER BY m.total_amount, m.category NULLS FIRST) AS BIGINT) AS position,
         m.*, s.min_amount, l.max_amount
  FROM measures m
  JOIN smallest s ON s.category IS NOT DISTINCT FROM m.category {'AND s.' + by + ' = m.' + by if by else ''}
  JOIN largest l ON l.category IS NOT DISTINCT FROM m.category {'AND l.' + by + ' = m.' + by if by else ''})"""


MONTHLY_SPEND_BY_CATEGORY_SQL = _with(_spend()) + "SELECT * FROM spend_report"

MONTHLY_CASH_FLOW_SQL = _with(_cash_flow()) + "SELECT * FROM cash_flow"

MONTH_OVER_MONTH_TRENDS_SQL = _with(_cash_flow()) + "SELECT * FROM trends ORDER BY month DESC"

SAVINGS_RATE_SQL = _with(_cash_flow()) + "SELECT * FROM rates ORDER BY month DESC"

TOP_MERCHANTS_BY_CATEGORY_SQL = _with(_merchants()) + "SELECT * FROM merchants"

CATEGORY_SUMMARY_SQL = _with(_summary()) + """
SELECT position, category, transaction_count, total_amount, avg_amount, min_amount, max_amount FROM summary"""

LATEST_MONTHS_BREAKDOWN_SQL = _with(_spend()) + """
SELECT CAST(row_number() OVER (ORDER BY month DESC, category_total, category NULLS FIRST) AS BIGINT) AS position,
       month, category, category_total, month_total, pct_of_monthly_spend
FROM spend_report
WHERE month IN (SELECT DISTINCT month FROM spend_report ORDER BY month DESC LIMIT 3)"""

LATEST_TREND_MONTHS_SQL = _with(_cash_flow()) + "SELECT * FROM trends ORDER BY month DESC LIMIT 6"

LATEST_SAVINGS_MONTHS_SQL = _with(_cash_flow()) + "SELECT * FROM rates ORDER BY month DESC LIMIT 6"

AVERAGE_SAVINGS_RATE_SQL = _with(_cash_flow()) + """
SELECT CAST(count(*) AS BIGINT) AS months,
       CAST(sum(CAST(round(savings_rate_pct * 10.0) AS BIGINT)) AS DOUBLE) / (count(*) * 10.0) AS avg_savings_rate_pct
FROM rates"""

OVERVIEW_KPIS_SQL = _with(_cash_flow()) + """
SELECT CAST(count(*) AS BIGINT) AS months,
       CAST(sum(total_expenses) AS DOUBLE) / count(*) AS avg_monthly_expenses,
       CAST(sum(total_income) AS DOUBLE) / count(*) AS avg_monthly_income,
       CAST(sum(net_savings) AS DOUBLE) / count(*) AS avg_monthly_net_savings
FROM trends"""

DISTINCT_DIMENSIONS_SQL = _with() + """
SELECT DISTINCT 'month' AS dimension, month AS value FROM txn WHERE month IS NOT NULL
UNION ALL SELECT DISTINCT 'category', category FROM txn WHERE category IS NOT NULL
UNION ALL SELECT DISTINCT 'source', source FROM txn WHERE source IS NOT NULL"""

MONTH_BREAKDOWN_SQL = _with(_spend()) + """
SELECT category, CAST(abs(category_total) AS DECIMAL(38,2)) AS spend, pct_of_monthly_spend
FROM spend_report WHERE month = '2025-12'"""

CATEGORY_MERCHANTS_SQL = _with(_merchants()) + "SELECT * FROM merchants WHERE category = 'Groceries'"

SAVINGS_CHART_SERIES_SQL = _with(_cash_flow()) + "SELECT * FROM rates WHERE month NOT IN ('2026-01')"


def _money(c: str) -> str:
    cents = f"round(CAST({c} AS DOUBLE) * 100.0)"
    return (
        f"'$' || CASE WHEN {cents} < 0 THEN '-' ELSE '' END || format('{{:,.2f}}', abs({cents}) / 100.0)"
    )


FORMATTED_CATEGORY_SUMMARY_SQL = _with(_summary()) + f"""
SELECT position, category, transaction_count,
       {_money('total_amount')} AS total_amount, {_money('avg_amount')} AS avg_amount,
       {_money('min_amount')} AS min_amount, {_money('max_amount')} AS max_amount
FROM summary"""

# --- per household ---------------------------------------------------------------------------

HOUSEHOLD_MONTHLY_SPEND_BY_CATEGORY_SQL = _with(_spend("household_id")) + "SELECT * FROM spend_report"

HOUSEHOLD_CATEGORY_SHARE_RANK_SQL = _with(_spend("household_id")) + """
SELECT household_id, month, category, pct_of_monthly_spend,
       1 + (SELECT count(*) FROM spend s WHERE s.household_id = r.household_id AND s.month = r.month
                                           AND s.category_total < r.category_total) AS share_rank
FROM spend_report r"""

EXPLAIN_EXPENSIVE_MONTHS_SQL = _with(
    """months AS (
  SELECT household_id AS h, month,
         coalesce(sum(abs(amount)) FILTER (WHERE transaction_type = 'expense' AND category <> 'Transfer'), 0) AS spend
  FROM txn GROUP BY ALL)""",
    """month_levels AS (
  SELECT h, spend AS usual FROM months
  QUALIFY row_number() OVER (PARTITION BY h ORDER BY spend, month) = (count(*) OVER (PARTITION BY h) + 1) // 2)""",
    """spends AS (
  SELECT household_id AS h, month, category, sum(abs(amount)) AS spend FROM txn
  WHERE transaction_type = 'expense' AND category <> 'Transfer' GROUP BY ALL)""",
    """category_levels AS (
  SELECT m.h, k.category, coalesce(s.spend, 0) AS usual
  FROM months m JOIN (SELECT DISTINCT h, category FROM spends) k ON k.h IS NOT DISTINCT FROM m.h
  LEFT JOIN spends s ON s.h IS NOT DISTINCT FROM m.h AND s.month = m.month AND s.category = k.category
  QUALIFY row_number() OVER (PARTITION BY m.h, k.category ORDER BY coalesce(s.spend, 0), m.month)
        = (count(*) OVER (PARTITION BY m.h, k.category) + 1) // 2)""",
) + """
SELECT s.h AS household_id, s.month, s.category, CAST(m.spend AS DECIMAL(38,2)) AS month_spend,
       CAST(u.usual AS DECIMAL(38,2)) AS usual_month_spend, CAST(s.spend AS DECIMAL(38,2)) AS category_spend,
       CAST(c.usual AS DECIMAL(38,2)) AS usual_category_spend, CAST(s.spend - c.usual AS DECIMAL(38,2)) AS excess,
       row_number() OVER (PARTITION BY s.h, s.month ORDER BY s.spend - c.usual DESC, s.category) AS cause_rank
FROM spends s
JOIN months m ON m.h IS NOT DISTINCT FROM s.h AND m.month = s.month
JOIN month_levels u ON u.h IS NOT DISTINCT FROM s.h
JOIN category_levels c ON c.h IS NOT DISTINCT FROM s.h AND c.category = s.category
WHERE m.spend * 2 > u.usual * 3"""

MATCH_REFUNDS_SQL = _with() + """
SELECT r.id AS refund_id, r.household_id, r.account_id, r.date AS refund_date, r.amount AS refund_amount,
       r.description, r.category, p.id AS purchase_id, p.date AS purchase_date, p.amount AS purchase_amount,
       CAST(r.date - p.date AS INTEGER) AS days
FROM txn r LEFT JOIN txn p
  ON p.household_id IS NOT DISTINCT FROM r.household_id AND p.description = r.description
 AND p.amount < 0 AND -p.amount >= r.amount AND p.date <= r.date
WHERE r.transaction_type = 'income' AND r.category NOT IN ('Income', 'Transfer')
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.date DESC NULLS LAST, p.id DESC) = 1"""

RECURRING_BOOKINGS_SQL = _with(
    """days AS (
  SELECT DISTINCT household_id, description, transaction_type, category, date FROM txn
  WHERE description IS NOT NULL)""",
    """gaps AS (
  SELECT *, date - lag(date) OVER (PARTITION BY household_id, description, transaction_type ORDER BY date) AS gap
  FROM days)""",
    """series AS (
  SELECT household_id, description, transaction_type, category, count(*) AS bookings,
         quantile_disc(gap, 0.5) AS interval_days, min(date) AS first_date, max(date) AS last_date
  FROM gaps GROUP BY ALL HAVING count(*) >= 4 AND quantile_disc(gap, 0.5) >= 7)""",
    """amounts AS (
  SELECT household_id, description, transaction_type, quantile_disc(amount, 0.5) AS typical_amount
  FROM txn GROUP BY ALL)""",
) + """
SELECT s.household_id, s.description, s.transaction_type, s.category, s.bookings, s.interval_days,
       a.typical_amount, s.first_date, s.last_date, s.last_date + CAST(s.interval_days AS INTEGER) AS next_due
FROM series s JOIN amounts a USING (household_id, description, transaction_type)
WHERE (SELECT avg(CASE WHEN abs(g.gap - s.interval_days) <= 2 THEN 1.0 ELSE 0.0 END) FROM gaps g
       WHERE g.household_id = s.household_id AND g.description = s.description
         AND g.transaction_type = s.transaction_type AND g.gap IS NOT NULL) >= 0.75"""

HOUSEHOLD_MONTHLY_CASH_FLOW_SQL = _with(_cash_flow("household_id")) + "SELECT * FROM cash_flow"

HOUSEHOLD_MONTH_OVER_MONTH_SQL = _with(_cash_flow("household_id")) + "SELECT * FROM trends"

HOUSEHOLD_SAVINGS_RATE_SQL = _with(_cash_flow("household_id")) + "SELECT * FROM rates"

HOUSEHOLD_TOP_MERCHANTS_SQL = _with(_merchants("household_id")) + "SELECT * FROM merchants"

HOUSEHOLD_CATEGORY_SUMMARY_SQL = _with(_summary("household_id")) + """
SELECT household_id, category, transaction_count, total_amount, avg_amount, min_amount, max_amount
FROM summary"""

HOUSEHOLD_OVERVIEW_KPIS_SQL = _with(_cash_flow("household_id")) + """
SELECT t.household_id, t.months, t.avg_monthly_expenses, t.avg_monthly_income, t.avg_monthly_net_savings,
       CAST(coalesce(r.income_months, 0) AS BIGINT) AS income_months, r.avg_savings_rate_pct
FROM (SELECT household_id, CAST(count(*) AS BIGINT) AS months,
             CAST(sum(total_expenses) AS DOUBLE) / count(*) AS avg_monthly_expenses,
             CAST(sum(total_income) AS DOUBLE) / count(*) AS avg_monthly_income,
             CAST(sum(net_savings) AS DOUBLE) / count(*) AS avg_monthly_net_savings
      FROM trends GROUP BY household_id) t
LEFT JOIN (SELECT household_id, CAST(count(*) AS BIGINT) AS income_months,
                  CAST(sum(CAST(round(savings_rate_pct * 10.0) AS BIGINT)) AS DOUBLE) / (count(*) * 10.0)
                    AS avg_savings_rate_pct
           FROM rates GROUP BY household_id) r ON r.household_id = t.household_id"""

# --- accounts -------------------------------------------------------------------------------------

_BALANCES = """daily AS (
  SELECT k.account_id, k.d AS date, CAST(sum(k.amt) AS DECIMAL(38,2)) AS day_amount,
         count(*) AS transactions, any_value(a.opening_balance) AS opening_balance
  FROM bank_keys k JOIN bank_accounts a ON a.account_id = k.account_id AND a.layout = 'debit_credit'
  GROUP BY k.account_id, k.d),
balances AS (
  SELECT account_id, date, day_amount, transactions,
         CAST(coalesce(opening_balance, 0) + sum(day_amount) OVER (
              PARTITION BY account_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS DECIMAL(38,2)) AS closing_balance
  FROM daily)"""

RUNNING_BALANCE_SQL = _with(_BALANCES) + "SELECT account_id, date, day_amount, closing_balance FROM balances"

BALANCE_CHECK_SQL = _with(
    _BALANCES,
    f"""last_lines AS (
  SELECT account_id, d AS date, {_amount('balance')} AS reported_balance
  FROM (SELECT *, row_number() OVER (PARTITION BY account_id, d
                                     ORDER BY exported_at DESC, export_file DESC, line_no DESC) AS rn
        FROM bank_lines WHERE d IS NOT NULL)
  WHERE rn = 1)""",
) + """
SELECT b.account_id, b.date, b.closing_balance, l.reported_balance,
       CAST(b.closing_balance - l.reported_balance AS DECIMAL(38,2)) AS difference,
       b.closing_balance - l.reported_balance = 0 AS matches
FROM balances b LEFT JOIN last_lines l ON l.account_id = b.account_id AND l.date = b.date"""

MONTH_END_BALANCES_SQL = _with(_BALANCES) + """
SELECT account_id, strftime(date, '%Y-%m') AS month, max(date) AS last_date,
       CAST(sum(transactions) AS BIGINT) AS transactions, arg_max(closing_balance, date) AS closing_balance
FROM balances GROUP BY account_id, strftime(date, '%Y-%m')"""

EXPAND_SCHEDULES_SQL = """
WITH orders AS (
  SELECT *, greatest(start_date, DATE '2024-01-01') AS first_day,
         least(coalesce(end_date, DATE '2025-12-31'), DATE '2025-12-31') AS last_day
  FROM standing_orders WHERE end_date IS NULL OR end_date >= start_date),
interval_orders AS (
  SELECT *, start_date + CAST((weekday - (isodow(start_date) - 1) + 7) % 7 AS INTEGER) AS anchor
  FROM orders WHERE every_days IS NOT NULL AND every_days >= 1 AND weekday BETWEEN 0 AND 6),
interval_dates AS (
  SELECT order_id, CAST(unnest(generate_series(CAST(anchor AS TIMESTAMP), CAST(last_day AS TIMESTAMP),
                                               to_days(every_days))) AS DATE) AS date,
         account_id, amount, description, first_day
  FROM interval_orders WHERE anchor <= last_day),
monthly_orders AS (
  SELECT * FROM orders
  WHERE every_days IS NULL AND day_of_month BETWEEN 1 AND 31 AND first_day <= last_day),
month_starts AS (
  SELECT order_id, account_id, amount, description, first_day, last_day, day_of_month,
         CAST(unnest(generate_series(CAST(date_trunc('month', first_day) AS TIMESTAMP),
                                     CAST(last_day AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM monthly_orders)
SELECT order_id, date, account_id, amount, description FROM interval_dates WHERE date >= first_day
UNION ALL
SELECT order_id, month_start + (day_of_month - 1) AS date, account_id, amount, description
FROM month_starts
WHERE day_of_month <= day(last_day(month_start))
  AND month_start + (day_of_month - 1) BETWEEN first_day AND last_day"""

_COMING_BOOKINGS = EXPAND_SCHEDULES_SQL.replace("2024-01-01", "2026-01-25").replace("2025-12-31", "2026-04-24")

FORECAST_BALANCES_SQL = _with(
    _BALANCES,
    f"""booked_days AS (
  SELECT account_id, date, CAST(sum(amount) AS DECIMAL(38,2)) AS booked
  FROM ({_COMING_BOOKINGS}) GROUP BY account_id, date)""",
    """starts AS (
  SELECT a.account_id, a.household_id,
         CASE WHEN b.account_id IS NULL THEN a.opening_balance ELSE b.balance END AS balance
  FROM bank_accounts a
  LEFT JOIN (SELECT account_id, arg_max(closing_balance, date) AS balance FROM balances
             WHERE date < DATE '2026-01-25' GROUP BY account_id) b ON b.account_id = a.account_id
  WHERE a.layout = 'debit_credit')""",
) + """
SELECT *, projected_balance < 0 AS overdrawn
FROM (SELECT d.account_id, d.date, s.household_id, d.booked,
             CAST(s.balance + sum(d.booked) OVER (PARTITION BY d.account_id ORDER BY d.date) AS DECIMAL(38,2))
               AS projected_balance
      FROM booked_days d JOIN starts s ON s.account_id = d.account_id)"""

EXPORT_SIGNED_STATEMENT_SQL = _with() + """
SELECT c.account_id,
       CAST(row_number() OVER (PARTITION BY c.account_id ORDER BY c.date DESC, c.description NULLS FIRST, c.amount) AS BIGINT) AS line_no,
       strftime(c.date, '%d/%m/%Y') AS date, CAST(c.amount AS VARCHAR) AS amount, c.description
FROM combined c JOIN bank_accounts a ON a.account_id = c.account_id AND a.layout = 'signed'"""

EXPORT_DEBIT_CREDIT_STATEMENT_SQL = _with() + """
SELECT c.account_id,
       CAST(row_number() OVER (PARTITION BY c.account_id ORDER BY c.date DESC, c.description NULLS FIRST, c.amount) AS BIGINT) AS line_no,
       a.bsb_number, a.account_number, strftime(c.date, '%d/%m/%Y') AS transaction_date,
       c.description AS narration,
       CASE WHEN c.amount <= 0 THEN CAST(c.amount AS VARCHAR) END AS debit,
       CASE WHEN c.amount > 0 THEN CAST(c.amount AS VARCHAR) END AS credit
FROM combined c JOIN bank_accounts a ON a.account_id = c.account_id AND a.layout = 'debit_credit'"""

# --- maintenance and streaming: final states equal the batch definitions -------------------------

RECATEGORIZE_TRANSACTIONS_SQL = PUBLISH_TRANSACTIONS_SQL

STREAM_LEDGER_INGEST_SQL = CATEGORIZE_LEDGER_SQL

STREAM_MONTHLY_CASH_FLOW_SQL = HOUSEHOLD_MONTHLY_CASH_FLOW_SQL

_CUTOFF = "TIMESTAMP '2025-07-01 00:00:00'"

_BEFORE_CUTOFF = ledger_ctes(card_filter=f"exported_at < {_CUTOFF}", bank_filter=f"exported_at < {_CUTOFF}")

# Keys published before the cutoff keep their id; new keys are numbered after the old
# maximum in the order of the full build.
MERGE_NEW_EXPORTS_SQL = _with(
    f"before_txn AS (WITH {_BEFORE_CUTOFF}\nSELECT * FROM txn)",
    """keyed AS (
  SELECT t.*, b.id AS old_id
  FROM txn t LEFT JOIN before_txn b
    ON b.household_id = t.household_id AND b.date = t.date AND b.amount = t.amount
   AND b.description IS NOT DISTINCT FROM t.description)""",
) + """
SELECT CAST(coalesce(old_id, (SELECT coalesce(max(id), 0) FROM before_txn)
                     + sum(CASE WHEN old_id IS NULL THEN 1 ELSE 0 END)
                         OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS BIGINT) AS id,
       account_id, household_id, date, amount, description, transaction_type, source, category, month
FROM keyed"""
