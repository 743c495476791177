"""Ingest and statement analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kakeibo.operators import analytics as A
from kakeibo.operators import cascade as C
from kakeibo.sources import statements as S
from kakeibo.sources.tables import SHEET_ROWS, read_table


def sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SHEET_ROWS)


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.ledger(sheet_rows(spark, tables_dir))


def ingest_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger(spark, tables_dir)


def reject_malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.rejected_rows(sheet_rows(spark, tables_dir))


def statement_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.statement_codes(sheet_rows(spark, tables_dir))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger(spark, tables_dir).select(
        *S.ROW_KEY, "txn_ts", F.to_date("txn_ts").alias("txn_day")
    )


def pending_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.pending_rows(ledger(spark, tables_dir)).select(*S.ROW_KEY, "item", "amount", "txn_ts")


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected current rows per reason and statement code, with the accounts affected."""
    rejected = S.rejected_rows(sheet_rows(spark, tables_dir))
    return rejected.groupBy("reason", S.statement_code("file_name").alias("month_code")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("account_id").alias("n_accounts")
    )


def late_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.late_statements(sheet_rows(spark, tables_dir))


def delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in a statement each time its workbook was delivered again."""
    return S.delivery_changes(sheet_rows(spark, tables_dir))


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.ingest_quality_report(sheet_rows(spark, tables_dir))


def statement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.statement_totals(ledger(spark, tables_dir))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.category_summary(ledger(spark, tables_dir))


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.category_totals(ledger(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.category_counts(ledger(spark, tables_dir))


def category_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.category_breakdown(ledger(spark, tables_dir))


def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.category_distribution(ledger(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_categories(ledger(spark, tables_dir))


def daily_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_spending(ledger(spark, tables_dir))


def statement_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.statement_period(ledger(spark, tables_dir))


def top_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_expenses(ledger(spark, tables_dir))


def list_statement(spark: SparkSession, tables_dir: str, account_id=None, month_code=None) -> DataFrame:
    """One statement's rows; without parameters, the first statement of the first account.

    The default choice is derived by Spark from the ledger itself, so the job
    still reads the whole table.
    """
    led = ledger(spark, tables_dir)
    if account_id is not None and month_code is not None:
        return A.list_statement(led, account_id, month_code)
    first = led.agg(F.min(F.struct("account_id", "month_code")).alias("_k")).select("_k.*")
    chosen = led.join(first, ["account_id", "month_code"], "left_semi")
    return A.list_statement(chosen, F.col("account_id"), F.col("month_code"))


def format_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.format_money(ledger(spark, tables_dir))


def format_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.format_percent(ledger(spark, tables_dir))


def format_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.format_period(ledger(spark, tables_dir))


def compare_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.compare_history(ledger(spark, tables_dir))


def spending_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.spending_anomalies(ledger(spark, tables_dir))


def budget_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.budget_baseline(ledger(spark, tables_dir))


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.refund_summary(ledger(spark, tables_dir))


def duplicate_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    led = ledger(spark, tables_dir)
    return A.duplicate_charges(led)


def statement_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.statement_trend(ledger(spark, tables_dir))


def portfolio_category_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.portfolio_category_trends(ledger(spark, tables_dir))


def top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_merchants(ledger(spark, tables_dir))


def recurring_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.recurring_merchants(ledger(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, input tables registered as views under their
# names). Each statement restates one job's result declaratively; the tests
# compare the Spark job with it.
# ---------------------------------------------------------------------------

# The ledger as a chain of CTEs: newest delivery per workbook, one copy per
# sheet row, malformed sheets and header rows out, dates parsed.
LEDGER_CTE = r"""
cur_all AS (
  SELECT * FROM sheet_rows
  QUALIFY received_at = max(received_at) OVER (PARTITION BY account_id, file_name)
),
cur AS (
  SELECT * FROM cur_all
  QUALIFY row_number() OVER (PARTITION BY account_id, file_name, received_at, row_num) = 1
),
ledger_src AS (
  SELECT account_id, replace(file_name, '.xlsx', '') AS month_code, row_num AS row_seq,
         coalesce(date_cell,
           CASE WHEN regexp_full_match(date_text, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(date_text, '%Y/%m/%d')
                WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_text, '%Y-%m-%d')
                WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(date_text, '[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日') THEN try_strptime(date_text, '%Y年%m月%d日')
           END) AS txn_ts,
         item, amount, note,
         CASE WHEN width = 4 THEN '' ELSE category END AS category,
         file_name, received_at
  FROM cur
  WHERE width IN (4, 5) AND NOT (row_num = 1 AND coalesce(item = 'Item', false))
),
ledger AS (
  SELECT account_id, month_code, row_seq, txn_ts, item, amount, note, category FROM ledger_src
)
"""

INGEST_STATEMENTS_SQL = "WITH " + LEDGER_CTE + " SELECT * FROM ledger"

STATEMENT_TOTALS_SQL = "WITH " + LEDGER_CTE + r"""
SELECT account_id, month_code, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total,
       count(*) AS n_rows,
       CASE WHEN count(amount) > 0 THEN CAST(coalesce(sum(amount), 0) AS DOUBLE) / count(amount) END AS average
FROM ledger GROUP BY 1, 2
"""

CATEGORY_SUMMARY_CTE = r""",
category_summary AS (
  SELECT account_id, month_code, category, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total,
         count(amount) AS n,
         CASE WHEN count(amount) > 0 THEN CAST(coalesce(sum(amount), 0) AS DOUBLE) / count(amount) END AS average
  FROM ledger WHERE category IS NOT NULL GROUP BY 1, 2, 3
)
"""

CATEGORY_SUMMARY_SQL = "WITH " + LEDGER_CTE + CATEGORY_SUMMARY_CTE + " SELECT * FROM category_summary"

CATEGORY_TOTALS_SQL = "WITH " + LEDGER_CTE + CATEGORY_SUMMARY_CTE + r"""
SELECT account_id, month_code, category, total,
       CAST(row_number() OVER (PARTITION BY account_id, month_code ORDER BY category) AS INTEGER) AS name_rank
FROM category_summary
"""

CATEGORY_COUNTS_SQL = "WITH " + LEDGER_CTE + CATEGORY_SUMMARY_CTE + r"""
SELECT account_id, month_code,
       CAST(row_number() OVER (PARTITION BY account_id, month_code ORDER BY total DESC, category) AS INTEGER) AS rank,
       category, n
FROM category_summary
"""

CATEGORY_BREAKDOWN_SQL = "WITH " + LEDGER_CTE + CATEGORY_SUMMARY_CTE + r""",
stmt AS (SELECT account_id, month_code, coalesce(sum(amount), 0) AS st FROM ledger GROUP BY 1, 2)
SELECT c.account_id, c.month_code, category, total, n, average,
       CASE WHEN st <> 0 THEN 100.0 * CAST(total AS DOUBLE) / CAST(st AS DOUBLE) END AS pct,
       CAST(row_number() OVER (PARTITION BY c.account_id, c.month_code ORDER BY total DESC, category) AS INTEGER) AS rank
FROM category_summary c JOIN stmt s ON c.account_id = s.account_id AND c.month_code = s.month_code
"""

TOP_CATEGORIES_SQL = "WITH " + LEDGER_CTE + CATEGORY_SUMMARY_CTE + r"""
SELECT * FROM (
  SELECT account_id, month_code,
         CAST(row_number() OVER (PARTITION BY account_id, month_code ORDER BY total DESC, category) AS INTEGER) AS rank,
         category, total
  FROM category_summary) WHERE rank <= 6
"""

DAILY_SPENDING_SQL = "WITH " + LEDGER_CTE + r"""
SELECT account_id, month_code, CAST(txn_ts AS DATE) AS day, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total
FROM ledger WHERE txn_ts IS NOT NULL GROUP BY 1, 2, 3
"""

STATEMENT_PERIOD_SQL = "WITH " + LEDGER_CTE + r"""
SELECT account_id, month_code, min(txn_ts) AS start_ts, max(txn_ts) AS end_ts FROM ledger GROUP BY 1, 2
"""

PARSE_DATES_SQL = "WITH " + LEDGER_CTE + r"""
SELECT account_id, month_code, row_seq, txn_ts, CAST(txn_ts AS DATE) AS txn_day FROM ledger
"""

PENDING_ROWS_SQL = "WITH " + LEDGER_CTE + r"""
SELECT account_id, month_code, row_seq, item, amount, txn_ts FROM ledger WHERE category IS NULL OR category = ''
"""

STATEMENT_CODE_SQL = r"""
SELECT DISTINCT account_id, file_name, replace(file_name, '.xlsx', '') AS month_code FROM sheet_rows
"""

REJECT_MALFORMED_ROWS_SQL = "WITH " + LEDGER_CTE + r"""
SELECT * FROM (
  SELECT account_id, file_name, row_num, width,
         CASE WHEN width NOT IN (4, 5) THEN 'width'
              WHEN row_num = 1 AND coalesce(item = 'Item', false) THEN 'header'
              WHEN date_cell IS NULL AND date_text IS NOT NULL AND
                   CASE WHEN regexp_full_match(date_text, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(date_text, '%Y/%m/%d')
                        WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_text, '%Y-%m-%d')
                        WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                          THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S')
                        WHEN regexp_full_match(date_text, '[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日') THEN try_strptime(date_text, '%Y年%m月%d日')
                   END IS NULL THEN 'bad_date'
         END AS reason
  FROM cur) WHERE reason IS NOT NULL
"""

TOP_EXPENSES_SQL = "WITH " + LEDGER_CTE + r"""
SELECT * FROM (
  SELECT account_id, month_code,
         CAST(row_number() OVER (PARTITION BY account_id, month_code ORDER BY amount DESC NULLS LAST, row_seq) AS INTEGER) AS pos,
         row_seq, txn_ts, item, amount, category
  FROM ledger) WHERE pos <= 10
"""

REFUND_SUMMARY_SQL = "WITH " + LEDGER_CTE + r"""
SELECT account_id, month_code,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS gross,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS refunds,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net,
       count(*) FILTER (WHERE amount < 0) AS n_refunds
FROM ledger GROUP BY 1, 2
"""

STATEMENT_TREND_SQL = "WITH " + LEDGER_CTE + r""",
t AS (SELECT account_id, month_code, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total FROM ledger GROUP BY 1, 2),
l AS (SELECT account_id, month_code, total,
             lag(month_code) OVER (PARTITION BY account_id ORDER BY month_code) AS prev_code,
             lag(total) OVER (PARTITION BY account_id ORDER BY month_code) AS prev_total FROM t)
SELECT *, CASE WHEN prev_total <> 0 THEN 100.0 * CAST(total - prev_total AS DOUBLE) / CAST(prev_total AS DOUBLE) END AS change_pct
FROM l
"""

DUPLICATE_CHARGES_SQL = "WITH " + LEDGER_CTE + r"""
SELECT account_id, month_code, item, amount, txn_ts, count(*) AS n_rows, list_sort(list(row_seq)) AS row_seqs
FROM ledger WHERE item IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2
"""

HISTORY_GRID_CTE = CATEGORY_SUMMARY_CTE + r""",
grid AS (
  SELECT s.account_id, s.month_code, c.category, CAST(coalesce(cs.total, 0) AS DECIMAL(28,2)) AS total
  FROM (SELECT DISTINCT account_id, month_code FROM ledger) s
  JOIN (SELECT DISTINCT account_id, category FROM category_summary) c ON s.account_id = c.account_id
  LEFT JOIN category_summary cs
    ON cs.account_id = s.account_id AND cs.month_code = s.month_code AND cs.category = c.category
),
hist AS (
  SELECT account_id, month_code, category, total,
         lag(total) OVER w AS prev_total,
         CAST(sum(total) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS DOUBLE)
           / count(total) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS mean3
  FROM grid WINDOW w AS (PARTITION BY account_id, category ORDER BY month_code)
)
"""

COMPARE_HISTORY_SQL = "WITH " + LEDGER_CTE + HISTORY_GRID_CTE + r"""
SELECT account_id, month_code, category, total, prev_total, mean3,
       CAST(total - prev_total AS DECIMAL(29,2)) AS delta_prev FROM hist
"""

SPENDING_ANOMALIES_SQL = "WITH " + LEDGER_CTE + HISTORY_GRID_CTE + r"""
SELECT account_id, month_code, category, total, mean3, CAST(total AS DOUBLE) / mean3 AS ratio
FROM hist WHERE mean3 IS NOT NULL AND mean3 > 0 AND CAST(total AS DOUBLE) > 2.0 * mean3
"""

BUDGET_BASELINE_SQL = "WITH " + LEDGER_CTE + HISTORY_GRID_CTE + r"""
SELECT account_id, category, CAST(sum(total) AS DOUBLE) / count(*) AS budget,
       CAST(count(*) AS INTEGER) AS n_statements, max(month_code) AS last_code
FROM (SELECT *, row_number() OVER (PARTITION BY account_id, category ORDER BY month_code DESC) AS k FROM grid)
WHERE k <= 3 GROUP BY 1, 2
"""

PORTFOLIO_CATEGORY_TRENDS_SQL = "WITH " + LEDGER_CTE + r""",
m AS (SELECT month_code, coalesce(sum(amount), 0) AS mt FROM ledger GROUP BY 1)
SELECT l.month_code, category, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total,
       count(DISTINCT account_id) AS n_accounts,
       CASE WHEN any_value(mt) <> 0 THEN 100.0 * CAST(coalesce(sum(amount), 0) AS DOUBLE) / CAST(any_value(mt) AS DOUBLE) END AS pct
FROM ledger l JOIN m ON l.month_code = m.month_code
WHERE category IS NOT NULL GROUP BY 1, 2
"""

TOP_MERCHANTS_SQL = "WITH " + LEDGER_CTE + r"""
SELECT * FROM (
  SELECT account_id,
         CAST(row_number() OVER (PARTITION BY account_id ORDER BY total DESC, item) AS INTEGER) AS pos,
         item, total, n_rows
  FROM (SELECT account_id, item, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total, count(*) AS n_rows
        FROM ledger WHERE item IS NOT NULL GROUP BY 1, 2))
WHERE pos <= 10
"""

RECURRING_MERCHANTS_SQL = "WITH " + LEDGER_CTE + r""",
s AS (SELECT account_id, month_code, row_number() OVER (PARTITION BY account_id ORDER BY month_code) AS idx
      FROM (SELECT DISTINCT account_id, month_code FROM ledger)),
p AS (SELECT l.account_id, l.month_code, item, coalesce(sum(amount), 0) AS t, any_value(idx) AS idx
      FROM ledger l JOIN s USING (account_id, month_code) WHERE item IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, idx - row_number() OVER (PARTITION BY account_id, item ORDER BY idx) AS run FROM p)
SELECT account_id, item, min(month_code) AS first_code, max(month_code) AS last_code,
       CAST(count(*) AS INTEGER) AS run_length, CAST(sum(t) AS DECIMAL(28,2)) AS total
FROM r GROUP BY account_id, item, run HAVING count(*) >= 3
"""

LATE_STATEMENTS_SQL = r"""
WITH d AS (SELECT DISTINCT account_id, file_name, received_at, replace(file_name, '.xlsx', '') AS month_code
           FROM sheet_rows WHERE width IN (4, 5))
SELECT a.account_id, a.month_code, a.received_at, min(b.month_code) AS first_later_code
FROM d a JOIN d b ON a.account_id = b.account_id AND b.month_code > a.month_code AND b.received_at < a.received_at
GROUP BY 1, 2, 3
"""

INGEST_QUALITY_REPORT_SQL = r"""
WITH g AS (
  SELECT account_id, file_name, received_at, any_value(width) AS width, count(*) AS n_rows,
         count(*) - count(DISTINCT row_num) AS n_repeated,
         count(*) FILTER (WHERE item IS NULL) AS n_null_item,
         count(*) FILTER (WHERE amount IS NULL) AS n_null_amount,
         count(*) FILTER (WHERE date_cell IS NULL AND date_text IS NULL) AS n_no_date,
         count(*) FILTER (WHERE date_cell IS NULL AND date_text IS NOT NULL) AS n_text_date,
         coalesce(bool_or(row_num = 1 AND coalesce(item = 'Item', false)), false) AS has_header
  FROM sheet_rows GROUP BY 1, 2, 3)
SELECT account_id, file_name, received_at, width, n_rows, n_repeated,
       received_at < max(received_at) OVER (PARTITION BY account_id, file_name) AS superseded,
       n_null_item, n_null_amount, n_no_date, n_text_date, has_header
FROM g
"""

CATEGORY_DISTRIBUTION_SQL = "WITH " + LEDGER_CTE + CATEGORY_SUMMARY_CTE + r""",
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY account_id, month_code ORDER BY total DESC, category) AS INTEGER) AS rank,
         sum(total) OVER (PARTITION BY account_id, month_code) AS categorized
  FROM category_summary),
floors AS (
  SELECT *, min(CASE WHEN rank <= 6 THEN total END) OVER (PARTITION BY account_id, month_code) AS floor_total,
         CASE WHEN categorized <> 0 THEN 100.0 * CAST(total AS DOUBLE) / CAST(categorized AS DOUBLE) END AS pct
  FROM ranked)
SELECT account_id, month_code, category, rank, pct,
       CASE WHEN rank <= 6 THEN category ELSE '' END AS label,
       coalesce(total > floor_total, false) AS show_pct,
       CASE WHEN coalesce(total > floor_total, false) AND pct IS NOT NULL THEN printf('%.1f', pct) || '%' ELSE '' END AS pct_label
FROM floors
"""

FORMAT_PERCENT_SQL = "WITH " + LEDGER_CTE + CATEGORY_SUMMARY_CTE + r""",
stmt AS (SELECT account_id, month_code, coalesce(sum(amount), 0) AS st FROM ledger GROUP BY 1, 2)
SELECT c.account_id, c.month_code, category,
       CASE WHEN st <> 0 THEN printf('%.1f', 100.0 * CAST(total AS DOUBLE) / CAST(st AS DOUBLE)) || '%' END AS pct_text
FROM category_summary c JOIN stmt s ON c.account_id = s.account_id AND c.month_code = s.month_code
"""

FORMAT_PERIOD_SQL = "WITH " + LEDGER_CTE + r"""
SELECT account_id, month_code,
       CASE WHEN min(txn_ts) IS NOT NULL THEN strftime(min(txn_ts), '%Y-%m-%d') || ' to ' || strftime(max(txn_ts), '%Y-%m-%d') END AS period_days,
       CASE WHEN min(txn_ts) IS NOT NULL THEN strftime(min(txn_ts), '%Y-%m-%d %H:%M:%S') || ' to ' || strftime(max(txn_ts), '%Y-%m-%d %H:%M:%S') END AS period_full
FROM ledger GROUP BY 1, 2
"""

LIST_STATEMENT_SQL = "WITH " + LEDGER_CTE + r""",
chosen AS (SELECT * FROM ledger WHERE (account_id, month_code) = (SELECT min((account_id, month_code)) FROM ledger))
SELECT row_number() OVER (ORDER BY row_seq) AS pos, row_seq, txn_ts, item, amount, note,
       CAST(coalesce(sum(amount) OVER (), 0) AS DECIMAL(28,2)) AS statement_total, count(*) OVER () AS n_rows
FROM chosen
"""

QUARANTINE_REPORT_SQL = REJECT_MALFORMED_ROWS_SQL.replace(
    "SELECT * FROM (\n  SELECT account_id, file_name, row_num, width,", "SELECT reason, replace(file_name, '.xlsx', '') AS month_code, count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts FROM (\n  SELECT account_id, file_name, row_num, width,"
).rstrip() + " GROUP BY 1, 2\n"

FORMAT_MONEY_SQL = "WITH " + LEDGER_CTE + r""",
t AS (SELECT account_id, month_code, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total,
             CASE WHEN count(amount) > 0 THEN CAST(coalesce(sum(amount), 0) AS DOUBLE) / count(amount) END AS average
      FROM ledger GROUP BY 1, 2)
SELECT account_id, month_code,
       '¥' || format('{:,.0f}', round_even(total, 0)) AS yen_total,
       CASE WHEN average IS NOT NULL THEN '¥' || format('{:,.0f}', round_even(average, 0) + 0.0) END AS yen_average,
       regexp_replace(regexp_replace(format('{:,.2f}', total), '0+$', ''), '\.$', '') || ' JPY' AS jpy_total
FROM t
"""

DELIVERY_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM sheet_rows),
d AS (
  SELECT *, lag(received_at) OVER (PARTITION BY account_id, file_name ORDER BY received_at) AS before
  FROM (SELECT DISTINCT account_id, file_name, received_at FROM r)),
n AS (SELECT r.* FROM r JOIN d USING (account_id, file_name, received_at) WHERE before IS NOT NULL),
o AS (
  SELECT r.* REPLACE (d.received_at AS received_at)
  FROM r JOIN d ON r.account_id = d.account_id AND r.file_name = d.file_name AND r.received_at = d.before)
SELECT account_id, file_name, received_at, row_num,
       CASE WHEN o.width IS NULL THEN 'added' WHEN n.width IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.item AS old_item, n.item AS new_item, o.amount AS old_amount, n.amount AS new_amount,
       o.category AS old_category, n.category AS new_category
FROM n FULL JOIN o USING (account_id, file_name, received_at, row_num)
WHERE o.width IS NULL OR n.width IS NULL
   OR (o.date_cell, o.date_text, o.item, o.amount, o.note, o.category)
      IS DISTINCT FROM (n.date_cell, n.date_text, n.item, n.amount, n.note, n.category)
"""
