"""Statement analytics against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from kakeibo.plans import analytics as P
from tests.oracle import assert_same

CASES = [
    ("delivery_changes", P.delivery_changes, P.DELIVERY_CHANGES_SQL),
    ("ingest_statements", P.ingest_statements, P.INGEST_STATEMENTS_SQL),
    ("reject_malformed_rows", P.reject_malformed_rows, P.REJECT_MALFORMED_ROWS_SQL),
    ("statement_code", P.statement_code, P.STATEMENT_CODE_SQL),
    ("parse_dates", P.parse_dates, P.PARSE_DATES_SQL),
    ("pending_rows", P.pending_rows, P.PENDING_ROWS_SQL),
    ("statement_totals", P.statement_totals, P.STATEMENT_TOTALS_SQL),
    ("category_summary", P.category_summary, P.CATEGORY_SUMMARY_SQL),
    ("category_totals", P.category_totals, P.CATEGORY_TOTALS_SQL),
    ("category_counts", P.category_counts, P.CATEGORY_COUNTS_SQL),
    ("category_breakdown", P.category_breakdown, P.CATEGORY_BREAKDOWN_SQL),
    ("top_categories", P.top_categories, P.TOP_CATEGORIES_SQL),
    ("daily_spending", P.daily_spending, P.DAILY_SPENDING_SQL),
    ("statement_period", P.statement_period, P.STATEMENT_PERIOD_SQL),
    ("top_expenses", P.top_expenses, P.TOP_EXPENSES_SQL),
    ("refund_summary", P.refund_summary, P.REFUND_SUMMARY_SQL),
    ("statement_trend", P.statement_trend, P.STATEMENT_TREND_SQL),
    ("duplicate_charges", P.duplicate_charges, P.DUPLICATE_CHARGES_SQL),
    ("compare_history", P.compare_history, P.COMPARE_HISTORY_SQL),
    ("spending_anomalies", P.spending_anomalies, P.SPENDING_ANOMALIES_SQL),
    ("budget_baseline", P.budget_baseline, P.BUDGET_BASELINE_SQL),
    ("portfolio_category_trends", P.portfolio_category_trends, P.PORTFOLIO_CATEGORY_TRENDS_SQL),
    ("top_merchants", P.top_merchants, P.TOP_MERCHANTS_SQL),
    ("recurring_merchants", P.recurring_merchants, P.RECURRING_MERCHANTS_SQL),
    ("late_statements", P.late_statements, P.LATE_STATEMENTS_SQL),
    ("ingest_quality_report", P.ingest_quality_report, P.INGEST_QUALITY_REPORT_SQL),
]


MAY_BE_EMPTY = {"delivery_changes", "duplicate_charges", "spending_anomalies", "late_statements", "recurring_merchants"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    n = assert_same(job(spark, sf001), sf001, sql)
    # Small tables may hold no double charges or anomalies.
    assert n > 0 or name in MAY_BE_EMPTY


def test_delivery_changes_by_hand(spark):
    """Two deliveries of one made-up workbook: a row stays, one changes from null to empty, one goes and one comes."""
    from kakeibo.sources.statements import delivery_changes
    from kakeibo.sources.tables import SCHEMAS

    old = [(1, "a", None), (2, "b", None), (3, "c", "x")]
    new = [(1, "a", None), (2, "b", ""), (4, "d", "y"), (4, "d", "y")]
    rows = [
        (7, "202501.xlsx", n, None, None, item, None, None, category, 5, dt.datetime(2025, 1, day))
        for day, sheet in ((1, old), (2, new))
        for n, item, category in sheet
    ]
    got = delivery_changes(spark.createDataFrame(rows, SCHEMAS["sheet_rows"])).collect()
    assert {(r.row_num, r.change, r.old_item, r.new_item, r.received_at.day) for r in got} == {
        (2, "changed", "b", "b", 2),
        (3, "removed", "c", None, 2),
        (4, "added", None, "d", 2),
    }
    assert len(got) == 3
