"""Physical plan shapes that keep the jobs scalable."""

from __future__ import annotations

import pytest

from kakeibo.plans import analytics as PA
from kakeibo.plans import categorize as PC
from kakeibo.plans import reports as PR


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [PA.category_breakdown, PA.category_summary, PA.top_expenses, PA.statement_totals, PA.daily_spending,
     PR.statement_digest, PR.analyze_statements],
    ids=lambda f: f.__name__,
)
def test_statement_analytics_shuffle_once_and_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_history_grid_reads_the_ledger_once(spark, sf001):
    plan = _plan(PA.compare_history(spark, sf001))
    assert plan.count("FileScan") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_similarity_join_is_an_equi_join(spark, sf001):
    plan = _plan(PC.similarity_join(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Scoring runs once per distinct candidate pair.
    assert plan.count("ArrowEvalPython [indel_score_udf") == 1


def test_ingest_reads_only_needed_columns(spark, sf001):
    plan = _plan(PA.category_summary(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "date_text" not in scan and "note" not in scan


def test_learning_cascade_has_no_pairwise_joins(spark, sf001):
    plan = _plan(PC.categorize_statements(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
