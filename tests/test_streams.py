"""Streaming jobs against their batch equivalents, with restarts and replayed input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kakeibo.operators import analytics as A
from kakeibo.operators import cascade as C
from kakeibo.plans import categorize as PC
from kakeibo.plans import memory as PM
from kakeibo.sources import statements as S
from kakeibo.sources.tables import read_table
from kakeibo.streaming import batchlog
from kakeibo.streaming import jobs as J


@pytest.fixture(autouse=True)
def frequent_snapshots(monkeypatch):
    """Each stream here goes through batches before, between and after snapshots."""
    monkeypatch.setattr(batchlog, "SNAPSHOT_AFTER", 2)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _stage(spark, table_df, time_col, folder, n_groups):
    """Write the table as files in landing order: group g holds the g-th slice of landing times."""
    times = sorted(r[0] for r in table_df.select(time_col).distinct().collect())
    cuts = [times[len(times) * g // n_groups] for g in range(n_groups)] + [None]
    paths = []
    for g in range(n_groups):
        part = table_df.filter(F.col(time_col) >= cuts[g])
        if cuts[g + 1] is not None:
            part = part.filter(F.col(time_col) < cuts[g + 1])
        paths.append(part)
    written = []
    for g, part in enumerate(paths):
        path = os.path.join(folder, f"part-{g:03d}")
        part.coalesce(1).write.parquet(path)
        written.append(path)
    return written


def _land(folder, staged, names):
    """Copy staged files into the landing folder, as deliveries landing."""
    import glob
    import shutil

    for i, name in enumerate(names):
        for f in glob.glob(os.path.join(staged[name], "*.parquet")):
            shutil.copy(f, os.path.join(folder, f"{name:03d}-{i:03d}-{os.path.basename(f)}"))


def test_ingest_and_summary_streams_equal_batch(spark, sf001, scratch_dir):
    sheet = read_table(spark, sf001, "sheet_rows")
    staged = _stage(spark, sheet, "received_at", os.path.join(scratch_dir, "staged"), 4)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    state = os.path.join(scratch_dir, "state")
    _land(landing, staged, [0, 1])
    J.ingest_statements_stream(spark, landing, state + "/ingest", max_files=1).count()
    J.category_summary_stream(spark, landing, state + "/summary", max_files=1).count()
    # Later deliveries land, and the first file is delivered again.
    _land(landing, staged, [2, 3, 0])
    ledger = J.ingest_statements_stream(spark, landing, state + "/ingest", max_files=1)
    summary = J.category_summary_stream(spark, landing, state + "/summary", max_files=2)
    assert _rows(ledger) == _rows(S.ledger(sheet))
    assert _rows(summary) == _rows(A.category_summary(S.ledger(sheet)))


def test_review_answers_stream_equals_batch(spark, sf001, scratch_dir):
    answers = read_table(spark, sf001, "review_answers")
    staged = _stage(spark, answers, "answered_at", os.path.join(scratch_dir, "staged"), 3)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    replies = read_table(spark, sf001, "model_replies")
    search = read_table(spark, sf001, "search_replies")
    suggested = C.suggest_categories(PC.pending_with_file(spark, sf001), PM.memory(spark, sf001), replies)
    # Newest answers land first, older ones after: the latest answer must still win.
    _land(landing, staged, [2])
    J.review_answers_stream(spark, landing, scratch_dir + "/state", suggested, search, replies, max_files=1).count()
    _land(landing, staged, [0, 1, 2])
    got = J.review_answers_stream(spark, landing, scratch_dir + "/state", suggested, search, replies, max_files=1)
    assert _rows(got) == _rows(PC.apply_reviews(spark, sf001))
