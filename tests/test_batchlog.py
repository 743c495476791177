"""Stored batches: snapshots keep what counts, survive a stop, and are read by account."""

from __future__ import annotations

import os

import pytest

from kakeibo.streaming import batchlog
from kakeibo.streaming.batchlog import BatchLog, latest_by_key, shares_of, snapshot_latest


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _logs(spark, folder):
    touched = spark.createDataFrame([], "account_id long").schema
    return BatchLog(spark, folder, "totals", spark.createDataFrame([], "account_id long, total long").schema), BatchLog(spark, folder, "touched", touched)


def _store(spark, totals, touched, number, values):
    """Batch ``number`` recomputes the accounts of ``values``; None leaves an account without rows."""
    rows = [(account, total) for account, total in values.items() if total is not None]
    totals.append(spark.createDataFrame(rows, totals.schema), number)
    touched.append(spark.createDataFrame([(account,) for account in values], touched.schema), number)
    snapshot_latest(totals, touched, ["account_id"])


def test_snapshots_bound_what_is_read(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(batchlog, "SNAPSHOT_AFTER", 3)
    totals, touched = _logs(spark, scratch_dir)
    want, files = {}, []
    for number in range(10):
        values = {number % 4: number, 7: None if number % 2 else number}
        _store(spark, totals, touched, number, values)
        want |= values
        assert _rows(latest_by_key(totals, touched, ["account_id"])) == sorted(((a, t) for a, t in want.items() if t is not None), key=str)
        files.append(len(totals.read().inputFiles()))
    assert max(files[6:]) <= max(files[:6]) + 1  # the accounts are all known by then
    assert len(os.listdir(os.path.join(scratch_dir, "totals", "snapshots"))) == 3
    again, _ = _logs(spark, scratch_dir)
    assert _rows(again.committed()) == [(n,) for n in range(10)]
    assert again.has_batch(0) and again.has_batch(9) and not again.has_batch(10) and again.next_batch() == 10
    again.append(spark.createDataFrame([(99, 99)], again.schema), 0)  # replayed: already stored
    assert 99 not in {r.account_id for r in again.read().collect()}


def test_a_stopped_snapshot_loses_nothing(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(batchlog, "SNAPSHOT_AFTER", 2)
    totals, touched = _logs(spark, scratch_dir)
    _store(spark, totals, touched, 0, {1: 10, 2: 20})
    with monkeypatch.context() as broken:
        # The rows are written, but the run ends before the snapshot counts.
        broken.setattr(BatchLog, "committed", lambda log: 1 / 0 if log.snapshot_due() else BatchLog._markers(log, log.folder).select("batch"))
        with pytest.raises(ZeroDivisionError):
            _store(spark, totals, touched, 1, {2: 21})
    assert os.listdir(os.path.join(scratch_dir, "totals", "snapshots"))
    _store(spark, totals, touched, 1, {2: 21})
    _store(spark, totals, touched, 2, {3: 32})
    assert _rows(latest_by_key(totals, touched, ["account_id"])) == [(1, 10), (2, 21), (3, 32)]


def test_a_log_without_live_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(batchlog, "SNAPSHOT_AFTER", 1)
    totals, touched = _logs(spark, scratch_dir)
    _store(spark, totals, touched, 0, {1: None})
    assert _rows(totals.read()) == [] and totals.next_batch() == 1


def test_only_folders_of_the_accounts_are_read(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(batchlog, "SNAPSHOT_AFTER", 1)
    totals, touched = _logs(spark, scratch_dir)
    _store(spark, totals, touched, 0, {account: account for account in range(100)})
    shares = shares_of(spark.createDataFrame([(5,), (6,), (5,)], "account_id long"))
    rows = totals.read(shares)
    assert {5, 6} <= {r.account_id for r in rows.collect()} and rows.count() < 10
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [share" in plan
