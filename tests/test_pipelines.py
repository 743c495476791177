"""End-to-end runs: what they write reads back as the jobs' results."""

from __future__ import annotations

import glob
import os

import pytest
from kakeibo.plans import categorize as PC
from kakeibo.sources import statements as S
from kakeibo.sources.statements import read_ledger


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def tables_with(spark, sf001, folder, name, rows):
    """A tables folder like another one, with one table of its own."""
    os.makedirs(folder)
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        if os.path.basename(path) != f"{name}.parquet":
            os.symlink(path, os.path.join(folder, os.path.basename(path)))
    rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", [PC.categorize_request_audit])
def test_the_ledger_is_built_once(spark, sf001, monkeypatch, job):
    built, current_rows = [], S.current_rows
    monkeypatch.setattr(S, "current_rows", lambda rows: built.append(rows) or current_rows(rows))
    assert not job(spark, sf001).isEmpty()
    assert len(built) == 1
