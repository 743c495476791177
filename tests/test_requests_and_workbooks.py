"""Search requests, request counts, match thresholds, and workbooks as a source of the ledger."""

from __future__ import annotations

import datetime as dt
import os
import sys
import time
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql import functions as F

from kakeibo.functions.similarity import score_udf
from kakeibo.operators import enrich as E
from kakeibo.operators import matching as MT
from kakeibo.sources import workbooks as WB
from kakeibo.sources.statements import LEDGER_SCHEMA

# Python workers cannot import this module, and the search service below runs on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = dt.datetime(2025, 5, 14)
SEARCH = "query string, status int, body string, fetched_at timestamp_ntz"
MODEL = "kind string, subject string, status int, body string, received_at timestamp_ntz"


def made_up_search(request: str) -> tuple[int, str]:
    if "SLOW" in request:
        time.sleep(3)
    return 200, '{"results":[]}'


def test_request_audit(spark):
    good = '{"choices":[{"message":{"content":"Food"}}]}'
    statements = spark.createDataFrame([(1, "202501"), (1, "202502"), (2, "202501")], "account_id long, month_code string")
    cascade = spark.createDataFrame(
        [(1, "202501", "A", "model"), (1, "202501", "A", "model"), (1, "202501", "B", "model"), (1, "202501", None, "model"),
         (1, "202502", "A", "model"), (1, "202502", "C", "exact")],
        "account_id long, month_code string, item string, tier string",
    )
    rejected = spark.createDataFrame([(1, "202502", "C"), (1, "202502", "C"), (1, "202502", "D")], "account_id long, month_code string, item string")
    searched = spark.createDataFrame([("C", 200, ["a shop"]), ("D", 200, [])], "item string, status int, results array<string>")
    replies = spark.createDataFrame([("label", "A", 200, good, DAY), ("label", "B", 500, "{}", DAY), ("evidence", "C", 200, good, DAY)], MODEL)
    got = E.request_audit(statements, cascade, rejected, searched, replies).collect()
    assert sorted(map(tuple, got)) == [(1, "202501", 2, 1, 0, 0), (1, "202502", 1, 1, 1, 1), (2, "202501", 0, 0, 0, 0)]


def test_threshold_report_equals_all_pairs(spark):
    names = ["KIKU CAFE", "KIKU CAFE 2", "KIKU CAF", "TOMA GAS", "TOMA GAS NO.1", "x", ""]
    known = spark.createDataFrame([(1, n, "Food" if "CAF" in n else "Fuel") for n in names] + [(2, "KIKU CAFE", "Food")], "account_id long, item string, category string")
    memory = spark.createDataFrame([(1, n, "Food", i) for i, n in enumerate(names[::2], 1)], "account_id long, item string, category string, first_pos long")
    pairs = known.alias("k").join(memory.alias("m"), F.expr("k.account_id = m.account_id and k.item != m.item"))
    pairs = pairs.select("k.account_id", "k.item", (F.col("k.category") == F.col("m.category")).alias("right"), "first_pos", score_udf("indel")("k.item", "m.item").alias("score"))
    best = {}
    for r in pairs.collect():
        best[r.account_id, r.item] = max(best.get((r.account_id, r.item), (0, 0, False)), (r.score, -r.first_pos, r.right))
    got = {r.threshold: r for r in MT.threshold_report(known, memory).collect()}
    assert sorted(got) == list(range(70, 101)) and got[70].n_matched > got[100].n_matched == 0
    for t, r in got.items():
        hits = [right for score, _, right in best.values() if score >= t]
        assert (r.n_items, r.n_matched, r.n_right) == (len(names) + 1, len(hits), sum(hits))
        assert r.precision == (sum(hits) / len(hits) if hits else None)


def test_altered_workbooks_show(spark, scratch_dir):
    rows = [(7, i, DAY, f"shop {i}", Decimal(i), None, "", "202501") for i in (1, 2, 5)]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    WB.export_statement_workbooks(ledger, scratch_dir).collect()
    cells = WB.read_workbooks(spark, scratch_dir)
    assert WB.compare_with_ledger(cells, ledger).filter("differs").count() == 0
    altered = ledger.withColumn("note", F.when(F.col("row_seq") == 2, "").otherwise(F.col("note")))
    longer = altered.unionByName(ledger.limit(1).withColumn("row_seq", F.lit(9).cast("long")))
    assert sorted(r.position for r in WB.compare_with_ledger(cells, longer).filter("differs").collect()) == [2, 4]
