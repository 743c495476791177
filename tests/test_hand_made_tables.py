"""Matching, memory, replies and ledger merges on small made-up tables with known results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kakeibo.operators import enrich as E
from kakeibo.operators import matching as MT
from kakeibo.sources import memory_files as MF

DAY = dt.datetime(2025, 5, 14)
MEMORY = "account_id long, item string, category string, first_pos long"
SEARCH = "query string, status int, body string, fetched_at timestamp_ntz"
MODEL = "kind string, subject string, status int, body string, received_at timestamp_ntz"


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=str)


def test_exact_match_and_unknown_items(spark):
    pending = spark.createDataFrame(
        [(1, "202501", 1, "A"), (1, "202501", 2, "a"), (1, "202501", 3, None), (1, "202502", 1, "a"), (2, "202501", 1, "A")],
        "account_id long, month_code string, row_seq long, item string",
    )
    memory = spark.createDataFrame([(1, "A", "Food", 1), (2, "B", "Fuel", 1)], MEMORY)
    found = MT.exact_match(pending, memory)
    assert _rows(found.filter("matched"), "account_id", "row_seq", "category_match") == [(1, 1, "Food")]
    assert found.count() == 5
    assert _rows(MT.unknown_items(pending, memory)) == [(1, "a", 2), (2, "A", 1)]


def test_memory_versions(spark):
    files = spark.createDataFrame(
        [(1, 1, DAY, '{"A":"x","B":"y"}'), (1, 2, DAY, '{"A":"z","C":"y"}'), (1, 3, DAY, '{"A":'), (2, 1, DAY, '{"A":"x","B":"y","A":"w"}')],
        "account_id long, version long, saved_at timestamp_ntz, body string",
    )
    assert _rows(MF.memory_changes(files)) == [
        (1, 2, "A", "changed", "x", "z"), (1, 2, "B", "removed", "y", None), (1, 2, "C", "added", None, "y"),
    ]
    assert _rows(MF.invalid_memories(files)) == [(1, 3)]
    assert _rows(MF.read_memory(files), "account_id", "item", "category") == [(2, "A", "w"), (2, "B", "y")]
    assert _rows(MF.memory_size(MF.read_memory(files))) == [(2, 2)]


def test_search_evidence(spark):
    found = '{"results":[{"content":"one"},{"content":null},{"content":"three"},{"content":"four"}]}'
    searches = spark.createDataFrame(
        [("A", 500, "{}", DAY), ("A", 200, found, DAY + dt.timedelta(1)), ("B", 200, '{"results":[]}', DAY), ("C", 429, found, DAY)], SEARCH
    )
    items = spark.createDataFrame([("A",), ("A",), ("B",), ("C",), ("D",)], "item string")
    searched = E.search_items(items, searches)
    assert _rows(searched) == [
        ("A", 200, ["one", None, "three"]), ("B", 200, []), ("C", 429, ["one", None, "three"]), ("D", None, None),
    ]
    assert _rows(E.usable_searches(searches), "query", "usable") == [("A", False), ("A", True), ("B", False), ("C", False)]
    good = '{"choices":[{"message":{"content":" Food\\n"}}]}'
    replies = spark.createDataFrame([("evidence", "A", 200, good, DAY), ("evidence", "B", 200, good, DAY), ("label", "C", 200, "[", DAY)], MODEL)
    assert _rows(E.classify_with_evidence(searched, replies)) == [("A", "Food", "one  three ")]
    assert _rows(E.reply_failures(replies, searches)) == [
        ("model", "evidence", "ok", 2, 2), ("model", "label", "bad_json", 1, 1),
        ("search", "search", "empty", 1, 1), ("search", "search", "http_error", 2, 2), ("search", "search", "ok", 1, 1),
    ]
