"""Label lists, prompts, suggestions, review queue, summaries, digests, advice and reports on a made-up statement."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from kakeibo.functions import payloads as PL
from kakeibo.operators import cascade as C
from kakeibo.operators import enrich as E

DAY = dt.datetime(2025, 5, 14, 9, 30)
LEDGER = "account_id long, month_code string, row_seq long, txn_ts timestamp_ntz, item string, amount decimal(18,2), note string, category string"
MODEL = "kind string, subject string, status int, body string, received_at timestamp_ntz"


def reply(text):
    return json.dumps({"choices": [{"message": {"content": text}}]})


def ledger(spark):
    rows = [
        (1, DAY, "GREEN MARKET", "1200.50", "Food"),
        (2, DAY + dt.timedelta(2), "rail", "300", "Travel/旅行"),
        (3, DAY + dt.timedelta(1), "GREEN MARKET", "-200", "Food"),
        (4, None, None, None, "Food"),
        (5, DAY, "new shop", "99.5", None),
    ]
    return spark.createDataFrame([(1, "202507", k, t, i, None if a is None else Decimal(a), None, c) for k, t, i, a, c in rows], LEDGER)


def test_taxonomy_and_prompts(spark):
    labels = spark.createDataFrame([("full", 2, "Fuel"), ("full", 1, "Food/食"), ("full", 2, "Fuel"), ("short", 1, "All")], "list_name string, ordinal int, label string")
    assert sorted(map(tuple, E.taxonomy(labels).collect())) == [(1, "Food/食", "Food/食\nFuel"), (2, "Fuel", "Food/食\nFuel")]
    row = spark.range(1).select(
        PL.evidence_prompt(F.lit("a {shop}"), F.lit("Food/食\nFuel"), F.concat(F.lit("found"), F.repeat(F.lit("x"), 9000))).alias("evidence"),
        PL.advice_prompt(F.lit("the digest"), F.lit(None).cast("string"), "English").alias("advice"),
    ).first()
    head, _, found = row.evidence.partition("Search results:\n")
    assert "\nMerchant: a {shop}\n" in head and "\n- Food/食\n- Fuel\n" in head and "propose a new one" in head
    assert found == "found" + "x" * 7995
    assert "\n\nthe digest\n\n" in row.advice and row.advice.endswith("Write the answer in English.")


def test_suggestions_and_review_queue(spark):
    items = [None, "GREEN MARKET", "GREEN MARKET 2", "asked", "failed", "unknown"]
    pending = spark.createDataFrame([(1, "202507", k, DAY, i, Decimal(k), None, "") for k, i in enumerate(items)], LEDGER)
    memory = spark.createDataFrame([(1, "GREEN MARKET", "Food", 1), (1, "GREEN MARKEX", "Fuel", 2), (2, "unknown", "Food", 1)], "account_id long, item string, category string, first_pos long")
    replies = spark.createDataFrame([("label", "asked", 200, reply(" Fun　\n"), DAY), ("label", "failed", 500, "{}", DAY), ("label", "GREEN MARKET 2", 200, reply("no"), DAY)], MODEL)
    suggested = C.suggest_categories(pending, memory, replies)
    got = {r.row_seq: (r.tier, r.suggestion, r.matched_item, r.score, r.error) for r in suggested.collect()}
    assert got == {
        0: ("model", "Other", None, None, "no item"),
        1: ("exact", "Food", None, None, None),
        2: ("fuzzy", "Food", "GREEN MARKET", 92, None),
        3: ("model", "Fun", None, None, None),
        4: ("model", "Other", None, None, "failed"),
        5: ("model", "Other", None, None, "no reply"),
    }
    queue = {r.row_seq: tuple(r)[3:] for r in C.review_queue(suggested).collect()}
    assert queue[1] == ("exact", "GREEN MARKET", Decimal(1), "Food", None, None, None)
    assert queue[2] == ("fuzzy", "GREEN MARKET 2", Decimal(2), "Food", "GREEN MARKET", 92, None)
    assert queue[3] == ("model", "asked", Decimal(3), "Fun", None, None, DAY.date())
