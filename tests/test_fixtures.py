"""Hand-built statements, answers and payloads with known results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kakeibo.functions import payloads as PL
from kakeibo.functions.text import money_jpy, money_yen, percent_text, strip_reasoning, ustrip
from kakeibo.operators import analytics as A
from kakeibo.operators import cascade as C
from kakeibo.operators import enrich as E
from kakeibo.sources.memory_files import decode_memory_body

LEDGER = (
    "account_id long, month_code string, row_seq long, txn_ts timestamp_ntz, item string, "
    "amount decimal(18,2), note string, category string"
)


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def statement(spark):
    rows = [
        (1, "2025-05-14", "青空ガス", 9000, "Utilities"),
        (2, "2025-05-14 18:30", "CORNER MART 01", 1200, "Food"),
        (3, "2025-05-15", "CORNER MART 02", 801, "Food"),
        (4, "2025-05-20", "RAIL PASS", 14000, "Transport"),
        (5, "2025-05-28", "HARBOR HOTEL", 60000, "Vacation"),
        (6, "2025-05-30", "HARBOR HOTEL", -10000, "Vacation"),
        (7, "2025-06-01", "BEAN BAR", 500, "Coffee"),
        (8, "2025-06-01", "ひかりベーカリー北店", 500, "Bread"),
        (9, "2025-06-05", "TOY BOX", 3000, "Toys"),
        (10, "2025-06-09", "UNKNOWN", 7000, None),
        (11, "2025-06-10", "CLINIC", None, "Medical"),
        (12, "2025-06-12", "KIOSK", 300, ""),
        (13, None, "RAIL PASS", 14000, "Transport"),
    ]
    data = [
        (1, "202507", seq, _ts(ts), item, None if amt is None else Decimal(amt), None, cat)
        for seq, ts, item, amt, cat in rows
    ]
    # A second statement whose refund cancels its spend: shares are undefined.
    data += [(1, "202508", 1, _ts("2025-06-20"), "A", Decimal(500), None, "X"),
             (1, "202508", 2, _ts("2025-06-21"), "B", Decimal(-500), None, "X")]
    return spark.createDataFrame(data, LEDGER)


def test_totals(statement):
    t = {r.month_code: r for r in A.statement_totals(statement).collect()}
    assert t["202507"].total == Decimal("100301.00") and t["202507"].n_rows == 13
    assert t["202507"].average == pytest.approx(100301 / 12)
    assert t["202508"].total == 0


def test_breakdown_and_distribution(statement):
    b = {r.category: r for r in A.category_breakdown(statement).filter("month_code = '202507'").collect()}
    assert [c for _, c in sorted((r.rank, r.category) for r in b.values())] == [
        "Vacation", "Transport", "Utilities", "Toys", "Food", "Bread", "Coffee", "", "Medical"]
    assert b["Medical"].total == 0 and b["Medical"].n == 0 and b["Medical"].average is None
    assert b["Food"].average == pytest.approx(1000.5)
    assert round(b["Vacation"].pct, 1) == 49.8
    d = {r.category: r for r in A.category_distribution(statement).filter("month_code = '202507'").collect()}
    assert round(d["Vacation"].pct, 1) == 53.6
    assert [d[c].label for c in ["Food", "Bread", "Coffee"]] == ["Food", "Bread", ""]
    assert (d["Food"].show_pct, d["Bread"].show_pct, d["Coffee"].show_pct) == (True, False, False)
    assert d["Vacation"].pct_label == "53.6%" and d["Bread"].pct_label == ""
    zero = A.category_breakdown(statement).filter("month_code = '202508'").collect()
    assert [r.pct for r in zero] == [None]


def test_pending_period_top_daily(statement):
    s = statement.filter("month_code = '202507'")
    assert sorted(r.row_seq for r in C.pending_rows(s).collect()) == [10, 12]
    p = A.statement_period(s).collect()[0]
    assert (p.start_ts, p.end_ts) == (_ts("2025-05-14"), _ts("2025-06-12"))
    top = [r.row_seq for r in A.top_expenses(s).orderBy("pos").collect()]
    assert top == [5, 4, 13, 1, 10, 9, 2, 3, 7, 8]
    daily = {r.day: r.total for r in A.daily_spending(s).collect()}
    assert len(daily) == 10 and daily[dt.date(2025, 5, 14)] == Decimal("10200.00")
    assert daily[dt.date(2025, 6, 10)] == 0


def test_money_and_percent(spark):
    df = spark.createDataFrame([(Decimal("878273.00"), 878273 / 106, 100 * 233697 / 878273)],
                               "t decimal(28,2), a double, p double")
    r = df.select(money_yen("t").alias("y"), money_yen("a").alias("ya"), money_jpy("t").alias("j"),
                  percent_text("p").alias("p")).collect()[0]
    assert (r.y, r.ya, r.j, r.p) == ("¥878,273", "¥8,286", "878,273 JPY", "26.6%")
    df2 = spark.createDataFrame([(Decimal("-1200.00"), Decimal("1234.50"), 1234.56)], "a decimal(28,2), b decimal(28,2), c double")
    r2 = df2.select(money_yen("a"), money_jpy("b"), percent_text("c")).collect()[0]
    assert tuple(r2) == ("¥-1,200", "1,234.5 JPY", "1234.6%")


def test_review_table(spark):
    # Made-up reviewer answers, typed with a full-width space and mixed case.
    cases = [
        ("Y　", "Bread", None, "Food", "accept"),
        ("n", "Bread", "y", "Bread", "evidence"),
        ("N", "Bread", "n", "Gifts", "custom"),
        ("n", "Bread", "Snacks", "Snacks", "answer2"),
        ("n", None, None, "Gifts", "custom"),
        ("yes", None, None, "yes", "answer"),
        ("", None, None, "", "answer"),
    ]
    answers = spark.createDataFrame(
        [(1, "202507.xlsx", i, a1, a2, "Gifts", None, dt.datetime(2025, 7, 1)) for i, (a1, _, a2, _, _) in enumerate(cases)],
        "account_id long, file_name string, row_num long, answer1 string, answer2 string, custom string, shown string, answered_at timestamp_ntz",
    )
    suggested = spark.createDataFrame(
        [(1, "202507", i, f"ITEM{i}", "202507.xlsx", "Food") for i in range(len(cases))],
        "account_id long, month_code string, row_seq long, item string, file_name string, suggestion string",
    )
    evidence = spark.createDataFrame(
        [(f"ITEM{i}", ev) for i, (_, ev, _, _, _) in enumerate(cases) if ev], "item string, category string"
    )
    out = {r.row_seq: r for r in C.apply_reviews(suggested, C.classify_answer(answers), evidence).collect()}
    for i, (_, _, _, final, source) in enumerate(cases):
        assert (out[i].final_category, out[i].source, out[i].reviewed) == (final, source, True)


def test_payloads(spark):
    # Made-up model and search reply bodies, including broken ones.
    bodies = [
        (200, '{"choices":[{"message":{"content":" Food\\n"}}]}', "Food"),
        (200, '{"error":"quota"}', None),
        (200, '{"choices":[]}', None),
        (200, '{"choices":[{"message":{"con', None),
        (500, '{"choices":[{"message":{"content":"Food"}}]}', None),
    ]
    df = spark.createDataFrame([(s, b) for s, b, _ in bodies], "status int, body string")
    got = [r.l for r in df.select(ustrip(PL.completion_content("status", "body")).alias("l")).collect()]
    assert got == [w for _, _, w in bodies]
    search = spark.createDataFrame(
        [('{"results":[{"content":"a"},{"title":"x"},{"content":null},{"content":"c"},{"content":"d"}]}',)], "body string"
    )
    # The first three results: 'a', a missing content and a null content.
    ev = search.select(PL.combine_evidence(PL.search_results("body")).alias("e")).collect()[0].e
    assert ev == "a   "
    long = spark.createDataFrame([("字" * 9000,)], "t string").select(
        F.length(PL.clip("t", 8000)).alias("a"), F.length(PL.clip("t", 200)).alias("b")).collect()[0]
    assert (long.a, long.b) == (8000, 200)


def test_combine_evidence_fixture(spark):
    # Contents a, missing, c, d: the first three give 'a', '' and 'c', each with a space.
    search = spark.createDataFrame(
        [('{"results":[{"content":"a"},{"title":"x"},{"content":"c"},{"content":"d"}]}',)], "body string"
    )
    ev = search.select(PL.combine_evidence(PL.search_results("body")).alias("e")).collect()[0].e
    assert ev == "a  c "


def test_strip_reasoning(spark):
    df = spark.createDataFrame(
        [("<think>a</think>b</think> c",), ("<think>a",), ("a</think> b",), (" plain ",)], "c string"
    )
    assert [r.s for r in df.select(strip_reasoning("c").alias("s")).collect()] == ["c", "<think>a", "a</think> b", " plain "]


def test_memory_bodies():
    assert decode_memory_body('{"a": "x", "b": "y", "a": "z"}') == (True, ["a", "b"], ["z", "y"], [1, 2])
    assert decode_memory_body("{}") == (True, [], [], [])
    assert decode_memory_body('{"a": "x", "b": ') [0] is False
    assert decode_memory_body('{"a": 1}')[0] is False
    assert decode_memory_body('["a"]')[0] is False
    assert decode_memory_body('{"\\u30df\\u30c9\\u30ea": "Food"}') == (True, ["ミドリ"], ["Food"], [1])


def test_label_fallbacks(spark):
    # Made-up recorded replies: one good, one rate-limited.
    replies = spark.createDataFrame(
        [("label", "A", 200, '{"choices":[{"message":{"content":" Food\\n"}}]}', dt.datetime(2025, 1, 1)),
         ("label", "B", 429, '{"error":{"code":429}}', dt.datetime(2025, 1, 1)),
         ("label", "A", 200, '{"choices":[]}', dt.datetime(2024, 1, 1))],
        "kind string, subject string, status int, body string, received_at timestamp_ntz",
    )
    items = spark.createDataFrame([("A",), ("B",), ("C",)], "item string")
    got = {r.item: (r.label, r.error) for r in E.label_items(items, replies).collect()}
    assert got == {"A": ("Food", None), "B": ("Other", "failed"), "C": ("Other", "no reply")}
