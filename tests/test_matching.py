"""Similarity join, best match and spelling groups against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kakeibo.functions.similarity import gestalt_score, indel_score, lcs_length
from kakeibo.operators import matching as MT
from kakeibo.plans import categorize as P
from kakeibo.plans import memory as PM


def _dp_lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_lcs_matches_dynamic_programming():
    rng = random.Random(3)
    for _ in range(2000):
        a = "".join(rng.choice("ab あ1") for _ in range(rng.randint(0, 25)))
        b = "".join(rng.choice("ab あ1") for _ in range(rng.randint(0, 25)))
        assert lcs_length(a, b) == _dp_lcs(a, b)


@pytest.mark.parametrize(
    "a,b,indel,gestalt",
    [
        ("CORNER MART 02", "CORNER MART 03", 93, 93),
        ("corner mart 01", "CORNER MART 01", 29, 29),
        ("ＡＢＣ", "ABC", 0, 0),
        ("青空ガス", "青空カス", 75, 75),
        ("ひかりベーカリー北店", "ひかりベーカリー南店", 90, 90),
        ("abcdefghijkXY", "abcdefghijkZW", 85, 85),
        ("abcdefghX", "abcdefghYZ", 84, 84),
        ("abcdeXYZ", "abcdeUVW", 62, 62),
        ("SHOP 010", "SHOP 120", 88, 75),
        ("SHOP 120", "SHOP 010", 88, 88),
        ("", "", 100, 100),
        ("", "x", 0, 0),
    ],
)
def test_scores(a, b, indel, gestalt):
    assert indel_score(a, b) == indel
    assert gestalt_score(a, b) == gestalt


def _random_texts(rng: random.Random, n: int) -> list[str]:
    base = ["CORNER MART", "ひかりベーカリー", "RAIL PASS", "青空ガス", "SHOP", "abcdefghij"]
    out = []
    for _ in range(n):
        t = list(rng.choice(base) + rng.choice(["", " 01", " 02", "北店", " NO.12", "X"]))
        for _ in range(rng.randint(0, 3)):
            op = rng.random()
            pos = rng.randint(0, len(t))
            if op < 0.4 and t:
                del t[min(pos, len(t) - 1)]
            elif op < 0.8:
                t.insert(pos, rng.choice("abcXY 1あ"))
            elif t:
                t[min(pos, len(t) - 1)] = rng.choice("ZQ2")
        out.append("".join(t))
    return out


@pytest.mark.parametrize("metric", ["indel", "gestalt"])
def test_similarity_join_equals_brute_force(spark, metric):
    rng = random.Random(11)
    left_rows, right_rows = [], []
    for acc in (1, 2, 3):
        left_rows += [(acc, t) for t in set(_random_texts(rng, 40))] + [(acc, "")]
        right_rows += [(acc, t) for t in set(_random_texts(rng, 40))] + [(acc, "")]
    left = spark.createDataFrame(left_rows, "account_id long, text string")
    right = spark.createDataFrame(right_rows, "account_id long, text string")
    got = {
        (r.account_id, r.a, r.b, r.score)
        for r in MT.similarity_pairs(left, right, 85, metric).collect()
    }
    scorer = indel_score if metric == "indel" else gestalt_score
    want = set()
    for acc_l, a in set(left_rows):
        for acc_r, b in set(right_rows):
            if acc_l == acc_r:
                s = scorer(a, b)
                if s >= 85:
                    want.add((acc_l, a, b, s))
    assert len(want) > 20
    assert got == want


def _long_texts(rng: random.Random, n: int) -> list[str]:
    """Texts of 60 to 1,000 characters made up for the test, some of them edited copies of others."""
    out = []
    for _ in range(n):
        t = [rng.choice("abcdefghij あいうえお") for _ in range(rng.choice((60, 120, 135, 400, 900)))]
        out.append("".join(t))
        for _ in range(rng.randint(0, len(t) // 4)):
            t[rng.randrange(len(t))] = rng.choice("XYZ")
        out.append("".join(t[rng.randint(0, 9):]))
    return out


@pytest.mark.parametrize("threshold", [70, 85, 100])
def test_long_texts_match_as_by_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(MT, "LONG_BLOCK", 5)
    rng = random.Random(31)
    rows = sorted({(acc, t) for acc in (1, 2) for t in _long_texts(rng, 15)})
    left, right = rows[::2] + rows[1::4], rows[1::2] + rows[::4]
    scored = lambda x, y: [(a, s, t, indel_score(s, t)) for a, s in set(x) for b, t in set(y) if a == b and indel_score(s, t) >= threshold]
    frames = [spark.createDataFrame(x, "account_id long, text string") for x in (left, right, rows)]
    got = sorted(map(tuple, MT.similarity_pairs(frames[0], frames[1], threshold).collect()))
    assert got == sorted(scored(left, right)) and got
    alone = sorted(map(tuple, MT.similarity_pairs(frames[2], None, threshold).collect()))
    assert alone == sorted(x for x in scored(rows, rows) if x[1] < x[2])


def test_texts_that_share_several_tokens_make_one_pair_without_moving_copies(spark):
    rows = [(acc, t) for acc in (1, 2) for t in sorted(set(_random_texts(random.Random(41), 40)))]
    texts = MT.short(spark.createDataFrame(rows, "account_id long, text string"))
    found = MT.prefixes(texts, MT.token_frequencies(texts), 70)
    pairs = MT.sharing_prefix(found, found, 70)
    assert "Aggregate" not in pairs._jdf.queryExecution().executedPlan().toString()
    got = [tuple(r) for r in pairs.collect()]
    assert len(got) == len(set(got))
    assert set(got) >= {(a, s, t) for a, s in rows for b, t in rows if a == b and s and t and indel_score(s, t) >= 70}


def test_group_spend_sums_each_spelling_before_it_meets_its_group(spark):
    rows = [(1, "202401", "SHOP 01", 5), (1, "202402", "SHOP 01", None), (1, "202402", "SHOP 02", 7), (1, "202402", "x", None), (1, "202401", None, 9)]
    ledger = spark.createDataFrame(rows, "account_id long, month_code string, item string, amount int").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    groups = spark.createDataFrame([(1, "SHOP 01", "SHOP 01"), (1, "SHOP 02", "SHOP 01"), (1, "x", "x")], "account_id long, item string, group_item string")
    spend = MT.merchant_group_spend(ledger, groups)
    assert sorted((r.group_item, int(r.total), r.n_rows, r.n_spellings, r.n_statements) for r in spend.collect()) == [("SHOP 01", 12, 3, 2, 2), ("x", 0, 1, 1, 1)]
    # Counting distinct values over all rows would repeat every row.
    assert "Expand" not in spend._jdf.queryExecution().executedPlan().toString()


def test_self_join_and_components(spark):
    rng = random.Random(5)
    rows = [(1, t) for t in set(_random_texts(rng, 60))]
    nodes = spark.createDataFrame(rows, "account_id long, text string")
    pairs = {(r.a, r.b) for r in MT.similarity_pairs(nodes, None, 85).collect()}
    texts = sorted({t for _, t in rows})
    want = {(a, b) for i, a in enumerate(texts) for b in texts[i + 1:] if indel_score(a, b) >= 85}
    assert pairs == want
    labels = MT.connected_components(
        nodes.select("account_id", F.col("text").alias("node")),
        spark.createDataFrame([(1, a, b) for a, b in pairs] or [(1, "x", "x")], "account_id long, a string, b string"),
    )
    got = {r.node: r.label for r in labels.collect()}
    parent = {t: t for t in texts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for t in texts:
        comp.setdefault(find(t), []).append(t)
    want_labels = {t: min(members) for members in comp.values() for t in members}
    assert got == want_labels


def test_best_match_ties_go_to_earliest_key(spark):
    memory = spark.createDataFrame(
        [(1, "CORNER MART 03", "Food", 1), (1, "CORNER MART 01", "Snacks", 2)],
        "account_id long, item string, category string, first_pos long",
    )
    unknown = spark.createDataFrame([(1, "CORNER MART 02", 1)], "account_id long, item string, n_rows long")
    pairs = MT.similarity_join(unknown, memory)
    best = MT.best_match(unknown, memory, pairs).collect()
    assert [(r.matched_item, r.category, r.score) for r in best] == [("CORNER MART 03", "Food", 93)]


def test_join_on_tables_equals_brute_force(spark, sf01):
    unknown = P.unknown_items(spark, sf01).collect()
    memory = PM.read_memory(spark, sf01).collect()
    keys: dict[int, list[str]] = {}
    for m in memory:
        keys.setdefault(m.account_id, []).append(m.item)
    want = set()
    for u in unknown:
        for k in keys.get(u.account_id, []):
            s = indel_score(u.item, k)
            if s >= 85:
                want.add((u.account_id, u.item, k, s))
    got = {(r.account_id, r.item, r.memory_item, r.score) for r in P.similarity_join(spark, sf01).collect()}
    assert got == want
    approx = {(r.account_id, r.item, r.memory_item, r.score) for r in P.approx_similarity_join(spark, sf01).collect()}
    assert approx <= want
    assert len(approx) >= 0.95 * len(want)
