"""Quality rules, filter audit and hard negatives against plain Python versions. All texts and vectors are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from kakeibo.llm.filter_audit import audit_filters
from kakeibo.llm.hard_negatives import mine_hard_negatives
from kakeibo.llm.quality_rules import check_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_texts() -> list[str | None]:
    """Short, long, repeating, symbol-ridden and shouted texts, and ones with unusual white space."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(1, 7)))
    texts = [None, "", " \t\n", "one", "a b c d e", "a a a a a a", "a b c d e a b c d e f", "x\x0by\x0cz\r\nz\x85w　v", "é 😀 # < | >"]
    for k in range(60):
        words = [word() if draw.random() < 0.7 else "the" for _ in range(draw.choice([8, 12, 40, 130, 300]))]
        if k % 4 == 0:
            start = draw.randrange(len(words))
            words[start:start] = words[start : start + draw.choice([3, 5, 9])] * 3
        if k % 5 == 0:
            words = [w + draw.choice(["", "#", "&&", "$"]) for w in words]
        if k % 7 == 0:
            words = [w.upper() for w in words]
        lines = [" ".join(words[at : at + 9]) for at in range(0, len(words), 9)]
        texts.append("\n".join(lines + lines[:1] * (k % 3) + [" ", ""]))
    return texts + ["so it goes on " * 30_000] + texts[5:30]


def test_measures_and_verdicts_equal_a_plain_version(spark):
    texts = odd_texts()
    rows = [(k if k % 9 else None, t, k, "clash") for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int, words string")
    got = Counter(tuple(r[x] for x in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) for r in check_quality(table).collect())
    want: Counter = Counter()
    for i, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed] += 1
    assert got == want


def test_rules_name_what_is_wrong(spark):
    good = "the cat sat on a mat and it was happy to be at home with you"
    texts = [good, good.upper(), good.replace(" ", " | "), " ".join(x * 9 for x in good.split()) + " the the", "the cat", f"{good}\n" + "it is so\n" * 3]
    rows = check_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r.failed for r in rows] == [[], ["stop words"], ["word length", "symbols"], ["word length"], ["few words"], ["repeated words", "repeated lines"]]
    assert [r.kept for r in rows] == [not r.failed for r in rows]
    assert check_quality(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_audit_equals_running_the_filters_in_every_order(spark):
    texts = odd_texts()
    rows = [(None if k == 70 else k if k != 71 else 70, t, ["en", "de", None, ""][k % 4], "clash") for k, t in enumerate(texts)]
    rows += [rows[20], rows[20]]  # repeated rows
    marks = {k: (k % 3 == 0, k % 5 == 0) for k in range(0, len(texts), 2)}
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, part string")
    labels = spark.createDataFrame([(k, int(g), int(t)) for k, (g, t) in marks.items()] + [(None, 1, 1), (10_000, None, 1)], "doc_id bigint, quality int, toxic int")
    least: dict = {}
    for i, text, *_ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    docs: dict[str, list] = {}
    for i, text, lang, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)}
        fails |= {"D": bool(re.search("[#$%&*|]", text)), "E": i is not None and i > least[text]}
        docs.setdefault(lang or "", []).append(({x for x in fails if fails[x]}, *marks.get(i, (False, False))))
    want = {}
    for part, some in docs.items():
        total: Counter = Counter()
        for order in map("".join, permutations("ABCDE")):
            left, gone = list(some), []
            for step, x in enumerate(order, 1):
                here = [d for d in left if x in d[0]]
                left = [d for d in left if x not in d[0]]
                total[x] += len(here)
                want[part, order, step] = [len(left), len(here), sum(x in d[0] for d in gone), sum(d[0] == {x} for d in some), sum(d[1] for d in here), sum(d[2] for d in here)]
                gone += here
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in audit_filters(table, labels).collect()}
    assert len(want) == 3 * 600 and got == want
    assert audit_filters(table.limit(0), labels).count() == 0


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((6, 12))
    rows = [(k, int(draw.integers(4)) if k % 3 else 1, (centres[k % 6] + 0.6 * draw.standard_normal(12)).tolist()) for k in range(900)]
    rows += [(900 + k, k % 2, rows[10][2]) for k in range(12)]  # equal vectors, so ties
    rows += [(930, None, rows[0][2]), (940, 1, None), (950, 1, []), (960, 1, [float("inf")] * 12), (970, 1, [None] * 12), (None, 1, rows[0][2]), (980, 0, [0.0] * 12), (990, 1, [1.0, 2.0]), (1000, 1, [1e9] * 12)]
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i is not None and label is not None and v and None not in v and all(abs(x) < 1e6 for x in v)}
    want = set()
    for a, (label, v) in usable.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a and len(w) == len(v))
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            hard = [(n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            want |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(hard[:3], 1)}
    table = spark.createDataFrame([(*r, "clash") for r in rows + rows[:40]], "vec_id bigint, label int, embedding array<double>, rank string")
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(want) > 800 and len(got) == len(want) and set(got) == want
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_negatives_of_several_blocks(spark, monkeypatch):
    """Small blocks give the same result as one."""
    import kakeibo.llm.hard_negatives as mining

    draw = np.random.default_rng(9)
    rows = spark.createDataFrame([(k, k % 3, draw.standard_normal(6).tolist()) for k in range(400)], "vec_id bigint, label int, embedding array<double>")
    found = []
    for size in (8192, 70):
        monkeypatch.setattr(mining, "BLOCK_ROWS", size)
        monkeypatch.setattr(mining, "BLOCK_ANCHORS", size // 7)
        found.append(sorted(map(tuple, mining.mine_hard_negatives(rows, F.col("vec_id") % 10 == 0).collect())))
    assert found[0] and found[0] == found[1]
