"""Text rules against plain Python on generated inputs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from kakeibo.functions.text import money_jpy, money_yen, parse_date_text, percent_text, ustrip

WHITESPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0        　"
TEXT = st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("aYnｙ食x​")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_ustrip_matches_python_strip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(ustrip("t").alias("s")).collect()]
    assert got == [t.strip() for t in texts]


def _python_parse(text: str):
    """The accepted date texts, checked with the standard library."""
    patterns = [
        (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d"),
        (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
        (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
        (r"\d{4}年\d{1,2}月\d{1,2}日", "%Y年%m月%d日"),
    ]
    for rx, fmt in patterns:
        if re.fullmatch(rx, text, flags=re.ASCII):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


DATE_PIECES = st.tuples(
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61)
)


@st.composite
def date_texts(draw):
    y, m, d, h, s = draw(DATE_PIECES)
    form = draw(st.integers(0, 6))
    return [
        f"{y:04d}/{m:02d}/{d:02d}",
        f"{y:04d}-{m:02d}-{d:02d}",
        f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{s:02d}:{s:02d}",
        f"{y}年{m}月{d}日",
        f"{y}/{m}/{d}",
        f" {y:04d}-{m:02d}-{d:02d}",
        draw(st.sampled_from(["??", "#VALUE!", "N/A", "—", "未定", "0", "Date", ""])),
    ][form]


@settings(max_examples=20, deadline=None)
@given(st.lists(date_texts(), min_size=1, max_size=40))
def test_date_texts_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_date_text("t").alias("ts")).collect()]
    assert got == [_python_parse(t) for t in texts]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False, allow_infinity=False), min_size=1, max_size=40))
def test_money_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(28,2)")
    got = [(r.y, r.j) for r in df.select(money_yen("v").alias("y"), money_jpy("v").alias("j")).collect()]
    want = []
    for v in values:
        whole = v.quantize(Decimal(1), rounding=ROUND_HALF_EVEN)
        yen = "¥" + f"{int(whole):,}"
        text = f"{v:,.2f}".rstrip("0").rstrip(".")
        want.append((yen, text + " JPY"))
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-5000, max_value=5000, allow_nan=False, allow_infinity=False), min_size=1, max_size=40))
def test_percent_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.p for r in df.select(percent_text("v").alias("p")).collect()]
    assert got == [f"{v:.1f}%" for v in values]
