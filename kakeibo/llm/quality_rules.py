"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

All measures are built-in functions over whole texts. A rule compares a measure,
or its share of another one in percent, with a lowest and a highest value, in
whole numbers, so that no verdict depends on rounding.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words whose repetition counts

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to in is that it for was on with as are be by at from this or an have not you
    der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden
    de la le et les un une du en que est pour dans qui au par sur il pas plus
    el y los se del las por con no su para al lo como o si sobre este entre ya
    a
""".split()


class Threshold(NamedTuple):
    """``measure`` must lie between two bounds: in percent of ``of``, or as it is where that is empty."""

    name: str
    measure: str
    of: str = ""
    least: int | None = None
    most: int | None = None


BASE_RULES = (
    Threshold("few words", "n_words", least=10),
    Threshold("repeated words", "n_repeat_words", "n_words", most=20),
)

RULES = (
    Threshold("word length", "word_chars", "n_words", least=250, most=1200),
    Threshold("symbols", "n_symbols", "n_words", most=10),
    Threshold("stop words", "n_stop_words", "n_words", least=5),
    Threshold("repeated lines", "n_dup_lines", "n_lines", most=40),
)


def measures(docs: DataFrame) -> DataFrame:
    """Counts of each text: ``doc_id``, words, their characters, symbols, stop words, lines and repetitions.

    Each step stands in a projection of its own, as later ones use its result more than once.
    """
    length = lambda column: F.size(column).cast("long")
    text, words, lines, windows, order, starts = (F.col(x) for x in ("text", "words", "lines", "windows", "order", "starts"))
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select(
        "doc_id",
        "text",
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD)).alias("lines"),
    )
    rows = rows.select(
        "doc_id",
        length(words).alias("n_words"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        length(F.filter(words, lambda word: word.isin(STOP_WORDS))).alias("n_stop_words"),
        length(lines).alias("n_lines"),
        (length(lines) - length(F.array_distinct(lines))).alias("n_dup_lines"),
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
            lambda word, at: F.xxhash64(word, *(F.get(words, at + k) for k in range(1, WINDOW))),
        ).alias("windows"),
    )
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines"]
    # Windows in order of their hash, so that equal ones are neighbours; only for texts that repeat any.
    in_order = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    rows = rows.select(*counts, F.when(F.size(F.array_distinct(windows)) < F.size(windows), in_order).alias("order"))
    same = lambda one, at: F.get(order, at)["window"] == one["window"]
    twice = F.filter(order, lambda one, at: same(one, at - 1) | same(one, at + 1))
    rows = rows.select(*counts, F.sort_array(F.transform(twice, lambda one: one["at"])).alias("starts"))
    # A repeated window adds the words up to the next one's start, and at most its own.
    added = F.transform(starts, lambda start, at: F.least(F.coalesce(F.get(starts, at + 1) - start, F.lit(WINDOW)), F.lit(WINDOW)))
    return rows.select(*counts, F.coalesce(F.aggregate(added, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long")).alias("n_repeat_words"))


def failed_rules(rules: Sequence[Threshold]) -> Column:
    """Names of the rules that a row of measures fails."""

    def broken(rule: Threshold) -> Column:
        value, unit = F.col(rule.measure) * (100 if rule.of else 1), F.col(rule.of) if rule.of else F.lit(1)
        outside = [] if rule.least is None else [value < rule.least * unit]
        outside += [] if rule.most is None else [value > rule.most * unit]
        return F.when(reduce(Column.__or__, outside, F.lit(False)), F.lit(rule.name))

    return F.array_compact(F.array(*map(broken, rules))) if rules else F.array().cast("array<string>")


def check_quality(docs: DataFrame, rules: Sequence[Threshold] = RULES, base_rules: Sequence[Threshold] = BASE_RULES) -> DataFrame:
    """Measures and verdict of every text.

    ``docs``: ``doc_id``, ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, the measures, ``failed`` (names of all broken
    rules), ``base_failed`` and ``kept``. A null text counts as empty and fails
    for its few words. Words are runs of characters other than ASCII white
    space and compare with case; stop words are lower-case, so shouted texts
    have none. Repeated rows are judged one by one.
    """
    base, other = failed_rules(base_rules), failed_rules(rules)
    return measures(docs).select(
        "*", F.concat(base, other).alias("failed"), (F.size(base) > 0).alias("base_failed"), (F.size(base) + F.size(other) == 0).alias("kept")
    )
