"""How text filters interact: what each one removes, in every order they could run in.

A document is reduced to a bit mask of the filters it fails, and documents with
equal masks are counted together. A recursive query then lengthens each order by
every filter that it does not hold yet; each level adds what that step does to
the counted cells. Only the first part grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kakeibo.llm.storage import stored

# When a text fails each filter. One more, the last, fails texts that an earlier document has too.
FAILURES = {
    "A": "size(words) < 100",
    "B": "100 * size(array_distinct(words)) < 80 * size(words)",
    "C": "100 * (length(text) - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))) > 10 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
COPIES = "E"

_EFFECTS = {
    "kept": ("n", "cell.mask & (applied | bit) = 0"),
    "removed": ("n", "cell.mask & bit != 0 and cell.mask & applied = 0"),
    "redundant": ("n", "cell.mask & bit != 0 and cell.mask & applied != 0"),
    "unique_fails": ("n", "cell.mask = bit"),
    "good_lost": ("good", "cell.mask & bit != 0 and cell.mask & applied = 0"),
    "toxic_lost": ("toxic", "cell.mask & bit != 0 and cell.mask & applied = 0"),
}

_ORDERS = """
with recursive orders (part, filter_order, applied, effects) as (
    select part, '', 0L, cast(array() as array<struct<{names}>>) from {{cells}}
    union all
    select part, concat(filter_order, letter), applied | bit, array_append(effects, struct({effects}))
    from (
        select part, cells, filter_order, applied, effects, inline(filter(array({letters}), x -> x.bit & applied = 0))
        from orders join {{cells}} using (part)
    )
)
select * from orders limit all
"""


def failure_cells(docs: DataFrame, labels: DataFrame, failures: dict[str, str] = FAILURES) -> DataFrame:
    """Count documents by part and failed filters: ``part, mask, n, good, toxic``.

    The mask's lowest bit stands for the first filter, its highest for copies.
    Equal texts are found by their SHA-256. Of those, the rows with the smallest
    doc_id pass; so does a row without doc_id.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    rows = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text)
    rows = rows.select("*", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"))
    mask = " + ".join(f"if({failure}, {1 << k}L, 0L)" for k, failure in enumerate(failures.values()))
    rows = rows.select("doc_id", "part", F.expr(mask).alias("mask"), F.unhex(F.sha2("text", 256)).alias("same"))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic"))
    rows = rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Copies shrink to a few rows before they meet: first by document, then by what else they are counted by.
    kind = ["same", "part", "good", "toxic"]
    rows = rows.groupBy("doc_id", *kind).agg(F.first("mask").alias("mask"), F.count(F.lit(1)).alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")
    first, unnamed = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))), F.sum(F.expr("if(doc_id is null, n, 0)"))
    rows = rows.groupBy(*kind).agg(F.first("mask").alias("mask"), F.sum("n").alias("n"), first.alias("first"), unnamed.alias("unnamed"))
    rows = rows.withColumn("smallest", F.min("first.doc_id").over(Window.partitionBy("same")))
    passing, copies = F.expr("unnamed + if(first.doc_id = smallest, first.n, 0)"), F.col("mask") + (1 << len(failures))
    counted = F.explode(F.array(F.struct("mask", passing.alias("n")), F.struct(copies.alias("mask"), (F.col("n") - passing).alias("n"))))
    rows = rows.select("part", "good", "toxic", counted.alias("cell")).select("part", "good", "toxic", "cell.*").filter("n > 0")
    total = lambda condition: F.sum(F.expr(f"if({condition}, n, 0)")).cast("long")
    return rows.groupBy("part", "mask").agg(total("true").alias("n"), total("good").alias("good"), total("toxic").alias("toxic"))


def order_effects(cells: DataFrame, letters: str) -> DataFrame:
    """What each step of every order of the filters does to the counted documents.

    ``cells``: ``part, mask, n, good, toxic``, where bit k of the mask tells
    whether the filter ``letters[k]`` fails. Returns one row per part, order and
    step: ``part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley``. Orders grow with the factorial of the
    number of filters.
    """
    parts = stored(cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")), "filter-cells")
    effects = ", ".join(f"aggregate(filter(cells, cell -> {of}), 0L, (sum, cell) -> sum + cell.{n}) as {name}" for name, (n, of) in _EFFECTS.items())
    table = ", ".join(f"struct('{x}' as letter, {1 << k}L as bit)" for k, x in enumerate(letters))
    query = _ORDERS.format(names=", ".join(f"{x}: bigint" for x in _EFFECTS), effects=effects, letters=table)
    found = cells.sparkSession.sql(query, cells=parts).filter(F.length("filter_order") == len(letters))
    steps = found.select("part", "filter_order", F.posexplode("effects").alias("at", "effect"))
    steps = steps.select("part", "filter_order", (F.col("at") + 1).alias("step"), "effect.*")
    letter = F.expr("substring(filter_order, step, 1)")
    totals = steps.groupBy("part", letter.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return steps.withColumn("letter", letter).join(totals, ["part", "letter"]).select(*steps.columns, "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame, failures: dict[str, str] = FAILURES) -> DataFrame:
    """Effects of the filters and of removing copies, for every language and order (see ``order_effects``).

    ``docs``: ``doc_id, text, lang``; ``labels``: ``doc_id, quality, toxic``;
    other columns are ignored. A null text counts as empty, a null language as
    the part named ''. Rows that repeat a doc_id count one by one. An empty
    table has no parts.
    """
    return order_effects(failure_cells(docs, labels, failures), "".join(failures) + COPIES)
