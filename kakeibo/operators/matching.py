"""Merchant matching: exact lookup, similarity join, best match and spelling groups.

The similarity join is exact and never compares all pairs. It uses prefix
filtering over multiset character tokens (Chaudhuri, Ganti and Kaushik, ICDE
2006; Xiao et al., WWW 2008):

* A rounded score of at least ``t`` needs ``200 * L / (la + lb) >= t - 0.5``,
  where L, the LCS length, never exceeds the token overlap O.
* So ``O >= a * (la + lb)`` with ``a = (2t - 1) / 400``, which gives
  ``O >= m(n) = ceil(a * n / (1 - a))`` for a text of length n.
* With all tokens in one global order (rarest first), two such texts must
  share a token among their first ``n - m(n) + 1`` tokens. Any fixed order
  keeps this exact; frequency order only makes prefixes selective, so the
  order comes from a bounded table of the most common tokens.

Each distinct text's prefix is computed in one vectorized pass; candidates
are the equi-join of prefixes on ``(account_id, token)``, then a length
filter, then exact scoring in a vectorized UDF. The join is keyed by account
and token, so work spreads across the cluster.

A long text has many prefix tokens, and each would carry the whole text. Pairs
with a text of more than ``LONG_TEXT`` characters are therefore found another
way: an account's texts of like length meet in blocks, where most pairs are
ruled out by their beginnings. No pair is written before it is scored.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kakeibo.functions.similarity import LONG_TEXT, block_pairs, char_tokens_udf, min_overlap, minhash_udf, prefix_tokens_udf, score_udf
from kakeibo.sources.tables import kept

DEFAULT_THRESHOLD = 85


def exact_match(pending: DataFrame, memory: DataFrame) -> DataFrame:
    """Each pending row's exact memory entry: matched flag and remembered category."""
    mem = memory.select("account_id", "item", F.col("category").alias("_mem_cat"), F.lit(True).alias("_hit"))
    return pending.join(mem, ["account_id", "item"], "left").select(
        *[c for c in pending.columns],
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"),
        F.col("_mem_cat").alias("category_match"),
    )


def unknown_items(pending: DataFrame, memory: DataFrame) -> DataFrame:
    """Distinct pending merchant texts per account with no exact memory entry, with row counts."""
    return (
        pending.filter(F.col("item").isNotNull())
        .join(memory.select("account_id", "item"), ["account_id", "item"], "left_anti")
        .groupBy("account_id", "item")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


# Frequency table size for the token order: a bounded broadcast whatever the data size.
TOKEN_TABLE_SIZE = 1 << 16


def token_frequencies(texts: DataFrame, top: int = TOKEN_TABLE_SIZE) -> dict[str, int]:
    """Document frequency of the ``top`` most common tokens over distinct texts.

    Only this bounded table reaches the driver; rarer tokens are ranked as
    frequency 0, which keeps them first in the prefix order.
    """
    counts = (
        texts.select(F.explode(char_tokens_udf("text")).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("df"))
        .orderBy(F.col("df").desc(), F.col("token"))
        .limit(top)
    )
    return {r.token: r.df for r in counts.collect()}


def prefixes(texts: DataFrame, frequencies: dict[str, int], threshold: int) -> DataFrame:
    """The texts with their length ``n`` and one row per prefix token, at position ``pos`` after the ``earlier`` ones."""
    order = texts.sparkSession.sparkContext.broadcast(frequencies)
    found = texts.select("*", F.length("text").alias("n"), prefix_tokens_udf(order, threshold)("text").alias("_tokens"))
    return found.select("*", F.posexplode("_tokens").alias("pos", "token")).withColumn("earlier", F.slice("_tokens", 1, F.col("pos"))).drop("_tokens")


def short(texts: DataFrame) -> DataFrame:
    """The non-empty texts that prefixes find; ``long_pairs`` has the longer ones."""
    return texts.filter(F.length("text").between(1, LONG_TEXT))


def _candidates(left: DataFrame, right: DataFrame, threshold: int, same_set: bool) -> DataFrame:
    """Candidate pairs (account_id, a, b) of short texts passing the prefix and length filters, each once."""
    texts = short(left).select("account_id", F.lit("L").alias("side"), "text")
    if not same_set:
        texts = texts.unionByName(short(right).select("account_id", F.lit("R").alias("side"), "text"))
    pre = kept(prefixes(texts, token_frequencies(texts.select("text").distinct()), threshold))
    pairs = sharing_prefix(pre.filter(F.col("side") == "L"), pre.filter(F.col("side") == ("L" if same_set else "R")), threshold)
    return pairs.filter(F.col("a") < F.col("b")) if same_set else pairs


# Texts that a block of long texts holds at most, about.
LONG_BLOCK = 200


def long_pairs(left: DataFrame, right: DataFrame, threshold: int, metric: str = "indel", same_set: bool = False) -> DataFrame:
    """Pairs (account_id, a, b, score) that reach the threshold and have a text of more than ``LONG_TEXT`` characters.

    Both inputs hold distinct texts. Lengths fall into levels so wide that only
    neighbouring levels can match; a level's texts are dealt into blocks, and
    each text of ``left`` visits all blocks of its three levels.
    """
    width = max(1e-3, 1.0001 * math.log((401 - 2 * threshold) / (2 * threshold - 1)))
    level = F.floor(F.log(F.length("text")) / width)
    key = ["account_id", "level"]
    # A long text's partner can be somewhat shorter.
    left, right = (side.filter(F.length("text") >= min_overlap(LONG_TEXT + 1, threshold)).select("account_id", level.alias("level"), "text") for side in (left, right))
    parts = right.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / LONG_BLOCK).alias("parts"))
    asking = left.withColumn("level", F.explode(F.sequence(F.col("level") - 1, F.col("level") + 1))).join(parts.hint("merge"), key)
    asking = asking.select(*key, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"), "text")
    asked = right.join(parts.hint("merge"), key).select(*key, F.pmod(F.xxhash64("text"), "parts").alias("part"), F.lit(False).alias("asks"), "text")
    # Comparing takes long for few bytes, so the blocks keep as many tasks as there are partitions.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = asked.unionByName(asking).repartition(tasks, *key, "part").sortWithinPartitions(*key, "part", "asks")
    return blocks.mapInPandas(block_pairs(threshold, metric, same_set), "account_id bigint, a string, b string, score int")


def sharing_prefix(left: DataFrame, right: DataFrame, threshold: int) -> DataFrame:
    """Pairs (account_id, a, b) of ``prefixes`` rows that can reach the threshold, each once if no side repeats a text."""
    lp = left.select("account_id", "token", F.col("text").alias("a"), F.col("n").alias("na"), F.col("pos").alias("ia"), F.col("earlier").alias("ea"))
    rp = right.select("account_id", "token", F.col("text").alias("b"), F.col("n").alias("nb"), F.col("pos").alias("ib"), F.col("earlier").alias("eb"))
    pairs = lp.join(rp, ["account_id", "token"])
    need = F.lit(2 * threshold - 1) * (F.col("na") + F.col("nb"))
    # Length: a score of at least t needs 200 * min(len) / (la + lb) >= t - 0.5.
    fits = F.lit(400) * F.least("na", "nb") >= need
    # Position: all shared tokens follow the first shared one in both orders, so
    # the overlap is at most what is left after it.
    room = F.lit(400) * F.least(F.col("na") - F.col("ia"), F.col("nb") - F.col("ib")) >= need
    # Two texts meet at each token they share; only the first one makes the pair, so no copies have to be moved and removed.
    first = ~F.arrays_overlap("ea", "eb")
    return pairs.filter(fits & room & first).select("account_id", "a", "b")


def empty_pairs(left: DataFrame, right: DataFrame, same_set: bool) -> DataFrame:
    """Two empty texts score 100; tokens cannot find them, so they are paired directly."""
    le = left.filter(F.col("text") == "").select("account_id", F.col("text").alias("a")).distinct()
    if same_set:
        return le.limit(0).select("account_id", "a", F.col("a").alias("b"))
    re = right.filter(F.col("text") == "").select("account_id", F.col("text").alias("b")).distinct()
    return le.join(re, "account_id")


def similarity_pairs(
    left: DataFrame,
    right: DataFrame | None,
    threshold: int = DEFAULT_THRESHOLD,
    metric: str = "indel",
) -> DataFrame:
    """All pairs (account_id, a, b, score) with score >= threshold, a from left and b from right.

    Both inputs have ``account_id`` and ``text``. With ``right=None`` the
    left texts are joined with themselves and each unordered pair appears
    once with ``a < b``. ``threshold`` must be at least 1.
    """
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    same_set = right is None
    left = _distinct_texts(left)
    right_in = left if same_set else _distinct_texts(right)
    cands = _candidates(left, right_in, threshold, same_set)
    cands = cands.unionByName(empty_pairs(left, right_in, same_set))
    scorer = score_udf(metric)
    scored = cands.withColumn("score", scorer("a", "b"))
    return scored.filter(F.col("score") >= threshold).unionByName(long_pairs(left, right_in, threshold, metric, same_set))


def _distinct_texts(texts: DataFrame) -> DataFrame:
    return kept(texts.select("account_id", "text").filter(F.col("text").isNotNull()).distinct())


def similarity_join(
    unknown: DataFrame, memory: DataFrame, threshold: int = DEFAULT_THRESHOLD, metric: str = "indel"
) -> DataFrame:
    """Pairs of an unknown item and a memory key of the same account scoring at least threshold."""
    left = unknown.select("account_id", F.col("item").alias("text"))
    right = memory.select("account_id", F.col("item").alias("text"))
    return similarity_pairs(left, right, threshold, metric).select(
        "account_id", F.col("a").alias("item"), F.col("b").alias("memory_item"), "score"
    )


def best_match(unknown: DataFrame, memory: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per unknown item, the highest-scoring memory key; ties to the earliest inserted key."""
    ranked = pairs.filter(F.col("score") > 0).join(
        memory.select("account_id", F.col("item").alias("memory_item"), "category", "first_pos"),
        ["account_id", "memory_item"],
    )
    best = ranked.groupBy("account_id", "item").agg(
        F.max_by(
            F.struct("memory_item", "category", "score"),
            F.struct(F.col("score"), (-F.col("first_pos")).alias("_p")),
        ).alias("_b")
    )
    return unknown.select("account_id", "item").join(best, ["account_id", "item"], "left").select(
        "account_id",
        "item",
        F.col("_b.memory_item").alias("matched_item"),
        F.col("_b.category").alias("category"),
        F.col("_b.score").alias("score"),
    )


def threshold_report(known: DataFrame, memory: DataFrame, lowest: int = 70) -> DataFrame:
    """What each threshold from ``lowest`` to 100 would match, and how often the match's category is right.

    ``known``: distinct ``account_id, item`` with their true ``category``. Each
    is matched with its best other key of the account's memory.
    """
    pairs = similarity_join(known, memory, lowest).filter(F.col("item") != F.col("memory_item"))
    best = best_match(known, memory, pairs).filter(F.col("score").isNotNull())
    best = best.join(known.select("account_id", "item", F.col("category").alias("truth")), ["account_id", "item"])
    scores = best.groupBy("score").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("category") == F.col("truth")).alias("right"))
    reached = scores.select(F.explode(F.sequence(F.lit(lowest), F.col("score"))).alias("threshold"), "n", "right")
    reached = reached.groupBy("threshold").agg(F.sum("n").alias("n"), F.sum("right").alias("right"))
    thresholds = known.agg(F.count(F.lit(1)).alias("n_items")).select(F.explode(F.sequence(F.lit(lowest), F.lit(100))).alias("threshold"), "n_items")
    return thresholds.join(reached, "threshold", "left").select(
        "threshold",
        "n_items",
        F.coalesce("n", F.lit(0)).alias("n_matched"),
        F.coalesce("right", F.lit(0)).alias("n_right"),
        (F.col("right") / F.col("n")).alias("precision"),
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes``: account_id, node. ``edges``: account_id, a, b (undirected).
    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label. Rounds stop when no label changes; each round's labels are written
    to the session's shared folder, which cuts the lineage.
    """
    # Edges are read every round: materialize them once so scoring is not repeated.
    edges = kept(edges)
    both = edges.select("account_id", F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select("account_id", F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    # Nodes without edges keep themselves as label and take no part in the rounds.
    ends = both.select("account_id", F.col("src").alias("node")).distinct()
    labels = kept(nodes.join(ends, ["account_id", "node"], "left_semi").select("account_id", "node", F.col("node").alias("label")).distinct())
    while True:
        nb = (
            both.join(labels.select("account_id", F.col("node").alias("dst"), F.col("label").alias("_nl")), ["account_id", "dst"])
            .groupBy("account_id", "src")
            .agg(F.min("_nl").alias("_nmin"))
        )
        step = labels.join(nb.withColumnRenamed("src", "node"), ["account_id", "node"], "left").select(
            "account_id",
            "node",
            F.col("label").alias("_old"),
            F.least("label", F.coalesce("_nmin", "label")).alias("label"),
        )
        jumped = step.join(
            step.select("account_id", F.col("node").alias("label"), F.col("label").alias("_ll")),
            ["account_id", "label"],
            "left",
        ).select("account_id", "node", "_old", F.least("label", F.coalesce("_ll", "label")).alias("label"))
        jumped = kept(jumped)
        changed = jumped.filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped.drop("_old")
        if changed == 0:
            break
    return nodes.select("account_id", "node").distinct().join(labels, ["account_id", "node"], "left").select(
        "account_id", "node", F.coalesce("label", "node").alias("label")
    )


def merchant_groups(ledger: DataFrame, memory: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Clusters of each account's merchant spellings linked by similarity >= threshold."""
    nodes = kept(
        ledger.filter(F.col("item").isNotNull())
        .select("account_id", F.col("item").alias("node"))
        .unionByName(memory.select("account_id", F.col("item").alias("node")))
        .distinct()
    )
    edges = similarity_pairs(nodes.select("account_id", F.col("node").alias("text")), None, threshold)
    labels = connected_components(nodes, edges.select("account_id", "a", "b"))
    sizes = Window.partitionBy("account_id", "label")
    return labels.select(
        "account_id",
        F.col("node").alias("item"),
        F.col("label").alias("group_item"),
        F.count(F.lit(1)).over(sizes).alias("group_size"),
    )


def merchant_group_spend(ledger: DataFrame, groups: DataFrame) -> DataFrame:
    """Spend per merchant group across its spellings; each spelling's rows are summed before they meet its group."""
    spellings = ledger.filter(F.col("item").isNotNull()).groupBy("account_id", "item").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n_rows"), F.collect_set("month_code").alias("codes")
    )
    return spellings.join(groups.select("account_id", "item", "group_item"), ["account_id", "item"]).groupBy("account_id", "group_item").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,2)").alias("total"),
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_spellings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("codes")))).cast("long").alias("n_statements"),
    )


def approx_similarity_pairs(
    left: DataFrame,
    right: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    bands: int = 8,
    rows_per_band: int = 2,
    seed: int = 17,
) -> DataFrame:
    """A cheaper similarity join by MinHash banding (LSH) over the same character tokens.

    Texts sharing a band hash within an account become candidates; every
    candidate is then scored exactly, so no returned pair is wrong. Pairs with
    a long text come from ``long_pairs``, as bands hardly tell such texts apart
    and would repeat them. A true
    pair has token Jaccard similarity of at least about 0.73, which with the
    default 8 bands of 2 rows collides with probability above 0.99.
    """
    sig = minhash_udf(bands * rows_per_band, seed)
    left, right = _distinct_texts(left), _distinct_texts(right)

    def banded(df: DataFrame, name: str) -> DataFrame:
        return short(df).withColumn("_sig", sig("text")).select(
            "account_id",
            F.col("text").alias(name),
            F.posexplode(
                F.transform(
                    F.sequence(F.lit(0), F.lit(bands - 1)),
                    lambda i: F.xxhash64(F.slice("_sig", i * rows_per_band + 1, rows_per_band)),
                )
            ).alias("_band", "_hash"),
        )

    l = banded(left, "a")
    r = banded(right, "b")
    cands = l.join(r, ["account_id", "_band", "_hash"]).select("account_id", "a", "b").distinct()
    scored = cands.withColumn("score", score_udf("indel")("a", "b"))
    return scored.filter(F.col("score") >= threshold).unionByName(long_pairs(left, right, threshold))
