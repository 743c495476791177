"""Mix sources to target weights.

Each source's words are laid end to end and cut into fixed-length blocks. The
mix is a row of output slots, dealt to output shards of equal length. How many
slots of a shard each source fills is a multinomial draw, conditioned on the
whole mix meeting every source's target exactly: all slots of all sources are
thrown into the shards by one pseudorandom permutation. Another permutation
per source and pass says which block fills each of its slots, and blocks join
slots by index. Everything is DataFrame operations; reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kakeibo.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WORD_WITH_SPACE_BEFORE = rf"[\x20\x09-\x0D]*{WORD}"
BLOCK_WORDS = 1024
SHARD_SLOTS = 4096
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
ROUNDS = 32
SLOTS_PER_ROW = 100_000


def permuted(x: Column, n: Column, *seed: Column) -> Column:
    """Where a pseudorandom permutation of 0..n-1 puts ``x``.

    A swap-or-not shuffle (Hoang, Morris, Rogaway 2012): each round pairs every
    number with a partner, and a hash of the pair says whether they swap.
    """
    n = F.greatest(n, F.lit(1))

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *seed), n) - at, n)
        return F.when(F.xxhash64(F.greatest(at, partner), turn, *seed) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give to a mix as large as the input.

    ``sizes``: ``source, size``. Sources in code point order, null last, weigh
    ``weights``, repeating. A target stops at ``max_repeats`` times the source's
    size; the rest of its share goes to the others by weight. Returns
    ``source, source_no, source_size, target``, one row per source.
    """
    everything = Window.orderBy("full_at", "source_no")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rank = (F.row_number().over(by_name) - 1).alias("source_no")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select("source", "source_size", rank)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("source_no") % len(weights) + 1)
    most = (F.col("source_size") * max_repeats).cast("double")
    # Sources fill up in the order of most / weight. The first one that does not fill up fixes the level of all behind it.
    levels = (
        sources.withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("filled", F.coalesce(F.sum("most").over(everything.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everything.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("total", F.sum("source_size").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("filled")) / F.col("open_weight"))
    )
    level = F.first(F.when(F.col("weight") * F.col("level") <= F.col("most"), F.col("level")), ignorenulls=True)
    level = level.over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_no", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _placed(rows: DataFrame, count: int) -> DataFrame:
    """Each row's first word in the row of its source's words, ``at``. Running sums go over hashed parts of a source, so none is large."""
    parts = 32 + count // 500_000
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    sums = rows.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_no", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_at"))
    inside = Window.partitionBy("source_no", "part").orderBy("doc_id", "row_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("to", F.sum("size").over(inside))
    return rows.join(sums, ["source_no", "part"]).withColumn("at", F.col("part_at") + F.col("to") - F.col("size")).drop("part", "to", "part_at")


def slots(targets: DataFrame) -> DataFrame:
    """The mix's slots: ``shard, position, source_no, pass_no, block, words`` (taken from the block's start)."""
    size, block = F.col("source_size"), F.lit(BLOCK_WORDS)
    running = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    plan = (
        targets.filter("source_size > 0")
        .withColumn("blocks", F.ceil(size / block))
        .withColumn("passes", F.floor(F.round("target") / size))
        .withColumn("rest", F.round("target").cast("long") - F.col("passes") * size)
        .withColumn("n", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block))
        .withColumn("first", F.coalesce(F.sum("n").over(running), F.lit(0)))
        .withColumn("all", F.sum("n").over(everything))
        .filter("n > 0")
    )
    chunks = plan.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / SLOTS_PER_ROW))))
    start = F.col("chunk") * SLOTS_PER_ROW
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few rows that grow very much
    one = chunks.repartition(tasks, "source_no", "chunk").withColumn("slot", F.explode(F.sequence(start, F.least(start + SLOTS_PER_ROW, F.col("n")) - 1)))
    pass_no, k = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    full = F.floor(size / block)
    one = (
        one.withColumn("position", permuted(F.col("first") + F.col("slot"), F.col("all"), F.lit("position")))
        .withColumn("pass_no", pass_no)
        .withColumn("k", k)
        # The shorter block at a source's end comes last in each pass, so that passes hold what they should.
        .withColumn("block", F.when(F.col("k") < full, permuted(F.col("k"), full, F.col("source_no"), F.col("pass_no"))).otherwise(F.col("k")))
    )
    left = F.when(F.col("pass_no") == F.col("passes"), F.col("rest") - F.col("k") * block).otherwise(block)
    return one.select(
        F.floor(F.col("position") / SHARD_SLOTS).alias("shard"),
        "position",
        "source_no",
        "pass_no",
        "block",
        F.least(block, size - F.col("block") * block, left).alias("words"),
    )


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, row_id: str | None = None) -> DataFrame:
    """Which words of which documents a mix of the sources takes.

    ``docs``: ``doc_id, source, text``; other columns are ignored. A document's
    size is its number of words. Returns one row per input row and slot that
    takes some of its words: ``row_id, doc_id, source, size, source_size,
    target, shard, position, pass_no, start`` (in words) and ``taken``. A row of
    which nothing is taken has one result row, with ``taken`` 0 and nulls for
    the slot. ``row_id`` tells rows that repeat a doc_id apart; the name of a column
    that holds it can be given.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    rows = stored(docs.select("doc_id", "source", size, (F.col(row_id) if row_id else F.monotonically_increasing_id()).alias("row_id")), "sizes")
    targets = stored(source_targets(rows, weights, max_repeats).coalesce(1), "targets")
    known = targets.withColumnRenamed("source", "name")
    rows = rows.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    spans = _placed(rows, rows.count())
    last = F.greatest(F.col("at") + F.col("size") - 1, F.col("at"))
    block = F.explode(F.sequence(F.floor(F.col("at") / BLOCK_WORDS), F.floor(last / BLOCK_WORDS))).alias("block")
    pieces = spans.select("*", block)
    begin = F.greatest(F.col("at"), F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    pieces = pieces.withColumn("begin", begin - F.col("block") * BLOCK_WORDS).withColumn("end", end - F.col("block") * BLOCK_WORDS)
    taken = F.when(F.col("words") > F.col("begin"), F.least("end", "words") - F.col("begin"))
    # Written first, so that the join knows how many slots there are.
    return pieces.join(stored(slots(targets), "slots"), ["source_no", "block"], "left").select(
        "row_id",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "shard",
        "position",
        "pass_no",
        (F.col("block") * BLOCK_WORDS + F.col("begin") - F.col("at")).alias("start"),
        F.coalesce(taken, F.lit(0)).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document that a pass takes whole is one row, with its text unchanged.
    Otherwise each stretch of words taken is a row, without white space behind
    its last word. So a document can have several rows, or none. Rows that
    repeat a doc_id, or have none, are documents of their own. Documents without
    words are not part of the mix.
    """
    columns = docs.columns
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    plan = mix(docs, weights, max_repeats, "_row").filter("taken > 0")
    plan = plan.groupBy(F.col("row_id").alias("_row"), "pass_no").agg(
        F.max("size").alias("_size"), F.sum("taken").alias("_taken"), F.collect_list(F.struct("start", "taken")).alias("_parts")
    )
    whole = F.col("_taken") == F.col("_size")
    plan = plan.select("_row", F.explode(F.when(whole, F.array(F.lit(None).cast("struct<start:bigint,taken:bigint>"))).otherwise(F.col("_parts"))).alias("_part"))
    words = F.regexp_extract_all("text", F.lit(WORD_WITH_SPACE_BEFORE), F.lit(0))
    part = F.array_join(F.slice(words, (F.col("_part.start") + 1).cast("int"), F.col("_part.taken").cast("int")), "")
    text = F.when(F.col("_part").isNull(), F.col("text")).otherwise(part)
    mixed = docs.join(plan, "_row").withColumn("text", text)
    if "n_chars" in columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(columns)
