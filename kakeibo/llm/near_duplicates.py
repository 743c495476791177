"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its distinct five-word shingles. Each of several
"trees" orders all documents by a short sequence of MinHash values. Documents
that share many shingles share a long prefix of that sequence and stand next
to each other. Each document is compared with the neighbours that have the
longest common prefix with it, so the depth of comparison adapts: where few
texts are alike, two shared values are enough; in a dense region the nearest
neighbours share many. Neighbours whose whole signatures agree are candidates,
and every link is confirmed on the full shingle sets.

Where more texts share a prefix than are neighbours, two linked ones can stand
apart. Such dense regions are searched once more, in blocks: whatever is not in
a region's largest group yet is compared with all of the region.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kakeibo.llm.graph import connected_components, linked_labels
from kakeibo.llm.storage import stored
from kakeibo.llm.words import shingle_sets

TREES = 12
DEPTH = 6  # MinHash values that order one tree
MIN_PREFIX = 2  # values two texts must share to be compared at all
NEIGHBOURS = 4  # texts compared before and after each text, in every tree
REGION_PREFIX = 3  # values that the texts of a dense region share; linked texts do in some tree, but for one pair in 5,000 at 0.8
BLOCK_ROWS, BLOCK_SHINGLES = 500, 1_000_000  # of a dense region that one task compares at a time
AGREEMENT_SLACK = 0.2  # by which signatures may agree less than the sets: over four standard deviations
MARKS = 67_108_859  # 8 MB of bits, sent to every task; a prime, so that regular ids spread

_VALUES = TREES * DEPTH
_draw = np.random.default_rng(7)
_FACTOR = _draw.integers(1, 2**63, _VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _draw.integers(0, 2**63, _VALUES, dtype=np.uint64)

_SIGNED = "doc_id bigint, n_shingles bigint, set_hash binary, signature binary, sketch binary"
_ORDERED = "tree int, label binary, doc_id bigint, n_shingles bigint, sketch binary"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """MinHash signature, set size and set hash of each (doc_id, text)."""
    for batch in batches:
        sizes, set_hashes, pending, bounds, out = [], [], [], [0], []

        def flush() -> None:
            if pending:
                values = np.concatenate(pending)
                starts = np.array(bounds[:-1])
                low = [np.minimum.reduceat((values * a + b) >> np.uint64(32), starts) for a, b in zip(_FACTOR, _SHIFT)]
                out.extend(np.stack(low, 1).astype(np.uint32))
                pending.clear()
                bounds[:] = [0]

        for found in shingle_sets(batch.column(1)):
            sizes.append(len(found))
            set_hashes.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            if len(found):
                pending.append(found)
                bounds.append(bounds[-1] + len(found))
                if bounds[-1] > 1 << 18:
                    flush()
        flush()
        signed = iter(out)
        rows = [next(signed) if n else None for n in sizes]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(set_hashes, pa.binary()),
                pa.array([None if r is None else r.tobytes() for r in rows], pa.binary()),
                pa.array([None if r is None else r.astype(np.uint8).tobytes() for r in rows], pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_hash", "signature", "sketch"],
        )


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Rows of a binary column whose values all have one length, as a matrix."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def neighbours(min_similarity: float, mark_ends: bool):
    """Compare each row of sorted batches with the rows just before it.

    Yields candidate pairs (a, b), and a row with only ``tree`` and ``label`` for
    each dense region. With ``mark_ends``, also yields the first and last rows
    of the partition, whose other neighbours lie in the next one.
    """
    pair_names, row_names = ["a", "b"], ["tree", "label", "doc_id", "n_shingles", "sketch"]

    def rows_as_output(rows: pa.Table) -> pa.RecordBatch:
        none = pa.nulls(len(rows), pa.int64())
        columns = [none, none, *(rows[x].combine_chunks() for x in row_names)]
        return pa.RecordBatch.from_arrays(columns, pair_names + row_names)

    def regions(rows: pa.Table, tree: np.ndarray, label: np.ndarray, known: int) -> pa.RecordBatch:
        """Regions with a new row that is further from their first one than neighbours are."""
        i = np.arange(max(known, NEIGHBOURS + 1), len(rows))
        key = np.column_stack([tree, label[:, :REGION_PREFIX]])
        i = i[(key[i] == key[i - NEIGHBOURS - 1]).all(1)]
        some = rows.take(pa.array(i[np.unique(key[i], axis=0, return_index=True)[1]]))
        columns = [some[x].combine_chunks() if x in ("tree", "label") else pa.nulls(len(some), some.schema.field(x).type) for x in row_names]
        return pa.RecordBatch.from_arrays([*(pa.nulls(len(some), pa.int64()) for _ in "ab"), *columns], pair_names + row_names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]).select(row_names)
            if last is None and mark_ends:
                yield rows_as_output(rows.slice(0, NEIGHBOURS + 1))
            known = 0 if last is None else len(last)
            rows = rows if last is None else pa.concat_tables([last, rows]).combine_chunks()
            n = len(rows)
            tree, size, ids = (rows[x].to_numpy() for x in ("tree", "n_shingles", "doc_id"))
            label = _matrix(rows["label"], np.uint32)
            sketch = _matrix(rows["sketch"], np.uint8)
            yield regions(rows, tree, label, known)
            label = label[:, :MIN_PREFIX]
            found = []
            for back in range(1, min(NEIGHBOURS + 1, n)):
                i = np.arange(max(known, back), n)
                j = i - back
                alike = (tree[i] == tree[j]) & (label[i] == label[j]).all(1)
                alike &= np.minimum(size[i], size[j]) >= min_similarity * np.maximum(size[i], size[j])
                i, j = i[alike], j[alike]
                agree = (sketch[i] == sketch[j]).mean(1) >= min_similarity - AGREEMENT_SLACK
                found.append(np.stack([ids[i[agree]], ids[j[agree]]]))
            if found:
                pairs = np.unique(np.sort(np.concatenate(found, 1), axis=0), axis=1)
                none = [pa.nulls(pairs.shape[1], rows.schema.field(x).type) for x in row_names]
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), *none], pair_names + row_names)
            last = rows.slice(max(0, n - NEIGHBOURS - 1))
        if last is not None and mark_ends:
            yield rows_as_output(last)

    return compare


def _marks(ids: DataFrame) -> np.ndarray:
    """A bit map of fixed size with a mark for each doc_id's remainder. Other ids can share a mark."""
    at = F.pmod("doc_id", F.lit(MARKS))
    words = ids.groupBy(F.floor(at / 64).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(doc_id, {MARKS}) % 64))")).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64 + 1, np.int64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()
    return marks.view(np.uint8)


def _sets(marks: np.ndarray):
    """Shingle sets of the documents whose ids are marked."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).fill_null(0).to_numpy() % MARKS
            batch = batch.filter(pa.array((marks[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
            found = [x.tobytes() for x in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    return build


def _confirm(min_similarity: float):
    percent = round(100 * min_similarity)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _partners(min_similarity: float, confirm: bool):
    """Compare the strays of a block with its other rows, across groups.

    Without ``confirm``, yields the rows (a = b) whose signature agrees with
    another's. With it, yields links that join two groups, so fewer than there are rows.
    """
    percent = round(100 * min_similarity)

    def compare(table: pa.Table) -> pa.Table:
        ids, group, size, stray = (table[x].to_numpy().copy() for x in ("doc_id", "component", "n_shingles", "stray"))
        sketch, tree = _matrix(table["sketch"], np.uint8), table["tree"][0].as_py()
        left, right = np.flatnonzero(stray), np.flatnonzero(~stray)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]] if confirm else []
        found = [np.zeros((2, 0), np.int64)]
        for i in left.tolist():
            some = right[(group[right] != group[i]) & (np.minimum(size[right], size[i]) >= min_similarity * np.maximum(size[right], size[i]))]
            same = sketch[some] == sketch[i]
            # Texts can share several regions; the first two compare them. One may be false, as sketches hold only a byte of each value.
            earlier = same.reshape(-1, TREES, DEPTH)[:, :tree, :REGION_PREFIX].all(2).sum(1)
            some = some[(np.count_nonzero(same, 1) >= _VALUES * (min_similarity - AGREEMENT_SLACK)) & (earlier < 2)]
            if confirm and len(some):
                of_i, others = sets[i], np.concatenate([sets[j] for j in some])
                at = np.minimum(np.searchsorted(of_i, others), len(of_i) - 1)
                common = np.add.reduceat((of_i[at] == others).astype(np.int64), np.cumsum([0, *size[some[:-1]]]))
                some = some[100 * common >= percent * (size[i] + size[some] - common)]
                some = some[np.unique(group[some], return_index=True)[1]]
                found.append(np.stack([np.full(len(some), ids[i]), ids[some]]))
                group[np.isin(group, group[some])] = group[i]  # so that the links of a block never form a loop
            elif len(some):
                found.append(np.tile(np.append(ids[some], ids[i]), (2, 1)))
        a, b = np.unique(np.concatenate(found, 1), axis=1)
        return pa.table({"a": a, "b": b})

    return compare


def _across_groups(rows: DataFrame, min_similarity: float, sets: DataFrame | None = None) -> DataFrame:
    """Bring the strays of each region, all but its largest group, together with all its rows, in blocks of bounded size."""
    region = ["tree", "label"]
    groups = rows.groupBy(*region, "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("s"))
    groups = groups.groupBy(*region).agg(F.max(F.struct("n", "s", "component")).alias("main"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    blocks = lambda n, s: F.ceil(F.greatest(n / BLOCK_ROWS, s / BLOCK_SHINGLES))
    groups = groups.filter("n > main.n").select(
        *region,
        F.col("main.component").alias("main"),
        blocks(F.col("n") - F.col("main.n"), F.col("s") - F.col("main.s")).alias("stray_blocks"),
        blocks(F.col("n"), F.col("s")).alias("blocks"),
    )
    rows = rows.join(groups, region)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    mine = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    columns = [*region, "doc_id", "component", "n_shingles", "sketch"]
    strays = rows.filter("component != main").select(*columns, F.lit(True).alias("stray"), mine("stray_blocks").alias("first"), every("blocks").alias("second"))
    others = rows.select(*columns, F.lit(False).alias("stray"), every("stray_blocks").alias("first"), mine("blocks").alias("second"))
    placed = strays.unionByName(others)
    if sets is not None:
        placed = placed.join(sets, "doc_id")
    # A block is little data but much work, so blocks are spread over a fixed number of tasks.
    block = [*region, "first", "second"]
    placed = placed.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *block)
    return placed.groupBy(*block).applyInArrow(_partners(min_similarity, sets is not None), "a bigint, b bigint").distinct()


def candidates(trees: DataFrame, min_similarity: float) -> tuple[DataFrame, DataFrame]:
    """Pairs of documents (a < b) that are neighbours in some tree and whose signatures agree, and the dense regions."""
    order = ["tree", "label", "doc_id"]
    schema = f"a bigint, b bigint, {_ORDERED}"
    inner = trees.repartitionByRange(*order).sortWithinPartitions(*order)
    inner = stored(inner.mapInArrow(neighbours(min_similarity, True), schema), "neighbours")
    # A few rows from the ends of each partition: their number follows the partitions, not the documents.
    ends = inner.filter("a is null and doc_id is not null").select("tree", "label", "doc_id", "n_shingles", "sketch").distinct()
    ends = stored(ends.repartition(1).sortWithinPartitions(*order).mapInArrow(neighbours(min_similarity, False), schema), "neighbours-at-ends")
    found = inner.unionByName(ends)
    regions = found.filter("a is null and doc_id is null").select("tree", _region_label()).distinct()
    return found.filter("a < b").select("a", "b").distinct(), regions


def _region_label():
    return F.expr(f"substring(label, 1, {REGION_PREFIX * 4})").alias("label")


def near_duplicates(docs: DataFrame, min_similarity: float = 0.85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``min_similarity``.

    ``docs``: ``doc_id`` (bigint), ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest doc_id reachable by links. A text without
    words has an empty set and forms its own group, and so does a row without
    doc_id, whose ``component_id`` is null. Rows that repeat a doc_id should
    repeat its text. Words are runs of characters other than ASCII white space,
    compared with A-Z lower-cased.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(_signatures, _SIGNED), "signatures")
    # Equal sets are one text from here on: a text copied many times is compared once.
    classes = (
        signed.filter("set_hash is not null and doc_id is not null")
        .groupBy("set_hash")
        .agg(*(F.min(F.struct("doc_id", "n_shingles", "signature", "sketch"))[x].alias(x) for x in ("doc_id", "n_shingles", "signature", "sketch")))
    )
    trees = classes.select(F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "*").select(
        "tree", F.expr(f"substring(signature, tree * {DEPTH * 4} + 1, {DEPTH * 4})").alias("label"), "doc_id", "n_shingles", "sketch"
    )
    pairs, regions = candidates(trees, min_similarity)
    pairs = stored(pairs, "candidates")
    wanted = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()

    def sets_of(ids: DataFrame) -> DataFrame:
        """Marks keep texts out of the exchange: only shingle sets of likely candidates are moved."""
        found = docs.select("doc_id", "text").mapInArrow(_sets(_marks(ids)), "doc_id bigint, shingles binary")
        return stored(found.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shingles")

    sets = sets_of(wanted)

    def confirmed(some: DataFrame) -> DataFrame:
        left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
        both = some.join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set")
        return stored(both.mapInArrow(_confirm(min_similarity), "a bigint, b bigint"), "links")

    # One candidate per document first; most others then lie within a group already and need no check.
    first = pairs.groupBy("b").agg(F.min("a").alias("a")).unionByName(pairs.groupBy("a").agg(F.max("b").alias("b"))).distinct()
    links = confirmed(first)
    group = stored(linked_labels(links), "first-groups")
    rest = pairs.join(first, ["a", "b"], "left_anti")
    for x in "ab":
        rest = rest.join(group.select(F.col("node").alias(x), F.col("component").alias(f"{x}_group")), x, "left")
    rest = rest.filter("coalesce(a_group, a) != coalesce(b_group, b)").select("a", "b")
    links = links.unionByName(confirmed(rest))

    component = F.coalesce("component", "doc_id").alias("component")
    dense = trees.select("tree", _region_label(), "doc_id", "n_shingles", "sketch").join(regions, ["tree", "label"])
    dense = dense.join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    dense = stored(dense.select("tree", "label", "doc_id", component, "n_shingles", "sketch"), "dense-regions")
    alike = stored(_across_groups(dense, min_similarity).select(F.col("a").alias("doc_id")).distinct(), "alike")
    unread = alike.join(wanted, "doc_id", "left_anti")
    if not unread.isEmpty():
        sets = sets.unionByName(sets_of(unread))
    dense = dense.join(alike, "doc_id", "left_semi")
    links = links.unionByName(stored(_across_groups(dense, min_similarity, sets), "links-in-dense-regions"))
    group = connected_components(links)
    groups = classes.select("set_hash", "doc_id").join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    groups = groups.select("set_hash", F.coalesce("component", "doc_id").alias("component"))
    return (
        signed.select("doc_id", "n_shingles", "set_hash")
        .join(groups, "set_hash", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
