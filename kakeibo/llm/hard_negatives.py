"""Hard negatives for contrastive training, mined by Fagin's threshold algorithm.

For each anchor vector, its positives are the best-scoring vectors of its own
label; a hard negative is a vector of another label that scores somewhat below
a positive. Scores are inner products of whole numbers, so every comparison is
exact.

Candidates are dealt into blocks, and anchors visit every block. A block keeps
one list of its rows per dimension, in order of value. An anchor reads all lists
at once, from the end that its own sign prefers, and scores each row it meets in
full. The values at the reading position bound the score of all rows not met
yet. The search of a window of scores ends once that bound is strictly below
the window's last place, so ties are kept. The best rows of the blocks are the
best of all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kakeibo.llm.storage import stored

SCALE = 256
LARGEST = 1 << 25  # of a scaled component: products of vectors with up to 4,096 dimensions then fit a long
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 8192
FIRST_DEPTH = 16  # places read in each list at first; the depth then doubles

_VECTORS = "vec_id bigint, label string, dims int, vector binary"


def _scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as whole numbers, floor(256 x); rows that cannot be compared are left out."""
    for batch in batches:
        found = []
        for vector in batch.column(2).to_pylist():
            x = np.array([np.nan] if not vector or None in vector else vector, np.float64)
            with np.errstate(over="ignore", invalid="ignore"):
                x = np.floor(x * SCALE)
            found.append(x.astype("<i4").tobytes() if (np.abs(x) < LARGEST).all() else None)
        dims = pa.array([len(x) // 4 if x else 0 for x in found], pa.int32())
        columns = [batch.column(0), batch.column(1), dims, pa.array(found, pa.binary())]
        rows = pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "dims", "vector"])
        yield rows.filter(pa.array([x is not None for x in found], pa.bool_()))


class _Block:
    """Rows of a block with one list per dimension, in ascending order of value."""

    def __init__(self, vectors: pa.ChunkedArray) -> None:
        rows = np.frombuffer(b"".join(vectors.to_pylist()), "<i4").reshape(len(vectors), -1)
        # Doubles hold these sums exactly unless components are very large.
        self.largest = int(np.abs(rows).max(initial=1))
        self.rows = rows.astype(np.float64)
        self.lists = np.argsort(self.rows, 0, kind="stable").T.copy()
        self.values = np.take_along_axis(self.rows.T, self.lists, 1)

    def search(self, anchor: np.ndarray, finished: Callable[[np.ndarray, np.ndarray, float], bool]) -> tuple[np.ndarray, np.ndarray]:
        """Rows met and their scores, in the order met, until ``finished(rows, scores, bound)`` or all are met."""
        n, dims = self.rows.shape
        exact = self.largest * int(np.abs(anchor).max(initial=1)) * dims < 1 << 53
        table, anchor = (self.rows, anchor.astype(np.float64)) if exact else (self.rows.astype(np.int64), anchor.astype(np.int64))
        used = np.flatnonzero(anchor)
        down = anchor[used] > 0
        new, met, rows, scores = np.ones(n, bool), 0, [], []
        depth, stop = 0, FIRST_DEPTH
        while True:
            stop = min(stop, n)
            places = np.where(down[:, None], np.arange(n - 1 - depth, n - 1 - stop, -1), np.arange(depth, stop))
            here = np.zeros(n, bool)
            here[self.lists[used[:, None], places]] = True
            some = np.flatnonzero(here & new) if stop < n else np.flatnonzero(new)
            new[some] = False
            met += len(some)
            rows.append(some)
            scores.append((table[some] @ anchor).astype(np.int64))
            bound = int((self.values[used, places[:, -1]].astype(table.dtype) * anchor[used]).sum()) if len(used) else 0
            if met == n or finished(rows[-1], scores[-1], bound):
                return np.concatenate(rows), np.concatenate(scores)
            depth, stop = stop, 2 * stop


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _positives(k: int):
    """The best ``k`` rows of a block for each anchor, which all have its label."""

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(anchors):
            ids, block = rows["vec_id"].to_numpy(), _Block(rows["vector"])
            for own, vector in zip(anchors["vec_id"].to_pylist(), anchors["vector"].to_pylist()):
                top = np.zeros(0, np.int64)

                def finished(met: np.ndarray, scores: np.ndarray, bound: int) -> bool:
                    nonlocal top
                    top = np.sort(np.append(top, scores[ids[met] != own]))[-k:]
                    return len(top) == k and bound < top[0]

                met, scores = block.search(np.frombuffer(vector, "<i4"), finished)
                met, scores = met[ids[met] != own], scores[ids[met] != own]
                at = _best(ids[met], scores, k)
                found.append((np.full(len(at), own), ids[met[at]], scores[at]))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score"], columns)))

    return find


def _negatives(k: int, least: int, most: int):
    """The best ``k`` rows of a block for each anchor and positive, of other labels and within the positive's window of scores."""

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(anchors):
            ids, labels, block = rows["vec_id"].to_numpy(), np.array(rows["label"].to_pylist(), object), _Block(rows["vector"])
            for own, label, vector, positives in zip(*(anchors[x].to_pylist() for x in ("vec_id", "label", "vector", "positives"))):
                other = labels != label
                windows = [(p["positive_id"], p["positive_score"]) for p in positives]
                inside = lambda scores, p: (100 * scores >= least * p) & (100 * scores <= most * p)
                tops = [np.zeros(0, np.int64) for _ in windows]

                def finished(met: np.ndarray, scores: np.ndarray, bound: int) -> bool:
                    scores, done = scores[other[met]], True
                    for at, (_, p) in enumerate(windows):
                        tops[at] = np.sort(np.append(tops[at], scores[inside(scores, p)]))[-k:]
                        done &= 100 * bound < least * p or (len(tops[at]) == k and bound < tops[at][0])
                    return done

                met, scores = block.search(np.frombuffer(vector, "<i4"), finished)
                met, scores = met[other[met]], scores[other[met]]
                for positive, p in windows:
                    some = np.flatnonzero(inside(scores, p))
                    some = some[_best(ids[met[some]], scores[some], k)]
                    found.append((np.full(len(some), own), np.full(len(some), positive), ids[met[some]], np.full(len(some), p), scores[some]))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], columns)))

    return find


def _visited(rows: DataFrame, anchors: DataFrame, keys: list[str], find: Callable, schema: str) -> DataFrame:
    """Bring every anchor together with every block of the rows that share its keys.

    Blocks and runs of anchors are bounded, so a frequent key becomes many groups. They are
    little data but much work, so they are spread over a fixed number of tasks.
    """
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    mine = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    count = lambda df, size, name: df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / size).alias(name))
    counts = count(rows, BLOCK_ROWS, "blocks").join(count(anchors, BLOCK_ANCHORS, "runs"), keys)
    group = [*keys, "block", "run"]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = rows.join(counts, keys).select("*", mine("blocks").alias("block"), every("runs").alias("run"))
    right = anchors.join(counts, keys).select("*", every("blocks").alias("block"), mine("runs").alias("run"))
    left, right = (x.drop("blocks", "runs").repartition(tasks, *group) for x in (left, right))
    return left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(find, schema)


def _leading(rows: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score ``least`` to ``most`` percent of the positive.

    ``embeddings``: ``vec_id`` (bigint), ``label``, ``embedding`` (array of
    numbers); ``is_anchor`` is a condition on ``vec_id``. Other columns are
    ignored. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; anchors and positives without a hard
    negative do not appear. Higher scores come first, ties by smaller vec_id.
    Rows take no part if vec_id, label or vector is null, if the vector is
    empty, or if a component is null, not finite, or 131,072 or more in size.
    Vectors are compared only with those of their own length. Of rows that
    repeat a vec_id, the one with the smallest label and vector counts.
    """
    rows = embeddings.select("vec_id", F.col("label").cast("string").alias("label"), "embedding").filter("vec_id is not null and label is not null")
    rows = rows.mapInArrow(_scaled, _VECTORS).groupBy("vec_id").agg(F.min(F.struct("label", "dims", "vector")).alias("row"))
    rows = stored(rows.select("vec_id", "row.*"), "scaled-vectors")
    anchors = stored(rows.filter(is_anchor), "anchors")
    found = _visited(rows, anchors, ["dims", "label"], _positives(n_positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    positives = _leading(found, ["anchor_id"], "positive_score", "positive_id", n_positives).filter("positive_score >= 0")
    positives = positives.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = stored(anchors.join(positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "anchors-with-positives")
    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    found = _visited(rows, anchors, ["dims"], _negatives(n_negatives, least, most), schema)
    found = _leading(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
