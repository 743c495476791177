"""Near-duplicate embeddings by a subspace pigeonhole join.

Two unit vectors with cosine c are sqrt(2 - 2c) apart. Rotated and split into
blocks, at least one block of a linked pair must hold no more than its
proportional share of the squared distance. So each block is joined by range
on its own, and the union of what the blocks find is verified exactly. A pair
counts in the first block that finds it, so no list of pairs is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kakeibo.llm.graph import connected_components
from kakeibo.llm.storage import stored
from kakeibo.llm.words import Remembered

BLOCK_DIMS = 8
ROWS_PER_CHUNK = 1500
SLACK = 1e-5  # of the squared distance, for coordinates kept in single precision

_VECTORS = "vec_id bigint, label string, same binary, dims bigint, vector binary"


@Remembered
def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation, which spreads the distance of any pair evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, in single precision where that is exact; null where a vector cannot be compared."""
    for batch in batches:
        found, same, dims = [], [], []
        for label, vector in zip(batch.column(1), batch.column(2).to_pylist()):
            x = np.array([np.nan] if not vector or None in vector else vector, np.float64)
            usable = label.is_valid and np.isfinite(x).all() and x.any()
            with np.errstate(over="ignore"):
                single = x.astype(np.float32)
            found.append((single if (single == x).all() else x).tobytes() if usable else None)
            same.append(blake2b(x.tobytes() + str(label).encode(), digest_size=16).digest() if usable else None)
            dims.append(len(x))
        columns = [pa.array(same, pa.binary()), pa.array(dims, pa.int64()), pa.array(found, pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["vec_id", "label", "same", "dims", "vector"])


def _units(vectors: list[bytes], dims: int) -> np.ndarray:
    """Unit vectors in double precision."""
    x = np.array([np.frombuffer(v, np.float32 if len(v) == 4 * dims else np.float64) for v in vectors], np.float64).reshape(-1, dims)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _turned(unit: np.ndarray) -> np.ndarray:
    """Rotated, and rounded so that every task sees the same coordinates."""
    return (unit @ rotation(unit.shape[1])).astype(np.float32).astype(np.float64)


def _cells(radius2: float):
    """Each vector's cell in each block, a grid over the block's first two dimensions, and the cells next to it on one side."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_dims, vectors = batch.column(2).to_numpy(), batch.column(3).to_pylist()
            for dims in np.unique(all_dims).tolist():
                rows = np.flatnonzero(all_dims == dims)
                x = _turned(_units([vectors[i] for i in rows], dims))
                some = batch.select([0, 1, 2]).take(pa.array(rows))
                for block, start in enumerate(range(0, dims, BLOCK_DIMS)):
                    part = x[:, start : start + BLOCK_DIMS]
                    side = np.sqrt(radius2 * part.shape[1] / dims * (1 + SLACK))
                    cell = np.floor(part[:, :2] / side).astype(np.int64)
                    cell = cell if cell.shape[1] == 2 else np.pad(cell, ((0, 0), (0, 1)))
                    for dx, dy in ((0, 0), (1, -1), (1, 0), (1, 1), (0, 1)):
                        columns = [np.full(len(rows), block), cell[:, 0] + dx, cell[:, 1] + dy, np.full(len(rows), dx == 0 == dy)]
                        yield pa.RecordBatch.from_arrays([*some.columns, *map(pa.array, columns)], ["vec_id", "label", "dims", "block", "x", "y", "home"])

    return place


def _found(min_cosine: float, radius2: float):
    """Count the links between the rows of two chunks of a cell, or within one."""

    def count(table: pa.Table) -> pa.Table:
        dims, block, first, second = (table[k][0].as_py() for k in ("dims", "block", "first", "second"))
        ids, copies, chunk = (table[k].to_numpy() for k in ("vec_id", "copies", "chunk"))
        home = table["home"].to_numpy()
        unit = _units(table["vector"].to_pylist(), dims)
        turned = _turned(unit)
        part = turned[:, block * BLOCK_DIMS : (block + 1) * BLOCK_DIMS]
        square = (part * part).sum(1)
        left, right = np.flatnonzero(chunk == first), np.flatnonzero(chunk == second)
        links, pairs = np.zeros(len(ids), np.int64), [np.zeros((2, 0), np.int64)]
        for some in np.array_split(left, len(left) // 256 + 1):
            apart = square[some][:, None] + square[right] - 2 * (part[some] @ part[right].T)
            near = apart <= radius2 * part.shape[1] / dims * (1 + 2 * SLACK)
            near &= home[some][:, None] | home[right]
            if first == second:
                near &= some[:, None] < right
            a, b = np.nonzero(near)
            a, b = some[a], right[b]
            for at in range(0, len(a), 1 << 16):  # what the block finds is verified on the whole vectors
                i, j = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
                linked = (unit[i] * unit[j]).sum(1) >= min_cosine
                i, j = i[linked], j[linked]
                gap = (turned[i] - turned[j]) ** 2
                owner = np.full(len(i), -1)
                for k in range((dims - 1) // BLOCK_DIMS, -1, -1):
                    of_block = gap[:, k * BLOCK_DIMS : (k + 1) * BLOCK_DIMS]
                    owner[of_block.sum(1) <= radius2 * of_block.shape[1] / dims * (1 + SLACK)] = k
                i, j = i[owner == block], j[owner == block]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                pairs.append(np.stack([i, j]))
        a, b = np.concatenate(pairs, 1)
        root = ids.copy()
        while True:  # the smallest id each vector reaches within the group
            low, new = np.minimum(root[a], root[b]), root.copy()
            np.minimum.at(new, a, low)
            np.minimum.at(new, b, low)
            if (new == root).all():
                break
            root = new
        some = np.flatnonzero(links)
        return pa.table({"vec_id": ids[some], "links": links[some], "root": root[some]})

    return count


def near_duplicate_embeddings(embeddings: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Link vectors with equal labels whose cosine is at least ``min_cosine``, and group what is linked.

    ``embeddings``: ``vec_id`` (bigint), ``label``, ``embedding`` (array of
    numbers); other columns are ignored. Returns one row per input row:
    ``vec_id, n_links, component_id, kept``. A row with a null label, or whose
    vector is null, empty, zero, or holds null or non-finite numbers, links with
    nothing, nor do vectors of different length. Equal vectors link. Rows that
    repeat a vec_id count as different vectors; rows without one link with
    nothing.
    """
    radius2 = 2 - 2 * min_cosine
    rows = embeddings.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("label").cast("string")).alias("label"), "embedding")
    rows = stored(rows.mapInArrow(_vectors, _VECTORS), "vectors")
    classes = rows.filter("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("vec_id"), *(F.first(x).alias(x) for x in ("label", "dims", "vector")), F.count(F.lit(1)).alias("copies")
    )
    classes = stored(classes, "distinct-vectors")
    cell = ["label", "dims", "block", "x", "y"]
    shape = "vec_id bigint, label string, dims bigint, block bigint, x bigint, y bigint, home boolean"
    placed = stored(classes.select("vec_id", "label", "dims", "vector").mapInArrow(_cells(radius2), shape), "cells")
    # A full cell is cut into chunks, and each pair of chunks is a group of its own. Vectors join their places only then.
    counts = placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("rows"), F.max("home").alias("used")).filter("used and rows > 1")
    chunks = F.ceil(F.col("rows") / ROWS_PER_CHUNK)
    placed = placed.join(counts, cell).withColumn("chunk", F.pmod(F.xxhash64("vec_id"), chunks))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
    placed = placed.select("vec_id", *cell, "home", "chunk", F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second"))
    placed = placed.join(classes.select("vec_id", "copies", "vector"), "vec_id")
    found = placed.groupBy(*cell, "first", "second").applyInArrow(_found(min_cosine, radius2), "vec_id bigint, links bigint, root bigint")
    found = stored(found, "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    classes = (
        classes.select("same", "vec_id", "copies")
        .join(links, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    )
    return (
        rows.select("vec_id", "same")
        .join(classes, "same", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
