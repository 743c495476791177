"""Connected components of a distributed edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kakeibo.sources.tables import checkpoint_dir

EDGES_AT_ONCE = 1_000_000


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of an edge list that are not the smallest of their component, and that smallest one."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        for side in (a, b):
            np.minimum.at(root, root[side], low)
        while (root[root] != root).any():
            root = root[root]
    some = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[some], nodes[root[some]]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def joined(some: list[pa.RecordBatch]) -> pa.RecordBatch:
        u, v = forest(*(np.concatenate([x.column(k).to_numpy() for x in some]) for k in (0, 1)))
        return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

    some: list[pa.RecordBatch] = []
    for batch in batches:
        some.append(batch)
        if sum(map(len, some)) >= EDGES_AT_ONCE:
            yield joined(some)
            some = []
    if some:
        yield joined(some)


def stars(edges: DataFrame) -> DataFrame:
    """Shorten the paths within each partition: ``u, v``, where v is the smallest node that u reaches there."""
    return edges.mapInArrow(_stars, "u bigint, v bigint")


def linked_labels(edges: DataFrame) -> DataFrame:
    """A quick look at the components of ``edges`` (a, b): ``node, component``.

    Nodes with equal labels are connected, but connected nodes can have
    different labels.
    """
    near = stars(edges.select("a", "b")).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("v"))
    far = near.select(F.col("node").alias("v"), F.col("v").alias("w"))
    lower = near.join(far, "v", "left").select("node", F.coalesce("w", "v").alias("component"))
    return lower.unionByName(lower.select(F.col("component").alias("node"), "component").distinct().join(near, "node", "left_anti"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b: bigint, undirected) with the smallest node it reaches.

    Returns ``node, component``; nodes without an edge to another node do not
    appear. After shortening paths within partitions, alternates two steps until nothing changes. In the first, each node
    points its larger neighbours to the smallest node it knows; in the second,
    its smaller ones. The edges end as stars around each component's smallest
    node after a number of steps that is logarithmic in the longest path. Only
    sums by key and joins are used, so a node with very many edges is
    pre-aggregated in one and split by adaptive execution in the other.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = stars(edges.select("a", "b")).distinct().checkpoint()
    before = None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = now
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
