"""Shards of near-equal bytes by a histogram sort.

Every document gets a sort key. The keys that cut the sorted order into equal
parts are found without sorting: all partitions count the bytes below a set of
probe keys, the probes close in on each cut, and this repeats until every cut
is within tolerance. One exchange then moves each row to its place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kakeibo.llm.storage import stored

PROBES = 16  # new probe keys per cut and pass
TOLERANCE = 0.001  # of a part's bytes
ROWS_PER_PART = 4_000_000  # a shard with more rows is sorted in several tasks
ROW_BYTES = 16  # what a row takes besides its text
KEYS_END = 2**63 - 1


def _histogram(rows: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows below each probe key."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, n = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch.column(0).to_numpy(), "right")
            np.add.at(size, at, batch.column(1).to_numpy())
            n += np.bincount(at, minlength=len(n))
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(size[some]), pa.array(n[some])], ["at", "size", "n"])

    counted = rows.select("shard_key", "size").mapInArrow(count, "at bigint, size bigint, n bigint")
    size, n = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    for at, s, c in counted.groupBy("at").agg(F.sum("size"), F.sum("n")).collect():
        size[at], n[at] = s, c
    return np.cumsum(size)[:-1], np.cumsum(n)[:-1]


def _probes(spans: dict[int, tuple[int, int]]) -> np.ndarray:
    """Evenly spaced keys within each span, its ends included."""
    return np.unique(np.array([low + (high - low) * k // PROBES for low, high in spans.values() for k in range(PROBES + 1)], np.int64))


def find_cuts(rows: DataFrame, parts: int, total: int) -> list[tuple[int, int]]:
    """Keys that cut the order of ``shard_key`` into parts of near-equal ``size``, each with the number of rows below it.

    The driver holds ``PROBES`` numbers per cut.
    """
    cuts: list[tuple[int, int]] = [(0, 0)] * (parts - 1)
    spans = {j: (0, KEYS_END) for j in range(parts - 1)}
    while spans:
        probes = _probes(spans)
        size, n = _histogram(rows, probes)
        for j, (low, high) in list(spans.items()):
            target = total * (j + 1) / parts
            at = min(int(np.searchsorted(size, target)), len(probes) - 1)
            best = min((k for k in (at - 1, at) if k >= 0), key=lambda k: abs(size[k] - target))
            cuts[j] = (int(probes[best]), int(n[best]))
            low, high = (int(probes[at - 1]) if at else low), int(probes[at])
            if abs(size[best] - target) <= TOLERANCE * total / parts or high - low <= 1:
                del spans[j]
            else:
                spans[j] = (low, high)
    return cuts


def shard(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal all documents to shards 0 to ``shards - 1`` whose bytes are near equal.

    ``docs``: ``doc_id``, ``text`` and any other columns, which pass through;
    an input column named like a result column is replaced. Adds ``size`` (the
    text's UTF-8 bytes plus 16), ``text_crc32``, ``shard`` and ``slot``, the
    row's place in its shard, without gaps from 0. A null text has no bytes.
    The order is by a hash of the text, then one of the doc_id, so equal texts
    lie next to each other, and a text with very many copies can still be cut.
    A shard can be off by the size of one document.
    """
    upper, lower = F.lit(0x7FFFFFFF00000000), F.lit(0xFFFFFFFF)
    text = F.coalesce("text", F.lit(""))
    rows = (
        docs.withColumn("size", F.octet_length(text).cast("long") + ROW_BYTES)
        .withColumn("text_crc32", F.crc32(text))
        .withColumn("shard_key", F.xxhash64(text).bitwiseAND(upper).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(lower)))
    )
    keys = stored(rows.select("shard_key", "size"), "shard-keys")
    total, n = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    per_shard = max(1, math.ceil(n / shards / ROWS_PER_PART))
    cuts = find_cuts(keys, shards * per_shard, total)
    bounds = np.array([key for key, _ in cuts], np.int64)
    below = [0, *(rows_below for _, rows_below in cuts)]

    @F.pandas_udf(T.LongType())
    def part(key):
        return key.__class__(np.searchsorted(bounds, key.to_numpy(), "right"))

    offsets = F.array(*(F.lit(below[k] - below[k - k % per_shard]).cast("long") for k in range(len(below))))
    order = Window.partitionBy("shard_part").orderBy("shard_key", "doc_id", "text_crc32")
    return (
        rows.withColumn("shard_part", part("shard_key"))
        .withColumn("slot", F.row_number().over(order) - 1 + F.element_at(offsets, (F.col("shard_part") + 1).cast("int")))
        .withColumn("shard", F.floor(F.col("shard_part") / per_shard).cast("int"))
        .drop("shard_part", "shard_key")
    )
