"""Exact duplicates of an incoming batch, among itself and against an immutable snapshot.

The snapshot's text digests are split into buckets, each with a static binary
fuse filter. The batch's own duplicates are grouped first. Its distinct
digests are then screened by the filters; only those that pass are looked up
in the snapshot's exact buckets, and their texts are compared byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kakeibo.llm import fuse_filter
from kakeibo.llm.storage import stored

KEYS_PER_BUCKET = 1 << 16
MARK_PAGES, PAGE_BITS = 4096, 32_768  # marks of wanted ids, 16 MB at most

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each text with A-Z lower-cased, and its first eight bytes as a number."""
    for batch in batches:
        texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "").cast(pa.large_binary())
        found = [sha256(x.as_buffer().to_pybytes().lower()).digest() for x in texts]
        keys = np.frombuffer(b"".join(x[:8] for x in found), np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found, pa.binary()), pa.array(keys), batch.column(2)],
            ["doc_id", "digest", "digest_key", "incoming"],
        )


def _build(table: pa.Table) -> pa.Table:
    keys = table["digest_key"].to_numpy().view(np.uint64)
    return pa.table({"bucket": table["bucket"][:1], "filter": pa.array([fuse_filter.build(keys)], pa.binary())})


def _screen(entries: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(filters) or not len(entries):
        return entries.slice(0, 0)
    found = fuse_filter.contains(filters["filter"][0].as_py(), entries["digest_key"].to_numpy().view(np.uint64))
    return entries.filter(pa.array(found))


def _maybe_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Leave out most rows whose doc_id is not in ``ids``, without an exchange.

    Each wanted id sets one bit of a bitmap of fixed size, which is small
    enough to broadcast. Ids that share a bit pass too, so a join has to follow.
    """
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(MARK_PAGES * PAGE_BITS))
    page, bit = F.floor(spot / PAGE_BITS), spot % PAGE_BITS
    marks = ids.select(page.alias("_page"), bit.alias("_bit")).groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
    return docs.withColumn("_page", page).join(F.broadcast(marks), "_page").filter(is_set).select(docs.columns)


def exact_duplicates(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Group the rows of both tables whose texts are equal after lower-casing A-Z.

    Both need ``doc_id`` (bigint) and ``text``; other columns are ignored. A
    null text counts as empty. Returns one row per row of either table:
    ``doc_id, keep_id, group_size, kept, text_sha256``. ``keep_id`` is the
    group's largest doc_id. A row without doc_id stays only if its whole group
    has none (``keep_id`` is then null). Rows that repeat a doc_id should
    repeat its text; all rows with the kept id stay.
    """
    docs = snapshot.select("doc_id", "text", F.lit(False).alias("incoming")).unionByName(
        batch.select("doc_id", "text", F.lit(True).alias("incoming"))
    )
    rows = docs.mapInArrow(_digests, "doc_id bigint, digest binary, digest_key bigint, incoming boolean")
    rows = stored(rows, "digests")
    entries = rows.groupBy("incoming", "digest", "digest_key").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    entries = stored(entries, "digest-groups")
    old, new = (entries.filter(F.col("incoming") == x).drop("incoming") for x in (False, True))

    # By both sides, so that a first batch, which meets an empty snapshot, is spread as well.
    buckets = max(1, math.ceil(entries.count() / KEYS_PER_BUCKET))
    in_bucket = F.pmod("digest_key", F.lit(buckets)).alias("bucket")
    filters = old.select(in_bucket, "digest_key").groupBy("bucket").applyInArrow(_build, "bucket bigint, filter binary")
    shape = "bucket bigint, digest binary, digest_key bigint, keep_id bigint, n bigint"
    screened = (
        new.select(in_bucket, "digest", "digest_key", "keep_id", "n")
        .groupBy("bucket")
        .cogroup(stored(filters, "filters").groupBy("bucket"))
        .applyInArrow(_screen, shape)
    )
    found = screened.select("digest", F.col("keep_id").alias("new_id"), F.col("n").alias("new_n")).join(
        old.select("digest", F.col("keep_id").alias("old_id"), F.col("n").alias("old_n")), "digest"
    )
    found = stored(found, "positives")

    # One text of each side is read again; rows that have no id to find them by rest on the digest.
    sides = found.select("digest", F.explode(F.array("old_id", "new_id")).alias("doc_id"))
    texts = _maybe_in(docs.select("doc_id", "text"), sides).join(sides, "doc_id")
    plain = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    differ = texts.groupBy("digest").agg((F.min(plain) != F.max(plain)).alias("differ")).filter("differ")
    same = found.join(differ, "digest", "left_anti").select(
        "digest", F.greatest("old_id", "new_id").alias("both_id"), (F.col("old_n") + F.col("new_n")).alias("both_n")
    )
    groups = entries.join(same, "digest", "left").select(
        "incoming",
        "digest",
        F.coalesce("both_id", "keep_id").alias("keep_id"),
        F.coalesce("both_n", "n").alias("group_size"),
    )
    return rows.join(groups, ["incoming", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
