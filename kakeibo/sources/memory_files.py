"""Merchant memory files: saved JSON objects of merchant text to category.

A body must be a JSON object whose values are all strings; anything else
makes that version unusable. Key order is insertion order and must survive:
a repeated key keeps its first position and takes its last value. Spark's
JSON readers either reject repeated keys or reorder them, so the body is
decoded by a small vectorized helper, one row per saved version.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kakeibo.sources.tables import kept, one_file_each

# Ship this module's functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Entries that a Python worker hands on at once.
_CHUNK = 10_000


class _Pairs(list):
    """Key/value pairs of one JSON object, in text order."""


def decode_memory_body(body: str | None) -> tuple[bool, list, list, list]:
    """(valid, keys, values, first positions) with keys in order of first occurrence.

    Positions count key occurrences in the text from 1.
    """
    if body is None:
        return False, [], [], []
    try:
        obj = json.loads(body, object_pairs_hook=_Pairs)
    except ValueError:
        return False, [], [], []
    if not isinstance(obj, _Pairs) or any(not isinstance(v, str) for _, v in obj):
        return False, [], [], []
    first: dict[str, int] = {}
    value: dict[str, str] = {}
    for pos, (k, v) in enumerate(obj, start=1):
        first.setdefault(k, pos)
        value[k] = v
    try:
        for k, v in value.items():
            k.encode("utf-8")
            v.encode("utf-8")
    except UnicodeEncodeError:
        return False, [], [], []
    keys = list(first)
    return True, keys, [value[k] for k in keys], [first[k] for k in keys]


@F.pandas_udf(T.BooleanType())
def usable_body(bodies: pd.Series) -> pd.Series:
    return pd.Series([decode_memory_body(b)[0] for b in bodies], dtype="bool")


def _decoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns, out = ["account_id", "version", "item", "category", "first_pos"], []
    for frame in frames:
        for account, version, body in zip(frame["account_id"].tolist(), frame["version"].tolist(), frame["body"].tolist()):
            _, items, categories, positions = decode_memory_body(body)
            out += [(account, version, *entry) for entry in zip(items, categories, positions)]
            if len(out) >= _CHUNK:
                yield pd.DataFrame(out, columns=columns)
                out = []
    if out:
        yield pd.DataFrame(out, columns=columns)


def entries(bodies: DataFrame) -> DataFrame:
    """The entries of saved versions, none for unusable ones.

    They leave the Python worker in small portions, as a batch of bodies decoded
    as a whole takes many times its size.
    """
    return bodies.select("account_id", "version", "body").mapInPandas(
        _decoded, "account_id bigint, version bigint, item string, category string, first_pos bigint"
    )


def latest_bodies(memory_files: DataFrame) -> DataFrame:
    """Each account's highest saved version."""
    return memory_files.groupBy("account_id").agg(
        F.max("version").alias("version"), F.max_by("body", "version").alias("body")
    )


def read_memory(memory_files: DataFrame) -> DataFrame:
    """Entries of each account's latest memory version: account_id, item, category, first_pos.

    An invalid latest body means an empty memory; older versions are not used.
    """
    return entries(latest_bodies(memory_files)).drop("version")


def invalid_memories(memory_files: DataFrame) -> DataFrame:
    """Accounts whose latest memory version cannot be used, with that version."""
    return (
        latest_bodies(memory_files)
        .filter(~usable_body("body"))
        .select("account_id", "version")
    )


def memory_size(memory: DataFrame) -> DataFrame:
    """Number of distinct remembered merchant texts per account."""
    return memory.groupBy("account_id").agg(F.count_distinct("item").alias("n_merchants"))


def memory_changes(memory_files: DataFrame) -> DataFrame:
    """Entries added, changed or removed between consecutive usable versions of an account."""
    usable = kept(memory_files.select("account_id", "version", "body").dropDuplicates(["account_id", "version"]).filter(usable_body("body")))
    order = Window.partitionBy("account_id").orderBy("version")
    chain = usable.select("account_id", "version", F.lag("version").over(order).alias("prev_version"))
    saved = entries(usable).drop("first_pos")
    cur = saved.join(chain.filter(F.col("prev_version").isNotNull()), ["account_id", "version"])
    prev = saved.join(
        chain.filter(F.col("prev_version").isNotNull()).select(
            "account_id", F.col("version").alias("next_version"), F.col("prev_version").alias("version")
        ),
        ["account_id", "version"],
    ).select("account_id", F.col("next_version").alias("version"), "item", F.col("category").alias("old_category"))
    both = cur.select("account_id", "version", "item", F.col("category").alias("new_category")).join(
        prev, ["account_id", "version", "item"], "full_outer"
    )
    change = (
        F.when(F.col("old_category").isNull(), "added")
        .when(F.col("new_category").isNull(), "removed")
        .when(F.col("old_category") != F.col("new_category"), "changed")
    )
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "account_id", "version", "item", "change", "old_category", "new_category"
    )


def memory_json(memory: DataFrame, order_col: str = "first_pos") -> DataFrame:
    """One JSON object per account, keys in insertion order, non-ASCII unescaped."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), "item", "category")))
    return memory.groupBy("account_id").agg(entries.alias("_e")).select(
        "account_id",
        F.size("_e").cast("long").alias("n_entries"),
        F.to_json(F.map_from_entries(F.transform("_e", lambda e: F.struct(e["item"], e["category"])))).alias("body"),
    )


def write_memory_json(exported: DataFrame, root: str, version: int) -> str:
    """Write one UTF-8 JSON file per account under ``root/version=N``.

    A version folder is complete once Spark's commit marker is in it, and
    earlier versions stay untouched, so readers keep the previous version
    until the new one is whole. An existing version is never replaced.
    """
    path = f"{root.rstrip('/')}/version={int(version)}"
    one_file_each(exported.select("account_id", "body"), "account_id").write.partitionBy("account_id").text(path)
    return path
