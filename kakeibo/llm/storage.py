"""Intermediate tables in the cluster's shared folder, and the corpus tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kakeibo.sources.tables import state_path, table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    Later steps start from the files: lost executors cost no recomputation of
    what came before, and several readers do not repeat it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    return state_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def remainder(doc_id: str, divisor: int):
    """Which of ``divisor`` folds a document belongs to, from its id's decimal digits."""
    return F.crc32(F.col(doc_id).cast("string")) % divisor


def sampled(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones on every run, chosen by a hash of doc_id; small enough to broadcast."""
    return F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
