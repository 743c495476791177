"""Merchant memory jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kakeibo.operators import memory as M
from kakeibo.plans.analytics import ledger
from kakeibo.sources import memory_files as MF
from kakeibo.sources.tables import MEMORY_FILES, read_table


def memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.read_memory(read_table(spark, tables_dir, MEMORY_FILES))


def read_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return memory(spark, tables_dir)


def memory_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.memory_size(memory(spark, tables_dir))


def memory_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.memory_changes(read_table(spark, tables_dir, MEMORY_FILES))


def export_memory_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.memory_json(memory(spark, tables_dir))


def upsert_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.upsert_memory(memory(spark, tables_dir), M.decisions_from_ledger(ledger(spark, tables_dir)))


def memory_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    latest = (
        M.decisions_from_ledger(ledger(spark, tables_dir))
        .groupBy("account_id", "item")
        .agg(F.max_by(F.struct("category", F.col("ord.month_code").alias("code")), "ord").alias("_l"))
    )
    mem = memory(spark, tables_dir)
    return (
        mem.join(latest, ["account_id", "item"])
        .filter(F.col("category") != F.col("_l.category"))
        .select(
            "account_id",
            "item",
            F.col("category").alias("memory_category"),
            F.col("_l.category").alias("ledger_category"),
            F.col("_l.code").alias("last_code"),
        )
    )


def invalid_memories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose latest saved memory cannot be used, with that version."""
    return MF.invalid_memories(read_table(spark, tables_dir, MEMORY_FILES))
