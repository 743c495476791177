"""Streaming jobs bound to a tables folder: each runs to completion over what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kakeibo.operators import cascade as C
from kakeibo.plans.categorize import answers, pending_with_file
from kakeibo.plans.memory import memory
from kakeibo.sources.tables import MODEL_REPLIES, SEARCH_REPLIES, read_table
from kakeibo.streaming import jobs as J


def _source(spark: SparkSession, tables_dir: str, table: str, job: str) -> tuple[str, str]:
    src = J.table_stream_path(tables_dir, table)
    return src, J.state_root_for(spark, job, src)


def ingest_statements_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, root = _source(spark, tables_dir, "sheet_rows", "ingest_statements")
    return J.ingest_statements_stream(spark, src, root)


def category_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, root = _source(spark, tables_dir, "sheet_rows", "category_summary")
    return J.category_summary_stream(spark, src, root)


def review_answers_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, root = _source(spark, tables_dir, "review_answers", "review_answers")
    replies = read_table(spark, tables_dir, MODEL_REPLIES)
    suggested = C.suggest_categories(pending_with_file(spark, tables_dir), memory(spark, tables_dir), replies)
    return J.review_answers_stream(spark, src, root, suggested, read_table(spark, tables_dir, SEARCH_REPLIES), replies)


def memory_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, root = _source(spark, tables_dir, "sheet_rows", "memory")
    return J.memory_stream(spark, src, root, memory(spark, tables_dir))


def categorize_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, root = _source(spark, tables_dir, "sheet_rows", "categorize")
    return J.categorize_stream(
        spark,
        src,
        root,
        memory(spark, tables_dir),
        answers(spark, tables_dir),
        read_table(spark, tables_dir, SEARCH_REPLIES),
        read_table(spark, tables_dir, MODEL_REPLIES),
    )
