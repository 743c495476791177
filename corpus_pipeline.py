"""From raw documents to training sequences: filter, de-duplicate, mix and pack.

Each stage takes (spark, docs, tables_dir), where ``docs`` is what the stage
before it kept. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kakeibo.llm.exact_duplicates import exact_duplicates
from kakeibo.llm.jobs import TOKENIZER_FILE
from kakeibo.llm.mixing import mixed_documents
from kakeibo.llm.near_duplicates import near_duplicates
from kakeibo.llm.packing import pack
from kakeibo.llm.quality import fit_quality, good_documents
from kakeibo.llm.storage import corpus_table, remainder, stored

MIN_QUALITY = 0.3
MIN_SIMILARITY = 0.8


def _without(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Leave out the documents that another one of their group stands for."""
    return docs.join(groups.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. A fifth of the labels is left for judging it."""
    learn = remainder("doc_id", 5) != 0
    trusted = corpus_table(spark, tables_dir, "labels").filter(learn & (F.col("quality") == 1))
    return good_documents(docs, fit_quality(docs.filter(learn), trusted), MIN_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the largest doc_id."""
    middle = docs.agg(F.coalesce((F.min("doc_id") + F.max("doc_id")) / 2, F.lit(0.0))).first()[0]
    old = F.coalesce(F.col("doc_id") < middle, F.lit(False))
    return _without(docs, exact_duplicates(docs.filter(old), docs.filter(~old)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest doc_id."""
    return _without(docs, near_duplicates(docs, MIN_SIMILARITY))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and cut documents until each source has its share of all words."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences whose lengths are powers of two."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is stored before the next starts."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
