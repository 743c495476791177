"""Corpus jobs over a tables folder: each takes (spark, tables_dir) and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kakeibo.llm import warc
from kakeibo.llm.embeddings import near_duplicate_embeddings
from kakeibo.llm.exact_duplicates import exact_duplicates
from kakeibo.llm.filter_audit import audit_filters
from kakeibo.llm.language import fit_languages, identify_languages
from kakeibo.llm.mixing import mix
from kakeibo.llm.near_duplicates import near_duplicates
from kakeibo.llm.packing import pack
from kakeibo.llm.quality import fit_quality, score_quality
from kakeibo.llm.quality_rules import check_quality
from kakeibo.llm.sharding import shard
from kakeibo.llm.storage import corpus_table, new_folder, remainder
from kakeibo.llm.toxicity import fit_toxicity, tag_toxicity

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least 0.85."""
    return near_duplicates(corpus_table(spark, tables_dir, "documents"), 0.85)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the good ones among four fifths of the labels."""
    docs, labels = corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels")
    held_out = remainder("doc_id", 5) == 0
    model = fit_quality(docs.filter(~held_out), labels.filter(~held_out & (F.col("quality") == 1)))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents; the later half by doc_id arrives as a batch at a snapshot of the earlier half."""
    docs = corpus_table(spark, tables_dir, "documents")
    middle = docs.agg(F.coalesce((F.min("doc_id") + F.max("doc_id")) / 2, F.lit(0.0))).first()[0]
    old = F.coalesce(F.col("doc_id") < middle, F.lit(False))
    return exact_duplicates(docs.filter(old), docs.filter(~old))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return shard(corpus_table(spark, tables_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words a weighted mix of the sources takes from each document."""
    return (
        mix(corpus_table(spark, tables_dir, "documents"))
        .groupBy("row_id", "doc_id", "size", "source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learned from two thirds of the labels."""
    docs, labels = corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels")
    held_out = remainder("doc_id", 3) == 1
    tagged = tag_toxicity(docs, fit_toxicity(docs.filter(~held_out), labels.filter(~held_out)))
    return tagged.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels linked by a cosine of at least 0.93."""
    return near_duplicate_embeddings(corpus_table(spark, tables_dir, "embeddings"), 0.93)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and list their captures."""
    folder = new_folder(spark, "archives")
    warc.write_archives(corpus_table(spark, tables_dir, "pages"), folder)
    found = warc.captures(warc.read_records(spark, folder).drop("payload"))
    number = lambda name: F.regexp_extract("metadata.fields", rf"(?m)^{name}: (-?\d+)", 1).try_cast("bigint")
    return found.select(
        number("page-id").alias("page_id"),
        F.col("response.payload_length").alias("payload_bytes"),
        F.substring_index("response.payload_digest", ":", -1).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        number("refers-to-page").alias("refers_to"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences whose lengths are powers of two, with a checksum of each."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(corpus_table(spark, tables_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    found = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document judged by fixed thresholds on its length, symbols, stop words and repetitions."""
    return check_quality(corpus_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from every language, in every order they could run in."""
    return audit_filters(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels"))
