"""Categorization cascade: suggestions, reviews and the order-dependent learning run.

``suggest_categories`` is the fixed-snapshot form: every pending row is
matched against the memory as it was loaded (exact, else fuzzy, else model).
``apply_reviews`` turns a suggestion and a reviewer's answers into the final
category. The learning run, where every decision is visible to later rows,
lives in :mod:`kakeibo.operators.learning`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kakeibo.functions.text import answer_kind, ustrip
from kakeibo.operators import enrich as E
from kakeibo.operators import matching as MT

ROW_KEY = ["account_id", "month_code", "row_seq"]
NO_ITEM = "no item"


def pending_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows still waiting for a category: null or exactly ''."""
    return ledger.filter(F.col("category").isNull() | (F.col("category") == ""))


def suggest_categories(pending: DataFrame, memory: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Exact, else fuzzy, else model suggestion per pending row against a fixed memory snapshot.

    Only texts that both memory tiers missed take a model label. The
    best-match table is used once: labels are attached to it in the same
    join, since scoring is not repeated for a second branch.
    """
    unknown = MT.unknown_items(pending, memory)
    pairs = MT.similarity_join(unknown, memory)
    best = E.with_model_labels(MT.best_match(unknown, memory, pairs), model_replies).select(
        "account_id",
        "item",
        "matched_item",
        F.col("category").alias("_fuzzy"),
        "score",
        F.when(F.col("matched_item").isNull(), F.col("label")).alias("_model"),
        F.when(F.col("matched_item").isNull(), F.col("error")).alias("_error"),
    )
    mem = memory.select("account_id", "item", F.col("category").alias("_exact"))
    carried = [c for c in ("file_name",) if c in pending.columns]
    rows = (
        pending.select(*ROW_KEY, "item", "amount", "txn_ts", *carried)
        .join(mem, ["account_id", "item"], "left")
        .join(best, ["account_id", "item"], "left")
    )
    tier = (
        F.when(F.col("item").isNull(), "model")
        .when(F.col("_exact").isNotNull(), "exact")
        .when(F.col("_fuzzy").isNotNull(), "fuzzy")
        .otherwise("model")
    )
    return rows.select(
        *ROW_KEY,
        "item",
        "amount",
        "txn_ts",
        *carried,
        tier.alias("tier"),
        F.when(F.col("item").isNull(), F.lit(E.OTHER))
        .otherwise(F.coalesce("_exact", "_fuzzy", "_model"))
        .alias("suggestion"),
        F.when(tier == "fuzzy", F.col("matched_item")).alias("matched_item"),
        F.when(tier == "fuzzy", F.col("score")).alias("score"),
        F.when(F.col("item").isNull(), F.lit(NO_ITEM)).when(tier == "model", F.col("_error")).alias("error"),
    )


def review_queue(suggested: DataFrame) -> DataFrame:
    """What each review prompt shows: tier, item, amount, suggestion; match details or date by tier."""
    return suggested.select(
        *ROW_KEY,
        "tier",
        "item",
        "amount",
        "suggestion",
        F.when(F.col("tier") == "fuzzy", F.col("matched_item")).alias("matched_item"),
        F.when(F.col("tier") == "fuzzy", F.col("score")).alias("score"),
        F.when(F.col("tier") == "model", F.to_date("txn_ts")).alias("txn_day"),
    )


def latest_answers(review_answers: DataFrame) -> DataFrame:
    """The newest answer row per sheet row; exact copies count once."""
    w = Window.partitionBy("account_id", "file_name", "row_num").orderBy(F.col("answered_at").desc())
    return (
        review_answers.dropDuplicates(["account_id", "file_name", "row_num", "answered_at"])
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def classify_answer(review_answers: DataFrame) -> DataFrame:
    """Each sheet row's latest answer, stripped, read as accept, reject or a typed category."""
    a = latest_answers(review_answers)
    answer = F.coalesce(ustrip("answer1"), F.lit(""))
    return a.select(
        "account_id",
        "file_name",
        "row_num",
        answer.alias("answer"),
        answer_kind(answer).alias("kind"),
        F.when(F.col("answer2").isNotNull(), answer_kind(ustrip("answer2"))).alias("answer2_kind"),
        F.coalesce(ustrip("answer2"), F.lit("")).alias("answer2"),
        F.coalesce(ustrip("custom"), F.lit("")).alias("custom"),
        "shown",
    )


def answers_for_rows(pending_with_file: DataFrame, answers: DataFrame) -> DataFrame:
    """Join classified answers onto pending rows by account, file name and row number."""
    a = answers.select(
        "account_id",
        "file_name",
        F.col("row_num").alias("row_seq"),
        F.col("answer").alias("_answer"),
        F.col("kind").alias("_kind"),
        F.col("answer2").alias("_answer2"),
        F.col("answer2_kind").alias("_answer2_kind"),
        F.col("custom").alias("_custom"),
        F.col("shown").alias("_shown"),
    )
    return pending_with_file.join(a, ["account_id", "file_name", "row_seq"], "left")


def rejected_items(pending_with_file: DataFrame, answers: DataFrame) -> DataFrame:
    """Distinct merchant texts of rows whose latest answer rejects the suggestion."""
    joined = answers_for_rows(pending_with_file, answers)
    return joined.filter((F.col("_kind") == "reject") & F.col("item").isNotNull()).select("item").distinct()


def review_decision(suggestion: str, evidence_category: str) -> tuple:
    """(final_category, source, reviewed) columns from joined answer and evidence columns."""
    kind = F.col("_kind")
    ev = F.col(evidence_category)
    a2k = F.col("_answer2_kind")
    final = (
        F.when(kind.isNull(), F.col(suggestion))
        .when(kind == "accept", F.col(suggestion))
        .when(kind == "custom", F.col("_answer"))
        .when(ev.isNull(), F.col("_custom"))
        .when(a2k == "accept", ev)
        .when(a2k == "reject", F.col("_custom"))
        .otherwise(F.col("_answer2"))
    )
    source = (
        F.when(kind.isNull(), "none")
        .when(kind == "accept", "accept")
        .when(kind == "custom", "answer")
        .when(ev.isNull(), "custom")
        .when(a2k == "accept", "evidence")
        .when(a2k == "reject", "custom")
        .otherwise("answer2")
    )
    return final, source, kind.isNotNull()


def for_accounts(rows: DataFrame, found: DataFrame) -> DataFrame:
    """What ``found`` says about each item, for every account that has it in ``rows``.

    Rows then join on account and item, so that a merchant text with very many
    rows is not one key of their join.
    """
    return rows.select("account_id", "item").distinct().join(found, "item")


def apply_reviews(
    suggested_with_file: DataFrame, answers: DataFrame, evidence: DataFrame
) -> DataFrame:
    """Final category per pending row from its suggestion, answers and the evidence opinion."""
    opinions = for_accounts(suggested_with_file, evidence.select("item", F.col("category").alias("_evidence")))
    joined = answers_for_rows(suggested_with_file, answers).join(opinions, ["account_id", "item"], "left")
    final, source, reviewed = review_decision("suggestion", "_evidence")
    return joined.select(
        *ROW_KEY, final.alias("final_category"), source.alias("source"), reviewed.alias("reviewed")
    )
