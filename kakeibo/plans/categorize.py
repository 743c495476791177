"""Matching, suggestion and review jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kakeibo.operators import cascade as C
from kakeibo.operators import enrich as E
from kakeibo.operators import matching as MT
from kakeibo.operators.memory import decisions_from_ledger
from kakeibo.plans.analytics import ledger, sheet_rows
from kakeibo.plans.memory import memory
from kakeibo.sources import statements as S
from kakeibo.sources.tables import CATEGORY_LABELS, MODEL_REPLIES, REVIEW_ANSWERS, SEARCH_REPLIES, kept, read_table


def pending_with_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending ledger rows with the workbook name their answers refer to."""
    return C.pending_rows(S.ledger_with_source(sheet_rows(spark, tables_dir)))


def exact_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = C.pending_rows(ledger(spark, tables_dir))
    return MT.exact_match(p, memory(spark, tables_dir)).select(
        *C.ROW_KEY, "matched", F.col("category_match").alias("category")
    )


def _unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.unknown_items(C.pending_rows(ledger(spark, tables_dir)), memory(spark, tables_dir))


def unknown_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _unknown(spark, tables_dir)


def similarity_join(spark: SparkSession, tables_dir: str, threshold: int = MT.DEFAULT_THRESHOLD) -> DataFrame:
    return MT.similarity_join(_unknown(spark, tables_dir), memory(spark, tables_dir), threshold)


def similarity_join_gestalt(spark: SparkSession, tables_dir: str, threshold: int = MT.DEFAULT_THRESHOLD) -> DataFrame:
    return MT.similarity_join(_unknown(spark, tables_dir), memory(spark, tables_dir), threshold, metric="gestalt")


def approx_similarity_join(spark: SparkSession, tables_dir: str, threshold: int = MT.DEFAULT_THRESHOLD) -> DataFrame:
    unknown = _unknown(spark, tables_dir).select("account_id", F.col("item").alias("text"))
    mem = memory(spark, tables_dir).select("account_id", F.col("item").alias("text"))
    return MT.approx_similarity_pairs(unknown, mem, threshold).select(
        "account_id", F.col("a").alias("item"), F.col("b").alias("memory_item"), "score"
    )


def best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    unknown = _unknown(spark, tables_dir)
    mem = memory(spark, tables_dir)
    return MT.best_match(unknown, mem, MT.similarity_join(unknown, mem))


def match_threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the fuzzy-match threshold trades coverage against wrong categories, judged on categorized items."""
    decided = decisions_from_ledger(ledger(spark, tables_dir))
    # The report reads the known items four times.
    known = kept(decided.groupBy("account_id", "item").agg(F.max_by("category", "ord").alias("category")))
    return MT.threshold_report(known, memory(spark, tables_dir))


def merchant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.merchant_groups(ledger(spark, tables_dir), memory(spark, tables_dir))


def merchant_group_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Both the groups and their spend come from these rows.
    led = kept(ledger(spark, tables_dir).select("account_id", "month_code", "item", "amount"))
    return MT.merchant_group_spend(led, MT.merchant_groups(led, memory(spark, tables_dir)))


def _model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MODEL_REPLIES)


def _suggested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.suggest_categories(
        pending_with_file(spark, tables_dir), memory(spark, tables_dir), _model_replies(spark, tables_dir)
    )


def suggest_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _suggested(spark, tables_dir).select(
        *C.ROW_KEY, "item", "tier", "suggestion", "matched_item", "score", "error"
    )


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.review_queue(_suggested(spark, tables_dir))


def model_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct texts that neither exact nor fuzzy memory could categorize."""
    unknown = _unknown(spark, tables_dir)
    mem = memory(spark, tables_dir)
    best = MT.best_match(unknown, mem, MT.similarity_join(unknown, mem))
    return best.filter(F.col("matched_item").isNull()).select("item").distinct()


def classify_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.label_items(model_items(spark, tables_dir), _model_replies(spark, tables_dir))


def label_requests(spark: SparkSession, tables_dir: str, model: str = "chat-model") -> DataFrame:
    return E.label_requests(model_items(spark, tables_dir), read_table(spark, tables_dir, CATEGORY_LABELS), model)


def answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.classify_answer(read_table(spark, tables_dir, REVIEW_ANSWERS))


def classify_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers(spark, tables_dir).select("account_id", "file_name", "row_num", "answer", "kind", "answer2_kind")


def _searched(spark: SparkSession, tables_dir: str) -> DataFrame:
    rejected = C.rejected_items(pending_with_file(spark, tables_dir), answers(spark, tables_dir))
    return E.search_items(rejected, read_table(spark, tables_dir, SEARCH_REPLIES))


def search_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _searched(spark, tables_dir)


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web-search requests for the merchant texts whose suggestion a reviewer rejected, and which are answered already."""
    rejected = C.rejected_items(pending_with_file(spark, tables_dir), answers(spark, tables_dir))
    return E.search_requests(rejected, read_table(spark, tables_dir, SEARCH_REPLIES))


def classify_with_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.classify_with_evidence(_searched(spark, tables_dir), _model_replies(spark, tables_dir))


def evidence_requests(spark: SparkSession, tables_dir: str, model: str = "chat-model") -> DataFrame:
    return E.evidence_requests(_searched(spark, tables_dir), read_table(spark, tables_dir, CATEGORY_LABELS), model)


def apply_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Pending rows and answers feed the suggestions, the rejected texts and the decision; keep one copy.
    pend = kept(pending_with_file(spark, tables_dir))
    ans = kept(answers(spark, tables_dir))
    replies = _model_replies(spark, tables_dir)
    suggested = C.suggest_categories(pend, memory(spark, tables_dir), replies)
    searched = E.search_items(C.rejected_items(pend, ans), read_table(spark, tables_dir, SEARCH_REPLIES))
    return C.apply_reviews(suggested, ans, E.classify_with_evidence(searched, replies))


def review_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    suggested = _suggested(spark, tables_dir)
    joined = C.answers_for_rows(suggested, answers(spark, tables_dir)).filter(F.col("_kind").isNotNull())
    return joined.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("_kind") == "accept", 1)).alias("n_accept"),
        F.count(F.when(F.col("_kind") == "reject", 1)).alias("n_reject"),
        F.count(F.when(F.col("_kind") == "custom", 1)).alias("n_custom"),
    ).withColumn("accept_rate", F.col("n_accept").cast("double") / F.col("n").cast("double"))


def cascade_rows(
    spark: SparkSession,
    tables_dir: str,
    codes: list[str] | None = None,
    model_replies: DataFrame | None = None,
    search_replies: DataFrame | None = None,
    pending: DataFrame | None = None,
) -> DataFrame:
    """Pending rows with their answers, evidence opinion and model reply, ordered by statement and row.

    ``codes`` limits them to some statement codes. Replies and pending rows
    (see ``pending_with_file``) come from the input tables unless others are given.
    """
    # Pending rows and answers feed three branches below; keep one copy of each.
    pend = pending_with_file(spark, tables_dir) if pending is None else pending
    pend = pend if codes is None else pend.filter(F.col("month_code").isin(codes))
    pend = kept(pend.select(*C.ROW_KEY, "item", "file_name", "received_at"))
    ans = kept(answers(spark, tables_dir))
    replies = _model_replies(spark, tables_dir) if model_replies is None else model_replies
    joined = C.answers_for_rows(pend, ans)
    searches = read_table(spark, tables_dir, SEARCH_REPLIES) if search_replies is None else search_replies
    searched = E.search_items(C.rejected_items(pend, ans), searches)
    evidence = E.classify_with_evidence(searched, replies)
    labels = E.label_items(pend.filter(F.col("item").isNotNull()), replies)
    return (
        joined.join(C.for_accounts(pend, evidence.select("item", F.col("category").alias("_evidence"))), ["account_id", "item"], "left")
        .join(C.for_accounts(pend, labels.select("item", F.col("label").alias("_label"), F.col("error").alias("_error"))), ["account_id", "item"], "left")
        .withColumn("ord", F.struct("month_code", "row_seq"))
    )


def categorize_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kakeibo.operators.learning import learn_categories

    result, _ = learn_categories(cascade_rows(spark, tables_dir), memory(spark, tables_dir))
    return result


def categorize_request_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per statement, how many model requests the cascade needs and how many recorded replies answer."""
    from kakeibo.operators.learning import learn_categories

    # The ledger gives the statements, the rows to categorize and the rejected texts; build it once.
    rows = kept(S.ledger_with_source(sheet_rows(spark, tables_dir)).select(*C.ROW_KEY, "item", "category", "file_name", "received_at"))
    pend = C.pending_rows(rows)
    rejected = C.answers_for_rows(pend, answers(spark, tables_dir)).filter((F.col("_kind") == "reject") & F.col("item").isNotNull())
    rejected = kept(rejected.select("account_id", "month_code", "item"))
    result, _ = learn_categories(cascade_rows(spark, tables_dir, pending=pend), memory(spark, tables_dir))
    return E.request_audit(
        rows,
        result,
        rejected,
        E.search_items(rejected.select("item").distinct(), read_table(spark, tables_dir, SEARCH_REPLIES)),
        _model_replies(spark, tables_dir),
    )


# Characters a stripped answer loses at both ends: Unicode white space and U+001C..U+001F.
_STRIP_CLASS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

CLASSIFY_ANSWER_SQL = r"""
WITH latest AS (
  SELECT * FROM review_answers
  QUALIFY row_number() OVER (PARTITION BY account_id, file_name, row_num ORDER BY answered_at DESC) = 1),
stripped AS (
  SELECT account_id, file_name, row_num,
         coalesce(regexp_replace(answer1, '^STRIP+|STRIP+$', '', 'g'), '') AS answer,
         regexp_replace(answer2, '^STRIP+|STRIP+$', '', 'g') AS a2
  FROM latest)
SELECT account_id, file_name, row_num, answer,
       CASE lower(answer) WHEN 'y' THEN 'accept' WHEN 'n' THEN 'reject' ELSE 'custom' END AS kind,
       CASE WHEN a2 IS NULL THEN NULL WHEN lower(a2) = 'y' THEN 'accept' WHEN lower(a2) = 'n' THEN 'reject' ELSE 'custom' END AS answer2_kind
FROM stripped
""".replace("STRIP", _STRIP_CLASS)
