"""Reply parsing, advice and report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kakeibo.functions import payloads as PL
from kakeibo.functions.text import ustrip
from kakeibo.operators import enrich as E
from kakeibo.operators import reports as R
from kakeibo.plans.analytics import LEDGER_CTE, ledger
from kakeibo.sources.tables import CATEGORY_LABELS, CONTEXT_LINES, MODEL_REPLIES, SEARCH_REPLIES, read_table


def _model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MODEL_REPLIES)


def _search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SEARCH_REPLIES)


def parse_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.parse_completion(_model(spark, tables_dir))


def parse_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.parse_search(_search(spark, tables_dir))


def combine_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.combine_evidence(E.parse_search(_search(spark, tables_dir)))


def usable_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.usable_searches(_search(spark, tables_dir))


def clip_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.clip_evidence(E.parse_search(_search(spark, tables_dir)))


def strip_reasoning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.strip_reasoning_replies(_model(spark, tables_dir))


def reply_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.reply_failures(_model(spark, tables_dir), _search(spark, tables_dir))


def category_taxonomy(spark: SparkSession, tables_dir: str, list_name: str = "full") -> DataFrame:
    return E.taxonomy(read_table(spark, tables_dir, CATEGORY_LABELS), list_name)


def label_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored categories against the candidate lists: exact membership and a near label."""
    led = ledger(spark, tables_dir).filter(F.col("category").isNotNull())
    per_cat = led.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("account_id").alias("n_accounts")
    )
    labels = read_table(spark, tables_dir, CATEGORY_LABELS).select("list_name", "label").distinct()
    # The label lists are fixed reference data (a few dozen rows): broadcast them.
    lab = F.broadcast(
        labels.groupBy("label").agg(
            F.max((F.col("list_name") == "full").cast("int")).alias("_f"),
            F.max((F.col("list_name") == "short").cast("int")).alias("_s"),
        )
    )
    exact = per_cat.join(lab, per_cat["category"] == lab["label"], "left").select(
        "category", "n_rows", "n_accounts",
        F.coalesce(F.col("_f") == 1, F.lit(False)).alias("in_full"),
        F.coalesce(F.col("_s") == 1, F.lit(False)).alias("in_short"),
        F.col("label").isNotNull().alias("_exact"),
    )
    norm = F.broadcast(labels.select("label", F.lower(ustrip("label")).alias("_norm")).distinct())
    near = (
        exact.filter(~F.col("_exact"))
        .select("category", F.lower(ustrip("category")).alias("_norm"))
        .join(norm, "_norm")
        .groupBy("category")
        .agg(F.min("label").alias("near_label"))
    )
    return exact.join(near, "category", "left").select(
        "category", "n_rows", "n_accounts", "in_full", "in_short", "near_label"
    )


def merchant_category_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant text, the category the ledger gives it most often."""
    rows = ledger(spark, tables_dir).filter(
        F.col("item").isNotNull() & F.col("category").isNotNull() & (F.col("category") != "")
    )
    per = rows.groupBy("item", "category").agg(F.count(F.lit(1)).alias("n"))
    item_w = Window.partitionBy("item")
    ranked = per.withColumn("_rn", F.row_number().over(item_w.orderBy(F.col("n").desc(), F.col("category")))).withColumn(
        "_all", F.sum("n").over(item_w)
    ).withColumn("n_categories", F.count(F.lit(1)).over(item_w))
    top = ranked.filter(F.col("_rn") == 1).select(
        "item", "category", (F.col("n") / F.col("_all")).alias("share"), "n_categories"
    )
    accounts = rows.groupBy("item").agg(F.count_distinct("account_id").alias("n_accounts"))
    return top.join(accounts, "item")


def collect_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.collect_context(read_table(spark, tables_dir, CONTEXT_LINES))


def statement_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.statement_digest(ledger(spark, tables_dir))


def analyze_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.statement_summary(ledger(spark, tables_dir))


def advise(spark: SparkSession, tables_dir: str) -> DataFrame:
    statements = ledger(spark, tables_dir).select("account_id", "month_code").distinct()
    return E.advise(statements, _model(spark, tables_dir))


def advice_requests(spark: SparkSession, tables_dir: str, model: str = PL.DEFAULT_MODEL, language: str = "Chinese") -> DataFrame:
    digest = R.statement_digest(ledger(spark, tables_dir))
    ctx = R.collect_context(read_table(spark, tables_dir, CONTEXT_LINES))
    req = PL.chat_request(PL.advice_prompt("digest", F.coalesce(F.col("context"), F.lit("")), language), model)
    return (
        digest.join(ctx, ["account_id", "month_code"], "left")
        .select("account_id", "month_code", req.alias("request"))
        .withColumn("request_hash", PL.request_hash("request"))
    )


def render_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    replies = _model(spark, tables_dir)
    statements = E.advice_statements(replies)
    advice = E.advise(statements, replies)
    ctx = R.collect_context(read_table(spark, tables_dir, CONTEXT_LINES))
    return advice.join(ctx, ["account_id", "month_code"], "left").select(
        "account_id", "month_code", R.render_markdown("month_code", "context", "advice").alias("markdown")
    )


def recommend_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    statements = ledger(spark, tables_dir).select("account_id", "month_code").distinct()
    advice = E.advise(statements, _model(spark, tables_dir))
    ctx = R.collect_context(read_table(spark, tables_dir, CONTEXT_LINES))
    return (
        advice.join(ctx, ["account_id", "month_code"], "left")
        .withColumn("context", F.coalesce("context", F.lit("")))
        .select(
            "account_id",
            "month_code",
            "context",
            "advice",
            "error",
            R.render_markdown("month_code", "context", "advice").alias("markdown"),
        )
    )


# Reference SQL (DuckDB dialect) for the jobs whose result SQL states on its own.
COLLECT_CONTEXT_SQL = r"""
WITH lines AS (
  SELECT * FROM context_lines
  QUALIFY row_number() OVER (PARTITION BY account_id, month_code, line_no) = 1),
stops AS (SELECT account_id, month_code, min(CASE WHEN line = '' THEN line_no END) AS stop FROM lines GROUP BY 1, 2)
SELECT s.account_id, s.month_code,
       coalesce(string_agg(l.line, chr(10) ORDER BY l.line_no) FILTER (WHERE s.stop IS NULL OR l.line_no < s.stop), '') AS context,
       CAST(count(*) FILTER (WHERE s.stop IS NULL OR l.line_no < s.stop) AS INTEGER) AS n_lines
FROM stops s JOIN lines l ON l.account_id = s.account_id AND l.month_code = s.month_code
GROUP BY 1, 2
"""

MERCHANT_CATEGORY_CONSENSUS_SQL = "WITH " + LEDGER_CTE + r""",
rows AS (SELECT * FROM ledger WHERE item IS NOT NULL AND category IS NOT NULL AND category <> ''),
per AS (SELECT item, category, count(*) AS n FROM rows GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY n DESC, category) AS rn,
                  sum(n) OVER (PARTITION BY item) AS total, count(*) OVER (PARTITION BY item) AS n_categories FROM per)
SELECT r.item, r.category, CAST(n AS DOUBLE) / total AS share, n_categories, a.n_accounts
FROM ranked r JOIN (SELECT item, count(DISTINCT account_id) AS n_accounts FROM rows GROUP BY 1) a ON r.item = a.item
WHERE rn = 1
"""
