"""Remote enrichment as table work: model labels, search evidence, advice.

Asking a language model and a search service once per transaction does not
scale. Here each call is a request row: texts are de-duplicated first,
requests are built as JSON columns, and replies are recorded tables joined
back by subject. Parsing and fallbacks are Column expressions. A transport that
actually sends requests is a separate, optional stage
(:mod:`kakeibo.operators.transport`), so a recorded successful request is
never sent twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kakeibo.functions import payloads as PL
from kakeibo.functions.text import strip_reasoning, ustrip

OTHER = "Other"
NO_REPLY = "no reply"
FAILED = "failed"
API_ERROR_PREFIX = "API Error: "


def latest_per(df: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """The newest row per key; equal times go to the smallest body."""
    w = Window.partitionBy(*keys).orderBy(F.col(time_col).desc(), F.col("body").asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def parse_completion(model_replies: DataFrame) -> DataFrame:
    """Answer text of each distinct recorded reply, stripped label, and success flag."""
    content = PL.completion_content("status", "body")
    return (
        model_replies.dropDuplicates()
        .withColumn("content", content)
        .select(
            "kind",
            "subject",
            "received_at",
            "status",
            "content",
            ustrip("content").alias("label"),
            F.col("content").isNotNull().alias("ok"),
        )
    )


def latest_replies(model_replies: DataFrame, kind: str) -> DataFrame:
    """Per subject, the chosen reply of one kind with its parsed content."""
    r = latest_per(model_replies.filter(F.col("kind") == kind), ["subject"], "received_at")
    return r.select(
        "subject", "status", "body", PL.completion_content("status", "body").alias("content")
    )


def with_model_labels(df: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Adds ``label`` and ``error`` for each row's ``item`` from its chosen label reply.

    The label is the stripped reply content, or 'Other' with error 'no reply'
    (nothing recorded) or 'failed' (recorded but unusable).
    """
    replies = latest_replies(model_replies, "label").select(
        F.col("subject").alias("_subject"), F.col("content").alias("_content")
    )
    joined = df.join(replies, F.col("item") == F.col("_subject"), "left")
    return joined.withColumn("label", F.coalesce(ustrip("_content"), F.lit(OTHER))).withColumn(
        "error",
        F.when(F.col("_subject").isNull(), F.lit(NO_REPLY)).when(F.col("_content").isNull(), F.lit(FAILED)),
    ).drop("_subject", "_content")


def label_items(items: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Model label per distinct item: the recorded label, or 'Other' with an error."""
    return with_model_labels(items.select("item").distinct(), model_replies).select("item", "label", "error")


def parse_search(search_replies: DataFrame) -> DataFrame:
    results = PL.search_results("body")
    return (
        search_replies.dropDuplicates()
        .withColumn("results", results)
        .select("query", "fetched_at", "status", "results", F.size("results").cast("int").alias("n_results"))
        .withColumn("n_results", F.when(F.col("results").isNotNull(), F.col("n_results")))
    )


def combine_evidence(parsed_search: DataFrame) -> DataFrame:
    return parsed_search.filter(F.col("results").isNotNull()).select(
        "query", "fetched_at", PL.combine_evidence("results").alias("evidence")
    )


def usable_searches(search_replies: DataFrame) -> DataFrame:
    p = parse_search(search_replies)
    return p.select("query", "fetched_at", PL.evidence_usable("status", "results").alias("usable"))


def clip_evidence(parsed_search: DataFrame) -> DataFrame:
    return combine_evidence(parsed_search).select(
        "query",
        "fetched_at",
        PL.clip("evidence", PL.PROMPT_EVIDENCE_CHARS).alias("prompt_evidence"),
        PL.clip("evidence", PL.PREVIEW_CHARS).alias("info"),
    )


def search_items(items: DataFrame, search_replies: DataFrame) -> DataFrame:
    """The chosen search reply per item: status and first three parsed contents."""
    chosen = latest_per(search_replies, ["query"], "fetched_at")
    joined = items.select("item").distinct().join(chosen, F.col("item") == F.col("query"), "left")
    return joined.select(
        "item",
        "status",
        F.slice(PL.search_results("body"), 1, PL.MAX_SEARCH_RESULTS).alias("results"),
    )


def search_requests(items: DataFrame, search_replies: DataFrame) -> DataFrame:
    """The search request of each item, and whether its newest recorded reply answers it.

    A reply without results answers too: asking again would find nothing new.
    """
    chosen = latest_per(search_replies, ["query"], "fetched_at")
    answers = (F.col("status") == 200) & PL.json_value("body").isNotNull()
    return (
        items.select("item")
        .distinct()
        .join(chosen, F.col("item") == F.col("query"), "left")
        .select("item", PL.search_request("item").alias("request"), F.coalesce(answers, F.lit(False)).alias("answered"))
        .select("item", "request", PL.request_hash("request").alias("request_hash"), "answered")
    )


def usable_evidence(searched: DataFrame) -> DataFrame:
    """Items whose chosen search reply is usable, with prompt evidence and reviewer preview."""
    ev = PL.combine_evidence("results")
    return searched.filter(PL.evidence_usable("status", "results")).select(
        "item",
        PL.clip(ev, PL.PROMPT_EVIDENCE_CHARS).alias("prompt_evidence"),
        PL.clip(ev, PL.PREVIEW_CHARS).alias("info"),
    )


def classify_with_evidence(searched: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Second opinion per rejected item: the evidence reply's label when search and model both succeeded."""
    evidence = usable_evidence(searched)
    replies = latest_replies(model_replies, "evidence").filter(F.col("content").isNotNull())
    return evidence.join(replies, F.col("item") == F.col("subject")).select(
        "item", ustrip("content").alias("category"), "info"
    )


def taxonomy(category_labels: DataFrame, list_name: str = "full") -> DataFrame:
    """The ordered candidate labels of one list, with the whole list as one text.

    The label lists are fixed-size reference data, so the joined text is a
    single small row.
    """
    labels = category_labels.filter(F.col("list_name") == list_name).dropDuplicates(["list_name", "ordinal"])
    return labels.select("ordinal", "label", labels_text(category_labels, list_name).alias("labels_text"))


def labels_text(category_labels: DataFrame, list_name: str = "full") -> Column:
    """The whole label list as one newline-joined text, as a scalar subquery value."""
    labels = category_labels.filter(F.col("list_name") == list_name).dropDuplicates(["list_name", "ordinal"])
    return labels.agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("ordinal", "label"))), lambda x: x["label"]), "\n"
        )
    ).scalar()


def label_requests(items: DataFrame, category_labels: DataFrame, model: str = PL.DEFAULT_MODEL) -> DataFrame:
    req = PL.chat_request(PL.label_prompt("item", labels_text(category_labels)), model)
    return (
        items.select("item")
        .distinct()
        .select("item", req.alias("request"))
        .withColumn("request_hash", PL.request_hash("request"))
    )


def evidence_requests(searched: DataFrame, category_labels: DataFrame, model: str = PL.DEFAULT_MODEL) -> DataFrame:
    req = PL.chat_request(PL.evidence_prompt("item", labels_text(category_labels), "prompt_evidence"), model)
    return (
        usable_evidence(searched)
        .select("item", req.alias("request"))
        .withColumn("request_hash", PL.request_hash("request"))
    )


def request_audit(statements: DataFrame, cascade: DataFrame, rejected: DataFrame, searched: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Per statement, the model requests its categorization needs and those that recorded replies answer.

    ``cascade`` has the tier of every pending row; ``rejected`` has the rows
    (``account_id, month_code, item``) whose suggestion a reviewer turned down,
    and ``searched`` their items' search replies. An item counts once in every
    statement that needs it.
    """
    statement = ["account_id", "month_code"]
    evidence = rejected.distinct().join(usable_evidence(searched).select("item"), "item", "left_semi")
    needs = {"label": cascade.filter((F.col("tier") == "model") & F.col("item").isNotNull()), "evidence": evidence}
    counts = statements.select(*statement).distinct()
    for kind, rows in needs.items():
        answered = latest_replies(model_replies, kind).filter(F.col("content").isNotNull()).select(F.col("subject").alias("item"), "content")
        counted = (
            rows.select(*statement, "item")
            .distinct()
            .join(answered, "item", "left")
            .groupBy(*statement)
            .agg(F.count(F.lit(1)).alias(f"{kind}_requests"), F.count("content").alias(f"{kind}_answered"))
        )
        counts = counts.join(counted, statement, "left")
    return counts.fillna(0).select(*statement, "label_requests", "label_answered", "evidence_requests", "evidence_answered")


def advice_subject(account_id: Column | str, month_code: Column | str) -> Column:
    a = F.col(account_id) if isinstance(account_id, str) else account_id
    m = F.col(month_code) if isinstance(month_code, str) else month_code
    return F.concat(a.cast("string"), F.lit("/"), m)


def advise(statements: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Advice per statement: the reply with reasoning removed, or error text."""
    replies = latest_replies(model_replies, "advice")
    joined = statements.select("account_id", "month_code").withColumn(
        "_subject", advice_subject("account_id", "month_code")
    ).join(replies, F.col("_subject") == F.col("subject"), "left")
    return joined.select(
        "account_id",
        "month_code",
        F.when(F.col("content").isNotNull(), strip_reasoning("content"))
        .when(F.col("subject").isNull(), F.lit(API_ERROR_PREFIX + NO_REPLY))
        .otherwise(F.concat(F.lit(API_ERROR_PREFIX), F.col("body")))
        .alias("advice"),
        F.when(F.col("subject").isNull(), F.lit(NO_REPLY))
        .when(F.col("content").isNull(), F.lit(FAILED))
        .alias("error"),
    )


def advice_statements(model_replies: DataFrame) -> DataFrame:
    """Statements named by recorded advice replies ('account_id/month_code')."""
    subj = model_replies.filter(F.col("kind") == "advice").select("subject").distinct()
    return subj.select(
        F.substring_index("subject", "/", 1).cast("long").alias("account_id"),
        F.substring_index("subject", "/", -1).alias("month_code"),
        "subject",
    ).filter(F.col("account_id").isNotNull() & (F.col("subject") == advice_subject("account_id", "month_code")))


def strip_reasoning_replies(model_replies: DataFrame) -> DataFrame:
    p = parse_completion(model_replies).filter((F.col("kind") == "advice") & F.col("ok"))
    return p.select("subject", "received_at", strip_reasoning("content").alias("advice"))


def reply_failures(model_replies: DataFrame, search_replies: DataFrame) -> DataFrame:
    """Counts of recorded replies per source, kind and outcome."""
    model = model_replies.dropDuplicates().select(
        F.lit("model").alias("source"), "kind", PL.completion_outcome("status", "body").alias("outcome"),
        F.col("subject").alias("_s"),
    )
    results = PL.search_results("body")
    search = search_replies.dropDuplicates().select(
        F.lit("search").alias("source"),
        F.lit("search").alias("kind"),
        F.when(PL.evidence_usable("status", results), "ok")
        .when(F.col("status") != 200, "http_error")
        .when(PL.json_value("body").isNull(), "bad_json")
        .otherwise("empty")
        .alias("outcome"),
        F.col("query").alias("_s"),
    )
    return model.unionByName(search).groupBy("source", "kind", "outcome").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("_s").alias("n_subjects")
    )
