"""Statement ingest: delivered sheet rows to the typed ledger.

A workbook may be delivered several times; only the newest delivery of an
``(account_id, file_name)`` pair is current, and exact copies of a row count
once. Rows of malformed sheets and repeated header rows are quarantined with
a reason instead of entering the ledger.

Every step is keyed by the statement, so the single shuffle of the window
that finds the newest delivery is reused by the de-duplication after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kakeibo.functions.text import parse_date_text, statement_code

LEDGER_COLUMNS = ["account_id", "month_code", "row_seq", "txn_ts", "item", "amount", "note", "category"]
STATEMENT = ["account_id", "month_code"]
ROW_KEY = ["account_id", "month_code", "row_seq"]

VALID_WIDTHS = (4, 5)
HEADER_ITEM = "Item"


def current_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows of each pair's newest delivery, identical rows once, with the statement code.

    The rows are shuffled once, by (account_id, statement code). The newest-
    delivery window, the de-duplication and every later per-statement
    aggregate or window are keyed by supersets of that, so they all reuse
    this one shuffle. A statement is bounded by its workbook deliveries.
    """
    coded = sheet_rows.withColumn("_code", statement_code("file_name")).repartition("account_id", "_code")
    # One sort per workbook: newest delivery first, then sheet order, so the
    # newest delivery is the window's maximum and copies of a row are adjacent.
    order = Window.partitionBy("account_id", "_code", "file_name").orderBy(F.col("received_at").desc(), "row_num")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    repeat = (F.lag("received_at").over(order) == F.col("received_at")) & (F.lag("row_num").over(order) == F.col("row_num"))
    return (
        coded.withColumn("_newest", F.max("received_at").over(whole))
        .withColumn("_repeat", F.coalesce(repeat, F.lit(False)))
        .filter((F.col("received_at") == F.col("_newest")) & ~F.col("_repeat"))
        .drop("_newest", "_repeat")
    )


def _txn_ts() -> Column:
    return F.coalesce(F.col("date_cell"), parse_date_text("date_text"))


def reject_reason() -> Column:
    """First applicable quarantine reason of a current row, or null."""
    bad_width = ~F.col("width").isin(*VALID_WIDTHS)
    header = _is_header()
    bad_date = F.col("date_cell").isNull() & F.col("date_text").isNotNull() & parse_date_text("date_text").isNull()
    return (
        F.when(bad_width, "width")
        .when(header, "header")
        .when(bad_date, "bad_date")
    )


def _is_header() -> Column:
    return (F.col("row_num") == 1) & F.coalesce(F.col("item") == HEADER_ITEM, F.lit(False))


def _admitted(rows: DataFrame) -> Column:
    return F.col("width").isin(*VALID_WIDTHS) & ~_is_header()


def ledger_rows(current: DataFrame) -> DataFrame:
    """Ledger rows of already-current sheet rows, with their source kept.

    Besides the ledger columns this keeps ``file_name`` and ``received_at``,
    which review joins and the streaming upserts need.
    """
    return current.filter(_admitted(current)).select(
        "account_id",
        F.col("_code").alias("month_code"),
        F.col("row_num").alias("row_seq"),
        _txn_ts().alias("txn_ts"),
        "item",
        "amount",
        "note",
        F.when(F.col("width") == 4, F.lit("")).otherwise(F.col("category")).alias("category"),
        "file_name",
        "received_at",
    )


def ledger_with_source(sheet_rows: DataFrame) -> DataFrame:
    return ledger_rows(current_rows(sheet_rows))


def ledger(sheet_rows: DataFrame) -> DataFrame:
    """The typed ledger: one row per current, admitted sheet row."""
    return ledger_with_source(sheet_rows).select(*LEDGER_COLUMNS)


def rejected_rows(sheet_rows: DataFrame, strict: bool = False) -> DataFrame:
    """Quarantined current rows with the first applicable reason.

    Rows rejected only for a bad date text still enter the ledger with a null
    timestamp. With ``strict=True`` the returned frame fails when evaluated
    if any row is rejected.
    """
    out = (
        current_rows(sheet_rows)
        .withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
        .select("account_id", "file_name", "row_num", "width", "reason")
    )
    if strict:
        out = out.withColumn(
            "reason",
            F.raise_error(F.concat(F.lit("malformed sheet row: "), F.col("file_name"), F.lit(" "), F.col("reason"))),
        ).withColumn("reason", F.col("reason").cast("string"))
    return out


def statement_codes(sheet_rows: DataFrame) -> DataFrame:
    """Each delivered workbook's statement code."""
    return (
        sheet_rows.select("account_id", "file_name")
        .distinct()
        .withColumn("month_code", statement_code("file_name"))
    )


def delivery_changes(sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows that each delivery of a workbook added, removed or changed against the one before.

    Every row stands for its own delivery's new state and for the next one's
    old state, and both meet by delivery and row number in one aggregate.
    """
    book = ["account_id", "file_name"]
    rows = sheet_rows.dropDuplicates([*book, "received_at", "row_num"])
    order = Window.partitionBy(*book).orderBy("received_at")
    times = rows.select(*book, "received_at").distinct().select(
        *book, "received_at", F.lag("received_at").over(order).alias("_before"), F.lead("received_at").over(order).alias("_after")
    )
    values = F.struct("date_cell", "date_text", "item", "amount", "note", "category")
    own = F.when(F.col("_before").isNotNull(), F.col("received_at"))
    sides = F.array(
        F.struct(own.alias("at"), values.alias("new"), F.when(F.lit(False), values).alias("old")),
        F.struct(F.col("_after").alias("at"), F.when(F.lit(False), values).alias("new"), values.alias("old")),
    )
    rows = rows.join(times, [*book, "received_at"]).select(*book, "row_num", F.explode(sides).alias("_s")).filter("_s.at is not null")
    pairs = rows.groupBy(*book, F.col("_s.at").alias("received_at"), "row_num").agg(
        F.first("_s.new", ignorenulls=True).alias("new"), F.first("_s.old", ignorenulls=True).alias("old")
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *book,
        "received_at",
        "row_num",
        change.alias("change"),
        *[F.col(f"{side}.{x}").alias(f"{side}_{x}") for x in ("item", "amount", "category") for side in ("old", "new")],
    )


def deliveries(sheet_rows: DataFrame) -> DataFrame:
    """Distinct deliveries (account_id, file_name, received_at) of well-formed sheets."""
    return (
        sheet_rows.filter(F.col("width").isin(*VALID_WIDTHS))
        .select("account_id", "file_name", "received_at")
        .distinct()
        .withColumn("month_code", statement_code("file_name"))
    )


def late_statements(sheet_rows: DataFrame) -> DataFrame:
    """Deliveries that landed after an earlier-landed delivery of a later statement.

    For every delivery, ``first_later_code`` is the smallest greater statement
    code of the same account that had a delivery landing before it. Only the
    first landing of each code matters, so deliveries are paired with the
    account's statement codes (one row per statement, not per sheet row).
    """
    d = deliveries(sheet_rows)
    # Earliest landing per (account, code): a later code landing before this
    # delivery exists iff the earliest landing of that code is before it.
    first_landing = d.groupBy("account_id", "month_code").agg(F.min("received_at").alias("first_at"))
    later = first_landing.select(
        "account_id", F.col("month_code").alias("later_code"), F.col("first_at").alias("later_first_at")
    )
    # Pairs within an account over statement codes, which stay few per account
    # (one per statement), not over rows.
    pairs = d.join(later, "account_id").filter(
        (F.col("later_code") > F.col("month_code")) & (F.col("later_first_at") < F.col("received_at"))
    )
    return pairs.groupBy("account_id", "month_code", "received_at").agg(
        F.min("later_code").alias("first_later_code")
    )


def ingest_quality_report(sheet_rows: DataFrame) -> DataFrame:
    """Per delivery: rows kept, repeated, dirty, and whether it is superseded."""
    key = ["account_id", "file_name", "received_at"]
    per_delivery = sheet_rows.groupBy(*key).agg(
        F.first("width").alias("width"),
        F.count(F.lit(1)).alias("n_rows"),
        # Rows of one delivery that share row_num are copies of each other.
        F.count_distinct("row_num").alias("_n_distinct"),
        F.sum(F.col("item").isNull().cast("long")).alias("n_null_item"),
        F.sum(F.col("amount").isNull().cast("long")).alias("n_null_amount"),
        F.sum((F.col("date_cell").isNull() & F.col("date_text").isNull()).cast("long")).alias("n_no_date"),
        F.sum((F.col("date_cell").isNull() & F.col("date_text").isNotNull()).cast("long")).alias("n_text_date"),
        F.max(_is_header().cast("int")).alias("_header"),
    )
    newest = Window.partitionBy("account_id", "file_name")
    return per_delivery.select(
        *key,
        "width",
        "n_rows",
        (F.col("n_rows") - F.col("_n_distinct")).alias("n_repeated"),
        (F.col("received_at") < F.max("received_at").over(newest)).alias("superseded"),
        "n_null_item",
        "n_null_amount",
        "n_no_date",
        "n_text_date",
        F.coalesce(F.col("_header") == 1, F.lit(False)).alias("has_header"),
    )


LEDGER_SCHEMA = (
    "account_id bigint, row_seq bigint, txn_ts timestamp_ntz, item string, amount decimal(18,2), "
    "note string, category string, month_code string"
)


def read_ledger(spark, path: str) -> DataFrame:
    """A ledger written partitioned by ``month_code``; the code stays text, as in '202401'."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_COLUMNS)
