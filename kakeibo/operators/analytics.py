"""Per-statement spending analytics over the ledger.

A statement is ``(account_id, month_code)``. All aggregates are partial +
final hash aggregates; windows only run over already-aggregated rows (a
statement's categories, an account's statements), never over raw rows of a
whole account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kakeibo.functions.text import money_jpy, money_yen, percent_text, period_text

STATEMENT = ["account_id", "month_code"]
MONEY = "decimal(28,2)"


def _sum_or_zero(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _mean(total: str, n: str) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))


def _pct(part: str, whole: str) -> Column:
    """100 * part / whole in double precision; null when whole is 0."""
    w = F.col(whole).cast("double")
    return F.when(w != 0, F.lit(100.0) * F.col(part).cast("double") / w)


def statement_totals(ledger: DataFrame) -> DataFrame:
    """Total spend, row count (null amounts included) and mean per statement."""
    return (
        ledger.groupBy(*STATEMENT)
        .agg(_sum_or_zero("amount").alias("total"), F.count(F.lit(1)).alias("n_rows"), F.count("amount").alias("_n"))
        .select(*STATEMENT, "total", "n_rows", _mean("total", "_n").alias("average"))
    )


def _category_groups(ledger: DataFrame) -> DataFrame:
    """Per statement and category, null category included: total and count."""
    return ledger.groupBy(*STATEMENT, "category").agg(
        _sum_or_zero("amount").alias("total"), F.count("amount").alias("n")
    )


def category_summary(ledger: DataFrame) -> DataFrame:
    """Per statement and non-null category: total, count of amounts and mean."""
    return (
        ledger.filter(F.col("category").isNotNull())
        .groupBy(*STATEMENT, "category")
        .agg(_sum_or_zero("amount").alias("total"), F.count("amount").alias("n"))
        .withColumn("average", _mean("total", "n"))
    )


def _spend_rank() -> Column:
    w = Window.partitionBy(*STATEMENT).orderBy(F.col("total").desc(), F.col("category").asc())
    return F.row_number().over(w)


def category_breakdown(ledger: DataFrame) -> DataFrame:
    """category_summary plus the share of all spend and the spend rank.

    The statement total is a window sum over the per-category rows before the
    null category is dropped, so uncategorized spend is in the denominator.
    """
    stmt = Window.partitionBy(*STATEMENT)
    groups = _category_groups(ledger).withColumn("_stmt_total", F.sum("total").over(stmt))
    return (
        groups.filter(F.col("category").isNotNull())
        .select(
            *STATEMENT,
            "category",
            "total",
            "n",
            _mean("total", "n").alias("average"),
            _pct("total", "_stmt_total").alias("pct"),
            _spend_rank().alias("rank"),
        )
    )


def category_totals(ledger: DataFrame) -> DataFrame:
    """Per statement, each category's total and its position in name order."""
    w = Window.partitionBy(*STATEMENT).orderBy(F.col("category").asc())
    return category_summary(ledger).select(*STATEMENT, "category", "total", F.row_number().over(w).alias("name_rank"))


def category_counts(ledger: DataFrame) -> DataFrame:
    """Per statement, each category's count of amounts, with its spend rank."""
    return category_summary(ledger).select(*STATEMENT, _spend_rank().alias("rank"), "category", "n")


def top_categories(ledger: DataFrame, n: int = 6) -> DataFrame:
    """The n categories with the most spend per statement."""
    return (
        category_summary(ledger)
        .withColumn("rank", _spend_rank())
        .filter(F.col("rank") <= n)
        .select(*STATEMENT, "rank", "category", "total")
    )


def category_distribution(ledger: DataFrame, top: int = 6) -> DataFrame:
    """Shares of categorized spend, the top six named, as the share chart draws them.

    A percent label needs a total strictly above the smallest total among the
    named slices, so the last named slice never gets one.
    """
    stmt = Window.partitionBy(*STATEMENT)
    ranked = category_summary(ledger).withColumn("rank", _spend_rank())
    shares = ranked.select(
        *STATEMENT,
        "category",
        "rank",
        "total",
        F.sum("total").over(stmt).alias("_categorized"),
        F.min(F.when(F.col("rank") <= top, F.col("total"))).over(stmt).alias("_floor"),
    )
    show = F.coalesce(F.col("total") > F.col("_floor"), F.lit(False))
    pct = _pct("total", "_categorized")
    return shares.select(
        *STATEMENT,
        "category",
        "rank",
        pct.alias("pct"),
        F.when(F.col("rank") <= top, F.col("category")).otherwise(F.lit("")).alias("label"),
        show.alias("show_pct"),
        F.when(show, F.coalesce(percent_text(pct), F.lit(""))).otherwise(F.lit("")).alias("pct_label"),
    )


def daily_spending(ledger: DataFrame) -> DataFrame:
    """Per statement, spend per calendar day with at least one dated row."""
    return (
        ledger.filter(F.col("txn_ts").isNotNull())
        .groupBy(*STATEMENT, F.to_date("txn_ts").alias("day"))
        .agg(_sum_or_zero("amount").alias("total"))
    )


def statement_period(ledger: DataFrame) -> DataFrame:
    """Earliest and latest transaction time per statement."""
    return ledger.groupBy(*STATEMENT).agg(F.min("txn_ts").alias("start_ts"), F.max("txn_ts").alias("end_ts"))


def top_expenses(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The n largest signed amounts per statement; null amounts last, earlier rows first."""
    w = Window.partitionBy(*STATEMENT).orderBy(F.col("amount").desc_nulls_last(), F.col("row_seq").asc())
    return (
        ledger.withColumn("pos", F.row_number().over(w))
        .filter(F.col("pos") <= n)
        .select(*STATEMENT, "pos", "row_seq", "txn_ts", "item", "amount", "category")
    )


def list_statement(ledger: DataFrame, account_id: Column | int, month_code: Column | str) -> DataFrame:
    """Every row of one statement in sheet order, with the statement's total and row count."""
    acc = account_id if isinstance(account_id, Column) else F.lit(account_id)
    code = month_code if isinstance(month_code, Column) else F.lit(month_code)
    rows = ledger.filter((F.col("account_id") == acc) & (F.col("month_code") == code))
    whole = Window.partitionBy(*STATEMENT)
    return rows.select(
        F.row_number().over(Window.partitionBy(*STATEMENT).orderBy("row_seq")).cast("long").alias("pos"),
        "row_seq",
        "txn_ts",
        "item",
        "amount",
        "note",
        F.coalesce(F.sum("amount").over(whole), F.lit(0)).cast(MONEY).alias("statement_total"),
        F.count(F.lit(1)).over(whole).alias("n_rows"),
    )


def format_money(ledger: DataFrame) -> DataFrame:
    """Statement totals and averages printed as yen text in both styles."""
    t = statement_totals(ledger)
    return t.select(
        *STATEMENT,
        money_yen("total").alias("yen_total"),
        money_yen("average").alias("yen_average"),
        money_jpy("total").alias("jpy_total"),
    )


def format_percent(ledger: DataFrame) -> DataFrame:
    """Category shares of all spend as percent text."""
    return category_breakdown(ledger).select(*STATEMENT, "category", percent_text("pct").alias("pct_text"))


def format_period(ledger: DataFrame) -> DataFrame:
    """Statement periods printed with dates only and with full times."""
    p = statement_period(ledger)
    return p.select(
        *STATEMENT,
        period_text("start_ts", "end_ts", with_time=False).alias("period_days"),
        period_text("start_ts", "end_ts", with_time=True).alias("period_full"),
    )


def refund_summary(ledger: DataFrame) -> DataFrame:
    """Gross spend, refunds and net spend per statement."""
    a = F.col("amount")
    return ledger.groupBy(*STATEMENT).agg(
        _sum_or_zero(F.when(a > 0, a)).alias("gross"),
        _sum_or_zero(F.when(a < 0, a)).alias("refunds"),
        _sum_or_zero(a).alias("net"),
        F.count(F.when(a < 0, F.lit(1))).alias("n_refunds"),
    )


def statement_trend(ledger: DataFrame) -> DataFrame:
    """Each statement's total against the account's previous statement."""
    w = Window.partitionBy("account_id").orderBy("month_code")
    t = statement_totals(ledger).select(
        *STATEMENT,
        "total",
        F.lag("month_code").over(w).alias("prev_code"),
        F.lag("total").over(w).alias("prev_total"),
    )
    return t.withColumn(
        "change_pct",
        F.when(
            F.col("prev_total") != 0,
            F.lit(100.0)
            * (F.col("total") - F.col("prev_total")).cast("double")
            / F.col("prev_total").cast("double"),
        ),
    )


def duplicate_charges(ledger: DataFrame) -> DataFrame:
    """Rows of one statement sharing merchant, amount and time: possible double charges."""
    key = [*STATEMENT, "item", "amount", "txn_ts"]
    return (
        ledger.filter(F.col("item").isNotNull() & F.col("amount").isNotNull() & F.col("txn_ts").isNotNull())
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list("row_seq")).alias("row_seqs"))
        .filter(F.col("n_rows") >= 2)
    )


def history_grid(ledger: DataFrame) -> DataFrame:
    """Every statement of an account crossed with every category it ever used.

    The grid is the output shape itself. Each statement holds a map of its own
    category totals only, and learns the account's other categories from a
    window over its statements, so the ledger is read once. A statement without
    any category still appears, with zeros.
    """
    entry = F.when(F.col("category").isNotNull(), F.struct("category", "total"))
    statements = _category_groups(ledger).groupBy(*STATEMENT).agg(F.map_from_entries(F.collect_list(entry)).alias("_own"))
    used = F.array_distinct(F.flatten(F.collect_list(F.map_keys("_own")).over(Window.partitionBy("account_id"))))
    return statements.withColumn("_used", used).select(*STATEMENT, "_own", F.explode("_used").alias("category")).select(
        *STATEMENT, "category", F.coalesce(F.try_element_at("_own", "category"), F.lit(0)).cast(MONEY).alias("total")
    )


def compare_history(ledger: DataFrame) -> DataFrame:
    """Category spend against the previous statement and the mean of up to three before it."""
    series = Window.partitionBy("account_id", "category").orderBy("month_code")
    prev3 = series.rowsBetween(-3, -1)
    g = history_grid(ledger)
    return g.select(
        *STATEMENT,
        "category",
        "total",
        F.lag("total").over(series).alias("prev_total"),
        # Exact decimal sum over the frame, then one division in double.
        F.try_divide(F.sum("total").over(prev3).cast("double"), F.count("total").over(prev3).cast("double")).alias(
            "mean3"
        ),
    ).withColumn("delta_prev", (F.col("total") - F.col("prev_total")).cast("decimal(29,2)"))


def spending_anomalies(ledger: DataFrame, factor: float = 2.0) -> DataFrame:
    """Categories whose statement spend exceeds ``factor`` times the recent mean."""
    h = compare_history(ledger)
    return h.filter(
        F.col("mean3").isNotNull()
        & (F.col("mean3") > 0)
        & (F.col("total").cast("double") > F.lit(float(factor)) * F.col("mean3"))
    ).select(*STATEMENT, "category", "total", "mean3", (F.col("total").cast("double") / F.col("mean3")).alias("ratio"))


def budget_baseline(ledger: DataFrame, last_n: int = 3) -> DataFrame:
    """Per account and category, the mean total over the latest three statements."""
    latest = Window.partitionBy("account_id", "category").orderBy(F.col("month_code").desc())
    g = history_grid(ledger).withColumn("_k", F.row_number().over(latest)).filter(F.col("_k") <= last_n)
    return g.groupBy("account_id", "category").agg(
        (F.sum("total").cast("double") / F.count(F.lit(1)).cast("double")).alias("budget"),
        F.count(F.lit(1)).cast("int").alias("n_statements"),
        F.max("month_code").alias("last_code"),
    )


def portfolio_category_trends(ledger: DataFrame) -> DataFrame:
    """Across accounts: spend per statement code and category, with its share of the code's spend."""
    per_cat = ledger.groupBy("month_code", "category").agg(
        _sum_or_zero("amount").alias("total"), F.count_distinct("account_id").alias("n_accounts")
    )
    code = Window.partitionBy("month_code")
    return (
        per_cat.withColumn("_code_total", F.sum("total").over(code))
        .filter(F.col("category").isNotNull())
        .select("month_code", "category", "total", "n_accounts", _pct("total", "_code_total").alias("pct"))
    )


def top_merchants(ledger: DataFrame, n: int = 10) -> DataFrame:
    """Per account, the n merchant texts with the most spend over all statements."""
    per_item = ledger.filter(F.col("item").isNotNull()).groupBy("account_id", "item").agg(
        _sum_or_zero("amount").alias("total"), F.count(F.lit(1)).alias("n_rows")
    )
    w = Window.partitionBy("account_id").orderBy(F.col("total").desc(), F.col("item").asc())
    return (
        per_item.withColumn("pos", F.row_number().over(w))
        .filter(F.col("pos") <= n)
        .select("account_id", "pos", "item", "total", "n_rows")
    )


def recurring_merchants(ledger: DataFrame, min_run: int = 3) -> DataFrame:
    """Merchant texts present in at least ``min_run`` consecutive statements of an account.

    Statements are numbered per account (a window over distinct statements,
    not rows); runs are gaps-and-islands over each merchant's statement numbers.
    """
    statements = ledger.select(*STATEMENT).distinct()
    numbered = statements.withColumn(
        "_idx", F.row_number().over(Window.partitionBy("account_id").orderBy("month_code"))
    )
    per_item = (
        ledger.filter(F.col("item").isNotNull())
        .groupBy(*STATEMENT, "item")
        .agg(_sum_or_zero("amount").alias("_total"))
        .join(numbered, STATEMENT)
    )
    island = Window.partitionBy("account_id", "item").orderBy("_idx")
    runs = per_item.withColumn("_run", F.col("_idx") - F.row_number().over(island))
    return (
        runs.groupBy("account_id", "item", "_run")
        .agg(
            F.min("month_code").alias("first_code"),
            F.max("month_code").alias("last_code"),
            F.count(F.lit(1)).cast("int").alias("run_length"),
            F.sum("_total").cast(MONEY).alias("total"),
        )
        .filter(F.col("run_length") >= min_run)
        .drop("_run")
    )
