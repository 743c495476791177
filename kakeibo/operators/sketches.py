"""Distinct counts and quantiles with stated error bounds, and frequent merchant texts.

Each task summarizes its own rows and only the summaries are shuffled, so
cost does not depend on how rows of one statement code or category are spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; a 2% bound is then four standard deviations.
DISTINCT_RSD = 0.005
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 100_000


def approx_distinct_merchants(ledger: DataFrame) -> DataFrame:
    """Per statement code: estimated distinct merchant texts and the exact row count."""
    return ledger.groupBy("month_code").agg(
        F.approx_count_distinct("item", rsd=DISTINCT_RSD).alias("n_items"), F.count(F.lit(1)).alias("n_rows")
    )


def approx_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Per category: quartiles of amounts from a quantile sketch; each is an observed amount."""
    rows = ledger.filter(F.col("amount").isNotNull() & F.col("category").isNotNull())
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category",
        "n",
        F.col("_q")[0].cast("decimal(18,2)").alias("q25"),
        F.col("_q")[1].cast("decimal(18,2)").alias("q50"),
        F.col("_q")[2].cast("decimal(18,2)").alias("q75"),
    )


def heavy_hitters(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchant texts holding at least ``share`` of rows with a text, with their counts.

    Counts are summed within each task before the shuffle, so a frequent text
    costs one row per task.
    """
    counts = ledger.filter(F.col("item").isNotNull()).groupBy("item").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.filter(F.col("est_rows") >= F.lit(share) * total).select("item", "est_rows", (F.col("est_rows") / total).alias("share"))
