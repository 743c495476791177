"""A learned stand-in for the model tier: category from merchant text.

Multinomial naive Bayes over hashed character 1- to 3-grams of the merchant
text (Spark ML). Training is one aggregation pass over labelled rows, so it
scales with the ledger; prediction is a map over pending rows. Only item
text is used, which the labels depend on most.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16
HOLDOUT_FROM = "202507"


def char_ngrams(text: Column | str, sizes: tuple[int, ...] = (1, 2, 3)) -> Column:
    """All character n-grams of the given sizes, tagged with their size."""
    t = F.col(text) if isinstance(text, str) else text

    def gram(n: int):
        return lambda i: F.concat(F.lit(f"{n}|"), F.substring(t, i, F.lit(n)))

    parts = []
    for n in sizes:
        starts = F.sequence(F.lit(1), F.greatest(F.length(t) - n + 1, F.lit(1)))
        parts.append(F.transform(starts, gram(n)))
    return F.flatten(F.array(*parts))


def labelled_rows(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Ledger rows with a text whose category is exactly one of the candidate labels."""
    return ledger.filter(F.col("item").isNotNull()).join(
        F.broadcast(labels.select(F.col("label").alias("category")).distinct()), "category"
    )


def _pipeline(smoothing: float = 0.1) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label_idx", stringOrderType="alphabetAsc"),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="label_idx", weightCol="n_rows", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def train(rows: DataFrame) -> PipelineModel:
    """Fit the pipeline. Its stages pass over the rows more than once, so they are kept for the fit.

    Equal rows are counted first and weigh as much as their number, which gives the same model.
    """
    counted = rows.groupBy("item", "category").agg(F.count(F.lit(1)).cast("double").alias("n_rows"))
    prepared = counted.withColumn("grams", char_ngrams("item")).persist()
    try:
        return _pipeline().fit(prepared)
    finally:
        prepared.unpersist()


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted`` (a label seen in training) and ``confidence`` (its probability)."""
    indexer = model.stages[0]
    scored = model.transform(rows.withColumn("grams", char_ngrams("item")))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_label.transform(scored).withColumn(
        "confidence", F.array_max(vector_to_array("probability"))
    ).drop("grams", "features", "rawPrediction", "probability", "prediction", "label_idx")


def holdout_report(ledger: DataFrame, labels: DataFrame, holdout_from: str = HOLDOUT_FROM) -> DataFrame:
    """Accuracy on statements from ``holdout_from`` on, training only on earlier ones, next to the majority baseline."""
    rows = labelled_rows(ledger, labels)
    train_rows = rows.filter(F.col("month_code") < holdout_from)
    test_rows = rows.filter(F.col("month_code") >= holdout_from)
    model = train(train_rows)
    pred = predict(model, test_rows)
    majority = (
        train_rows.groupBy("category").count().orderBy(F.col("count").desc(), F.col("category")).limit(1)
    ).select("category").scalar()
    return pred.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("predicted") == F.col("category")).cast("double")).alias("accuracy"),
        F.avg((F.col("category") == majority).cast("double")).alias("baseline_accuracy"),
    )


def save(model: PipelineModel, path: str) -> str:
    """Save to a new path; an existing model is never replaced."""
    model.write().save(path)
    return path
