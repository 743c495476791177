"""A quality classifier learned from trusted positives and unlabelled text.

Good documents are known, bad ones are not: the rest of the web is a mixture.
A logistic model minimises the non-negative unbiased risk (Kiryo et al. 2017),
which needs the share of good documents in the mixture. That class prior is
estimated from the same samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kakeibo.llm.storage import sampled
from kakeibo.llm.words import hashes, runs, split

POSITIVES, UNLABELLED = 5000, 10_000  # documents the fit uses at most

# Kinds of bytes: 0 letters of any alphabet, 1 capitals, 2 digits, 3 spaces, 4 line ends, 5 stops, 6 other marks
_KIND = np.full(256, 6, np.int64)
_KIND[[*range(97, 123), *range(128, 256)]] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[32, 9, 11, 12]] = 3
_KIND[[10, 13]] = 4
_KIND[[ord(c) for c in ".,;:'\"()-?"]] = 5
_KINDS = 7
WIDTH = _KINDS**3 + 4
SHORT = 60  # bytes; the features of a text this long count half, as they rest on little


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: how often each run of three kinds of bytes occurs, how its words repeat and how long they are.

    The last column says how far the others can be relied on, from 0 to 1.
    """
    out = np.zeros((len(texts), WIDTH + 1), np.float32)
    for row, data, offsets in runs(texts, lower=False):
        n = len(offsets) - 1
        doc = np.repeat(np.arange(n), np.diff(offsets))
        kind = _KIND[data]
        same = doc[2:] == doc[:-2]
        code = (doc[2:] * _KINDS**3 + kind[:-2] * _KINDS**2 + kind[1:-1] * _KINDS + kind[2:])[same]
        seen = np.bincount(code, minlength=n * _KINDS**3).reshape(n, -1)
        rows = out[row : row + n]
        rows[:, -1] = np.diff(offsets) / (np.diff(offsets) + SHORT)
        rows[:, : _KINDS**3] = np.sqrt(seen / np.maximum(seen.sum(1, keepdims=True), 1))
        starts, ends, first = split(data, offsets)
        if not len(starts):
            continue
        word, length, words = hashes(data, starts, ends), ends - starts, np.maximum(np.diff(first), 1)
        of = np.repeat(np.arange(n), np.diff(first))
        again = np.concatenate(([False], (word[1:] == word[:-1]) & (of[1:] == of[:-1])))
        for k, value in enumerate((again, length <= 3, np.log(length), np.ones(len(word)) / 20)):
            rows[:, _KINDS**3 + k] = np.bincount(of, value, n) / words
    return out


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """Features in standard deviations, and a constant. Extreme ones are cut, so that no single oddity decides."""
        return np.column_stack([np.clip((x[:, :-1] - self.mean) / self.spread, -4, 4) * x[:, -1:], np.ones(len(x))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scaled(x) @ self.weights)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _descend(gradient, width: int, steps: int, rate: float = 0.05) -> np.ndarray:
    """Adam from zero."""
    w, m, v = np.zeros(width), np.zeros(width), np.zeros(width)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled, from scores that set positives apart.

    Above any threshold, the unlabelled hold at least their positives' part.
    So the ratio of the two masses is never below the share, and comes closest
    to it where no negatives are left.
    """
    cuts = np.quantile(positive, np.linspace(0.02, 0.5, 25))
    ratios = [(unlabelled >= c).mean() / (positive >= c).mean() for c in cuts]
    return float(np.clip(min(ratios), 0.01, 0.99))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 400, penalty: float = 1e-3) -> QualityModel:
    """Fit on feature rows of trusted positives and of unlabelled documents. Without either, every score is one half."""
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH + 1), 0.5)
    model = QualityModel(unlabelled[:, :-1].mean(0), unlabelled[:, :-1].std(0) + 0.01, np.zeros(WIDTH + 1), 0.5)
    p, u = model.scaled(positive), model.scaled(unlabelled)

    def apart(w: np.ndarray) -> np.ndarray:
        return -(1 - _sigmoid(p @ w)) @ p / len(p) + _sigmoid(u @ w) @ u / len(u) + penalty * w

    w = _descend(apart, p.shape[1], steps // 4)
    prior = class_prior(p @ w, u @ w)

    def risk(w: np.ndarray) -> np.ndarray:
        zp, zu = p @ w, u @ w
        as_negative = _sigmoid(zu) @ u / len(u) - prior * _sigmoid(zp) @ p / len(p)
        if np.logaddexp(0, zu).mean() < prior * np.logaddexp(0, zp).mean():
            return -as_negative  # the negatives' risk cannot be below zero: step back from the overfit
        return -prior * (1 - _sigmoid(zp)) @ p / len(p) + as_negative + penalty * w

    return replace(model, weights=_descend(risk, p.shape[1], steps), prior=prior)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x.tobytes() for x in features(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["trusted", "features"])


def fit_quality(docs: DataFrame, trusted: DataFrame) -> QualityModel:
    """Learn from ``docs`` (``doc_id, text``), all taken as unlabelled, and the ids in ``trusted`` (``doc_id``) of good ones.

    The fit uses at most 5,000 trusted and 10,000 unlabelled documents.
    """
    found = []
    for ids, rows, good in ((trusted, POSITIVES, True), (docs, UNLABELLED, False)):
        sample = docs.select("doc_id", "text").join(sampled(ids.select("doc_id"), rows), "doc_id")
        sample = sample.select(F.lit(good), "text").mapInArrow(_features, "trusted boolean, features binary")
        found.append([r.features for r in sample.select("features").collect()])
    positive, unlabelled = (np.frombuffer(b"".join(x), np.float32).reshape(-1, WIDTH + 1).astype(float) for x in found)
    return fit_positive_unlabelled(positive, unlabelled)


def _scores(texts: pa.Array, model: QualityModel) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(model.score(features(texts.slice(k, 1000))) for k in range(0, len(texts), 1000))])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The probability that each row's document is good: ``doc_id, score``. Null and empty texts get a score too."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), model))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def good_documents(docs: DataFrame, model: QualityModel, min_score: float) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores at least ``min_score``, with all their columns."""
    text = docs.columns.index("text")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text), model) >= min_score))

    return docs.mapInArrow(select, docs.schema)
