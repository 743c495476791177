"""Toxic spans and document scores from a linear-chain conditional random field.

Words that occur far more often in toxic documents than in others form a
lexicon with a weight of evidence each, and mark the tokens of labelled
documents. The field learns from these tokens how much evidence makes a token
toxic and how toxicity carries on to its neighbours. Forward-backward
marginals tag the tokens of a text; together they score the document.

Only lexicon words bring evidence, so the stretches between them are all the
same step repeated: their effect is a power of one matrix, and long texts cost
no more than their lexicon words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kakeibo.llm.storage import sampled
from kakeibo.llm.words import NOT_ALNUM, hashes, runs, split

TRAINING_ROWS = 20_000
MIN_EVIDENCE = 1.0
MIN_SURPRISE = 20.0
WINDOW = 8  # tokens on each side of a lexicon word that the field learns from
WINDOWS_PER_STEP = 5000
_CLIP = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    words: np.ndarray  # hashes of the lexicon's words, ascending
    evidence: np.ndarray
    field: np.ndarray  # weight of a toxic token, of its evidence, and of the steps clean-toxic, toxic-clean, toxic-toxic
    scale: np.ndarray  # from the log-odds that any token is toxic to those of the document

    def find(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of lexicon words, and their evidence."""
        if not len(self.words):
            return np.zeros(0, np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.words, word_hashes), len(self.words) - 1)
        some = np.flatnonzero(self.words[at] == word_hashes)
        return some, self.evidence[at[some]]

    def document_score(self, any_toxic: np.ndarray) -> np.ndarray:
        p = np.clip(any_toxic, _CLIP, 1 - _CLIP)
        return 1 / (1 + np.exp(-(self.scale[0] + self.scale[1] * np.log(p / (1 - p)))))


def _steps(field: np.ndarray) -> np.ndarray:
    return np.exp(np.array([[0.0, field[2]], [field[3], field[4]]]))


def marginals(field: np.ndarray, place: np.ndarray, evidence: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Probability that each lexicon word of many texts is toxic.

    ``place``: its token's position in the text; ``first``: each text's first
    lexicon word (and the total); ``lengths``: the texts' tokens.
    """
    step = _steps(field)
    plain = step * np.array([1.0, np.exp(field[0])])  # a step onto a token without evidence
    values, vectors = np.linalg.eig(plain)
    inverse, top = np.linalg.inv(vectors), int(np.argmax(np.abs(values)))
    main, other = (np.outer(vectors[:, k], inverse[k]) for k in (top, 1 - top))
    ratio = values[1 - top] / values[top]

    def repeated(n: np.ndarray) -> np.ndarray:
        """Powers of ``plain``, up to a factor."""
        return main + (ratio ** n)[:, None, None] * other

    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, counts, lengths = first[:-1][order], counts[order], lengths[order]
    running = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), "left").tolist()
    weight = np.stack([np.ones(len(place)), np.exp(np.minimum(field[0] + field[1] * evidence, 30))], 1)
    forward, backward = np.zeros((len(place), 2)), np.zeros((len(place), 2))
    state = np.tile([1.0, 0.0], (len(counts), 1))
    before = np.full(len(counts), -1)
    for t, n in enumerate(running):
        at = begin[:n] + t
        now = np.einsum("ni,nij->nj", state[:n], repeated(place[at] - before[:n] - 1) @ step) * weight[at]
        forward[at] = state[:n] = now / now.sum(1, keepdims=True)
        before[:n] = place[at]
    after, state = lengths.copy(), np.ones((len(counts), 2))
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = begin[:n] + t
        last = (counts[:n] == t + 1)[:, None, None]
        between = repeated(after[:n] - place[at] - 1)
        now = np.einsum("nij,nj->ni", np.where(last, between, between @ step), state[:n])
        backward[at] = now / now.sum(1, keepdims=True)
        state[:n] = backward[at] * weight[at]
        after[:n] = place[at]
    both = forward * backward
    return both[:, 1] / both.sum(1)


def fit_field(evidence: np.ndarray, toxic: np.ndarray, steps: int = 300, rate: float = 0.1, penalty: float = 1e-3) -> np.ndarray:
    """Fit the field by maximum likelihood on windows of tokens: rows of evidence and of 0/1 labels.

    Each step takes the next run of windows, in a fixed order, until all were used at least once.
    """
    field = np.array([-3.0, 1.0, -1.0, 0.0, 0.0])
    everything, width = evidence.shape
    if not everything:
        return field
    order = np.random.default_rng(5).permutation(everything)
    runs_of_windows = np.array_split(order, -(-everything // WINDOWS_PER_STEP))
    pair = lambda a, b: (a[:, :-1] * b[:, 1:]).sum()
    m, v = np.zeros(5), np.zeros(5)
    all_evidence, all_toxic = evidence, toxic.astype(float)
    for t in range(1, max(steps, len(runs_of_windows)) + 1):
        some = runs_of_windows[t % len(runs_of_windows)]
        evidence, y, n = all_evidence[some], all_toxic[some], len(some)
        seen = np.array([y.sum(), (y * evidence).sum(), pair(1 - y, y), pair(y, 1 - y), pair(y, y)])
        step = _steps(field)
        weight = np.stack([np.ones_like(evidence), np.exp(np.minimum(field[0] + field[1] * evidence, 30))], 2)
        a, b = np.empty_like(weight), np.ones_like(weight)
        for k in range(width):
            a[:, k] = weight[:, k] * (a[:, k - 1] @ step if k else 1)
            a[:, k] /= a[:, k].sum(1, keepdims=True)
        for k in range(width - 2, -1, -1):
            b[:, k] = (b[:, k + 1] * weight[:, k + 1]) @ step.T
            b[:, k] /= b[:, k].sum(1, keepdims=True)
        one = a * b
        one /= one.sum(2, keepdims=True)
        two = a[:, :-1, :, None] * step * (b * weight)[:, 1:, None, :]
        two /= two.sum((2, 3), keepdims=True)
        expected = np.array([one[..., 1].sum(), (one[..., 1] * evidence).sum(), two[..., 0, 1].sum(), two[..., 1, 0].sum(), two[..., 1, 1].sum()])
        g = (expected - seen) / n + penalty * field
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        field = field - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return field


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and toxic documents that hold each word."""
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False)
        for row, data, offsets in runs(batch.column(1)):
            starts, ends, first = split(data, offsets, NOT_ALNUM)
            words = hashes(data, starts, ends).view(np.int64)
            each = [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:])]
            flags = np.repeat(toxic[row : row + len(each)], [len(x) for x in each])
            word, at = np.unique(np.concatenate(each), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word), pa.array(np.bincount(at, flags, len(word)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(word)))], ["word", "toxic", "n"]
            )


def _learn_lexicon(sample: DataFrame, toxic_docs: int, docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words whose documents are toxic far more often than chance allows for, by a likelihood ratio test over all words."""
    counted = sample.mapInArrow(_word_counts, "word bigint, toxic bigint, n bigint").groupBy("word").agg(F.sum("toxic").alias("t"), F.sum("n").alias("n"))
    counted = counted.filter("n >= 3 and t >= 2")
    share = toxic_docs / docs
    clean = F.col("n") - F.col("t")
    evidence = F.log((F.col("t") + 0.5) / (toxic_docs + 1)) - F.log((clean + 0.5) / (docs - toxic_docs + 1))
    surprise = 2 * (F.col("t") * F.log(F.col("t") / (F.col("n") * share)) + F.when(clean > 0, clean * F.log(clean / (F.col("n") * (1 - share)))).otherwise(0))
    words = counted.select("word", evidence.alias("evidence"), surprise.alias("surprise"))
    found = words.filter((F.col("evidence") >= MIN_EVIDENCE) & (F.col("surprise") >= MIN_SURPRISE)).collect()
    words = np.array([r.word for r in found], np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], *(np.array([r[name] for r in found], float)[order] for name in ("evidence", "surprise"))


def _hits(model: ToxicityModel):
    """Where each training document has lexicon words, which ones, and a hash of the words around each."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, evidence, lengths, words, contexts = [], [], [], [], []
            for _, data, offsets in runs(batch.column(1)):
                starts, ends, first = split(data, offsets, NOT_ALNUM)
                word = hashes(data, starts, ends)
                at, weight = model.find(word)
                around = (np.roll(word, 1)[at] * np.uint64(3) + np.roll(word, -1)[at]).view(np.int64)
                bounds = np.searchsorted(at, first)
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    places.append(at[a:b] - first[k])
                    evidence.append(weight[a:b])
                    words.append(word[at[a:b]].view(np.int64))
                    contexts.append(around[a:b])
                    lengths.append(first[k + 1] - first[k])
            numbers = pa.list_(pa.int64())
            columns = [pa.array(places, numbers), pa.array(evidence, pa.list_(pa.float64())), pa.array(lengths, pa.int64()), pa.array(words, numbers), pa.array(contexts, numbers)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, batch.column(2)], ["toxic", "places", "evidence", "length", "words", "contexts", "doc_id"])

    return find


def _independent(model: ToxicityModel, surprise: np.ndarray, rows: list) -> np.ndarray:
    """Which lexicon words still surprise when copies of a text do not count again and again.

    A word of one text that was copied, even with changes, nearly always stands
    between the same words. Its surprise shrinks to that of its effective
    number of contexts.
    """
    flat = lambda name: np.array([x for r in rows if r.toxic for x in r[name]], np.int64)
    pairs, seen = np.unique(np.stack([flat("words"), flat("contexts")]), axis=1, return_counts=True)
    at = np.searchsorted(model.words, pairs[0].view(np.uint64))
    total, squares = (np.bincount(at, v, len(model.words)) for v in (seen, seen.astype(float) ** 2))
    return surprise * total / np.maximum(squares, 1) >= MIN_SURPRISE


def _windows(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """Tokens around lexicon words: evidence, and whether they are toxic, as lexicon words of toxic documents are.

    Every lexicon word of every document lies in a window.
    """
    width = 2 * WINDOW + 1
    evidence, toxic = [], []
    for r in rows:
        places = np.array(r.places, np.int64)
        covered = -1
        for at in places.tolist():
            if at <= covered:
                continue
            covered = at + WINDOW
            window = np.zeros(width)
            near = np.abs(places - at) <= WINDOW
            window[places[near] - at + WINDOW] = np.array(r.evidence)[near]
            evidence.append(window)
            toxic.append((window > 0) & bool(r.toxic))
    return np.array(evidence).reshape(-1, width), np.array(toxic, bool).reshape(-1, width)


def _any_toxic(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the probability that any of its tokens is toxic."""
    sums = np.concatenate(([0.0], np.cumsum(np.log1p(-np.minimum(p, 1 - 1e-12)))))
    return 1 - np.exp(sums[first[1:]] - sums[first[:-1]])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic`` 0/1) of some of them.

    At most 20,000 labelled documents are used, all of them whole. Labels that are null are ignored.
    """
    known = sampled(labels.filter("toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic")), TRAINING_ROWS)
    sample = docs.select("doc_id", "text").join(known, "doc_id").select("toxic", "text", "doc_id")
    toxic_docs, n = sample.agg(F.coalesce(F.sum(F.col("toxic").cast("int")), F.lit(0)), F.count(F.lit(1))).first()
    model = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), fit_field(np.zeros((0, 1)), np.zeros((0, 1))), np.array([-3.0, 0.0]))
    if not 0 < toxic_docs < n:
        return model
    words, evidence, surprise = _learn_lexicon(sample, toxic_docs, n)
    model = ToxicityModel(words, evidence, model.field, model.scale)
    shape = "toxic boolean, places array<bigint>, evidence array<double>, length bigint, words array<bigint>, contexts array<bigint>, doc_id bigint"
    found = sample.mapInArrow(_hits(model), shape)
    # A word's surprise is that of its documents; seen per context, copies of one text count once.
    keep = _independent(model, surprise, found.collect())
    words, evidence = words[keep], evidence[keep]
    model = ToxicityModel(words, evidence, model.field, model.scale)
    rows = sorted(sample.mapInArrow(_hits(model), shape).collect(), key=lambda r: (r.doc_id, r.length))
    field = fit_field(*_windows(rows))
    first = np.cumsum([0, *(len(r.places) for r in rows)])
    flat = lambda name, kind: np.array([x for r in rows for x in r[name]], kind)
    p = marginals(field, flat("places", np.int64), flat("evidence", float), first, np.array([r.length for r in rows]))
    any_toxic, y = np.clip(_any_toxic(p, first), _CLIP, 1 - _CLIP), np.array([r.toxic for r in rows], float)
    x = np.column_stack([np.ones(n), np.log(any_toxic / (1 - any_toxic))])
    scale = np.zeros(2)
    for _ in range(25):  # Newton's method for two weights
        q = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        scale += np.linalg.solve((x.T * (q * (1 - q))) @ x + 0.1 * np.eye(2), x.T @ (y - q) - 0.1 * scale)
    return ToxicityModel(words, evidence, field, scale)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))


def tag_toxicity(docs: DataFrame, model: ToxicityModel, min_probability: float = 0.5) -> DataFrame:
    """Toxicity of each row's text: ``doc_id, score, spans``.

    ``score`` is the probability that the document is toxic. ``spans`` lists the
    character offsets of tokens that are toxic with at least
    ``min_probability``. Null and empty texts get the score of a text without
    any lexicon word.
    """

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [np.zeros(0)], []
            for _, data, offsets in runs(batch.column(1)):
                starts, ends, first = split(data, offsets, NOT_ALNUM)
                at, evidence = model.find(hashes(data, starts, ends))
                bounds = np.searchsorted(at, first)
                of = np.repeat(np.arange(len(first) - 1), np.diff(bounds))
                p = marginals(model.field, at - first[of], evidence, bounds, np.diff(first))
                scores.append(model.document_score(_any_toxic(p, bounds)))
                found: list[list[dict]] = [[] for _ in range(len(first) - 1)]
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                for k in np.flatnonzero(p >= min_probability).tolist():
                    base = chars[offsets[of[k]]]
                    found[of[k]].append({"start": chars[starts[at[k]]] - base, "end": chars[ends[at[k]]] - base, "probability": p[k]})
                spans.extend(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores)), pa.array(spans, _SPANS)], ["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(tag, "doc_id bigint, score double, spans array<struct<start:bigint,end:bigint,probability:double>>")
