"""Language identification, also within mixed texts.

A word's script narrows which languages it can be in. Each word is scored per
language by its letter trigrams, and a Viterbi pass with a penalty for
switching labels spans of one language. The document's language is the one
with the most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kakeibo.llm.storage import sampled
from kakeibo.llm.words import runs, split

TRAINING_ROWS = 20_000
BUCKETS = 1 << 15
SWITCH_PENALTY = 12.0
MIN_SCRIPT_SHARE = 0.01  # of a language's words, for the script to count as one of its own
UNDETERMINED = "und"

# First code points of the ranges that tell scripts apart: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, other
# scripts of the Near East and Africa, Indic and South-East Asian, Latin again, symbols, kana, Han, Hangul and beyond.
SCRIPT_STARTS = np.array([0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x900, 0x1E00, 0x2000, 0x3040, 0x3400, 0xAC00, 0xD7B0])
SCRIPTS = len(SCRIPT_STARTS) + 1
_LATIN_AGAIN = 8

NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_PLAIN = np.where(NOT_LETTER, 32, np.arange(256)).astype(np.uint8)


def _scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Script of each word's first character."""
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    a, b, c, d = (padded[starts + k] for k in range(4))
    code = np.select(
        [a < 0x80, a < 0xE0, a < 0xF0],
        [a, (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63],
        (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | d & 63,
    )
    found = np.searchsorted(SCRIPT_STARTS, code, "right")
    return np.where(found == _LATIN_AGAIN, 0, found)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed trigram around each byte; whatever is no letter, and what lies beyond the text, is a space."""
    plain = _PLAIN[data].astype(np.uint32)
    left, right = np.roll(plain, 1), np.roll(plain, -1)
    full = np.diff(offsets) > 0
    left[offsets[:-1][full]] = 32
    right[offsets[1:][full] - 1] = 32
    code = (left << np.uint32(16) | plain << np.uint32(8) | right) * np.uint32(2654435761)
    return (code >> np.uint32(17)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log probability of each trigram by language
    scripts: np.ndarray  # whether a language is written in a script

    def word_scores(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        code = _trigrams(data, offsets)
        inside = ~NOT_LETTER[data]
        scores = np.empty((len(starts), len(self.languages)), np.float32)
        for k in range(len(self.languages)):
            scores[:, k] = np.add.reduceat(self.weights[k][code] * inside, starts)
        allowed = self.scripts[:, _scripts(data, starts)].T
        return np.where(allowed | ~allowed.any(1, keepdims=True), scores, np.float32(-1e6))


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best label of each word, per text, where each change of label costs ``penalty``.

    All texts advance together, word by word; the longest come first, so those
    still running are always the leading ones.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, counts = first[:-1][order], counts[order]
    running = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), "left")
    switched = np.zeros(len(scores), np.int32)  # label a word takes over from the word before when it does not keep its own
    keeps = np.zeros(scores.shape, bool)
    total = np.zeros((len(counts), scores.shape[1]))
    for t, n in enumerate(running.tolist()):
        at = begin[:n] + t
        now = total[:n]
        if t:
            top = now.argmax(1)
            best = now[np.arange(n), top] - penalty
            keeps[at] = now >= best[:, None]
            switched[at] = top
            now = np.maximum(now, best[:, None])
        now = now + scores[at]
        total[:n] = now - now.max(1, keepdims=True)
    labels = np.zeros(len(scores), np.int32)
    current = total.argmax(1)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = begin[:n] + t
        labels[at] = current[:n]
        current[:n] = np.where(keeps[at, current[:n]], current[:n], switched[at])
    return labels


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts by language."""
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch.column(0).to_pylist(), object)
        for row, data, offsets in runs(batch.column(1)):
            starts, _, first = split(data, offsets, NOT_LETTER)
            code, script = _trigrams(data, offsets), _scripts(data, starts)
            code[NOT_LETTER[data]] = -1
            for k, name in enumerate(names[row : row + len(offsets) - 1]):
                seen = found.setdefault(name, np.zeros(BUCKETS + SCRIPTS))
                some = code[offsets[k] : offsets[k + 1]]
                np.add.at(seen, some[some >= 0], 1)
                np.add.at(seen, BUCKETS + script[first[k] : first[k + 1]], 1)
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([x.tobytes() for x in found.values()], pa.binary())], ["lang", "counts"])


def _summed(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer()) for x in table["counts"])
    return pa.table({"lang": table["lang"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from ``docs`` (``doc_id, text, lang``); rows without lang are ignored, and at most 20,000 of the others used."""
    known = docs.filter("lang is not null").select("doc_id", "lang")
    sample = docs.select("doc_id", "text").join(sampled(known, TRAINING_ROWS), "doc_id").select("lang", "text")
    counts = sample.mapInArrow(_counts, "lang string, counts binary").groupBy("lang").applyInArrow(_summed, "lang string, counts binary")
    found = {r.lang: np.frombuffer(r.counts) for r in counts.collect()}
    languages = sorted(found)
    seen = np.array([found[x] for x in languages]).reshape(-1, BUCKETS + SCRIPTS)
    grams, scripts = seen[:, :BUCKETS] + 0.5, seen[:, BUCKETS:]
    weights = np.log(grams / grams.sum(1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, weights, scripts >= MIN_SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1))


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))


def _identify(texts: pa.Array, model: LanguageModel) -> tuple[list[str], list[float], list[list[dict]]]:
    names = np.array([*model.languages, UNDETERMINED], object)
    langs, shares, spans = [], [], []
    for row, data, offsets in runs(texts):
        n = len(offsets) - 1
        starts, ends, first = split(data, offsets, NOT_LETTER)
        label = viterbi(model.word_scores(data, offsets, starts, ends), first) if len(starts) and len(model.languages) else np.full(len(starts), len(names) - 1)
        of = np.repeat(np.arange(n), np.diff(first))
        at = np.cumsum((data & 0xC0) != 0x80)  # characters up to and with each byte
        letters = np.bincount(of * len(names) + label, at[ends - 1] - at[starts] + 1, n * len(names)).reshape(n, -1)
        ascii_letters = np.add.reduceat(np.append((data < 128) & ~NOT_LETTER[data], False), offsets[:-1]) * (np.diff(offsets) > 0)
        change = np.flatnonzero(np.concatenate(([True], (label[1:] != label[:-1]) | (of[1:] != of[:-1])))) if len(label) else np.zeros(0, int)
        stop = np.append(change[1:], len(label)) - 1
        found: list[list[dict]] = [[] for _ in range(n)]
        for a, b in zip(change.tolist(), stop.tolist()):
            found[of[a]].append({"start": at[starts[a]] - 1, "end": at[ends[b] - 1], "lang": names[label[a]]})
        base = at[offsets[:-1][np.diff(offsets) > 0]] - 1
        bases = iter(base.tolist())
        for k in range(n):
            base_k = next(bases) if offsets[k + 1] > offsets[k] else 0
            letter = ascii_letters[k] > 0 or letters[k].any() and any(map(str.isalpha, texts[row + k].as_py()))
            top = int(letters[k].argmax())
            langs.append(names[top] if letter else UNDETERMINED)
            shares.append(float(letters[k][top] / letters[k].sum()) if letter else 0.0)
            spans.append([x | {"start": x["start"] - base_k, "end": x["end"] - base_k} for x in found[k]] if letter else [])
    return langs, shares, spans


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each row's text: ``doc_id, lang_pred, score, spans``.

    ``score`` is the share of letters in the predicted language. ``spans`` lists
    each stretch of one language with its character offsets. A text that is
    null or has no letter is ``und`` with score 0 and no spans.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, shares, spans = _identify(batch.column(1), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, _SPANS)], ["doc_id", "lang_pred", "score", "spans"]
            )

    return docs.select("doc_id", "text").mapInArrow(
        identify, "doc_id bigint, lang_pred string, score double, spans array<struct<start:bigint,end:bigint,lang:string>>"
    )
