"""Whole-string similarity scores of merchant texts, 0 to 100.

Two metrics, both computed on Unicode code points with no case, width or
space folding, and rounded half-even from the exact ratio:

``indel``   200 * LCS(a, b) / (len a + len b), with a bit-parallel longest
            common subsequence (Allison and Dix 1986; Hyyrö 2004).
``gestalt`` 100 * 2M / (len a + len b), where M is the Ratcliff/Obershelp
            matching-block count as computed by :mod:`difflib` (with its
            automatic junk heuristic on the second text).

Both are exposed as vectorized UDFs over candidate pair tables; the
candidates themselves come from Spark joins (see
:mod:`kakeibo.operators.matching`). M never exceeds the LCS length, so a
candidate filter that is exact for ``indel`` is also exact for ``gestalt``.
"""

from __future__ import annotations

import difflib
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRICS = ("indel", "gestalt")


def round_half_even(num: int, den: int) -> int:
    """num / den rounded to the nearest integer, ties to even, in exact arithmetic."""
    q, r = divmod(num, den)
    twice = 2 * r
    if twice > den or (twice == den and q % 2 == 1):
        q += 1
    return q


def char_masks(text: str) -> dict[str, int]:
    """For each character of the text, the bits of its places."""
    masks: dict[str, int] = {}
    for i, ch in enumerate(text):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    return masks


def lcs_of_start(masks: dict[str, int], length: int, b: str) -> int:
    """LCS length of ``b`` and the first ``length`` characters of the text with these masks."""
    v = full = (1 << length) - 1
    for ch in b:
        m = masks.get(ch)
        if m is None:
            continue
        u = v & m
        v = ((v + u) | (v - u)) & full
    return length - v.bit_count()


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, bit-parallel over the longer text."""
    if len(a) < len(b):
        a, b = b, a
    return lcs_of_start(char_masks(a), len(a), b)


def least_common(total: int, threshold: int) -> int:
    """Smallest LCS length with which two texts of ``total`` characters together score ``threshold``."""
    return -(-(2 * threshold - 1) * total // 400)


def can_reach(masks: dict[str, int], length: int, b: str, threshold: int) -> bool:
    """False only if no score of ``b`` and the text with these masks and length reaches the threshold.

    An alignment that reaches it skips few characters, so the start of ``b``
    lies within a slightly longer start of the other text, and loses few of its
    own. Texts that differ are told apart after a part of their length.
    """
    need = least_common(length + len(b), threshold)
    if need > min(length, len(b)):
        return False
    size = max(32, 5 * (len(b) - need) // 2)
    while size < len(b):
        if lcs_of_start(masks, min(length, size + length - need), b[:size]) + len(b) - size < need:
            return False
        size *= 2
    return True


def indel_score(a: str, b: str) -> int:
    total = len(a) + len(b)
    if total == 0:
        return 100
    if not a or not b:
        return 0
    return round_half_even(200 * lcs_length(a, b), total)


def gestalt_matches(a: str, b: str) -> int:
    """Ratcliff/Obershelp matching characters of a against b (b's popular characters are junk)."""
    sm = difflib.SequenceMatcher(None, a, b)
    return sum(block.size for block in sm.get_matching_blocks())


def gestalt_score(a: str, b: str) -> int:
    total = len(a) + len(b)
    if total == 0:
        return 100
    if not a or not b:
        return 0
    return round_half_even(200 * gestalt_matches(a, b), total)


def score(a: str, b: str, metric: str = "indel") -> int:
    if metric == "indel":
        return indel_score(a, b)
    if metric == "gestalt":
        return gestalt_score(a, b)
    raise ValueError(f"unknown metric {metric!r}")


@F.pandas_udf(T.IntegerType())
def indel_score_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([indel_score(x, y) for x, y in zip(a, b)], dtype="int32")


@F.pandas_udf(T.IntegerType())
def gestalt_score_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([gestalt_score(x, y) for x, y in zip(a, b)], dtype="int32")


def score_udf(metric: str):
    """The scorer as a UDF that the optimizer keeps where it is written.

    Scoring is the expensive step, so it must run once per distinct
    candidate pair: marked non-deterministic, a filter on the score is not
    pushed below the de-duplication of candidates.
    """
    if metric == "indel":
        return indel_score_udf.asNondeterministic()
    if metric == "gestalt":
        return gestalt_score_udf.asNondeterministic()
    raise ValueError(f"unknown metric {metric!r}")


# Texts of more characters are compared in blocks; see ``kakeibo.operators.matching``.
LONG_TEXT = 128
_CHUNK = 1000  # pairs of long texts that are handed on at once


def block_pairs(threshold: int, metric: str, ordered: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For ``mapInPandas``: scores each asking text with the texts of its block, which come before it.

    Only pairs with a long text count, and with ``ordered`` only those with
    ``a < b``. No more than one block of texts is held.
    """

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, texts, out = None, [], []
        for frame in frames:
            for account, level, part, asks, text in zip(*(frame[x].tolist() for x in ("account_id", "level", "part", "asks", "text"))):
                if (account, level, part) != block:
                    block, texts = (account, level, part), []
                if not asks:
                    texts.append(text)
                    continue
                masks = char_masks(text)
                for other in texts:
                    if max(len(text), len(other)) <= LONG_TEXT or (ordered and text >= other) or not can_reach(masks, len(text), other, threshold):
                        continue
                    reached = score(text, other, metric)
                    if reached >= threshold:
                        out.append((account, text, other, reached))
                    if len(out) >= _CHUNK:
                        yield pd.DataFrame(out, columns=["account_id", "a", "b", "score"])
                        out = []
        if out:
            yield pd.DataFrame(out, columns=["account_id", "a", "b", "score"])

    return pairs


def char_tokens(text: str) -> list[str]:
    """Multiset tokens: each code point with its occurrence number, as 'n:c'."""
    seen: dict[str, int] = {}
    out = []
    for ch in text:
        n = seen.get(ch, 0) + 1
        seen[ch] = n
        out.append(f"{n}:{ch}")
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def char_tokens_udf(texts: pd.Series) -> pd.Series:
    return pd.Series([char_tokens(t) for t in texts])


def token_number(token: str) -> int:
    """A number of its own for each token; it fits an integer column up to the 1,926th occurrence of a character."""
    count, _, ch = token.partition(":")
    return int(count) * (sys.maxunicode + 1) + ord(ch)


def min_overlap(n: int, threshold: int) -> int:
    """Smallest token overlap a text of length n needs with any text scoring >= threshold.

    ceil((2t - 1) * n / (401 - 2t)), from 200 * overlap / (n + m) >= t - 0.5
    and overlap <= m.
    """
    num = (2 * threshold - 1) * n
    den = 401 - 2 * threshold
    return -(-num // den)


def prefix_tokens(text: str, frequency: dict[str, int], threshold: int) -> list[str]:
    """The first n - min_overlap(n) + 1 tokens of text, rarest first.

    Tokens are ordered by (frequency, token); tokens missing from
    ``frequency`` count as 0, so any frequency table gives a valid global
    order and the filter stays exact.
    """
    tokens = char_tokens(text)
    if not tokens:
        return []
    keep = len(tokens) - min_overlap(len(tokens), threshold) + 1
    tokens.sort(key=lambda t: (frequency.get(t, 0), t))
    return tokens[:keep]


def prefix_tokens_udf(frequency_bc, threshold: int):
    """Vectorized prefix tokens of texts up to ``LONG_TEXT``, as numbers; ``frequency_bc`` is a broadcast token-to-count dict.

    Marked non-deterministic, as the optimizer would otherwise compute the
    tokens a second time to leave out texts without any.
    """

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def prefixes(texts: pd.Series) -> pd.Series:
        freq = frequency_bc.value
        return pd.Series([[token_number(x) for x in prefix_tokens(t, freq, threshold)] for t in texts])

    return prefixes.asNondeterministic()


# MinHash signatures for the approximate join: one 64-bit hash family over the
# tokens, values mixed with fixed odd multipliers from a seeded generator.
_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def _hash_params(n: int, seed: int = 17) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63 - 1, size=n, dtype=np.int64).astype(np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=n, dtype=np.int64).astype(np.uint64)
    return a, b


def _token_hash(tokens: list[str]) -> np.ndarray:
    import xxhash

    return np.fromiter((xxhash.xxh64_intdigest(t.encode("utf-8")) for t in tokens), dtype=np.uint64, count=len(tokens))


def minhash_signature(text: str, n_hashes: int, seed: int = 17) -> list[int]:
    tokens = char_tokens(text)
    if not tokens:
        return [0] * n_hashes
    a, b = _hash_params(n_hashes, seed)
    h = _token_hash(tokens)
    with np.errstate(over="ignore"):
        mixed = (h[:, None] * a[None, :] + b[None, :]) & _MASK
    return [int(x) for x in mixed.min(axis=0).astype(np.int64)]


def minhash_udf(n_hashes: int, seed: int = 17):
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signatures(texts: pd.Series) -> pd.Series:
        return pd.Series([minhash_signature(t, n_hashes, seed) for t in texts])

    return signatures
