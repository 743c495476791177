"""Pack tokenized documents into sequences by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are powers of two:
full-length pieces first, then the binary digits of the rest. Every piece is a
sequence of its own, so no sequence crosses documents and none needs padding.
Sequences of one length form a bucket, and a training batch is drawn from one
bucket.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kakeibo.llm.words import Remembered

SEQUENCE = 2048
END_OF_DOCUMENT = 1
SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # the vocabulary's one token that is not made of merged bytes

# How the vocabulary's authors split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@Remembered
def encoding(path: str):
    """The byte-level BPE whose ranks the file lists. Its special tokens keep their own id within a text too."""
    from tiktoken import Encoding

    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def piece_lengths(n: int, longest: int = SEQUENCE) -> list[int]:
    """Powers of two, in falling order and none above ``longest``, that add up to ``n``."""
    return [longest] * (n // longest) + [1 << k for k in range(longest.bit_length() - 2, -1, -1) if n % longest >> k & 1]


def _pieces(path: str):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoding(path).encode, allowed_special="all")
        names = ["doc_id", "start", "length", "doc_tokens", "ids"]
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                start = 0
                for length in piece_lengths(len(ids)):
                    rows.append((doc_id, start, length, len(ids), ids[start : start + length].tobytes()))
                    start += length
                held += len(ids)
                if held > 1 << 21:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names).cast(_SHAPE)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names).cast(_SHAPE)

    return cut


_SHAPE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])


def pack(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Cut all documents into sequences of 1 to 2048 tokens whose lengths are powers of two.

    ``docs``: ``doc_id`` (bigint), ``text``; other columns are ignored. A null
    text counts as empty. Each document ends with token 1, so an empty one is
    a single token. ``tokenizer_file`` lists the ranks of a byte-level BPE and
    must exist on every executor. Returns
    one row per piece: ``doc_id, start, length, doc_tokens, ids`` (little-endian
    unsigned 32-bit), ``sequence_id`` and ``offset``, always 0. Sequence ids
    are unique, and those of one length lie in a range of their own: the bucket
    is ``sequence_id >> 59``, the length's exponent. Rows that repeat a doc_id
    are packed as documents of their own.
    """
    pieces = docs.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer_file), "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    bucket = F.shiftleft(F.round(F.log2("length")).cast("long"), 59)
    return pieces.withColumn("sequence_id", bucket + F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
