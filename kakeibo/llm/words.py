"""Words and shingles of many texts at once, as flat numpy arrays.

Texts arrive as Arrow string columns. Their bytes lie in one buffer, so words
are found, hashed and combined by array operations over whole runs of texts
instead of a Python loop over words. A run holds a bounded number of bytes
(or a single longer text), which bounds memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 21

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII but letters and digits separates tokens; bytes of longer characters never do.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_draw = np.random.default_rng(20240607)
_BYTE = _draw.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _draw.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class Remembered:
    """A function that keeps its latest results. They stay behind when it is sent to another process."""

    def __init__(self, make: Callable) -> None:
        self.make, self.found = make, {}

    def __call__(self, key):
        if key not in self.found:
            if len(self.found) == 4:
                self.found.clear()
            self.found[key] = self.make(key)
        return self.found[key]

    def __reduce__(self):
        return Remembered, (self.make,)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(texts: pa.Array, limit: int = RUN_BYTES, lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs: (first row, bytes, text offsets), with A-Z lower-cased unless told not to.

    Null counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        some = data[offsets[row] : offsets[stop]]
        yield row, LOWER[some] if lower else some, offsets[row : stop + 1] - offsets[row]
        row = stop


def split(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where words start and end, and for each text the index of its first word (and the total)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    gap = separator[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start, end = ~gap, ~gap
    start[1:] &= gap[:-1] | edge[1:n]
    end[:-1] &= gap[1:] | edge[1:n]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


@Remembered
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range: a polynomial in the bytes, read off running sums."""
    powers, inverse = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingles(word_hashes: np.ndarray, first: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and per text the index of its first one (and the total).

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    n, counts = len(word_hashes), np.diff(first)
    stop = np.repeat(first[1:], counts)
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        part = word_hashes[k:] * _PLACE[k]
        part[at[: n - k] + k >= stop[: n - k]] = 0
        total[: n - k] += part
    keep = at + width <= stop
    keep[first[:-1][(counts > 0) & (counts < width)]] = True
    at = np.flatnonzero(keep)
    return mix(total[at]), np.searchsorted(at, first)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes in ascending order."""
    for _, data, offsets in runs(texts):
        starts, ends, first = split(data, offsets)
        found, bounds = shingles(hashes(data, starts, ends), first, width)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            one = np.sort(found[a:b])
            yield one[np.concatenate(([True], one[1:] != one[:-1]))] if b > a else one
