"""Binary fuse filters: static sets of 64-bit keys in about nine bits each.

A lookup never misses a key of the set and takes one in 256 others for one.
The construction follows Graf and Lemire, "Binary Fuse Filters: Fast and
Smaller Than Xor Filters" (2022), with whole rounds of peeling as array steps.
"""

from __future__ import annotations

import math
import struct
from itertools import count

import numpy as np

from kakeibo.llm.words import mix

_HEAD = "<QQQ"  # seed, segment length, number of first slots


def _slots(keys: np.ndarray, seed: int, length: int, starts: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, in three successive segments, and its fingerprint."""
    h = mix(keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
    first = ((h >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    inside = np.uint64(length - 1)
    second = (first + np.uint64(length)) ^ ((h >> np.uint64(18)) & inside)
    third = (first + np.uint64(2 * length)) ^ (h & inside)
    return np.stack([first, second, third]).astype(np.int64), (h ^ (h >> np.uint64(40))).astype(np.uint8)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the slot each has to itself once earlier rounds are gone), or None if some keys never get one."""
    n = slots.shape[1]
    flat = slots.ravel()
    degree = np.bincount(flat, minlength=size)
    keys_at = np.zeros(size, np.int64)
    np.add.at(keys_at, flat, np.tile(np.arange(n), 3))
    alone, rounds, left = np.flatnonzero(degree == 1), [], n
    while alone.size:
        keys, at = np.unique(keys_at[alone], return_index=True)
        rounds.append((keys, alone[at]))
        left -= len(keys)
        touched = slots[:, keys].ravel()
        np.subtract.at(degree, touched, 1)
        np.subtract.at(keys_at, touched, np.tile(keys, 3))
        touched = np.unique(touched)
        alone = touched[degree[touched] == 1]
    return None if left else rounds


def build(keys: np.ndarray) -> bytes:
    """A filter that holds the given uint64 keys."""
    keys = np.unique(keys)
    n = max(2, len(keys))
    length = min(1 << 18, 1 << int(math.log(n) / math.log(3.33) + 2.25))
    capacity = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    starts = max(1, math.ceil(capacity / length) - 2) * length
    for seed in count(1):
        slots, prints = _slots(keys, seed, length, starts)
        rounds = _peel(slots, starts + 2 * length)
        if rounds is not None:
            table = np.zeros(starts + 2 * length, np.uint8)
            for some, at in reversed(rounds):
                table[at] = prints[some] ^ np.bitwise_xor.reduce(table[slots[:, some]], axis=0)
            return struct.pack(_HEAD, seed, length, starts) + table.tobytes()
    raise AssertionError("unreachable")


def contains(stored: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each uint64 key."""
    slots, prints = _slots(keys, *struct.unpack_from(_HEAD, stored))
    table = np.frombuffer(stored, np.uint8, offset=struct.calcsize(_HEAD))
    return np.bitwise_xor.reduce(table[slots], axis=0) == prints
