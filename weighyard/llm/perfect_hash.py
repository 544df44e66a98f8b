"""A minimal perfect hash of whole numbers, built by Spark: n keys get the numbers 0 to n - 1.

Keys are dealt into small groups by hash. A group tries to give each key a bit of its own in a bit array; keys
that collide try again in a next, smaller array, until none is left. The number of a key is the number of
set bits before its own, over all arrays. That takes about three bits a key. A number that is no key may get
any number too, so users keep the keys beside their values and compare.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighyard.llm.hashing import mix

_GROUP_KEYS = 16_384
_ROOM = 1.5  # bits for each key that is still without one


def _spots(keys: np.ndarray, level: int, sizes: np.ndarray) -> np.ndarray:
    return (mix(keys ^ mix(np.full(1, level + 1, np.uint64))) % sizes.astype(np.uint64)).astype(np.int64)


def _build(table: pa.Table) -> pa.Table:
    group, keys = table.column("group")[0].as_py(), np.unique(np.asarray(table.column("key"), np.int64)).astype(np.uint64)
    sizes, bits, level = [], [], 0
    while len(keys):
        size = max(64, int(_ROOM * len(keys)))
        at = _spots(keys, level, np.array([size]))
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        keys, level = keys[~alone[at]], level + 1
    return pa.table({"group": pa.array([group], pa.int32()), "sizes": pa.array([sizes], pa.list_(pa.int64())),
                     "bits": pa.array([np.packbits(np.concatenate(bits), bitorder="little").tobytes()])})


class PerfectHash:
    """Numbers the keys it was built from."""

    def __init__(self, groups: int, rows: list):
        levels = max([1, *(len(r["sizes"]) for r in rows)])
        self.groups, self.sizes = groups, np.zeros((levels, groups), np.int64)
        self.offsets, parts, at = np.zeros((levels, groups), np.int64), [], 0
        for r in sorted(rows, key=lambda r: r["group"]):
            n, own = len(r["sizes"]), np.array(r["sizes"], np.int64)
            self.sizes[:n, r["group"]] = own
            self.offsets[:n, r["group"]] = at + np.cumsum(own) - own
            parts.append(np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=int(own.sum()), bitorder="little"))
            at += int(own.sum())
        bits = np.concatenate([*parts, np.zeros(64 - at % 64, np.uint8)])
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before, self.size = np.cumsum(counts) - counts, int(counts.sum())

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for what is no key."""
        keys = keys.astype(np.uint64)
        numbers, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        group = (mix(keys) % np.uint64(self.groups)).astype(np.int64)
        for level in range(len(self.sizes)):
            sizes = self.sizes[level][group[left]]
            left = left[sizes > 0]
            spots = self.offsets[level][group[left]] + _spots(keys[left], level, sizes[sizes > 0])
            word, bit = self.words[spots >> 6], (spots & 63).astype(np.uint64)
            found = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            numbers[left[found]] = (self.before[spots >> 6] + below)[found]
            left = left[~found]
            if not len(left):
                break
        return numbers


def perfect_hash(keys: DataFrame, key: str, about: int) -> PerfectHash:
    """The hash of the distinct values of a whole-number column, of which there are `about` so many. Repeated
    values and nulls are left out."""
    groups = max(1, -(-about // _GROUP_KEYS))

    def number(values: pa.Array) -> pa.Array:
        return pa.array((mix(np.asarray(values, np.int64).astype(np.uint64)) % np.uint64(groups)).astype(np.int32))

    def deal(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([number(batch.column(0)), batch.column(0)], ["group", "key"])

    distinct = keys.select(F.col(key).cast("bigint").alias("key")).where("key IS NOT NULL").distinct()
    dealt = distinct.mapInArrow(deal, "group int, key bigint")
    return PerfectHash(groups, dealt.groupBy("group").applyInArrow(_build, "group int, sizes array<bigint>, bits binary").collect())
