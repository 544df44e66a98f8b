"""Benchmark passages found inside documents, with a budget of edits.

If a passage of m letters occurs with at most e edits, it still shares m - q + 1 - q * e runs of q
letters with that place (the q-gram lemma), and all of them lie on diagonals (place in the document less
place in the passage) at most e apart from each other on either side. Shared runs are therefore counted
in overlapping bands of diagonals; only bands that reach the bound are aligned, inside the band, to see
whether the edits really fit the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighyard.llm.frames import Shared

Q = 7
EDIT_SHARE = 0.1
#: Letters of benchmark text searched at once; a larger benchmark is searched block by block.
BLOCK_LETTERS = 4_000_000

_TABLE_BITS = 22
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Leak(NamedTuple):
    item: int  # place in the list of passages
    edits: int
    first: int  # characters of the document's text
    last: int


def _kept() -> np.ndarray:
    """Which of the first 65,536 characters are letters or digits."""
    return np.array([chr(i).isalnum() for i in range(1 << 16)])


def _runs(letters: np.ndarray, q: int) -> np.ndarray:
    """A hash of the q letters that begin at each place."""
    n = len(letters) - q + 1
    if n < 1:
        return np.empty(0, np.uint64)
    done, width, total, at = letters, 1, None, 0
    while True:  # runs of 1, 2, 4, ... letters, put together to q by its binary digits
        if q & width:
            part = done[at:at + n]
            total = part.copy() if total is None else total * _STEP + part
            at += width
        if 2 * width > q:
            return total * _STEP
        done = done[:-width] * (_STEP + np.uint64(2 * width)) + done[width:]
        width *= 2


def banded_distance(passage: np.ndarray, place: np.ndarray, width: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into some stretch of `place` beginning at one of its first
    `width` letters, staying within that band of diagonals; and where the best stretch ends."""
    steps = np.arange(width)
    padded = np.concatenate([place, np.full(max(0, len(passage) + width - len(place)), np.uint64(0))])
    row = np.zeros(width, np.int64)  # on diagonal d: edits of the passage so far against place[.. i + d]
    for i, letter in enumerate(passage):
        change = row + (padded[i:i + width] != letter)
        change[:-1] = np.minimum(change[:-1], row[1:] + 1)  # a letter of the passage is missing
        row = np.minimum.accumulate(change - steps) + steps  # letters were put in
    best = int(row.argmin())
    return int(row[best]), min(len(place), len(passage) + best)


class PassageIndex:
    """Runs of all passages, sorted by hash, behind a bit table that most other runs miss."""

    def __init__(self, passages: list[str], q: int = Q, edit_share: float = EDIT_SHARE):
        self.q, self.kept = q, _kept()
        self.passages = [self.letters(p)[0] for p in passages]
        lengths = np.array([len(p) for p in self.passages], np.int64)
        # No more edits than leave one shared run for sure.
        self.edits = np.maximum(0, np.minimum((edit_share * lengths).astype(np.int64), (lengths - q) // q))
        self.needed = np.maximum(lengths - q + 1 - q * self.edits, 1)
        runs = [_runs(p, q) for p in self.passages]
        codes = np.concatenate([np.empty(0, np.uint64), *runs])
        order = np.argsort(codes, kind="stable")
        self.codes, first = np.unique(codes[order], return_index=True)
        self.first = np.append(first, len(codes))  # occurrences of code i: first[i] up to first[i + 1]
        self.items = np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order]
        self.places = np.concatenate([np.empty(0, np.int64), *(np.arange(len(r)) for r in runs)])[order]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.codes >> np.uint64(64 - _TABLE_BITS)] = True

    def letters(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Lower-case letters and digits alone, and their places in the text."""
        low = text.lower()
        if len(low) != len(text):  # a few capitals become two characters; keep the first, so places agree
            low = "".join(c.lower()[0] for c in text)
        codes = np.frombuffer(low.encode("utf-32-le"), np.uint32)
        at = np.flatnonzero(self.kept[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF))
        return codes[at].astype(np.uint64), at

    def find(self, text: str | None) -> list[Leak]:
        """The passages that the text holds, each at its best place."""
        if not text or not len(self.codes):
            return []
        letters, at = self.letters(text)
        runs = _runs(letters, self.q)
        shared = np.flatnonzero(self.table[runs >> np.uint64(64 - _TABLE_BITS)])
        if len(shared) < self.needed.min():
            return []
        slots = np.minimum(np.searchsorted(self.codes, runs[shared]), len(self.codes) - 1)
        real = self.codes[slots] == runs[shared]
        shared, slots = shared[real], slots[real]
        left = self.first[slots]
        counts = self.first[slots + 1] - left
        which = np.repeat(left - np.cumsum(counts) + counts, counts)
        which += np.arange(len(which))
        items = self.items[which]
        enough = np.bincount(items, minlength=len(self.needed)) >= self.needed
        if not enough.any():
            return []
        chosen = np.flatnonzero(enough[items])
        items, places = items[chosen], self.places[which[chosen]]
        diagonals = np.repeat(shared, counts)[chosen] - places
        # Bands begin every 2e + 1 diagonals and are twice as wide, so some band holds any alignment whole.
        step = 2 * self.edits[items] + 1
        band = diagonals // step
        span = len(letters) + 2
        low = int(band.min()) - 1
        keys, counts = np.unique(np.concatenate([items * span * 2 + band - low, items * span * 2 + band - 1 - low]),
                                 return_counts=True)
        best: dict[int, Leak] = {}
        owners = keys // (span * 2)
        full = counts >= self.needed[owners]
        for _, item, k in sorted(zip(-counts[full], owners[full], keys[full] % (span * 2) + low)):
            if item in best and not best[item].edits:
                continue
            # Text that repeats itself shares the same runs again and again; each counts once.
            inside = (items == item) & ((band == k) | (band - 1 == k))
            if len(np.unique(places[inside])) < self.needed[item]:
                continue
            leak = self._align(int(item), int(k), letters, at)
            if leak and (item not in best or leak[1:] < best[item][1:]):
                best[item] = leak
        return [best[i] for i in sorted(best)]

    def _align(self, item: int, band: int, letters: np.ndarray, at: np.ndarray) -> Leak | None:
        passage, edits = self.passages[item], int(self.edits[item])
        # The band, and one budget of edits to either side; zeros stand before and after the text.
        start, width = band * (2 * edits + 1) - edits, 6 * edits + 2
        before = np.zeros(max(0, -start), np.uint64)
        place = np.concatenate([before, letters[max(0, start):max(0, start + len(passage) + width)]])
        found, end = banded_distance(passage, place, width)
        if found > edits:
            return None
        back = np.concatenate([np.zeros(edits, np.uint64), place[:end][::-1]])
        length = banded_distance(passage[::-1], back, 2 * edits + 1)[1] - edits
        last = min(start + end, len(letters))
        return Leak(item, found, int(at[max(0, start + end - length)]), int(at[last - 1]) + 1)


def _indexes(benchmark: DataFrame, key: str, text: str, q: int, edit_share: float, block_letters: int):
    """The benchmark as one or more broadcast indexes, each over a bounded amount of text."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.length("text") >= q)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_letters)
    for block in range(blocks):
        own = items if blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        rows = own.orderBy("id", "text").collect()
        yield Shared(spark, ([r["id"] for r in rows], PassageIndex([r["text"] for r in rows], q, edit_share)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", q: int = Q, edit_share: float = EDIT_SHARE,
               block_letters: int = BLOCK_LETTERS) -> DataFrame:
    """One row for each document and benchmark item it holds: key, item key, edits, first_char, last_char.

    Case, white space and punctuation do not count. An item occurs if some stretch of the document differs
    from it by at most `edit_share` of its letters. Null and empty texts, and items under `q` letters, match
    nothing. Repeated documents or items give a row each. Clean documents have no row.
    """
    kind, item_kind = dict(docs.dtypes)[key], dict(benchmark.dtypes)[item_key]
    schema = f"`{key}` {kind}, `{item_key}` {item_kind}, edits int, first_char bigint, last_char bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for shared in _indexes(benchmark, item_key, item_text, q, edit_share, block_letters):

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, index = shared.value
            for batch in batches:
                rows = [(i, *leak) for i, value in enumerate(batch.column(1)) for leak in index.find(value.as_py())]
                if rows:
                    places, items, edits, first, last = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(places)), pa.array([ids[i] for i in items]),
                         pa.array(edits, pa.int32()), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                        [key, item_key, "edits", "first_char", "last_char"])

        found = found.unionByName(docs.select(key, text).mapInArrow(search, schema))
    return found


def _holds_none(shared: Shared):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not shared.value[1].find(t) for t in texts], dtype=bool)

    return clean


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", q: int = Q, edit_share: float = EDIT_SHARE,
                  block_letters: int = BLOCK_LETTERS) -> DataFrame:
    """The documents that hold no benchmark item, by the rule of `find_leaks`, with all their columns."""
    for shared in _indexes(benchmark, item_key, item_text, q, edit_share, block_letters):
        docs = docs.where(_holds_none(shared)(F.col(text)))
    return docs
