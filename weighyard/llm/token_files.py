"""Token ids of a corpus in compressed files that can be read from any place.

Documents are put into the order of their keys, encoded, and gathered into shards of some million ids. Each
shard is compressed by Re-Pair: the most frequent pairs of neighbouring ids are replaced by new symbols,
again and again, since the symbols form pairs too. A shard stores

- `rules`: the pair that each new symbol stands for, and `lengths`: the number of ids it expands to,
- `symbols`: what is left of the sequence, in two bytes each as long as the symbols fit,
- the keys of its documents and the place after the last id of each.

The running sum of the symbols' lengths finds the symbols that cover a range of ids, so reading a document
expands these alone. The files are Parquet with one row for each shard; any store that Spark reads will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighyard.llm import pieces
from weighyard.llm.frames import tokenizer_path

#: A shard is closed once it holds so many ids.
SHARD_IDS = 1 << 21
#: A pair must occur so often in a shard that its rule saves more than it costs.
LEAST_COUNT = 8
#: Compression ends after so many rounds, or with one that shortens the sequence by less than 1 in 20.
_ROUNDS = 8
_SLOTS = 18  # bits of the table that finds a pair's rule
_STRETCH = 1 << 16

SHARD = ("part int, place bigint, first_symbol bigint, rules binary, lengths binary, symbols binary, symbol_bytes int, "
         "n_ids bigint, ends array<bigint>")


# --- Re-Pair ------------------------------------------------------------------------------------------

def _slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return (pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits | 1)) >> pairs.dtype.type(bits - _SLOTS)


def _pairs(ids: np.ndarray) -> np.ndarray:
    return ids[:-1] << ids.dtype.type(4 * ids.itemsize) | ids[1:]


def _replace(ids: np.ndarray, first: int, room: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: replace up to `room` frequent pairs by the symbols from `first` on. Returns the pairs, as one
    number each, and the shorter sequence. Where two pairs overlap, the more frequent one is replaced."""
    ordered = np.sort(_pairs(ids))
    starts = np.concatenate(([0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [len(ordered)]))
    counts = np.diff(starts)
    often = np.flatnonzero(counts >= LEAST_COUNT)
    found = ordered[starts[often[np.argsort(-counts[often], kind="stable")[:room]]]]
    # A pair whose place in the table a more frequent one holds waits for the next round.
    table = np.full(1 << _SLOTS, -1, np.int32)
    table[_slots(found[::-1])] = np.arange(len(found), dtype=np.int32)[::-1]
    found = found[np.sort(table[table >= 0])]
    none = len(found)
    rank = np.full(1 << _SLOTS, none, np.uint16)
    rank[_slots(found)] = np.arange(none, dtype=np.uint16)
    checked = np.append(found, 0).astype(ids.dtype)
    shorter = []
    for begin in range(0, len(ids), _STRETCH):  # short stretches stay in the processor's cache
        part = ids[begin:begin + _STRETCH].copy()
        pairs = _pairs(part)
        at = np.full(len(part) + 1, none, np.uint16)
        own = at[1:-1]
        own[:] = rank.take(_slots(pairs))
        own[:] = np.where(checked.take(own) == pairs, own, np.uint16(none))
        chosen = np.flatnonzero((own < at[:-2]) & (own <= at[2:]))
        part[chosen] = first + own[chosen].astype(np.int64)
        keep = np.ones(len(part), bool)
        keep[chosen + 1] = False
        shorter.append(part.take(np.flatnonzero(keep)))
    return found, np.concatenate(shorter)


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rules, lengths, symbols) of ids below `first_symbol`. Rule i is the pair that symbol first_symbol + i
    stands for, and lengths[i] the number of ids it expands to.

    Symbols have 16 bits, and as many rules as that leaves room for, if that is 8,192 or more; else 32.
    """
    small = first_symbol + (1 << 13) <= 1 << 16
    rules, lengths = [], np.ones(first_symbol, np.uint32)
    most = first_symbol + min((1 << 16 if small else 1 << 32) - first_symbol, 1 << 15)
    ids = ids.astype(np.uint32 if small else np.uint64)
    half = 16 if small else 32
    for _ in range(_ROUNDS):
        room = (most - len(lengths) + 1) // 2  # later rounds join what this one made
        if room < 1 or len(ids) < 2:
            break
        found, shorter = _replace(ids, len(lengths), room)
        pair = np.stack((found >> half, found & ((1 << half) - 1)), 1).astype(np.int64)
        rules.append(pair)
        lengths = np.concatenate((lengths, lengths[pair].sum(1, dtype=np.uint32)))
        done, ids = len(shorter) > 0.95 * len(ids), shorter
        if done:
            break
    return (np.concatenate(rules) if rules else np.empty((0, 2))).astype(np.uint32), lengths[first_symbol:], ids


class Shard:
    """A compressed shard, ready to give back any range of its ids."""

    def __init__(self, first_symbol: int, rules: bytes, lengths: bytes, symbols: bytes, symbol_bytes: int):
        self.first, self.rules = first_symbol, np.frombuffer(rules, np.uint32).reshape(-1, 2)
        self.symbols = np.frombuffer(symbols, f"<u{symbol_bytes}")
        self.lengths = np.concatenate((np.ones(first_symbol, np.uint32), np.frombuffer(lengths, np.uint32)))
        self.ends = np.cumsum(self.lengths[self.symbols], dtype=np.int64)
        alone = np.arange(len(self.lengths), dtype=np.uint32)
        self.expansions = pieces.ragged(self._expand(alone), self.lengths)

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        """Every symbol that is no id gives way to its pair, until only ids are left."""
        while (rule := symbols >= self.first).any():
            last = np.cumsum(1 + rule) - 1
            wider = np.empty(int(last[-1]) + 1, np.uint32)
            wider[last] = symbols
            wider[last[rule] - 1], wider[last[rule]] = self.rules[symbols[rule] - self.first].T
            symbols = wider
        return symbols

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from `start` up to `stop`."""
        if stop <= start:
            return np.empty(0, np.uint32)
        a, b = np.searchsorted(self.ends, start, "right"), np.searchsorted(self.ends, stop, "left") + 1
        begin = int(self.ends[a] - self.lengths[self.symbols[a]])
        return pieces.joined(self.expansions, self.symbols[a:b], np.uint32)[0][start - begin:stop - begin]


# --- encoding -----------------------------------------------------------------------------------------

class _WordEncoder:
    """Token ids of whole texts by a tokenizer that drops white space and never joins a letter and a sign."""

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.end = np.array([end_id], np.uint32)
        vocabulary = self.tokenizer.get_vocab()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.places = pieces.cutting_places()
        self.memo = pieces.Memo(self._encode)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, words: list[str]) -> list[pa.Array]:
        """Words of letters are encoded many at a time: a mark in the vocabulary shows where each one ends."""
        plain, rest = [], []
        for i, word in enumerate(words):
            (plain if word.isalpha() else rest).append(i)
        ids, sizes, order = [self.end[:0]], [], []
        for at in range(0, len(plain), 256):
            group = plain[at:at + 256]
            found = np.array(self._ids([" ".join([words[i] for i in group])])[0], np.uint32)
            ends = np.flatnonzero(self.ends_word[found]) + 1
            if len(ends) == len(group):
                ids.append(found)
                sizes.append(np.diff(ends, prepend=0))
                order += group
            else:  # the tokenizer's alphabet differs from Python's here
                rest += group
        each = self._ids([words[i] for i in rest])
        ids += [np.array(x, np.uint32) for x in each]
        sizes.append(np.array([len(x) for x in each], np.int64))
        place = np.empty(len(words), np.int64)
        place[order + rest] = np.arange(len(words))
        return [pieces.ragged(np.concatenate(ids), np.concatenate(sizes)).take(pa.array(place))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and the place after the last id of each."""
        texts = pc.fill_null(texts, "")
        # A text that spells out a special token is encoded whole: that token may join letters and signs.
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= np.asarray(pc.match_substring(texts, token))
        words, firsts = pieces.cut(pc.if_else(pa.array(whole), "", texts), self.places)
        rows = self.memo.rows(pc.ascii_trim_whitespace(pc.ascii_lower(words)))
        found, bounds = pieces.joined(self.memo.columns[0], rows, np.uint32)
        bounds = bounds[firsts]
        own = np.flatnonzero(whole)
        encoded = [np.array(x, np.uint32) for x in self._ids(texts.take(pa.array(own)).to_pylist())]
        sizes = np.diff(bounds)
        sizes[own] = [len(x) for x in encoded]
        ends = np.cumsum(sizes + 1)
        ids = np.full(int(ends[-1]) if len(ends) else 0, self.end[0], np.uint32)
        kept = np.ones(len(ids), bool)
        kept[ends - 1] = False
        for i, x in zip(own, encoded):
            ids[ends[i] - 1 - len(x):ends[i] - 1] = x
            kept[ends[i] - 1 - len(x):ends[i] - 1] = False
        ids[kept] = found
        return ids, ends


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 1,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode all documents and write them to `path` in the order of their keys, `end_id` after each.

    Null keys come first; documents that share a key are ordered by a checksum of their texts, and equal ones
    stand in any order. A null or empty text has the end id alone. Without documents no shard is written.
    `tokenizer_file` is by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    with open(tokenizer_path(tokenizer_file, "word_bpe_49k.json"), encoding="utf-8") as file:
        read = file.read()
    definition, digest = spark.sparkContext.broadcast(read), zlib.crc32(read.encode())
    kind = dict(docs.dtypes)[key]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pieces.kept_by_worker("word_encoder", (digest, end_id), lambda: _WordEncoder(definition.value, end_id))
        part, place = TaskContext.get().partitionId(), 0
        first_symbol = max(len(encoder.ends_word), end_id + 1)

        def shard(keys, ids, ends) -> pa.RecordBatch:
            rules, lengths, symbols = compress(np.concatenate(ids), first_symbol)
            width = symbols.itemsize // 2
            lasts = np.cumsum([0, *(len(x) for x in ids)])
            values = {"part": part, "place": place, "first_symbol": first_symbol, "rules": rules.tobytes(),
                      "lengths": lengths.tobytes(), "symbols": symbols.astype(f"<u{width}").tobytes(), "symbol_bytes": width,
                      "n_ids": int(lasts[-1]), "ends": np.concatenate([e + a for e, a in zip(ends, lasts)])}
            columns = [pa.array([v], t) for v, t in zip(values.values(), (
                pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.list_(pa.int64())))]
            held = pa.concat_arrays(keys)
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), held))
            return pa.RecordBatch.from_arrays(columns, [*values, "keys"])

        keys, ids, ends = [], [], []
        for batch in batches:
            for few in pieces.text_slices(batch, "text"):
                found, bounds = encoder.encode(few.column("text"))
                keys.append(few.column("key"))
                ids.append(found)
                ends.append(bounds)
                if (held := sum(map(len, ids))) >= SHARD_IDS:
                    yield shard(keys, ids, ends)
                    keys, ids, ends, place = [], [], [], place + held
        if keys:
            yield shard(keys, ids, ends)

    order = ["key", "check", "tie"]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("check"), F.monotonically_increasing_id().alias("tie"))
    ordered = rows.repartitionByRange(n, *order).sortWithinPartitions(*order).select("key", "text")
    ordered.mapInArrow(shards, f"{SHARD}, keys array<{kind}>").write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with `start`, the number of ids in all shards before each. A shard knows its place among
    those of its task; the sums of the tasks, one row each, place these."""
    table = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("all")).select(
        "part", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before"))
    return table.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("place"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: key, start (ids of all documents before it), n_tokens, ids (as
    little-endian unsigned 32-bit numbers)."""
    shards = read_shards(spark, path)
    kind = dict(shards.dtypes)["keys"][len("array<"):-1]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                shard = Shard(*(row[n].as_py() for n in ("first_symbol", "rules", "lengths", "symbols", "symbol_bytes")))
                ends = np.asarray(row["ends"].values)
                sizes = np.diff(ends, prepend=0)
                ids = pieces.ragged(shard.read(0, int(ends[-1])), sizes)
                yield pa.RecordBatch.from_arrays(
                    [row["keys"].values, pa.array(row["start"].as_py() + ends - sizes), pa.array(sizes), ids],
                    ["key", "start", "n_tokens", "ids"])

    return shards.mapInArrow(documents, f"key {kind}, start bigint, n_tokens bigint, ids binary")
