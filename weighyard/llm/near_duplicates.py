"""Near duplicates by T-occurrence search over word shingles.

Two documents whose shingle sets have a Jaccard similarity of at least t share at least t times the larger
set. Looking a document's shingles up in an inverted index, its partners are therefore the documents that
occur in at least T of its lists. DivideSkip finds them without reading the long lists: with the T - 1
longest set aside, a partner must still occur in one of the short ones; the short lists are merged, and
only the candidates they yield are looked up in the long lists by binary search.

On a cluster this runs in four steps.

1. Shingles are dealt out by hash, and every shingle that only one set holds is dropped: it links nothing.
   Copies hold the same set, so they count once.
2. Each set ranks its shingles from rare to frequent. A set with enough shingles of its own cannot have a
   partner and is done; most are. The others keep the short lists they have to search.
3. Sets that share a short list, directly or through others, form a candidate group. Groups are small
   apart from families of near copies, and larger ones are searched in pairs of blocks.
4. Each task indexes its group, runs the search and returns links that connect what belongs together, not
   every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighyard.llm.components import components
from weighyard.llm.frames import cut_lineage
from weighyard.llm.hashing import LOWER_TABLE, TextHasher, mix, shingles

_BATCH_SHINGLES = 1_000_000
_BLOCK_SETS = 4_096
# Text for each bucket of shingles: what a task holds at once stays the same at any size of the corpus.
_BUCKET_BYTES = 1 << 23

_PACKED = "bucket int, ids binary, sets binary, sizes binary, counts binary, high binary, low binary"
_SCHEMA = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("ids", "sets", "sizes", "counts", "high", "low"))])
_LOW = np.uint64(0xFFFF)


def short_lists(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of a set's rarest shingles have to be searched: all but T - 1, with T = percent of size."""
    return size + (-percent * size) // 100 + 1


def _pack(buckets: int, width: int):
    """Map documents to rows of packed arrays: one kind lists documents with their set, the other the
    shingles of each bucket. Shingles keep 48 bits beside their bucket."""

    def flush(sets, sizes, found):
        tokens = np.concatenate(found)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        bucket = (tokens % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        tokens, owner = mix(tokens[order]) >> np.uint64(16), owner[order]
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        columns = [[], [], [], [], [], [], []]
        for b in np.flatnonzero(np.diff(edges)):
            own, held = owner[edges[b]:edges[b + 1]], tokens[edges[b]:edges[b + 1]]
            who, counts = np.unique(own, return_counts=True)
            for column, value in zip(columns, (
                    int(b), b"", sets[who].tobytes(), sizes[who].astype(np.uint32).tobytes(),
                    counts.astype(np.uint32).tobytes(), (held >> np.uint64(16)).astype(np.uint32).tobytes(),
                    (held & _LOW).astype(np.uint16).tobytes())):
                column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SCHEMA.types)], schema=_SCHEMA)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TextHasher()
        held, waiting, total = set(), [], 0
        for batch in batches:
            prints, lengths = [], []
            for value in batch.column(1):
                own = shingles(hasher, (value.as_py() or "").encode().translate(LOWER_TABLE), width)
                # A set is known by the sum of its mixed shingles and its size.
                known = int(mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) if len(own) else 0
                prints.append(known)
                lengths.append(len(own))
                if len(own) and known not in held:
                    held.add(known)
                    waiting.append((known, own))
                    total += len(own)
                if total >= _BATCH_SHINGLES:
                    yield flush(np.array([k for k, _ in waiting], np.uint64), np.array([len(o) for _, o in waiting]),
                                [o for _, o in waiting])
                    held, waiting, total = set(), [], 0
            ids = batch.column(0)
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(
                (-1 - int(prints[0] % buckets) if prints else -1, np.array(ids, np.int64).tobytes(),
                 np.array(prints, np.uint64).tobytes(), np.array(lengths, np.uint32).tobytes(), b"", b"", b""),
                _SCHEMA.types)], schema=_SCHEMA)
        if waiting:
            yield flush(np.array([k for k, _ in waiting], np.uint64), np.array([len(o) for _, o in waiting]),
                        [o for _, o in waiting])

    return pack


def _joined(table: pa.Table, column: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype)


def _shared_shingles(buckets: int):
    """For one bucket: the shingles held by two sets or more, with their frequency, dealt out by set.
    Rows that list documents pass through."""

    def reduce(table: pa.Table) -> pa.Table:
        if table.num_rows and table.column("bucket")[0].as_py() < 0:
            return table.cast(_SCHEMA)
        sets, counts = _joined(table, "sets", np.uint64), _joined(table, "counts", np.uint32)
        sizes = np.repeat(_joined(table, "sizes", np.uint32), counts)
        owner = np.repeat(sets, counts)
        tokens = _joined(table, "high", np.uint32).astype(np.uint64) << np.uint64(16)
        tokens |= _joined(table, "low", np.uint16).astype(np.uint64)
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        same = tokens[1:] == tokens[:-1]
        several = np.concatenate((same, [False])) | np.concatenate(([False], same))
        tokens, owner, sizes = tokens[several], owner[order][several], sizes[order][several]
        order = np.lexsort((owner, tokens))  # a set may have come from several tasks
        tokens, owner, sizes = tokens[order], owner[order], sizes[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
        tokens, owner, sizes = tokens[new], owner[new], sizes[new]
        starts = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1]))) if len(tokens) else np.empty(0, int)
        frequency = np.diff(np.append(starts, len(tokens)))
        often = np.repeat(frequency, frequency)
        keep = often > 1
        tokens, owner, sizes, often = tokens[keep], owner[keep], sizes[keep], often[keep]
        to = (owner % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(to, kind="stable")
        edges = np.searchsorted(to[order], np.arange(buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(edges)):
            at = order[edges[b]:edges[b + 1]]
            rows.append({"bucket": int(b), "ids": b"", "sets": owner[at].tobytes(), "sizes": sizes[at].astype(np.uint32).tobytes(),
                         "counts": np.minimum(often[at], 0xFFFFFFFF).astype(np.uint32).tobytes(),
                         "high": (tokens[at] >> np.uint64(16)).astype(np.uint32).tobytes(),
                         "low": (tokens[at] & _LOW).astype(np.uint16).tobytes()})
        return pa.Table.from_pylist(rows, _SCHEMA)

    return reduce


def _searching_sets(percent: int):
    """For one bucket of sets: those whose own shingles are too few to rule a partner out, with their
    shared shingles from rare to frequent and the number of short lists among them."""

    def select(table: pa.Table) -> pa.Table:
        owner, sizes = _joined(table, "sets", np.uint64), _joined(table, "sizes", np.uint32).astype(np.int64)
        often = _joined(table, "counts", np.uint32)
        tokens = _joined(table, "high", np.uint32).astype(np.uint64) << np.uint64(16)
        tokens |= _joined(table, "low", np.uint16).astype(np.uint64)
        order = np.lexsort((tokens, often, owner))
        owner, sizes, tokens = owner[order], sizes[order], tokens[order]
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(owner) else np.empty(0, int)
        ends = np.append(starts[1:], len(owner))
        size = sizes[starts]
        # Two lists more than needed: two shingles of a set may have met in one 48-bit value.
        short = short_lists(size, percent) + 2 - (size - (ends - starts))
        rows = [(int(owner[a].view(np.int64)), int(n), int(min(s, b - a)), tokens[a:b].astype(np.int64))
                for a, b, n, s in zip(starts, ends, size, short) if s > 0]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()))
        columns = list(zip(*rows)) if rows else [[], [], [], []]
        return pa.table([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["node", "size", "short", "lists"])

    return select


class _Forest:
    """Which members are known to be connected."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)
        return a != b


def divide_skip(sizes: np.ndarray, lists: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets with 100 * shared >= percent * united, directly or through others.

    `lists` holds each set's shared shingles. Sets are searched from small to large, each among those
    before it, so the searching set is the larger one and T follows from its size alone.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, lists = sizes[order], [lists[i] for i in order]
    lengths = np.array([len(own) for own in lists])
    codes, slots = np.unique(np.concatenate(lists), return_inverse=True)
    by_slot = np.argsort(slots, kind="stable")  # inverted lists, each in ascending order of the sets
    members = np.repeat(np.arange(len(lists)), lengths)[by_slot]
    begins = np.concatenate(([0], np.cumsum(np.bincount(slots, minlength=len(codes)))))
    firsts = np.concatenate(([0], np.cumsum(lengths)))
    forest, links = _Forest(len(lists)), []
    smallest = -(-percent * sizes // 100)
    for x in range(1, len(lists)):
        own = slots[firsts[x]:firsts[x + 1]]
        threshold = int(smallest[x])
        if len(own) < threshold:
            continue
        own = own[np.argsort(begins[own + 1] - begins[own], kind="stable")]
        cut = len(own) - (threshold - 1)
        short = [members[begins[s]:begins[s + 1]] for s in own[:cut]]
        merged = np.sort(np.concatenate(short), kind="stable")  # a merge: every list is sorted already
        merged = merged[:np.searchsorted(merged, x)]
        merged = merged[sizes[merged] >= smallest[x]]
        if not len(merged):
            continue
        candidates, seen = np.unique(merged, return_counts=True)
        for k, s in enumerate(own[cut:]):
            if k % 16 == 0:  # those that cannot reach T any more drop out
                able = seen + (threshold - 1 - k) >= threshold
                candidates, seen = candidates[able], seen[able]
                if not len(candidates):
                    break
            line = members[begins[s]:begins[s + 1]]
            at = np.minimum(np.searchsorted(line, candidates), len(line) - 1)
            seen = seen + (line[at] == candidates)
        linked = candidates[100 * seen >= percent * (sizes[candidates] + sizes[x] - seen)]
        links += [(int(order[x]), int(order[y])) for y in linked.tolist() if forest.join(x, y)]
    return links


def _search(percent: int):
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes = np.array(table.column("node"), np.int64)
        column = table.column("lists").combine_chunks()
        values, offsets = np.array(column.flatten(), np.int64), np.concatenate(
            ([0], np.cumsum(np.array(column.value_lengths(), np.int64))))
        found = divide_skip(np.array(table.column("size"), np.int64),
                            [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])], percent)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[a], "b": nodes[b]})

    return search


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75,
                    block_sets: int = _BLOCK_SETS) -> DataFrame:
    """One row for each document: key, n_shingles, component_id.

    A document's set holds its distinct runs of `width` words (lower-case A to Z, split at ASCII white
    space); a shorter text is one run. Two documents are linked if 100 * shared >= percent * united, and
    component_id is the smallest key that links lead to. Without words a document has no shingles and no
    links. Copies share a set, so a group of any size costs one search. Keys are whole numbers; documents
    with a null key are compared too and get a component_id if a partner has a key. Repeated keys give a
    row each.
    """
    size = docs.agg(F.sum(F.octet_length(text)).alias("bytes")).first()["bytes"] or 0
    buckets = max(64, size // _BUCKET_BYTES)
    kind = dict(docs.dtypes)[key]
    # A null key has no place in an array of numbers; the smallest number stands for it.
    null = -(1 << 63)
    named = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(null)).alias("id"), F.col(text).alias("text"))
    packed = named.mapInArrow(_pack(buckets, width), _PACKED)
    shared = cut_lineage(packed.groupBy("bucket").applyInArrow(_shared_shingles(buckets), _PACKED))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sets, sizes in zip(*(batch.column(n).to_pylist() for n in ("ids", "sets", "sizes"))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(ids, np.int64)), pa.array(np.frombuffer(sets, np.int64)),
                     pa.array(np.frombuffer(sizes, np.uint32).astype(np.int64))], ["id", "node", "n_shingles"])

    members = shared.where("bucket < 0").mapInArrow(unpack, "id bigint, node bigint, n_shingles bigint")
    searching = cut_lineage(shared.where("bucket >= 0").groupBy("bucket").applyInArrow(
        _searching_sets(percent), "node bigint, size bigint, short int, lists array<bigint>"))

    # Sets in one short list are candidates for each other: all hang on the smallest of the list.
    entries = searching.select("node", F.explode(F.slice("lists", 1, F.col("short"))).alias("list"))
    heads = entries.groupBy("list").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = components(entries.join(heads, "list").where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b")))
    counts = groups.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
    # A group above the block size is searched by pairs of blocks: each set goes to all pairs with its own.
    placed = searching.join(groups, "node").join(counts, "root").withColumn("blocks", F.ceil(F.col("n") / block_sets).cast("int"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = placed.select("root", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                          "node", "size", "lists")
    links = cut_lineage(tasks.groupBy("root", "first", "second").applyInArrow(_search(percent), "a bigint, b bigint"))
    linked = components(links).withColumnRenamed("root", "class")

    classes = cut_lineage(members.join(linked, "node", "left").withColumn("class", F.coalesce("class", "node")))
    real = F.when(F.col("id") != null, F.col("id"))
    least = classes.where("n_shingles > 0").groupBy("class").agg(F.min(real).alias("least"))
    joined = classes.join(least, "class", "left")
    return joined.select(real.cast(kind).alias(key), "n_shingles",
                         F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(real).cast(kind).alias("component_id"))
