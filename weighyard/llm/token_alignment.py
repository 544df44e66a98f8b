"""How the tokens of two tokenizers correspond, and how common each correspondence is in the corpus.

Both tokenizers cut a text into tokens. Where tokens of both end at the same byte, the text falls apart into
groups, and each token of one tokenizer is linked with those of the other in its group. Knowledge that is
tied to token ids (embeddings, say) can be carried from one vocabulary to the other along common links.

1. Documents are aligned, and each task counts the linked id pairs of its documents.
2. The distinct pairs get a minimal perfect hash. Each task then lays its counts out as a dense vector, and
   the vectors are summed up a tree.
3. Documents are aligned again, and each link looks up its count at the pair's number, if the pair kept
   there is its own.

Vectors have a bounded size: with more pairs than that, the ids of the first tokenizer are dealt into parts,
and steps 2 and 3 are run for each.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighyard.llm import pieces
from weighyard.llm.frames import Shared, cut_lineage, tokenizer_path
from weighyard.llm.perfect_hash import PerfectHash, perfect_hash

#: Pairs in a vector; each takes 16 bytes on the driver and in every worker.
MOST_PAIRS = 4_000_000
_SEGMENT = 1 << 16
_HELD_PAIRS = 1_000_000

# How the byte-level vocabulary expects texts to be split before its merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
           "groups_sha256 string")


class Aligner:
    """Aligns pieces of text; `ranks` is a byte-level vocabulary, `model` a sentencepiece one."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        tokens = {base64.b64decode(t): int(i) for t, i in (line.split() for line in ranks.splitlines() if line)}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        size_a, self.size_b = max(tokens.values()) + 1, self.b.get_piece_size()
        table_a = [b""] * size_a
        for token, i in tokens.items():
            table_a[i] = token
        table_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(self.b.id_to_piece(i) for i in range(self.size_b))]
        if any(b"\n" in t and t != b"\n" for t in table_b):
            raise ValueError("the sentencepiece vocabulary joins line feeds with other text")
        self.bytes_a, self.bytes_b = pa.array(table_a, pa.binary()), pa.array(table_b, pa.binary())
        self.lengths_a, self.lengths_b = (np.asarray(pc.binary_length(t), np.int64) for t in (self.bytes_a, self.bytes_b))
        self.places = pieces.cutting_places(table_b)
        # The text of each id, followed by the sign that stands behind it inside and at the end of its list.
        self.names = pa.array([f"{i}{end}".encode() for n, ends in ((size_a, ",|"), (self.size_b, ",;"))
                               for i in range(n) for end in ends], pa.binary())
        self.first_b = 2 * size_a

    def _tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        # The line feed takes the space that sentencepiece puts before a text, and is cut off with it.
        return [self.a.encode_ordinary(t) for t in texts], [t[2:] for t in self.b.encode(["\n" + t for t in texts], num_threads=1)]

    def align(self, texts: list[str]) -> dict[str, np.ndarray | pa.Array]:
        """For each piece: failed (its tokens do not spell it), n_a, n_b, n_groups, n_links, links (pairs of ids as
        one number each) and names (the groups as text, each ending in a semicolon)."""
        spelled = [t.encode() for t in texts]
        a, b = self._tokens(texts)
        ids_a, ids_b = (np.fromiter((i for t in x for i in t), np.int64) for x in (a, b))
        counts_a, counts_b = (np.array([len(t) for t in x], np.int64) for x in (a, b))
        failed = np.zeros(len(texts), bool)
        for table, ids, counts in ((self.bytes_a, ids_a, counts_a), (self.bytes_b, ids_b, counts_b)):
            data, offsets = pieces.joined(table, ids)
            if data.tobytes() != b"".join(spelled):
                ends = offsets[np.concatenate(([0], np.cumsum(counts)))]
                failed |= [data[x:y].tobytes() != t for x, y, t in zip(ends[:-1], ends[1:], spelled)]
        if failed.any():
            ids_a, ids_b = ids_a[np.repeat(~failed, counts_a)], ids_b[np.repeat(~failed, counts_b)]
            counts_a, counts_b = counts_a * ~failed, counts_b * ~failed
        owner_a = np.repeat(np.arange(len(texts)), counts_a)

        ends_a, ends_b = np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        in_b = np.bincount(group_b, minlength=len(shared))
        first_b = np.cumsum(in_b) - in_b
        partners = in_b[group_a]
        links_a = np.repeat(np.arange(len(ids_a)), partners)
        nth = np.arange(len(links_a)) - np.repeat(np.cumsum(partners) - partners, partners)
        links = ids_a[links_a] * self.size_b + ids_b[first_b[group_a[links_a]] + nth]
        n_links = np.bincount(owner_a, partners, len(texts)).astype(np.int64)

        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
        n_groups = np.bincount(owner_a[last_a], minlength=len(texts))
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        named, bounds = pieces.joined(self.names, np.concatenate((2 * ids_a + last_a, self.first_b + 2 * ids_b + last_b))[order])
        name_ends = bounds[np.cumsum(counts_a + counts_b)]
        return {"failed": failed.astype(np.int64), "n_a": counts_a, "n_b": counts_b, "n_groups": n_groups, "n_links": n_links,
                "links": links, "names": pieces.ragged(named, np.diff(name_ends, prepend=0))}


def _spaced(texts: pa.Array) -> pa.Array:
    """A space and the text; nothing for a null or empty one."""
    texts = pc.fill_null(texts, "")
    return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of the values from each of `firsts` up to the next."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[firsts[1:]] - total[firsts[:-1]]


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    firsts = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1]))) if len(pairs) else np.empty(0, np.int64)
    return pairs[firsts], np.add.reduceat(counts, firsts) if len(firsts) else counts


class _Tables:
    """The vocabularies as every task gets them."""

    def __init__(self, spark, ranks_file: str | None, model_file: str | None):
        read = []
        for path, usual in ((ranks_file, "byte_bpe_50k.tiktoken"), (model_file, "piece_bpe_32k.model")):
            with open(tokenizer_path(path, usual), "rb") as file:
                read.append(file.read())
        self.version, self._files = [zlib.crc32(x) for x in read], Shared(spark, read)

    @property
    def aligner(self) -> Aligner:
        return pieces.kept_by_worker("aligner", self.version, lambda: Aligner(*self._files.value))


def pair_counts(docs: DataFrame, tables: _Tables) -> DataFrame:
    """pair, docs: in how many documents each pair of ids is linked. A pair has a row for each task that met it,
    or more if the task met very many pairs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = tables.aligner

        def encode(texts: list[str]) -> list[pa.Array]:
            found = aligner.align(texts)
            return [pa.array(found["failed"]), pieces.ragged(found["links"], found["n_links"])]

        memo = pieces.kept_by_worker("aligned_pieces", tables.version, lambda: pieces.Memo(encode, 500_000))
        held = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for few in pieces.text_slices(batch, "text", 1 << 22):
                cut, firsts = pieces.cut(_spaced(few.column("text")), aligner.places)
                rows = memo.rows(cut)
                fine = _sums(np.asarray(memo.columns[0])[rows], firsts) == 0
                links, bounds = pieces.joined(memo.columns[1], rows, np.int64)
                sizes = np.diff(bounds[firsts])
                document = np.repeat(np.arange(len(sizes)), sizes)
                kept = fine[document]
                # Once for each document: a sort of (document, pair) as one number.
                space = len(aligner.bytes_a) * aligner.size_b
                single = np.sort(document[kept] * space + links[kept])
                single = single[np.concatenate(([True], single[1:] != single[:-1]))] if len(single) else single
                found, times = np.unique(single % space, return_counts=True)
                held = _summed(np.concatenate((held[0], found)), np.concatenate((held[1], times)))
                if len(held[0]) > _HELD_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["pair", "docs"])
                    held = held[0][:0], held[1][:0]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["pair", "docs"])

    return docs.select("text").mapInArrow(count, "pair bigint, docs bigint")


class PairTable:
    """Document counts of id pairs, found by perfect hash and checked against the pairs themselves."""

    def __init__(self, numbers: PerfectHash, pairs: np.ndarray, counts: np.ndarray, size_b: int):
        self.numbers, self.pairs, self.counts, self.size_b = numbers, pairs, counts, size_b
        self.best = np.zeros(int(pairs.max()) // size_b + 1 if len(pairs) else 1, np.int64)
        np.maximum.at(self.best, pairs // size_b, counts)

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count (0 if it is not here), and whether it is the highest of its first id."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.numbers(pairs)
        counts = np.where((at >= 0) & (self.pairs[at] == pairs), self.counts[at], 0)
        return counts, (counts > 0) & (counts == self.best[np.minimum(pairs // self.size_b, len(self.best) - 1)])


def _added(table: pa.Table) -> pa.Table:
    """One segment of several vectors: counts are summed; a pair is the same in all that have it."""
    pairs = np.frombuffer(table.column("pairs")[0].as_py(), np.int64)
    counts = np.zeros(len(pairs), np.int64)
    for p, c in zip(table.column("pairs"), table.column("counts")):
        pairs = np.maximum(pairs, np.frombuffer(p.as_py(), np.int64))
        counts += np.frombuffer(c.as_py(), np.int64)
    return pa.table({"segment": table.column("segment")[:1], "branch": pa.array([0], pa.int32()),
                     "pairs": [pairs.tobytes()], "counts": [counts.tobytes()]})


def pair_table(counted: DataFrame, about: int, size_b: int) -> PairTable:
    """Sum the tasks' counts of `about` so many distinct pairs into one table, as dense vectors up a tree."""
    spark = counted.sparkSession
    numbers = perfect_hash(counted, "pair", about)
    shared = Shared(spark, numbers)
    vector = "segment int, branch int, pairs binary, counts binary"

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = -(-shared.value.size // _SEGMENT) * _SEGMENT
        pairs, counts = np.full(size, -1, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            found = np.asarray(batch.column("pair"))
            at = shared.value(found)
            pairs[at] = found
            np.add.at(counts, at, np.asarray(batch.column("docs")))
        branch = TaskContext.get().partitionId() // 8
        for segment in range(size // _SEGMENT):
            own = slice(segment * _SEGMENT, (segment + 1) * _SEGMENT)
            yield pa.RecordBatch.from_pylist([{"segment": segment, "branch": branch, "pairs": pairs[own].tobytes(),
                                               "counts": counts[own].tobytes()}], pa.schema([
                ("segment", pa.int32()), ("branch", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary())]))

    # Few tasks lay out vectors, each for the counts of many.
    vectors = counted.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(lay_out, vector)
    branches = vectors.groupBy("segment", "branch").applyInArrow(_added, vector)
    summed = branches.groupBy("segment").applyInArrow(_added, vector).select("segment", "pairs", "counts").toArrow()
    order = np.argsort(np.asarray(summed.column("segment")))
    pairs, counts = (np.frombuffer(b"".join(summed.column(c)[int(i)].as_py() for i in order), np.int64)[:numbers.size]
                     for c in ("pairs", "counts"))
    return PairTable(numbers, pairs, counts, size_b)


def _look_up(docs: DataFrame, tables: _Tables, table: PairTable, kind: str) -> DataFrame:
    shared, version = Shared(docs.sparkSession, table), uuid.uuid4().hex
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = tables.aligner

        def encode(texts: list[str]) -> list[pa.Array]:
            found = aligner.align(texts)
            counts, best = shared.value.look_up(found["links"])
            firsts = np.concatenate(([0], np.cumsum(found["n_links"])))
            found |= {"n_best": _sums(best, firsts), "count_sum": _sums(counts, firsts)}
            return [pa.array(found["failed"]), found["names"], *(pa.array(found[n], pa.int64()) for n in names)]

        memo = pieces.kept_by_worker("aligned_pieces", version, lambda: pieces.Memo(encode, 500_000))
        for batch in batches:
            for few in pieces.text_slices(batch, "text", 1 << 22):
                cut, firsts = pieces.cut(_spaced(few.column("text")), aligner.places)
                rows = memo.rows(cut)
                fine = _sums(np.asarray(memo.columns[0])[rows], firsts) == 0
                groups, bounds = pieces.joined(memo.columns[1], rows)
                ends = bounds[firsts]
                digests = [hashlib.sha256(groups[a:b - 1]).hexdigest() if ok and b > a else ""
                           for a, b, ok in zip(ends[:-1].tolist(), ends[1:].tolist(), fine.tolist())]
                sums = [pa.array(_sums(np.asarray(c)[rows], firsts) * fine) for c in memo.columns[2:]]
                yield pa.RecordBatch.from_arrays([few.column("key"), few.column("row"), *sums, pa.array(digests, pa.string())],
                                                 ["key", "row", *names, "groups_sha256"])

    return docs.mapInArrow(describe, f"key {kind}, row bigint, {ALIGNED}")


def align_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", ranks_file: str | None = None,
                 model_file: str | None = None, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """One row for each document: its key, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is the
    most common one of its first id in the corpus, ties included), count_sum (the documents that hold each
    link's pair, added up) and groups_sha256 (of the groups as text, ids in order: a1,a2|b1;a3|b2,b3).

    Texts are read with a space in front. Null and empty texts, and those that the tokens of either side do not
    spell, have zeros and an empty digest. Repeated rows count as documents of their own; null keys stay.
    The files are by default those of the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    tables = _Tables(spark, ranks_file, model_file)
    size_b = Aligner(*tables._files.value).size_b
    named = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    kind = dict(docs.dtypes)[key]
    counted = cut_lineage(pair_counts(named, tables))
    about = counted.agg(F.approx_count_distinct("pair", 0.02)).first()[0]
    parts = max(1, -(-11 * about // (10 * most_pairs)))
    of_part = F.pmod(F.floor(F.col("pair") / size_b), F.lit(parts))
    found = [_look_up(named, tables, pair_table(counted.where(of_part == i), about // parts + 1, size_b), kind) for i in range(parts)]
    if parts == 1:
        return found[0].drop("row").withColumnRenamed("key", key)
    both = found[0]
    for other in found[1:]:
        both = both.unionByName(other)
    same = ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    whole = both.groupBy("row").agg(*(F.first(c).alias(c) for c in same), F.sum("n_best").alias("n_best"),
                                    F.sum("count_sum").alias("count_sum"))
    return whole.select(F.col("key").alias(key), *(c.split()[0] for c in ALIGNED.split(", ")))
