"""Fill-in-the-middle training texts, assembled and taken apart again in a stream.

A model learns to fill a gap when a document is shown as prefix, suffix, middle (or suffix first), with a
mark before each part. Documents are cut into pieces of bounded length, keyed by document and place in the
output. One shuffle brings a document's pieces together, sorted by that place, so whoever reads them in
order sees the output text without holding it. Sorting the same partition again, by the place that the marks
in the output give each piece, restores the document; no row moves for that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes of text in a piece, apart from its mark.
PIECE_BYTES = 1 << 16
_ORDER = {"psm": (0, 2, 1), "spm": (2, 0, 1)}  # prefix, middle, suffix are 0, 1, 2
_MARKS = (PREFIX, MIDDLE, SUFFIX)
_BATCH_BYTES = 1 << 23

_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
PIECE = "row bigint, place int, skip int, form string, units bigint, prefix_chars bigint, middle_chars bigint, packed binary"
_SCHEMA = pa.schema([("row", pa.int64()), ("place", pa.int32()), ("skip", pa.int32()), ("form", pa.string()), ("units", pa.int64()),
                     ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("packed", pa.binary())])


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where the units of a UTF-8 text begin: runs of A-Z and a-z are one unit, any other character is one."""
    letter = _LETTERS[data]
    starts = ~letter & ((data & 0xC0) != 0x80)
    starts[1:] |= letter[1:] & ~letter[:-1]
    starts[:1] = True
    return np.flatnonzero(starts)


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def split(text: bytes, dice: list[int], plain_percent: int, spm_percent: int) -> tuple[str, int, list[bytes]]:
    """(form, units, parts) of a document; the parts are prefix, middle and suffix, or the text alone."""
    data = np.frombuffer(text, np.uint8)
    starts = unit_starts(data) if text else data
    n = len(starts)
    if not text or any(m in text for m in _MARKS) or dice[2] % 100 >= 100 - plain_percent:
        return "plain", n, [text]
    low, high = sorted((dice[0] % (n + 1), dice[1] % (n + 1)))
    a, b = (int(starts[i]) if i < n else len(text) for i in (low, high))
    return ("spm" if dice[3] % 100 < spm_percent else "psm"), n, [text[:a], text[a:b], text[b:]]


def _chunks(part: bytes) -> Iterator[bytes]:
    """The part in pieces that end between characters; an empty part is one empty piece."""
    at = 0
    while True:
        end = at + PIECE_BYTES
        while end < len(part) and part[end] & 0xC0 == 0x80:
            end -= 1
        yield part[at:end]
        at = end
        if at >= len(part):
            return


def output_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10,
                  spm_percent: int = 20) -> DataFrame:
    """The training texts in pieces, each document's in one partition, one after the other in their order.

    Columns: key, row (numbers the input rows, so repeated and null keys stay apart), place (from 0), skip
    (0), form (plain, psm or spm), units, prefix_chars, middle_chars (null if plain) and packed (the piece's
    UTF-8 text; `unpacked` gives it back). The seed and the key decide a document's cuts and form, so reruns agree. Documents that
    are empty, null or hold a mark stay plain; a null key counts as empty text there.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=1)
        for batch in batches:
            columns, size = [[] for _ in range(9)], 0
            for i, (row, name, value) in enumerate(zip(*(batch.column(c) for c in ("row", "name", "text")))):
                whole = (value.as_py() or "").encode()
                digest = hashlib.sha256(f"{seed}:{name.as_py()}".encode()).digest()
                form, units, parts = split(whole, [int.from_bytes(digest[j:j + 4]) for j in (0, 4, 8, 12)],
                                           plain_percent, spm_percent)
                counts = [None, None] if form == "plain" else [_characters(np.frombuffer(p, np.uint8)) for p in parts[:2]]
                place = 0
                for part in _ORDER.get(form, (0,)):
                    for k, chunk in enumerate(_chunks(parts[part])):
                        marked = chunk if k or form == "plain" else _MARKS[part] + chunk
                        for column, v in zip(columns, (i, row.as_py(), place, 0, form, units, *counts,
                                                       len(marked).to_bytes(4) + codec.compress(marked, asbytes=True))):
                            column.append(v)
                        place += 1
                        size += len(marked)
                if size > _BATCH_BYTES or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").take(pa.array(columns[0], pa.int64())),
                         *(pa.array(c, t) for c, t in zip(columns[1:], _SCHEMA.types))], ["key", *_SCHEMA.names])
                    columns, size = [[] for _ in range(9)], 0

    named = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"),
                        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"), F.col(text).alias("text"))
    pieces = named.mapInArrow(cut, f"key {dict(docs.dtypes)[key]}, {PIECE}")
    return pieces.repartition("row").sortWithinPartitions("row", "place")


def unpacked(packed: bytes, skip: int = 0) -> bytes:
    """The text of a piece without its first `skip` bytes."""
    return pa.Codec("zstd").decompress(packed[4:], int.from_bytes(packed[:4]), asbytes=True)[skip:]


def restored_pieces(output: DataFrame) -> DataFrame:
    """The documents' own texts in pieces, from output pieces in their order.

    The mark at the head of a piece tells the part that it and the next ones belong to; the rows are sorted
    anew within their partition by part and place. Columns are those of the output, with `skip` covering the
    mark and `place` counting in the document's order.
    """
    def relabel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 0
        for batch in batches:
            places, skips = [], []
            for place, form, packed in zip(*(batch.column(n).to_pylist() for n in ("place", "form", "packed"))):
                mark = b"" if form == "plain" else unpacked(packed)[:len(PREFIX)]
                part = _MARKS.index(mark) if mark in _MARKS else 0 if form == "plain" else part
                places.append((part << 28) + place)
                skips.append(len(mark) if mark in _MARKS else 0)
            columns = dict(zip(batch.schema.names, batch.columns)) | {
                "place": pa.array(places, pa.int32()), "skip": pa.array(skips, pa.int32())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return output.mapInArrow(relabel, output.schema).sortWithinPartitions("row", "place")


def with_digest(pieces: DataFrame, name: str) -> DataFrame:
    """Add `name`: the SHA-256 of each document's text, on the last of its pieces as they stand (else null).
    The texts stream through the digest, so a document may be of any length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, digest = None, None, hashlib.sha256()
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [None] * batch.num_rows
            for i, (row, skip, packed) in enumerate(zip(*(batch.column(n).to_pylist() for n in ("row", "skip", "packed")))):
                if row != current:
                    if i:
                        found[i - 1] = digest.hexdigest()
                    elif held:
                        held[1][-1] = digest.hexdigest()
                    current, digest = row, hashlib.sha256()
                digest.update(unpacked(packed, skip))
            if held:
                yield held[0].append_column(name, pa.array(held[1], pa.string()))
            held = batch, found
        if held:
            held[1][-1] = digest.hexdigest()
            yield held[0].append_column(name, pa.array(held[1], pa.string()))

    return pieces.mapInArrow(add, T.StructType([*pieces.schema.fields, T.StructField(name, T.StringType())]))


def whole_texts(pieces: DataFrame) -> DataFrame:
    """One row for each document, with its pieces put together: key, row, form, text. For documents that fit in
    a row; longer ones are read piece by piece."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []

        def document(values) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*values, pa.array([b"".join(parts).decode()])], ["key", "row", "form", "text"])

        for batch in batches:
            for i, (row, skip, packed) in enumerate(zip(*(batch.column(n).to_pylist() for n in ("row", "skip", "packed")))):
                if current is not None and row != current[1][0].as_py():
                    yield document(current)
                    parts = []
                current = [batch.column(n).slice(i, 1) for n in ("key", "row", "form")]
                parts.append(unpacked(packed, skip))
        if current is not None:
            yield document(current)

    return pieces.mapInArrow(join, f"key {dict(pieces.dtypes)['key']}, row bigint, form string, text string")
