"""Texts cut into short pieces that tokenizers encode independently of each other.

Prose repeats its words, and tokenizers are slow. If no token can reach across a place in the text, both
sides may be encoded on their own, and each distinct piece once. Which neighbouring bytes no token joins is
read from the vocabulary, so the tokens are those of the whole text.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_SIGNS = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


def cutting_places(vocabulary: list[bytes] | None = None) -> np.ndarray:
    """A table [byte before, byte after] of the places that may be cut: before a space or line feed that
    follows a word, and between a letter and a sign. Splitting rules of tokenizers part words there; with a
    `vocabulary`, places inside any of its tokens are left whole as well."""
    table = np.zeros((256, 256), bool)
    table[~_SPACES, 32] = table[~_SPACES, 10] = True
    table[np.ix_(_LETTERS, _SIGNS)] = True
    for token in vocabulary or ():
        data = np.frombuffer(token, np.uint8)
        table[data[:-1], data[1:]] = False
    return table


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Runs of rows that hold about `most_bytes` of text, or a single longer one."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    part = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def cut(texts: pa.Array, places: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in order, and for each text (and the end) the number of pieces before it.
    A null or empty text has none."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[0] == offsets[-1]:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets -= offsets[0]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = places.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    # A white space of two or three bytes would go on in the space after it.
    wide = np.flatnonzero(starts[1:-1] & (data[:-1] >= 128)) + 1
    blank = (data[wide - 2] == 0xC2) | np.isin(data[np.maximum(wide - 3, 0)], (0xE1, 0xE2, 0xE3))
    starts[wide[blank]] = False
    starts[offsets] = True
    starts[-1] = False
    begins = np.flatnonzero(starts)
    bounds = pa.py_buffer(np.append(begins, len(data)).astype(np.int32))
    pieces = pa.Array.from_buffers(pa.string(), len(begins), [None, bounds, pa.py_buffer(data)])
    return pieces, np.searchsorted(begins, offsets)


def kept_by_worker(name: str, version, make: Callable):
    """What `make` returns, made once in a Python worker until another `version` is asked for. Workers go from
    task to task, but the functions sent to them are new each time; a module of its own keeps the value."""
    kept = sys.modules.setdefault("_kept_by_worker", types.ModuleType("_kept_by_worker"))
    if (getattr(kept, name, None) or (None,))[0] != version:
        setattr(kept, name, None)
        setattr(kept, name, (version, make()))
    return getattr(kept, name)[1]


class Memo:
    """What `encode` returns for each distinct piece, looked up for many pieces at once.

    `encode` takes distinct pieces and returns arrays with a value for each of them. Beyond `most` pieces
    the memo starts anew, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], list[pa.Array]], most: int = 1_000_000):
        self._encode, self._most = encode, most
        self._known = pa.array([], pa.string())
        self.columns: list[pa.Array] = []

    def rows(self, pieces: pa.Array) -> np.ndarray:
        """The row of `columns` that holds each piece's values."""
        if len(self._known) > self._most:
            self._known, self.columns = self._known[:0], []
        coded = pieces.dictionary_encode()
        at = pc.index_in(coded.dictionary, value_set=self._known)
        if at.null_count or not self.columns:
            new = coded.dictionary.filter(at.is_null())
            values = self._encode(new.to_pylist())
            self.columns = [pa.concat_arrays(c) for c in zip(self.columns, values)] if self.columns else values
            at = pc.if_else(at.is_null(), pa.array(len(self._known) - 1 + np.cumsum(np.asarray(at.is_null())), pa.int32()), at)
            self._known = pa.concat_arrays([self._known, new])
        return np.asarray(at)[np.asarray(coded.indices)]


def ragged(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary array whose element i holds the bytes of the next lengths[i] of `values`."""
    bounds = np.concatenate(([0], np.cumsum(lengths))) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(lengths), [
        None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def joined(values: pa.Array, rows: np.ndarray, kind=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """The binary `values` at `rows`, one after the other, and where each of them begins (and the end)."""
    taken = values.take(pa.array(rows))
    size = np.dtype(kind).itemsize
    offsets = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset:taken.offset + len(taken) + 1] // size
    data = taken.buffers()[2]
    return np.frombuffer(data, kind, count=offsets[-1]) if data and len(taken) else np.empty(0, kind), offsets
