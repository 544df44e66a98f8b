"""Chat conversations as training text, with a loss mask aligned by offsets.

A conversation is rendered whole and encoded once, with the character offsets of its tokens. The
spans of the turns to learn from are sorted, as the tokens are, so two binary searches a span find its
tokens. Control strings are single tokens and stand right beside every turn's text; a token can
therefore never reach from a text into the template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighyard.llm import frames

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.DOTALL)
_ENCODED_AT_ONCE = 64

FORMATTED = ("formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, "
             "loss_mask array<boolean>")


def escape(text: str) -> str:
    """Make control strings ordinary text: <| becomes <~|, and <~| becomes <~~|, so it can be undone."""
    return re.sub(r"<(~*)\|", r"<~\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<~(~*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int, str]]]:
    """The conversation's text, and (start, end, role) of each turn's text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + SEPARATOR, escape(text)
        spans.append((at + len(head), at + len(head) + len(body), role))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation, as they went in."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def masked_text(formatted: str, starts, ends, mask) -> list[str]:
    """The text under each run of tokens with a set mask, unescaped."""
    flags = np.concatenate(([False], np.asarray(mask, bool), [False])).astype(np.int8)
    edges = np.flatnonzero(np.diff(flags))
    return [unescape(formatted[starts[a]:ends[b - 1]]) for a, b in zip(edges[::2], edges[1::2])]


def _tokenizer(definition: str):
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(t, normalized=False, special=True) for t in (START, SEPARATOR, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # offsets keep the leading space
    return tokenizer


def format_chats(turns: DataFrame, tokenizer_file: str | None = None, learn_from=("assistant",), key: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: key, formatted, token_ids, token_starts, token_ends, loss_mask.

    Turns stand in the order of `turn`; equal turn numbers are ordered by role, then text, and repeated
    rows are turns like any other. A null role or text is empty; a null turn number comes first; rows
    with a null key form one conversation. A conversation is encoded as a whole, so it must fit into one
    task; nothing else is held there. `tokenizer_file` is a byte-level tokenizer definition, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(frames.tokenizer_path(tokenizer_file, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = turns.sparkSession.sparkContext.broadcast(file.read())
    wanted = frozenset(learn_from)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for whole in batches:
            for at in range(0, whole.num_rows, _ENCODED_AT_ONCE):
                batch = whole.slice(at, _ENCODED_AT_ONCE)
                rendered = [render([(t["role"], t["text"]) for t in chat]) for chat in batch.column("turns").to_pylist()]
                columns = [[], [], [], []]
                for (_, spans), encoded in zip(rendered, tokenizer.encode_batch(
                        [r for r, _ in rendered], add_special_tokens=False)):
                    offsets = np.asarray(encoded.offsets, np.int32).reshape(-1, 2)
                    starts, ends = offsets[:, 0], offsets[:, 1]
                    mask = np.zeros(len(offsets), bool)
                    learned = [(a, b) for a, b, who in spans if who in wanted]
                    first = np.searchsorted(ends, [a for a, _ in learned], "right")
                    last = np.searchsorted(starts, [b for _, b in learned], "left")
                    for a, b in zip(first, last):
                        mask[a:b] = True
                    for column, values in zip(columns, (np.asarray(encoded.ids, np.int32), starts, ends, mask)):
                        column.append(values)
                ints = pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key), pa.array([r for r, _ in rendered], pa.string()),
                     *(pa.array(c, ints) for c in columns[:3]), pa.array(columns[3], pa.list_(pa.bool_()))],
                    [key, "formatted", "token_ids", "token_starts", "token_ends", "loss_mask"])

    one = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                   F.coalesce(F.col(text), F.lit("")).alias("text"))
    chats = turns.groupBy(key).agg(F.sort_array(F.collect_list(one)).alias("turns"))
    return chats.mapInArrow(encode, f"`{key}` {dict(turns.dtypes)[key]}, {FORMATTED}")
