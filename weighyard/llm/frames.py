"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
import pickle

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighyard.sources.storage import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write `df` to the session's shared checkpoint folder and go on from the written copy, so a
    lost executor costs a reread and both later passes see the same rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tokenizer_path(given: str | None, usual: str) -> str:
    """The tokenizer file given, or else the usual one in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not given and not folder:
        raise ValueError(f"pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds {usual}")
    return given or os.path.join(folder, usual)


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    squeezed = F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "w")
    return F.length(F.regexp_replace(squeezed, r"[\x20\x09-\x0D]+", "")).cast("bigint")


class Shared:
    """A value of bounded size that every task reads: sent once to each executor, unpacked once a task.
    Its classes travel with it, so executors need no copy of this package."""

    def __init__(self, spark: SparkSession, value):
        self._packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def __getstate__(self):
        return {"_packed": self._packed}

    @property
    def value(self):
        if "_value" not in self.__dict__:
            self._value = pickle.loads(self._packed.value)
        return self._value


def without_keys(df: DataFrame, keys: DataFrame, key: str, most_shipped: int = 2_000_000) -> DataFrame:
    """Rows of `df` whose key is not in `keys`. Up to `most_shipped` keys (16 MB of whole numbers) are sent
    to the rows, which then need not move; a longer list is joined by shuffling both sides."""
    few = keys.limit(most_shipped + 1).count() <= most_shipped
    return df.join(F.broadcast(keys) if few else keys, key, "left_anti")
