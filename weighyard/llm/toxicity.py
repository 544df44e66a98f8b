"""Toxicity scores from a small convolutional text classifier, trained in numpy.

Words become the sum of hashed embeddings of the word and of its beginnings, so inflected and compounded
forms of one stem share most of their vector. Filters over one, two and three neighbouring words are
max-pooled over the whole text: one strong place is enough, however long the document. Scores are shifted
by a threshold for the language that the text's own function words show, so 0.5 is the calibrated cut in
every language.

All labelled documents take part. They are dealt into shares of bounded size; each share trains the same first
model in a task of its own, and the trained weights are averaged. The driver only holds models, whose size is fixed.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighyard.llm.frames import Shared, cut_lineage
from weighyard.llm.hashing import NOT_ALNUM, TextHasher, mix

#: Labelled documents, and bytes of their text, that one task trains on.
SHARE_DOCUMENTS, SHARE_BYTES = 16_000, 64 << 20
#: So many labels are sent to the documents at most; more are joined by moving the documents.
MOST_SENT = 2_000_000

_BEGINNINGS = (4, 6, 8)  # bytes
_PARTS = 1 + len(_BEGINNINGS)
_ROWS = 1 << 17
_DIMENSIONS = 8
_WIDTHS = (1, 2, 3)
_FILTERS = 6
_CLEAN_FIRST = 5

_FUNCTION_WORDS = {
    "en": "the of and to in is that it for was on are with as by this from",
    "de": "der die das und ist mit von nicht auf ein eine für den zu sich",
    "fr": "le les des et est un une du que qui dans pour sur pas avec",
    "es": "el los las que de en una por con para no su al es del",
}


def word_rows(hasher: TextHasher, text: str | None) -> np.ndarray:
    """Embedding rows of each word and of its beginnings: one line a word."""
    starts, ends = hasher.read((text or "").lower().encode())
    columns = [hasher.stretches(starts, ends)]
    for i, length in enumerate(_BEGINNINGS, 1):
        columns.append(mix(hasher.stretches(starts, np.minimum(ends, starts + length)) + np.uint64(i)))
    return (np.stack(columns, 1) & np.uint64(_ROWS - 1)).astype(np.int32)


def _language_rows() -> tuple[list[str], np.ndarray]:
    hasher = TextHasher(NOT_ALNUM)
    member = np.zeros((_ROWS, len(_FUNCTION_WORDS)), np.float32)
    for i, words in enumerate(_FUNCTION_WORDS.values()):
        member[word_rows(hasher, words)[:, 0], i] = 1
    return [*_FUNCTION_WORDS, "other"], member


def language_of(rows: np.ndarray, member: np.ndarray) -> int:
    """Index of the language with most function words in the text; the last index if there are none."""
    counts = member[rows[:, 0]].sum(0) if len(rows) else np.zeros(member.shape[1])
    return int(counts.argmax()) if counts.max() > 0 else member.shape[1]


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # rows x dimensions
    filters: list[np.ndarray]  # for each width: width * dimensions x filters
    biases: list[np.ndarray]
    out: np.ndarray
    out_bias: float
    thresholds: np.ndarray  # logit that counts as 0.5, by language

    def pooled(self, rows: np.ndarray):
        """Strongest answer of each filter, and the place where it was given."""
        words = self.embeddings[rows].sum(1) if len(rows) else np.zeros((0, _DIMENSIONS), np.float32)
        short = max(_WIDTHS) - len(words)
        if short > 0:
            words = np.concatenate([words, np.zeros((short, _DIMENSIONS), np.float32)])
        best, places, windows = [], [], []
        for width, filters, bias in zip(_WIDTHS, self.filters, self.biases):
            n = len(words) - width + 1
            answers = sum(words[k:k + n] @ filters[k * _DIMENSIONS:(k + 1) * _DIMENSIONS] for k in range(width)) + bias
            place = answers.argmax(0)
            best.append(answers[place, np.arange(_FILTERS)])
            places.append(place)
            windows.append(np.stack([words[place + k] for k in range(width)], 1).reshape(_FILTERS, -1))
        return np.maximum(np.concatenate(best), 0), places, windows

    def logit(self, rows: np.ndarray) -> float:
        return float(self.pooled(rows)[0] @ self.out + self.out_bias)

    def lines(self) -> np.ndarray:
        """All trained weights, in lines as long as an embedding; the embeddings come first."""
        parts = (self.embeddings, *self.filters, *self.biases, self.out, np.array([self.out_bias]))
        flat = np.concatenate([w.ravel() for w in parts]).astype(np.float32)
        return np.pad(flat, (0, -len(flat) % _DIMENSIONS)).reshape(-1, _DIMENSIONS)

    def take_lines(self, lines: np.ndarray) -> None:
        flat, at = lines.ravel(), 0
        for w in (self.embeddings, *self.filters, *self.biases, self.out):
            w[...] = flat[at:at + w.size].reshape(w.shape)
            at += w.size
        self.out_bias = float(flat[at])


def _first_weights(counts: np.ndarray, documents: np.ndarray, rng) -> ToxicityModel:
    """Start the first embedding dimension from how much more often a row occurs in toxic documents, and
    let one filter of each width read it; everything else starts at random and near zero. `counts` holds the
    documents of each class with each row, `documents` those of each class."""
    totals = documents + 1.0
    # Rows seen in few documents say little: half a document of each class is added to both counts.
    odds = np.log((counts[1] + 0.5) / totals[1]) - np.log((counts[0] + 0.5) / totals[0])
    odds *= np.minimum(counts.sum(0) / 5, 1)
    embeddings = rng.normal(0, 0.02, (_ROWS, _DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = odds / _PARTS
    filters = [rng.normal(0, 0.1, (w * _DIMENSIONS, _FILTERS)).astype(np.float32) for w in _WIDTHS]
    for w, f in zip(_WIDTHS, filters):
        f[::_DIMENSIONS, 0] = 1 / w
    out = rng.normal(0, 0.1, len(_WIDTHS) * _FILTERS).astype(np.float32)
    out[::_FILTERS] = 1.0
    return ToxicityModel(embeddings, filters, [np.zeros(_FILTERS, np.float32) for _ in _WIDTHS], out, -2.0,
                         np.zeros(len(_FUNCTION_WORDS) + 1))


def train(model: ToxicityModel, documents: list[np.ndarray], labels: np.ndarray, class_weight: np.ndarray,
          epochs: int = 8, seed: int = 3) -> None:
    """Train by Adagrad, one document a step; the max pooling sends a gradient to a few windows only."""
    rng = np.random.default_rng(seed)
    weights = [model.embeddings, *model.filters, *model.biases, model.out]
    seen = [np.full(w.shape, 1e-2, np.float32) for w in weights]
    seen_bias, n = 1e-2, len(_WIDTHS)

    def move(i, gradient, at=slice(None)):
        np.add.at(seen[i], at, gradient * gradient)
        np.add.at(weights[i], at, -0.03 * gradient / np.sqrt(seen[i][at]))

    for _ in range(epochs):
        for d in rng.permutation(len(documents)):
            rows = documents[d]
            if not len(rows):
                continue
            best, places, windows = model.pooled(rows)
            z = float(best @ model.out + model.out_bias)
            slope = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[d]) * class_weight[labels[d]]
            if abs(slope) < 0.02:
                continue
            back = slope * model.out * (best > 0)
            touched, parts = [], []
            for k, width in enumerate(_WIDTHS):
                own = back[k * _FILTERS:(k + 1) * _FILTERS]
                into = (model.filters[k] * own).T.reshape(_FILTERS, width, _DIMENSIONS)
                for j in range(width):
                    inside = places[k] + j < len(rows)
                    touched.append(rows[places[k][inside] + j].reshape(-1))
                    parts.append(np.repeat(into[inside, j], _PARTS, 0))
                move(1 + k, windows[k].T * own)
                move(1 + n + k, own)
            move(0, np.concatenate(parts), np.concatenate(touched))
            move(1 + 2 * n, slope * best)
            seen_bias += slope * slope
            model.out_bias -= 0.03 * slope / np.sqrt(seen_bias)


def _calibrate(model: ToxicityModel, languages: np.ndarray, logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> None:
    """For each language the logit that separates the held-back classes best; a share of clean documents
    called toxic weighs _CLEAN_FIRST times the same share of toxic ones missed. A language with fewer than
    ten documents of either class takes the threshold of all. `toxic` and `clean` count the documents of a
    language at a logit."""

    def best(chosen: np.ndarray) -> float:
        z, at = np.unique(logits[chosen], return_inverse=True)
        y, n = np.bincount(at, toxic[chosen]), np.bincount(at, clean[chosen])
        # Cutting before position i: the toxic below and the clean above are mistaken.
        missed, blamed = np.concatenate(([0], np.cumsum(y))), n.sum() - np.concatenate(([0], np.cumsum(n)))
        lost = missed / y.sum() + _CLEAN_FIRST * blamed / n.sum()
        edges = np.concatenate(([z[0] - 1], (z[1:] + z[:-1]) / 2, [z[-1] + 1]))
        good = np.flatnonzero(lost <= lost.min() + 1e-9)
        return float(edges[good[len(good) // 2]])

    model.thresholds[:] = best(np.ones(len(logits), bool)) if toxic.sum() and clean.sum() else 0.0
    for language in range(len(model.thresholds)):
        own = languages == language
        if min(toxic[own].sum(), clean[own].sum()) >= 10:
            model.thresholds[language] = best(own)


def _labelled(docs: DataFrame, labels: DataFrame, text: str, label: str, key: str) -> DataFrame:
    """The labelled documents: y, text, a hash of the key, and whether they are held back for the thresholds
    (a fifth). Of rows that share a key one text is read."""
    labels = labels.where(F.col(label).isNotNull()).select(key, (F.col(label) > 0).cast("int").alias("y"))
    few = labels.limit(MOST_SENT + 1).count() <= MOST_SENT
    found = docs.select(key, F.col(text).alias("text")).join(F.broadcast(labels) if few else labels, key).groupBy(key).agg(
        F.min("y").alias("y"), F.coalesce(F.min("text"), F.lit("")).alias("text"))
    return cut_lineage(found.select("y", "text", F.xxhash64(F.lit("share"), key).alias("place"),
                                    (F.pmod(F.xxhash64(F.lit("fit"), key), F.lit(5)) == 0).alias("held_back")))


def _count_rows(examples: DataFrame) -> np.ndarray:
    """In how many documents of each class each embedding row occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = TextHasher(NOT_ALNUM), np.zeros((2, _ROWS), np.int64)
        for batch in batches:
            for y, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[y, np.unique(word_rows(hasher, text.as_py()))] += 1
        found = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found, *counts[:, found])], ["row", "clean", "toxic"])

    sums = examples.select("y", "text").mapInArrow(count, "row bigint, clean bigint, toxic bigint").groupBy("row").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, _ROWS))
    counts[:, sums.column("row").to_numpy()] = sums.column("clean").to_numpy(), sums.column("toxic").to_numpy()
    return counts


def _train_shares(first: ToxicityModel, examples: DataFrame, shares: int, class_weight: np.ndarray) -> None:
    """Train the first model on each share and give it the average of what they learned. An embedding is
    averaged over the shares that changed it."""
    shared, lines = Shared(examples.sparkSession, first), first.lines()
    names = [f"w{i}" for i in range(_DIMENSIONS)]

    def learn(share: pa.Table) -> pa.Table:
        hasher, model = TextHasher(NOT_ALNUM), copy.deepcopy(shared.value)
        pairs = sorted(zip(share.column("text").to_pylist(), share.column("y").to_pylist()))  # not the order of the tasks
        train(model, [word_rows(hasher, text) for text, _ in pairs], np.array([y for _, y in pairs]), class_weight)
        before, after = shared.value.lines(), model.lines()
        moved = (before != after).any(1)
        moved[_ROWS:] = True
        line = np.flatnonzero(moved)
        return pa.table([pa.array(line), *[pa.array(w.astype(float)) for w in after[line].T]], ["line", *names])

    dealt = examples.select("y", "text", F.pmod("place", F.lit(shares)).alias("share"))
    learned = dealt.groupBy("share").applyInArrow(learn, ", ".join(["line bigint", *[f"{n} double" for n in names]]))
    found = learned.groupBy("line").agg(*[F.avg(n).alias(n) for n in names]).toArrow()
    lines[found.column("line").to_numpy()] = np.stack([found.column(n).to_numpy() for n in names], 1)
    first.take_lines(lines)


def _judge(model: ToxicityModel, examples: DataFrame) -> list[np.ndarray]:
    """Held-back documents by language and logit, to a thousandth: language, logit, toxic, clean."""
    shared = Shared(examples.sparkSession, model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (_, member) = TextHasher(NOT_ALNUM), _language_rows()
        for batch in batches:
            rows = [word_rows(hasher, text.as_py()) for text in batch.column(1)]
            steps = [round(1000 * min(max(shared.value.logit(r), -30), 30)) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([language_of(r, member) for r in rows], pa.int32()),
                                              pa.array(steps, pa.int32())], ["y", "language", "step"])

    found = examples.select("y", "text").mapInArrow(judge, "y int, language int, step int").groupBy("language", "step").agg(
        F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("clean")).toArrow()
    language, step, toxic, clean = (found.column(n).to_numpy() for n in ("language", "step", "toxic", "clean"))
    return [language, step / 1000, toxic, clean]


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
                 key: str = "doc_id") -> ToxicityModel | None:
    """Fit on all documents that have a label: four fifths train the model, the others set its thresholds.
    Returns None unless there are documents of both classes to train on."""
    examples = _labelled(docs, labels, text, label, key)
    fit = examples.where("NOT held_back")
    sizes = {r.y: r for r in fit.groupBy("y").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).collect()}
    if len(sizes) < 2:
        return None
    documents = np.array([sizes[0].n, sizes[1].n])
    model = _first_weights(_count_rows(fit), documents, np.random.default_rng(3))
    shares = -(-max(documents.sum() / SHARE_DOCUMENTS, (sizes[0].bytes + sizes[1].bytes) / SHARE_BYTES) // 1)
    _train_shares(model, fit, int(max(1, shares)), documents.sum() / (2 * documents))
    _calibrate(model, *_judge(model, examples.where("held_back")))
    return model


def toxicity_score(model: ToxicityModel | None, spark) -> Column:
    """A function from a text column to its score in [0, 1]; without a model every text scores 0."""
    shared = Shared(spark, model)  # a few megabytes, fixed by the table of embeddings

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted, hasher = shared.value, TextHasher(NOT_ALNUM)
        _, member = _language_rows()
        for texts in batches:
            scores = np.zeros(len(texts))
            for i, text in enumerate(texts if fitted is not None else ()):
                rows = word_rows(hasher, text)
                z = fitted.logit(rows) - fitted.thresholds[language_of(rows, member)]
                scores[i] = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            yield pd.Series(scores)

    return score
